"""Streaming enforcement of the daily ad click quota, and counts of the clicks within it."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from tillstream.functions.fields import all_not_null
from tillstream.functions.times import to_local_date
from tillstream.operators.rows import union_all
from tillstream.operators.sliding import SlidingWindows
from tillstream.plans.ads import (
    CLICK_FIELDS,
    PROVINCE_WINDOWS,
    DAILY_CLICK_QUOTA,
    QUOTA_KEYS,
    number_clicks,
    filter_within_quota,
    build_quota_warnings,
)
from tillstream.session import checkpoint_dataframe
from tillstream.sources.feeds import AD_CLICKS
from tillstream.streaming.gate import DEFAULT_WATERMARK_DELAY, WatermarkFilter
from tillstream.streaming.inputs import stream_feed
from tillstream.streaming.job import Source, StreamJob
from tillstream.streaming.settled import make_count_handler, foreach_closed_window

_WARNING_SCHEMA = (
    "user_id bigint, ad_id bigint, click_day date, alert_seq bigint, alert_ts timestamp, "
    "message string"
)


def run_cap_ad_clicks(
    job: StreamJob, source: Source, *, quota: int = DAILY_CLICK_QUOTA, zone: str = "UTC"
) -> DataFrame:
    """Write clicks within the daily quota to ``passed`` and quota warnings to ``blacklist``."""
    clicks = stream_feed(job, AD_CLICKS, source, [*CLICK_FIELDS, "seq"])
    passed_sink = job.output("passed", AD_CLICKS.schema)
    _enforce_quota(
        job,
        clicks,
        quota,
        zone,
        lambda df, _, batch_id: passed_sink.append(df, batch_id),
    )
    job.run(quota=quota, zone=zone)
    return passed_sink.read()


def run_ad_clicks_by_province(
    job: StreamJob,
    source: Source,
    *,
    quota: int = DAILY_CLICK_QUOTA,
    zone: str = "UTC",
    window: timedelta = PROVINCE_WINDOWS.length,
    slide: timedelta = PROVINCE_WINDOWS.slide,
    delay: timedelta = DEFAULT_WATERMARK_DELAY,
) -> DataFrame:
    """Write within-quota click counts per province to ``count`` and warnings to ``blacklist``."""
    clicks = stream_feed(job, AD_CLICKS, source, [*CLICK_FIELDS, "seq"])
    counts_sink = job.output(
        "count", "window_end timestamp, province string, click_count bigint"
    )
    windows = SlidingWindows(window, slide)

    def register_quota_query(watermark_filter: WatermarkFilter) -> None:
        def forward_batch(
            passed_clicks: DataFrame, all_clicks: DataFrame, batch_id: int
        ) -> None:
            # Clicks over the quota are not counted, but they still advance the watermark.
            watermark_filter.take(
                union_all([passed_clicks, all_clicks.select("ts")]), batch_id
            )

        _enforce_quota(job, clicks, quota, zone, forward_batch)

    foreach_closed_window(
        job,
        AD_CLICKS,
        clicks,
        windows,
        delay,
        make_count_handler(counts_sink, windows, {"click_count": col("count")}),
        keys=["province"],
        wanted=all_not_null("province"),
        open_gate=register_quota_query,
    )
    job.run(quota=quota, zone=zone, window=window, slide=slide)
    return counts_sink.read()


def ad_clicks_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count within-quota clicks per province in one-hour windows sliding every five seconds."""
    job = StreamJob.replay(spark, "ad_clicks_by_province")
    return run_ad_clicks_by_province(job, AD_CLICKS.path(data_dir))


def _enforce_quota(
    job: StreamJob,
    clicks: DataFrame,
    quota: int,
    zone: str,
    batch_handler: Callable[[DataFrame, DataFrame, int], None],
) -> None:
    """Register a query that enforces the quota and writes warnings to ``blacklist``.

    ``batch_handler`` receives each batch's within-quota clicks, all of its clicks and its ID.

    The state store holds one counter per user, ad and day. A click counts toward its event date no
    matter how late it arrives. A counter's value before a batch is its total minus the clicks in
    that batch.
    """
    blacklist_sink = job.output("blacklist", _WARNING_SCHEMA)
    dated_clicks = clicks.withColumn("click_day", to_local_date("ts", zone))
    totals = dated_clicks.groupBy(*QUOTA_KEYS).agg(count("*").alias("total"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prior_counts = batch_df.groupBy(*QUOTA_KEYS).agg(
            (F.max("total") - count("seq")).alias("used")
        )
        all_clicks = batch_df.filter(all_not_null("ts")).select(clicks.columns)
        numbered_clicks = (
            number_clicks(all_clicks.filter(all_not_null("seq")), quota, zone)
            .join(prior_counts.filter(col("used") > 0), list(QUOTA_KEYS), "left")
            .withColumn("click_number", col("click_number") + zeroifnull("used"))
        )
        numbered_clicks = checkpoint_dataframe(
            numbered_clicks.filter(col("click_number") <= quota + 1)
        )
        blacklist_sink.append(build_quota_warnings(numbered_clicks, quota), batch_id)
        batch_handler(filter_within_quota(numbered_clicks, quota), all_clicks, batch_id)

    job.each_release(
        "quota",
        union_all([job.with_end(dated_clicks), totals]),
        process_batch,
        "update",
    )
