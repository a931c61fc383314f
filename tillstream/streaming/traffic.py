"""Streaming page view and unique visitor counts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tillstream.functions.slots import NUM_SLOTS, visitor_slot
from tillstream.functions.times import (
    HOUR,
    MICROSECOND,
    period_end,
    period_start,
    shift_timestamp,
)
from tillstream.operators.sliding import SlidingWindows
from tillstream.operators.tumbling import tumbling_aggregate
from tillstream.plans.traffic import VIEW, has_behavior, select_page_views
from tillstream.plans.visitors import (
    BITMAP_SCHEMA,
    VISITOR_WINDOWS,
    build_bitmaps,
    count_sliding_visitors,
    count_visitors,
    count_running_visitors,
    estimate_visitors,
)
from tillstream.sources.feeds import USER_BEHAVIOR
from tillstream.streaming.gate import DEFAULT_WATERMARK_DELAY, WatermarkFilter
from tillstream.streaming.inputs import stream_feed
from tillstream.streaming.job import Source, StreamJob
from tillstream.streaming.settled import foreach_closed_window


def stream_behavior(
    job: StreamJob, source: Source, *required_columns: str
) -> DataFrame:
    return stream_feed(
        job, USER_BEHAVIOR, source, ["behavior", "ts", *required_columns]
    )


def run_page_views(
    job: StreamJob,
    source: Source,
    *,
    window: timedelta = HOUR,
    delay: timedelta = DEFAULT_WATERMARK_DELAY,
) -> DataFrame:
    """Write each closed window's page view count to ``pv count``."""
    views = _count_views_per_window(job, source, window, delay)
    totals = tumbling_aggregate(views, window, sums={"page_views": col("views")})
    counts = job.append("pv count", totals.drop("event_count"))
    job.run(window=window)
    return counts.read()


def run_unique_visitors(
    job: StreamJob,
    source: Source,
    *,
    window: timedelta = HOUR,
    delay: timedelta = DEFAULT_WATERMARK_DELAY,
) -> DataFrame:
    """Write each closed window's exact unique visitor count to ``visitors``."""
    views = _count_views_per_window(job, source, window, delay, "user_id")
    visitors = job.append("visitors", count_visitors(views, window))
    job.run(window=window)
    return visitors.read()


def run_approx_unique_visitors(
    job: StreamJob,
    source: Source,
    *,
    window: timedelta = HOUR,
    delay: timedelta = DEFAULT_WATERMARK_DELAY,
) -> DataFrame:
    """Write each closed window's visitor count to ``visitors``, estimated from one small sketch."""
    views = _count_views_per_window(job, source, window, delay, "user_id")
    visitors = job.append("visitors", estimate_visitors(views, window, col("views")))
    job.run(window=window)
    return visitors.read()


def run_sliding_unique_visitors(
    job: StreamJob,
    source: Source,
    *,
    window: timedelta = VISITOR_WINDOWS.length,
    slide: timedelta = VISITOR_WINDOWS.slide,
    delay: timedelta = DEFAULT_WATERMARK_DELAY,
) -> DataFrame:
    """Write each closed sliding window's page view and exact visitor counts to ``visitors``."""
    windows = SlidingWindows(window, slide)
    events = stream_behavior(job, source)
    visitors = job.output(
        "visitors", "window_end timestamp, page_views bigint, visitors bigint"
    )

    def write_counts(spans: DataFrame, batch_id: int) -> None:
        visitors.append(count_sliding_visitors(spans, windows), batch_id)

    foreach_closed_window(
        job,
        USER_BEHAVIOR,
        events,
        windows,
        delay,
        write_counts,
        keys=["user_id"],
        wanted=has_behavior(VIEW),
    )
    job.run(window=window, slide=slide)
    return visitors.read()


def run_unique_visitors_bitmap(
    job: StreamJob, source: Source, *, window: timedelta = HOUR, slots: int = NUM_SLOTS
) -> DataFrame:
    """Upsert each window's visitor count into ``visitors``, a table keyed by window end.

    Each visitor is hashed to one of ``slots`` slots, which bounds the state per window. Setting a
    slot is idempotent, so late and replayed views need no special handling.
    """
    window_end = period_end("ts", window).alias("window_end")
    counts = (
        select_page_views(stream_behavior(job, source, "user_id"))
        .select(window_end, visitor_slot(col("user_id"), slots).alias("slot"))
        .dropDuplicates()
        .groupBy("window_end")
        .agg(count("*").alias("visitors"))
    )
    visitors = job.output("visitors", "window_end timestamp, visitors bigint")
    job.each_release("visitors", counts, visitors.append, "update")
    job.run(window=window, slots=slots)
    return visitors.latest("window_end")


def run_running_unique_visitors(
    job: StreamJob, source: Source, *, window: timedelta = HOUR, slots: int = NUM_SLOTS
) -> DataFrame:
    """Write the window's running visitor count to ``visitors`` after every page view."""
    bitmaps = job.state("bitmaps", BITMAP_SCHEMA, daily_by="window_end")
    visitors = job.output(
        "visitors", "seq bigint, window_end timestamp, visitors_so_far bigint"
    )

    def write_running_counts(views: DataFrame, batch_id: int) -> None:
        bitmaps.append(build_bitmaps(views, window, slots), batch_id)
        prior_bitmaps = bitmaps.before(batch_id, days_of=bitmaps.batch(batch_id))
        visitors.append(
            count_running_visitors(views, window, slots, prior_bitmaps), batch_id
        )

    views = select_page_views(stream_behavior(job, source, "user_id", "seq"))
    job.each_batch(
        "visitors", views.select("seq", "user_id", "ts"), write_running_counts
    )
    job.run(window=window, slots=slots)
    return visitors.read()


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the site's page views per hour."""
    return run_page_views(
        StreamJob.replay(spark, "page_views"), USER_BEHAVIOR.path(data_dir)
    )


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct users who viewed a page in each hour."""
    job = StreamJob.replay(spark, "unique_visitors")
    return run_unique_visitors(job, USER_BEHAVIOR.path(data_dir))


def unique_visitors_bitmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly unique visitors by hash slot, using at most 2^29 bits per hour."""
    job = StreamJob.replay(spark, "unique_visitors_bitmap")
    return run_unique_visitors_bitmap(job, USER_BEHAVIOR.path(data_dir))


def approx_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly unique visitors using 16 KB of state per hour."""
    job = StreamJob.replay(spark, "approx_unique_visitors")
    return run_approx_unique_visitors(job, USER_BEHAVIOR.path(data_dir))


def _count_views_per_window(
    job: StreamJob, source: Source, window: timedelta, delay: timedelta, *keys: str
) -> DataFrame:
    """Pre-aggregate each micro-batch's ``views`` per window and key, excluding closed windows."""

    def count_views(views: DataFrame) -> DataFrame:
        grouped = views.groupBy(period_start("ts", window).alias("ts"), *keys)
        return grouped.agg(count("*").alias("views"))

    events = stream_behavior(job, source, *keys)
    late_cutoff = shift_timestamp(period_end("ts", window), -MICROSECOND)
    watermark_filter = WatermarkFilter(
        job,
        USER_BEHAVIOR,
        events,
        delay,
        wanted=has_behavior(VIEW),
        last_chance=late_cutoff,
        prepare=count_views,
    )
    return watermark_filter.opened().watermarked()
