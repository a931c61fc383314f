"""Streaming item and URL leaderboards, and their underlying windowed counts."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, unix_micros, when

from tillstream.functions.times import SECOND, period_end
from tillstream.operators.event_time import with_max_event_time
from tillstream.operators.sliding import SlidingWindows
from tillstream.plans.lateness import LOG_WATERMARK_DELAY, LOG_ALLOWED_LATENESS
from tillstream.plans.leaderboards import ITEM_LEADERBOARD, URL_LEADERBOARD, Leaderboard
from tillstream.plans.revisions import (
    ARRIVAL_SCHEMA,
    REVISION_SCHEMA,
    count_arrivals,
    compute_leaderboard_revisions,
)
from tillstream.plans.traffic import VIEW, has_behavior
from tillstream.session import checkpoint_dataframe
from tillstream.sources.feeds import ACCESS_LOG, USER_BEHAVIOR, Feed
from tillstream.streaming.carried import CarryOverValue, EventTimeTracker
from tillstream.streaming.gate import DEFAULT_WATERMARK_DELAY
from tillstream.streaming.inputs import stream_requests
from tillstream.streaming.job import Source, StreamJob
from tillstream.streaming.settled import make_count_handler, foreach_closed_window
from tillstream.streaming.traffic import stream_behavior


def run_hot_items(
    job: StreamJob,
    source: Source,
    *,
    window: timedelta = ITEM_LEADERBOARD.windows.length,
    slide: timedelta = ITEM_LEADERBOARD.windows.slide,
    top: int = ITEM_LEADERBOARD.top,
    delay: timedelta = DEFAULT_WATERMARK_DELAY,
) -> DataFrame:
    """Publish each window's most viewed items to ``ranking``, and as text to ``report``."""
    behavior = stream_behavior(job, source, "item_id")
    leaderboard = replace(
        ITEM_LEADERBOARD, windows=SlidingWindows(window, slide), top=top
    )
    return _publish_leaderboard(
        job, USER_BEHAVIOR, behavior, leaderboard, delay, wanted=has_behavior(VIEW)
    )


def run_hot_urls(
    job: StreamJob,
    source: Source,
    *,
    window: timedelta = URL_LEADERBOARD.windows.length,
    slide: timedelta = URL_LEADERBOARD.windows.slide,
    top: int = URL_LEADERBOARD.top,
    watermark_delay: timedelta = LOG_WATERMARK_DELAY,
    allowed_lateness: timedelta = LOG_ALLOWED_LATENESS,
    time_zone: str = "UTC",
) -> DataFrame:
    """Publish each window's most requested URLs to ``ranking``, and as text to ``report``.

    Each window is ranked once, after both ``watermark_delay`` and ``allowed_lateness`` elapse.
    """
    requests = stream_requests(job, source, time_zone)
    leaderboard = replace(
        URL_LEADERBOARD, windows=SlidingWindows(window, slide), top=top
    )
    return _publish_leaderboard(
        job, ACCESS_LOG, requests, leaderboard, watermark_delay + allowed_lateness
    )


def run_item_view_counts(
    job: StreamJob,
    source: Source,
    *,
    window: timedelta = ITEM_LEADERBOARD.windows.length,
    slide: timedelta = ITEM_LEADERBOARD.windows.slide,
    delay: timedelta = DEFAULT_WATERMARK_DELAY,
) -> DataFrame:
    """Publish page view counts per item for each closed window to ``counts``."""
    behavior = stream_behavior(job, source, "item_id")
    windows = SlidingWindows(window, slide)
    counts = job.output(
        "counts", "window_end timestamp, item_id bigint, view_count bigint"
    )
    handler = make_count_handler(counts, windows, {"view_count": col("count")})
    foreach_closed_window(
        job,
        USER_BEHAVIOR,
        behavior,
        windows,
        delay,
        handler,
        keys=["item_id"],
        wanted=has_behavior(VIEW),
    )
    job.run(window=window, slide=slide)
    return counts.read()


def run_url_view_counts(
    job: StreamJob,
    source: Source,
    *,
    window: timedelta = URL_LEADERBOARD.windows.length,
    slide: timedelta = URL_LEADERBOARD.windows.slide,
    delay: timedelta = LOG_WATERMARK_DELAY + LOG_ALLOWED_LATENESS,
    time_zone: str = "UTC",
) -> DataFrame:
    """Publish request counts per URL for each closed window to ``counts``."""
    requests = stream_requests(job, source, time_zone)
    windows = SlidingWindows(window, slide)
    counts = job.output("counts", "window_end timestamp, url string, view_count bigint")
    handler = make_count_handler(counts, windows, {"view_count": col("count")})
    foreach_closed_window(
        job, ACCESS_LOG, requests, windows, delay, handler, keys=["url"]
    )
    job.run(window=window, slide=slide)
    return counts.read()


def run_hot_urls_live_revisions(
    job: StreamJob,
    source: Source,
    *,
    window: timedelta = URL_LEADERBOARD.windows.length,
    slide: timedelta = URL_LEADERBOARD.windows.slide,
    top: int = URL_LEADERBOARD.top,
    correction_interval: timedelta = 30 * SECOND,
    time_zone: str = "UTC",
) -> DataFrame:
    """Publish each URL leaderboard to ``revisions`` when its window ends, then its corrections.

    Late requests are never dropped, so a window's highest ``revision`` is its complete ranking.
    """
    windows = SlidingWindows(window, slide)
    requests = stream_requests(job, source, time_zone, numbered=True).select(
        "seq", "ts", "url"
    )
    time_tracker = EventTimeTracker(job)
    pending_window_state = CarryOverValue(job, "awaited_correction")
    arrivals = job.state("arrivals", ARRIVAL_SCHEMA)
    revisions = job.output("revisions", REVISION_SCHEMA)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint_dataframe(batch_df)
        prev_max_ts, max_ts = time_tracker.advance(batch_df, batch_id)
        with_max_ts_df = with_max_event_time(
            batch_df.filter(col("url").isNotNull()), since=prev_max_ts
        )
        arrivals.append(
            count_arrivals(with_max_ts_df, windows, correction_interval), batch_id
        )

        # Only windows that were open before this batch or have a pending correction can change.
        prev_pending_window = lit(pending_window_state.before(batch_id)).cast("bigint")
        pending_window_expr = least(
            when(
                period_end(prev_max_ts, correction_interval) > max_ts,
                prev_pending_window,
            ),
            F.min(when(col("corrected_at") > max_ts, col("first_window"))),
        )
        min_window_expr = least(
            prev_pending_window, F.min("first_window"), windows.first(prev_max_ts)
        )
        agg_exprs = (
            pending_window_expr,
            min_window_expr,
            unix_micros(windows.start(min_window_expr)),
        )
        pending_window, min_window, start_micros = (
            arrivals.batch(batch_id).agg(*agg_exprs).first()
        )
        pending_window_state.record(batch_id, pending_window)
        active_df = arrivals.batches(time_tracker.batches_from(start_micros, batch_id))
        active_df = active_df.filter(col("last_window") >= min_window)

        published_at = col("published_at")
        is_due = (published_at <= max_ts) & (
            prev_max_ts.isNull() | (published_at > prev_max_ts)
        )
        revisions.append(
            compute_leaderboard_revisions(active_df, windows, top).filter(is_due),
            batch_id,
        )

    job.each_batch("revisions", job.with_end(requests), publish_batch)
    job.run(window=window, slide=slide, top=top, correct_every=correction_interval)
    return revisions.read()


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most viewed items per one-hour window, sliding every five minutes."""
    return run_hot_items(
        StreamJob.replay(spark, "hot_items"), USER_BEHAVIOR.path(data_dir)
    )


def hot_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most requested URLs per ten-minute window, sliding every five seconds."""
    return run_hot_urls(StreamJob.replay(spark, "hot_urls"), ACCESS_LOG.path(data_dir))


def hot_urls_live_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each initial URL leaderboard and every correction caused by late requests."""
    job = StreamJob.replay(spark, "hot_urls_live_revisions")
    return run_hot_urls_live_revisions(job, ACCESS_LOG.path(data_dir))


def _publish_leaderboard(
    job: StreamJob,
    feed: Feed,
    stream: DataFrame,
    leaderboard: Leaderboard,
    delay: timedelta,
    wanted: Column | None = None,
) -> DataFrame:
    item_ddl = f"{leaderboard.item} {dict(stream.dtypes)[leaderboard.item]}"
    ranking = job.output(
        "ranking", f"window_end timestamp, rank int, {item_ddl}, view_count bigint"
    )
    report = job.output("report", "window_end timestamp, report string")

    def publish_batch(spans: DataFrame, batch_id: int) -> None:
        ranking.append(leaderboard.rank_spans(spans), batch_id)
        report.append(leaderboard.render(ranking.batch(batch_id)), batch_id)

    foreach_closed_window(
        job,
        feed,
        stream,
        leaderboard.windows,
        delay,
        publish_batch,
        keys=[leaderboard.item],
        wanted=wanted,
    )
    job.run(window=leaderboard.windows.length, slide=leaderboard.windows.slide)
    return ranking.read()
