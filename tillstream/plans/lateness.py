"""The effect of late and out-of-order records on windowed results.

Input rows carry a ``clock`` column from :func:`~tillstream.operators.event_time.with_max_event_time`.
This running maximum event time is updated per record, so results do not depend on batch boundaries.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from tillstream.functions.times import HOUR, MINUTE, SECOND, period_end, shift_timestamp
from tillstream.operators.event_time import with_max_event_time
from tillstream.operators.rows import union_all
from tillstream.operators.sliding import (
    SlidingWindows,
    explode_windows,
    merge_spans_into_runs,
    sum_spans,
)
from tillstream.plans.leaderboards import URL_LEADERBOARD
from tillstream.plans.traffic import select_page_views
from tillstream.plans.weblog import read_requests
from tillstream.session import checkpoint_dataframe
from tillstream.sources.feeds import AD_CLICKS, LOGINS, ORDER_EVENTS, USER_BEHAVIOR

# A web log window first fires this long after its end, then accepts late data for the allowed lateness.
LOG_WATERMARK_DELAY = MINUTE
LOG_ALLOWED_LATENESS = MINUTE

CANDIDATE_DELAYS = (0, 5, 10, 60, 120, 900, 3600)

LATENESS_SPAN_SCHEMA = (
    "url string, block bigint, first_window bigint, last_window bigint, "
    "dropped bigint, late bigint, on_time bigint"
)
_LATENESS_STATUSES = ("dropped", "late", "on_time")


def count_dropped_views(events: DataFrame, window: timedelta = HOUR) -> DataFrame:
    """Count the included and dropped page views per window, assuming no watermark delay."""
    max_event_time = col("clock")
    dropped_count = count_if(max_event_time >= col("window_end"))
    return (
        select_page_views(events)
        .withColumn("window_end", period_end("ts", window))
        .groupBy("window_end")
        .agg(
            (count("*") - dropped_count).alias("counted"),
            dropped_count.alias("dropped"),
            count_if(col("ts") < max_event_time).alias("out_of_order"),
        )
    )


def mark_late_rows(events: DataFrame, watermark_delay: timedelta) -> DataFrame:
    """Add each row's ``watermark`` (``clock`` minus ``watermark_delay``) and an ``is_late`` flag."""
    watermarked = events.withColumn(
        "watermark", shift_timestamp("clock", -watermark_delay)
    ).drop("clock")
    return watermarked.withColumn(
        "is_late", coalesce(col("ts") < col("watermark"), lit(False))
    )


def count_spans_by_lateness(
    requests: DataFrame,
    windows: SlidingWindows,
    watermark_delay: timedelta,
    allowed_lateness: timedelta,
) -> DataFrame:
    """Count the ``dropped``, ``late`` and ``on_time`` requests per URL and span.

    One request can have all three statuses: its oldest windows may have expired, the next may have
    fired but still accept late data, and the rest are still open.
    """
    first = windows.first("ts")
    end_exclusive = windows.last("ts") + 1
    first_unexpired = greatest(
        first,
        windows.first(shift_timestamp("clock", -watermark_delay - allowed_lateness)),
    )
    first_open = greatest(
        first, windows.first(shift_timestamp("clock", -watermark_delay))
    )
    boundaries = [first, first_unexpired, first_open, end_exclusive]
    status_spans = (
        struct(
            start.alias("first_window"),
            (least(end, end_exclusive) - 1).alias("last_window"),
            *(lit(int(name == status)).alias(name) for name in _LATENESS_STATUSES),
        )
        for status, start, end in zip(_LATENESS_STATUSES, boundaries, boundaries[1:])
    )
    spans = requests.select("url", inline(array(*status_spans)))
    return sum_spans(spans, windows, ["url"], _LATENESS_STATUSES)


def count_revised_windows(
    lateness_spans: DataFrame, windows: SlidingWindows
) -> DataFrame:
    """Return the first and final counts for each window and URL with a late or dropped request."""
    runs = merge_spans_into_runs(lateness_spans, ["url"], _LATENESS_STATUSES).filter(
        col("late") + col("dropped") > 0
    )
    return _explode_window_counts(runs, windows)


def count_changed_windows(
    new_spans: DataFrame,
    previous_spans: DataFrame,
    windows: SlidingWindows,
    watermarks: tuple[Column, Column],
) -> DataFrame:
    """Return counts for the windows that a batch fires, and for already fired windows that it updates.

    ``watermarks`` holds the times up to which windows have fired before and after the batch.
    """
    flagged_spans = new_spans.withColumn("news", col("late") + col("dropped"))
    spans = flagged_spans.unionByName(previous_spans.withColumn("news", lit(0)))
    first_newly_fired, first_open = map(windows.first, watermarks)
    runs = merge_spans_into_runs(
        spans, ["url"], [*_LATENESS_STATUSES, "news"]
    ).withColumns(
        {
            "first_window": greatest(
                "first_window", when(col("news") == 0, first_newly_fired)
            ),
            "last_window": least("last_window", first_open - 1),
        }
    )
    return _explode_window_counts(
        runs.filter(col("first_window") <= col("last_window")), windows
    )


def profile_lateness(
    feeds: Mapping[str, DataFrame], delays: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """For each feed and watermark delay in seconds, count the rows that are late by more than it."""
    events = union_all(
        df.select(lit(name).alias("feed"), "seq", "ts") for name, df in feeds.items()
    )
    # One placeholder row per feed, with a null timestamp, keeps empty feeds in the report.
    placeholder_rows = events.sparkSession.range(1).select(
        explode(lit(list(feeds))).alias("feed")
    )
    delay_stats = (
        struct(
            lit(delay).alias("delay_seconds"),
            count("ts").alias("row_count"),
            count_if(col("clock") > shift_timestamp("ts", delay * SECOND)).alias(
                "late_rows"
            ),
        )
        for delay in delays
    )
    return (
        union_all([with_max_event_time(events, "feed"), placeholder_rows])
        .groupBy("feed")
        .agg(array(*delay_stats).alias("profile"))
        .select("feed", inline("profile"))
    )


def event_time_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly page views assuming ascending event time, and the views dropped as a result."""
    behavior = USER_BEHAVIOR.read(spark, data_dir).select("seq", "ts", "behavior")
    return count_dropped_views(with_max_event_time(behavior))


def late_tolerant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL window counts affected by late or dropped requests."""
    requests = checkpoint_dataframe(
        read_requests(spark, data_dir).select("seq", "ts", "url")
    )
    spans = count_spans_by_lateness(
        with_max_event_time(requests),
        URL_LEADERBOARD.windows,
        LOG_WATERMARK_DELAY,
        LOG_ALLOWED_LATENESS,
    )
    return count_revised_windows(spans, URL_LEADERBOARD.windows)


def feed_disorder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per feed that each candidate delay would drop, for tuning the jobs' watermarks."""
    feeds = (USER_BEHAVIOR, LOGINS, AD_CLICKS, ORDER_EVENTS)
    return profile_lateness({feed.name: feed.read(spark, data_dir) for feed in feeds})


def _explode_window_counts(runs: DataFrame, windows: SlidingWindows) -> DataFrame:
    return explode_windows(runs, windows).select(
        "window_end",
        "url",
        col("on_time").alias("first_count"),
        (col("on_time") + col("late")).alias("final_count"),
        "dropped",
    )
