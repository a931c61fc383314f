"""Streaming jobs that handle out-of-order and duplicate records."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, least, unix_micros

from tillstream.functions.times import HOUR, shift_timestamp
from tillstream.operators.event_time import with_max_event_time
from tillstream.operators.sliding import SlidingWindows
from tillstream.plans.lateness import (
    LATENESS_SPAN_SCHEMA,
    LOG_WATERMARK_DELAY,
    LOG_ALLOWED_LATENESS,
    count_changed_windows,
    count_dropped_views,
    mark_late_rows,
    count_spans_by_lateness,
)
from tillstream.plans.leaderboards import URL_LEADERBOARD
from tillstream.session import checkpoint_dataframe
from tillstream.sources.feeds import LOGINS, USER_BEHAVIOR, Feed
from tillstream.streaming.carried import EventTimeTracker
from tillstream.streaming.inputs import stream_feed, stream_requests
from tillstream.streaming.job import Source, StreamJob
from tillstream.streaming.logins import LOGIN_WATERMARK_DELAY

_DROPPED_VIEWS_SCHEMA = (
    "window_end timestamp, counted bigint, dropped bigint, out_of_order bigint"
)
_REVISED_COUNTS_SCHEMA = "window_end timestamp, url string, first_count bigint, final_count bigint, dropped bigint"


def run_event_time_bounded_disorder(
    job: StreamJob,
    source: Source,
    *,
    feed: Feed = LOGINS,
    bound: timedelta = LOGIN_WATERMARK_DELAY,
) -> DataFrame:
    """Split a feed into ``on_time`` and ``late`` rows, so that late rows can be replayed.

    A row is late if it is more than ``bound`` behind the maximum event time seen before it.
    """
    tracker = EventTimeTracker(job)
    on_time = job.output("on_time", feed.schema)
    late = job.output("late", f"{feed.schema}, watermark timestamp")

    def split_batch(batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = checkpoint_dataframe(
            mark_late_rows(tracker.stamp(batch_df, batch_id), bound)
        )
        on_time.append(flagged_df.filter(~col("is_late")), batch_id)
        late.append(flagged_df.filter("is_late"), batch_id)

    job.each_batch("split", stream_feed(job, feed, source, ["ts", "seq"]), split_batch)
    job.run(feed=feed.name)
    return late.read()


def run_event_time_ascending(
    job: StreamJob, source: Source, *, window: timedelta = HOUR
) -> DataFrame:
    """Append to ``views`` how many page views per batch a zero-delay watermark would drop."""
    tracker = EventTimeTracker(job)
    views = job.output("views", _DROPPED_VIEWS_SCHEMA)

    def write_view_counts(batch_df: DataFrame, batch_id: int) -> None:
        views.append(
            count_dropped_views(tracker.stamp(batch_df, batch_id), window), batch_id
        )

    behavior_df = stream_feed(job, USER_BEHAVIOR, source, ["ts", "seq"])
    job.each_batch(
        "views", behavior_df.select("seq", "ts", "behavior"), write_view_counts
    )
    job.run(window=window)
    totals = (
        F.sum(name).alias(name) for name in ("counted", "dropped", "out_of_order")
    )
    return views.read().groupBy("window_end").agg(*totals)


def run_late_tolerant_counts(
    job: StreamJob,
    source: Source,
    *,
    window: timedelta = URL_LEADERBOARD.windows.length,
    slide: timedelta = URL_LEADERBOARD.windows.slide,
    disorder: timedelta = LOG_WATERMARK_DELAY,
    lateness: timedelta = LOG_ALLOWED_LATENESS,
    zone: str = "UTC",
) -> DataFrame:
    """Upsert windowed request counts into ``counts``, a table keyed by window end and URL.

    A window first fires ``disorder`` after its end. Requests that arrive within a further
    ``lateness`` update its ``final_count``, and later ones are counted in ``dropped``.
    Returns the rows that were revised.
    """
    windows = SlidingWindows(window, slide)
    tracker = EventTimeTracker(job)
    lateness_spans = job.state("fates", LATENESS_SPAN_SCHEMA)
    counts = job.output("counts", _REVISED_COUNTS_SCHEMA)

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint_dataframe(batch_df)
        previous_max, current_max = tracker.advance(batch_df, batch_id)
        with_max_time_df = with_max_event_time(
            batch_df.filter(col("url").isNotNull()), since=previous_max
        )
        lateness_spans.append(
            count_spans_by_lateness(with_max_time_df, windows, disorder, lateness),
            batch_id,
        )

        new_spans_df = lateness_spans.batch(batch_id)
        watermark_range = shift_timestamp(previous_max, -disorder), shift_timestamp(
            current_max, -disorder
        )
        earliest_start = windows.start(
            least(F.min("first_window"), windows.first(watermark_range[0]))
        )
        start_micros = new_spans_df.agg(unix_micros(earliest_start)).first()[0]
        previous_spans_df = lateness_spans.batches(
            tracker.batches_from(start_micros, batch_id)[:-1]
        )
        counts.append(
            count_changed_windows(
                new_spans_df, previous_spans_df, windows, watermark_range
            ),
            batch_id,
        )

    requests_df = stream_requests(job, source, zone, numbered=True)
    job.each_batch(
        "counts", job.with_end(requests_df.select("seq", "ts", "url")), update_counts
    )
    job.run(window=window, slide=slide, disorder=disorder, lateness=lateness)
    was_revised = col("final_count") + col("dropped") > col("first_count")
    return counts.latest("window_end", "url").filter(was_revised)


def run_drop_resent_events(
    job: StreamJob, source: Source, *, feed: Feed = USER_BEHAVIOR
) -> DataFrame:
    """Deduplicate a feed into ``clean``, keeping the first copy however late duplicates arrive.

    The state store holds one entry per distinct record, and each batch looks up only its own keys.
    A record is new if it was first and last seen in the same batch.
    """
    clean = job.output("clean", feed.schema)
    deduplicated_df = (
        stream_feed(job, feed, source, ["ts", "seq"])
        .withColumn("batch_time", current_timestamp())
        .groupBy(*feed.fields)
        .agg(
            F.min("seq").alias("seq"),
            (F.min("batch_time") == F.max("batch_time")).alias("new"),
        )
    )
    job.each_release("clean", deduplicated_df.filter("new"), clean.append, "update")
    job.run(feed=feed.name)
    return clean.read()


def event_time_bounded_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logins that arrive more than five seconds late, with the watermark they missed."""
    job = StreamJob.replay(spark, "event_time_bounded_disorder")
    return run_event_time_bounded_disorder(job, LOGINS.path(data_dir))


def drop_resent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user behaviour feed without the duplicate records that collectors resent."""
    job = StreamJob.replay(spark, "drop_resent_events")
    return run_drop_resent_events(job, USER_BEHAVIOR.path(data_dir))
