"""Live counts of app marketing events."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillstream.operators.sliding import SlidingWindows
from tillstream.plans.marketing import MARKETING_WINDOWS, UNINSTALL
from tillstream.plans.traffic import has_behavior
from tillstream.sources.feeds import MARKETING_EVENTS
from tillstream.streaming.gate import DEFAULT_WATERMARK_DELAY
from tillstream.streaming.inputs import stream_feed
from tillstream.streaming.job import Source, StreamJob
from tillstream.streaming.settled import make_count_handler, foreach_closed_window

_COUNT_SCHEMA = (
    "window_start timestamp, window_end timestamp, channel string, behavior string, "
    "event_count bigint"
)
# Placeholder channel and behavior values for the overall total.
_TOTAL_LABELS = {"channel": "app marketing", "behavior": "total"}


def run_marketing_by_channel(
    job: StreamJob,
    source: Source,
    *,
    window: timedelta = MARKETING_WINDOWS.length,
    slide: timedelta = MARKETING_WINDOWS.slide,
    excluded: Sequence[str] = (UNINSTALL,),
    delay: timedelta = DEFAULT_WATERMARK_DELAY,
) -> DataFrame:
    """Write each closed window's event count per channel and behavior to ``counts``."""
    keys = ["channel", "behavior"]
    events = stream_feed(job, MARKETING_EVENTS, source, [*keys, "ts"])
    return _publish_counts(
        job, events, keys, SlidingWindows(window, slide), excluded, delay
    )


def run_marketing_total(
    job: StreamJob,
    source: Source,
    *,
    window: timedelta = MARKETING_WINDOWS.length,
    slide: timedelta = MARKETING_WINDOWS.slide,
    excluded: Sequence[str] = (UNINSTALL,),
    delay: timedelta = DEFAULT_WATERMARK_DELAY,
) -> DataFrame:
    """Write each closed window's total event count to ``counts``."""
    events = stream_feed(job, MARKETING_EVENTS, source, ["behavior", "ts"])
    return _publish_counts(
        job, events, [], SlidingWindows(window, slide), excluded, delay
    )


def marketing_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-uninstall events per channel and behavior over the past hour, every ten seconds."""
    job = StreamJob.replay(spark, "marketing_by_channel")
    return run_marketing_by_channel(job, MARKETING_EVENTS.path(data_dir))


def marketing_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all marketing events except uninstalls over the past hour, every ten seconds."""
    job = StreamJob.replay(spark, "marketing_total")
    return run_marketing_total(job, MARKETING_EVENTS.path(data_dir))


def _publish_counts(
    job: StreamJob,
    events: DataFrame,
    keys: Sequence[str],
    windows: SlidingWindows,
    excluded: Sequence[str],
    delay: timedelta,
) -> DataFrame:
    counts = job.output("counts", _COUNT_SCHEMA)
    labels = {
        name: lit(label) for name, label in _TOTAL_LABELS.items() if name not in keys
    }
    write_counts = make_count_handler(
        counts, windows, {"event_count": col("count"), **labels}
    )
    foreach_closed_window(
        job,
        MARKETING_EVENTS,
        events,
        windows,
        delay,
        write_counts,
        keys=keys,
        wanted=~has_behavior(*excluded),
    )
    job.run(window=windows.length, slide=windows.slide)
    return counts.read()
