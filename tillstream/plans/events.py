"""Tumbling and sliding window aggregations over the application events table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream.functions.fields import finite_or_null, all_not_null
from tillstream.functions.times import HOUR, MINUTE
from tillstream.operators.sliding import SlidingWindows, count_sliding
from tillstream.operators.tumbling import tumbling_aggregate
from tillstream.sources.feeds import EVENTS


def tumbling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count, distinct users and sum of finite values per hour and event type."""
    events = EVENTS.read(spark, data_dir).filter(all_not_null("ts", "event_type"))
    hourly = tumbling_aggregate(
        events,
        HOUR,
        ["event_type"],
        sums={"value_sum": finite_or_null(col("value"))},
        distinct={"users": col("user_id")},
    )
    return hourly.select(
        "window_start", "window_end", "event_type", "event_count", "users", "value_sum"
    )


def sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per type in 25-minute windows sliding every 10 minutes.

    This covers the case where the window length is not a multiple of the slide.
    """
    events = EVENTS.read(spark, data_dir).filter(all_not_null("ts", "event_type"))
    counts = count_sliding(
        events, SlidingWindows(25 * MINUTE, 10 * MINUTE), ["event_type"]
    )
    return counts.select(
        "window_start", "window_end", "event_type", col("count").alias("event_count")
    )
