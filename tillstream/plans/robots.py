"""Detect and filter bot traffic based on each user's active hours per day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    lit,
    pmod,
    when,
)

from tillstream.functions.times import HOUR, bucket, to_local_date, period_end
from tillstream.operators.joins import lookup_join
from tillstream.operators.rows import get_schema_ddl
from tillstream.plans.traffic import select_page_views
from tillstream.session import checkpoint_dataframe, new_work_dir
from tillstream.sources.daily_table import DailyTable
from tillstream.sources.feeds import USER_BEHAVIOR

BOT_MIN_ACTIVE_HOURS = 20

_USER_DAY_KEYS = ["user_id", "event_day"]


def find_automated_users(
    events: DataFrame, active_hours: int = BOT_MIN_ACTIVE_HOURS
) -> DataFrame:
    """Return (user, UTC day) pairs with page views in at least ``active_hours`` distinct hours."""
    hour = pmod(bucket("ts", HOUR), lit(24)).cast("int")
    hour_bitmask = bit_or(call_function("shiftleft", lit(1), hour))
    return (
        select_page_views(events, "user_id")
        .groupBy("user_id", to_local_date("ts").alias("event_day"))
        .agg(bit_count(hour_bitmask).alias("active_hours"))
        .filter(col("active_hours") >= active_hours)
    )


def drop_automated(events: DataFrame, automated_users: DataFrame) -> DataFrame:
    """Add ``event_day`` and drop each user's events on days they were flagged as automated."""
    dated_events = events.withColumn("event_day", to_local_date("ts"))
    return lookup_join(
        dated_events, automated_users, _USER_DAY_KEYS, "left_anti"
    ).select(dated_events.columns)


def summarize_bot_traffic(events: DataFrame, automated_users: DataFrame) -> DataFrame:
    """Count hourly human and automated page views and visitors. Anonymous views count as human."""
    views_by_user_hour = select_page_views(events).groupBy(
        period_end("ts", HOUR).alias("window_end"),
        to_local_date("ts").alias("event_day"),
        "user_id",
    )
    is_human = col("active_hours").isNull()
    view_count = col("count")
    return (
        lookup_join(views_by_user_hour.count(), automated_users, _USER_DAY_KEYS, "left")
        .groupBy("window_end")
        .agg(
            F.sum(when(is_human, view_count).otherwise(0)).alias("human_views"),
            F.sum(when(is_human, 0).otherwise(view_count)).alias("automated_views"),
            count(when(is_human, col("user_id"))).alias("human_visitors"),
            count("active_hours").alias("automated_visitors"),
        )
    )


def exclude_automated_visitors(
    spark: SparkSession,
    data_dir: str,
    *,
    active_hours: int = BOT_MIN_ACTIVE_HOURS,
    store_dir: str | None = None,
) -> DataFrame:
    """Filter out bot accounts and return an hourly breakdown of human and automated traffic.

    Writes the flagged users to ``automated_users`` and the filtered feed to ``clean``, both
    partitioned by day. A rerun overwrites the partitions that its input covers.
    """
    events = USER_BEHAVIOR.read(spark, data_dir)
    automated_users = checkpoint_dataframe(find_automated_users(events, active_hours))
    input_days = events.select(to_local_date("ts").alias("event_day"))
    output_dir = store_dir or new_work_dir(spark, "automated_visitors")
    outputs = {
        "automated_users": automated_users,
        "clean": drop_automated(events, automated_users),
    }
    for name, df in outputs.items():
        DailyTable(
            spark, f"{output_dir}/{name}", get_schema_ddl(df), "event_day"
        ).replace_days(df, input_days)
    return summarize_bot_traffic(events, automated_users)
