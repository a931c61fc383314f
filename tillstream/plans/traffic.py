"""Site-wide page view metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, posexplode, when

from tillstream.functions.fields import all_not_null
from tillstream.functions.times import DAY, HOUR, period_start, week_start
from tillstream.operators.rows import to_key_value, union_all
from tillstream.sources.feeds import USER_BEHAVIOR

# Behavior feed labels for page view, save, add-to-cart and purchase events.
VIEW, SAVE, CART, BUY = "pv", "fav", "cart", "buy"


def has_behavior(*behaviors: str) -> Column:
    """Return whether ``behavior`` exactly matches one of the given labels."""
    return col("behavior").isin(*behaviors)


def select_page_views(events: DataFrame, *required_cols: str) -> DataFrame:
    """Return page views where ``ts`` and all ``required_cols`` are non-null."""
    return events.filter(has_behavior(VIEW) & all_not_null("ts", *required_cols))


def roll_up_traffic(views: DataFrame) -> DataFrame:
    """Count page views and exact distinct visitors and items per hour, day and week.

    Distinct counts are not additive, so each grain re-aggregates the distinct (period, id) pairs
    of the next finer grain. This way the raw events are read and shuffled only once.
    """
    ids = posexplode(array("user_id", "item_id")).alias("kind", "id")
    pairs = views.select(col("ts").alias("period_start"), ids, lit(1).alias("views"))
    period_starts = {
        "hour": period_start("period_start", HOUR),
        "day": period_start("period_start", DAY),
        "week": week_start("period_start"),
    }
    rollups = []
    for grain, start in period_starts.items():
        grouped = pairs.groupBy(start.alias("period_start"), "kind", "id")
        pairs = grouped.agg(F.sum("views").alias("views"))
        rollups.append(pairs.withColumn("grain", lit(grain)))

    is_user = col("kind") == 0
    return (
        union_all(rollups)
        .groupBy("grain", "period_start")
        .agg(
            F.sum(when(is_user, col("views"))).alias("page_views"),
            count_if(is_user & all_not_null("id")).alias("visitors"),
            count_if(~is_user & all_not_null("id")).alias("items_viewed"),
        )
    )


def filter_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the behavior feed's page views that have a timestamp, as input to the traffic jobs."""
    return select_page_views(USER_BEHAVIOR.read(spark, data_dir))


def project_key_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each page view to the key-value pair (``pv``, 1) for counters in an external system."""
    pairs = to_key_value(
        filter_page_views(spark, data_dir), ["behavior"], lit(1).cast("bigint")
    )
    return pairs.withColumn("key", col("key.behavior"))


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one dashboard table of page views, visitors and items viewed by hour, day and week."""
    return roll_up_traffic(filter_page_views(spark, data_dir))
