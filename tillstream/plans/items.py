"""Item view counts, rankings and trends."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    inline,
    lag,
    lit,
    when,
)

from tillstream.functions.times import (
    HOUR,
    bucket,
    to_local_date,
    period_end,
    shift_timestamp,
)
from tillstream.operators.ranking import top_n_per_group
from tillstream.operators.sliding import count_sliding
from tillstream.plans.leaderboards import ITEM_LEADERBOARD
from tillstream.plans.traffic import select_page_views
from tillstream.sources.feeds import USER_BEHAVIOR


def find_streaks(ranking: DataFrame, slide: timedelta) -> DataFrame:
    """Find each item's streaks of consecutive windows on the leaderboard (gaps and islands)."""
    row_number = F.row_number().over(
        Window.partitionBy("item_id").orderBy("window_end")
    )
    return (
        ranking.withColumn("windows_missed", bucket("window_end", slide) - row_number)
        .groupBy("item_id", "windows_missed")
        .agg(
            F.min("window_end").alias("first_window_end"),
            F.max("window_end").alias("last_window_end"),
            count("*").alias("window_count"),
            F.min("rank").alias("best_rank"),
            F.max("view_count").alias("peak_views"),
        )
        .drop("windows_missed")
    )


def rank_by_gain(
    views: DataFrame, window: timedelta = HOUR, top_n: int = 10
) -> DataFrame:
    """Rank each window's items by their increase in views over the immediately preceding window."""
    window_spec = Window.partitionBy("item_id").orderBy("window_end")
    is_consecutive = lag("window_end").over(window_spec) == shift_timestamp(
        "window_end", -window
    )
    previous_count = when(
        is_consecutive, lag("view_count").over(window_spec)
    ).otherwise(0)
    gains = (
        views.groupBy(period_end("ts", window).alias("window_end"), "item_id")
        .agg(count("*").alias("view_count"))
        .withColumn("previous_count", previous_count)
        .withColumn("gain", col("view_count") - col("previous_count"))
        .filter(col("gain") > 0)
    )
    ranked = top_n_per_group(gains, ["window_end"], [desc("gain"), "item_id"], top_n)
    return ranked.select(
        "window_end", "rank", "item_id", "view_count", "previous_count", "gain"
    )


def find_heavy_hitters(views: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find items with at least ``min_share`` of a day's views, using a daily frequent-items sketch.

    Only sketches are shuffled, regardless of item cardinality. They are sized to keep the error
    under a quarter of ``min_share``, so a threshold at three quarters of it includes every item
    that reaches ``min_share`` and excludes every item below half of it.
    """
    threshold = 0.75 * min_share
    k = lit(int(2 / min_share))
    max_items_tracked = lit(int(40 / min_share))
    frequent_items = call_function("approx_top_k", col("item_id"), k, max_items_tracked)
    return (
        views.groupBy(to_local_date("ts").alias("view_day"))
        .agg(count("*").alias("day_views"), frequent_items.alias("frequent"))
        .select(
            "view_day",
            inline("frequent").alias("item_id", "views_estimate"),
            "day_views",
        )
        .filter(col("views_estimate") >= threshold * col("day_views"))
    )


def item_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per item in one-hour windows sliding every five minutes."""
    counts = count_sliding(
        _read_item_views(spark, data_dir), ITEM_LEADERBOARD.windows, ["item_id"]
    )
    return counts.select("window_end", "item_id", col("count").alias("view_count"))


def hot_items_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's three most viewed items in one-hour windows sliding every five minutes."""
    return ITEM_LEADERBOARD.rank(
        _read_item_views(spark, data_dir, "category_id"), within=["category_id"]
    )


def leaderboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each window's three most viewed items as a text report."""
    return ITEM_LEADERBOARD.render(
        ITEM_LEADERBOARD.rank(_read_item_views(spark, data_dir))
    )


def leaderboard_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, length and best rank of each item's streaks in the top three."""
    return find_streaks(
        ITEM_LEADERBOARD.rank(_read_item_views(spark, data_dir)),
        ITEM_LEADERBOARD.windows.slide,
    )


def rising_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's ten fastest-growing items, which steady best sellers would otherwise outrank."""
    return rank_by_gain(_read_item_views(spark, data_dir))


def heavy_hitter_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items with approximately one percent or more of a day's page views."""
    return find_heavy_hitters(_read_item_views(spark, data_dir))


def _read_item_views(
    spark: SparkSession, data_dir: str, *required_cols: str
) -> DataFrame:
    return select_page_views(
        USER_BEHAVIOR.read(spark, data_dir), "item_id", *required_cols
    )
