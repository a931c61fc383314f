"""Unique visitor counts and retention metrics."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    zeroifnull,
)

from tillstream.functions.slots import NUM_SLOTS, visitor_slot
from tillstream.functions.times import (
    HOUR,
    MINUTE,
    to_local_date,
    floor_div,
    period_end,
)
from tillstream.operators.ordered import ordered_scan, sum_before
from tillstream.operators.rows import union_all
from tillstream.operators.sliding import (
    SlidingWindows,
    explode_windows,
    count_event_spans,
    merge_spans_into_runs,
    sum_spans_with_distinct,
)
from tillstream.operators.tumbling import assign_windows, tumbling_aggregate
from tillstream.plans.traffic import select_page_views
from tillstream.session import checkpoint_dataframe
from tillstream.sources.feeds import USER_BEHAVIOR

VISITOR_WINDOWS = SlidingWindows(HOUR, 5 * MINUTE)
BITMAP_SCHEMA = "window_end timestamp, word bigint, bits bigint"

_WORD_BITS = 64
# 2^14 registers take 16 KB and give a standard error of 0.8 percent.
_SKETCH_PRECISION = 14


def count_visitors(views: DataFrame, window: timedelta = HOUR) -> DataFrame:
    """Return the exact distinct user count per window for a batch or streaming DataFrame."""
    counts = tumbling_aggregate(views, window, distinct={"visitors": col("user_id")})
    return counts.select("window_end", "visitors")


def build_visitor_sketch() -> Column:
    """Aggregate user IDs into a HyperLogLog sketch that can be stored and merged."""
    return hll_sketch_agg("user_id", _SKETCH_PRECISION)


def estimate_visitors(
    views: DataFrame, window: timedelta = HOUR, views_per_row: Column | int = 1
) -> DataFrame:
    """Return exact page views and approximate unique visitors per window.

    Each input row counts as ``views_per_row`` page views.
    """
    estimate = hll_sketch_estimate(build_visitor_sketch()).alias("visitors_estimate")
    windowed, keys = assign_windows(views, window)
    counts = windowed.groupBy(keys).agg(
        F.sum(lit(views_per_row)).alias("page_views"), estimate
    )
    return counts.select("window_end", "page_views", "visitors_estimate")


def build_bitmaps(
    views: DataFrame, window: timedelta = HOUR, slots: int = NUM_SLOTS
) -> DataFrame:
    """Build a sparse bitmap of visitor slots per window, with one row per non-zero 64-bit word."""
    return merge_bitmaps(_assign_bitmap_positions(views, window, slots))


def merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.groupBy("window_end", "word").agg(bit_or("bits").alias("bits"))


def count_bitmap_visitors(bitmaps: DataFrame) -> DataFrame:
    """Count the set bits per window as ``visitors``. Users whose slots collide count once."""
    visitors = F.sum(bit_count("bits")).alias("visitors")
    return merge_bitmaps(bitmaps).groupBy("window_end").agg(visitors)


def count_running_visitors(
    views: DataFrame,
    window: timedelta = HOUR,
    slots: int = NUM_SLOTS,
    prior_bitmaps: DataFrame | None = None,
) -> DataFrame:
    """Return the running count of distinct slots per window after each view, in arrival order.

    ``prior_bitmaps`` holds the bitmaps from earlier batches. Each slot's first view becomes a
    separate row that increments the count, which avoids a skewed join on high-volume users.
    """
    first_views = (
        _assign_bitmap_positions(views, window, slots)
        .groupBy("window_end", "word", "bits")
        .agg(F.min("seq").alias("seq"), lit(1).alias("added"))
    )
    if prior_bitmaps is not None:
        known_bits = merge_bitmaps(prior_bitmaps).withColumnRenamed("bits", "known")
        is_new = zeroifnull("known").bitwiseAND(col("bits")) == 0
        first_views = first_views.join(
            known_bits, ["window_end", "word"], "left"
        ).filter(is_new)
        first_views = union_all(
            [
                first_views,
                count_bitmap_visitors(prior_bitmaps).withColumnRenamed(
                    "visitors", "added"
                ),
            ]
        )

    increments = checkpoint_dataframe(first_views.select("window_end", "seq", "added"))
    view_events = views.select(period_end("ts", window).alias("window_end"), "seq")
    timeline = union_all([increments, view_events]).withColumn(
        "is_view", col("added").isNull()
    )
    running_counts = ordered_scan(
        timeline,
        ["window_end"],
        ["seq", "is_view"],
        visitors_so_far=sum_before(col("added")),
    )
    return running_counts.filter("is_view").select(
        "seq", "window_end", "visitors_so_far"
    )


def count_sliding_visitors(user_spans: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Count page views and exact unique visitors per sliding window from per-user view spans."""
    spans = sum_spans_with_distinct(user_spans, [], ["count"], "user_id", "visitors")
    counts = explode_windows(
        merge_spans_into_runs(spans, [], ["count", "visitors"]), windows
    )
    return counts.select("window_end", col("count").alias("page_views"), "visitors")


def compute_retention(views: DataFrame) -> DataFrame:
    """Compute retention per cohort and day offset, with cohorts based on each user's first day."""
    day_offset = datediff("day", "cohort_day").alias("day_offset")
    return (
        views.select("user_id", to_local_date("ts").alias("day"))
        .distinct()
        .withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
        .groupBy("cohort_day", day_offset)
        .agg(count("*").alias("visitors"))
        .withColumn(
            "cohort_size", F.max("visitors").over(Window.partitionBy("cohort_day"))
        )
        .withColumn("retention", col("visitors") / col("cohort_size"))
    )


def running_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running unique visitor count for the hour after each page view."""
    return count_running_visitors(
        select_page_views(USER_BEHAVIOR.read(spark, data_dir), "user_id")
    )


def sliding_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views and exact unique visitors in one-hour windows sliding every five minutes."""
    views = select_page_views(USER_BEHAVIOR.read(spark, data_dir))
    return count_sliding_visitors(
        count_event_spans(views, VISITOR_WINDOWS, ["user_id"]), VISITOR_WINDOWS
    )


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each daily cohort of first-time visitors."""
    return compute_retention(
        select_page_views(USER_BEHAVIOR.read(spark, data_dir), "user_id")
    )


def _assign_bitmap_positions(
    views: DataFrame, window: timedelta, slots: int
) -> DataFrame:
    slot = col("slot")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), (slot % _WORD_BITS).cast("int")
    )
    return views.withColumn("slot", visitor_slot(col("user_id"), slots)).withColumns(
        {
            "window_end": period_end("ts", window),
            "word": floor_div(slot, _WORD_BITS),
            "bits": bit_mask,
        }
    )
