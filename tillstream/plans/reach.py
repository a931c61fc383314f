"""Multi-day visitor metrics computed from stored sketches and Bloom filters instead of raw events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    greatest,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from tillstream.functions.times import to_local_date
from tillstream.operators.bloom import FILTER_SCHEMA, flag_new_members
from tillstream.plans.traffic import select_page_views
from tillstream.plans.visitors import build_visitor_sketch
from tillstream.session import new_work_dir
from tillstream.sources.daily_table import DailyTable
from tillstream.sources.feeds import USER_BEHAVIOR


def write_daily_sketches(views: DataFrame, table_path: str) -> None:
    """Write one HLL visitor sketch per category and day, overwriting only the days in ``views``."""
    grouped = views.groupBy("category_id", to_local_date("ts").alias("view_day"))
    _get_sketch_table(views.sparkSession, table_path).replace_days(
        grouped.agg(build_visitor_sketch().alias("sketch"))
    )


def estimate_reach(spark: SparkSession, table_path: str) -> DataFrame:
    """Estimate daily and trailing seven-day unique visitors per category for each stored day."""
    day_offset = col("days_later")
    daily_estimate = hll_sketch_estimate(when(day_offset == 0, col("sketch")))
    return (
        _get_sketch_table(spark, table_path)
        .read()
        .withColumn("days_later", explode(lit(list(range(7)))))
        .groupBy("category_id", date_add("view_day", day_offset).alias("view_day"))
        .agg(
            F.max(daily_estimate).alias("day_visitors"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("week_visitors"),
        )
        .filter(col("day_visitors").isNotNull())
    )


def count_new_visitors(
    views: DataFrame, table_path: str, since: date | None = None
) -> DataFrame:
    """Count exact daily visitors and estimate how many are new using a Bloom filter.

    The filter is stored in the partition for the last day it covers. For an incremental run, pass
    only the new views, with their first day as ``since``. The run resumes from the latest filter
    before that day. Late-arriving views from earlier days are added to the filter, but those days
    are not reported again.
    """
    user_days = views.select(
        "user_id", to_local_date("ts").alias("view_day")
    ).distinct()
    filter_table = DailyTable(
        views.sparkSession, table_path, f"{FILTER_SCHEMA}, through date", "through"
    )
    previous_filter = _load_previous_bloom_filter(filter_table.read(), since)
    flagged, updated_filter = flag_new_members(
        user_days, "user_id", "view_day", previous_filter
    )

    last_day = flagged.agg(greatest(F.max("view_day"), lit(since))).scalar()
    filter_table.replace_days(updated_filter.withColumn("through", last_day))
    if since:
        flagged = flagged.filter(col("view_day") >= since)
    return flagged.groupBy("view_day").agg(
        count("*").alias("visitors"), count_if("is_new").alias("new_estimate")
    )


def visitor_sketch_rollup(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Write daily sketches, then use them to estimate daily and trailing seven-day reach per category."""
    views = select_page_views(
        USER_BEHAVIOR.read(spark, data_dir), "user_id", "category_id"
    )
    table_path = store_dir or new_work_dir(spark, "visitor_sketches")
    write_daily_sketches(views, table_path)
    return estimate_reach(spark, table_path)


def new_visitors_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Estimate daily first-time visitors. Bloom filter false positives can cause a slight undercount.

    If ``since`` is set, resume from the filter that earlier runs saved in ``store_dir``.
    """
    views = select_page_views(USER_BEHAVIOR.read(spark, data_dir), "user_id")
    return count_new_visitors(
        views, store_dir or new_work_dir(spark, "visitors_seen"), since
    )


def _get_sketch_table(spark: SparkSession, table_path: str) -> DailyTable:
    return DailyTable(
        spark, table_path, "category_id int, sketch binary, view_day date", "view_day"
    )


def _load_previous_bloom_filter(filters: DataFrame, day: date | None) -> DataFrame:
    """Return the latest stored filter that ends before ``day``, or an empty one if ``day`` is None."""
    through_day = col("through")
    latest_day = (
        filters.filter(through_day < lit(day)).agg(F.max(through_day)).first()[0]
    )
    return filters.filter(through_day == lit(latest_day)).drop("through")
