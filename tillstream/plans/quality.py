"""Data quality checks on the input feeds, to review before relying on daily metrics."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from tillstream.functions.fields import is_blank, all_not_null
from tillstream.operators.rows import union_all
from tillstream.sources.feeds import TYPED_FEEDS


def profile_feed_quality(df: DataFrame, feed_name: str) -> DataFrame:
    """Summarize a feed's nulls, blanks, duplicates and time range in one row, ignoring ``seq``."""
    records = df.drop("seq")
    blank_checks = (
        is_blank(column) for column, sql_type in records.dtypes if sql_type == "string"
    )

    def count_rows_matching_any(conditions: Iterable[Column]) -> Column:
        matches_any = reduce(operator.or_, conditions, lit(False))
        return zeroifnull(F.sum(when(matches_any, col("copies"))))

    row_count = zeroifnull(F.sum("copies"))
    return (
        records.groupBy(*records.columns)
        .agg(count("*").alias("copies"))
        .agg(
            lit(feed_name).alias("feed"),
            row_count.alias("row_count"),
            count_rows_matching_any([~all_not_null(*records.columns)]).alias(
                "null_rows"
            ),
            count_rows_matching_any(blank_checks).alias("blank_rows"),
            (row_count - count("*")).alias("repeated_rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values, duplicate rows and time coverage for the six typed feeds."""
    return union_all(
        profile_feed_quality(feed.read(spark, data_dir), feed.name)
        for feed in TYPED_FEEDS
    )
