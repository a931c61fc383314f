"""Streaming upserts of newly landed lines into keyed tables initialized from a feed's history.

Each merge appends new versions of only the affected keys, as one atomic batch, so a retried or
interrupted merge never double-counts.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, max_by, when

from tillstream.functions.fields import all_not_null
from tillstream.functions.times import HOUR, period_end
from tillstream.operators.rows import union_all
from tillstream.plans.orders import (
    ORDER_SCHEMA,
    PAYMENT_TIMEOUT,
    classify_orders,
    summarize_orders,
)
from tillstream.plans.traffic import select_page_views
from tillstream.sources.batch_log import INITIAL_LOAD_BATCH_ID
from tillstream.sources.feeds import LANDING_LINES, ORDER_EVENTS, USER_BEHAVIOR, Feed
from tillstream.sources.lines import accepted, parse_csv, rejected
from tillstream.streaming.inputs import stream_landed_lines
from tillstream.streaming.job import Source, StreamJob

_TRAFFIC_SCHEMA = "window_end timestamp, page_views bigint, visitors bigint"


def run_upsert_window_counts(
    job: StreamJob, history_path: str, source: Source, *, window: timedelta = HOUR
) -> DataFrame:
    """Upsert page view and visitor counts into ``traffic``, a table keyed by window end.

    Distinct visitor counts are not additive across batches, so the state store holds each window's
    users. In the result, ``change`` marks each window as inserted, updated or unchanged relative
    to the initial load.
    """
    traffic = job.output("traffic", _TRAFFIC_SCHEMA)

    def aggregate_traffic(behavior: DataFrame, *extra_aggs: Column) -> DataFrame:
        views = select_page_views(behavior).withColumn(
            "window_end", period_end("ts", window)
        )
        visitors = views.select(
            "window_end", col("user_id").alias("visitor")
        ).dropDuplicates()
        count_aggs = count("ts").alias("page_views"), count("visitor").alias("visitors")
        return (
            union_all([views, visitors])
            .groupBy("window_end")
            .agg(*count_aggs, *extra_aggs)
        )

    history_df, events = _read_history_and_stream(
        job, USER_BEHAVIOR, history_path, source
    )
    traffic.append(aggregate_traffic(history_df), INITIAL_LOAD_BATCH_ID)
    updates_df = aggregate_traffic(
        events, bool_or("is_landed").alias("is_touched")
    ).filter("is_touched")
    job.each_release("merge", updates_df, traffic.append, "update")
    job.run(window=window)
    change_type = (
        when(F.max("batch_id") == INITIAL_LOAD_BATCH_ID, "unchanged")
        .when(F.min("batch_id") == INITIAL_LOAD_BATCH_ID, "updated")
        .otherwise("inserted")
    )
    latest_counts = (
        max_by(name, "batch_id").alias(name) for name in ("page_views", "visitors")
    )
    return (
        traffic.history()
        .groupBy("window_end")
        .agg(*latest_counts, change_type.alias("change"))
    )


def run_upsert_order_status(
    job: StreamJob,
    history_path: str,
    source: Source,
    *,
    timeout: timedelta = PAYMENT_TIMEOUT,
) -> DataFrame:
    """Upsert each order's payment status into ``status``, a table keyed by order ID.

    The state store holds each order's earliest create and pay events, so a batch looks up only its
    own orders. In the result, ``previous_status`` is the status from the initial load.
    """
    status = job.output("status", f"{ORDER_SCHEMA}, status string")
    is_valid = all_not_null("order_id", "ts")
    history_df, events = _read_history_and_stream(
        job, ORDER_EVENTS, history_path, source
    )
    status.append(
        classify_orders(summarize_orders(history_df.filter(is_valid)), timeout),
        INITIAL_LOAD_BATCH_ID,
    )
    orders = summarize_orders(
        events.filter(is_valid), bool_or("is_landed").alias("is_touched")
    )
    updates_df = classify_orders(orders.filter("is_touched"), timeout)
    job.each_release("merge", updates_df, status.append, "update")
    job.run(limit=timeout)
    initial_df = status.batch(INITIAL_LOAD_BATCH_ID).select(
        "order_id", col("status").alias("previous_status")
    )
    return status.latest("order_id").join(initial_df, "order_id", "left")


def upsert_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly page views and visitors after upserting landed lines, including late events."""
    job = StreamJob.replay(spark, "upsert_window_counts")
    return run_upsert_window_counts(
        job, USER_BEHAVIOR.path(data_dir), LANDING_LINES.path(data_dir)
    )


def upsert_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's status before and after upserting the landed lines."""
    job = StreamJob.replay(spark, "upsert_order_status")
    return run_upsert_order_status(
        job, ORDER_EVENTS.path(data_dir), LANDING_LINES.path(data_dir)
    )


def _read_history_and_stream(
    job: StreamJob, feed: Feed, history_path: str, source: Source
) -> tuple[DataFrame, DataFrame]:
    """Return the history as a static DataFrame, and a stream of both historical and new rows.

    New rows are flagged with ``is_landed``.
    """
    parsed_df = parse_csv(stream_landed_lines(job, source, feed), feed)
    job.append(f"rejected/{feed.name}", rejected(parsed_df).drop(*feed.fields))
    landed_df = accepted(parsed_df).withColumn("is_landed", lit(True))
    history_df = job.spark.read.schema(feed.schema).parquet(history_path)
    return history_df, union_all([landed_df, job.table(history_path, feed.schema)])
