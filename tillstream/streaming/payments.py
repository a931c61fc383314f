"""Streaming reconciliation of payments and receipts.

The watermark follows the slower feed. After a restart, it only advances once both feeds have
delivered new data.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, pmod

from tillstream.functions.fields import all_not_null
from tillstream.functions.times import MILLISECOND, shift_timestamp
from tillstream.operators.event_time import due_time
from tillstream.operators.joins import Interval, interval_join
from tillstream.operators.rows import repeat_rows, union_all
from tillstream.plans.payments import (
    MATCHED,
    MATCH_TOLERANCE,
    UNMATCHED_PAYMENTS,
    UNMATCHED_RECEIPTS,
    has_transaction_id,
    reconcile,
    to_payments,
    to_receipts,
)
from tillstream.sources.feeds import ORDER_EVENTS, RECEIPTS
from tillstream.streaming.gate import DEFAULT_WATERMARK_DELAY, WatermarkFilter
from tillstream.streaming.inputs import stream_feed
from tillstream.streaming.job import Source, StreamJob
from tillstream.streaming.settled import FinalizedBatch, foreach_finalized_batch

_PAYMENT_SCHEMA = "pay_seq bigint, order_id bigint, pay_ts timestamp"
_RECEIPT_SCHEMA = "pay_channel string, receipt_ts timestamp"
_OUTCOME_SCHEMAS = {
    MATCHED: f"tx_id string, {_PAYMENT_SCHEMA}, {_RECEIPT_SCHEMA}",
    UNMATCHED_PAYMENTS: f"tx_id string, {_PAYMENT_SCHEMA}",
    UNMATCHED_RECEIPTS: f"tx_id string, {_RECEIPT_SCHEMA}",
}


def run_reconcile_payments(
    job: StreamJob,
    orders: Source,
    receipts: Source,
    *,
    tolerance: timedelta = MATCH_TOLERANCE,
    delay: timedelta = DEFAULT_WATERMARK_DELAY,
) -> DataFrame:
    """Route payments and receipts to ``matched``, ``unmatchedPays`` and ``unmatchedReceipts``."""
    watermark_filters = _start_watermark_filters(job, orders, receipts, delay)
    outputs = {
        label: job.output(label, schema) for label, schema in _OUTCOME_SCHEMAS.items()
    }
    decided_at = {
        MATCHED: greatest("pay_ts", "receipt_ts"),
        UNMATCHED_PAYMENTS: shift_timestamp("pay_ts", tolerance),
        UNMATCHED_RECEIPTS: shift_timestamp("receipt_ts", tolerance),
    }

    def write_outcomes(batch: FinalizedBatch, batch_id: int) -> None:
        combined_df = batch.rows.drop("ts")
        payments_df = combined_df.filter(all_not_null("pay_ts")).drop(
            "pay_channel", "receipt_ts", "copies"
        )
        # Duplicate receipts are matched once, then expanded back to their original count.
        receipts_df = combined_df.filter(all_not_null("receipt_ts")).drop(
            "pay_seq", "order_id", "pay_ts"
        )
        for label, outcome_df in reconcile(payments_df, receipts_df, tolerance).items():
            finalized_df = outcome_df.filter(batch.holds(decided_at[label]))
            expanded_df = (
                finalized_df
                if label == UNMATCHED_PAYMENTS
                else repeat_rows(finalized_df, "copies")
            )
            outputs[label].append(expanded_df, batch_id)

    foreach_finalized_batch(job, watermark_filters, 2 * tolerance, write_outcomes)
    job.run(tolerance=tolerance)
    return union_all(
        output.read().select(lit(label).alias("label"), "*")
        for label, output in outputs.items()
    )


def run_payment_interval_join(
    job: StreamJob,
    orders: Source,
    receipts: Source,
    *,
    before: timedelta = MATCH_TOLERANCE,
    after: timedelta = MATCH_TOLERANCE,
    delay: timedelta = DEFAULT_WATERMARK_DELAY,
    salts: int = 4,
) -> DataFrame:
    """Join payments to receipts on transaction ID, appending to ``pairs`` as soon as both arrive.

    The receipt's timestamp must be between ``pay_ts - before`` and ``pay_ts + after``. To reduce
    skew, payments with the same ID and timestamp are salted across ``salts`` buckets, and receipts
    are replicated to every bucket.
    """

    def with_join_watermark(
        watermark_filter: WatermarkFilter, time_column: str
    ) -> DataFrame:
        df = watermark_filter.watermarked()
        # Shift by 1 ms: Spark would drop a row exactly at the watermark, which the filter accepts.
        due = due_time(shift_timestamp("ts", MILLISECOND), df)
        return (
            df.select("*", due)
            .drop("ts")
            .withColumnRenamed("due", f"{time_column}_mark")
        )

    payment_filter, receipt_filter = _start_watermark_filters(
        job, orders, receipts, delay, "event_type"
    )
    payments_df = with_join_watermark(payment_filter, "pay_ts")
    receipts_df = with_join_watermark(receipt_filter, "receipt_ts")
    joined_df = interval_join(
        receipts_df.withColumn("salt", explode(lit(list(range(salts))))),
        payments_df.withColumn("salt", pmod(F.hash("pay_seq"), lit(salts))),
        ["tx_id", "salt"],
        Interval("pay_ts", "receipt_ts", -before, after).mirrored(),
    )
    # Every pair already meets this bound on the watermarked columns. It lets Spark evict state.
    max_offset = max(abs(before), abs(after))
    pay_event_time = col("pay_ts_mark")
    bounded_df = joined_df.filter(
        col("receipt_ts_mark").between(
            pay_event_time - max_offset, pay_event_time + max_offset
        )
    )
    columns = [
        "tx_id",
        "pay_seq",
        "order_id",
        "event_type",
        "pay_ts",
        "pay_channel",
        "receipt_ts",
    ]
    pairs = job.append("pairs", bounded_df.select(columns))
    job.run(before=before, after=after, salts=salts)
    return pairs.read()


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches within five seconds and unmatched payments and receipts, by ``label``."""
    job = StreamJob.replay(spark, "reconcile_payments")
    return run_reconcile_payments(
        job, ORDER_EVENTS.path(data_dir), RECEIPTS.path(data_dir)
    )


def payment_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join payments to receipts with the same transaction ID within five seconds."""
    job = StreamJob.replay(spark, "payment_interval_join")
    return run_payment_interval_join(
        job, ORDER_EVENTS.path(data_dir), RECEIPTS.path(data_dir)
    )


def _start_watermark_filters(
    job: StreamJob,
    orders: Source,
    receipts: Source,
    delay: timedelta,
    *extra_columns: str,
) -> list[WatermarkFilter]:
    def prepare_payments(df: DataFrame) -> DataFrame:
        return to_payments(df, "ts", *extra_columns)

    def prepare_receipts(df: DataFrame) -> DataFrame:
        return to_receipts(df).withColumn("ts", col("receipt_ts"))

    order_stream = stream_feed(job, ORDER_EVENTS, orders, ["ts", "seq"])
    receipt_stream = stream_feed(job, RECEIPTS, receipts, ["ts"])
    return [
        WatermarkFilter(
            job,
            ORDER_EVENTS,
            order_stream,
            delay,
            wanted=has_transaction_id(),
            prepare=prepare_payments,
        ).opened(),
        WatermarkFilter(
            job, RECEIPTS, receipt_stream, delay, prepare=prepare_receipts
        ).opened(),
    ]
