"""Reconcile the shop's payments with receipts from payment providers."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, least, try_divide, when

from tillstream.functions.fields import is_blank, all_not_null
from tillstream.functions.times import (
    MICROSECOND,
    SECOND,
    to_local_date,
    seconds_between,
    shift_timestamp,
)
from tillstream.operators.joins import (
    Interval,
    as_of_join,
    flag_interval_match,
    interval_join,
    interval_anti_join,
)
from tillstream.operators.matching import match_one_to_one
from tillstream.plans.orders import (
    PAY,
    PAYMENT_TIMEOUT,
    classify_orders,
    has_event_type,
    read_order_events,
    summarize_orders,
)
from tillstream.session import checkpoint_dataframe, new_work_dir
from tillstream.sources.feeds import ORDER_EVENTS, RECEIPTS

MATCH_TOLERANCE = 5 * SECOND

# Output names for the three reconciliation outcomes.
MATCHED = "matched"
UNMATCHED_PAYMENTS = "unmatchedPays"
UNMATCHED_RECEIPTS = "unmatchedReceipts"


def has_transaction_id() -> Column:
    return all_not_null("tx_id") & ~is_blank("tx_id")


def to_payments(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Select order events of any type that have a timestamp and a transaction ID."""
    return events.filter(all_not_null("ts") & has_transaction_id()).select(
        col("seq").alias("pay_seq"),
        "order_id",
        "tx_id",
        col("ts").alias("pay_ts"),
        *extra_cols
    )


def to_receipts(raw_receipts: DataFrame) -> DataFrame:
    """Select receipts that have a timestamp, with or without a transaction ID."""
    timestamped_receipts = raw_receipts.filter(all_not_null("ts"))
    return timestamped_receipts.select(
        "tx_id", "pay_channel", col("ts").alias("receipt_ts")
    )


def build_receipt_interval(tolerance: timedelta = MATCH_TOLERANCE) -> Interval:
    return Interval("pay_ts", "receipt_ts", -tolerance, tolerance)


def reconcile(
    payments: DataFrame, receipts: DataFrame, tolerance: timedelta = MATCH_TOLERANCE
) -> dict[str, DataFrame]:
    """Return all matched pairs and the unmatched rows from each side, keyed by outcome."""
    interval = build_receipt_interval(tolerance)
    return {
        MATCHED: interval_join(payments, receipts, ["tx_id"], interval),
        UNMATCHED_PAYMENTS: interval_anti_join(payments, receipts, ["tx_id"], interval),
        UNMATCHED_RECEIPTS: interval_anti_join(
            receipts, payments, ["tx_id"], interval.mirrored()
        ),
    }


def allocate_receipts(
    payments: DataFrame,
    receipts: DataFrame,
    unmatched_path: str,
    tolerance: timedelta = MATCH_TOLERANCE,
) -> DataFrame:
    """Match each payment to the earliest unused receipt with its transaction ID within ``tolerance``.

    Unmatched receipts are written to ``unmatched_path``.
    """
    interval = build_receipt_interval(tolerance)
    is_matchable = has_transaction_id() & all_not_null("receipt_ts")
    candidates = receipts.filter(is_matchable)
    allocations = checkpoint_dataframe(
        match_one_to_one(payments, candidates, "tx_id", "pay_seq", interval)
    )
    unmatched = allocations.filter(~all_not_null("pay_seq")).select(receipts.columns)
    unmatched.unionByName(receipts.filter(~is_matchable)).write.parquet(unmatched_path)
    return allocations.filter(all_not_null("pay_seq")).select(
        *payments.columns, "pay_channel", "receipt_ts"
    )


def summarize_channels(
    payments: DataFrame, receipts: DataFrame, tolerance: timedelta = MATCH_TOLERANCE
) -> DataFrame:
    """Summarize the time gap from each receipt to its transaction's nearest payment, by day and channel."""
    # Payments never have an empty transaction ID, so it is a safe join key for receipts without one.
    filled_receipts = receipts.fillna("").withColumnRenamed("receipt_ts", "ts")
    receipt_counts = filled_receipts.groupBy("tx_id", "pay_channel", "ts").count()
    pay_times = checkpoint_dataframe(
        payments.select("tx_id", col("pay_ts").alias("ts")).distinct()
    )
    nearest = as_of_join(
        checkpoint_dataframe(receipt_counts),
        pay_times,
        ["tx_id"],
        before="last",
        after="next",
    )
    gap = least(seconds_between("last.ts", "ts"), seconds_between("ts", "next.ts"))
    count = col("count")
    max_gap = tolerance.total_seconds()

    def count_receipts_if(condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    return nearest.groupBy(to_local_date("ts").alias("receipt_day"), "pay_channel").agg(
        F.sum(count).alias("receipt_count"),
        count_receipts_if(gap <= max_gap).alias("matched"),
        count_receipts_if(gap > max_gap).alias("outside_tolerance"),
        count_receipts_if(gap.isNull()).alias("no_payment"),
        try_divide(F.sum(gap * count), count_receipts_if(gap.isNotNull())).alias(
            "mean_gap_seconds"
        ),
    )


def compute_settlement_status(
    events: DataFrame,
    receipts: DataFrame,
    timeout: timedelta = PAYMENT_TIMEOUT,
    tolerance: timedelta = MATCH_TOLERANCE,
) -> DataFrame:
    """Return each order's payment status, earliest matching receipt time and settlement status."""
    exclusive_lower_bound = shift_timestamp("pay_ts", -tolerance - MICROSECOND).alias(
        "ts"
    )
    payments = to_payments(events.filter(has_event_type(PAY)))
    probes = checkpoint_dataframe(
        payments.select("order_id", "tx_id", "pay_ts", exclusive_lower_bound).distinct()
    )
    receipt_times = receipts.filter(has_transaction_id()).select(
        "tx_id", col("receipt_ts").alias("ts")
    )
    confirmed_orders = (
        as_of_join(
            probes,
            checkpoint_dataframe(receipt_times.distinct()),
            ["tx_id"],
            after="receipt",
        )
        .filter(col("receipt.ts") <= shift_timestamp("pay_ts", tolerance))
        .groupBy("order_id")
        .agg(F.min("receipt.ts").alias("receipt_ts"))
    )
    settlement = (
        when(col("status") == "unpaid", "nothing_paid")
        .when(col("receipt_ts").isNull(), "no_receipt")
        .when(col("status") == "paid", "settled")
        .otherwise("review")
    )
    orders = classify_orders(summarize_orders(events), timeout).drop("message")
    return orders.join(confirmed_orders, "order_id", "left").withColumn(
        "settlement", settlement
    )


def find_duplicate_payments(
    payments: DataFrame, receipts: DataFrame, tolerance: timedelta = MATCH_TOLERANCE
) -> DataFrame:
    """Find orders paid under multiple transaction IDs and count the transactions with a receipt."""
    return (
        flag_interval_match(
            payments,
            receipts,
            ["tx_id"],
            build_receipt_interval(tolerance),
            "confirmed",
        )
        .groupBy("order_id", "tx_id")
        .agg(
            bool_or("confirmed").alias("confirmed"),
            F.min("pay_ts").alias("first_pay_ts"),
            F.max("pay_ts").alias("last_pay_ts"),
        )
        .groupBy("order_id")
        .agg(
            F.count("*").alias("tx_count"),
            count_if("confirmed").alias("confirmed_count"),
            F.min("first_pay_ts").alias("first_pay_ts"),
            F.max("last_pay_ts").alias("last_pay_ts"),
        )
        .filter(col("tx_count") > 1)
    )


def filter_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order events that have a transaction ID, as input to reconciliation."""
    return to_payments(ORDER_EVENTS.read(spark, data_dir))


def unmatched_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with no matching receipt within five seconds."""
    payments = filter_payments(spark, data_dir)
    receipts = _read_receipts(spark, data_dir)
    return interval_anti_join(payments, receipts, ["tx_id"], build_receipt_interval())


def unmatched_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipts with no matching payment within five seconds."""
    payments = filter_payments(spark, data_dir)
    receipts = _read_receipts(spark, data_dir)
    return interval_anti_join(
        receipts, payments, ["tx_id"], build_receipt_interval().mirrored()
    )


def reconcile_one_to_one(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Match payments to receipts, using each receipt at most once.

    Unmatched receipts, including those with a null timestamp, are written to ``store_dir``,
    which must not already exist.
    """
    receipts = RECEIPTS.read(spark, data_dir).withColumnRenamed("ts", "receipt_ts")
    unmatched_path = store_dir or new_work_dir(spark, "unbooked_receipts")
    return allocate_receipts(filter_payments(spark, data_dir), receipts, unmatched_path)


def reconciliation_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize receipts by day and channel, separating delayed ones from those with no payment."""
    return summarize_channels(
        filter_payments(spark, data_dir), _read_receipts(spark, data_dir)
    )


def order_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's creation, payment and receipt times with its settlement status."""
    return compute_settlement_status(
        read_order_events(spark, data_dir), _read_receipts(spark, data_dir)
    )


def double_paid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders paid more than once, with the number of payments confirmed by a receipt."""
    payments = to_payments(
        read_order_events(spark, data_dir).filter(has_event_type(PAY))
    )
    return find_duplicate_payments(payments, _read_receipts(spark, data_dir))


def _read_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_receipts(RECEIPTS.read(spark, data_dir))
