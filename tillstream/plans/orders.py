"""Classify orders by payment status and detect payment timeouts."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    when,
)

from tillstream.functions.fields import all_not_null
from tillstream.functions.times import (
    MINUTE,
    to_local_date,
    period_start,
    seconds_between,
    shift_timestamp,
)
from tillstream.operators.ordered import following, ordered_scan, sum_before
from tillstream.operators.rows import split_by, union_all
from tillstream.session import checkpoint_dataframe
from tillstream.sources.feeds import ORDER_EVENTS

CREATE, PAY = "create", "pay"
PAYMENT_TIMEOUT = 15 * MINUTE

# Downstream systems depend on these exact output names and messages, including the misspellings.
PAID_OUTPUT, TIMEOUT_OUTPUT = "payed", "timeout"
MATCH_MESSAGES = {"paid": "payed Sucessful", "timeout": "timeout"}
DEADLINE_MESSAGES = {"paid": "order payed successfully", "timeout": "order timeout"}
STATUS_MESSAGES = {
    "paid": "payed successfully",
    "paid_late": "payed but already timeout",
    "unpaid": "already create but not pay",
    "missing_create": "already payed but not found create log",
}

ORDER_SCHEMA = "order_id bigint, create_ts timestamp, pay_ts timestamp"

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def read_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read order events, dropping rows with a null order ID or timestamp."""
    return ORDER_EVENTS.read(spark, data_dir).filter(all_not_null("order_id", "ts"))


def has_event_type(*types: str) -> Column:
    return col("event_type").isin(*types)


def is_paid_in_time(timeout: timedelta) -> Column:
    """Return whether ``pay_ts`` is before the deadline, or null if either timestamp is null."""
    return col("pay_ts") < shift_timestamp("create_ts", timeout)


def summarize_orders(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate create and pay events per order: the earliest time of each, plus ``extra_aggs``."""
    return (
        events.filter(has_event_type(CREATE, PAY))
        .groupBy("order_id")
        .agg(
            F.min(when(has_event_type(CREATE), col("ts"))).alias("create_ts"),
            F.min(when(has_event_type(PAY), col("ts"))).alias("pay_ts"),
            *extra_aggs,
        )
    )


def classify_orders(
    orders: DataFrame, timeout: timedelta = PAYMENT_TIMEOUT
) -> DataFrame:
    """Add ``status`` and ``message`` columns. A payment before order creation counts as on time."""
    status = (
        when(col("pay_ts").isNull(), "unpaid")
        .when(col("create_ts").isNull(), "missing_create")
        .when(is_paid_in_time(timeout), "paid")
        .otherwise("paid_late")
    )
    return _with_status(orders, status, STATUS_MESSAGES)


def split_verdicts(classified_orders: DataFrame) -> dict[str, DataFrame]:
    """Split classified orders into two outputs: those paid on time, and all others."""
    output = when(col("status") == "paid", PAID_OUTPUT).otherwise(TIMEOUT_OUTPUT)
    return split_by(classified_orders, output, [PAID_OUTPUT, TIMEOUT_OUTPUT])


def classify_at_deadline(
    orders: DataFrame, timeout: timedelta = PAYMENT_TIMEOUT
) -> DataFrame:
    """Return one status row per created order, timestamped at its payment deadline."""
    created_orders = orders.filter(all_not_null("create_ts"))
    status = when(is_paid_in_time(timeout), "paid").otherwise("timeout")
    return _with_status(created_orders, status, DEADLINE_MESSAGES).select(
        "order_id",
        shift_timestamp("create_ts", timeout).alias("verdict_ts"),
        "status",
        "message",
    )


def match_creates_to_payments(
    events: DataFrame, timeout: timedelta = PAYMENT_TIMEOUT
) -> DataFrame:
    """Return every create event, with the order's next payment if it precedes the deadline."""
    order_events = events.filter(has_event_type(CREATE, PAY)).select(
        "order_id", "ts", "seq", "event_type"
    )
    next_pay_ts = following(when(has_event_type(PAY), col("ts")))
    creates = (
        ordered_scan(order_events, ["order_id"], ["ts", "seq"], pay_ts=next_pay_ts)
        .filter(has_event_type(CREATE))
        .withColumnsRenamed({"seq": "create_seq", "ts": "create_ts"})
        .withColumn("pay_ts", when(is_paid_in_time(timeout), col("pay_ts")))
        .select("create_seq", "order_id", "create_ts", "pay_ts")
    )
    status = when(all_not_null("pay_ts"), "paid").otherwise("timeout")
    return _with_status(creates, status, MATCH_MESSAGES)


def compute_order_backlog(
    orders: DataFrame, timeout: timedelta = PAYMENT_TIMEOUT
) -> DataFrame:
    """Count opened, paid, expired and still-open orders for each minute with a status change."""

    def build_change_event(kind: str, ts: Column) -> Column:
        return struct(
            lit(kind).alias("kind"), period_start(ts, MINUTE).alias("minute_start")
        )

    close_event = when(
        is_paid_in_time(timeout),
        build_change_event("paid", greatest("create_ts", "pay_ts")),
    )
    close_event = close_event.otherwise(
        build_change_event("expired", shift_timestamp("create_ts", timeout))
    )
    kinds = ("opened", "paid", "expired")
    minute_counts = checkpoint_dataframe(
        orders.filter(all_not_null("create_ts"))
        .select(
            inline(array(build_change_event("opened", col("create_ts")), close_event))
        )
        .groupBy("minute_start")
        .agg(*(count_if(col("kind") == kind).alias(kind) for kind in kinds))
    )
    net_change = col("opened") - col("paid") - col("expired")
    running_totals = ordered_scan(
        minute_counts, [], ["minute_start"], still_open=sum_before(net_change)
    )
    return running_totals.withColumn("still_open", col("still_open") + net_change)


def estimate_pay_delays(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the create-to-pay delay in seconds, using one mergeable sketch per day."""
    delay = seconds_between("create_ts", "pay_ts")
    quantiles = percentile_approx(
        delay, [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    delay_by_percentile = map_from_arrays(lit(list(percentiles)), "quantiles")
    return (
        orders.filter(all_not_null("create_ts", "pay_ts"))
        .groupBy(to_local_date("create_ts").alias("create_day"))
        .agg(count("*").alias("order_count"), quantiles.alias("quantiles"))
        .select("*", explode(delay_by_percentile).alias("pct", "delay_seconds"))
        .select("create_day", "pct", "order_count", "delay_seconds")
    )


def order_deadline_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each created order as paid or timed out at its 15-minute deadline."""
    return classify_at_deadline(summarize_orders(read_order_events(spark, data_dir)))


def split_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's status with the name of the output it is routed to."""
    classified_orders = classify_orders(
        summarize_orders(read_order_events(spark, data_dir))
    )
    return union_all(
        df.select(lit(output).alias("output"), "order_id", "status", "message")
        for output, df in split_verdicts(classified_orders).items()
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders awaiting payment, by minute."""
    return compute_order_backlog(summarize_orders(read_order_events(spark, data_dir)))


def pay_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the order-to-payment delay, to evaluate the 15-minute timeout."""
    return estimate_pay_delays(summarize_orders(read_order_events(spark, data_dir)))


def _with_status(
    df: DataFrame, status: Column, messages: Mapping[str, str]
) -> DataFrame:
    message_cases = (
        when(col("status") == name, message) for name, message in messages.items()
    )
    return df.withColumn("status", status).withColumn(
        "message", coalesce(*message_cases)
    )
