"""Streaming jobs that determine whether orders are paid on time.

The status jobs keep each order's earliest create and pay timestamps in the state store
indefinitely, so they never drop late events. A micro-batch only touches orders that have new
events or an expired timer.
"""

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    max_by,
    nvl2,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tillstream.functions.times import from_micros, micros, shift_timestamp
from tillstream.operators.keyed_state import StepFunction, process_keyed_state
from tillstream.operators.rows import union_all
from tillstream.plans.orders import (
    CREATE,
    ORDER_SCHEMA,
    PAID_OUTPUT,
    PAY,
    PAYMENT_TIMEOUT,
    TIMEOUT_OUTPUT,
    classify_orders,
    has_event_type,
    classify_at_deadline,
    match_creates_to_payments,
    split_verdicts,
)
from tillstream.session import checkpoint_dataframe
from tillstream.sources.feeds import ORDER_EVENTS
from tillstream.streaming.gate import (
    DEFAULT_WATERMARK_DELAY,
    WatermarkFilter,
    make_column_selector,
)
from tillstream.streaming.inputs import stream_feed
from tillstream.streaming.job import Source, StreamJob
from tillstream.streaming.settled import FinalizedBatch, foreach_finalized_batch

_MATCH_SCHEMA = f"create_seq bigint, {ORDER_SCHEMA}, status string, message string"
_CHANGE_SCHEMA = (
    "order_id bigint, revision int, verdict_ts timestamp, status string, previous_status string, "
    "message string, create_ts timestamp, pay_ts timestamp"
)


def run_order_pay_timeouts(
    job: StreamJob,
    source: Source,
    *,
    limit: timedelta = PAYMENT_TIMEOUT,
    delay: timedelta = DEFAULT_WATERMARK_DELAY,
) -> DataFrame:
    """Write each create event to ``payed`` if paid within ``limit``, otherwise to ``timeout``."""
    events = stream_feed(job, ORDER_EVENTS, source, ["order_id", "ts", "seq"])
    select_columns = make_column_selector("seq", "order_id", "event_type", "ts")
    watermark_filter = WatermarkFilter(
        job,
        ORDER_EVENTS,
        events,
        delay,
        wanted=has_event_type(CREATE, PAY),
        prepare=select_columns,
    )
    sinks = _VerdictSinks(job, _MATCH_SCHEMA)

    def write_verdicts(batch: FinalizedBatch, batch_id: int) -> None:
        decided_at = coalesce("pay_ts", shift_timestamp("create_ts", limit))
        verdicts = match_creates_to_payments(batch.rows, limit).filter(
            batch.holds(decided_at)
        )
        sinks.append(checkpoint_dataframe(verdicts), batch_id)

    foreach_finalized_batch(job, [watermark_filter.opened()], limit, write_verdicts)
    job.run(limit=limit)
    return sinks.read()


def run_order_payment_status(
    job: StreamJob,
    source: Source,
    *,
    limit: timedelta = PAYMENT_TIMEOUT,
    delay: timedelta = DEFAULT_WATERMARK_DELAY,
) -> DataFrame:
    """Write paid orders to ``payed`` and the rest to ``timeout``, and return their latest status.

    An order's verdict is superseded by a later ``revision`` in either output.
    """
    sinks = _VerdictSinks(job, _CHANGE_SCHEMA)
    job.each_release(
        "orders", _stream_status_changes(job, source, limit, delay), sinks.append
    )
    job.run(limit=limit, delay=delay)
    latest_verdict = max_by(
        struct("create_ts", "pay_ts", "status", "message"), "revision"
    ).alias("last")
    return (
        sinks.read()
        .groupBy("order_id")
        .agg(latest_verdict)
        .select("order_id", "last.*")
    )


def run_order_status_changes(
    job: StreamJob,
    source: Source,
    *,
    limit: timedelta = PAYMENT_TIMEOUT,
    delay: timedelta = DEFAULT_WATERMARK_DELAY,
) -> DataFrame:
    """Write each order's initial verdict and every later revision to ``changes``."""
    changes = job.append("changes", _stream_status_changes(job, source, limit, delay))
    job.run(limit=limit, delay=delay)
    return changes.read()


def run_order_deadline_verdicts(
    job: StreamJob,
    source: Source,
    *,
    limit: timedelta = PAYMENT_TIMEOUT,
    delay: timedelta = DEFAULT_WATERMARK_DELAY,
) -> DataFrame:
    """Write one verdict per created order to ``verdicts`` once its deadline has passed."""
    limit_micros = micros(limit)

    def emit_at_deadline(state: dict, context: dict) -> Iterator[dict]:
        if "create" in state and "judged" not in state:
            state["wake_at"] = state["create"] + limit_micros
            if state["wake_at"] <= context["now"]:
                state["judged"] = state.pop("wake_at")
                yield context | state

    due_orders = _track_order_state(job, source, delay, emit_at_deadline)
    verdicts = job.append(
        "verdicts",
        classify_at_deadline(
            _with_order_timestamps(due_orders, "create", "pay"), limit
        ),
    )
    job.run(limit=limit, delay=delay)
    return verdicts.read()


def order_pay_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each create event to its next payment within fifteen minutes, or flag a timeout."""
    job = StreamJob.replay(spark, "order_pay_timeouts")
    return run_order_pay_timeouts(job, ORDER_EVENTS.path(data_dir))


def order_payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order as paid, paid late, unpaid or paid without a create event."""
    job = StreamJob.replay(spark, "order_payment_status")
    return run_order_payment_status(job, ORDER_EVENTS.path(data_dir))


def order_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of order verdicts, including revisions such as unpaid to paid late."""
    job = StreamJob.replay(spark, "order_status_changes")
    return run_order_status_changes(job, ORDER_EVENTS.path(data_dir))


class _VerdictSinks:
    """Routes verdicts to two sinks: one for paid orders and one for all others."""

    def __init__(self, job: StreamJob, schema: str):
        self._logs = {
            name: job.output(name, schema) for name in (PAID_OUTPUT, TIMEOUT_OUTPUT)
        }

    def append(self, verdicts: DataFrame, batch_id: int) -> None:
        for name, df in split_verdicts(verdicts).items():
            self._logs[name].append(df, batch_id)

    def read(self) -> DataFrame:
        return union_all(log.read() for log in self._logs.values())


def _stream_status_changes(
    job: StreamJob, source: Source, limit: timedelta, delay: timedelta
) -> DataFrame:
    """Stream each order's verdicts, numbered by ``revision`` and effective from ``verdict_ts``.

    An unpaid verdict takes effect at the order's deadline, and a missing-create verdict at the
    payment time. If the missing event occurs more than ``delay`` after that, the interim verdict is
    emitted first, even in a backfill.
    """
    limit_micros = micros(limit)
    delay_micros = micros(delay)

    def emit_status_changes(state: dict, context: dict) -> Iterator[dict]:
        create_ts, pay_ts = timestamps = [state.get("create"), state.get("pay")]
        if None in timestamps and "sent" not in state:
            state["wake_at"] = pay_ts if create_ts is None else create_ts + limit_micros
            if state["wake_at"] > context["now"]:
                return
        state.pop("wake_at", None)

        verdicts = [timestamps] if timestamps != state.get("sent") else []
        if None not in timestamps and "sent" not in state:
            if pay_ts > create_ts + limit_micros + delay_micros:
                verdicts.insert(0, [create_ts, None])
            elif create_ts > pay_ts + delay_micros:
                verdicts.insert(0, [None, pay_ts])
        for verdict in verdicts:
            previous = state.get("sent")
            state.update(sent=verdict, revision=state.get("revision", 0) + 1)
            yield context | state | {"previous": previous}

    extra_fields = "revision int", "sent array<bigint>", "previous array<bigint>"
    changes = _track_order_state(job, source, delay, emit_status_changes, *extra_fields)
    with_previous = classify_orders(
        _with_order_timestamps(changes, "previous[0]", "previous[1]"), limit
    )
    with_previous = with_previous.withColumn(
        "previous_status", when(col("revision") > 1, col("status"))
    )
    verdict_ts = nvl2(
        "pay_ts", greatest("create_ts", "pay_ts"), shift_timestamp("create_ts", limit)
    )
    return classify_orders(
        _with_order_timestamps(with_previous, "sent[0]", "sent[1]"), limit
    ).select(
        "order_id",
        "revision",
        verdict_ts.alias("verdict_ts"),
        "status",
        "previous_status",
        "message",
        "create_ts",
        "pay_ts",
    )


def _track_order_state(
    job: StreamJob,
    source: Source,
    delay: timedelta,
    evaluate: StepFunction,
    *extra_fields: str,
) -> DataFrame:
    """Track each order's earliest ``create`` and ``pay`` timestamps in keyed state.

    ``evaluate`` is called just before and just after each batch that contains the order, and when
    its ``wake_at`` timer fires. It receives the order's state and the watermark as ``now``.
    """

    def aggregate_by_order(events: DataFrame) -> DataFrame:
        watermarks = (
            unix_micros(name).alias(name) for name in ("watermark", "next_watermark")
        )
        return events.groupBy("order_id", "batch_id", *watermarks).agg(
            F.min(when(has_event_type(CREATE), unix_micros("ts"))).alias("create"),
            F.min(when(has_event_type(PAY), unix_micros("ts"))).alias("pay"),
            from_micros(None).alias("ts"),
        )

    def update_state(state: dict, update: dict) -> Iterator[dict]:
        def make_context(watermark_field: str) -> dict:
            return {
                "order_id": update["order_id"],
                "now": update.get(watermark_field, float("-inf")),
            }

        if state:
            yield from evaluate(state, make_context("watermark"))
        if event_types := update.keys() & {"create", "pay"}:
            state.update(
                {
                    name: min(update[name], state.get(name, update[name]))
                    for name in event_types
                }
            )
            yield from evaluate(state, make_context("next_watermark"))

    events = stream_feed(job, ORDER_EVENTS, source, ["order_id", "ts"])
    is_create_or_pay = has_event_type(CREATE, PAY)
    no_cutoff = from_micros(None)
    watermark_filter = WatermarkFilter(
        job,
        ORDER_EVENTS,
        events,
        delay,
        wanted=is_create_or_pay,
        last_chance=no_cutoff,
        prepare=aggregate_by_order,
    )
    output_schema = ", ".join(
        ["order_id bigint", "`create` bigint", "pay bigint", *extra_fields]
    )
    return process_keyed_state(
        watermark_filter.opened().watermarked(), "order_id", update_state, output_schema
    )


def _with_order_timestamps(
    orders: DataFrame, create_expr: str, pay_expr: str
) -> DataFrame:
    micros_columns = {"create_ts": expr(create_expr), "pay_ts": expr(pay_expr)}
    return orders.withColumns(
        {name: timestamp_micros(column) for name, column in micros_columns.items()}
    )
