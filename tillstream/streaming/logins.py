"""Streaming alerts on failed logins. Every job appends to the ``alerts`` output."""

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tillstream.functions.times import MINUTE, SECOND, micros, shift_timestamp
from tillstream.operators.joins import lookup_join
from tillstream.operators.keyed_state import process_keyed_state
from tillstream.operators.rows import union_all
from tillstream.operators.sliding import SlidingWindows
from tillstream.plans.logins import (
    MAX_FAILURE_GAP,
    QUICK_FAILURE_ALERT,
    SPRAY_WINDOWS,
    SUCCESS,
    assign_failure_periods,
    find_failure_bursts,
    failed,
    failed_user,
    detect_password_spraying,
    find_account_takeovers,
    find_consecutive_failures,
)
from tillstream.session import checkpoint_dataframe
from tillstream.sources.feeds import LOGINS
from tillstream.streaming.carried import CarryOverRows
from tillstream.streaming.gate import WatermarkFilter, make_column_selector
from tillstream.streaming.inputs import stream_feed
from tillstream.streaming.job import Source, StreamJob
from tillstream.streaming.settled import (
    FinalizedBatch,
    foreach_finalized_batch,
    foreach_closed_window,
)

# Allowed lateness for login events.
LOGIN_WATERMARK_DELAY = 5 * SECOND

_ATTEMPT_SCHEMA = "seq bigint, user_id bigint, event_type string, ts timestamp"
_BATCH_BOUNDARY_SCHEMA = "user_id bigint, batch_id bigint, seq bigint, first_failed_at bigint, last_failed_at bigint"
_FAILURES_SCHEMA = "user_id bigint, first_fail_ts timestamp, last_fail_ts timestamp"
_PAIR_SCHEMA = f"seq bigint, {_FAILURES_SCHEMA}, message string"
_BURST_SCHEMA = f"{_FAILURES_SCHEMA}, fail_count bigint"
_TAKEOVER_SCHEMA = "seq bigint, user_id bigint, ip string, ts timestamp, fail_count bigint, new_ip boolean"
_SPRAY_SCHEMA = "window_end timestamp, ip string, attempts bigint, failures bigint, failed_users bigint"


def run_login_failures_by_arrival(
    job: StreamJob, source: Source, *, limit: timedelta = MAX_FAILURE_GAP
) -> DataFrame:
    """Alert when a user's next attempt to arrive after a failure also fails, under ``limit`` later.

    There is no watermark, so rows are never buffered or dropped as late. Each micro-batch is
    searched as a static DataFrame. Only each user's first and last attempt in the batch reach the
    stateful operator, which stores the last one if it failed.
    """
    message = QUICK_FAILURE_ALERT.format(seconds=limit.total_seconds())
    in_batch_alerts = job.state("alerts_within", _PAIR_SCHEMA)
    boundaries = job.state("edges", _BATCH_BOUNDARY_SCHEMA)
    limit_micros = micros(limit)

    def process_batch(attempts: DataFrame, batch_id: int) -> None:
        in_batch_alerts.append(
            find_consecutive_failures(attempts, limit, ["seq"], message), batch_id
        )
        failed_at = when(failed(), unix_micros("ts"))
        user_boundaries = attempts.groupBy("user_id").agg(
            F.min("seq").alias("seq"),
            min_by(failed_at, "seq").alias("first_failed_at"),
            max_by(failed_at, "seq").alias("last_failed_at"),
        )
        boundaries.append(
            user_boundaries.withColumn("batch_id", lit(batch_id).cast("bigint")),
            batch_id,
        )

    def match_across_batches(state: dict, boundary: dict) -> Iterator[dict]:
        earlier = state.pop("failed_at", None)
        later = boundary.get("first_failed_at")
        if None not in (earlier, later) and later < earlier + limit_micros:
            yield {**boundary, "earlier": earlier, "later": later}
        if "last_failed_at" in boundary:
            state["failed_at"] = boundary["last_failed_at"]

    job.each_batch("search", _stream_attempts(job, source).drop("ip"), process_batch)
    match_schema = "seq bigint, user_id bigint, earlier bigint, later bigint"
    cross_batch_alerts = process_keyed_state(
        job.consume(boundaries), "user_id", match_across_batches, match_schema
    ).select(
        "seq",
        "user_id",
        timestamp_micros("earlier"),
        timestamp_micros("later"),
        lit(message),
    )
    alerts = job.append(
        "alerts", job.consume(in_batch_alerts).union(cross_batch_alerts)
    )
    job.run()
    return alerts.read()


def run_login_failures_by_event_time(
    job: StreamJob,
    source: Source,
    *,
    limit: timedelta = MAX_FAILURE_GAP,
    delay: timedelta = LOGIN_WATERMARK_DELAY,
) -> DataFrame:
    """Alert on two failures by a user, consecutive in event time and under ``limit`` apart."""
    attempts = _watermark_attempts(job, source, delay)
    alerts = job.output("alerts", _PAIR_SCHEMA)

    def write_alerts(batch: FinalizedBatch, batch_id: int) -> None:
        pairs = find_consecutive_failures(batch.rows, limit)
        alerts.append(pairs.filter(batch.holds(col("last_fail_ts"))), batch_id)

    foreach_finalized_batch(job, [attempts], limit, write_alerts)
    job.run(limit=limit)
    return alerts.read()


def run_login_failure_bursts(
    job: StreamJob,
    source: Source,
    *,
    period: timedelta = MAX_FAILURE_GAP,
    failures: int = 2,
    delay: timedelta = LOGIN_WATERMARK_DELAY,
) -> DataFrame:
    """Alert when a ``period`` ends in which a user only failed, at least ``failures`` times."""
    attempts = _watermark_attempts(job, source, delay)
    open_periods = CarryOverRows(job, "open_periods", _ATTEMPT_SCHEMA)
    alerts = job.output("alerts", _BURST_SCHEMA)

    def write_alerts(batch: FinalizedBatch, batch_id: int) -> None:
        # A period's start depends on all earlier attempts, so open periods are carried over
        # between batches instead of being rebuilt from a lookback.
        current_attempts = union_all([batch.rows, open_periods.before(batch_id)])
        with_periods = checkpoint_dataframe(
            assign_failure_periods(current_attempts, period)
        )
        has_ended = shift_timestamp("period_start", period) < batch.end
        alerts.append(
            find_failure_bursts(with_periods.filter(has_ended), failures), batch_id
        )
        open_periods.record(batch_id, with_periods.filter(~has_ended))

    foreach_finalized_batch(job, [attempts], timedelta(0), write_alerts)
    job.run(period=period)
    return alerts.read()


def run_account_takeover_alerts(
    job: StreamJob,
    source: Source,
    *,
    failures: int = 3,
    within: timedelta = MINUTE,
    delay: timedelta = LOGIN_WATERMARK_DELAY,
) -> DataFrame:
    """Alert when a successful login directly follows a burst of consecutive failures."""
    attempts = _watermark_attempts(job, source, delay, "ip")
    open_runs = CarryOverRows(job, "open_runs", LOGINS.schema)
    first_successes = job.state("first_successes", LOGINS.schema)
    alerts = job.output("alerts", _TAKEOVER_SCHEMA)

    def write_alerts(batch: FinalizedBatch, batch_id: int) -> None:
        users = batch.rows.select("user_id").distinct()
        prior_successes = first_successes.before(batch_id).join(
            users, "user_id", "left_semi"
        )
        current_attempts = union_all([batch.rows, open_runs.before(batch_id)])
        with_history = union_all(
            [current_attempts, checkpoint_dataframe(prior_successes)]
        )
        alerts.append(find_account_takeovers(with_history, failures, within), batch_id)
        open_runs.record(batch_id, _get_trailing_failures(current_attempts))
        earliest_successes = _get_first_successes(with_history)
        first_successes.append(
            earliest_successes.filter(batch.holds(col("ts"))), batch_id
        )

    foreach_finalized_batch(job, [attempts], timedelta(0), write_alerts)
    job.run()
    return alerts.read()


def run_password_spraying_ips(
    job: StreamJob,
    source: Source,
    *,
    window: timedelta = SPRAY_WINDOWS.length,
    slide: timedelta = SPRAY_WINDOWS.slide,
    users: int = 10,
    delay: timedelta = LOGIN_WATERMARK_DELAY,
) -> DataFrame:
    """Alert on IP addresses whose logins in a window mostly fail, across many accounts."""
    windows = SlidingWindows(window, slide)
    logins = stream_feed(job, LOGINS, source, ["user_id", "ip", "ts"])
    alerts = job.output("alerts", _SPRAY_SCHEMA)

    def write_alerts(spans: DataFrame, batch_id: int) -> None:
        alerts.append(detect_password_spraying(spans, windows, users), batch_id)

    keys = ["ip", failed_user()]
    has_ip = col("ip") != ""
    foreach_closed_window(
        job, LOGINS, logins, windows, delay, write_alerts, keys=keys, wanted=has_ip
    )
    job.run(window=window, slide=slide)
    return alerts.read()


def login_failures_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's consecutive failed logins within two seconds, in arrival order."""
    job = StreamJob.replay(spark, "login_failures_by_arrival")
    return run_login_failures_by_arrival(job, LOGINS.path(data_dir))


def login_failures_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's consecutive failed logins within two seconds, in event-time order."""
    job = StreamJob.replay(spark, "login_failures_by_event_time")
    return run_login_failures_by_event_time(job, LOGINS.path(data_dir))


def _stream_attempts(job: StreamJob, source: Source) -> DataFrame:
    return stream_feed(job, LOGINS, source, ["user_id", "ts", "seq"])


def _watermark_attempts(
    job: StreamJob, source: Source, delay: timedelta, *extra_columns: str
) -> WatermarkFilter:
    select_columns = make_column_selector(
        "seq", "user_id", "event_type", "ts", *extra_columns
    )
    return WatermarkFilter(
        job, LOGINS, _stream_attempts(job, source), delay, prepare=select_columns
    ).opened()


def _get_trailing_failures(attempts: DataFrame) -> DataFrame:
    """Return each user's failures that are not followed by any other login outcome."""
    sort_key = struct("ts", "seq")
    last_non_failures = (
        attempts.filter(~failed()).groupBy("user_id").agg(F.max(sort_key).alias("end"))
    )
    failures = lookup_join(
        attempts.filter(failed()), last_non_failures, ["user_id"], "left"
    )
    return failures.filter(col("end").isNull() | (sort_key > col("end")))


def _get_first_successes(attempts: DataFrame) -> DataFrame:
    successes = attempts.filter(col("event_type") == SUCCESS)
    first_success = F.min(struct("ts", "seq", "event_type")).alias("first")
    return (
        successes.groupBy("user_id", "ip")
        .agg(first_success)
        .select("user_id", "ip", "first.*")
    )
