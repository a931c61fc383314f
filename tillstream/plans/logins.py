"""Detection of failed login patterns that indicate an attack."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from tillstream.functions.fields import all_not_null
from tillstream.functions.times import MINUTE, SECOND, shift_timestamp
from tillstream.operators.bursts import with_period_start
from tillstream.operators.graphs import connected_components
from tillstream.operators.joins import lookup_join
from tillstream.operators.ordered import following, ordered_scan, previous, sum_before
from tillstream.operators.sliding import (
    SlidingWindows,
    explode_windows,
    count_event_spans,
    merge_spans_into_runs,
    sum_spans_with_distinct,
)
from tillstream.session import checkpoint_dataframe
from tillstream.sources.feeds import LOGINS

# The login feed's event types, and the two alert messages for repeated failures.
FAIL, SUCCESS = "fail", "success"
FAILURE_ALERT = "login fail"
QUICK_FAILURE_ALERT = "login fail in {seconds:g} seconds"

MAX_FAILURE_GAP = 2 * SECOND
SPRAY_WINDOWS = SlidingWindows(10 * MINUTE, MINUTE)


def read_login_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the login attempts with a non-null user and timestamp."""
    return LOGINS.read(spark, data_dir).filter(all_not_null("user_id", "ts"))


def failed() -> Column:
    """Return true for a failed login and false otherwise, including for a null event type."""
    return col("event_type").eqNullSafe(FAIL)


def find_consecutive_failures(
    attempts: DataFrame,
    max_gap: timedelta = MAX_FAILURE_GAP,
    order: Sequence[str] = ("ts", "seq"),
    message: str = FAILURE_ALERT,
) -> DataFrame:
    """Return an alert for each pair of consecutive failures by a user less than ``max_gap`` apart."""
    attempts = attempts.withColumn("failed", failed()).drop("ip", "event_type")
    with_previous = ordered_scan(
        attempts, ["user_id"], order, last=previous(struct("ts", "failed"))
    )
    is_within_gap = col("ts") < shift_timestamp("last.ts", max_gap)
    return with_previous.filter(
        col("failed") & col("last.failed") & is_within_gap
    ).select(
        "seq",
        "user_id",
        col("last.ts").alias("first_fail_ts"),
        col("ts").alias("last_fail_ts"),
        lit(message).alias("message"),
    )


def assign_failure_periods(
    attempts: DataFrame, period: timedelta = MAX_FAILURE_GAP
) -> DataFrame:
    """Return each failure with the ``period_start`` of the fixed-length period it starts or falls in.

    Any non-failure within a period cancels it, and that period's failures are dropped.
    """
    scanned = ordered_scan(
        attempts,
        ["user_id"],
        ["ts", "seq"],
        ended_by=following(when(~failed(), struct("ts", "seq"))),
        number=sum_before(failed().cast("bigint")),
    )
    # A run of consecutive failures is keyed by the attempt that ends it. Wrapping that attempt in a
    # struct makes the key null-safe for runs that have not ended.
    failures = (
        scanned.filter(failed()).withColumn("run", struct("ended_by")).drop("ended_by")
    )
    period_failures = with_period_start(
        checkpoint_dataframe(failures), ["user_id", "run"], period
    )
    run_end = col("run.ended_by.ts")
    return period_failures.filter(
        run_end.isNull() | (run_end > shift_timestamp("period_start", period))
    ).drop("run", "number")


def find_failure_bursts(period_failures: DataFrame, min_failures: int = 2) -> DataFrame:
    """Return the periods from :func:`assign_failure_periods` with at least ``min_failures`` failures."""
    return (
        period_failures.groupBy("user_id", col("period_start").alias("first_fail_ts"))
        .agg(F.max("ts").alias("last_fail_ts"), count("*").alias("fail_count"))
        .filter(col("fail_count") >= min_failures)
    )


def find_account_takeovers(
    attempts: DataFrame, min_failures: int = 3, lookback: timedelta = MINUTE
) -> DataFrame:
    """Find successful logins directly after at least ``min_failures`` failures within ``lookback``.

    ``new_ip`` indicates whether it is the user's first successful login from that IP address.
    """
    attempt = struct("seq", "ip", "ts", "event_type")
    scanned = ordered_scan(
        attempts,
        ["user_id"],
        ["ts", "seq"],
        ended_by=following(when(~failed(), attempt)),
    )
    is_recent = col("ts") >= shift_timestamp("ended_by.ts", -lookback)
    alerts = (
        scanned.filter(failed() & (col("ended_by.event_type") == SUCCESS))
        .groupBy("user_id", "ended_by")
        .agg(count("*").alias("fail_count"), count_if(is_recent).alias("recent"))
        .filter(col("recent") >= min_failures)
        .select("user_id", "ended_by.*", "fail_count")
    )
    first_successes = (
        attempts.filter(col("event_type") == SUCCESS)
        .groupBy("user_id", "ip")
        .agg(F.min(struct("ts", "seq")).alias("first"))
    )
    is_new_ip = (col("first.seq") == col("seq")).alias("new_ip")
    return lookup_join(alerts, first_successes, ["user_id", "ip"], "left").select(
        "seq", "user_id", "ip", "ts", "fail_count", is_new_ip
    )


def failed_user() -> Column:
    """Return the user ID for a failed login and null otherwise."""
    return when(failed(), col("user_id")).alias("failed_user")


def count_attempt_spans(attempts: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Count login attempts per IP address, :func:`failed_user` and span."""
    return count_event_spans(
        attempts.select("*", failed_user()), windows, ["ip", "failed_user"]
    )


def detect_password_spraying(
    attempt_spans: DataFrame, windows: SlidingWindows, min_users: int = 10
) -> DataFrame:
    """Find windows in which most of an IP's attempts fail, across at least ``min_users`` accounts."""
    spans = attempt_spans.withColumnRenamed("count", "attempts").withColumn(
        "failures", when(all_not_null("failed_user"), col("attempts")).otherwise(0)
    )
    measures = ["attempts", "failures", "failed_users"]
    ip_spans = sum_spans_with_distinct(
        spans, ["ip"], ["attempts", "failures"], "failed_user", "failed_users"
    )
    runs = merge_spans_into_runs(ip_spans, ["ip"], measures)
    is_spraying = (col("failed_users") >= min_users) & (
        2 * col("failures") > col("attempts")
    )
    return explode_windows(runs.filter(is_spraying), windows).select(
        "window_end", "ip", *measures
    )


def find_attack_rings(logins: DataFrame) -> DataFrame:
    """Assign each user with a failed login to a ring: a connected component of accounts and IPs.

    Each IP is represented by its smallest user ID. This gives a user-only graph with one edge per
    user-IP pair, and avoids pairwise edges between all users of a shared gateway.
    """
    is_valid_failure = failed() & all_not_null("user_id") & (col("ip") != "")
    user_ips = checkpoint_dataframe(
        logins.filter(is_valid_failure).select("user_id", "ip").distinct()
    )
    ip_representatives = user_ips.groupBy("ip").agg(F.min("user_id").alias("target"))
    edges = lookup_join(user_ips, ip_representatives, ["ip"]).select(
        col("user_id").alias("source"), "target"
    )
    ip_counts = ip_representatives.groupBy(col("target").alias("node")).agg(
        count("*").alias("ips")
    )

    components = connected_components(checkpoint_dataframe(edges))
    rings = (
        components.join(ip_counts, "node", "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("ring_id"),
            count("*").alias("ring_users"),
            F.sum("ips").alias("ring_ips"),
        )
    )
    return lookup_join(components, rings, ["component"]).select(
        col("node").alias("user_id"), "ring_id", "ring_users", "ring_ips"
    )


def login_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two-second periods in which a user had at least two failures and no other outcome."""
    return find_failure_bursts(
        assign_failure_periods(read_login_attempts(spark, data_dir).drop("ip"))
    )


def account_takeover_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful logins directly after three or more failures in a minute, flagging new IPs."""
    return find_account_takeovers(read_login_attempts(spark, data_dir))


def password_spraying_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IPs with failures on ten or more accounts in ten minutes, which per-user alerts miss."""
    attempts = read_login_attempts(spark, data_dir).filter(col("ip") != "")
    return detect_password_spraying(
        count_attempt_spans(attempts, SPRAY_WINDOWS), SPRAY_WINDOWS
    )


def login_attack_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts and IPs linked by failed logins to show the full extent of each attack campaign."""
    return find_attack_rings(LOGINS.read(spark, data_dir))
