"""Consolidated login, click and order alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from tillstream.functions.times import to_local_date
from tillstream.operators.joins import lookup_join
from tillstream.plans.ads import ad_blacklist_alerts
from tillstream.plans.logins import find_consecutive_failures, read_login_attempts
from tillstream.plans.orders import order_deadline_verdicts
from tillstream.plans.traffic import BUY, has_behavior
from tillstream.session import checkpoint_dataframe, new_work_dir
from tillstream.sources.daily_table import DailyTable
from tillstream.sources.feeds import USER_BEHAVIOR

LOGIN_FAIL = "login fail"
BLACKLIST = "blacklist"
TIMEOUT = "timeout"

_STORE_SCHEMA = "subject bigint, alert_ts timestamp, label string, alert_day date"


def label_alerts(
    alerts: DataFrame, label: str, subject_col: str, ts_col: str
) -> DataFrame:
    """Normalize one alert type to the common schema of ``label``, ``subject`` and ``alert_ts``."""
    return alerts.select(lit(label), subject_col, ts_col).toDF(
        "label", "subject", "alert_ts"
    )


def get_alert_store(spark: SparkSession, path: str) -> DailyTable:
    return DailyTable(spark, path, _STORE_SCHEMA, "alert_day", folders=["label"])


def write_alerts(alerts: DataFrame, store: DailyTable) -> None:
    """Write alerts partitioned by label and day, overwriting the days that they cover."""
    store.replace_days(alerts.withColumn("alert_day", to_local_date("alert_ts")))


def summarize_alerted_users(user_alerts: DataFrame, behavior: DataFrame) -> DataFrame:
    """Return alert counts per user, with the number of purchases at or after their first alert."""
    alerted_users = checkpoint_dataframe(
        user_alerts.groupBy(col("subject").alias("user_id")).agg(
            count_if(col("label") == LOGIN_FAIL).alias("login_alerts"),
            count_if(col("label") == BLACKLIST).alias("blacklist_alerts"),
            F.min("alert_ts").alias("first_alert_ts"),
        )
    )
    post_alert_purchases = (
        lookup_join(behavior.filter(has_behavior(BUY)), alerted_users, ["user_id"])
        .filter(col("ts") >= col("first_alert_ts"))
        .groupBy("user_id")
        .agg(count("*").alias("later_buys"))
    )
    return alerted_users.join(post_alert_purchases, "user_id", "left").fillna(
        0, ["later_buys"]
    )


def write_labelled_outputs(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Write all three alert types to one store and return its counts per label and day."""
    timeouts = order_deadline_verdicts(spark, data_dir).filter(
        col("status") == "timeout"
    )
    order_alerts = label_alerts(timeouts, TIMEOUT, "order_id", "verdict_ts")
    store = get_alert_store(spark, store_dir or new_work_dir(spark, "alerts"))
    write_alerts(_build_user_alerts(spark, data_dir).unionByName(order_alerts), store)
    return (
        store.read()
        .groupBy("label", "alert_day")
        .agg(count("*").alias("alerts"), count_distinct("subject").alias("subjects"))
    )


def risky_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users with login or click-fraud alerts and their subsequent purchase counts."""
    return summarize_alerted_users(
        _build_user_alerts(spark, data_dir), USER_BEHAVIOR.read(spark, data_dir)
    )


def _build_user_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    login_failures = find_consecutive_failures(read_login_attempts(spark, data_dir))
    quota_warnings = ad_blacklist_alerts(spark, data_dir)
    return label_alerts(
        login_failures, LOGIN_FAIL, "user_id", "last_fail_ts"
    ).unionByName(label_alerts(quota_warnings, BLACKLIST, "user_id", "alert_ts"))
