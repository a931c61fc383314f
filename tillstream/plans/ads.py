"""Ad click analyses: a daily quota to limit click fraud, and reports on the clicks within it."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    least,
    lit,
    when,
)

from tillstream.functions.fields import all_not_null
from tillstream.functions.times import (
    DAY,
    HOUR,
    SECOND,
    to_local_date,
    period_end,
    shift_timestamp,
)
from tillstream.operators.joins import as_of_join, lookup_join
from tillstream.operators.ranking import top_n_per_group
from tillstream.operators.sliding import SlidingWindows
from tillstream.plans.traffic import BUY, has_behavior
from tillstream.session import checkpoint_dataframe
from tillstream.sources.feeds import AD_CLICKS, USER_BEHAVIOR

# Maximum clicks per user, ad and day, and the warning emitted when it is exceeded.
DAILY_CLICK_QUOTA = 100
_QUOTA_WARNING_TEMPLATE = "Click over {quota} times today."

CLICK_FIELDS = ("user_id", "ad_id", "ts")
QUOTA_KEYS = ("user_id", "ad_id", "click_day")
PROVINCE_WINDOWS = SlidingWindows(HOUR, 5 * SECOND)


def read_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the clicks with a non-null user, ad and timestamp."""
    return AD_CLICKS.read(spark, data_dir).filter(all_not_null(*CLICK_FIELDS))


def number_clicks(
    clicks: DataFrame, quota: int = DAILY_CLICK_QUOTA, zone: str = "UTC"
) -> DataFrame:
    """Add ``click_number`` in arrival order per user, ad and ``click_day`` in time zone ``zone``.

    Numbering stops at the first click over the quota. Later clicks do not affect any result, and
    dropping them before the shuffle prevents data skew from click bots.
    """
    dated_clicks = clicks.withColumn("click_day", to_local_date("ts", zone))
    return top_n_per_group(
        dated_clicks, QUOTA_KEYS, ["seq"], quota + 1, rank="click_number"
    )


def filter_within_quota(
    numbered_clicks: DataFrame, quota: int = DAILY_CLICK_QUOTA
) -> DataFrame:
    return numbered_clicks.filter(col("click_number") <= quota).drop(
        "click_day", "click_number"
    )


def build_quota_warnings(
    numbered_clicks: DataFrame, quota: int = DAILY_CLICK_QUOTA
) -> DataFrame:
    """Return one warning per user, ad and day, triggered by the first click over the quota."""
    return numbered_clicks.filter(col("click_number") == quota + 1).select(
        *QUOTA_KEYS,
        col("seq").alias("alert_seq"),
        col("ts").alias("alert_ts"),
        lit(_QUOTA_WARNING_TEMPLATE.format(quota=quota)).alias("message"),
    )


def summarize_billable_clicks(
    clicks: DataFrame, quota: int = DAILY_CLICK_QUOTA
) -> DataFrame:
    """Count clicks per day and ad: in total, within quota, and from users who exceeded no quota."""
    click_count = col("count")
    dated_clicks = clicks.withColumn("click_day", to_local_date("ts")).filter(
        all_not_null(*QUOTA_KEYS)
    )
    user_ad_counts = dated_clicks.groupBy(*QUOTA_KEYS).count()
    user_max_counts = user_ad_counts.groupBy("click_day", "user_id").agg(
        F.max(click_count).alias("worst")
    )
    blacklisted_users = user_max_counts.filter(col("worst") > quota)
    return (
        lookup_join(user_ad_counts, blacklisted_users, ["click_day", "user_id"], "left")
        .groupBy("click_day", "ad_id")
        .agg(
            F.sum(click_count).alias("total_clicks"),
            F.sum(least(click_count, lit(quota))).alias("billable_clicks"),
            count_if(click_count > quota).alias("blacklisted_users"),
            F.sum(when(col("worst").isNull(), click_count).otherwise(0)).alias(
                "clean_clicks"
            ),
        )
    )


def rank_ads(clicks: DataFrame, window: timedelta = HOUR, top_n: int = 3) -> DataFrame:
    """Return the most clicked ads per window and province, with their distinct user counts."""
    counts = (
        clicks.filter(all_not_null("province"))
        .groupBy(period_end("ts", window).alias("window_end"), "province", "ad_id")
        .agg(count("*").alias("click_count"), count_distinct("user_id").alias("users"))
    )
    ranked = top_n_per_group(
        counts, ["window_end", "province"], [desc("click_count"), "ad_id"], top_n
    )
    return ranked.select(
        "window_end", "province", "rank", "ad_id", "click_count", "users"
    )


def attribute_purchases(
    clicks: DataFrame, behavior: DataFrame, lookback: timedelta = DAY
) -> DataFrame:
    """Count clicks and purchases per ad, using last-click attribution within ``lookback``."""
    clicks = checkpoint_dataframe(clicks.select("user_id", "ts", "seq", "ad_id"))
    fields = ["user_id", "item_id", "ts"]
    purchases = checkpoint_dataframe(
        behavior.filter(has_behavior(BUY) & all_not_null(*fields))
        .select(fields)
        .distinct()
    )
    attributed_counts = (
        as_of_join(purchases, clicks, ["user_id"], before="click")
        .filter(col("click.ts") >= shift_timestamp("ts", -lookback))
        .groupBy("click.ad_id")
        .agg(count("*").alias("purchases"), count_distinct("user_id").alias("buyers"))
    )
    click_counts = clicks.groupBy("ad_id").agg(count("*").alias("click_count"))
    return click_counts.join(attributed_counts, "ad_id", "left").fillna(
        0, ["purchases", "buyers"]
    )


def cap_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 clicks per user, ad and day, by arrival order."""
    return filter_within_quota(number_clicks(read_clicks(spark, data_dir)))


def ad_blacklist_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one warning per user, ad and day with more than 100 clicks."""
    return build_quota_warnings(number_clicks(read_clicks(spark, data_dir)))


def ad_click_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily billing summary per ad, with and without clicks from blacklisted users."""
    return summarize_billable_clicks(read_clicks(spark, data_dir))


def top_ads_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most clicked ads per province and hour, after applying the quota."""
    return rank_ads(cap_ad_clicks(spark, data_dir))


def ad_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases to the buyer's last ad click within a day, after applying the quota."""
    return attribute_purchases(
        cap_ad_clicks(spark, data_dir), USER_BEHAVIOR.read(spark, data_dir)
    )
