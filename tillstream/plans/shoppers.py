"""Shopper behavior: sessions, cart abandonment, conversion funnels and item transitions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from tillstream.functions.fields import all_not_null
from tillstream.functions.times import HOUR, MICROSECOND, MINUTE, shift_timestamp
from tillstream.operators.joins import Interval, interval_anti_join
from tillstream.operators.journeys import (
    count_funnel,
    count_page_transitions,
    sessionize,
)
from tillstream.operators.ranking import top_n_per_group
from tillstream.plans.traffic import (
    BUY,
    CART,
    SAVE,
    VIEW,
    has_behavior,
    select_page_views,
)
from tillstream.sources.feeds import USER_BEHAVIOR

SESSION_GAP = 30 * MINUTE
CART_TIMEOUT = HOUR


def cut_sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize events by user. Supports both batch and streaming DataFrames."""
    count_conditions = {
        "event_count": lit(True),
        "page_views": has_behavior(VIEW),
        "buys": has_behavior(BUY),
    }
    return sessionize(events, ["user_id"], gap, count_conditions)


def find_abandoned_carts(
    events: DataFrame, timeout: timedelta = CART_TIMEOUT
) -> DataFrame:
    """Return add-to-cart events where the user did not buy the item within ``timeout``."""
    join_keys = ["user_id", "item_id"]
    carts = (
        events.filter(has_behavior(CART))
        .select(*join_keys, col("ts").alias("cart_ts"))
        .distinct()
    )
    purchase_interval = Interval("cart_ts", "ts", timedelta(0), timeout - MICROSECOND)
    abandoned = interval_anti_join(
        carts, events.filter(has_behavior(BUY)), join_keys, purchase_interval
    )
    return abandoned.withColumn("remind_ts", shift_timestamp("cart_ts", timeout))


def compute_conversion_funnel(events: DataFrame) -> DataFrame:
    """Count (user, item) pairs per category at each funnel stage: view, cart or save, purchase."""
    stages = {
        "viewed": has_behavior(VIEW),
        "interested": has_behavior(CART, SAVE),
        "bought": has_behavior(BUY),
    }
    funnel = count_funnel(
        events, ["user_id", "item_id", "category_id"], "category_id", stages
    )
    return funnel.withColumn("conversion", col("bought") / col("viewed"))


def rank_next_items(
    views: DataFrame, gap: timedelta = SESSION_GAP, top: int = 5
) -> DataFrame:
    """Rank the items most often viewed directly after each item, with their share of its transitions."""
    transitions = count_page_transitions(views, "user_id", "item_id", gap).toDF(
        "item_id", "next_item_id", "moves"
    )
    totals = transitions.groupBy("item_id").agg(F.sum("moves").alias("all_moves"))
    ranked = top_n_per_group(
        transitions, ["item_id"], [desc("moves"), "next_item_id"], top
    )
    share = (col("moves") / col("all_moves")).alias("share")
    return ranked.join(totals, "item_id").select(
        "item_id", "rank", "next_item_id", "moves", share
    )


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sessions, using a 30-minute inactivity gap."""
    return cut_sessions(
        USER_BEHAVIOR.read(spark, data_dir).filter(all_not_null("user_id", "ts"))
    )


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reminder for each item added to a cart and not purchased within an hour."""
    events = USER_BEHAVIOR.read(spark, data_dir)
    return find_abandoned_carts(events.filter(all_not_null("user_id", "item_id", "ts")))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often a viewed item is saved or added to a cart and then bought, per category."""
    events = USER_BEHAVIOR.read(spark, data_dir)
    return compute_conversion_funnel(events.filter(all_not_null(*USER_BEHAVIOR.fields)))


def items_viewed_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five items most often viewed directly after each item."""
    events = USER_BEHAVIOR.read(spark, data_dir)
    return rank_next_items(select_page_views(events, "user_id", "item_id"))
