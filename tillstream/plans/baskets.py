"""Market basket analysis of items bought by the same users."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, collect_list, get, sort_array, when

from tillstream.functions.fields import all_not_null
from tillstream.operators.joins import lookup_join
from tillstream.plans.traffic import BUY, has_behavior
from tillstream.session import checkpoint_dataframe, get_shuffle_partitions
from tillstream.sources.feeds import USER_BEHAVIOR


def mine_association_rules(
    purchases: DataFrame, min_buyers: int = 5, least_share: float = 0.001
) -> DataFrame:
    """Mine association rules with FP-Growth and return their confidence and lift.

    A basket contains all items that a user bought. An itemset is frequent if it appears in at least
    ``min_buyers`` baskets and at least ``least_share`` of all baskets. Infrequent items are pruned
    from the baskets first, so basket size does not grow with the catalogue.
    """
    user_items = checkpoint_dataframe(purchases.select("user_id", "item_id").distinct())
    basket_count = user_items.select("user_id").distinct().count()
    min_support_count = max(
        min_buyers, math.ceil(basket_count * Fraction(str(least_share))), 1
    )
    frequent_items = (
        user_items.groupBy("item_id").count().filter(col("count") >= min_support_count)
    )
    baskets = (
        lookup_join(user_items, frequent_items, ["item_id"], "left")
        .groupBy("user_id")
        .agg(collect_list(when(all_not_null("count"), col("item_id"))).alias("items"))
    )
    fp_growth = FPGrowth(
        minSupport=min((min_support_count - 0.5) / max(basket_count, 1), 1.0),
        minConfidence=0.0,
        numPartitions=get_shuffle_partitions(purchases.sparkSession),
    )
    return fp_growth.fit(checkpoint_dataframe(baskets)).associationRules.select(
        array_join(sort_array("antecedent").cast("array<string>"), ",").alias(
            "given_items"
        ),
        get("consequent", 0).alias("item_id"),
        F.round(col("support") * basket_count).cast("bigint").alias("buyers"),
        "confidence",
        "lift",
    )


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules for items bought by the same users, for bundling and cross-selling."""
    behavior = USER_BEHAVIOR.read(spark, data_dir)
    return mine_association_rules(
        behavior.filter(has_behavior(BUY) & all_not_null("user_id", "item_id"))
    )
