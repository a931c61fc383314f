"""Personalized item recommendations from page views.

The model assumes that a user first picks a category and then an item within it. The probability of
a category is the user's share of views in it, smoothed towards the global share. The probability of
an item is its share of the category's viewers.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    mode,
    when,
    zeroifnull,
)

from tillstream.functions.times import DAY, utc_day_start
from tillstream.models.training import HELD_OUT_DAY, report_metrics
from tillstream.operators.joins import lookup_join
from tillstream.operators.ordered import ordered_scan, sum_before
from tillstream.operators.ranking import top_n_per_group
from tillstream.operators.rows import repeat_rows, repartition_by_keys, union_all
from tillstream.plans.traffic import select_page_views
from tillstream.session import checkpoint_dataframe, new_work_dir
from tillstream.sources.feeds import USER_BEHAVIOR

# The ``shelf`` column identifies a popularity ranking by category id. These sentinels for
# uncategorized items and the full catalogue lie outside the range of category ids.
_UNCATEGORIZED, _EVERYTHING = 2**32, 2**32 + 1

# Weight of the global prior, expressed as a number of viewed items.
_PRIOR_ITEMS = 10.0

# Total number of top-ranked positions to broadcast, split evenly across all rankings.
_FRONT_PLACES = 2**18


class Recommender:
    """Recommends items using per-user history and per-category popularity from ``views``."""

    def __init__(self, views: DataFrame):
        self._viewed = checkpoint_dataframe(
            views.groupBy("user_id", "item_id").agg(
                F.min("category_id").alias("category_id")
            )
        )
        category = coalesce(
            mode("category_id", deterministic=True), lit(_UNCATEGORIZED)
        )
        item_popularity = checkpoint_dataframe(
            self._viewed.groupBy("item_id")
            .agg(F.count("*").alias("viewers"), category.alias("category"))
            .withColumn("shelf", explode(array("category", lit(_EVERYTHING))))
            .withColumn("rarity", -col("viewers"))
        )
        self._shelves = checkpoint_dataframe(
            ordered_scan(
                item_popularity,
                ["shelf"],
                ["rarity", "item_id"],
                place=sum_before(lit(1)),
            )
        )
        self._front_depth = _FRONT_PLACES // max(
            item_popularity.select("shelf").distinct().count(), 1
        )
        self._viewed_count = self._viewed.count()
        category_views = self._viewed.join(
            item_popularity.select("item_id", "shelf"), "item_id"
        )
        self._interests = checkpoint_dataframe(
            repartition_by_keys(
                category_views, ["user_id", "shelf"], 2 * self._viewed_count
            )
            .groupBy("user_id", "shelf")
            .agg(F.count("*").alias("seen"))
        )

    def personal(self, count: int) -> DataFrame:
        """Return each user's ``count`` highest-scoring unviewed items.

        Scores decrease along each ranking, so the best items are at the top of the user's own
        categories or of the full catalogue. No other items need to be scored.
        """
        category_sizes = self._shelves.groupBy("shelf").agg(
            F.sum("viewers").alias("size")
        )
        prior_weight = _PRIOR_ITEMS / max(self._viewed_count, 1)
        user_weight = when(
            col("shelf") != _EVERYTHING, col("seen") / col("size")
        ).otherwise(0)
        interests = lookup_join(self._interests, category_sizes, ["shelf"]).withColumn(
            "pull", user_weight + prior_weight
        )
        return self._best_unviewed(interests, count)

    def popular(self, count: int) -> DataFrame:
        """Return the popularity baseline: each user's ``count`` most popular unviewed items."""
        catalogue = self._interests.filter(col("shelf") == _EVERYTHING)
        return self._best_unviewed(catalogue.withColumn("pull", lit(1.0)), count)

    def _best_unviewed(self, interests: DataFrame, count: int) -> DataFrame:
        # Scanning one extra position per viewed item guarantees enough unviewed candidates. The
        # score at that depth in any ranking is thus a lower bound for the user's recommendations.
        score = col("pull") * col("viewers")
        last_positions = interests.withColumn("place", col("seen") + count - 1)
        depths = lookup_join(
            last_positions, self._shelves, ["shelf", "place"], "left"
        ).select(
            "user_id",
            "shelf",
            "pull",
            (col("place") + 1).alias("depth"),
            zeroifnull(F.max(score).over(Window.partitionBy("user_id"))).alias("floor"),
        )
        positions = repeat_rows(depths, "depth").withColumnRenamed("copy", "place")
        position_count = interests.agg(zeroifnull(F.sum(col("seen") + count))).first()[
            0
        ]
        candidates = (
            self._items_at(positions)
            .filter(score >= col("floor"))
            .select("user_id", "item_id", score.alias("score"))
        )
        scored = (
            repartition_by_keys(candidates, ["user_id", "item_id"], position_count)
            .groupBy("user_id", "item_id")
            .agg(F.max("score").alias("score"))
            .join(self._viewed, ["user_id", "item_id"], "left_anti")
        )
        ranked = top_n_per_group(scored, ["user_id"], [desc("score"), "item_id"], count)
        return ranked.select("user_id", "rank", "item_id", "score")

    def _items_at(self, positions: DataFrame) -> DataFrame:
        # All users look up the same top positions, so broadcast those hot keys to avoid a skewed
        # shuffle. Only users who have viewed very many items need deeper positions.
        join_keys = ["shelf", "place"]
        is_hot_key = col("place") < self._front_depth
        top_items = positions.join(
            broadcast(self._shelves.filter(is_hot_key)), join_keys
        )
        return union_all(
            [
                top_items,
                lookup_join(positions.filter(~is_hot_key), self._shelves, join_keys),
            ]
        )


def recommend_items(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = HELD_OUT_DAY,
    count: int = 10,
    model_dir: str | None = None,
) -> DataFrame:
    """Recommend ``count`` unviewed items per user, based on page views before ``cutoff``.

    Reports how many recommendations were viewed on that day, for both the model and the baseline.
    """
    views = select_page_views(USER_BEHAVIOR.read(spark, data_dir), "user_id", "item_id")
    recommender = Recommender(views.filter(col("ts") < utc_day_start(cutoff)))
    recommendations = checkpoint_dataframe(recommender.personal(count))

    join_keys = ["user_id", "item_id"]
    is_cutoff_day = (col("ts") >= utc_day_start(cutoff)) & (
        col("ts") < utc_day_start(cutoff + DAY)
    )
    held_out = views.filter(is_cutoff_day).select(join_keys).distinct()
    report_metrics(
        spark,
        model_dir or new_work_dir(spark, "recommendations"),
        cutoff=cutoff,
        hits=recommendations.join(held_out, join_keys).count(),
        baseline_hits=recommender.popular(count).join(held_out, join_keys).count(),
    )
    return recommendations
