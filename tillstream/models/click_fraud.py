"""Fraud scoring for every user who clicks ads, including those who stay under the click quota."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    log1p,
    nvl2,
    pmod,
    posexplode,
    when,
    xxhash64,
    zeroifnull,
)

from tillstream.functions.times import HOUR, MINUTE, SECOND, bucket
from tillstream.models.training import (
    fit_classifier,
    evaluate_classifier,
    report_metrics,
)
from tillstream.plans.ads import read_clicks
from tillstream.session import checkpoint_dataframe, new_work_dir
from tillstream.sources.feeds import CLICK_REVIEWS

_TIME_SCALES = {
    "ten_seconds": 10 * SECOND,
    "minute": MINUTE,
    "ten_minutes": 10 * MINUTE,
}
_DIMENSIONS = [*_TIME_SCALES, "hour_of_day", "ad", "province"]
_FEATURES = [
    "volume",
    "night_share",
    *(f"{dimension}_variety" for dimension in _DIMENSIONS),
    *(f"{dimension}_peak" for dimension in _DIMENSIONS),
]
_NIGHT_HOURS = 6

# Labelled users whose id is divisible by this are held out as the test set.
_TEST_SPLIT_MODULUS = 5


def build_clicker_features(clicks: DataFrame) -> DataFrame:
    """Build per-user features for the distribution of clicks over time, ads and provinces.

    For each dimension, *variety* is the number of distinct values and *peak* is the click count of
    the most frequent value. Both are derived from per-value counts, which avoids sorting clicks.
    """
    dimension_exprs = {
        name: bucket("ts", width) for name, width in _TIME_SCALES.items()
    } | {
        "hour_of_day": pmod(bucket("ts", HOUR), lit(24)),
        "ad": col("ad_id"),
        "province": nvl2("province", xxhash64("province"), lit(None)),
    }
    unpivoted = posexplode(
        array(*(dimension_exprs[name] for name in _DIMENSIONS))
    ).alias("facet", "value")
    counts = (
        clicks.select("user_id", unpivoted).groupBy("user_id", "facet", "value").count()
    )

    dimension_counts = {
        name: when(col("facet") == i, col("count"))
        for i, name in enumerate(_DIMENSIONS)
    }
    non_null_counts = {
        name: when(col("value").isNotNull(), count)
        for name, count in dimension_counts.items()
    }
    total_clicks = F.sum(dimension_counts["ad"])
    night_clicks = F.sum(
        when(col("value") < _NIGHT_HOURS, dimension_counts["hour_of_day"])
    )
    return counts.groupBy("user_id").agg(
        total_clicks.alias("click_count"),
        log1p(total_clicks).alias("volume"),
        (zeroifnull(night_clicks) / (total_clicks + 1)).alias("night_share"),
        *(
            log1p(F.count(non_null_counts[name])).alias(f"{name}_variety")
            for name in _DIMENSIONS
        ),
        *(
            log1p(zeroifnull(F.max(non_null_counts[name]))).alias(f"{name}_peak")
            for name in _DIMENSIONS
        ),
    )


def score_clickers(clicks: DataFrame, model_dir: str) -> DataFrame:
    """Score the users in new ``clicks`` with the model saved by a previous training run."""
    scored = PipelineModel.load(f"{model_dir}/model").transform(
        build_clicker_features(clicks)
    )
    return scored.select("user_id", "click_count", "fraud_score")


def click_fraud_scores(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Train on review labels, save the model and its metrics, and score every clicker."""
    model_dir = model_dir or new_work_dir(spark, "click_fraud")
    labels = CLICK_REVIEWS.read(spark, data_dir).withColumnRenamed("is_fraud", "label")
    split = (
        when(col("label").isNull(), "unreviewed")
        .when(col("user_id") % _TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    features = build_clicker_features(read_clicks(spark, data_dir))
    users = checkpoint_dataframe(
        features.join(labels, "user_id", "left").withColumn("role", split)
    )

    model = fit_classifier(
        users.filter(col("role") == "train"), _FEATURES, "fraud_score"
    )
    model.save(f"{model_dir}/model")
    scored = model.transform(users)
    metrics = evaluate_classifier(scored.filter(col("role") == "test"), "fraud_score")
    report_metrics(spark, model_dir, **metrics)
    return scored.select("user_id", "click_count", "role", "fraud_score")
