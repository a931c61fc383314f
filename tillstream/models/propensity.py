"""Next-day purchase propensity model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, log, log1p

from tillstream.functions.fields import all_not_null
from tillstream.functions.times import DAY, to_local_date, utc_day_start
from tillstream.models.training import (
    HELD_OUT_DAY,
    fit_classifier,
    evaluate_classifier,
    report_metrics,
)
from tillstream.plans.traffic import BUY, CART, SAVE, has_behavior
from tillstream.session import checkpoint_dataframe, new_work_dir
from tillstream.sources.feeds import USER_BEHAVIOR

_ACTIONS = {"buys": BUY, "carts": CART, "saves": SAVE}
_VOLUME_METRICS = ["events", "buys", "active_days", "buying_days"]
_FEATURES = [
    *(f"{name}_level" for name in _VOLUME_METRICS),
    *(f"{name}_rate" for name in _ACTIONS),
]

# Per-user rates are smoothed towards the global rates with a prior worth this many events.
_PRIOR_EVENTS = 10


def predict_purchases(behavior: DataFrame, day: date) -> DataFrame:
    """Predict the probability of a purchase on ``day`` for each user seen before that day.

    The model is trained on the same task shifted one day earlier, where labels are available.
    """
    daily_activity = checkpoint_dataframe(
        _aggregate_daily_activity(behavior.filter(col("ts") < utc_day_start(day)))
    )
    train_df = _add_labels(
        _build_user_features(daily_activity.filter(col("day") < day - DAY)),
        daily_activity,
        day - DAY,
    )
    model = fit_classifier(train_df, _FEATURES, "buy_probability")
    return model.transform(_build_user_features(daily_activity)).select(
        "user_id",
        col("events").alias("past_events"),
        col("buys").alias("past_buys"),
        "buy_probability",
    )


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = HELD_OUT_DAY,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict each known user's purchase probability on ``cutoff`` and report that day's metrics."""
    behavior = USER_BEHAVIOR.read(spark, data_dir).filter(all_not_null("user_id", "ts"))
    predictions = checkpoint_dataframe(predict_purchases(behavior, cutoff))
    is_cutoff_day = (col("ts") >= utc_day_start(cutoff)) & (
        col("ts") < utc_day_start(cutoff + DAY)
    )
    test_df = _add_labels(
        predictions, _aggregate_daily_activity(behavior.filter(is_cutoff_day)), cutoff
    )
    metrics = evaluate_classifier(test_df, "buy_probability")
    report_metrics(
        spark, model_dir or new_work_dir(spark, "propensity"), cutoff=cutoff, **metrics
    )
    return predictions


def _aggregate_daily_activity(behavior: DataFrame) -> DataFrame:
    action_counts = (
        count_if(has_behavior(action)).alias(name) for name, action in _ACTIONS.items()
    )
    by_user_day = behavior.groupBy("user_id", to_local_date("ts").alias("day"))
    return by_user_day.agg(count("*").alias("events"), *action_counts)


def _build_user_features(daily_activity: DataFrame) -> DataFrame:
    """Build features normalized by the average user, so they stay comparable as history grows."""
    users = daily_activity.groupBy("user_id").agg(
        *(F.sum(name).alias(name) for name in ["events", *_ACTIONS]),
        count("*").alias("active_days"),
        count_if(col("buys") > 0).alias("buying_days"),
    )
    means_row = users.agg(
        *(avg(name).alias(name) for name in {*_VOLUME_METRICS, *_ACTIONS})
    ).first()
    means = {name: value or 1.0 for name, value in means_row.asDict().items()}

    levels = {
        f"{name}_level": log1p(col(name) / means[name]) for name in _VOLUME_METRICS
    }
    rates = {
        f"{name}_rate": log(
            (col(name) * means["events"] / means[name] + _PRIOR_EVENTS)
            / (col("events") + _PRIOR_EVENTS)
        )
        for name in _ACTIONS
    }
    return users.withColumns(levels | rates)


def _add_labels(users: DataFrame, daily_activity: DataFrame, day: date) -> DataFrame:
    labels = daily_activity.filter(col("day") == day).select(
        "user_id", (col("buys") > 0).alias("label")
    )
    return users.join(labels, "user_id", "left").fillna(False, ["label"])
