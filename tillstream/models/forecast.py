"""Next-day forecast of hourly page views per category."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, explode, lit, pmod

from tillstream.functions.times import DAY, HOUR, bucket, bucket_start, utc_day_start
from tillstream.models.training import HELD_OUT_DAY, report_metrics
from tillstream.plans.traffic import select_page_views
from tillstream.session import checkpoint_dataframe, new_work_dir
from tillstream.sources.feeds import USER_BEHAVIOR

_HOURS_PER_DAY = 24


def forecast_views(views: DataFrame, day: date, history_days: int = 6) -> DataFrame:
    """Return actual, flat-baseline and predicted views for each category and hour of ``day``.

    The prediction distributes a category's mean daily views according to the site-wide hourly
    seasonality. Per-category seasonality is too noisy to improve on this.
    """
    ts, day_start = col("ts"), utc_day_start(day)
    counts = checkpoint_dataframe(
        views.filter(ts < utc_day_start(day + DAY))
        .groupBy(
            "category_id", pmod(bucket(ts, HOUR), lit(_HOURS_PER_DAY)).alias("hour")
        )
        .agg(
            bool_or(ts < day_start).alias("is_known"),
            count_if(
                (ts >= utc_day_start(day - history_days * DAY)) & (ts < day_start)
            ).alias("recent"),
            count_if(ts >= day_start).alias("actual_views"),
        )
    )
    grid = (
        counts.filter("is_known")
        .select("category_id")
        .distinct()
        .withColumn("hour", explode(lit(list(range(_HOURS_PER_DAY)))))
        .join(counts, ["category_id", "hour"], "left")
        .join(counts.groupBy("hour").agg(F.sum("recent").alias("site")), "hour", "left")
        .fillna(0)
    )

    category_window = Window.partitionBy("category_id")
    category_total = F.sum("recent").over(category_window)
    hourly_share = (col("site") + 1) / (
        F.sum("site").over(category_window) + _HOURS_PER_DAY
    )
    return grid.select(
        "category_id",
        bucket_start(bucket(day_start, HOUR) + col("hour"), HOUR).alias("hour_start"),
        "actual_views",
        (category_total / (history_days * _HOURS_PER_DAY)).alias("baseline_views"),
        (category_total / history_days * hourly_share).alias("predicted_views"),
    )


def traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = HELD_OUT_DAY,
    model_dir: str | None = None
) -> DataFrame:
    """Forecast a day's hourly page views per category from prior days and report error metrics."""
    views = select_page_views(USER_BEHAVIOR.read(spark, data_dir), "category_id")
    forecast = checkpoint_dataframe(forecast_views(views, day))
    actual = col("actual_views")
    errors = forecast.agg(
        F.sum(actual).alias("actual_views"),
        F.sum(F.abs(col("predicted_views") - actual)).alias("absolute_error"),
        F.sum(F.abs(col("baseline_views") - actual)).alias("baseline_absolute_error"),
    )
    output_dir = model_dir or new_work_dir(spark, "forecast")
    report_metrics(spark, output_dir, day=day, **errors.first().asDict())
    return forecast
