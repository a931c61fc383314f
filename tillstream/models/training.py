"""Shared training utilities: the held-out day, a binary classifier and metrics reporting."""

import json
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from tillstream.session import checkpoint_dataframe
from tillstream.sources import storage

logger = logging.getLogger(__name__)

# Models are trained on the days before this one and evaluated on it.
HELD_OUT_DAY = date(2024, 3, 10)

_REGULARIZATION = 1e-3
_PRIOR_WEIGHT = 0.01


def fit_classifier(
    train_df: DataFrame, feature_cols: Sequence[str], score_col: str
) -> PipelineModel:
    """Fit a logistic regression on the boolean ``label``, with probabilities in ``score_col``.

    Iteratively reweighted least squares needs only a few passes over the data. One low-weight
    pseudo-example per class keeps the fit defined when the input is empty or has only one class.
    """
    weighted = train_df.select(
        *feature_cols, col("label").cast("double"), lit(1.0).alias("weight")
    )
    prior = train_df.sparkSession.range(2, numPartitions=1).select(
        *(lit(0.0) for _ in feature_cols), col("id").cast("double"), lit(_PRIOR_WEIGHT)
    )
    regression = GeneralizedLinearRegression(
        family="binomial",
        regParam=_REGULARIZATION,
        weightCol="weight",
        predictionCol=score_col,
    )
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    return Pipeline(stages=[assembler, regression]).fit(
        checkpoint_dataframe(weighted.union(prior))
    )


def evaluate_classifier(
    scored_df: DataFrame, score_col: str
) -> dict[str, float | None]:
    """Compute ROC AUC and calibration metrics for ``score_col`` against the boolean ``label``."""
    predictions = checkpoint_dataframe(
        scored_df.select(score_col, col("label").cast("double"))
    )
    row_count, positive_rate, mean_score = predictions.agg(
        count("*"), avg("label"), avg(score_col)
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col)
    roc_auc = (
        evaluator.evaluate(predictions) if row_count and 0 < positive_rate < 1 else None
    )
    return {
        "cases": row_count,
        "positive_share": positive_rate,
        "mean_score": mean_score,
        "roc_area": roc_auc,
    }


def report_metrics(spark: SparkSession, folder: str, **metrics: object) -> None:
    """Log a model's quality figures, and store them as ``quality.json`` in the run's own folder."""
    path = f"{folder}/quality.json"
    report = json.dumps(metrics, default=str)
    logger.info("quality of %s: %s", folder, report)
    if storage.exists(spark, path):
        raise FileExistsError(
            f"{folder} holds an earlier run's report; use a new folder"
        )
    storage.write_note(spark, path, report)
