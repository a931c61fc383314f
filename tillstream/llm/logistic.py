"""Logistic regression on a few features, fitted on a bounded sample and scored on executors."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tillstream.llm.arrays import flat_values

_L2_PENALTY = 1.0
_NEWTON_STEPS = 50
# Floor on the standard deviation, so standardization does not blow up near-constant features.
_MIN_FEATURE_SCALE = 0.01


@dataclass(frozen=True)
class LogisticModel:
    weights: tuple[float, ...]
    intercept: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return (features * self.weights).sum(axis=1) + self.intercept

    def probability(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.log_odds(features))


def fit_logistic(
    train_df: DataFrame, n_features: int, max_rows: int, prior: float
) -> LogisticModel:
    """Fit a model predicting ``label`` from ``features``, using at most ``max_rows`` rows.

    The L2 penalty shrinks predictions toward ``prior``. With no rows, the model predicts ``prior``.
    """
    table = train_df.select("features", "label").limit(max_rows).toArrow()
    prior_log_odds = float(np.log(prior / (1 - prior)))
    if not table.num_rows:
        return LogisticModel((0.0,) * n_features, prior_log_odds)

    features = flat_values(table["features"].combine_chunks())[0].reshape(
        -1, n_features
    )
    labels = table["label"].to_numpy()
    # Sort so that floating-point rounding does not depend on the input row order.
    order = np.lexsort([labels, *features.T])
    features, labels = features[order], labels[order]
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), _MIN_FEATURE_SCALE)
    design_matrix = np.column_stack([(features - mean) / scale, np.ones(len(labels))])

    def loss(coefs: np.ndarray) -> float:
        margins = (2 * labels - 1) * (design_matrix @ coefs + prior_log_odds)
        return np.logaddexp(0, -margins).sum() + _L2_PENALTY * (coefs @ coefs) / 2

    coefs = np.zeros(n_features + 1)
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(design_matrix @ coefs + prior_log_odds)
        hessian = (
            design_matrix.T * (probs * (1 - probs))
        ) @ design_matrix + _L2_PENALTY * np.eye(n_features + 1)
        step = np.linalg.solve(
            hessian, design_matrix.T @ (labels - probs) - _L2_PENALTY * coefs
        )
        if np.abs(step).max() < 1e-6:
            break
        while loss(coefs + step) > loss(coefs):
            step /= 2
        coefs += step

    weights = coefs[:-1] / scale
    return LogisticModel(
        tuple(weights.tolist()), float(prior_log_odds + coefs[-1] - weights @ mean)
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
