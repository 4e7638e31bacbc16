"""Fit the run weights that minimise the validation loss of a weighted blend.

The loss is convex in the weights, so Newton's method converges in a few passes. Spark aggregates
the gradient and Hessian over all rows; the driver only receives one value per pair of runs.
"""

import logging
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, log

from clickmill.functions.probability import log_loss, outcome_probability
from clickmill.operators.evaluation import sum_columns, align_runs
from clickmill.session import checkpoint
from clickmill.sources.local import create_local_dataframe

# Stop once the loss is provably within this relative tolerance of the minimum.
TOLERANCE = 1e-6
MAX_NEWTON_STEPS = 100

_STEP_LENGTHS = (1.0, 0.9, 0.5, 0.2, 0.05, 1e-2, 1e-3, 1e-5)
_MAX_TRANSFERS = 10_000
_RESULT_SCHEMA = "run_id bigint, weight double, n_rows bigint, log_loss double"

logger = logging.getLogger(__name__)


def fit_weights(predictions: DataFrame, impressions: DataFrame) -> DataFrame:
    """Return non-negative run weights that sum to 1, with the row count and blended log loss."""
    spark = predictions.sparkSession
    aligned, probs = align_runs(predictions, impressions)
    click = col("click")
    likelihoods = {
        f"outcome_{idx}": outcome_probability(click, prob)
        for idx, prob in enumerate(probs.values())
    }
    df = checkpoint(aligned.withColumns(likelihoods))
    if df.isEmpty():
        return create_local_dataframe(spark, [], _RESULT_SCHEMA)
    weights = _minimise_log_loss(df, [col(name) for name in likelihoods])
    blended = _weighted_sum(list(probs.values()), weights)
    n_rows, loss = df.agg(count("*"), log_loss(click, blended)).first()
    result = [
        (run, weight, n_rows, loss) for run, weight in zip(probs, weights.tolist())
    ]
    return create_local_dataframe(spark, result, _RESULT_SCHEMA)


def _weighted_sum(columns: list[Column], weights: np.ndarray) -> Column:
    return sum_columns(
        column * weight for column, weight in zip(columns, weights.tolist())
    )


def _minimise_log_loss(df: DataFrame, likelihoods: list[Column]) -> np.ndarray:
    weights = np.full(len(likelihoods), 1 / len(likelihoods))
    for _ in range(MAX_NEWTON_STEPS):
        loss, gradient, hessian = _compute_loss_and_derivatives(
            df, likelihoods, weights
        )
        # By convexity, this duality gap is an upper bound on the remaining improvement.
        if gradient @ weights - gradient.min() <= TOLERANCE * loss:
            break
        target = _minimise_quadratic(weights, gradient, hessian)
        candidates = [
            (1 - step_size) * weights + step_size * target
            for step_size in _STEP_LENGTHS
        ]
        losses = df.agg(
            *(avg(-log(_weighted_sum(likelihoods, c))) for c in candidates)
        ).first()
        if min(losses) >= loss:
            break
        weights = candidates[int(np.argmin(losses))]
    else:
        logger.warning(
            "blend weights were still improving after %d steps", MAX_NEWTON_STEPS
        )
    return weights / weights.sum()


def _compute_loss_and_derivatives(
    df: DataFrame, likelihoods: list[Column], weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the loss, gradient and Hessian in a single pass."""
    ratios = [likelihood / col("mixed") for likelihood in likelihoods]
    loss, mean_ratios, mean_products = (
        df.withColumn("mixed", _weighted_sum(likelihoods, weights))
        .agg(
            avg(-log("mixed")),
            array(*map(avg, ratios)),
            array(*(avg(a * b) for a, b in combinations_with_replacement(ratios, 2))),
        )
        .first()
    )
    hessian = np.zeros((len(ratios), len(ratios)))
    upper = np.triu_indices(len(ratios))
    hessian[upper] = hessian.T[upper] = mean_products
    return loss, -np.array(mean_ratios), hessian


def _minimise_quadratic(
    initial_weights: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    """Minimise the local quadratic model over the simplex by pairwise coordinate descent."""
    weights = initial_weights.copy()
    for _ in range(_MAX_TRANSFERS):
        local_gradient = gradient + hessian @ (weights - initial_weights)
        best = local_gradient.argmin()
        worst = np.where(weights > 0, local_gradient, -np.inf).argmax()
        gradient_gap = local_gradient[worst] - local_gradient[best]
        if gradient_gap <= TOLERANCE**2:
            break
        curvature = (
            hessian[best, best] + hessian[worst, worst] - 2 * hessian[best, worst]
        )
        delta = (
            min(weights[worst], gradient_gap / curvature)
            if curvature > 0
            else weights[worst]
        )
        weights[best] += delta
        weights[worst] -= delta
    return weights
