"""Ridge logistic regression for a small number of features, solved to full precision.

MLlib's optimizer takes dozens of passes over the data and stops when the loss plateaus, which leaves
the coefficients accurate to only half of their digits. With few features, one pass can aggregate the
gradient and the full Hessian, and Newton's method then converges in about six passes.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Newton's method converges quadratically, so iterating after a step this small gains no precision.
_STEP_TOLERANCE = 1e-7
_MAX_ITERATIONS = 100


class _ObjectiveEvaluation(NamedTuple):
    """The loss, gradient and Hessian (``curvature``) of the objective at a given weight vector."""

    loss: float
    gradient: np.ndarray
    curvature: np.ndarray


def fit(df: DataFrame, base_rate: float, penalty: float) -> np.ndarray:
    """Fit a 0/1 label column followed by non-null features, returning the intercept and then the coefficients.

    Minimizes the mean log loss plus ``penalty`` times the sum of squared coefficients. The intercept is
    initialized from ``base_rate``, the mean label, which must lie strictly between 0 and 1.
    """
    weights = np.array(
        [math.log(base_rate / (1 - base_rate))] + [0.0] * (len(df.columns) - 1)
    )
    step, best_loss = np.zeros_like(weights), math.inf
    for _ in range(_MAX_ITERATIONS):
        objective = _evaluate_objective(df, weights + step, penalty)
        if objective.loss > best_loss and not math.isclose(objective.loss, best_loss):
            step /= 2
            continue
        weights = weights + step
        best_loss = objective.loss
        step = -np.linalg.lstsq(objective.curvature, objective.gradient, rcond=None)[0]
        if np.abs(step).max() < _STEP_TOLERANCE:
            return weights + step
    raise ArithmeticError(
        f"The fit has not converged in {_MAX_ITERATIONS} passes; it needs a greater penalty."
    )


def _evaluate_objective(
    df: DataFrame, weights: np.ndarray, penalty: float
) -> _ObjectiveEvaluation:
    """Compute the loss, gradient and Hessian in one pass by aggregating per-partition partial sums."""
    num_weights = len(weights)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(2 + num_weights + num_weights**2)
        for batch in batches:
            y, *features = (column.to_numpy() for column in batch.columns)
            x = np.column_stack([np.ones(len(y)), *features])
            margin = x @ weights
            softplus = np.logaddexp(0, margin)
            p = np.exp(margin - softplus)
            loss = np.sum(softplus - y * margin)
            gradient = x.T @ (p - y)
            hessian = (x.T * p * (1 - p)) @ x
            sums += np.concatenate([[len(y), loss], gradient, hessian.ravel()])
        yield pa.record_batch({"entry": np.arange(len(sums)), "value": sums})

    totals = (
        df.mapInArrow(compute_partial_sums, "entry long, value double")
        .groupBy("entry")
        .sum("value")
        .collect()
    )
    count, *sums = (value for _, value in sorted(totals))
    (loss,), gradient, hessian = np.split(np.array(sums) / count, [1, 1 + num_weights])
    ridge = np.diag([0] + [2 * penalty] * (num_weights - 1))
    return _ObjectiveEvaluation(
        loss + weights @ ridge @ weights / 2,
        gradient + ridge @ weights,
        hessian.reshape(num_weights, num_weights) + ridge,
    )
