"""Linear regressors. Spark aggregates the rows into a feature-by-feature matrix, which is solved on the driver."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.columns import PREDICTION
from panelcast.functions.sql import double, quoted
from panelcast.ml.blocks import Block, Blocks
from panelcast.ml.design import VECTOR, DesignMatrix
from panelcast.ml.training import Model, EmptyTrainingSetError, TrainingSet
from panelcast.ml.tweedie import check_power, derivatives, deviance, summarise_labels
from panelcast.operators.correlation import compute_pair_moments

# Prevents exp(score) from underflowing to zero.
_MIN_LINEAR_PREDICTOR = -700.0


class ConvergenceError(ArithmeticError):
    """Raised when an iterative fit does not converge within its step limit."""


@dataclass(eq=False)
class LinearModel(Model):
    """Predicts an intercept plus a weighted sum of features, exponentiated if ``log_link`` is set."""

    coefficients: Sequence[float]
    intercept: float
    log_link: bool = False

    def predict(self, matrix: DesignMatrix) -> DataFrame:
        summed = matrix.with_weighted_sum(PREDICTION, self.coefficients)
        score = f"{double(self.intercept)} + {PREDICTION}"
        prediction = (
            f"exp(greatest({score}, {double(_MIN_LINEAR_PREDICTOR)}))"
            if self.log_link
            else score
        )
        return summed.withColumn(PREDICTION, F.expr(prediction))

    def importances(self) -> list[float]:
        return list(self.coefficients)


@dataclass(frozen=True)
class Ridge:
    """Minimises the sum of squared errors plus ``penalty`` times the sum of squared coefficients.

    The intercept is not penalised and features are not standardised. One pass over the data is reused for
    every penalty, whereas Spark's ``LinearRegression`` would need two passes for each.
    """

    penalty: float = 1.0

    def fit(self, data: TrainingSet) -> LinearModel:
        means, scatter = data.derived(_moments)
        coefficients = _solve_symmetric(
            scatter[:-1, :-1] + self.penalty * np.eye(len(data.inputs)),
            scatter[:-1, -1],
        )
        return LinearModel(
            data.inputs,
            coefficients.tolist(),
            float(means[-1] - means[:-1] @ coefficients),
        )


@dataclass(frozen=True)
class TweedieLinear:
    """A log-linear Tweedie model, fitted by Newton's method with one pass over the rows per step.

    Spark's generalised linear regression can diverge on zero-inflated labels. This solver backtracks when a step
    overshoots, handles collinear features, and stops when the expected relative decrease in deviance is below
    ``tolerance``.
    """

    power: float = 1.5
    tolerance: float = 1e-6
    max_steps: int = 200

    def __post_init__(self) -> None:
        check_power(self.power)

    def fit(self, data: TrainingSet) -> LinearModel:
        blocks, (_, mean_label) = data.derived(Blocks.of), data.derived(
            summarise_labels
        )
        weights = np.append(np.zeros(len(data.inputs)), np.log(mean_label))
        step, best_loss = np.zeros_like(weights), np.inf
        for _ in range(self.max_steps):
            sums = blocks.total(
                partial(_hessian_and_gradient, weights=weights + step, power=self.power)
            )
            hessian = sums[:-1, :-1]
            gradient = sums[-1, :-1]
            loss = sums[-1, -1]
            if not loss <= best_loss:
                step /= 4
                continue
            weights = weights + step
            best_loss = loss
            step = _solve_symmetric(hessian, -gradient)
            if (
                -gradient @ step
                <= self.tolerance * best_loss + np.finfo(float).eps * hessian[-1, -1]
            ):
                break
        else:
            raise ConvergenceError(
                f"The Tweedie model has not converged after {self.max_steps} steps"
            )
        return LinearModel(
            data.inputs, weights[:-1].tolist(), float(weights[-1]), log_link=True
        )


def _moments(data: TrainingSet) -> tuple[np.ndarray, np.ndarray]:
    """Compute the means and scatter matrix of the features and the label, with the label last."""
    n_cols = len(data.inputs) + 1
    pairs = compute_pair_moments(
        data.matrix.with_vector().selectExpr(VECTOR, quoted(data.label)), n_cols
    )
    stats = pairs.selectExpr(
        "a", "b", "mean_a", "IF(spread_a > 0 AND spread_b > 0, cospread, 0D)"
    )
    a, b, mean, comoment = (column.to_numpy() for column in stats.toArrow().columns)
    if not len(a):
        raise EmptyTrainingSetError("There are no training rows")
    means = np.zeros(n_cols)
    scatter = np.zeros((n_cols, n_cols))
    means[a], scatter[a, b], scatter[b, a] = mean, comoment, comoment
    return means, scatter


def _hessian_and_gradient(
    block: Block, weights: np.ndarray, power: float
) -> np.ndarray:
    """Return a block's Hessian, with an extra last row holding its gradient followed by its deviance."""
    # Append a constant feature for the intercept.
    labels = block.labels
    features = np.vstack([block.inputs(), np.ones(len(block.labels))])
    scores = np.clip(
        weights @ features, _MIN_LINEAR_PREDICTOR / 2, -_MIN_LINEAR_PREDICTOR / 2
    )
    gradient, hessian = derivatives(labels, scores, power)
    sums = np.zeros((len(weights) + 1, len(weights) + 1))
    sums[-1] = np.append(features @ gradient, deviance(labels, scores, power).sum())
    features *= np.sqrt(hessian)
    sums[:-1, :-1] = features @ features.T
    return sums


def _solve_symmetric(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a symmetric linear system that may be singular or badly scaled."""
    scale = np.sqrt(np.where(matrix.diagonal() > 0, matrix.diagonal(), 1))
    return (
        np.linalg.lstsq(matrix / np.outer(scale, scale), rhs / scale, rcond=1e-14)[0]
        / scale
    )
