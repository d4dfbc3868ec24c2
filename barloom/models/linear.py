"""Ridge and logistic regression, solved exactly from per-task aggregates computed with BLAS.

Ridge takes two passes over the samples regardless of the number of alphas. Missing values are imputed
with their column's training mean, the intercept is not penalised, and features are not scaled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from barloom.functions.tensors import flatten_if_size
from barloom.models.distributed import aggregate, score_samples
from barloom.models.moments import Moments, compute_moments

DEFAULT_ALPHA = 1.0

_MAX_NEWTON_STEPS = 100
_NEWTON_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept, and one coefficient and imputation value per feature."""

    coefficients: np.ndarray
    intercept: float
    fill: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return predictions for a feature matrix with one row per sample."""
        return (
            np.where(np.isnan(features), self.fill, features) @ self.coefficients
            + self.intercept
        )

    def prediction(self) -> Column:
        """Return a column of predictions for tensor ``x``, NULL where the tensor has the wrong size."""
        return score_samples(self.score, flatten_if_size(len(self.coefficients)))

    def predict(self, samples: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to ``samples``."""
        return samples.withColumn("prediction", self.prediction())


def solve_ridge(scatter: np.ndarray, means: np.ndarray, alpha: float) -> tuple:
    """Return ``(coefficients, intercept, fill)`` from a centred scatter matrix whose last column is the label."""
    coefficients = np.linalg.solve(
        scatter[:-1, :-1] + alpha * np.eye(len(means) - 1), scatter[:-1, -1]
    )
    return coefficients, float(means[-1] - means[:-1] @ coefficients), means[:-1]


def fit_ridge_path(
    train: DataFrame, moments: Moments, alphas: Sequence[float]
) -> list[LinearModel]:
    """Fit one model per alpha, minimising squared error plus alpha times the sum of squared coefficients."""
    means = moments.means

    def update_scatter(scatter: np.ndarray | None, matrix: np.ndarray) -> np.ndarray:
        centred = np.nan_to_num(matrix - means, copy=False)
        return centred.T @ centred + (0 if scatter is None else scatter)

    scatter = aggregate(train, update_scatter, np.add)
    return [LinearModel(*solve_ridge(scatter, means, alpha)) for alpha in alphas]


def fit_ridge(
    train: DataFrame, moments: Moments | None = None, alpha: float = DEFAULT_ALPHA
) -> LinearModel | None:
    """Fit a ridge model, or return None if ``train`` is empty. Pass precomputed ``moments`` to save a pass."""
    moments = moments or compute_moments(train)
    return moments and fit_ridge_path(train, moments, [alpha])[0]


def _compute_log_loss_terms(
    train: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the total log loss, gradient and Hessian at ``weights``, whose last element is the intercept."""

    def merge_terms(left: tuple, right: tuple) -> tuple:
        return tuple(a + b for a, b in zip(left, right))

    def update_terms(terms: tuple | None, matrix: np.ndarray) -> tuple:
        labels = matrix[:, -1].copy()
        matrix[:, -1] = 1
        margins = matrix @ weights
        softplus = np.logaddexp(0, margins)
        probabilities = np.exp(margins - softplus)
        loss = (softplus - labels * margins).sum()
        hessian = (matrix.T * (probabilities * (1 - probabilities))) @ matrix
        return merge_terms(
            terms or (0, 0, 0), (loss, matrix.T @ (probabilities - labels), hessian)
        )

    return aggregate(train, update_terms, merge_terms)


def fit_logistic(
    train: DataFrame, num_features: int, positive_rate: float
) -> LinearModel:
    """Fit a log-odds model that minimises total log loss plus half the sum of squared coefficients.

    Samples must have ``num_features`` non-missing features and a label of 0 or 1, and both classes must occur.
    Uses Newton's method, which needs a few passes over the data where gradient methods need hundreds.
    """
    penalty = np.append(np.ones(num_features), 0)
    weights = np.append(
        np.zeros(num_features), np.log(positive_rate / (1 - positive_rate))
    )
    step = np.zeros(num_features + 1)
    best_loss = np.inf
    for _ in range(_MAX_NEWTON_STEPS):
        loss, gradient, hessian = _compute_log_loss_terms(train, weights - step)
        loss += penalty @ (weights - step) ** 2 / 2
        if loss > best_loss:
            step = step / 2
            continue
        weights, best_loss = weights - step, loss
        gradient = gradient + penalty * weights
        step = np.linalg.solve(hessian + np.diag(penalty), gradient)
        if gradient @ step <= _NEWTON_TOLERANCE * loss:
            weights = weights - step
            return LinearModel(weights[:-1], float(weights[-1]), np.zeros(num_features))
    raise RuntimeError(
        f"logistic regression did not converge in {_MAX_NEWTON_STEPS} passes"
    )
