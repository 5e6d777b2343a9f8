"""Logistic regression on soft labels, for a bounded sample of sparse rows.

Spark ML's optimizer scales every feature by its standard deviation. Most hashed words are so rare
that this leaves the regularized problem too ill-conditioned to converge, so the fit is done here.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

_NEWTON_STEPS, _GRADIENT_TOLERANCE = 20, 1e-6
_SOLVER_STEPS, _SOLVER_TOLERANCE = 30, 0.1


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class SparseRows:
    """Labeled sparse rows, stored consecutively. Row ``i`` has ``lengths[i] >= 1`` entries."""

    labels: np.ndarray
    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        row_starts = np.cumsum(self.lengths) - self.lengths
        return np.add.reduceat(self.values * vector.take(self.columns), row_starts)

    def transposed_times(self, vector: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * np.repeat(vector, self.lengths), width
        )


def fit_logistic_regression(
    blocks: Sequence[SparseRows], width: int, offset: float, penalty: float
) -> np.ndarray:
    """Fit L2-regularized logistic regression weights using Newton's method.

    Minimizes the mean cross-entropy plus ``penalty / 2`` times the sum of squared weights. Rows
    are processed in blocks so that no intermediate array is as large as the sample.
    """
    weights, n_rows = np.zeros(width), max(
        1, sum(len(block.labels) for block in blocks)
    )

    def apply_hessian(
        probabilities: list[np.ndarray], direction: np.ndarray
    ) -> np.ndarray:
        weighted_products = (
            (b, p * (1 - p) * b.times(direction)) for b, p in zip(blocks, probabilities)
        )
        return mean_by_column(weighted_products) + penalty * direction

    def mean_by_column(
        block_values: Iterable[tuple[SparseRows, np.ndarray]],
    ) -> np.ndarray:
        return (
            sum(block.transposed_times(values, width) for block, values in block_values)
            / n_rows
        )

    for _ in range(_NEWTON_STEPS):
        probabilities = [sigmoid(block.times(weights) + offset) for block in blocks]
        residuals = (
            (block, p - block.labels) for block, p in zip(blocks, probabilities)
        )
        gradient = mean_by_column(residuals) + penalty * weights
        if np.linalg.norm(gradient) < _GRADIENT_TOLERANCE:
            break
        weights -= _solve_conjugate_gradient(
            partial(apply_hessian, probabilities), gradient
        )
    return weights


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve the positive definite system ``matvec(x) = rhs`` by conjugate gradients."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    error = initial_error = np.square(rhs).sum()
    for _ in range(_SOLVER_STEPS):
        product = matvec(direction)
        step_size = error / (direction * product).sum()
        solution = solution + step_size * direction
        residual = residual - step_size * product
        error, previous_error = np.square(residual).sum(), error
        if error < _SOLVER_TOLERANCE**2 * initial_error:
            break
        direction = residual + error / previous_error * direction
    return solution
