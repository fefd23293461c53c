"""Sparse logistic regression with a Newton conjugate gradient (Newton-CG) solver."""

from __future__ import annotations

import numpy as np

from lossbook.llm.arrays import lengths_to_segment_ids
from lossbook.llm.training import sigmoid

_NEWTON_STEPS = 30
_CG_STEPS = 25


class SparseRows:
    """A sparse matrix built from row ``lengths`` and the concatenated ``columns`` and ``values`` of all rows."""

    def __init__(
        self,
        lengths: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
        n_columns: int,
    ):
        self.height, self.width = len(lengths), n_columns
        self._rows = lengths_to_segment_ids(lengths)
        self._columns = columns.astype(np.intp)
        self._values = values.astype(float)

    @classmethod
    def of(cls, *columns: np.ndarray) -> SparseRows:
        """Build a matrix from a small number of dense columns."""
        n_rows, n_columns = len(columns[0]), len(columns)
        return cls(
            np.full(n_rows, n_columns),
            np.tile(np.arange(n_columns), n_rows),
            np.column_stack(columns).ravel(),
            n_columns,
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product, treating the last element of ``vector`` as the intercept."""
        return (
            np.bincount(self._rows, self._values * vector[self._columns], self.height)
            + vector[-1]
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Return the transposed matrix-vector product, with the intercept term last."""
        return np.append(
            np.bincount(self._columns, self._values * vector[self._rows], self.width),
            vector.sum(),
        )


def fit_logistic(
    features: SparseRows,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    ridge: float,
    prior: np.ndarray | None = None,
) -> np.ndarray:
    """Minimize weighted cross-entropy with an L2 penalty around ``prior``. Return the coefficients, intercept last."""
    prior = np.zeros(features.width + 1) if prior is None else prior

    def compute_loss(coefficients: np.ndarray) -> float:
        logits = features.times(coefficients)
        return (
            sample_weights @ (np.logaddexp(0, logits) - targets * logits)
            + ridge / 2 * ((coefficients - prior) ** 2).sum()
        )

    params = prior.astype(float)
    current_loss = compute_loss(prior)
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(features.times(params))
        gradient = features.transposed_times(
            sample_weights * (probabilities - targets)
        ) + ridge * (params - prior)
        step = _solve_newton_step(
            features,
            sample_weights * probabilities * (1 - probabilities),
            ridge,
            gradient,
        )
        if gradient @ step <= 1e-4 * (1 + current_loss):
            break
        while (new_loss := compute_loss(params - step)) > current_loss:
            step /= 2
        params, current_loss = params - step, new_loss
    return params


def _solve_newton_step(
    features: SparseRows, curvature: np.ndarray, ridge: float, gradient: np.ndarray
) -> np.ndarray:
    """Approximately solve the Newton system using the conjugate gradient method."""
    step = np.zeros_like(gradient)
    residual = gradient
    direction = gradient
    for _ in range(_CG_STEPS):
        residual_norm_sq = residual @ residual
        if residual_norm_sq <= 1e-3 * (gradient @ gradient):
            break
        hessian_product = (
            features.transposed_times(curvature * features.times(direction))
            + ridge * direction
        )
        step_size = residual_norm_sq / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return step
