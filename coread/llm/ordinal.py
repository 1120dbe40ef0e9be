"""Cumulative-link ordinal regression (McCullagh 1980) on sparse features.

All grades share one weight vector and are separated by ordered thresholds:

    P(grade > k) = sigmoid(weights . x - thresholds[k])
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

L1_PENALTY = 0.03
L2_PENALTY = 1e-4
# The absolute value in the L1 penalty is smoothed within this distance of zero.
L1_SMOOTHING = 0.1
TOLERANCE = 1e-5
CURVATURE_HISTORY = 10


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format: the row, column and value of each nonzero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> SparseMatrix:
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted ordinal model. ``grades`` holds the sorted distinct labels, with a threshold between adjacent ones."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    @classmethod
    def fit(
        cls,
        features: SparseMatrix,
        labels: np.ndarray,
        l1: float = L1_PENALTY,
        l2: float = L2_PENALTY,
    ) -> OrdinalModel:
        """Fit the model by maximizing the penalized likelihood.

        With fewer than two distinct grades, the model always predicts the only grade, or zero if there is none.
        """
        grades, grade_indices, grade_counts = np.unique(
            labels, return_inverse=True, return_counts=True
        )
        n_weights = features.shape[1]
        if len(grades) < 2:
            return cls(
                np.zeros(n_weights),
                np.empty(0),
                grades if len(grades) else np.zeros(1, int),
            )

        def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Return weights and thresholds. The first threshold is unconstrained; log gaps keep the rest ordered."""
            first_threshold = params[n_weights]
            log_gaps = params[n_weights + 1 :]
            return params[:n_weights], first_threshold + np.cumsum(
                [0, *np.exp(log_gaps)]
            )

        def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights, thresholds = unpack(params)
            log_likelihood, score_grad, threshold_grad = _log_likelihood_and_gradients(
                features.times(weights), thresholds, grade_indices
            )
            magnitudes = np.hypot(weights, L1_SMOOTHING)
            weight_grad = (
                l1 * weights / magnitudes
                + l2 * weights
                - features.transposed().times(score_grad)
            )
            gap_grad = -np.cumsum(threshold_grad[::-1])[::-1] * np.append(
                1, np.diff(thresholds)
            )
            penalty = (
                l1 * np.sum(magnitudes - L1_SMOOTHING) + l2 / 2 * weights @ weights
            )
            return penalty - log_likelihood, np.append(weight_grad, gap_grad)

        cumulative_probs = np.cumsum(grade_counts)[:-1] / len(labels)
        log_odds = np.log(cumulative_probs / (1 - cumulative_probs))
        initial_params = np.concatenate(
            [np.zeros(n_weights), log_odds[:1], np.log(np.diff(log_odds))]
        )
        curvature = np.append(
            np.bincount(features.columns, features.values**2, n_weights),
            grade_counts[1:],
        )
        return cls(*unpack(minimize(loss, initial_params, 1 / (1 + curvature))), grades)

    def exceeding(self, scores: np.ndarray) -> np.ndarray:
        """Return ``P(grade > k)`` for each score and every grade ``k`` except the last."""
        return _sigmoid(scores[:, None] - self.thresholds)

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        return -np.diff(self.exceeding(scores), prepend=1, append=0)


def minimize(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    preconditioner: np.ndarray,
) -> np.ndarray:
    """Minimize ``loss`` using L-BFGS with backtracking line search, until the improvement is within tolerance.

    :param loss: returns the objective value and its gradient.
    :param preconditioner: an estimate of the diagonal of the inverse Hessian.
    """
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=CURVATURE_HISTORY)
    value, gradient = loss(params)
    while True:
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        direction = direction * preconditioner
        if history:
            step, grad_delta = history[-1]
            direction *= step @ grad_delta / (grad_delta**2 @ preconditioner)
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction += step * (alpha - grad_delta @ direction / (step @ grad_delta))
        with np.errstate(all="ignore"):
            while (
                not (trial := loss(params + direction))[0]
                <= value + 1e-4 * gradient @ direction
            ):
                direction /= 2
        if direction @ (trial[1] - gradient) > 0:
            history.append((direction, trial[1] - gradient))
        improvement, params, (value, gradient) = (
            value - trial[0],
            params + direction,
            trial,
        )
        if improvement <= TOLERANCE * max(abs(value), 1):
            return params


def _log_likelihood_and_gradients(
    scores: np.ndarray, thresholds: np.ndarray, grade_indices: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log likelihood and its gradients with respect to the scores and thresholds.

    To avoid catastrophic cancellation, the probability of a grade between thresholds ``a`` and ``b`` is computed as
    ``sigmoid(b - score) * sigmoid(score - a) * (1 - exp(a - b))``.
    """
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower = bounds[grade_indices]
    upper = bounds[grade_indices + 1]
    log_probs = (
        np.log(-np.expm1(lower - upper))
        - np.logaddexp(0, scores - upper)
        - np.logaddexp(0, lower - scores)
    )
    p_above = _sigmoid(scores - upper)
    p_below = _sigmoid(lower - scores)
    width_grad = 1 / np.expm1(upper - lower)
    bounds_grad = np.bincount(
        grade_indices + 1, p_above + width_grad, len(bounds)
    ) - np.bincount(grade_indices, p_below + width_grad, len(bounds))
    return log_probs.sum(), p_below - p_above, bounds_grad[1:-1]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
