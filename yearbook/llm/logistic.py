"""Logistic regression on a bounded sample, for two loss functions that Spark ML does not support.

The span classifier needs soft labels and a prior, and the toxicity classifier needs a pairwise penalty.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-8


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, residuals: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * residuals[self.rows], self.shape[1]
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def log_loss(
    features: SparseRows, labels: np.ndarray, sample_weights: np.ndarray
) -> Objective:
    """Return the weighted cross-entropy objective for soft labels in [0, 1]."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features.times(weights)
        loss = np.sum(sample_weights * (np.logaddexp(0, logits) - labels * logits))
        return loss, features.transposed_times(
            sample_weights * (sigmoid(logits) - labels)
        )

    return objective


def l2_penalty(
    strength: np.ndarray | float, prior_mean: np.ndarray | float = 0.0
) -> Objective:
    """Return an L2 regularization term that shrinks the weights towards `prior_mean`."""
    return lambda weights: (
        0.5 * np.sum(strength * (weights - prior_mean) ** 2),
        strength * (weights - prior_mean),
    )


def minimize(terms: list[Objective], initial_weights: np.ndarray) -> np.ndarray:
    """Return the weights that minimize a sum of smooth convex terms, using L-BFGS."""

    def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray]:
        losses, gradients = zip(*(term(weights) for term in terms))
        return sum(losses), sum(gradients)

    weights, history = initial_weights, deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = evaluate(weights)
    while True:
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := evaluate(weights + step))[0] > loss + 1e-4 * (gradient @ step):
            step = step / 2
        if not loss - trial[0] > _TOLERANCE * max(loss, 1.0):
            return weights + step
        if step @ (gradient_delta := trial[1] - gradient) > 0:
            history.append((step, gradient_delta))
        weights, (loss, gradient) = weights + step, trial


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient, []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction = direction - alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction = direction * (step @ gradient_delta) / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction = (
            direction
            + (alpha - gradient_delta @ direction / (step @ gradient_delta)) * step
        )
    return direction
