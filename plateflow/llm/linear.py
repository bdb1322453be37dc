"""Logistic fits with few weights, solved on the Spark driver."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def minimise(derivatives: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], ridge: np.ndarray,
             steps: int = 60) -> np.ndarray:
    """Weights that minimise a loss with a ``ridge`` penalty, by Newton's method.

    ``derivatives`` gives the slope and the curvature of the loss at some weights.
    """
    w = np.zeros(len(ridge))
    for _ in range(steps):
        slope, curve = derivatives(w)
        step = np.linalg.solve(curve + np.diag(ridge), slope + ridge * w)
        w -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Weights, the intercept first, that minimise the mean logistic loss."""
    x = np.column_stack([np.ones(len(features)), features])
    ridge = np.full(x.shape[1], penalty)
    ridge[0] = 1e-6

    def derivatives(w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        p = sigmoid(x @ w)
        return x.T @ (p - labels) / len(x), (x * (p * (1 - p))[:, None]).T @ x / len(x)

    return minimise(derivatives, ridge)
