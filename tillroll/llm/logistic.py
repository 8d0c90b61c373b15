"""Logistic regression on a bounded sample, in NumPy."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(features: np.ndarray, target: np.ndarray, penalty: float = 1e-3, weight: np.ndarray | None = None, steps: int = 30) -> np.ndarray:
    """Weights by Newton's method, the intercept last. Targets may be probabilities."""
    x = np.hstack([features, np.ones((len(features), 1))])
    weight = np.ones(len(x)) if weight is None else weight
    ridge = np.full(x.shape[1], penalty * weight.sum())
    ridge[-1] = 1e-9
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ w)
        slope = x.T @ (weight * (p - target)) + ridge * w
        bend = (x * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + np.diag(ridge)
        move = np.linalg.solve(bend, slope)
        w -= move
        if np.abs(move).max() < 1e-6:
            break
    return w
