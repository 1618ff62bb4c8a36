"""Logistic regression on a few features, for calibrating scores on a bounded sample."""

from __future__ import annotations

import numpy as np


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights by Newton's method, the intercept first. ``ridge`` pulls them towards zero, so
    they stay finite on separable data; the intercept is hardly held back."""
    x = np.column_stack([np.ones(len(features)), features])
    penalty = np.diag([1e-3] + [ridge] * (x.shape[1] - 1))
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - penalty @ weights
        move = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, slope)
        weights += np.clip(move, -5, 5)
        if np.abs(move).max() < 1e-6:
            break
    return weights


def predict_logistic(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(weights[0] + features @ weights[1:], -30, 30)))
