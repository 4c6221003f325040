"""Logistic regression on a bounded sample."""

from __future__ import annotations

import numpy as np


def fit_logistic(rows: np.ndarray, wanted: np.ndarray, penalty: float = 1e-3, steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression by accelerated gradient descent."""
    weights = ahead = np.zeros(rows.shape[1], np.float32)
    bias = bias_ahead = 0.0
    rate = 4 / (np.square(rows).sum(axis=1).mean() + 1)
    for step in range(steps):
        error = 1 / (1 + np.exp(-np.clip(rows @ ahead + bias_ahead, -30, 30))) - wanted
        new = ahead - rate * (rows.T @ error.astype(np.float32) / len(rows) + penalty * ahead)
        new_bias = bias_ahead - rate * error.mean()
        push = step / (step + 3)
        ahead, bias_ahead = new + push * (new - weights), new_bias + push * (new_bias - bias)
        weights, bias = new, new_bias
    return weights, float(bias)
