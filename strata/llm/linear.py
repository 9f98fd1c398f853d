"""Small linear classifiers fitted with NumPy on bounded samples."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(features: np.ndarray, target: np.ndarray, weight: np.ndarray | None = None, penalty: float = 1.0,
                 steps: int = 25) -> np.ndarray:
    """Weights (the last one is the bias) of a logistic regression with L2 penalty, by Newton's
    method. Targets may be probabilities; an empty sample gives zeros."""
    rows = np.hstack([features, np.ones((len(features), 1), features.dtype)])
    beta = np.zeros(rows.shape[1])
    weight = np.ones(len(rows)) if weight is None else weight
    ridge = np.full(len(beta), penalty)
    ridge[-1] = 1e-3
    for _ in range(steps if len(rows) else 0):
        chance = sigmoid(rows @ beta)
        gradient = rows.T @ (weight * (target - chance)) - ridge * beta
        curve = (rows * (weight * np.maximum(chance * (1 - chance), 1e-6))[:, None]).T @ rows
        curve[np.diag_indices_from(curve)] += ridge
        step = np.linalg.solve(curve.astype(np.float64), gradient)
        beta += step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-4:
            break
    return beta
