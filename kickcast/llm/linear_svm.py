"""Fit a linear SVM and calibrate its probabilities on an in-memory sample."""

from __future__ import annotations

import warnings
from collections.abc import Sequence

import numpy as np


def fit_hinge_loss(
    feature_indices: Sequence[np.ndarray],
    feature_values: Sequence[np.ndarray],
    labels: np.ndarray,
    n_features: int,
    cost: float,
    tolerance: float = 0.05,
    max_passes: int = 1000,
) -> tuple[np.ndarray, float]:
    """Minimize ``(|w|^2 + b^2) / 2 + cost * sum(hinge(label * (w @ x + b)))``; return ``w`` and ``b``.

    Labels are +1 or -1. Uses dual coordinate descent (Hsieh et al., 2008): each step solves exactly
    for one example's dual variable. Examples that needed no update are skipped until the active set
    converges. Fitting stops when a full pass finds no violation greater than ``tolerance``.
    """
    weights, bias = np.zeros(n_features), 0.0
    alphas = np.zeros(len(labels))
    hessian_diag = [1 + float(row @ row) for row in feature_values]
    rng = np.random.default_rng(0)
    all_indices = range(len(labels))
    active_indices = all_indices
    for _ in range(max_passes):
        updated_indices, max_violation = [], 0.0
        for i in rng.permutation(active_indices):
            gradient = (
                labels[i] * (weights[feature_indices[i]] @ feature_values[i] + bias) - 1
            )
            step = min(max(alphas[i] - gradient / hessian_diag[i], 0), cost) - alphas[i]
            if step:
                alphas[i] += step
                weights[feature_indices[i]] += step * labels[i] * feature_values[i]
                bias += step * labels[i]
                updated_indices.append(i)
                max_violation = max(max_violation, abs(step) * hessian_diag[i])
        if max_violation <= tolerance and active_indices is all_indices:
            break
        active_indices = updated_indices if max_violation > tolerance else all_indices
    else:
        warnings.warn(
            f"The fit has not converged in {max_passes} passes.", RuntimeWarning
        )
    return weights, float(bias)


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to probabilities (Platt scaling; Platt, 1999).

    Falls back to ``(1.0, 0.0)`` if the margins are uninformative or inversely related to the
    labels, which can happen with very few examples.
    """
    n_positive = (labels > 0).sum()
    n_negative = (labels < 0).sum()
    targets = np.where(
        labels > 0, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.stack([margins, np.ones(len(margins))], axis=1)

    def log_loss(params: np.ndarray) -> float:
        return (np.logaddexp(0, inputs @ params) - targets * (inputs @ params)).sum()

    params = np.zeros(2)
    for _ in range(100):
        probs = sigmoid(inputs @ params)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - probs))
        while log_loss(params + step) > log_loss(params):
            step /= 2
        params += step
        if np.abs(step).max() < 1e-9:
            break
    return (float(params[0]), float(params[1])) if params[0] > 0 else (1.0, 0.0)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
