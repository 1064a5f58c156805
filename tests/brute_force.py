"""Brute-force reference implementations used to validate the distributed statistics."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np


def roc_auc(scores: Sequence[float], labels: Sequence[int]) -> float:
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    signs = np.sign(scores[labels == 1][:, None] - scores[labels == 0][None, :])
    return float((signs + 1).mean() / 2)


def average_precision(scores: Sequence[float], labels: Sequence[int]) -> float:
    scores, labels = np.asarray(scores), np.asarray(labels)
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


def fit_isotonic(
    scores: Sequence[float], labels: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique scores and their isotonic fit, using max-min over all interval means."""
    unique_scores, inverse = np.unique(scores, return_inverse=True)
    cum_counts = np.r_[0, np.cumsum(np.bincount(inverse))]
    cum_sums = np.r_[0, np.cumsum(np.bincount(inverse, weights=labels))]
    fitted = []
    for i in range(1, len(unique_scores) + 1):
        means = (cum_sums[i:] - cum_sums[:i, None]) / (
            cum_counts[i:] - cum_counts[:i, None]
        )
        fitted.append(means.min(axis=1).max())
    return unique_scores, np.array(fitted)


def population_scales(features: np.ndarray) -> np.ndarray:
    return np.where(np.ptp(features, axis=0) > 0, features.std(axis=0), 1.0)


def logistic_objective(
    x_scaled: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> float:
    """Return the summed log loss plus an L2 penalty, excluding the intercept (the last weight)."""
    margins = x_scaled @ weights[:-1] + weights[-1]
    return (np.logaddexp(0, margins) - labels * margins).sum() + weights[:-1] @ weights[
        :-1
    ] / 2


def fit_logistic(x_scaled: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the weights that minimize ``logistic_objective``, using damped Newton steps."""
    design = np.c_[x_scaled, np.ones(len(x_scaled))]
    penalty = np.diag([1.0] * x_scaled.shape[1] + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -design @ weights))
        hessian = design.T * (probs * (1 - probs)) @ design + penalty
        weights -= (
            np.linalg.solve(hessian, design.T @ (probs - labels) + penalty @ weights)
            / 2
        )
    return weights


def is_within_quantiles(
    estimate: float, values: Sequence[float], low: float, high: float
) -> bool:
    """Check if the estimate lies between the ``low`` and ``high`` quantiles, rounded outwards."""
    ordered = sorted(values)
    last_index = len(values) - 1
    return (
        ordered[math.floor(low * last_index)]
        <= estimate
        <= ordered[math.ceil(high * last_index)]
    )
