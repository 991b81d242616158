"""In-memory logistic regression for bounded-size datasets."""

import numpy as np

from threatlens.operators.tasks import ships_with_task

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-6


@ships_with_task
def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    l2_reg: float,
) -> np.ndarray:
    """Fit weights to targets in [0, 1] using Newton's method, with L2 regularisation towards ``prior``."""

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return counts @ (
            np.logaddexp(0, log_odds) - targets * log_odds
        ) + l2_reg / 2 * np.sum((weights - prior) ** 2)

    weights = prior
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(features @ weights)
        current_loss = compute_loss(weights)
        gradient = features.T @ (counts * (probs - targets)) + l2_reg * (
            weights - prior
        )
        hessian = features.T * (
            counts * probs * (1 - probs)
        ) @ features + l2_reg * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        while (
            compute_loss(weights - step) > current_loss
            and np.abs(step).max() > _TOLERANCE
        ):
            step /= 2
        weights = weights - step
        if np.abs(step).max() <= _TOLERANCE:
            break
    return weights
