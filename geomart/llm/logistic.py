"""Logistic regression on a small table of feature pattern counts aggregated by Spark."""

import numpy as np

_MAX_ITERATIONS = 200


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def logit(probabilities: np.ndarray) -> np.ndarray:
    """Convert probabilities strictly between 0 and 1 to log odds."""
    return np.log(probabilities) - np.log1p(-probabilities)


def fit_logistic(
    features: np.ndarray,
    positives: np.ndarray,
    totals: np.ndarray,
    prior: np.ndarray,
    prior_strength: float = 1.0,
) -> np.ndarray:
    """Fit maximum a posteriori weights, given ``positives`` out of ``totals`` samples for each feature row.

    L2 regularization shrinks the weights toward ``prior``, which is returned if there is no data. Newton steps are
    scaled so that no weight changes by more than 1.
    """
    features = features.reshape(-1, len(prior))
    weights = prior.astype(float)
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (totals * probs - positives) + prior_strength * (
            weights - prior
        )
        hessian = (
            features.T * totals * probs * (1 - probs)
        ) @ features + prior_strength * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return weights
