"""Positive-unlabelled (PU) learning: train a logistic classifier without labelled negatives.

Unlabelled data is a mixture of positives (a fraction `prior`) and negatives, so the risk on negatives is the
unlabelled risk minus `prior` times the risk on positives. Overfitting drives that estimate below zero, which the
non-negative risk estimator (Kiryo et al., 2017) prevents.
"""

from collections.abc import Callable

import numpy as np

_STEPS = 400
_LEARNING_RATE = 0.2
_MOMENTUM, _SCALE_MOMENTUM = 0.9, 0.99
_L2_PENALTY = 1e-4
_CONFIDENCE = 0.1


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray], num_weights: int
) -> np.ndarray:
    """Run Adam with L2 regularisation and a learning rate that decays linearly to zero."""
    weights, first_moment, second_moment = np.zeros((3, num_weights))
    for step in range(1, _STEPS + 1):
        grad = gradient_fn(weights) + _L2_PENALTY * weights
        first_moment += (1 - _MOMENTUM) * (grad - first_moment)
        second_moment += (1 - _SCALE_MOMENTUM) * (grad**2 - second_moment)
        update = (
            first_moment
            / (1 - _MOMENTUM**step)
            / (np.sqrt(second_moment / (1 - _SCALE_MOMENTUM**step)) + 1e-12)
        )
        weights -= _LEARNING_RATE * (1 - step / _STEPS) * update
    return weights


def estimate_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the fraction of positives in the unlabelled rows with the best-bin estimator (Garg et al., 2021).

    A positive-versus-unlabelled classifier scores the rows. Above a threshold that excludes all negatives, the
    fraction of unlabelled rows equals the prior times the fraction of positives. The threshold with the lowest upper
    confidence bound is used.
    """

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        unlabelled_grad = sigmoid(unlabelled @ weights) @ unlabelled / len(unlabelled)
        return unlabelled_grad - sigmoid(-positives @ weights) @ positives / len(
            positives
        )

    weights = _minimise_with_adam(compute_gradient, positives.shape[1])
    thresholds = np.sort(positives @ weights)
    positive_fraction = 1 - np.searchsorted(thresholds, thresholds) / len(positives)
    unlabelled_fraction = 1 - np.searchsorted(
        np.sort(unlabelled @ weights), thresholds
    ) / len(unlabelled)
    error_bound = sum(
        np.sqrt(np.log(4 / _CONFIDENCE) / (2 * len(rows)))
        for rows in (positives, unlabelled)
    )
    best_index = np.argmin((unlabelled_fraction + error_bound) / positive_fraction)
    return float(
        min(unlabelled_fraction[best_index] / positive_fraction[best_index], 1)
    )


def non_negative_risk(
    weights: np.ndarray, positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> float:
    """Return the non-negative estimate of a classifier's sigmoid loss over both classes."""
    pos_mean = sigmoid(positives @ weights).mean()
    return prior * (1 - pos_mean) + max(
        sigmoid(unlabelled @ weights).mean() - prior * pos_mean, 0
    )


def minimise_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the feature weights that minimise `non_negative_risk`."""

    def evaluate(rows: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray]:
        scores = sigmoid(rows @ weights)
        return scores.mean(), scores * (1 - scores) @ rows / len(rows)

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        (pos_mean, pos_grad), (unl_mean, unl_grad) = evaluate(
            positives, weights
        ), evaluate(unlabelled, weights)
        neg_grad = unl_grad - prior * pos_grad
        if unl_mean < prior * pos_mean:
            return -neg_grad
        return neg_grad - prior * pos_grad

    return _minimise_with_adam(compute_gradient, positives.shape[1])
