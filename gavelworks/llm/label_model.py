"""Weak supervision: learn from noisy labeler votes without ground truth labels.

Both models are fit on distinct rows and their counts, so they scale to any number of candidates.
"""

import numpy as np

# Prior on labeler accuracy, and its strength as a pseudo-count of votes.
PRIOR_ACCURACY = 0.85
_PRIOR_VOTES = 20

_L2_PENALTY = 4.0
_MAX_STEPS = 500
_TOLERANCE = 1e-9


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximization.

    Assumes labeler errors are independent (Dawid and Skene, 1979). The E-step computes each row's
    posterior and the M-step updates each labeler's expected accuracy. The class prior is uniform,
    so a labeler that never overlaps with another keeps its prior accuracy. Accuracies are floored
    at 0.5; otherwise a labeler that only votes negative could have its polarity flipped.
    """
    accuracies = np.full(votes.shape[1], PRIOR_ACCURACY)
    for _ in range(_MAX_STEPS):
        p_true = posterior(votes, accuracies)[:, None]
        n_correct = counts @ ((votes > 0) * p_true + (votes < 0) * (1 - p_true))
        updated = (n_correct + _PRIOR_VOTES * PRIOR_ACCURACY) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        updated = np.maximum(updated, 0.5)
        accuracies, delta = updated, np.abs(updated - accuracies).max()
        if delta < _TOLERANCE:
            break
    return accuracies


def posterior(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return each row's posterior probability of the positive class, given its votes."""
    return _sigmoid(votes @ log_odds(accuracies))


def log_odds(probabilities: np.ndarray) -> np.ndarray:
    """Compute the logit, the inverse of the logistic function."""
    return np.log(probabilities) - np.log1p(-probabilities)


def fit_logistic(
    features: np.ndarray, soft_labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights with L2 regularization towards `prior`.

    Each step uses an upper bound on the Hessian, so it never overshoots.
    """
    hessian_bound = features.T * counts @ features / 4 + _L2_PENALTY * np.eye(
        len(prior)
    )
    inv_hessian = np.linalg.inv(hessian_bound)
    weights = prior
    for _ in range(_MAX_STEPS):
        errors = counts * (_sigmoid(features @ weights) - soft_labels)
        step = inv_hessian @ (errors @ features + _L2_PENALTY * (weights - prior))
        weights = weights - step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
