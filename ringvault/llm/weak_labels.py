"""Weak supervision: learn from counts of distinct labeller vote patterns, without ground truth.

A vote is +1, -1 or 0 (abstain). Row i of ``votes`` represents ``counts[i]`` candidates.
"""

import numpy as np

# Prior on labeller accuracy: 75%, with a pseudo-count of ten votes.
PRIOR_ACCURACY, PRIOR_VOTES = 0.75, 10
# Assume every labeller is better than chance but not perfect.
ACCURACY_RANGE = (0.55, 0.99)
# Probability that a candidate is positive when all labellers abstain.
NO_VOTE_PROBABILITY = 0.05


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, n_iter: int = 500
) -> np.ndarray:
    """Estimate each labeller's accuracy by expectation-maximisation (Dawid and Skene, 1979).

    Only candidates with multiple votes are used, since a single vote says nothing about agreement.
    """
    counts = counts * (np.abs(votes).sum(axis=1) > 1)
    accuracy = np.full(votes.shape[1], PRIOR_ACCURACY)
    for _ in range(n_iter):
        posterior = posterior_probabilities(votes, accuracy)[:, None]
        correct = counts @ ((votes > 0) * posterior + (votes < 0) * (1 - posterior))
        accuracy = (correct + PRIOR_ACCURACY * PRIOR_VOTES) / (
            counts @ np.abs(votes) + PRIOR_VOTES
        )
        accuracy = accuracy.clip(*ACCURACY_RANGE)
    return accuracy


def posterior_probabilities(votes: np.ndarray, accuracy: np.ndarray) -> np.ndarray:
    """Return the posterior probability of the positive class for each vote pattern."""
    log_odds = votes @ np.log(accuracy / (1 - accuracy))
    return np.where(votes.any(axis=1), _sigmoid(log_odds), NO_VOTE_PROBABILITY)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    l2_penalty: float = 0.1,
) -> np.ndarray:
    """Fit logistic regression weights to soft targets by Newton's method with bounded steps."""
    weights = np.zeros(features.shape[1])
    for _ in range(100):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + l2_penalty * weights
        hessian = (features.T * (counts * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(weights)), gradient)
        step_norm = np.abs(step).max(initial=0)
        weights -= step / max(step_norm, 1)
        if step_norm < 1e-8:
            break
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
