"""Label model for weak supervision. Each input row is a distinct vote pattern, weighted by its occurrence count."""

import numpy as np

# Prior on each labeler's accuracy, and the strength of that prior as a pseudo-count of votes.
PRIOR_ACCURACY = 0.85
PRIOR_VOTES = 20

_TOLERANCE = 1e-7
_MAX_STEPS = 500


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, known_labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each pattern's positive-class probability by expectation-maximization.

    Uses the Dawid-Skene (1979) model with one accuracy per labeler and a uniform class prior. Votes are 1, -1 or 0
    (abstain). ``known_labels`` holds each pattern's label, or NaN if it is unknown. Accuracy is clipped to at least
    0.5, so a vote never counts as evidence for the opposite class.
    """
    accuracy = np.full(votes.shape[1], PRIOR_ACCURACY)
    vote_counts = counts @ (votes != 0)
    for _ in range(_MAX_STEPS):
        positive_probs = np.where(
            np.isnan(known_labels), sigmoid(votes @ logit(accuracy)), known_labels
        )
        expected_correct = (counts * positive_probs) @ (votes > 0) + (
            counts * (1 - positive_probs)
        ) @ (votes < 0)
        prev_accuracy = accuracy
        accuracy = (
            (expected_correct + PRIOR_ACCURACY * PRIOR_VOTES)
            / (vote_counts + PRIOR_VOTES)
        ).clip(0.5, 0.999)
        if np.abs(accuracy - prev_accuracy).max() < _TOLERANCE:
            break
    return accuracy, positive_probs


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights to soft labels, with L2 regularization toward ``prior``."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            counts @ (np.logaddexp(0, logits) - targets * logits)
            + ((weights - prior) ** 2).sum() / 2
        )

    weights = prior
    for _ in range(_MAX_STEPS):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + weights - prior
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights
