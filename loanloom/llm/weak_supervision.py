"""Train a classifier from the votes of noisy labelers, without ground-truth labels.

Implements the model of Raykar et al., "Learning From Crowds" (2010). A sample's latent label follows a
logistic regression on its features, and each labeler has its own accuracy when it doesn't abstain.
Expectation-maximisation alternates between inferring the labels and refitting both components to them.
"""

from typing import NamedTuple

import numpy as np

FOR, ABSTAIN, AGAINST = 1, 0, -1

# Prior on labeler accuracy. Its strength is a fixed pseudo-count plus a fraction of the labeler's votes,
# so that at any corpus size a labeler is neither ignored nor treated as perfectly accurate.
_PRIOR_RELIABILITY = 0.85
_PRIOR_SAMPLE_SIZE = 10
_PRIOR_SHARE = 0.1
_MIN_RELIABILITY = 0.55

_RIDGE_PENALTY = 0.5
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7


class VoteClassifier(NamedTuple):
    """Feature weights and the estimated accuracy of each labeler."""

    weights: np.ndarray
    reliabilities: np.ndarray

    def probability(self, features: np.ndarray, votes: np.ndarray) -> np.ndarray:
        vote_weights = np.log(self.reliabilities / (1 - self.reliabilities))
        return _sigmoid(features @ self.weights + votes @ vote_weights)


def fit_classifier(
    features: np.ndarray, votes: np.ndarray, counts: np.ndarray
) -> VoteClassifier:
    """Fit to rows of features and votes weighted by ``counts``. Empty input gives a majority-vote model."""
    model = VoteClassifier(
        np.zeros(features.shape[1]), np.full(votes.shape[1], _PRIOR_RELIABILITY)
    )
    vote_counts = counts @ (votes != ABSTAIN)
    prior_counts = _PRIOR_SAMPLE_SIZE + _PRIOR_SHARE * vote_counts
    ridge = _RIDGE_PENALTY * (_PRIOR_SAMPLE_SIZE + counts.sum())
    for _ in range(_MAX_ITERATIONS):
        posterior = model.probability(features, votes)

        expected_correct = (counts * posterior) @ (votes == FOR) + (
            counts * (1 - posterior)
        ) @ (votes == AGAINST)
        reliabilities = np.maximum(
            (expected_correct + prior_counts * _PRIOR_RELIABILITY)
            / (vote_counts + prior_counts),
            _MIN_RELIABILITY,
        )
        predicted = _sigmoid(features @ model.weights)
        gradient = (
            features.T @ (counts * (predicted - posterior)) + ridge * model.weights
        )
        hessian = (features.T * counts * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(gradient)), gradient)

        max_change = max(
            np.abs(step).max(), np.abs(reliabilities - model.reliabilities).max()
        )
        model = VoteClassifier(model.weights - step, reliabilities)
        if max_change < _TOLERANCE:
            break
    return model


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))
