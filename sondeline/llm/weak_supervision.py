"""Weak supervision: learn from noisy labeling functions without ground truth.

See Dawid and Skene (1979) and Ratner et al. (2016). A vote is 1 (positive), -1 (negative) or 0 (abstain).
Labeling functions are assumed to be conditionally independent given the true label.
"""

from dataclasses import dataclass

import numpy as np

# Prior pseudo-counts of correct and incorrect votes. Labeling functions are expected to beat chance.
_PRIOR_RIGHT, _PRIOR_WRONG = 16.0, 4.0
_MAX_STEPS, _TOLERANCE = 500, 1e-9
_TRAINING_STEPS = 150
_LEARNING_RATE = 0.5
_PENALTY = 0.05


@dataclass(frozen=True)
class LabelModel:
    """Generative label model with a positive class prior (``prevalence``) and an accuracy per labeling function."""

    prevalence: float
    reliabilities: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, is_known_positive: np.ndarray
    ) -> "LabelModel":
        """Fit the model by expectation-maximization over distinct vote rows, weighted by ``counts``.

        Known positives are treated as positive regardless of their votes, which helps estimate the accuracies.
        """
        model = cls(
            0.5, np.full(votes.shape[1], _PRIOR_RIGHT / (_PRIOR_RIGHT + _PRIOR_WRONG))
        )
        for _ in range(_MAX_STEPS):
            positives = counts * np.where(
                is_known_positive, 1.0, model.posterior(votes)
            )
            correct_votes = positives @ (votes > 0) + (counts - positives) @ (votes < 0)
            accuracies = (correct_votes + _PRIOR_RIGHT) / (
                counts @ (votes != 0) + _PRIOR_RIGHT + _PRIOR_WRONG
            )
            # Floor accuracies at 0.5 so that a poor labeling function is ignored rather than inverted.
            previous = model
            model = cls(
                (positives.sum() + 1) / (counts.sum() + 2), np.maximum(accuracies, 0.5)
            )
            delta = abs(model.prevalence - previous.prevalence) + np.abs(
                model.reliabilities - previous.reliabilities
            )
            if delta.max() < _TOLERANCE:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of votes."""
        return sigmoid(_logit(self.prevalence) + votes @ _logit(self.reliabilities))


def train_classifier(
    features: np.ndarray, targets: np.ndarray, num_features: int
) -> np.ndarray:
    """Train a logistic regression on probabilistic ``targets`` with Adagrad and return its weights.

    Each row of ``features`` holds the indices of an example's active binary features, all below ``num_features``.
    """
    active_features, compact_indices = np.unique(features, return_inverse=True)
    compact_indices = compact_indices.reshape(features.shape)
    weights = np.zeros(len(active_features))
    grad_sq_sum = np.ones(len(active_features))
    for _ in range(_TRAINING_STEPS):
        errors = sigmoid(weights[compact_indices].sum(axis=1)) - targets
        gradient = (
            np.bincount(
                compact_indices.ravel(),
                errors.repeat(features.shape[1]),
                len(active_features),
            )
            + _PENALTY * weights
        )
        grad_sq_sum += gradient**2
        weights -= _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
    dense_weights = np.zeros(num_features, np.float32)
    dense_weights[active_features] = weights
    return dense_weights


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)
