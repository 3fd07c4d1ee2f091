"""Estimate labeler accuracies from their agreement, without ground-truth labels (Dawid and Skene, 1979)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from yearbook.llm.logistic import sigmoid

# The log odds of a candidate on which every labeler abstains.
PRIOR_LOGIT = -1.0

# Prior pseudo-counts of 17 correct votes out of 20. A labeler that rarely votes stays near this accuracy.
_PRIOR_RIGHT, _PRIOR_VOTES = 17, 20
_ACCURACY_RANGE = (0.5, 0.99)
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    """Per-labeler accuracies: the probability that a labeler is correct, given that it does not abstain."""

    accuracies: np.ndarray

    @property
    def vote_weights(self) -> np.ndarray:
        return np.log(self.accuracies / (1 - self.accuracies))

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a candidate is PII, for each row of `votes`."""
        return sigmoid(PRIOR_LOGIT + votes @ self.vote_weights)


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Run expectation-maximization to convergence over the distinct vote patterns, weighted by `counts`."""
    n_votes = counts @ (votes != 0)
    model = LabelModel(np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES))
    while True:
        positives = counts * model.posteriors(votes)
        n_correct = positives @ (votes > 0) + (counts - positives) @ (votes < 0)
        updated = LabelModel(
            np.clip(
                (n_correct + _PRIOR_RIGHT) / (n_votes + _PRIOR_VOTES), *_ACCURACY_RANGE
            )
        )
        if np.abs(updated.accuracies - model.accuracies).max() < _TOLERANCE:
            return updated
        model = updated
