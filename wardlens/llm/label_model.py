"""Estimate labeller accuracies from their agreement, without ground truth.

Implements the model of Dawid and Skene (1979), fitted by expectation-maximisation. Each labeller
has separate accuracies on good and bad texts, and abstentions are treated as uninformative.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wardlens.llm.labellers import BAD, GOOD
from wardlens.llm.logistic import sigmoid

# Pseudocounts of correct and incorrect votes keep low-coverage labellers slightly above chance.
_PRIOR_RIGHT, _PRIOR_WRONG = 2.0, 1.0

_MAX_ITERATIONS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good text and each labeller's per-class accuracy."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @property
    def prior_log_odds(self) -> float:
        return float(np.log(self.good_share / (1 - self.good_share)))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the text is good for each row of votes."""
        good_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_weights = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good))
        return sigmoid(
            self.prior_log_odds
            + (votes == GOOD) @ good_weights
            - (votes == BAD) @ bad_weights
        )


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the model to distinct vote patterns, weighted by the number of texts with each.

    Each labeller detects only some quality issues, so a text with any bad vote starts out as bad.
    """
    posterior = 1.0 - (patterns == BAD).any(axis=1)
    for _ in range(_MAX_ITERATIONS):
        good_counts = counts * posterior
        bad_counts = counts * (1 - posterior)
        model = LabelModel(
            _smoothed_accuracy(good_counts.sum(), bad_counts.sum()),
            _smoothed_accuracy(
                good_counts @ (patterns == GOOD), good_counts @ (patterns == BAD)
            ),
            _smoothed_accuracy(
                bad_counts @ (patterns == BAD), bad_counts @ (patterns == GOOD)
            ),
        )
        posterior, previous_posterior = model.posterior(patterns), posterior
        if np.allclose(posterior, previous_posterior, rtol=0, atol=_TOLERANCE):
            break
    return model


def _smoothed_accuracy(n_correct, n_incorrect):
    return (n_correct + _PRIOR_RIGHT) / (
        n_correct + n_incorrect + _PRIOR_RIGHT + _PRIOR_WRONG
    )
