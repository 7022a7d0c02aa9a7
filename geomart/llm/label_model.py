"""Weak supervision: estimate labeler accuracy by expectation-maximisation (Dawid and Skene, 1979; Ratner et al., 2016).

A labeler votes +1 or -1 on a candidate, or abstains with 0. This module operates on distinct vote patterns and their
counts, so the input size does not depend on the number of candidates.
"""

from dataclasses import dataclass

import numpy as np

from geomart.llm.logistic import logit, sigmoid

# Priors for labeler accuracy and the positive rate, and their weight as a pseudocount of candidates.
_PRIOR_ACCURACY = 0.85
_PRIOR_POSITIVE_RATE = 0.3
_PRIOR_PSEUDOCOUNT = 20

# These bounds keep labelers better than chance and ensure a candidate with no positive votes is not accepted.
_ACCURACY_RANGE = (0.55, 0.98)
_POSITIVE_RATE_RANGE = (0.25, 0.4)

_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class LabelModel:
    """The accuracy of each labeler, excluding abstentions, and the positive rate of each candidate group."""

    accuracies: np.ndarray
    rates: np.ndarray

    def posterior(self, votes: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of votes, assuming labeler errors are independent."""
        return sigmoid(logit(self.rates)[groups] + votes @ logit(self.accuracies))


def _estimate_smoothed_rate(
    successes: np.ndarray, trials: np.ndarray, prior: float, bounds: tuple[float, float]
) -> np.ndarray:
    return np.clip(
        (successes + prior * _PRIOR_PSEUDOCOUNT) / (trials + _PRIOR_PSEUDOCOUNT),
        *bounds
    )


def fit_label_model(
    votes: np.ndarray, groups: np.ndarray, counts: np.ndarray, num_groups: int
) -> LabelModel:
    """Fit the model by EM, alternating between inferring the true labels and re-estimating the parameters.

    Only candidates with multiple votes are used, since a single vote cannot be confirmed or contradicted.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    model = LabelModel(
        np.full(votes.shape[1], _PRIOR_ACCURACY),
        np.full(num_groups, _PRIOR_POSITIVE_RATE),
    )
    for _ in range(_MAX_ITERATIONS):
        positives = counts * model.posterior(votes, groups)
        correct_votes = positives @ (votes > 0) + (counts - positives) @ (votes < 0)
        group_positives = np.bincount(groups, positives, num_groups)
        group_totals = np.bincount(groups, counts, num_groups)
        prev_model = model
        model = LabelModel(
            _estimate_smoothed_rate(
                correct_votes, counts @ (votes != 0), _PRIOR_ACCURACY, _ACCURACY_RANGE
            ),
            _estimate_smoothed_rate(
                group_positives,
                group_totals,
                _PRIOR_POSITIVE_RATE,
                _POSITIVE_RATE_RANGE,
            ),
        )
        if np.allclose(model.accuracies, prev_model.accuracies) and np.allclose(
            model.rates, prev_model.rates
        ):
            break
    return model
