"""Weak supervision: train on labeling function votes, aggregated into counts per distinct sample."""

from dataclasses import dataclass

import numpy as np

# Priors: a labeling function's firing rate on the class it votes for, its firing rate on the
# opposite class, and the fraction of positive samples in a group.
PRIOR_HIT_RATE = 0.5
PRIOR_ERROR_RATE = 0.02
PRIOR_SHARE = 0.25
# The pseudocount is a constant plus a fraction of the sample size, so priors hold at any scale.
PRIOR_CASES, PRIOR_WEIGHT = 10, 0.1

_TOLERANCE = 1e-7
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class LabelModel:
    """Generative model of labeling function votes.

    `fire_rates[c, j]` is the probability that labeling function j fires on class c. `shares` is the
    fraction of positive samples in each group.
    """

    fire_rates: np.ndarray
    shares: np.ndarray

    @property
    def vote_weights(self) -> np.ndarray:
        """Log-odds contribution of each labeling function when it abstains and when it votes."""
        negative, positive = self.fire_rates
        return np.log(
            np.stack([(1 - positive) / (1 - negative), positive / negative], axis=1)
        )

    @property
    def group_weights(self) -> np.ndarray:
        """Prior log odds of each group."""
        return np.log(self.shares / (1 - self.shares))

    def chances(self, groups: np.ndarray, votes: np.ndarray) -> np.ndarray:
        """Return the positive-class probability of each sample."""
        vote_log_odds = self.vote_weights[np.arange(votes.shape[1]), votes].sum(axis=1)
        return _sigmoid(self.group_weights[groups] + vote_log_odds)


def fit_label_model(
    groups: np.ndarray,
    votes: np.ndarray,
    counts: np.ndarray,
    signs: np.ndarray,
    n_groups: int,
) -> LabelModel:
    """Fit the label model by expectation-maximisation (Dawid and Skene, 1979).

    `votes[n, j]` is 1 if labeling function j fired on the `counts[n]` samples of row n, and
    `signs[j]` is its polarity. Labeling functions are assumed independent given the class.
    """
    prior_rates = np.where(
        np.stack([signs < 0, signs > 0]), PRIOR_HIT_RATE, PRIOR_ERROR_RATE
    )
    sizes = np.bincount(groups, counts, n_groups)
    model = LabelModel(prior_rates, np.full(n_groups, PRIOR_SHARE))
    probs = model.chances(groups, votes)
    while True:
        class_counts = np.stack([1 - probs, probs]) * counts
        class_totals = class_counts.sum(axis=1, keepdims=True)
        model = LabelModel(
            _smoothed_rate(
                class_counts @ votes, class_totals, prior_rates, counts.sum() / 2
            ),
            _smoothed_rate(
                np.bincount(groups, class_counts[1], n_groups),
                sizes,
                PRIOR_SHARE,
                sizes,
            ),
        )
        prev_probs = probs
        probs = model.chances(groups, votes)
        if np.abs(probs - prev_probs).max(initial=0) < _TOLERANCE:
            return model


def fit_classifier(
    features: list[np.ndarray],
    priors: list[np.ndarray],
    targets: np.ndarray,
    counts: np.ndarray,
) -> list[np.ndarray]:
    """Fit a logistic regression on soft labels and return a weight table per categorical feature.

    A feature's value is an index into its table, or -1 if masked. Weights are initialised to their
    priors and regularised towards them, so an unseen value keeps its prior.
    """
    weight_tables = [np.append(prior, 0.0) for prior in priors]
    log_odds = sum(weights[values] for weights, values in zip(weight_tables, features))
    for _ in range(_MAX_ITERATIONS):
        for weights, prior, values in zip(weight_tables, priors, features):
            indices = values % len(weights)
            residuals = np.bincount(
                indices, counts * (targets - _sigmoid(log_odds)), len(weights)
            )[:-1]
            curvature = np.bincount(indices, counts / 4, len(weights))[:-1] + 1
            step = np.append((residuals - (weights[:-1] - prior)) / curvature, 0.0)
            weights += step
            log_odds += step[values]
    return [weights[:-1] for weights in weight_tables]


def _smoothed_rate(
    hits: np.ndarray, totals: np.ndarray, prior: np.ndarray | float, scale
) -> np.ndarray:
    pseudocount = PRIOR_CASES + PRIOR_WEIGHT * scale
    return (hits + pseudocount * prior) / (totals + pseudocount)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
