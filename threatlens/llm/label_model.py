"""Estimate labeler reliability without ground truth (Dawid and Skene, 1979) and train a classifier on the result.

The input has one row per distinct signal pattern, with its span count. This summarises a corpus of
any size exactly, in at most ``2 ** n_signals`` rows.
"""

from dataclasses import dataclass

import numpy as np

from threatlens.llm.logistic import fit_logistic, sigmoid

# Prior strength is a fixed pseudo-count plus a fraction of the observed spans. When the votes cannot
# separate the classes, the fraction keeps the fit on a large corpus from drifting to an arbitrary solution.
_GUESS_SPANS, _GUESS_SHARE = 20, 0.1
_PRIOR_PREVALENCE = 0.3

_MAX_STEPS, _TOLERANCE = 500, 1e-8
_PENALTY = 1.0


@dataclass(frozen=True)
class LabelModel:
    """The prevalence of PII spans and each labeler's firing rates on PII (row 0) and non-PII (row 1) spans."""

    prevalence: float
    rates: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        is_known_pii: np.ndarray,
        prior_rates: np.ndarray,
        coverage: np.ndarray | float = 1.0,
    ) -> "LabelModel":
        """Fit by expectation-maximisation from ``prior_rates``. Patterns flagged in ``is_known_pii`` are fixed as PII.

        Each labeler's firing rate on PII is capped at its ``coverage``.
        """
        model = cls(_PRIOR_PREVALENCE, prior_rates)
        for _ in range(_MAX_STEPS):
            posteriors = model.chances(votes, is_known_pii)
            expected_counts = np.array([posteriors, 1 - posteriors]) * counts
            prevalence = _shrink_to_prior(
                expected_counts[0].sum(), counts.sum(), _PRIOR_PREVALENCE
            )
            rates = _shrink_to_prior(
                expected_counts @ votes,
                expected_counts.sum(axis=1, keepdims=True),
                prior_rates,
            )
            rates[0] = np.minimum(rates[0], coverage)
            previous = model
            model = cls(float(prevalence), rates)
            if np.abs(rates - previous.rates).max() < _TOLERANCE:
                break
        return model

    def log_odds_weights(self) -> np.ndarray:
        """Return the bias (the log odds when no labeler fires), followed by each vote's log odds weight."""
        no_vote_log_ratios = np.log((1 - self.rates[0]) / (1 - self.rates[1]))
        prior = np.log(self.prevalence / (1 - self.prevalence))
        return np.append(
            prior + no_vote_log_ratios.sum(),
            np.log(self.rates[0] / self.rates[1]) - no_vote_log_ratios,
        )

    def chances(self, votes: np.ndarray, is_known_pii: np.ndarray) -> np.ndarray:
        """Return the posterior probability of PII for each vote pattern."""
        weights = self.log_odds_weights()
        return np.where(is_known_pii, 1.0, sigmoid(weights[0] + votes @ weights[1:]))

    def train_classifier(
        self, signals: np.ndarray, counts: np.ndarray, is_known_pii: np.ndarray
    ) -> np.ndarray:
        """Fit a logistic regression to this model's probabilities and return its bias and weights.

        The leading columns of ``signals`` must be the labeler votes.
        """
        n_votes = self.rates.shape[1]
        prior_weights = np.append(
            self.log_odds_weights(), np.zeros(signals.shape[1] - n_votes)
        )
        targets = self.chances(signals[:, :n_votes], is_known_pii)
        return fit_logistic(
            np.column_stack([np.ones(len(signals)), signals]),
            targets,
            counts,
            prior_weights,
            _PENALTY,
        )


def _shrink_to_prior(
    successes: np.ndarray, total: np.ndarray, prior: np.ndarray | float
) -> np.ndarray:
    prior_strength = _GUESS_SPANS + _GUESS_SHARE * total
    return (successes + prior_strength * prior) / (total + prior_strength)
