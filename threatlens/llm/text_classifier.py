"""Classify text quality from surface features: character, word, line and repetition statistics."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from threatlens.llm.logistic import fit_logistic
from threatlens.llm.texts import TokenizedTexts, Texts, is_white_space, sums_between
from threatlens.operators.tasks import ships_with_task

# Characters outside these classes count as symbols. The last class matches common prose punctuation.
CHARACTER_CLASSES = (
    is_white_space,
    partial(pc.match_substring_regex, pattern=r"[\p{L}\p{M}]"),
    pc.utf8_is_upper,
    pc.utf8_is_numeric,
    partial(
        pc.match_substring_regex, pattern=r"""[.,;:?'"()\p{Pd}\p{Pi}\p{Pf}。、，]"""
    ),
)

_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 20

# A feature's effect is linear between these quantiles of the labelled rows, and constant beyond them.
_KNOT_QUANTILES = (0.001, 0.02, 0.1, 0.5, 0.9, 0.95, 0.98, 0.999)
_L2_PENALTY = 0.3


@ships_with_task
def text_features(column: pa.Array, class_table: np.ndarray) -> np.ndarray:
    """Compute one feature row per full text. The first feature, log1p of the word count, is 0 for blank text."""
    texts = Texts(column)
    classes = texts.classes(class_table)
    words = texts.words()
    lines = texts.lines()
    n_bytes, n_words, n_lines = (
        np.maximum(np.diff(units.bounds), 1) for units in (texts, words, lines)
    )
    word_lengths = pc.binary_length(words.distinct).to_numpy()[words.codes]
    prev_codes = np.roll(words.codes, 1).astype(np.int64)
    prev_codes[words.bounds[:-1][np.diff(words.bounds) > 0]] = len(words.distinct)

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return sums_between(values, words.bounds) / n_words

    return np.column_stack(
        [
            np.log1p(np.diff(words.bounds)),
            np.log(n_words / n_lines),
            *(
                sums_between(classes == i, texts.bounds) / n_bytes
                for i in range(len(CHARACTER_CLASSES) + 1)
            ),
            mean_per_word(word_lengths),
            mean_per_word(word_lengths <= _SHORT_WORD_BYTES),
            mean_per_word(word_lengths >= _LONG_WORD_BYTES),
            mean_per_word(words.codes == prev_codes),
            *_count_repeats(words, words.codes) / n_words,
            *_count_repeats(words, prev_codes * len(words.distinct) + words.codes)
            / n_words,
            *_count_repeats(lines, lines.codes) / n_lines,
        ]
    )


def _count_repeats(tokens: TokenizedTexts, codes: np.ndarray) -> np.ndarray:
    """Return two rows of per-text duplicate counts: across all codes, and for the most frequent code."""
    n_texts = len(tokens.bounds) - 1
    n_codes = int(codes.max(initial=0)) + 1
    text_indices = np.repeat(np.arange(n_texts), np.diff(tokens.bounds))
    keys, counts = np.unique(text_indices * n_codes + codes, return_counts=True)
    duplicate_text_indices = keys[counts > 1] // n_codes
    duplicate_counts = counts[counts > 1] - 1
    repeats = np.zeros((2, n_texts), np.int64)
    np.add.at(repeats[0], duplicate_text_indices, duplicate_counts)
    np.maximum.at(repeats[1], duplicate_text_indices, duplicate_counts)
    return repeats


@dataclass
class TextClassifier:
    """An additive logistic model: each feature adds a piecewise linear term to the log odds of good quality."""

    knots: np.ndarray
    weights: np.ndarray
    prior_log_odds: float

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> "TextClassifier":
        """Fit the model to labels in [0, 1], which must not be all 0 or all 1."""
        knots = np.quantile(features, _KNOT_QUANTILES, axis=0)
        prior = float(np.log(labels.mean() / (1 - labels.mean())))
        basis = _piecewise_linear_basis(features, knots)
        prior_weights = np.append(prior, np.zeros(basis.shape[1] - 1))
        return cls(
            knots,
            fit_logistic(
                basis, labels, np.ones(len(labels)), prior_weights, _L2_PENALTY
            ),
            prior,
        )

    def evidence(self, features: np.ndarray) -> np.ndarray:
        """Return the log likelihood ratio of good to bad quality, excluding the training labels' class prior."""
        return (
            _piecewise_linear_basis(features, self.knots) @ self.weights
            - self.prior_log_odds
        )


def _piecewise_linear_basis(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Build the design matrix: an intercept, plus one median-centred ramp per feature and knot interval."""
    lower_knots = knots[:-1]
    widths = np.diff(knots, axis=0)

    def evaluate_ramps(values: np.ndarray) -> np.ndarray:
        return np.clip(
            (values - lower_knots) / np.where(widths > 0, widths, np.inf), 0, 1
        )

    ramps = evaluate_ramps(features[:, None]) - evaluate_ramps(
        knots[_KNOT_QUANTILES.index(0.5)]
    )
    return np.column_stack([np.ones(len(features)), ramps.reshape(len(features), -1)])
