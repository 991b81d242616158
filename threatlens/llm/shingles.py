"""Compute and compare shingle sets and their b-bit MinHash signatures (Li and König, WWW 2010)."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from threatlens.llm.texts import Texts, sums_between
from threatlens.operators.tasks import ships_with_task

# A signature has one 8-bit symbol per hash function. Each chunk packs seven symbols into one integer.
N_CHUNKS = 18
SYMBOLS_PER_CHUNK = 7
SYMBOL_BITS = 8
N_SYMBOLS = N_CHUNKS * SYMBOLS_PER_CHUNK

# The multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@ships_with_task
def shingle_sets(texts: pa.Array, n_words: int) -> pa.ListArray:
    """Return the sorted, distinct 64-bit hashes of each text's word n-grams, after ASCII lowercasing.

    A text with fewer than ``n_words`` words yields one shingle, and a text with no words yields none.
    """
    words = Texts(texts).lower_ascii().words()
    hashes = words.map(xxhash.xxh3_64_intdigest, np.uint64)
    word_counts = np.diff(words.bounds)
    remaining_words = np.repeat(words.bounds[1:], word_counts) - np.arange(len(hashes))
    shingles = _mix_hash(hashes)
    for offset in range(1, n_words):
        shingles = _mix_hash(
            shingles + np.roll(hashes, -offset) * (remaining_words > offset)
        )

    is_valid = remaining_words >= n_words
    is_valid[words.bounds[:-1][word_counts > 0]] = True
    shingles, bounds = _filter_segments(shingles.view(np.int64), words.bounds, is_valid)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = shingles != np.roll(shingles, 1)
    is_first_occurrence[bounds[:-1][word_counts > 0]] = True
    shingles, bounds = _filter_segments(shingles, bounds, is_first_occurrence)
    return pa.ListArray.from_arrays(bounds, shingles)


def sketch_texts(texts: pa.Array, n_words: int) -> list[pa.Array]:
    """Return each text's shingle set size, a 128-bit digest of the set, and its MinHash signature chunks."""
    sets = shingle_sets(texts, n_words)
    shingles = sets.values.to_numpy()
    bounds = sets.offsets.to_numpy()
    sizes = np.diff(bounds).astype(np.int64)
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in pairwise(bounds.tolist())
    ]

    # Multiplying by an odd number permutes the odd 32-bit integers, so each multiplier gives a MinHash permutation.
    odd_hashes = shingles.astype(np.uint32) | 1
    starts = bounds[:-1][sizes > 0]
    multipliers = (
        _mix_hash(np.arange(1, N_SYMBOLS + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    min_hashes = np.zeros((len(sizes), N_SYMBOLS), np.uint64)
    min_hashes[sizes > 0] = np.column_stack(
        [np.minimum.reduceat(odd_hashes * factor, starts) for factor in multipliers]
    )
    symbols = (
        (_mix_hash(min_hashes) >> (64 - SYMBOL_BITS))
        .astype(np.int64)
        .reshape(-1, SYMBOLS_PER_CHUNK)
    )
    chunks = symbols @ (1 << SYMBOL_BITS * np.arange(SYMBOLS_PER_CHUNK))
    signatures = pa.ListArray.from_arrays(np.arange(len(sizes) + 1) * N_CHUNKS, chunks)
    return [pa.array(sizes), pa.array(digests, pa.binary()), signatures]


class SignatureMatcher:
    """Matches signatures within a Hamming distance of ``max_distance`` symbols."""

    def __init__(
        self, chunks: np.ndarray, bounds: np.ndarray, max_distance: int
    ) -> None:
        self._symbols = chunks.reshape(len(bounds) - 1, -1).view(np.uint8)
        self._max_distance = max_distance

    def __call__(self, query: int, candidates: np.ndarray) -> np.ndarray:
        mismatches = self._symbols[candidates] != self._symbols[query]
        return (
            mismatches.view(np.uint8).sum(axis=1, dtype=np.uint8) <= self._max_distance
        )


class SetMatcher:
    """Matches shingle sets whose Jaccard similarity is at least ``percent`` / 100."""

    def __init__(self, shingles: np.ndarray, bounds: np.ndarray, percent: int) -> None:
        self._sizes = np.diff(bounds).astype(np.int64)
        self._percent = percent
        _, codes, counts = np.unique(shingles, return_inverse=True, return_counts=True)
        # Drop shingles that occur in only one set, since they cannot be in any intersection.
        self._codes, self._bounds = _filter_segments(codes, bounds, counts[codes] > 1)
        self._n_common = np.diff(self._bounds)
        self._is_own = np.zeros(len(counts), bool)

    def __call__(self, query: int, candidates: np.ndarray) -> np.ndarray:
        matches = self._suffices(
            np.minimum(self._n_common[query], self._n_common[candidates]),
            query,
            candidates,
        )
        if matches.any():
            candidates = candidates[matches]
            query_codes = self._codes[self._bounds[query] : self._bounds[query + 1]]
            bounds = np.append(0, np.cumsum(self._n_common[candidates]))
            indices = np.arange(bounds[-1]) + np.repeat(
                self._bounds[candidates] - bounds[:-1], self._n_common[candidates]
            )
            self._is_own[query_codes] = True
            intersection_sizes = sums_between(
                self._is_own[self._codes[indices]], bounds
            )
            self._is_own[query_codes] = False
            matches[np.flatnonzero(matches)] = self._suffices(
                intersection_sizes, query, candidates
            )
        return matches

    def _suffices(
        self, intersection_sizes: np.ndarray, query: int, candidates: np.ndarray
    ) -> np.ndarray:
        return 100 * intersection_sizes >= self._percent * (
            self._sizes[query] + self._sizes[candidates] - intersection_sizes
        )


def _filter_segments(
    values: np.ndarray, bounds: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return values[mask], np.append(0, np.cumsum(sums_between(mask, bounds)))


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _HASH_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _HASH_MULTIPLIERS[1]
    return values ^ values >> 31
