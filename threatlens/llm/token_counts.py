"""Count WordPiece tokens in linear time, without materialising them.

Greedy WordPiece tokenisation repeatedly takes the longest matching piece, so it rescans each word
many times. Here the vocabulary is a trie with failure links (Song et al., "Fast WordPiece
Tokenization", 2021). When a byte has no edge, the failure link points to the node for the suffix that
remains after popping the matched pieces. Each node stores only the number of pieces popped.
"""

import json
from collections import deque
from collections.abc import Iterable, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from threatlens.llm.batches import broadcast_with_code, map_texts
from threatlens.llm.texts import (
    Texts,
    build_char_class_table,
    is_white_space,
    sums_between,
)
from threatlens.operators.tasks import ships_with_task

# The WordPiece continuation prefix and the SentencePiece word-start prefix.
CONTINUES, BEGINS = "##", "▁"

# Whitespace separates words. Each punctuation mark or ASCII symbol counts as a separate word.
WORD_CLASSES = (
    is_white_space,
    partial(pc.match_substring_regex, pattern=r"[\p{P}!-/:-@\[-`{-~]"),
)
_SPACE, _PUNCTUATION = 1, 2

_WORD_ROOT, _SUFFIX_ROOT, _NOWHERE = 0, 1, -1


def read_word_pieces(path: str) -> list[str]:
    """Read a vocabulary: a SentencePiece ``.model``, a WordPiece tokenizer's ``.json``, or one piece per line."""
    if path.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        regular_ids = (
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        )
        pieces = [
            piece
            for piece in map(model.id_to_piece, regular_ids)
            if piece.strip(BEGINS)
        ]
        # A SentencePiece model can start a word with any single-character piece.
        initial_pieces = {
            piece.removeprefix(BEGINS)
            for piece in pieces
            if piece[0] == BEGINS or len(piece) == 1
        }
        return sorted(initial_pieces) + [
            CONTINUES + piece for piece in pieces if piece[0] != BEGINS
        ]
    content = Path(path).read_text(encoding="utf-8")
    if not path.endswith(".json"):
        return content.split()
    model = json.loads(content)["model"]
    if model.get("continuing_subword_prefix") != CONTINUES:
        raise ValueError(f"{path} holds no word-piece vocabulary")
    return list(model["vocab"])


def count_tokens(docs_df: DataFrame, pieces: Iterable[str]) -> DataFrame:
    """Replace ``text`` with ``n_words``, ``n_tokens`` and ``n_unknown``, without a shuffle.

    An out-of-vocabulary word is unknown and counts as one token. Words and texts have no length limit;
    null or empty text has zero counts. Each input row produces one output row, including duplicates, and
    empty input produces empty output. Other columns pass through unless they share a name with a count.
    """
    counter = broadcast_with_code(
        docs_df.sparkSession,
        WordPieceCounter(pieces, build_char_class_table(*WORD_CLASSES)),
    )
    output_schema = "n_words bigint, n_tokens bigint, n_unknown bigint"
    return map_texts(
        docs_df, lambda texts: counter.value.count_texts(texts), output_schema
    )


def token_totals(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum the counts per group, such as source or language. ``tokens_per_word`` is null if a group has no words."""
    sum_exprs = (
        F.sum(name).alias(name) for name in ("n_words", "n_tokens", "n_unknown")
    )
    totals_df = counts_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_docs"), *sum_exprs
    )
    return totals_df.withColumn("tokens_per_word", F.try_divide("n_tokens", "n_words"))


@ships_with_task
class WordPieceCounter:
    """A vocabulary's longest-match automaton over UTF-8 bytes. ``class_table`` is built from ``WORD_CLASSES``."""

    def __init__(self, pieces: Iterable[str], class_table: np.ndarray) -> None:
        self._classes = class_table
        self._edges: list[dict[int, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in pieces}
        self._failure, self._popped = [_NOWHERE] * len(self._edges), [0] * len(
            self._edges
        )

        # Traverse breadth-first, because a failure link always points to a shallower node.
        queue = deque([_WORD_ROOT, _SUFFIX_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in self._edges[parent].items():
                link = (
                    (_SUFFIX_ROOT, 1)
                    if node in terminal_nodes
                    else self._fall_back(parent, byte)
                )
                self._failure[node], self._popped[node] = link
                queue.append(node)

    def count_word(self, word: bytes) -> int:
        """Return the number of pieces in a word, or 0 if it is unknown."""
        edges = self._edges
        failure_links = self._failure
        pop_counts = self._popped
        node, count = _WORD_ROOT, 0
        for byte in word:
            while byte not in edges[node]:
                node, count = failure_links[node], count + pop_counts[node]
                if node == _NOWHERE:
                    return 0
            node = edges[node][byte]
        while node > _SUFFIX_ROOT:
            node, count = failure_links[node], count + pop_counts[node]
        return count if node == _SUFFIX_ROOT else 0

    def count_texts(self, column: pa.Array) -> list[pa.Array]:
        """Count the words, tokens and unknown words in each text."""
        texts = Texts(column)
        classes = texts.classes(self._classes)
        is_boundary = texts.changes(classes)
        is_boundary[:-1] |= (classes == _PUNCTUATION) & (texts.data >> 6 != 0b10)
        words = texts.cut(is_boundary, classes != _SPACE)
        counts = words.map(self.count_word, np.int64)
        n_unknown = sums_between(counts == 0, words.bounds)
        return [
            pa.array(n)
            for n in (
                np.diff(words.bounds),
                sums_between(counts, words.bounds) + n_unknown,
                n_unknown,
            )
        ]

    def _insert(self, piece: str) -> int:
        is_continuation = piece.startswith(CONTINUES) and piece != CONTINUES
        node = _SUFFIX_ROOT if is_continuation else _WORD_ROOT
        for byte in (
            piece.removeprefix(CONTINUES) if is_continuation else piece
        ).encode():
            node = self._edges[node].setdefault(byte, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _fall_back(self, node: int, byte: int) -> tuple[int, int]:
        """Follow failure links until ``byte`` matches, and return the target node and number of pieces popped."""
        count = 0
        while True:
            node, count = self._failure[node], count + self._popped[node]
            if node == _NOWHERE:
                return _NOWHERE, 0
            if byte in self._edges[node]:
                return self._edges[node][byte], count
