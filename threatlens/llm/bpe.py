"""Byte-level BPE encoding and decoding, without a shuffle.

Texts are pre-tokenized into pieces by ``SPLIT_PATTERN``, and each distinct piece in a batch goes through
the merge transducer once. The transducer is broadcast, so the arcs a worker builds are reused by its
later tasks. Its size depends only on the vocabulary.
"""

import base64
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.llm.batches import broadcast_with_code, map_texts, map_values
from threatlens.llm.texts import (
    TokenizedTexts,
    Texts,
    build_char_class_table,
    is_white_space,
)
from threatlens.llm.transducers import MergeTransducer, Utf8StreamDecoder
from threatlens.operators.tasks import ships_with_task

# Pre-tokenization pattern that byte-level vocabularies expect. ``split_pieces`` is its vectorized equivalent.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
PIECE_CLASSES = (is_white_space, pc.utf8_is_alpha, pc.utf8_is_numeric)
_SPACE = 1

TOKENS_PER_FEED = 1024

# Maximum size of each worker's piece-to-tokens cache.
MAX_KNOWN_BYTES = 24 * 2**20
_PIECE_CACHE_SCHEMA = pa.schema(
    {"piece": pa.large_binary(), "tokens": pa.list_(pa.int32())}
)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its id per line."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }


class ByteBpe:
    """Encodes and decodes DataFrames with a single vocabulary and no special tokens.

    Each input row produces one output row, including duplicates, so empty input produces empty output.
    Other columns pass through unless an output column of the same name replaces them.
    """

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]) -> None:
        self._codec = broadcast_with_code(spark, Codec(ranks))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` of any length with ``token_ids``. Null or empty text produces no tokens."""
        codec = self._codec
        return map_texts(
            docs, lambda texts: [codec.value.encode(texts)], "token_ids array<int>"
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Add ``text`` decoded from ``token_ids``. Null decodes as empty; unknown ids and invalid UTF-8 as U+FFFD."""
        codec = self._codec
        ids = F.coalesce(F.col("token_ids"), F.array())
        return map_values(
            encoded,
            ids,
            lambda token_ids: [codec.value.decode(token_ids)],
            "text string",
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Compute ``decode(encode(docs))`` in a single pass through Python."""
        codec = self._codec

        def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
            token_ids = codec.value.encode(texts)
            return [token_ids, codec.value.decode(token_ids)]

        return map_texts(docs, encode_and_decode, "token_ids array<int>, text string")


@ships_with_task
class Codec:
    """Executor-side encoder and decoder for Arrow batches."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._transducer = MergeTransducer(ranks)
        self._classes = build_char_class_table(*PIECE_CLASSES)
        self._known = pa.record_batch([[], []], _PIECE_CACHE_SCHEMA)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._unknown = max(id_to_token) + 1
        token_bytes = [
            id_to_token.get(rank, "�".encode()) for rank in range(self._unknown + 1)
        ]
        self._spellings = pa.array(token_bytes, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pieces = split_pieces(Texts(texts), self._classes)
        tokens = self._encode_pieces(pieces.distinct).take(pieces.codes)
        return pa.ListArray.from_arrays(
            tokens.offsets.take(pieces.bounds), tokens.values
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        tokens = self._spell(token_ids.flatten())
        decoder, texts = Utf8StreamDecoder(), []
        for row_start, row_end in pairwise(
            (token_ids.offsets.to_numpy() - token_ids.offsets[0].as_py()).tolist()
        ):
            byte_offsets = tokens.bounds[
                [*range(row_start, row_end, TOKENS_PER_FEED), row_end]
            ]
            parts = [
                decoder.feed(tokens.data[start:stop].tobytes())
                for start, stop in pairwise(byte_offsets)
            ]
            texts.append("".join(parts) + decoder.finish())
        return pa.array(texts, pa.string())

    def decode_stream(self, ids: Iterable[int]) -> Iterator[str]:
        """Decode incrementally, yielding the text each token id completes, then flush any buffered bytes."""
        decoder = Utf8StreamDecoder()
        for token_id in ids:
            yield decoder.feed(
                self._spell(pa.array([token_id], pa.int64())).data.tobytes()
            )
        yield decoder.finish()

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces, running the transducer only on cache misses.

        The newest cache entries are evicted first, because the earliest pieces seen tend to be the most frequent.
        """
        cache_indices = np.full(len(pieces), -1)
        matches = pc.index_in(self._known["piece"], pieces)
        cache_indices[matches.drop_null()] = pc.indices_nonzero(matches.is_valid())
        misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))

        encoded = list(
            map(self._transducer.encode, misses.to_numpy(zero_copy_only=False))
        )
        ids = np.frombuffer(
            "".join(encoded).encode("utf-32-le", "surrogatepass"), "<i4"
        )
        tokens = pa.ListArray.from_arrays(np.cumsum([0, *map(len, encoded)]), ids)
        cache = self._known = pa.concat_batches(
            [self._known, pa.record_batch([misses, tokens], _PIECE_CACHE_SCHEMA)]
        )
        while self._known.nbytes > MAX_KNOWN_BYTES:
            self._known = self._known[: len(self._known) // 2]
        return cache["tokens"].take(cache_indices)

    def _spell(self, ids: pa.Array) -> Texts:
        ids = ids.fill_null(-1).to_numpy()
        return Texts(
            self._spellings.take(
                np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
            )
        )


def split_pieces(texts: Texts, class_table: np.ndarray) -> TokenizedTexts:
    """Split texts into ``SPLIT_PATTERN`` matches, using the lookup table built from ``PIECE_CLASSES``."""
    data = texts.data
    classes = texts.classes(class_table)
    starts = texts.changes(classes)

    # Split off the last whitespace character before non-whitespace. If it is a space, it joins the next piece.
    follows_space = np.zeros_like(starts)
    follows_space[1:-1] = (classes[:-1] == _SPACE) & starts[1:-1]
    follows_space[texts.bounds] = False
    last_space = np.flatnonzero(follows_space) - 1
    starts[last_space + 1] = data[last_space] != ord(" ")
    while (is_continuation_byte := data[last_space] >> 6 == 0b10).any():
        last_space -= is_continuation_byte
    starts[last_space] = True

    apostrophes = np.flatnonzero((data == ord("'")) & starts[:-1])
    remaining_bytes = (
        texts.bounds[np.searchsorted(texts.bounds, apostrophes, "right")] - apostrophes
    )
    for contraction in CONTRACTIONS:
        matches = apostrophes[remaining_bytes >= len(contraction)]
        for offset, byte in enumerate(contraction):
            matches = matches[data[matches + offset] == byte]
        starts[matches + 1], starts[matches + len(contraction)] = False, True
    return texts.cut(starts)
