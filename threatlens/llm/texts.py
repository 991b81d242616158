"""Split a batch of texts into words or other tokens without allocating a Python object per token."""

import sys
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from threatlens.operators.tasks import ships_with_task


def is_white_space(characters: pa.Array) -> pa.Array:
    """Return whether each character has the Unicode White_Space property."""
    return pc.match_substring_regex(characters, r"[\t-\r\x{85}\p{Z}]")


def build_char_class_table(*predicates: Callable[[pa.Array], pa.Array]) -> np.ndarray:
    """Map each code point to the 1-based index of the last predicate it matches, or 0 if none match."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    data = np.frombuffer(
        code_points.tobytes().decode("utf-32-le", "replace").encode(), np.uint8
    )
    characters = _to_binary_array(
        data, np.append(np.flatnonzero(data >> 6 != 0b10), len(data))
    ).cast(pa.string())
    class_table = np.zeros(len(code_points), np.uint8)
    for class_id, predicate in enumerate(predicates, 1):
        class_table[predicate(characters).to_numpy(zero_copy_only=False)] = class_id
    return class_table


def _to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )


@ships_with_task
def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment ``values[bounds[i]:bounds[i + 1]]`` of an integer or boolean array."""
    sums = np.zeros(len(bounds) - 1, np.int64)
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=np.int64)
    return sums


@dataclass
class TokenizedTexts:
    """Dictionary-encoded tokens: ``codes[bounds[i]:bounds[i + 1]]`` indexes into ``distinct`` for text ``i``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def map(self, func: Callable[[bytes], int], dtype: type) -> np.ndarray:
        """Map every token of every text to a number, calling ``func`` once per distinct token."""
        return np.fromiter(
            map(func, self.distinct.to_numpy(zero_copy_only=False)), dtype
        )[self.codes]


class Texts:
    """Non-null texts in one contiguous UTF-8 buffer. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, column: pa.Array) -> None:
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.bounds = offsets - offsets[0]

    def classes(self, class_table: np.ndarray) -> np.ndarray:
        """Look up the class of each byte's character in ``class_table``."""
        classes = class_table.take(self.data)
        non_ascii = np.flatnonzero(self.data >= 0x80)
        code_points = np.frombuffer(
            self.data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes[non_ascii] = np.repeat(
            class_table[code_points],
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return classes

    def changes(self, classes: np.ndarray) -> np.ndarray:
        """Return a mask of byte offsets marking text starts, character class changes and the end of the buffer."""
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]
        is_boundary[self.bounds] = True
        return is_boundary

    def cut(
        self, is_boundary: np.ndarray, keep_mask: np.ndarray | None = None
    ) -> TokenizedTexts:
        """Split into tokens at the marked boundaries. ``keep_mask`` selects the bytes of the tokens to keep."""
        offsets = np.flatnonzero(is_boundary)
        data = self.data
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        if keep_mask is not None:
            data = data[keep_mask]
            lengths = lengths[keep_mask[starts]]
            starts = starts[keep_mask[starts]]
        encoded = _to_binary_array(
            data, np.append(0, np.cumsum(lengths))
        ).dictionary_encode()
        return TokenizedTexts(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, self.bounds),
        )

    def words(self) -> TokenizedTexts:
        """Split into words on ASCII whitespace."""
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        return self.cut(self.changes(in_word), in_word)

    def lines(self) -> TokenizedTexts:
        """Split into non-empty lines."""
        in_line = self.data != 0x0A
        return self.cut(self.changes(in_line), in_line)

    def lower_ascii(self) -> "Texts":
        """Lowercase ASCII letters, leaving all other characters unchanged."""
        self.data = self.data | (
            (self.data >= ord("A")) & (self.data <= ord("Z"))
        ) * np.uint8(0x20)
        return self
