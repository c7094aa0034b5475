"""Utilities for processing batches of texts as flat NumPy arrays.

A ragged array is a pair of ``values`` and ``offsets``, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

import sys
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash

# The constants of the SplitMix64 generator (Steele, Lea and Flood 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Words up to this length use vectorized hashing, eight bytes per step. Longer words are rare and hashed individually.
SHORT_WORD_BYTES = 32
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class RaggedArray(NamedTuple):
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> Self:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> Self:
        """Build from a numeric Arrow list array, treating null lists as empty."""
        sizes = lists.value_lengths().fill_null(0).to_numpy()
        return cls.of_sizes(lists.flatten().to_numpy(zero_copy_only=False), sizes)

    @classmethod
    def ranges(cls, starts: np.ndarray, sizes: np.ndarray) -> Self:
        """Build an array whose row ``i`` holds ``sizes[i]`` consecutive integers beginning at ``starts[i]``."""
        indices = cls.of_sizes(np.arange(sizes.sum()), sizes)
        return cls(
            indices.values + np.repeat(starts - indices.offsets[:-1], sizes),
            indices.offsets,
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    @property
    def positions(self) -> np.ndarray:
        """The position of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.sizes)

    def item(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def sums(self, terms: np.ndarray, dtype: type | None = None) -> np.ndarray:
        """Sum ``terms``, which has one element per value, within each row."""
        non_empty = self.sizes > 0
        totals = np.zeros(len(non_empty), dtype or terms.dtype)
        totals[non_empty] = np.add.reduceat(
            terms, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def counts(self, mask: np.ndarray) -> np.ndarray:
        """Count the values selected by ``mask`` in each row."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def where(self, mask: np.ndarray) -> Self:
        return type(self).of_sizes(self.values[mask], self.counts(mask))

    def changes(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the values that start a row or whose key differs from the previous value's."""
        mask = np.ones(len(keys) + 1, bool)
        mask[1:-1] = keys[1:] != keys[:-1]
        mask[self.offsets] = True
        return mask[:-1]

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        buffers = [
            None,
            offsets.buffers()[1],
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of the bytes in a string or binary array."""
    _, offsets, data = texts.buffers()
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    if not len(texts):
        return RaggedArray(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    ends = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, texts.offset + len(texts) + 1
    )[texts.offset :]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]],
        (ends - ends[0]).astype(np.int64),
    )


def code_points(texts: pa.Array) -> RaggedArray:
    utf32 = str(utf8_bytes(texts).values, "utf-8").encode("utf-32-le")
    return RaggedArray.of_sizes(
        np.frombuffer(utf32, "<u4"), pc.utf8_length(texts).to_numpy()
    )


@cache
def class_table(*patterns: str) -> np.ndarray:
    """Map each code point to the index of the first matching character class, or ``len(patterns)`` if none matches."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    table = np.full(len(all_chars), len(patterns), np.uint8)
    for index, pattern in reversed(list(enumerate(patterns))):
        for match in regex.finditer(f"{pattern}+", all_chars):
            table[match.start() : match.end()] = index
    return table


def slice_by_bytes(texts: pa.Array, n_bytes: int) -> Iterator[slice]:
    """Split a batch into slices of about ``n_bytes`` without splitting any text."""
    return slice_by_load(utf8_bytes(texts).sizes, n_bytes)


def slice_by_load(weights: np.ndarray, target_weight: int) -> Iterator[slice]:
    """Split a sequence into slices whose weights sum to about ``target_weight``."""
    slice_ids = (np.cumsum(weights) - weights) // target_weight
    boundaries = [0, *(1 + np.flatnonzero(np.diff(slice_ids))).tolist(), len(weights)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def is_word_char(characters: np.ndarray) -> np.ndarray:
    """Return a mask of the characters that are not ASCII whitespace (space, or tab through carriage return)."""
    return (characters != 0x20) & ((characters < 0x09) | (characters > 0x0D))


def word_hashes(texts: pa.Array) -> RaggedArray:
    """Compute a 64-bit hash of each word in each text. Hashes are stable across batches."""
    text_bytes = utf8_bytes(texts)
    in_word = is_word_char(text_bytes.values)
    boundaries = np.append(np.flatnonzero(text_bytes.changes(in_word)), len(in_word))
    word_runs = np.flatnonzero(in_word[boundaries[:-1]])
    starts = boundaries[word_runs]
    lengths = boundaries[word_runs + 1] - boundaries[word_runs]

    padded = np.concatenate([text_bytes.values, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(in_word) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(
        lengths.view(np.uint64) * GOLDEN_GAMMA
        + (uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    )
    for offset in range(8, SHORT_WORD_BYTES, 8):
        remaining = np.flatnonzero(lengths > offset)
        chunks = (
            uint64_view[starts[remaining] + offset]
            & LOW_BYTE_MASKS[np.minimum(lengths[remaining] - offset, 8)]
        )
        hashes[remaining] = mix64(hashes[remaining] + chunks)
    for index in np.flatnonzero(lengths > SHORT_WORD_BYTES):
        hashes[index] = xxhash.xxh3_64_intdigest(
            padded[starts[index] : starts[index] + lengths[index]]
        )
    return RaggedArray(hashes, np.searchsorted(starts, text_bytes.offsets))


def split_lines(texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
    """Split texts on line feeds only, and return each line's word hashes and each text's per-line word counts."""
    lines = pc.split_pattern(texts, "\n")
    words = word_hashes(lines.flatten())
    return words, RaggedArray.of_sizes(words.sizes, lines.value_lengths().to_numpy())


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` values starting at each position, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(width - 1, np.uint64)])
    windows = hashes
    for offset in range(1, width):
        windows = windows * GOLDEN_GAMMA + padded[offset : offset + len(hashes)]
    return mix64(windows)
