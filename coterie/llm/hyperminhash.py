"""HyperMinHash sketches of shingle sets (Yu and Weber 2020).

The leading bits of a shingle's hash select a bucket. Each bucket's minimum remainder is stored in a 16-bit register
as a leading-zero count plus a few mantissa bits, like a small floating-point number. Zero marks an empty bucket.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coterie.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    mix64,
    utf8_bytes,
    window_hashes,
    word_hashes,
)

BUCKET_BITS = 8
N_BUCKETS = 1 << BUCKET_BITS
REMAINDER_BITS = 64 - BUCKET_BITS
MANTISSA_BITS = 10

# False negative rate of LSH banding for a pair exactly at the threshold. It drops steeply at higher similarity.
BANDING_MISS_RATE = 1e-5

# Pairs whose estimate is at most this many standard errors below the threshold are still verified.
STANDARD_ERRORS = 5

# Row ``n`` gives the source bucket that each empty bucket copies from on the ``n``-th densification attempt.
DENSIFICATION_ORDER = np.argsort(
    mix64(np.arange(N_BUCKETS**2, dtype=np.uint64) * GOLDEN_GAMMA).reshape(
        N_BUCKETS, -1
    ),
    axis=0,
)
BUCKET_WEIGHTS = mix64(np.arange(1, N_BUCKETS + 1, dtype=np.uint64) * GOLDEN_GAMMA) | 1


def shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return the sorted distinct hashes of each text's ``shingle_size``-word shingles, after ASCII lowercasing.

    A text with fewer words produces a single shingle of all its words, or none if it has no words.
    """
    words = word_hashes(pc.ascii_lower(texts))
    word_counts = words.sizes
    hashes = window_hashes(words.values, shingle_size)
    for text_index in np.flatnonzero((word_counts > 0) & (word_counts < shingle_size)):
        hashes[words.offsets[text_index]] = window_hashes(
            words.item(text_index), shingle_size
        )[0]
    shingles = RaggedArray(hashes, words.offsets).where(
        words.positions
        <= np.repeat(np.maximum(word_counts - shingle_size, 0), word_counts)
    )
    for text_index in range(len(texts)):
        shingles.item(text_index).sort()
    return shingles.where(shingles.changes(shingles.values))


def sketch(hash_sets: RaggedArray) -> np.ndarray:
    """Build one row of registers for each sorted set of hashes."""
    minima = hash_sets.where(hash_sets.changes(hash_sets.values >> REMAINDER_BITS))
    fraction, n_bits = np.frexp(
        (minima.values & ((1 << REMAINDER_BITS) - 1) | 1).astype(np.float64)
    )
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros((len(hash_sets.sizes), N_BUCKETS), np.uint16)
    leading_zeros = REMAINDER_BITS - n_bits
    registers[minima.owners, minima.values >> REMAINDER_BITS] = (
        leading_zeros + 1
    ) << MANTISSA_BITS | mantissa
    return registers


def pack(registers: np.ndarray) -> pa.BinaryArray:
    return RaggedArray(
        registers.ravel(), np.arange(len(registers) + 1) * N_BUCKETS
    ).to_binary()


def unpack(sketches: pa.Array) -> np.ndarray:
    return utf8_bytes(sketches).values.view(np.uint16).reshape(-1, N_BUCKETS)


def band_width(threshold: float) -> int:
    """Return the largest band width, in registers, that meets ``BANDING_MISS_RATE`` at the threshold, or 1 if none does."""
    widths = range(1, N_BUCKETS + 1)
    return max(
        (
            r
            for r in widths
            if (1 - threshold**r) ** (N_BUCKETS // r) <= BANDING_MISS_RATE
        ),
        default=1,
    )


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit LSH key for each band of each sketch. Each band is hashed independently."""
    n_bands = N_BUCKETS // width
    terms = (_densify(registers) * BUCKET_WEIGHTS)[:, : n_bands * width]
    return mix64(terms.reshape(-1, n_bands, width).sum(axis=2)).view(np.int64)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill empty buckets from non-empty ones (Shrivastava 2017), so that short texts do not collide on empty bands."""
    dense = registers.copy()
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for source_buckets in DENSIFICATION_ORDER:
        if not len(rows):
            break
        dense[rows, buckets] = fill_values = registers[rows, source_buckets[buckets]]
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
    return dense


def estimate_jaccard(
    left: np.ndarray, left_sizes: np.ndarray, right: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Estimate row-wise Jaccard similarity as the fraction of occupied buckets that match, corrected for collisions."""
    n_occupied = _count_occupied_buckets(left, right)
    n_equal = n_occupied - (left != right).sum(axis=-1, dtype=np.int16)
    return (n_equal - expected_collisions(left_sizes, right_sizes)) / n_occupied


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of matching registers for two disjoint sets of the given sizes.

    Each bucket's minimum is exponentially distributed. Two minima collide if they fall into the same quantization
    cell, and all cells within an octave (power-of-two range) have the same width.
    """
    left_rate = left_sizes / N_BUCKETS
    right_rate = right_sizes / N_BUCKETS
    rates, inverse = np.unique(left_rate + right_rate, return_inverse=True)
    octaves = 0.5 ** np.arange(1, REMAINDER_BITS + 1)
    tail_probs = np.exp(-np.outer(rates, octaves))
    mean_cell_width = ((tail_probs - tail_probs**2) * octaves).sum(axis=1) / (
        1 << MANTISSA_BITS
    )
    return N_BUCKETS * left_rate * right_rate * (mean_cell_width / rates)[inverse]


def may_reach_threshold(
    threshold: float,
    left: np.ndarray,
    left_sizes: np.ndarray,
    right: np.ndarray,
    right_sizes: np.ndarray,
) -> np.ndarray:
    """Return a mask of the pairs whose Jaccard similarity could reach ``threshold``, based on sketches and set sizes."""
    margin = (
        STANDARD_ERRORS
        * np.sqrt(threshold * (1 - threshold) / _count_occupied_buckets(left, right))
        + 1 / N_BUCKETS
    )
    passes_size_filter = np.minimum(
        left_sizes, right_sizes
    ) + 1 > threshold * np.maximum(left_sizes, right_sizes)
    return passes_size_filter & (
        estimate_jaccard(left, left_sizes, right, right_sizes) >= threshold - margin
    )


def _count_occupied_buckets(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return ((left | right) != 0).sum(axis=-1, dtype=np.int16)
