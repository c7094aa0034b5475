"""Vectorized :mod:`coterie.functions.ranking` priorities for Arrow batches, avoiding row-by-row hashing in SQL."""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Serialize this module with the task closure, so clustering does not need the library installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Parameters of each MD5 round (RFC 1321): mixing function, first word index, word stride and rotation amounts.
MD5_ROUNDS = (
    (lambda b, c, d: d ^ (b & (c ^ d)), 0, 1, (7, 12, 17, 22)),
    (lambda b, c, d: c ^ (d & (b ^ c)), 1, 5, (5, 9, 14, 20)),
    (lambda b, c, d: b ^ c ^ d, 5, 3, (4, 11, 16, 23)),
    (lambda b, c, d: c ^ (b | ~d), 0, 7, (6, 10, 15, 21)),
)
MD5_INITIAL_STATE = 0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476
MD5_SINES = [int(abs(math.sin(step)) * 2**32) for step in range(1, 65)]

MAX_ID_LENGTH = len(str(-(2**63)))
MAX_ID = 2**63 - 1


def compute_priorities(seeds: Sequence[int], ids: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the priorities of ``ids`` for each seed. A seed and an id always fit in a single MD5 block."""
    id_strings = pa.array(ids).cast(pa.string())
    padded = pc.ascii_rpad(id_strings, MAX_ID_LENGTH, "\0").buffers()[2]
    digits = np.frombuffer(padded, np.uint8, len(ids) * MAX_ID_LENGTH).reshape(
        -1, MAX_ID_LENGTH
    )
    n_digits = pc.binary_length(id_strings).to_numpy()
    for seed in seeds:
        prefix = list(f"{int(seed)}:".encode())
        blocks = np.zeros((len(ids), 64), np.uint8)
        blocks[:, : len(prefix)] = prefix
        blocks[:, len(prefix) : len(prefix) + MAX_ID_LENGTH] = digits
        blocks[np.arange(len(ids)), len(prefix) + n_digits] = 0x80
        words = np.ascontiguousarray(blocks.view("<u4").T)
        words[14] = 8 * (len(prefix) + n_digits)
        yield _leading_md5_bits(words)


def _leading_md5_bits(words: np.ndarray) -> np.ndarray:
    a, b, c, d = (
        np.full(words.shape[1], initial, np.uint32) for initial in MD5_INITIAL_STATE
    )
    for step, sine in enumerate(MD5_SINES):
        mix, first_word, stride, rotations = MD5_ROUNDS[step // 16]
        mixed = mix(b, c, d) + a + words[(first_word + stride * step) % 16] + sine
        shift = rotations[step % 4]
        a, b, c, d = d, b + (mixed << shift | mixed >> 32 - shift), b, c
    high, low = (
        (word + initial).byteswap().astype(np.int64)
        for word, initial in zip((a, b), MD5_INITIAL_STATE)
    )
    return high << 28 | low >> 4


def first_neighbors(
    seeds: Sequence[int], columns: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator:
    """Yield the top-ranked ``neighbor_id`` per seed for each run of rows with the same ``vertex_id``.

    A run may span batches, so only its best neighbours so far are carried over to the next batch.
    """
    names, carryover = ["vertex_id", *columns], None
    for batch in filter(len, batches):
        vertices = batch["vertex_id"].to_numpy()
        neighbors = batch["neighbor_id"].to_numpy()
        if carryover:
            vertices = np.concatenate([carryover[0].repeat(len(seeds)), vertices])
            neighbors = np.concatenate([*carryover[1:], neighbors])
        is_run_start = np.concatenate([[True], vertices[1:] != vertices[:-1]])
        starts = np.flatnonzero(is_run_start)
        run_ids = np.cumsum(is_run_start) - 1
        result = [vertices[starts]]
        for priority in compute_priorities(seeds, neighbors):
            is_min = priority == np.minimum.reduceat(priority, starts)[run_ids]
            result.append(
                np.minimum.reduceat(np.where(is_min, neighbors, MAX_ID), starts)
            )
        carryover = [column[-1:] for column in result]
        yield pa.record_batch([column[:-1] for column in result], names)
    if carryover:
        yield pa.record_batch(carryover, names)
