"""Message passing for multi-round pivot selection.

Operates on adjacency lists ``(vertex_id, neighbors, bits)``, where ``bits`` is a bitmask with one bit per seed.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from coterie.functions.batch_ranking import MAX_ID, compute_priorities
from coterie.functions.parcels import flatten, run_starts

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of ids hashed per batch, small enough for their MD5 blocks to stay in the CPU cache.
HASH_BATCH_SIZE = 16_384


def challenges(
    seeds: Sequence[int], all_active: bool, lists: pa.Table
) -> Sequence[np.ndarray]:
    """Build messages marking the neighbours that each vertex outranks, for each seed set in its ``bits``.

    If all vertices are active, each can tell from its own adjacency list whether it is outranked, so it sends no
    messages to other vertices.
    """
    vertices = lists["vertex_id"].to_numpy()
    bits = lists["bits"].to_numpy()
    rows, neighbors = _arcs(lists, bits)
    outranked = np.zeros(len(rows), np.int64)
    for bit, seed in enumerate(seeds):
        is_active = (bits >> bit & 1) == 1
        priorities = np.zeros(len(vertices), np.int64)
        priorities[is_active] = _compute_priorities(seed, vertices[is_active])
        arcs = np.flatnonzero(is_active[rows])
        src_rank = priorities[rows[arcs]]
        dst_rank = _compute_priorities(seed, neighbors[arcs])
        src_wins = np.where(
            src_rank == dst_rank,
            vertices[rows[arcs]] < neighbors[arcs],
            src_rank < dst_rank,
        )
        outranked[arcs[src_wins != all_active]] |= 1 << bit
    return _build_messages(
        vertices, bits, vertices[rows] if all_active else neighbors, outranked
    )


def claims(lists: pa.Table) -> Sequence[np.ndarray]:
    """Build messages from newly elected pivots that claim their neighbours.

    A vertex is elected for each seed that is set in ``bits`` but not in ``heard``, the mask of challenges received.
    """
    bits = lists["bits"].to_numpy()
    outranked = lists["heard"].to_numpy()
    elected = bits & ~outranked
    rows, neighbors = _arcs(lists, elected)
    return _build_messages(
        lists["vertex_id"].to_numpy(), outranked, neighbors, elected[rows]
    )


def hear(
    vertices: np.ndarray, bits: np.ndarray, heard: np.ndarray
) -> Sequence[np.ndarray]:
    """Merge messages by vertex and return the active vertices, their bitmasks and the bits that got a message."""
    vertices, bits, heard = _merge_bitmasks(vertices, bits, heard)
    return [column[bits != 0] for column in (vertices, bits, heard & bits)]


def offers(seeds: Sequence[int], lists: pa.Table) -> Sequence[np.ndarray]:
    """Offer each pivot's label to itself and its neighbours. Offers that lose locally are dropped map-side."""
    pivots = lists["vertex_id"].to_numpy()
    bits = lists["bits"].to_numpy()
    rows, neighbors = _arcs(lists, bits)
    candidates = np.hstack(
        [[pivots, pivots, bits], [neighbors, pivots[rows], bits[rows]]]
    )
    candidates, winning_bits = candidates[:, np.argsort(candidates[0])], np.zeros(
        candidates.shape[1], np.int64
    )
    for bit, seed in enumerate(seeds):
        winning_bits[_first_offer_indices(bit, seed, *candidates)] |= 1 << bit
    return [
        column[winning_bits != 0]
        for column in (candidates[0], candidates[1], winning_bits)
    ]


def accept(seeds: Sequence[int], *offered: np.ndarray) -> Sequence[np.ndarray]:
    """Return the distinct vertices and, for each seed, the top-ranked pivot offered to each vertex."""
    by_id = np.array(offered)[:, np.argsort(offered[0])]
    return [
        np.unique(by_id[0]),
        *(
            by_id[1][_first_offer_indices(bit, seed, *by_id)]
            for bit, seed in enumerate(seeds)
        ),
    ]


def _first_offer_indices(
    bit: int, seed: int, vertices: np.ndarray, pivots: np.ndarray, bits: np.ndarray
) -> np.ndarray:
    """Return the index of each vertex's top-ranked offer for one seed. Offers must be sorted by vertex."""
    valid = np.flatnonzero(bits >> bit & 1)
    starts = run_starts(vertices[valid])
    is_best = np.ones(len(valid), bool)
    for sort_key in (_compute_priorities(seed, pivots[valid]), pivots[valid], valid):
        min_keys = np.minimum.reduceat(np.where(is_best, sort_key, MAX_ID), starts)
        is_best &= sort_key == min_keys.repeat(np.diff(starts, append=len(valid)))
    return valid[is_best]


def _compute_priorities(seed: int, ids: np.ndarray) -> np.ndarray:
    result = np.empty(len(ids), np.int64)
    for start in range(0, len(ids), HASH_BATCH_SIZE):
        result[start : start + HASH_BATCH_SIZE] = next(
            compute_priorities([seed], ids[start : start + HASH_BATCH_SIZE])
        )
    return result


def _arcs(lists: pa.Table, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and neighbour of each arc from a vertex with nonzero ``bits``, excluding self-loops."""
    rows, neighbors = flatten(lists["neighbors"])
    mask = (bits[rows] != 0) & (neighbors != lists["vertex_id"].to_numpy()[rows])
    return rows[mask], neighbors[mask]


def _build_messages(
    vertices: np.ndarray, bits: np.ndarray, recipients: np.ndarray, heard: np.ndarray
) -> Sequence[np.ndarray]:
    messages = np.hstack(
        [
            [vertices, bits, np.zeros_like(bits)],
            [recipients, np.zeros_like(heard), heard],
        ]
    )
    return _merge_bitmasks(*messages[:, (messages[1] | messages[2]) != 0])


def _merge_bitmasks(vertices: np.ndarray, *bits: np.ndarray) -> Sequence[np.ndarray]:
    order = np.argsort(vertices)
    starts = run_starts(vertices[order])
    return [
        vertices[order[starts]],
        *(np.bitwise_or.reduceat(column[order], starts) for column in bits),
    ]
