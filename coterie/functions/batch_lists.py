"""Build adjacency lists and count cut edges with :func:`coterie.functions.parcels.shuffle_by_key`."""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from coterie.functions.parcels import flatten, run_starts

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def argsort_pairs(primary: np.ndarray, secondary: np.ndarray) -> np.ndarray:
    """Argsort by two columns. Packing their dense ranks into one key avoids a much slower stable sort."""
    key = np.zeros(len(primary), np.int64)
    for column in (primary, secondary):
        order = np.argsort(column)
        sorted_values = column[order]
        key <<= 32
        key[order[1:]] += np.cumsum(sorted_values[1:] != sorted_values[:-1])
    return np.argsort(key)


def both_ways(hubs: Sequence[int], rows: pa.Table) -> np.ndarray:
    """Emit ``(vertex, neighbor, is_edge)`` for each endpoint of ``(src, dst, is_edge)`` that is not in ``hubs``."""
    forward = np.array(
        [rows[column].to_numpy() for column in ("src", "dst", "is_edge")]
    )
    arcs = np.hstack(
        [forward, forward[[1, 0, 2]].compress(forward[0] != forward[1], axis=1)]
    )
    return arcs.compress(~np.isin(arcs[0], hubs), axis=1)


def collect_lists(
    fold: bool, vertices: np.ndarray, neighbors: np.ndarray, is_edge: np.ndarray
) -> Sequence:
    """Return each vertex, its neighbours and whether it has a non-edge record. ``fold`` deduplicates neighbours."""
    edges = np.flatnonzero(is_edge)
    edges = edges[
        (
            argsort_pairs(vertices[edges], neighbors[edges])
            if fold
            else np.argsort(vertices[edges])
        )
    ]
    if fold:
        edges = edges[run_starts(vertices[edges], neighbors[edges])]
    sorted_ids = np.sort(vertices)
    unique_ids = sorted_ids[run_starts(sorted_ids)]
    offsets = np.append(
        np.searchsorted(vertices[edges], unique_ids), len(edges)
    ).astype(np.int32)
    return (
        unique_ids,
        pa.ListArray.from_arrays(offsets, neighbors[edges]),
        np.isin(unique_ids, vertices[is_edge == 0]),
    )


def labelled_edges(hubs: Sequence[int], lists: pa.Table) -> np.ndarray:
    """Emit ``(vertex, label, n_edges)`` records. A record with ``n_edges = 0`` carries the vertex's own label.

    Each edge is keyed by one endpoint. Only hub-to-hub edges are keyed by a hub, and those are pre-aggregated.
    """
    vertices, labels, is_home = (
        lists[column].to_numpy() for column in ("vertex_id", "cluster_id", "is_home")
    )
    rows, neighbors = flatten(lists["neighbors"])
    from_hub = np.isin(vertices, hubs)[rows]
    to_hub = np.isin(neighbors, hubs)
    should_emit = np.where(from_hub == to_hub, neighbors <= vertices[rows], from_hub)
    non_hub_mask = should_emit & ~to_hub
    hub_mask = should_emit & to_hub
    hub_pairs, n_edges = np.unique(
        [neighbors[hub_mask], labels[rows[hub_mask]]], axis=1, return_counts=True
    )
    return np.hstack(
        [
            [vertices[is_home], labels[is_home], np.zeros(is_home.sum(), np.int64)],
            [
                neighbors[non_hub_mask],
                labels[rows[non_hub_mask]],
                np.ones(non_hub_mask.sum(), np.int64),
            ],
            [*hub_pairs, n_edges],
        ]
    )


def count_cuts(
    vertices: np.ndarray, labels: np.ndarray, n_edges: np.ndarray
) -> Sequence:
    """Count all edges and cut edges, i.e. those whose label differs from their vertex's own label."""
    order = argsort_pairs(vertices, labels)
    vertices, labels, n_edges = vertices[order], labels[order], n_edges[order]

    def count_matches(*keys: np.ndarray) -> int:
        starts = run_starts(*keys)
        return int(
            np.add.reduceat(n_edges, starts)
            @ np.add.reduceat(n_edges == 0, starts, dtype=np.int64)
        )

    n_total = count_matches(vertices)
    return [n_total], [n_total - count_matches(vertices, labels)]
