"""Map and reduce steps of a sweep over adjacency lists, for :func:`coterie.functions.parcels.shuffle_by_key`."""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from coterie.functions.batch_lists import argsort_pairs
from coterie.functions.parcels import flatten, run_starts

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOWEST, HIGHEST = -(2**63), 2**63 - 1


def labelled_arcs(hubs: Sequence[int], lists: pa.Table) -> Sequence[np.ndarray]:
    """Emit the vertex, neighbour's cluster, cluster size and link count for each arc, skipping vertices in ``hubs``."""
    source_ids = lists["vertex_id"].to_numpy()
    home_rows = np.flatnonzero(lists["is_home"].to_numpy())
    rows, vertices = flatten(lists["neighbors"])
    links = np.concatenate(
        [1 + (vertices == source_ids[rows]), np.zeros_like(home_rows)]
    )
    rows, vertices = np.concatenate([rows, home_rows]), np.concatenate(
        [vertices, source_ids[home_rows]]
    )
    non_hub_mask = ~np.isin(vertices, hubs)
    clusters, sizes = (
        lists[column].to_numpy()[rows[non_hub_mask]]
        for column in ("cluster_id", "cluster_size")
    )
    return vertices[non_hub_mask], clusters, sizes, links[non_hub_mask]


def standings(rules: Sequence[tuple[int, int, bool]], *arcs: np.ndarray) -> Sequence:
    """Return each vertex, its current cluster, its degree and its best target cluster for each rule.

    A rule is ``(size_weight, link_weight, own_competes)``, where ``own_competes`` makes the current cluster a
    candidate. Each cluster is returned as its label, size and link count; a target's are all null if there is no
    candidate.
    """
    order = argsort_pairs(*arcs[:2])
    vertices, clusters, sizes, links = (column[order] for column in arcs)
    pair_starts = run_starts(vertices, clusters)
    n_links = np.add.reduceat(links, pair_starts)
    is_own = np.minimum.reduceat(links, pair_starts) == 0
    stats = (clusters[pair_starts], sizes[pair_starts], n_links)
    starts = run_starts(vertices[pair_starts])
    unassigned = ~np.logical_or.reduceat(is_own, starts)
    own_stats = (
        pa.array(
            np.maximum.reduceat(np.where(is_own, s, LOWEST), starts), mask=unassigned
        )
        for s in stats
    )
    result = [
        vertices[pair_starts[starts]],
        *own_stats,
        np.add.reduceat(n_links, starts),
    ]
    for size_weight, link_weight, own_competes in rules:
        is_candidate = n_links > 0 if own_competes else ~is_own
        scores = np.where(
            is_candidate, size_weight * stats[1] + link_weight * n_links, HIGHEST
        )
        min_scores = np.minimum.reduceat(scores, starts)
        # Clusters are sorted within each vertex, so taking the first minimum breaks ties by smallest label.
        ties = np.flatnonzero(
            scores == min_scores.repeat(np.diff(starts, append=len(pair_starts)))
        )
        best = ties[np.searchsorted(ties, starts)]
        result += [pa.array(stat[best], mask=min_scores == HIGHEST) for stat in stats]
    return result
