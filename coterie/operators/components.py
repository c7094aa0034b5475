"""Connected components by randomised contraction."""

import logging

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coterie.operators.edges import both_directions, canonicalize_edges
from coterie.operators.graph import Graph
from coterie.operators.joins import join_lookup, with_group_aggregates
from coterie.session import get_rows_per_task
from coterie.sources.checkpoints import Checkpoint

log = logging.getLogger(__name__)

# Python workers cannot spill and need several times the JVM's memory per arc, so full tasks are processed in chunks.
CHUNKS_PER_TASK = 2


def connected_components(graph: Graph) -> DataFrame:
    """Return ``(vertex_id, component_id, component_size)``, identifying each component by its smallest vertex id.

    Each task contracts every local component of its arcs to one randomly chosen member. Each iteration removes a
    constant fraction of the vertices in expectation (Bögeholz, Brand and Todor 2020), so even a long chain takes
    O(log n) iterations. The first iteration keeps the input partitioning, which reduces a star to one edge per
    partition before a shuffle could send it all to one task. Later iterations partition the arcs by vertex.
    """
    graph.require_single()
    root_mappings = []
    while True:
        arcs = both_directions(graph.edges)
        if root_mappings:
            arcs = graph.ends.partition(arcs, ["vertex_id"])
        root_mappings.append(
            Checkpoint(arcs, graph.ends.n_rows).derive(
                _find_local_roots(arcs, seed=len(root_mappings))
            )
        )
        root_edges = graph.attach(root_mappings[-1]).selectExpr(
            "src_root AS src", "dst_root AS dst"
        )
        contracted = root_mappings[-1].derive(
            canonicalize_edges(root_edges, simple=True)
        )
        log.debug(
            "contraction %d leaves %d edges", len(root_mappings), contracted.n_rows
        )
        if not contracted.n_rows:
            break
        graph = Graph.of(contracted)

    roots = root_mappings.pop()
    for mapping in reversed(root_mappings):
        members = mapping.select("vertex_id AS member", "root AS vertex_id")
        resolved = join_lookup(members, roots, ["vertex_id"], "left")
        roots = mapping.derive(
            resolved.selectExpr(
                "member AS vertex_id", "coalesce(root, vertex_id) AS root"
            )
        )
    aggregates = {"component_id": "min(vertex_id)", "component_size": "count(1)"}
    return with_group_aggregates(roots, ["root"], **aggregates).drop("root")


def smallest_reachable(
    tails: np.ndarray, heads: np.ndarray, n_vertices: int
) -> np.ndarray:
    """Return the smallest vertex reachable from each vertex in ``range(n_vertices)``, using in-memory union-find."""
    parent = np.arange(n_vertices)
    while (unmerged := tails != heads).any():
        tails, heads = tails[unmerged], heads[unmerged]
        np.minimum.at(parent, np.maximum(tails, heads), np.minimum(tails, heads))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        tails, heads = parent[tails], parent[heads]
    return parent


def _find_local_roots(arcs: DataFrame, seed: int) -> DataFrame:
    """Map each vertex to the representative of its partition-local component, as ``(vertex_id, root)``."""
    arcs_per_chunk = get_rows_per_task(arcs.sparkSession) / CHUNKS_PER_TASK

    def contract_chunk(chunk: pd.DataFrame) -> pd.DataFrame:
        codes, ids = pd.factorize(
            np.concatenate([chunk["vertex_id"], chunk["neighbor_id"]])
        )
        priorities = pd.util.hash_array(pd.util.hash_array(ids) + np.uint64(seed)).view(
            np.int64
        )
        permutation = np.argsort(priorities)
        tails, heads = np.split(np.argsort(permutation)[codes], 2)
        roots = permutation[smallest_reachable(tails, heads, len(ids))]
        return pd.DataFrame(
            {
                "vertex_id": ids[permutation],
                "root": ids[roots],
                "draw": priorities[roots],
            }
        )

    def contract_in_chunks(batches):
        buffer, n_buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            n_buffered_rows += len(batch)
            if n_buffered_rows >= arcs_per_chunk:
                yield contract_chunk(pd.concat(buffer))
                buffer, n_buffered_rows = [], 0
        if n_buffered_rows:
            yield contract_chunk(pd.concat(buffer))

    sorted_arcs = arcs.select("vertex_id", "neighbor_id").sortWithinPartitions(
        "vertex_id"
    )
    roots = sorted_arcs.mapInPandas(
        contract_in_chunks, "vertex_id BIGINT, root BIGINT, draw BIGINT"
    )
    # A vertex gets one root per chunk it appears in. Picking the smallest hash contracts a star in one iteration.
    return roots.groupBy("vertex_id").agg(expr("min_by(root, draw) AS root"))
