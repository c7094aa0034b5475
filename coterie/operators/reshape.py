"""Derive new clusterings by splitting, dissolving or combining existing ones."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from coterie.functions.arithmetic import pair_count
from coterie.operators.clusterings import complete_clustering
from coterie.operators.components import connected_components
from coterie.operators.graph import Graph
from coterie.operators.joins import with_group_aggregates
from coterie.operators.objective import label_edges, compute_intra_cluster_degree
from coterie.operators.trials import DEFAULT_SEEDS, compute_edge_stability
from coterie.sources.checkpoints import checkpoint


def split_disconnected_clusters(graph: Graph, clustering: DataFrame) -> DataFrame:
    """Split every cluster into its connected components and return ``(vertex_id, start_cluster, cluster_id)``.

    This removes non-adjacent pairs from clusters without cutting any edge. Each component is labelled by its smallest id.
    """
    components = _cluster_by_components(
        graph, label_edges(graph, clustering).where("inside")
    )
    joined = clustering.withColumnRenamed("cluster_id", "start_cluster").join(
        components, "vertex_id", "left"
    )
    return joined.selectExpr(
        "vertex_id", "start_cluster", "coalesce(cluster_id, vertex_id) AS cluster_id"
    )


def consensus_clustering(
    graph: Graph, seeds: Iterable[int] = DEFAULT_SEEDS
) -> DataFrame:
    """Return the connected components of the edges whose endpoints share a label in a majority of pivot trials."""
    seeds = set(seeds)
    stable_edges = compute_edge_stability(graph.ignoring_repeats(), seeds).where(
        f"2 * n_together > {len(seeds)}"
    )
    return complete_clustering(graph, _cluster_by_components(graph, stable_edges))


def _cluster_by_components(graph: Graph, edges: DataFrame) -> DataFrame:
    graph.require_single()
    components = connected_components(Graph.of(checkpoint(edges.select("src", "dst"))))
    return components.selectExpr("vertex_id", "component_id AS cluster_id")


def dissolve_sparse_clusters(graph: Graph, clustering: DataFrame) -> DataFrame:
    """Dissolve sparse clusters into singletons and return ``(vertex_id, start_cluster, dissolved, cluster_id)``.

    A cluster of a simple graph is dissolved if fewer than half of its member pairs have an edge. The
    remaining clusters are labelled by their smallest id. The result never costs more than the input
    clustering or the all-singletons clustering.
    """
    members = checkpoint(compute_intra_cluster_degree(graph, clustering))
    flagged_members = with_group_aggregates(
        members.frame,
        [*graph.scope, "cluster_id"],
        n_members="count(1)",
        inside_ends="sum(same_degree)",
        smallest_id="min(vertex_id)",
    ).selectExpr("*", f"{pair_count('n_members')} > inside_ends AS dissolved")
    return flagged_members.selectExpr(
        *graph.scope,
        "vertex_id",
        "cluster_id AS start_cluster",
        "dissolved",
        "IF(dissolved, vertex_id, smallest_id) AS cluster_id",
    )
