"""Operations on ``(vertex_id, cluster_id)`` clustering tables. Labels are opaque and need not be a member's id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coterie.functions.arithmetic import pair_count, total
from coterie.operators.graph import Graph
from coterie.operators.joins import (
    BLOCK_COL,
    KeyProfile,
    partition_into_blocks,
    with_group_aggregates,
)
from coterie.sources.checkpoints import checkpoint


def complete_clustering(graph: Graph, clustering: DataFrame) -> DataFrame:
    """Label every graph vertex, defaulting to its own id, and drop assignments for ids not in the graph."""
    return graph.restrict(clustering).selectExpr(
        *graph.by, "vertex_id", "coalesce(cluster_id, vertex_id) AS cluster_id"
    )


def align_clustering_to_graph(
    graph: Graph, clustering: DataFrame
) -> tuple[Graph, DataFrame]:
    """Checkpoint :func:`complete_clustering` and return the graph, which reuses it as its vertex set, alongside it."""
    aligned = checkpoint(complete_clustering(graph, clustering))
    return graph.with_vertices(aligned), aligned.frame


def cluster_sizes(clustering: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the size of each cluster as ``(cluster_id, cluster_size)``."""
    return clustering.groupBy(*by, "cluster_id").agg(expr("count(1) AS cluster_size"))


def count_clusters(clustering: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the exact number of distinct labels as ``n_clusters``."""
    return clustering.groupBy(*by).agg(expr("count(DISTINCT cluster_id) AS n_clusters"))


def with_cluster_size(clustering: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add a ``cluster_size`` column to every vertex."""
    return with_group_aggregates(
        clustering, [*by, "cluster_id"], cluster_size="count(1)"
    )


def with_start_cluster(
    clustering: DataFrame, initial_clustering: DataFrame
) -> DataFrame:
    """Return each vertex's initial and current label as ``(vertex_id, start_cluster, cluster_id)``."""
    initial_labels = initial_clustering.selectExpr(
        "vertex_id", "cluster_id AS start_cluster"
    )
    return initial_labels.join(
        clustering.select("vertex_id", "cluster_id"), "vertex_id"
    )


def cluster_size_distribution(
    assignments: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(cluster_size, n_clusters)`` for unvalidated assignments, ignoring nulls and duplicates."""
    members = assignments.select(*by, "vertex_id", "cluster_id").dropna().distinct()
    return (
        cluster_sizes(members, by)
        .groupBy(*by, "cluster_size")
        .agg(expr("count(1) AS n_clusters"))
    )


def compute_rand_index(assignments: DataFrame, name_col: str) -> DataFrame:
    """Compute the Rand index for every pair of clusterings in ``assignments``, identified by ``name_col``.

    Vertex pairs are counted from the contingency table of two clusterings and never materialized. If a vertex
    appears more than once in a clustering, its smallest label is used.
    """
    valid_assignments = assignments.dropna()
    name_cols = [f"{name_col}_a", f"{name_col}_b"]
    profile = KeyProfile.of(valid_assignments, "vertex_id")
    labels = profile.aggregate(
        valid_assignments, [name_col], ["vertex_id"], expr("min(cluster_id) AS label")
    )
    sorted_labels = expr(
        f"sort_array(collect_list(struct({name_col} AS name, label))) AS labels"
    )
    label_lists = checkpoint(
        profile.aggregate(labels, [], ["vertex_id"], sorted_labels),
        n_pairs=total(pair_count("bigint(size(labels))")),
    )
    n_pairs = label_lists.totals["n_pairs"]
    cell_keys = [*name_cols, "label_a", "label_b"]
    marginal_keys = [*name_cols, "is_a", "label"]
    # Pre-aggregate each count within its blocks, so that even a very large cluster shuffles only one row per block.
    label_pairs = (
        partition_into_blocks(label_lists.frame, ["vertex_id"], n_pairs)
        .selectExpr(BLOCK_COL, "labels", "posexplode(labels) AS (place, a)")
        .selectExpr(
            BLOCK_COL, "a", "explode(slice(labels, place + 2, size(labels))) AS b"
        )
        .selectExpr(BLOCK_COL, "a.name", "b.name", "a.label", "b.label")
        .toDF(BLOCK_COL, *cell_keys)
    )
    partial_marginals = (
        partition_into_blocks(
            label_pairs.groupBy(BLOCK_COL, *cell_keys).agg(expr("count(1) AS n")),
            cell_keys,
            2 * n_pairs,
        )
        .groupBy(BLOCK_COL, *cell_keys)
        .agg(expr("sum(n) AS n"))
        .selectExpr("*", "stack(2, true, label_a, false, label_b) AS (is_a, label)")
        .groupBy(BLOCK_COL, *marginal_keys)
        .agg(expr("sum(n) AS n_members"), expr(f"sum({pair_count('n')}) AS cell_pairs"))
    )
    marginals = (
        partition_into_blocks(partial_marginals, marginal_keys, 2 * n_pairs)
        .groupBy(BLOCK_COL, *marginal_keys)
        .agg(expr("sum(n_members) AS n_members"), expr("sum(cell_pairs) AS cell_pairs"))
    )
    totals = marginals.groupBy(*name_cols).agg(
        expr("sum(n_members) FILTER (WHERE is_a) AS n_common"),
        expr("sum(cell_pairs) FILTER (WHERE is_a) AS together_both"),
        expr(f"sum({pair_count('n_members')}) FILTER (WHERE is_a) AS together_a"),
        expr(f"sum({pair_count('n_members')}) FILTER (WHERE NOT is_a) AS together_b"),
    )
    return totals.selectExpr(
        *name_cols,
        "n_common",
        "together_both",
        "together_a - together_both AS only_a",
        "together_b - together_both AS only_b",
    ).selectExpr(
        "*", f"1 - try_divide(only_a + only_b, {pair_count('n_common')}) AS agreement"
    )
