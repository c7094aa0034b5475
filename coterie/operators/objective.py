"""The cost of a clustering: edges between clusters plus same-cluster pairs without an edge.

Missing pairs are counted from cluster sizes and never materialised.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coterie.functions.arithmetic import pair_count, total
from coterie.functions.batch_sizes import add_members, count_members
from coterie.functions.parcels import shuffle_by_key
from coterie.functions.ranking import degree_band
from coterie.operators.clusterings import cluster_sizes, with_cluster_size
from coterie.operators.cuts import count_cut_edges
from coterie.operators.graph import Graph
from coterie.operators.joins import KeyProfile, union_by_name
from coterie.sources.checkpoints import checkpoint

type Missing = Literal["self", "error"]


def label_edges(
    graph: Graph, clustering: DataFrame, missing: Missing = "self"
) -> DataFrame:
    """Return the edges with ``src_cluster``, ``dst_cluster`` and ``inside`` columns added.

    An unassigned endpoint uses its own id as its label, or fails the job if ``missing`` is ``"error"``. The
    clustering may contain any number of ids outside the graph, so it is counted unless ``graph.table_rows`` is set.
    """
    fallback_template = {
        "self": "{0}",
        "error": "raise_error(format_string('vertex %d has no cluster', {0}))",
    }[missing]
    labels_df = clustering.select(*graph.scope, "vertex_id", "cluster_id")
    joined_df = graph.for_table(graph.table_rows or labels_df.count()).attach(
        labels_df, "left"
    )
    label_exprs = (
        f"coalesce({endpoint}_cluster_id, {fallback_template.format(endpoint)}) AS {endpoint}_cluster"
        for endpoint in ("src", "dst")
    )
    return joined_df.selectExpr(
        *graph.per, *graph.edges.columns, *label_exprs
    ).selectExpr("*", "src_cluster = dst_cluster AS inside")


def cut_edge_count(graph: Graph, clustering: DataFrame) -> DataFrame:
    """Return the number of edges between clusters as ``pos_across``."""
    return (
        label_edges(graph, clustering)
        .groupBy(*graph.scope)
        .agg(expr("count_if(NOT inside) AS pos_across"))
    )


def count_internal_edges(graph: Graph, clustering: DataFrame) -> DataFrame:
    """Return ``(cluster_id, pos_inside)`` for each cluster with at least one internal edge."""
    internal_edges_df = (
        label_edges(graph, clustering)
        .where("inside")
        .withColumnRenamed("src_cluster", "cluster_id")
    )
    return internal_edges_df.groupBy(*graph.scope, "cluster_id").agg(
        expr("count(1) AS pos_inside")
    )


def compute_cluster_metrics(
    graph: Graph, clustering: DataFrame, missing: Missing = "self"
) -> DataFrame:
    """Return ``(cluster_id, n_members, pos_inside, neg_inside, cut_edges)`` for each label in use.

    Only rows of ``clustering`` count as members. Duplicate edges and self-loops can make ``neg_inside`` negative.
    """
    endpoints_df = label_edges(graph, clustering, missing).selectExpr(
        *graph.scope, "inside", "explode(array(src_cluster, dst_cluster)) AS cluster_id"
    )
    members_df = clustering.select(*graph.scope, "cluster_id")
    counts_df = (
        union_by_name([endpoints_df, members_df])
        .groupBy(*graph.scope, "cluster_id")
        .agg(
            expr("count_if(inside IS NULL) AS n_members"),
            expr("count_if(inside) DIV 2 AS pos_inside"),
            expr("count_if(NOT inside) AS cut_edges"),
        )
    )
    neg_inside_expr = f"{pair_count('n_members')} - pos_inside AS neg_inside"
    return counts_df.selectExpr(
        *graph.scope,
        "cluster_id",
        "n_members",
        "pos_inside",
        neg_inside_expr,
        "cut_edges",
    )


def count_missing_pairs(graph: Graph, clustering: DataFrame) -> DataFrame:
    """Count the member pairs without an edge in each cluster of ``clustering``, as ``(cluster_id, neg_inside)``."""
    metrics_df = compute_cluster_metrics(graph, clustering).where("n_members > 0")
    return metrics_df.select(*graph.scope, "cluster_id", "neg_inside")


def disagreements(
    graph: Graph, clustering: DataFrame, missing: Missing = "self"
) -> DataFrame:
    """``(n_clusters, pos_across, neg_inside, disagreements)`` of a clustering as it stands.

    Only listed entries count towards sizes, so the cost of an incomplete clustering can be too low.
    """
    return (
        compute_cluster_metrics(graph, clustering, missing)
        .groupBy(*graph.scope)
        .agg(
            expr("count_if(n_members > 0) AS n_clusters"),
            expr(f"{total('cut_edges')} DIV 2 AS pos_across"),
            expr(f"{total('IF(n_members > 0, neg_inside, 0)')} AS neg_inside"),
        )
        .selectExpr("*", "pos_across + neg_inside AS disagreements")
    )


def score_label_columns(
    graph: Graph, labels_df: DataFrame, label_cols: Sequence[str] = ("cluster_id",)
) -> DataFrame:
    """Score complete clusterings, one per column of a vertex table, in one pass over the edges.

    Returns ``(position, n_clusters, largest_cluster, n_edges, pos_across, neg_inside, disagreements)``,
    where ``position`` is an index into ``label_cols``.
    """
    scope = graph.scope
    return (
        union_by_name(
            [
                count_cut_edges(graph, labels_df, label_cols),
                _cluster_sizes_by_position(graph, labels_df, label_cols),
            ]
        )
        .groupBy(*scope, "position")
        .agg(
            expr("count(cluster_size) AS n_clusters"),
            expr("coalesce(max(cluster_size), 0) AS largest_cluster"),
            expr(f"{total('n_edges')} AS n_edges"),
            expr(f"{total('pos_across')} AS pos_across"),
            expr(
                f"{total(pair_count('cluster_size'))} - {total('n_edges - pos_across')} AS neg_inside"
            ),
        )
        .selectExpr("*", "pos_across + neg_inside AS disagreements")
    )


def _cluster_sizes_by_position(
    graph: Graph, labels_df: DataFrame, label_cols: Sequence[str]
) -> DataFrame:
    """Return ``(position, cluster_id, cluster_size)`` for each cluster in each label column.

    In a large graph, a partition rarely holds two members of a small cluster, so partial aggregation leaves
    almost one count per vertex and column. These counts are shuffled in batches.
    """
    spark = labels_df.sparkSession
    clusterings_df = labels_df.select(*label_cols)
    if (
        graph.adjacency
        and len(label_cols) > 1
        and all(dtype == "bigint" for _, dtype in clusterings_df.dtypes)
    ):
        schema = "position INT, cluster_id BIGINT, cluster_size BIGINT"
        n_partitions = KeyProfile.even(
            spark, graph.size.n_vertices * len(label_cols)
        ).n_partitions(spark)
        return shuffle_by_key(
            clusterings_df, count_members, add_members, schema, n_partitions
        )
    members_df = labels_df.selectExpr(
        *graph.scope,
        f"posexplode(array({', '.join(label_cols)})) AS (position, cluster_id)",
    )
    return cluster_sizes(members_df, [*graph.scope, "position"])


def cost(graph: Graph, clustering: DataFrame) -> int:
    """The disagreements of one complete clustering."""
    return score_label_columns(graph, clustering).select("disagreements").first()[0]


def cost_lower_bound(graph: Graph, clustering: DataFrame) -> int:
    """Return a lower bound on :func:`cost` from cluster sizes: the number of missing pairs if no edge were cut."""
    (n_pairs,) = (
        cluster_sizes(clustering).selectExpr(total(pair_count("cluster_size"))).first()
    )
    return n_pairs - graph.size.n_edges


def compute_intra_cluster_degree(graph: Graph, clustering: DataFrame) -> DataFrame:
    """Return each vertex's total and intra-cluster degree as ``(vertex_id, cluster_id, degree, same_degree)``."""
    endpoints_df = label_edges(graph, clustering).selectExpr(
        *graph.scope,
        "inside",
        "stack(2, src, src_cluster, dst, dst_cluster) AS (vertex_id, cluster_id)",
    )
    return endpoints_df.groupBy(*graph.scope, "vertex_id", "cluster_id").agg(
        expr("count(1) AS degree"), expr("count_if(inside) AS same_degree")
    )


def count_vertex_disagreements(graph: Graph, clustering: DataFrame) -> DataFrame:
    """Return each vertex's degrees, ``cluster_size`` and ``disagreements``. The disagreements sum to twice the cost."""
    degrees = checkpoint(compute_intra_cluster_degree(graph, clustering))
    return with_cluster_size(degrees.frame, graph.scope).selectExpr(
        *graph.scope,
        "vertex_id",
        "cluster_id",
        "cluster_size",
        "degree",
        "same_degree",
        "(cluster_size - 1 - same_degree) + (degree - same_degree) AS disagreements",
    )


def top_members_by_disagreements(
    disagreements_df: DataFrame, top_n: int = 3
) -> DataFrame:
    """The members with the most disagreements in each cluster, from :func:`vertex_disagreements`.

    Spark applies the rank limit before the shuffle too, so a giant cluster sends few rows per task.
    """
    rank_expr = "row_number() OVER (PARTITION BY cluster_id ORDER BY disagreements DESC, vertex_id) AS place"
    ranked_df = disagreements_df.where("disagreements > 0").selectExpr(
        "cluster_id", rank_expr, "vertex_id", "disagreements"
    )
    return ranked_df.where(f"place <= {int(top_n)}")


def cost_by_degree_band(disagreements_df: DataFrame) -> DataFrame:
    """The vertices, edge ends and wrong pair ends per degree band, from :func:`vertex_disagreements`."""
    return disagreements_df.groupBy(
        expr(f"{degree_band('degree')} AS degree_band")
    ).agg(
        expr("count(1) AS n_vertices"),
        expr("sum(degree) AS edge_ends"),
        expr("sum(degree - same_degree) AS cut_ends"),
        expr("sum(cluster_size - 1 - same_degree) AS missing_ends"),
    )
