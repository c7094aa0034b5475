"""Batch ranking, checking and repair of unvalidated solutions for a single graph.

The ``submission`` column identifies each solution. All submissions are processed in the same passes, and
every aggregation over a whole submission uses partial aggregation before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coterie.functions.arithmetic import pair_count, total
from coterie.operators.clusterings import cluster_sizes
from coterie.operators.edges import canonicalize_edges, edge_ends
from coterie.operators.graph import Graph
from coterie.operators.joins import union_by_name, with_group_aggregates
from coterie.operators.matching import maximal_matching
from coterie.operators.refine import (
    MAX_SWEEPS,
    BatchRefinementResult,
    refine_clusterings,
)
from coterie.operators.verify import (
    get_expected_vertices,
    verify_clustering,
    diff_vertex_sets,
)
from coterie.sources.checkpoints import Checkpoint, checkpoint

SUBMISSION_COL = "submission"


def get_submission_names(submissions: DataFrame) -> DataFrame:
    return submissions.select(SUBMISSION_COL).distinct()


def build_leaderboard(graph: Graph, submissions: DataFrame) -> DataFrame:
    """``(reason, n_clusters, disagreements, place)``: verify all clusterings and rank the valid ones."""
    results = verify_clustering(graph, submissions, get_submission_names(submissions))
    rank_expr = "IF(valid, rank() OVER (PARTITION BY valid ORDER BY disagreements), NULL) AS place"
    return results.selectExpr(
        SUBMISSION_COL, "reason", "n_clusters", "disagreements", rank_expr
    )


def _resolve_vertex_labels(graph: Graph, submissions: DataFrame) -> Checkpoint:
    """Resolve one label per submission and vertex: the smallest submitted label, falling back to the vertex id.

    ``n_entries`` counts the vertex's submitted rows that have a non-null label.
    """
    expected = get_expected_vertices(
        graph, get_submission_names(submissions)
    ).selectExpr("*", "true AS in_graph")
    return checkpoint(
        union_by_name([expected, submissions])
        .groupBy(SUBMISSION_COL, "vertex_id")
        .agg(
            expr("coalesce(min(cluster_id), vertex_id) AS cluster_id"),
            expr("count(cluster_id) AS n_entries"),
            expr("bool_or(in_graph) AS in_graph"),
        )
        .where("in_graph")
        .drop("in_graph")
    )


def repair_clusterings(graph: Graph, submissions: DataFrame) -> DataFrame:
    """Return valid clusterings ``(vertex_id, cluster_id, repair)``, labeling each cluster by its smallest vertex id.

    A duplicated vertex keeps its smallest label, and a missing vertex becomes a singleton cluster.
    """
    labels = _resolve_vertex_labels(graph, submissions)
    members = labels.frame.selectExpr("*", "n_entries = 0 AS alone")
    with_min_id = with_group_aggregates(
        members, [SUBMISSION_COL, "alone", "cluster_id"], smallest_id="min(vertex_id)"
    )
    repair_expr = "CASE n_entries WHEN 0 THEN 'added' WHEN 1 THEN 'none' ELSE 'deduplicated' END AS repair"
    return with_min_id.selectExpr(
        SUBMISSION_COL, "vertex_id", "smallest_id AS cluster_id", repair_expr
    )


def refine_submissions(
    graph: Graph, submissions: DataFrame, max_sweeps: int = MAX_SWEEPS
) -> BatchRefinementResult:
    """Refine every submitted clustering, initializing each vertex to its smallest label, or its id if it has none."""
    labels = _resolve_vertex_labels(graph, submissions)
    with graph.for_solutions([SUBMISSION_COL], labels.n_rows).cached() as graph:
        return refine_clusterings(
            graph,
            labels.frame.drop("n_entries"),
            get_submission_names(submissions),
            max_sweeps,
        )


def estimate_costs(
    graph: Graph, submissions: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """``(n_edges, same_cluster_pairs, approx_disagreements)`` from a random sample of the edges.

    The cost is the edges plus the same-cluster pairs minus twice the edges inside clusters. Only the
    last term needs a join with the edges, so only it is estimated, from its share in the sample.
    """
    labels = _resolve_vertex_labels(graph, submissions)
    n_edges = graph.edges.count()
    sample = graph.with_edges(graph.edges.sample(fraction, seed)).for_solutions(
        [SUBMISSION_COL], labels.n_rows
    )
    sampled = sample.attach(labels.frame).selectExpr(
        SUBMISSION_COL, "CAST(src_cluster_id = dst_cluster_id AS INT) AS inside"
    )
    totals = (
        union_by_name(
            [
                get_submission_names(submissions),
                sampled,
                cluster_sizes(labels.frame, [SUBMISSION_COL]),
            ]
        )
        .groupBy(SUBMISSION_COL)
        .agg(
            expr(f"{total(pair_count('cluster_size'))} AS same_cluster_pairs"),
            expr(
                f"CAST(round({n_edges}L * coalesce(avg(inside), 0)) AS BIGINT) AS n_inside"
            ),
        )
    )
    estimate_expr = (
        f"{n_edges}L + same_cluster_pairs - 2 * n_inside AS approx_disagreements"
    )
    return totals.selectExpr(
        SUBMISSION_COL, f"{n_edges}L AS n_edges", "same_cluster_pairs", estimate_expr
    )


def _filter_pairs_in_graph(graph: Graph, submissions: DataFrame) -> DataFrame:
    """Return the distinct submitted pairs that are edges of the graph."""
    pairs = canonicalize_edges(
        submissions.select(SUBMISSION_COL, "src", "dst"), simple=True
    )
    return pairs.join(graph.edges, ["src", "dst"], "left_semi")


def _find_unmatched_vertices(
    graph: Graph, pairs: DataFrame, submission_names: DataFrame
) -> Checkpoint:
    """Return the vertices that each submission leaves unmatched."""
    return checkpoint(
        diff_vertex_sets(
            graph, edge_ends(pairs, SUBMISSION_COL), submission_names
        ).drop("problem")
    )


def _find_free_edges(graph: Graph, unmatched: Checkpoint) -> DataFrame:
    return graph.for_solutions([SUBMISSION_COL], unmatched.n_rows).attach(
        unmatched.frame
    )


def check_matching_maximality(graph: Graph, submissions: DataFrame) -> DataFrame:
    """Return ``(n_pairs, n_covered, n_uncovered, n_free_edges, is_maximal)`` for each matching of a simple graph.

    Pairs that are not edges are ignored. A maximal matching is at least half the size of a maximum matching.
    """
    submission_names = get_submission_names(submissions)
    pairs = checkpoint(_filter_pairs_in_graph(graph, submissions)).frame
    unmatched = _find_unmatched_vertices(graph, pairs, submission_names)
    metric_dfs = {
        "n_pairs": pairs,
        "n_covered": edge_ends(pairs, SUBMISSION_COL).distinct(),
        "n_uncovered": unmatched.frame,
        "n_free_edges": _find_free_edges(graph, unmatched),
    }
    return (
        union_by_name(
            [
                submission_names,
                *(
                    df.selectExpr(SUBMISSION_COL, f"1 AS {metric}")
                    for metric, df in metric_dfs.items()
                ),
            ]
        )
        .groupBy(SUBMISSION_COL)
        .agg(*(expr(f"count({metric}) AS {metric}") for metric in metric_dfs))
        .selectExpr("*", "n_free_edges = 0 AND n_covered = 2 * n_pairs AS is_maximal")
    )


def repair_matchings(graph: Graph, submissions: DataFrame) -> DataFrame:
    """Extend each submission's valid pairs to a maximal matching ``(src, dst, kept)`` of a simple graph.

    A pair is valid if it is an edge and shares no vertex with another submitted edge.
    """
    valid_pairs = checkpoint(
        edge_ends(
            _filter_pairs_in_graph(graph, submissions), SUBMISSION_COL, "src", "dst"
        )
        .groupBy(SUBMISSION_COL, "vertex_id")
        .agg(
            expr("count(1) AS n_pairs"),
            expr("min(src) AS src"),
            expr("min(dst) AS dst"),
        )
        .where("n_pairs = 1")
        .groupBy(SUBMISSION_COL, "src", "dst")
        .agg(expr("count(1) = 2 AS kept"))
        .where("kept")
    ).frame
    free_edges = _find_free_edges(
        graph,
        _find_unmatched_vertices(graph, valid_pairs, get_submission_names(submissions)),
    )
    added_pairs = maximal_matching(free_edges, graph.ends, [SUBMISSION_COL])
    return valid_pairs.unionByName(added_pairs.selectExpr("*", "false AS kept"))
