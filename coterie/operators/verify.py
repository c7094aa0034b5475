"""Validation of externally produced clusterings and matchings.

Each check returns the offending rows, and a validation result reports the first check that fails. To validate
many solutions at once, pass ``solutions``: a table with one row per solution, including empty solutions, whose
columns are ``graph.by`` plus the solution's key columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coterie.functions.arithmetic import total
from coterie.operators.edges import (
    ENDPOINTS_NOT_NULL,
    degrees,
    deduplicate_edges,
    build_vertex_table,
)
from coterie.operators.graph import Graph
from coterie.operators.joins import (
    join_unskewed,
    join_lookup,
    replicate_rows,
    union_by_name,
)
from coterie.operators.objective import score_label_columns
from coterie.sources.checkpoints import Checkpoint, checkpoint


def find_duplicate_vertices(clustering: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(vertex_id, n_rows, n_labels)`` for vertices listed more than once, even with the same label."""
    return (
        clustering.where("vertex_id IS NOT NULL")
        .groupBy(*by, "vertex_id")
        .agg(expr("count(1) AS n_rows"), expr("count(DISTINCT cluster_id) AS n_labels"))
        .where("n_rows > 1")
    )


def get_expected_vertices(graph: Graph, solutions: DataFrame | None) -> DataFrame:
    """Return the vertices that each solution is expected to cover."""
    if solutions is None:
        return graph.vertices
    # Repartition explicitly, or Spark would size tasks by the vertex count before replication.
    repartitioned = graph.vertices.repartition(
        graph.ends.n_partitions(solutions.sparkSession), "vertex_id"
    )
    return replicate_rows(repartitioned, solutions, graph.by)


def diff_vertex_sets(
    graph: Graph, clustering: DataFrame, solutions: DataFrame | None = None
) -> DataFrame:
    """Return ``(vertex_id, problem)`` for vertices only in the graph (``missing``) or the clustering (``extra``)."""
    expected = get_expected_vertices(graph, solutions).selectExpr(
        "*", "true AS expected"
    )
    actual = clustering.where("vertex_id IS NOT NULL").selectExpr(
        "*", "false AS expected"
    )
    return (
        union_by_name([expected, actual])
        .groupBy(*_scope_columns(solutions), "vertex_id")
        .agg(
            expr("bool_or(expected) AS in_graph"),
            expr("bool_or(NOT expected) AS is_listed"),
        )
        .where("in_graph <> is_listed")
        .selectExpr(
            *_scope_columns(solutions),
            "vertex_id",
            "IF(in_graph, 'missing', 'extra') AS problem",
        )
    )


def check_clustering(
    graph: Graph,
    clustering: DataFrame,
    solutions: DataFrame | None = None,
    malformed_graph: DataFrame | None = None,
) -> DataFrame:
    """Check that a clustering lists each vertex exactly once with a non-null label, returning ``(valid, reason)``.

    ``malformed_graph`` has a row for each solution whose graph could not be parsed.
    """
    reasons = [
        "malformed_solution",
        "duplicate_vertex",
        "malformed_graph",
        "vertex_set_mismatch",
    ]
    scope_cols = _scope_columns(solutions)
    vertices = checkpoint(graph.vertices)
    count_exprs = expr("count(1) AS n_rows"), expr("count(cluster_id) AS n_labels")
    vertex_counts = clustering.groupBy(*scope_cols, "vertex_id").agg(*count_exprs)
    joined = join_unskewed(
        vertex_counts,
        vertices.select("*", "true AS in_graph"),
        [*graph.by, "vertex_id"],
        "left",
    )
    vertex_checks = joined.selectExpr(
        *scope_cols,
        "-1L AS n_missing",
        """CASE WHEN vertex_id IS NULL OR n_labels < n_rows THEN 'malformed_solution'
                WHEN n_rows > 1 THEN 'duplicate_vertex'
                WHEN in_graph IS NULL THEN 'vertex_set_mismatch' END AS reason""",
    )
    # If every listed id is in the graph, comparing counts is enough to detect missing vertices.
    checks = [vertex_checks]
    n_missing = f"{vertices.n_rows} + {total('n_missing')} AS n_missing"
    if graph.by:
        graph_sizes = vertices.frame.groupBy(*graph.by).agg(
            expr("count(1) AS n_missing")
        )
        checks = [*checks, solutions.join(graph_sizes, list(graph.by))]
        n_missing = f"{total('n_missing')} AS n_missing"
    return _build_validation_results(
        checks, reasons, solutions, malformed_graph, n_missing
    ).selectExpr(
        *scope_cols,
        "valid AND n_missing = 0 AS valid",
        "IF(valid AND n_missing > 0, 'vertex_set_mismatch', reason) AS reason",
    )


def verify_clustering(
    graph: Graph,
    clustering: DataFrame,
    solutions: DataFrame | None = None,
    malformed_graph: DataFrame | None = None,
) -> DataFrame:
    """``(valid, reason, n_clusters, disagreements)``. Only valid clusterings are scored."""
    scope_cols = _scope_columns(solutions)
    results = checkpoint(
        check_clustering(graph, clustering, solutions, malformed_graph),
        n_valid="count_if(valid)",
    )
    valid = results.subset("valid", results.totals["n_valid"])
    if scope_cols:
        valid_clusterings = checkpoint(
            join_lookup(clustering, valid, scope_cols, "left_semi")
        )
        solution_keys = [column for column in scope_cols if column not in graph.by]
        scores = score_label_columns(
            graph.for_solutions(solution_keys, valid_clusterings.n_rows),
            valid_clusterings.frame,
        )
    else:
        scores = score_label_columns(graph, clustering).limit(valid.n_rows)
    metrics = ("n_clusters", "disagreements")
    return (
        union_by_name([results.frame, scores])
        .groupBy(*scope_cols)
        .agg(
            *(
                expr(f"max({column}) AS {column}")
                for column in ("valid", "reason", *metrics)
            )
        )
        .selectExpr(
            *scope_cols,
            "valid",
            "reason",
            *(f"IF(valid, coalesce({m}, 0), NULL) AS {m}" for m in metrics),
        )
    )


def _count_pairs(matching: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``(src, dst, n_rows)`` per unordered pair. Rows with a null endpoint are grouped as one null pair."""
    return deduplicate_edges(matching, by).drop("both_directions")


def find_duplicate_matched_edges(
    matching: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(src, dst, n_rows)`` for pairs listed more than once, in either direction."""
    return _count_pairs(matching.where(ENDPOINTS_NOT_NULL), by).where("n_rows > 1")


def find_matched_non_edges(
    edges: DataFrame, matching: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(src, dst, n_rows)`` for matched pairs that are not in the canonicalized ``edges``."""
    return _anti_join_edges(
        edges, checkpoint(_count_pairs(matching.where(ENDPOINTS_NOT_NULL), by)), by
    )


def _anti_join_edges(
    edges: DataFrame, pairs: Checkpoint, by: Sequence[str]
) -> DataFrame:
    """Return the pairs that are not in ``edges``.

    A matching is much smaller than its graph, so the edges are first filtered with a semi join.
    """
    join_keys = [*(column for column in by if column in edges.columns), "src", "dst"]
    matched_edges = join_lookup(
        edges.select(*join_keys), pairs, join_keys, "left_semi"
    ).distinct()
    return pairs.frame.join(matched_edges, join_keys, "left_anti").select(
        *pairs.frame.columns
    )


def find_matching_conflicts(matching: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(vertex_id, degree, n_partners)`` for vertices matched more than once. A self-loop counts twice."""
    conflicts = build_vertex_table(matching.where(ENDPOINTS_NOT_NULL), by).where(
        "degree > 1"
    )
    return conflicts.selectExpr(*by, "vertex_id", "degree", "n_neighbors AS n_partners")


def verify_matching(
    graph: Graph,
    matching: DataFrame,
    solutions: DataFrame | None = None,
    malformed_graph: DataFrame | None = None,
) -> DataFrame:
    """Check that the pairs are distinct, vertex-disjoint edges of the graph, returning ``(valid, reason, n_pairs)``.

    The empty matching is valid; maximality is not checked.
    """
    scope_cols = _scope_columns(solutions)
    reasons = [
        "malformed_solution",
        "duplicate_edge",
        "malformed_graph",
        "not_in_graph",
        "shared_vertex",
    ]
    pairs = checkpoint(_count_pairs(matching, scope_cols))
    pair_error_expr = "CASE WHEN src IS NULL THEN 'malformed_solution' WHEN n_rows > 1 THEN 'duplicate_edge' END"
    checks = [
        pairs.frame.selectExpr(*scope_cols, "n_rows", f"{pair_error_expr} AS reason"),
        _anti_join_edges(graph.ignoring_repeats().edges, pairs, scope_cols).selectExpr(
            *scope_cols, "'not_in_graph' AS reason"
        ),
        degrees(pairs.frame, scope_cols)
        .where("degree > 1")
        .selectExpr(*scope_cols, "'shared_vertex' AS reason"),
    ]
    results = _build_validation_results(
        checks, reasons, solutions, malformed_graph, "count(n_rows) AS n_pairs"
    )
    return results.selectExpr(
        *scope_cols, "valid", "reason", "IF(valid, n_pairs, NULL) AS n_pairs"
    )


def require_valid(results: DataFrame) -> None:
    """Raise if any solution failed validation. Call this before a job's output is used downstream."""
    if failed := results.where("NOT valid").first():
        raise RuntimeError(f"verification failed: {failed.asDict()}")


def _scope_columns(solutions: DataFrame | None) -> list[str]:
    return [] if solutions is None else solutions.columns


def _build_validation_results(
    checks: list[DataFrame],
    reasons: Sequence[str],
    solutions: DataFrame | None,
    malformed_graph: DataFrame | None,
    *metric_exprs: str,
) -> DataFrame:
    """Aggregate ``checks`` into one row per solution, reporting the first of ``reasons`` that occurs, or ``ok``."""
    scope_cols = _scope_columns(solutions)
    if malformed_graph is not None:
        checks = [
            *checks,
            malformed_graph.selectExpr(*scope_cols, "'malformed_graph' AS reason"),
        ]
    if solutions is not None:
        checks = [*checks, solutions]
    reasons_array = f"array({', '.join(map(repr, reasons))})"
    first_reason = (
        f"get({reasons_array}, int(min(array_position({reasons_array}, reason))) - 1)"
    )
    agg_exprs = [
        "count(reason) = 0 AS valid",
        f"coalesce({first_reason}, 'ok') AS reason",
        *metric_exprs,
    ]
    return union_by_name(checks).groupBy(*scope_cols).agg(*map(expr, agg_exprs))
