"""Cleaning and profiling of edge tables.

All aggregations here pre-aggregate before the shuffle, so a hub vertex contributes only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from coterie.functions.arithmetic import total
from coterie.operators.joins import KeyProfile

# The degree above which a vertex counts as a hub.
HUB_DEGREE_THRESHOLD = 50_000

ENDPOINTS_NOT_NULL = "src IS NOT NULL AND dst IS NOT NULL"


def canonicalize_edges(rows: DataFrame, simple: bool = False) -> DataFrame:
    """Drop rows with a null endpoint and put the smaller id in ``src``. Other columns are preserved.

    Duplicates and self-loops are kept unless ``simple`` is set.
    """
    endpoint_exprs = {
        "src": "least(src, dst) AS src",
        "dst": "greatest(src, dst) AS dst",
    }
    valid_rows = rows.where("src <> dst" if simple else ENDPOINTS_NOT_NULL)
    edges = valid_rows.selectExpr(
        *(endpoint_exprs.get(column, column) for column in rows.columns)
    )
    return edges.distinct() if simple else edges


def edge_ends(edges: DataFrame, *extra_exprs: str) -> DataFrame:
    """Explode each edge into one row per endpoint, selecting ``extra_exprs`` followed by ``vertex_id``."""
    return edges.selectExpr(*extra_exprs, "explode(array(src, dst)) AS vertex_id")


def both_directions(edges: DataFrame, *extra_exprs: str) -> DataFrame:
    """Emit each edge in both directions, selecting ``extra_exprs`` followed by ``(vertex_id, neighbor_id)``."""
    return edges.selectExpr(
        *extra_exprs, "stack(2, src, dst, dst, src) AS (vertex_id, neighbor_id)"
    )


def _get_key_profile(rows: DataFrame, profile: KeyProfile | None) -> KeyProfile:
    """Return the key profile that bounds an aggregation's task size. If none is given, Spark sizes the tasks."""
    return profile or KeyProfile.even(rows.sparkSession, 0)


def vertices(
    edges: DataFrame, by: Sequence[str] = (), profile: KeyProfile | None = None
) -> DataFrame:
    """Return the distinct endpoints as ``vertex_id``."""
    return _get_key_profile(edges, profile).aggregate(
        edge_ends(edges, *by), by, ["vertex_id"]
    )


def degrees(
    edges: DataFrame, by: Sequence[str] = (), profile: KeyProfile | None = None
) -> DataFrame:
    """Return ``(vertex_id, degree)``. Duplicate edges are counted, and a self-loop counts twice."""
    return _get_key_profile(edges, profile).aggregate(
        edge_ends(edges, *by), by, ["vertex_id"], expr("count(1) AS degree")
    )


def find_hub_vertices(
    edges: DataFrame, max_degree: int = HUB_DEGREE_THRESHOLD
) -> DataFrame:
    """Return ``(vertex_id, degree)`` for vertices with a degree strictly greater than ``max_degree``."""
    return degrees(edges).where(f"degree > {int(max_degree)}")


def compute_graph_stats(edges: DataFrame) -> DataFrame:
    """Return a single row with ``(n_vertices, n_edges)``."""
    return degrees(edges).selectExpr(
        "count(1) AS n_vertices", f"{total('degree')} DIV 2 AS n_edges"
    )


def deduplicate_edges(
    rows: DataFrame, by: Sequence[str] = (), profile: KeyProfile | None = None
) -> DataFrame:
    """Deduplicate raw edges into one ``(src, dst, n_rows, both_directions)`` row per unordered vertex pair.

    Rows with a null endpoint are grouped under a single ``(NULL, NULL)`` pair, so every input row is counted.
    """
    canonical_edges = rows.selectExpr(
        *by,
        f"IF({ENDPOINTS_NOT_NULL}, least(src, dst), NULL) AS src",
        f"IF({ENDPOINTS_NOT_NULL}, greatest(src, dst), NULL) AS dst",
        "src < dst AS ascending",
    )
    aggregates = expr("count(1) AS n_rows"), expr(
        "min(ascending) <> max(ascending) AS both_directions"
    )
    return _get_key_profile(rows, profile).aggregate(
        canonical_edges, by, ["src", "dst"], *aggregates, nulls=True
    )


def build_vertex_table(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(vertex_id, degree, n_neighbors, n_loops)``, where ``n_neighbors`` counts distinct other vertices.

    Rows with a null endpoint count towards the degree of a null vertex.
    """
    profile = KeyProfile.of(rows, "src", "dst")
    return profile.aggregate(
        edge_ends(
            deduplicate_edges(rows, by, profile), *by, "n_rows", "src = dst AS is_loop"
        ),
        by,
        ["vertex_id"],
        expr("sum(n_rows) AS degree"),
        expr("count_if(NOT is_loop) AS n_neighbors"),
        expr("sum(IF(is_loop, n_rows, 0)) DIV 2 AS n_loops"),
        nulls=True,
    )


def profile_graph(rows: DataFrame) -> DataFrame:
    """Return a single row with the size, data quality metrics and maximum degree of a raw edge list."""
    degree_expr = "IF(vertex_id IS NULL, 0, degree)"
    return build_vertex_table(rows).selectExpr(
        "count(vertex_id) AS n_vertices",
        f"{total(degree_expr)} DIV 2 AS n_edges",
        f"{total('n_loops')} AS n_loops",
        f"{total('n_neighbors')} DIV 2 AS n_simple_edges",
        f"{total('IF(vertex_id IS NULL, degree, 0)')} DIV 2 AS n_null_rows",
        f"coalesce(max({degree_expr}), 0) AS max_degree",
    )
