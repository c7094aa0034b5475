"""Cheap estimates of a graph's size and skew, from mergeable sketches of oriented edges."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from coterie.functions.arithmetic import select_by_index
from coterie.operators.edges import degrees, edge_ends

# 2^14 registers give a standard error of 0.8%.
HLL_PRECISION_BITS = 14

# A quantile's rank error is at most the number of vertices divided by this value.
QUANTILE_ACCURACY = 10_000


def approx_graph_size(edges: DataFrame) -> DataFrame:
    """Return one row with exact ``n_edges``, ``approx_vertices`` and ``approx_simple_edges``, without shuffling edges."""

    def hll_sketch_expr(value_expr: str) -> str:
        return f"hll_sketch_agg({value_expr}, {HLL_PRECISION_BITS})"

    return edges.selectExpr(
        "count(1) AS n_edges",
        f"hll_sketch_estimate(hll_union({hll_sketch_expr('src')}, {hll_sketch_expr('dst')})) AS approx_vertices",
        f"hll_sketch_estimate({hll_sketch_expr('IF(src = dst, NULL, xxhash64(src, dst))')}) AS approx_simple_edges",
    )


def approx_degree_quantiles(
    edges: DataFrame, per_milles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Return approximate quantiles as ``(per_mille, degree)``, without sorting. A graph without edges gives no rows."""
    quantiles = ", ".join(f"{per_mille / 1000}D" for per_mille in per_milles)
    return (
        degrees(edges)
        .selectExpr(
            f"approx_percentile(degree, array({quantiles}), {QUANTILE_ACCURACY}) AS degrees"
        )
        .selectExpr("posexplode(degrees) AS (position, degree)")
        .selectExpr(f"{select_by_index('position', per_milles)} AS per_mille", "degree")
    )


def approx_heavy_hitters(edges: DataFrame, support: float = 0.002) -> DataFrame:
    """Return ``(vertex_id, approx_degree, total_ends)`` from a frequent-items sketch, without shuffling edges.

    Every vertex with at least a fraction ``support`` of all edge endpoints is reported, and none with less than
    half of that. The sketch is sized so that the degree error is at most a fifth of that threshold.
    """
    top_k = math.ceil(2 / support)
    max_items_tracked = math.ceil(20 / support)
    return (
        edge_ends(edges)
        .selectExpr(
            f"approx_top_k(vertex_id, {top_k}, {max_items_tracked}) AS hubs",
            "count(1) AS total_ends",
        )
        .selectExpr("inline(hubs) AS (vertex_id, approx_degree)", "total_ends")
        .where(f"approx_degree >= {0.75 * support}D * total_ends")
    )
