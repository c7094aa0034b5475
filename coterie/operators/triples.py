"""Conflict triples (open wedges) in a simple graph: a center vertex and two of its neighbors that are not adjacent.

No clustering satisfies all three pairs of such a triple. A vertex's neighbor pairs are never enumerated in full.
Adjacency lists hold only higher-degree neighbors, which bounds their length by about the square root of the
edge count, regardless of hub size.
"""

import logging
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coterie.functions.arithmetic import pair_count, total
from coterie.operators.graph import Graph
from coterie.operators.joins import KeyProfile, union_by_name
from coterie.operators.packing import greedy_packing
from coterie.sources.checkpoints import Checkpoint, checkpoint

log = logging.getLogger(__name__)

# Approximate size of the salted window partitions in which a center's edges are paired.
EDGES_PER_GROUP = 1024

# The three vertex pairs of a triple (center, low, high).
TRIPLE_PAIR_EXPRS = [
    f"struct(least({u}, {v}) AS a, greatest({u}, {v}) AS b)"
    for u, v in (("center", "low"), ("center", "high"), ("low", "high"))
]


def count_conflict_triples(graph: Graph) -> DataFrame:
    """Count adjacent and non-adjacent neighbor pairs, returning ``(vertex_id, degree, n_triangles, n_conflicts)``."""
    graph.require_single()
    degrees = checkpoint(graph.degrees)
    triangle_counts = (
        _enumerate_triangles(graph, _upward(graph, degrees))
        .selectExpr(
            "size(tops) AS n_tops",
            "posexplode(concat(array(low, middle), tops)) AS (corner, vertex_id)",
        )
        .selectExpr("vertex_id", "IF(corner < 2, n_tops, 1) AS n_triangles")
    )
    return (
        union_by_name([degrees.frame, triangle_counts])
        .groupBy("vertex_id")
        .agg(
            expr("max(degree) AS degree"),
            expr(f"{total('n_triangles')} AS n_triangles"),
        )
        .selectExpr("*", f"{pair_count('degree')} - n_triangles AS n_conflicts")
    )


def count_edge_triangles(graph: Graph, degrees: Checkpoint) -> DataFrame:
    """Count the triangles containing each edge, returning ``(src, dst, n_common, low_degree, high_degree)``."""
    oriented_edges = checkpoint(_upward(graph, degrees)).frame
    triangle_edges = _enumerate_triangles(graph, oriented_edges).selectExpr(
        """inline(concat(array(struct(low, middle AS high, size(tops) AS n)),
                         transform(tops, top -> struct(low, top AS high, 1 AS n)),
                         transform(tops, top -> struct(middle AS low, top AS high, 1 AS n))))"""
    )
    return (
        union_by_name([oriented_edges, triangle_edges.where("n > 0")])
        .groupBy(expr("least(low, high) AS src"), expr("greatest(low, high) AS dst"))
        .agg(
            expr(f"{total('n')} AS n_common"),
            *(expr(f"max({d}) AS {d}") for d in ("low_degree", "high_degree")),
        )
    )


def _enumerate_triangles(graph: Graph, oriented_edges: DataFrame) -> DataFrame:
    """List each triangle once as ``(low, middle, tops)``: its two lower-degree vertices, with the third in ``tops``."""
    sorted_neighbors = expr(
        "sort_array(collect_list(struct(high_degree, high))).high AS above"
    )
    low_keys = KeyProfile.even(oriented_edges.sparkSession, graph.ends.n_rows)
    adjacency = checkpoint(
        low_keys.aggregate(oriented_edges, [], ["low"], sorted_neighbors, wide=True)
    )
    joined = graph.ends.join(
        _later_neighbors(adjacency.frame),
        adjacency.select("low AS middle", "above"),
        ["middle"],
    )
    return joined.selectExpr("low", "middle", "array_intersect(later, above) AS tops")


def _later_neighbors(lists: DataFrame) -> DataFrame:
    """Explode sorted adjacency lists into ``(low, middle, later)``.

    A triangle's third vertex sorts after ``middle``, so each edge only needs that suffix of the list.
    """
    edges = lists.selectExpr(
        "low",
        "above",
        "posexplode(slice(above, 1, size(above) - 1)) AS (place, middle)",
    )
    return edges.selectExpr(
        "low", "middle", "slice(above, place + 2, size(above)) AS later"
    )


def _upward(graph: Graph, degrees: Checkpoint) -> DataFrame:
    """Orient the edges by endpoint degree, then id, returning ``(low, high, low_degree, high_degree)``."""
    src_is_low = "src_degree <= dst_degree"
    return graph.attach(degrees).selectExpr(
        f"IF({src_is_low}, src, dst) AS low",
        f"IF({src_is_low}, dst, src) AS high",
        "least(src_degree, dst_degree) AS low_degree",
        "greatest(src_degree, dst_degree) AS high_degree",
    )


def find_disjoint_conflict_triples(graph: Graph) -> DataFrame:
    """Find a maximal set of conflict triples ``(center_id, end_a, end_b)`` that share no vertex pair.

    Their count is a lower bound on the cost of any clustering. Unused edges are first paired at random,
    in linear time, which consumes the edges of hubs. Once the sample indicates that at most a few
    triples per edge remain, they are all enumerated and packed greedily.
    """
    graph.require_single()
    degrees = checkpoint(graph.degrees)
    edges = checkpoint(_upward(graph, degrees))
    unused_edges = edges
    excluded_pairs = edges.frame.select("low", "high")
    batches = []
    # Each triple uses two edges and one non-edge, and vertex pairs are unique within each table.
    pair_keys = KeyProfile.even(
        graph.edges.sparkSession, edges.n_rows + edges.n_rows // 2
    )
    for iteration in count():
        wedges = _sample_wedges(
            graph.for_table(degrees.n_rows), unused_edges.frame, iteration
        )
        new_triples = checkpoint(
            pair_keys.join(wedges, excluded_pairs, ["low", "high"], "left_anti"),
            seen=total("weight"),
        )
        batches.append(new_triples.frame.select("center", "low", "high"))
        excluded_pairs = excluded_pairs.unionByName(
            new_triples.frame.select("low", "high")
        )
        unused_edges = checkpoint(
            _remove_used_edges(unused_edges.frame, new_triples.frame, pair_keys)
        )
        if new_triples.totals["seen"] <= 2 * edges.n_rows:
            break
    remaining = checkpoint(
        _enumerate_remaining_triples(
            unused_edges.frame,
            excluded_pairs,
            graph.ends.for_table(pair_keys.table_rows),
        )
    )
    batches.append(
        greedy_packing(remaining, TRIPLE_PAIR_EXPRS, pair_keys).drop("position")
    )
    triples = checkpoint(
        union_by_name(batches).selectExpr(
            "center AS center_id",
            "least(low, high) AS end_a",
            "greatest(low, high) AS end_b",
        )
    )
    log.info("no clustering of this graph costs less than %d", triples.n_rows)
    return triples.frame


def _sample_wedges(graph: Graph, edges: DataFrame, seed: int) -> DataFrame:
    """Sample edge-disjoint wedges ``(center, low, high)`` with distinct endpoint pairs.

    Each edge is assigned to one endpoint, with probability proportional to degree, and paired with another
    edge assigned to that vertex. ``weight`` estimates how many wedges each sampled row represents.
    """
    subgraph = graph.with_edges(
        edges.selectExpr("low AS src", "high AS dst", "low_degree", "high_degree")
    )
    src_is_center = (
        f"pmod(xxhash64({seed}, src, dst), src_degree + dst_degree) < src_degree"
    )
    assigned_edges = subgraph.attach(subgraph.degrees).selectExpr(
        f"IF({src_is_center}, src, dst) AS center",
        f"IF({src_is_center}, src_degree, dst_degree) AS n_unused",
        f"IF({src_is_center}, struct(high_degree AS degree, dst AS id), struct(low_degree AS degree, src AS id)) AS leaf",
        f"xxhash64(src, dst, {seed}) AS draw",
    )
    window = f"(PARTITION BY center, pmod(draw, 1 + n_unused DIV {EDGES_PER_GROUP}) ORDER BY draw, leaf.id)"
    return (
        assigned_edges.selectExpr(
            "*",
            f"lag(leaf) OVER {window} AS other",
            f"row_number() OVER {window} AS place",
        )
        .where("place % 2 = 0")
        .groupBy(
            expr("least(leaf, other).id AS low"),
            expr("greatest(leaf, other).id AS high"),
        )
        .agg(expr("min(center) AS center"), expr("sum(2 * (n_unused - 1)) AS weight"))
    )


def _remove_used_edges(
    edges: DataFrame, triples: DataFrame, pair_keys: KeyProfile
) -> DataFrame:
    used_edges = triples.selectExpr(
        f"inline(array({TRIPLE_PAIR_EXPRS[0]}, {TRIPLE_PAIR_EXPRS[1]}))"
    )
    keyed_edges = edges.selectExpr(
        "*", "least(low, high) AS a", "greatest(low, high) AS b"
    )
    return pair_keys.join(keyed_edges, used_edges, ["a", "b"], "left_anti").drop(
        "a", "b"
    )


def _enumerate_remaining_triples(
    edges: DataFrame, excluded_pairs: DataFrame, keys: KeyProfile
) -> DataFrame:
    """Enumerate all wedges of unused edges whose endpoint pair is not excluded, each with a random ``position``.

    Most neighbor pairs of a center are excluded by now, so its list of unused edges is about as short as a
    degree-oriented adjacency list. Excluded pairs are removed with ``array_except`` before exploding, so only
    eligible triples become rows.
    """
    leaves = edges.selectExpr(
        """stack(2, low, struct(high_degree AS degree, high AS id), high, struct(low_degree AS degree, low AS id))
           AS (center, leaf)"""
    )
    wedge_lists = (
        leaves.groupBy("center")
        .agg(expr("sort_array(collect_list(leaf)).id AS leaves"))
        .selectExpr("center", "leaves", "posexplode(leaves) AS (place, low)")
        .where("place < size(leaves) - 1")
        .selectExpr("center", "low", "slice(leaves, place + 2, size(leaves)) AS above")
    )
    excluded_lists = excluded_pairs.groupBy("low").agg(
        expr("collect_list(high) AS taken")
    )
    return (
        keys.join(wedge_lists, excluded_lists, ["low"], "left")
        .selectExpr(
            "center",
            "low",
            "explode(coalesce(array_except(above, taken), above)) AS high",
        )
        .selectExpr("xxhash64(center, low, high) AS position", "center", "low", "high")
    )
