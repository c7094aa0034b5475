"""Matchings of a simple graph: sets of edges ``(src, dst)`` in which no vertex occurs twice."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coterie.functions.ranking import priority
from coterie.operators.edges import both_directions, canonicalize_edges
from coterie.operators.graph import Graph
from coterie.operators.joins import KeyProfile, union_by_name
from coterie.operators.packing import greedy_packing
from coterie.sources.checkpoints import checkpoint

ENDPOINT_COLUMNS = ["src", "dst"]


def greedy_matching(graph: Graph, seed: int = 0) -> DataFrame:
    """Return the matching found by a greedy pass over the edges in seeded random order.

    The result is maximal, and therefore at least half the size of a maximum matching.
    """
    return _match_in_order(
        graph.edges, priority(seed, *ENDPOINT_COLUMNS), graph.ends, graph.by
    ).drop("position")


def maximal_matching(
    edges_df: DataFrame, key_profile: KeyProfile, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return an arbitrary maximal matching, using a hash order that is cheap to compute.

    The edges must be distinct, and ``key_profile`` must describe their endpoints.
    """
    return _match_in_order(
        edges_df, "xxhash64(src, dst)", key_profile, group_cols
    ).drop("position")


def weighted_greedy_matching(graph: Graph) -> DataFrame:
    """Greedily match positive-weight edges in descending weight order, returning ``(src, dst, weight)``.

    The total weight is at least half the optimum. Duplicate edges use their maximum weight, and ties are
    broken by the smaller ids.
    """
    edges_df = (
        graph.edges.where("weight > 0")
        .groupBy(*graph.by, *ENDPOINT_COLUMNS)
        .agg(expr("max(weight) AS weight"))
    )
    matched_df = _match_in_order(edges_df, "-weight", graph.ends, graph.by)
    return matched_df.selectExpr(*graph.by, *ENDPOINT_COLUMNS, "-position AS weight")


def _match_in_order(
    edges_df: DataFrame,
    order_expr: str,
    key_profile: KeyProfile,
    group_cols: Sequence[str],
) -> DataFrame:
    candidates = checkpoint(
        edges_df.where("src <> dst").selectExpr(
            *group_cols, f"{order_expr} AS position", *ENDPOINT_COLUMNS
        )
    )
    return greedy_packing(candidates, ENDPOINT_COLUMNS, key_profile, group_cols)


def augment_matching(graph: Graph, matching: DataFrame) -> DataFrame:
    """Grow a maximal matching to at least two thirds of the maximum size using length-3 augmenting paths.

    A matched edge can be replaced by two edges if its endpoints have distinct unmatched neighbours (the
    ``wing`` columns). Unmatched vertices are never adjacent, so the new edges cannot be augmented again,
    and a maximal set of vertex-disjoint augmenting paths is sufficient.
    """
    graph.require_single()
    candidates = checkpoint(_find_unmatched_neighbors(graph, matching))
    accepted_path_dfs = []
    for attempt in count():
        proposals = checkpoint(_propose_augmenting_paths(candidates.frame, attempt))
        if not proposals.n_rows:
            break
        accepted_path_dfs.append(
            greedy_packing(proposals, ["src", "src_wing", "dst_wing"], graph.ends)
        )
        key_profile = KeyProfile.of(candidates, "src", "wing").for_table(
            2 * proposals.n_rows
        )
        candidates = checkpoint(
            _filter_remaining_candidates(
                candidates.frame, proposals.frame, accepted_path_dfs[-1], key_profile
            )
        )
    if not accepted_path_dfs:
        return matching
    paths_df = union_by_name(accepted_path_dfs)
    new_edges_df = paths_df.selectExpr(
        "stack(2, src, src_wing, dst, dst_wing) AS (src, dst)"
    )
    return matching.join(paths_df, "src", "left_anti").unionByName(
        canonicalize_edges(new_edges_df)
    )


def _find_unmatched_neighbors(graph: Graph, matching: DataFrame) -> DataFrame:
    """Return ``(src, dst, at_src, wing)`` for each matched edge and each unmatched neighbour of its endpoints."""
    mates_df = both_directions(matching).withColumnRenamed("neighbor_id", "mate")
    half_matched_df = graph.attach(mates_df, "left").where(
        "(src_mate IS NULL) <> (dst_mate IS NULL)"
    )
    return half_matched_df.selectExpr(
        "IF(src_mate IS NULL, dst, src) AS anchor",
        "IF(src_mate IS NULL, src, dst) AS wing",
        "coalesce(src_mate, dst_mate) AS mate",
    ).selectExpr(
        "least(anchor, mate) AS src",
        "greatest(anchor, mate) AS dst",
        "anchor < mate AS at_src",
        "wing",
    )


def _propose_augmenting_paths(candidates_df: DataFrame, attempt: int) -> DataFrame:
    """Propose up to four augmenting paths per matched edge by sampling two unmatched neighbours per endpoint.

    Two samples are enough to find a path if one exists. Other neighbours can be sampled in later attempts.
    """
    hash_expr = f"xxhash64({attempt}, src, wing)"

    def sample_neighbors_expr(condition: str) -> str:
        return f"array(min_by(wing, IF({condition}, {hash_expr}, NULL)), max_by(wing, IF({condition}, {hash_expr}, NULL)))"

    return (
        candidates_df.groupBy(*ENDPOINT_COLUMNS)
        .agg(
            expr(f"{sample_neighbors_expr('at_src')} AS src_wings"),
            expr(f"{sample_neighbors_expr('NOT at_src')} AS dst_wings"),
        )
        .selectExpr("*", "explode(array_distinct(src_wings)) AS src_wing")
        .selectExpr("*", "explode(array_distinct(dst_wings)) AS dst_wing")
        .where("src_wing <> dst_wing")
        .selectExpr(
            "xxhash64(src, src_wing, dst_wing) AS position",
            *ENDPOINT_COLUMNS,
            "src_wing",
            "dst_wing",
        )
    )


def _filter_remaining_candidates(
    candidates_df: DataFrame,
    proposals_df: DataFrame,
    accepted_df: DataFrame,
    key_profile: KeyProfile,
) -> DataFrame:
    """Keep the still-unmatched neighbours of edges that had a path proposed but none accepted."""
    pending_edges_df = key_profile.join(
        proposals_df.select("src").distinct(),
        accepted_df.select("src"),
        ["src"],
        "left_anti",
    )
    newly_matched_df = accepted_df.selectExpr(
        "explode(array(src_wing, dst_wing)) AS wing"
    )
    return key_profile.join(
        key_profile.join(candidates_df, pending_edges_df, ["src"], "left_semi"),
        newly_matched_df,
        ["wing"],
        "left_anti",
    )
