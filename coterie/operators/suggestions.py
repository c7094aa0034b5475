"""Link suggestions: rank the non-adjacent vertices in each vertex's cluster by number of common neighbors.

A *neighbor group* (``fan`` in column and parameter names) is the set of one vertex's neighbors in one cluster. Two
vertices in the same cluster have one common neighbor per group they share. Pairs are only enumerated within small
groups, which bounds the work per edge. Vertices in the same set of large groups, such as the neighbors of a hub, form
an equivalence *class*. The classes of a cluster are compared in tiles of bounded size, each returning only the top k
per class, and all members of a class share one candidate list. The result is exact.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coterie.operators.edges import both_directions
from coterie.operators.graph import Graph
from coterie.operators.joins import (
    join_unskewed,
    join_lookup,
    union_by_name,
    with_group_aggregates,
)
from coterie.sources.checkpoints import Checkpoint, checkpoint

MAX_SMALL_GROUP_SIZE = 512
TOP_K_GROWTH_FACTOR = 4

# A tile holds two blocks of classes. A block has about 2,000 classes, or fewer if their large-group
# memberships add up to this limit first.
BLOCK_LOAD = 500_000
CLASS_WEIGHT_EXPR = "greatest(size(hubs), 250)"
HUBS_PER_PRODUCT = 1024

NEIGHBOR_GROUP_KEYS = ["neighbor_id", "cluster_id"]
PAIR_KEYS = ["vertex_id", "suggested_id"]


def suggest_links(
    graph: Graph,
    clustering: DataFrame,
    per_vertex: int = 3,
    narrow_fan_size: int = MAX_SMALL_GROUP_SIZE,
) -> DataFrame:
    """Return the top link suggestions for each vertex as ``(vertex_id, place, suggested_id, n_common)``.

    Requires a simple graph and a clustering of all its vertices. Common neighbors are counted regardless of their
    cluster or degree, and ties are broken by the smaller id. Vertices without a common neighbor are never suggested.
    ``narrow_fan_size`` is the maximum size of a small neighbor group and has no effect on the result.
    """
    graph.require_single()
    if per_vertex < 1:
        raise ValueError("at least one link per vertex must be asked for")
    arcs = checkpoint(
        graph.ends.join(
            both_directions(graph.edges), graph.keys.sized(clustering), ["vertex_id"]
        )
    )
    is_large = f"fan_size > {int(narrow_fan_size)}"
    groups = arcs.derive(
        with_group_aggregates(arcs, NEIGHBOR_GROUP_KEYS, fan_size="count(1)"),
        n_wide=f"count_if({is_large})",
    )
    existing_links = arcs.select("vertex_id", "neighbor_id AS suggested_id")

    candidates = join_unskewed(
        _count_common_neighbors(groups.frame.where(f"NOT {is_large}")),
        existing_links,
        PAIR_KEYS,
        "left_anti",
    )
    if n_large_rows := groups.totals["n_wide"]:
        candidates = _merge_large_groups(
            arcs.derive(candidates),
            groups.subset(is_large, n_large_rows),
            existing_links,
            per_vertex,
        )
    ranked = _top_n_per_group(
        candidates, "vertex_id", "n_common DESC, suggested_id", per_vertex
    )
    return ranked.select("vertex_id", "place", "suggested_id", "n_common")


def _top_n_per_group(
    rows: DataFrame, partition_by: str, order_by: str, n_rows: int
) -> DataFrame:
    """Return the top ``n_rows`` per group, ranked in ``place``. Spark also applies small limits before the shuffle."""
    rank_expr = (
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS place"
    )
    return rows.selectExpr("*", rank_expr).where(f"place <= {int(n_rows)}")


def _count_common_neighbors(groups: DataFrame) -> DataFrame:
    """Return ``(vertex_id, suggested_id, n_common)`` in both directions, counting only the given neighbor groups."""
    return (
        groups.where("fan_size > 1")
        .groupBy(*NEIGHBOR_GROUP_KEYS)
        .agg(expr("sort_array(collect_list(vertex_id)) AS members"))
        .selectExpr("members", "posexplode(members) AS (position, low)")
        .selectExpr(
            "low", "explode(slice(members, position + 2, size(members))) AS high"
        )
        .groupBy("low", "high")
        .agg(expr("count(1) AS n_common"))
        .selectExpr(
            "stack(2, low, high, high, low) AS (vertex_id, suggested_id)", "n_common"
        )
    )


def _merge_large_groups(
    candidates: Checkpoint,
    wide: Checkpoint,
    existing_links: Checkpoint,
    per_vertex: int,
) -> DataFrame:
    """Add shared large groups to the candidates' counts, and include the top candidates found only in large groups."""
    hubs = wide.frame.groupBy("vertex_id", "cluster_id").agg(
        expr("sort_array(collect_list(neighbor_id)) AS hubs")
    )
    with_class_id = with_group_aggregates(
        wide.derive(hubs), ["cluster_id", "hubs"], class_id="min(vertex_id)"
    )
    classes = wide.derive(with_class_id)

    with_hubs = candidates
    for key in PAIR_KEYS:
        endpoint_hubs = classes.select(f"vertex_id AS {key}", f"hubs AS {key}_hubs")
        with_hubs = with_hubs.expand(
            join_lookup(with_hubs, endpoint_hubs, [key], "left"), candidates.n_rows
        )
    n_shared_hubs = (
        "coalesce(array_size(array_intersect(vertex_id_hubs, suggested_id_hubs)), 0)"
    )
    exact_counts = with_hubs.frame.selectExpr(
        *PAIR_KEYS, f"n_common + {n_shared_hubs} AS n_common"
    )
    class_candidates = _top_candidates_by_class(classes, existing_links, per_vertex)
    return (
        union_by_name([exact_counts, class_candidates])
        .groupBy(*PAIR_KEYS)
        .agg(expr("max(n_common) AS n_common"))
    )


def _nearest_classes(
    firsts: Checkpoint, asking: DataFrame, n_nearest: int
) -> Checkpoint:
    """For each query class in ``asking``, find the classes that share the most large groups with it.

    Returns ``(class_id, other_class, n_wide)``. ``firsts`` holds one representative row per class. A class id is
    its smallest vertex id and ties are broken by the smaller class id, so the returned classes contain the top
    ``n_nearest`` candidate vertices.
    """

    def find_nearest_in_tile(tile):
        queries, targets = (
            tile.filter(tile["asks"].to_numpy() == is_query).sort_by("class_id")
            for is_query in (True, False)
        )
        hub_lists = [side["hubs"].combine_chunks() for side in (queries, targets)]
        entries = [
            (hubs.value_parent_indices().to_numpy(), hubs.flatten().to_numpy())
            for hubs in hub_lists
        ]
        shared_hubs = np.intersect1d(*(hubs for _, hubs in entries))
        overlaps = np.zeros((len(queries), len(targets)), np.int64)
        for start in range(0, len(shared_hubs), HUBS_PER_PRODUCT):
            hub_batch = shared_hubs[start : start + HUBS_PER_PRODUCT]
            bitmaps = [
                np.zeros((len(side), len(hub_batch)), np.float32)
                for side in (queries, targets)
            ]
            for bitmap, (rows, hubs) in zip(bitmaps, entries, strict=True):
                in_batch = np.isin(hubs, hub_batch)
                bitmap[rows[in_batch], np.searchsorted(hub_batch, hubs[in_batch])] = 1
            overlaps += (bitmaps[0] @ bitmaps[1].T).astype(np.int64)
        top_keys = np.sort(np.arange(len(targets)) - overlaps * len(targets), axis=1)[
            :, :n_nearest
        ]
        negated_overlaps, target_indices = np.divmod(
            top_keys[top_keys < 0], len(targets)
        )
        class_ids = queries["class_id"].take(np.nonzero(top_keys < 0)[0]), targets[
            "class_id"
        ].take(target_indices)
        return pa.table(
            [*class_ids, -negated_overlaps], ["class_id", "other_class", "n_wide"]
        )

    def replicate_to_tiles(
        classes: DataFrame, is_query: bool, hash_col: str, explode_col: str
    ) -> DataFrame:
        block_exprs = (
            f"pmod(xxhash64(class_id), n_blocks) AS {hash_col}",
            f"explode(sequence(0L, n_blocks - 1)) AS {explode_col}",
        )
        return classes.selectExpr(
            "cluster_id", "class_id", "hubs", f"{is_query} AS asks", *block_exprs
        )

    query_classes = join_lookup(firsts, asking, ["class_id"], "left_semi")
    tiles = union_by_name(
        [
            replicate_to_tiles(query_classes, True, "row", "column"),
            replicate_to_tiles(firsts.frame, False, "column", "row"),
        ]
    )
    tile_results = tiles.groupBy("cluster_id", "row", "column").applyInArrow(
        find_nearest_in_tile, "class_id BIGINT, other_class BIGINT, n_wide BIGINT"
    )
    return firsts.derive(
        _top_n_per_group(
            tile_results, "class_id", "n_wide DESC, other_class", n_nearest
        ).drop("place")
    )


def _top_candidates_by_class(
    classes: Checkpoint, existing_links: Checkpoint, per_vertex: int
) -> DataFrame:
    """Return each class member's top candidates, counting only large groups and excluding existing links.

    A vertex with too few candidates left after filtering is retried with a larger k, so its work grows with its degree.
    """
    n_blocks = f"ceil(sum({CLASS_WEIGHT_EXPR}) / {BLOCK_LOAD})"
    distinct_classes = classes.subset("vertex_id = class_id")
    representatives = classes.derive(
        with_group_aggregates(distinct_classes, ["cluster_id"], n_blocks=n_blocks)
    )
    results = []
    pending = classes.select("vertex_id", "class_id")
    top_k = per_vertex
    while pending.n_rows:
        top_k *= TOP_K_GROWTH_FACTOR
        top_members = _top_n_per_group(classes.frame, "class_id", "vertex_id", top_k)
        member_lists = top_members.groupBy(expr("class_id AS other_class")).agg(
            expr("collect_list(vertex_id) AS heads")
        )
        nearest = _nearest_classes(
            representatives, pending.frame.select("class_id").distinct(), top_k
        )
        class_candidates = join_lookup(
            nearest, member_lists, ["other_class"]
        ).selectExpr("class_id", "explode(heads) AS suggested_id", "n_wide AS n_common")
        candidate_lists = (
            _top_n_per_group(
                class_candidates, "class_id", "n_common DESC, suggested_id", top_k
            )
            .groupBy("class_id")
            .agg(
                expr("collect_list(suggested_id) AS ids"),
                expr("collect_list(n_common) AS counts"),
            )
        )
        vertex_candidates = join_lookup(
            pending, candidate_lists, ["class_id"]
        ).selectExpr(
            "vertex_id",
            "class_id",
            "inline(arrays_zip(ids, counts)) AS (suggested_id, n_common)",
        )
        with_edge_flag = join_unskewed(
            vertex_candidates,
            existing_links.select("*", "true AS has_edge"),
            PAIR_KEYS,
            "left",
        )
        flagged = pending.derive(
            with_edge_flag.selectExpr(
                "*", "has_edge IS NULL AND vertex_id <> suggested_id AS is_open"
            )
        )
        results.append(flagged.frame.where("is_open").select(*PAIR_KEYS, "n_common"))
        needs_retry = expr(
            f"count(1) = {top_k} AND count_if(is_open) < {int(per_vertex)} AS used_up"
        )
        retry_flags = flagged.frame.groupBy("vertex_id", "class_id").agg(needs_retry)
        pending = flagged.derive(retry_flags.where("used_up").drop("used_up"))
    return union_by_name(results)
