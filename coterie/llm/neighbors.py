"""Approximate nearest neighbours by inner product: NN-descent (Dong, Charikar and Li 2011) and greedy graph search.

Distinct vectors are partitioned into regions, and regions into *shards* that fit in one task. Each shard has its own
randomly initialised k-NN graph. In every iteration, Spark joins each node's neighbours with its reverse neighbours.
Every pair in that neighbourhood is scored, and a candidate replaces an existing neighbour if it scores higher. Build
cost is linear in the number of vectors.

A query searches the graphs of its nearest regions, so graph traversal never waits for a shuffle. The number of regions
to probe and the beam width are both tuned against brute force on a sample of queries. Clustered vectors need few
regions and a narrow beam. Vectors spread uniformly over many dimensions need every region.
"""

import logging
import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coterie.functions.arithmetic import total
from coterie.llm.arrays import RaggedArray
from coterie.llm.frames import Columns, top_n_per_group, map_tiles, with_struct_fields
from coterie.llm.regions import Regions
from coterie.llm.vectors import pack_vectors, unpack_vectors
from coterie.operators.joins import join_lookup, union_by_name
from coterie.sources.checkpoints import Checkpoint, checkpoint

log = logging.getLogger(__name__)

DEGREE = 32
MAX_ITERATIONS = 10

# NN-descent stops once an iteration replaces at most this fraction of the neighbours.
CONVERGENCE_THRESHOLD = 0.1

# Shard capacity in vector components: 65,536 vectors of 64 dimensions. Shorter vectors count as MIN_WIDTH dimensions.
SHARD_COMPONENTS = 1 << 22
MIN_WIDTH = 64

# Use at least this many regions even if fewer shards would do, provided each gets a few hundred vectors.
MIN_REGIONS, MIN_REGION_ROWS = 8, 256

# The search keeps a *beam* of its best nodes and expands this many of them per step.
STRIDE = 4

# Each shard widens its beam until this many sample queries reach the target recall within the shard.
N_TRIAL_QUERIES, MIN_RECALL = 64, 0.95

# Fraction of the allowed recall loss that may come from regions a query does not probe.
ROUTING_SHARE = 0.2

# Long-range links let the search escape clusters of near duplicates. The first link forms a ring through the shard.
N_LONG_RANGE_LINKS = 4

# Number of vector components a task gathers per scoring chunk.
CHUNK_COMPONENTS = 1 << 21

REGION_KEYS = ["width", "region"]
SHARD_KEYS = ["width", "shard"]
GRAPH_SCHEMA = "width INT, shard BIGINT, node INT, neighbors ARRAY<INT>, n_new INT"
HIT_SCHEMA = "query_id BIGINT, digest BINARY, first_id BIGINT, score DOUBLE"


@dataclass(frozen=True)
class NeighborIndex:
    """Checkpointed index tables that can be reused across searches.

    Attributes:
        members: ``(vec_id, digest)`` for every indexed row.
        shards: ``(width, region, n_nodes, n_shards)`` for every region of every vector dimension.
        nodes: ``(width, region, shard, digest, first_id, vector)`` for every distinct vector. A shard's nodes are
            numbered in digest order.
        graph: ``(width, shard, node, neighbors)``.
    """

    members: Checkpoint
    shards: Checkpoint
    nodes: Checkpoint
    graph: Checkpoint
    regions: Regions
    degree: int


def build_index(
    vectors: DataFrame,
    degree: int = DEGREE,
    max_iterations: int = MAX_ITERATIONS,
    shard_components: int = SHARD_COMPONENTS,
) -> NeighborIndex:
    """Build an index over ``(vec_id, embedding)`` rows. The result is independent of row order and partitioning.

    A row is skipped if its id is null, or its vector is null, empty, zero or has a null or non-finite component.
    Identical vectors are deduplicated into one node. Other columns are ignored, and empty input produces an index
    that returns no results. Only the regions are fitted on a sample.
    """
    if degree < 1:
        raise ValueError("a node needs at least one neighbour")
    rows = checkpoint(
        _filter_valid_vectors(vectors), usual_width="coalesce(mode(width, true), 1)"
    )
    distinct = rows.frame.groupBy("width", "digest", "vector").agg(
        F.expr("min(vec_id) AS first_id")
    )
    width = rows.totals["usual_width"]
    n_full_shards = rows.n_rows * max(width, MIN_WIDTH) / shard_components
    n_regions = math.ceil(
        max(n_full_shards, min(MIN_REGIONS, rows.n_rows / MIN_REGION_ROWS), 1)
    )
    regions = Regions.fit(distinct, width, n_regions)

    assigned = rows.derive(
        with_struct_fields(
            distinct, F.struct(regions.home(vectors.sparkSession).alias("region"))
        )
    )
    # Split skewed regions, which hold several times the average number of vectors, even if they would fit in one task.
    capacity = f"least({int(shard_components)} / greatest(width, {MIN_WIDTH}), {1 + 2 * rows.n_rows // n_regions})"
    size_aggs = F.expr("count(1) AS n_nodes"), F.expr(
        f"ceil(count(1) / {capacity}) AS n_shards"
    )
    shards = assigned.derive(
        assigned.frame.groupBy(*REGION_KEYS).agg(*size_aggs), n_shards=total("n_shards")
    )
    shard_expr = "shiftleft(region, 32) + pmod(xxhash64(digest), n_shards) AS shard"
    nodes = replace(
        assigned,
        frame=join_lookup(assigned, shards, REGION_KEYS).selectExpr(
            *assigned.frame.columns, shard_expr
        ),
    )

    graph = nodes.derive(_random_graph(nodes.frame, degree))
    for iteration in range(1, max_iterations + 1):
        tiles = union_by_name(
            [
                nodes.frame.drop("region", "first_id"),
                _neighborhoods(graph.frame, degree, iteration),
            ]
        )
        refined = map_tiles(
            tiles, SHARD_KEYS, _nn_descent_step, GRAPH_SCHEMA, shards.totals["n_shards"]
        )
        graph = nodes.derive(
            refined, n_new=total("n_new"), n_arcs=total("size(neighbors)")
        )
        log.info(
            "iteration %d replaced %d of %d neighbours",
            iteration,
            graph.totals["n_new"],
            graph.totals["n_arcs"],
        )
        if graph.totals["n_new"] <= CONVERGENCE_THRESHOLD * graph.totals["n_arcs"]:
            break
    return NeighborIndex(
        rows.select("vec_id", "digest"), shards, nodes, graph, regions, degree
    )


def search_index(
    index: NeighborIndex,
    queries: DataFrame,
    k: int = 10,
    min_recall: float = MIN_RECALL,
) -> DataFrame:
    """Return the approximate top ``k`` for each ``(vec_id, embedding)`` row as ``(query_id, rank, vec_id, score)``.

    The score is the double-precision inner product of the original vectors, with ties broken by the smaller id. A
    query's candidates are the vectors of the same dimension, excluding those with its own id. All of them are returned
    if there are at most ``k``. Search effort is tuned to reach a recall of about ``min_recall``.

    Queries that :func:`build_index` would skip produce no rows, as does empty input. Rows with the same id count as
    one query or one candidate, with the best score among their vectors.
    """
    if k < 1:
        raise ValueError("at least one neighbour must be asked for")
    # Fetch one extra hit, since the query may match its own id.
    n_hits = k + 1
    probes = _visits(index, queries, n_hits, 1 - ROUTING_SHARE * (1 - min_recall))
    n_blocks = F.expr(
        f"ceil(count(1) * greatest(width, {MIN_WIDTH}) / {SHARD_COMPONENTS}) AS n_blocks"
    )
    probed_regions = join_lookup(
        probes.frame.groupBy(*REGION_KEYS).agg(n_blocks), index.shards, REGION_KEYS
    ).drop("n_nodes")
    blocks = probes.derive(probed_regions, n_tiles=total("n_blocks * n_shards"))

    query_side = join_lookup(probes, blocks, REGION_KEYS).selectExpr(
        "width",
        "query_id",
        "vector",
        "pmod(xxhash64(query_id, vector), n_blocks) AS block",
        "explode(sequence(shiftleft(region, 32), shiftleft(region, 32) + n_shards - 1)) AS shard",
    )
    links = _neighborhoods(index.graph.frame, index.degree, seed=0).withColumn(
        "region", F.shiftright("shard", 32)
    )
    index_rows = index.nodes.expand(
        union_by_name([index.nodes.frame, links]), 2 * index.nodes.n_rows
    )
    index_side = join_lookup(index_rows, blocks, REGION_KEYS).withColumn(
        "block", F.expr("explode(sequence(0L, n_blocks - 1))")
    )
    tiles = union_by_name(
        [index_side.drop("region", "n_blocks", "n_shards"), query_side]
    )
    search_fn = partial(_search_shard, n_hits, min_recall)
    hits = map_tiles(
        tiles, [*SHARD_KEYS, "block"], search_fn, HIT_SCHEMA, blocks.totals["n_tiles"]
    )
    return _nearest_members(hits, index.members, k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = pack_vectors(vectors.select(F.col("vec_id").cast("long"), "embedding"))
    return rows.where("vec_id IS NOT NULL AND vector IS NOT NULL")


def _visits(
    index: NeighborIndex, queries: DataFrame, n_hits: int, share: float
) -> Checkpoint:
    """Route each query to enough regions to reach a recall of ``share``, as ``(width, region, query_id, vector)``."""
    valid_queries = index.nodes.derive(
        _filter_valid_vectors(queries)
        .withColumnRenamed("vec_id", "query_id")
        .distinct()
    )
    region_sizes = np.zeros(len(index.regions.centres), np.int64)
    for row in index.shards.frame.where(f"width = {index.regions.width}").collect():
        region_sizes[row.region] = row.n_nodes
    probe_size = index.regions.needed_reach(
        index.nodes.frame, valid_queries.frame, region_sizes, n_hits, share
    )
    log.info(
        "a query visits the regions of its nearest %d of %d vectors",
        probe_size,
        region_sizes.sum(),
    )
    region_col = F.explode(
        index.regions.nearest(queries.sparkSession, region_sizes, probe_size)
    ).alias("region")
    max_probes = valid_queries.n_rows * (
        1 + int(np.searchsorted(np.sort(region_sizes).cumsum(), probe_size))
    )
    return valid_queries.expand(
        valid_queries.frame.select("width", region_col, "query_id", "vector"),
        max_probes,
    )


def _random_graph(nodes: DataFrame, degree: int) -> DataFrame:
    """Build the initial graph: each node samples one neighbour from each of ``degree`` equal ranges of nodes after it."""
    range_size = "((count - 1) DIV degree)"
    neighbor_expr = f"int((node + 1 + slot * {range_size} + pmod(xxhash64(node, slot), {range_size})) % count)"
    return (
        nodes.groupBy(*SHARD_KEYS)
        .count()
        .selectExpr(
            "*",
            f"int(least({int(degree)}, count - 1)) AS degree",
            "explode(sequence(0, int(count) - 1)) node",
        )
        .selectExpr(
            *SHARD_KEYS,
            "node",
            f"transform(array_repeat(0, degree), (zero, slot) -> {neighbor_expr}) AS neighbors",
        )
    )


def _neighborhoods(graph: DataFrame, degree: int, seed: int) -> DataFrame:
    """Join each node's ``neighbors`` with a random sample of up to ``degree`` reverse neighbours (``followers``)."""
    sample_keys = (
        f"collect_list(shiftleft(bigint(hash({seed}, node, follower)), 32) + follower)"
    )
    reverse_neighbors = (
        graph.selectExpr(*SHARD_KEYS, "node AS follower", "explode(neighbors) AS node")
        .groupBy(*SHARD_KEYS, "node")
        .agg(F.expr(f"slice(sort_array({sample_keys}), 1, {int(degree)}) AS draws"))
        .selectExpr(
            *SHARD_KEYS,
            "node",
            f"transform(draws, draw -> int(draw & {2**31 - 1})) AS followers",
        )
    )
    return graph.select(*SHARD_KEYS, "node", "neighbors").join(
        reverse_neighbors.hint("merge"), [*SHARD_KEYS, "node"], "left"
    )


def _unpack_shard(
    tile: pa.RecordBatch,
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Return a shard's sorted nodes, neighbour matrix and reverse-neighbour matrix, padded with self-loops."""
    nodes = tile.filter(tile["digest"].is_valid()).sort_by("digest")
    adjacency = tile.filter(tile["node"].is_valid()).sort_by("node")
    neighbors = (
        adjacency["neighbors"]
        .flatten()
        .to_numpy()
        .reshape(len(nodes), -1)
        .astype(np.int64)
    )
    reverse_lists = RaggedArray.of_lists(adjacency["followers"])
    reverse_neighbors = np.indices(neighbors.shape)[0]
    reverse_neighbors[reverse_lists.owners, reverse_lists.positions] = (
        reverse_lists.values
    )
    return nodes, neighbors, reverse_neighbors


def _scale_to_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale vectors to float32 for graph traversal. Uniform scaling preserves the order of their inner products."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def _scores(
    queries: np.ndarray, points: np.ndarray, rows: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Compute the inner product of ``queries[rows[i]]`` and ``points[nodes[i]]`` for each ``i``."""
    scores = np.zeros(len(rows), np.float32)
    chunk_size = max(1, CHUNK_COMPONENTS // 16 // points.shape[1])
    for start in range(0, len(rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        scores[chunk] = np.einsum(
            "ij,ij->i",
            queries.take(rows[chunk], axis=0),
            points.take(nodes[chunk], axis=0),
        )
    return scores


def _nn_descent_step(tile: pa.RecordBatch) -> Columns:
    """Run one NN-descent iteration on a shard, scoring all pairs within each neighbourhood as candidate edges."""
    nodes, old_neighbors, reverse_neighbors = _unpack_shard(tile)
    points, (n_nodes, degree) = (
        _scale_to_float32(unpack_vectors(nodes)),
        old_neighbors.shape,
    )
    sources = np.indices(old_neighbors.shape)[0]
    neighbors = old_neighbors
    scores = _scores(points, points, sources.ravel(), old_neighbors.ravel()).reshape(
        old_neighbors.shape
    )

    candidates, n_candidates = [], 0
    chunk_size = max(
        1, CHUNK_COMPONENTS // max(1, 2 * degree * max(2 * degree, points.shape[1]))
    )
    for start in range(0, n_nodes if degree else 0, chunk_size):
        members = np.hstack(
            [
                old_neighbors[start : start + chunk_size],
                reverse_neighbors[start : start + chunk_size],
            ]
        )
        member_points = points[members]
        products = member_points @ member_points.transpose(0, 2, 1).copy()
        pivot, src, dst = np.nonzero(products > scores.min(axis=1)[members][:, :, None])
        candidates.append(
            (members[pivot, src], members[pivot, dst], products[pivot, src, dst])
        )
        n_candidates += len(pivot)
        if n_candidates > old_neighbors.size or start + chunk_size >= n_nodes:
            current_edges = sources.ravel(), neighbors.ravel(), scores.ravel()
            neighbors, scores = _top_candidates(
                *map(np.concatenate, zip(current_edges, *candidates, strict=True)),
                old_neighbors.shape,
            )
            candidates, n_candidates = [], 0
    return {
        **{name: nodes[name] for name in SHARD_KEYS},
        "node": np.arange(n_nodes, dtype=np.int32),
        "neighbors": RaggedArray.of_sizes(
            neighbors.ravel().astype(np.int32), np.full(n_nodes, degree)
        ).to_lists(),
        "n_new": (neighbors[:, :, None] != old_neighbors[:, None, :])
        .all(axis=2)
        .sum(axis=1, dtype=np.int32),
    }


def _top_candidates(
    sources: np.ndarray,
    candidates: np.ndarray,
    scores: np.ndarray,
    shape: tuple[int, int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's top candidates and their scores, excluding duplicates and self-loops."""
    n_nodes, degree = shape
    edge_keys = sources * n_nodes + candidates
    order = np.argsort(edge_keys)
    distinct = order[
        (np.diff(edge_keys[order], prepend=-1) != 0) & (sources != candidates)[order]
    ]
    by_score = distinct[np.argsort(-scores[distinct])]
    ranked = np.sort(sources[by_score] << 32 | np.arange(len(by_score)))
    offsets = np.searchsorted(ranked, np.arange(n_nodes) << 32)
    best = by_score[ranked[offsets[:, None] + np.arange(degree)] & 0xFFFFFFFF]
    return candidates[best], scores[best]


def _search_shard(n_hits: int, min_recall: float, tile: pa.RecordBatch) -> Columns:
    """Search one shard for a block of queries, then rerank each query's final beam by exact score."""
    queries = tile.filter(tile["query_id"].is_valid()).sort_by("vector")
    if len(queries) in (0, len(tile)):
        return dict.fromkeys(["query_id", "digest", "first_id", "score"], [])
    nodes, neighbors, reverse_neighbors = _unpack_shard(tile)
    vectors = unpack_vectors(nodes)
    first_ids = nodes["first_id"].to_numpy()
    long_range_offsets = 1 + np.arange(N_LONG_RANGE_LINKS) ** 2 * len(nodes) // (
        N_LONG_RANGE_LINKS**2 + 1
    )
    links = np.hstack(
        [
            neighbors,
            reverse_neighbors,
            (np.arange(len(nodes))[:, None] + long_range_offsets) % len(nodes),
        ]
    )
    points, hits = _scale_to_float32(vectors), []
    sample_queries = unpack_vectors(
        queries.take(
            np.unique(np.arange(N_TRIAL_QUERIES) * len(queries) // N_TRIAL_QUERIES)
        )
    )
    beam = _tune_beam_width(
        _scale_to_float32(sample_queries, axis=1),
        points,
        links,
        min(n_hits, len(nodes)),
        min_recall,
    )

    chunk_size = max(
        1, CHUNK_COMPONENTS // max(beam * vectors.shape[1], len(nodes) // 8)
    )
    for start in range(0, len(queries), chunk_size):
        query_vectors = unpack_vectors(queries[start : start + chunk_size])
        hit_nodes = greedy_search(
            _scale_to_float32(query_vectors, axis=1), points, links, beam
        )
        with np.errstate(over="ignore", invalid="ignore"):
            # cumsum fixes the summation order, so scores are reproducible across processors.
            scores = (vectors[hit_nodes] * query_vectors[:, None]).cumsum(axis=2)[
                :, :, -1
            ]
        best = np.lexsort((first_ids[hit_nodes], -scores))[:, :n_hits]
        rows = np.indices(best.shape)[0]
        hits.append(
            (
                start + rows.ravel(),
                hit_nodes[rows, best].ravel(),
                scores[rows, best].ravel(),
            )
        )
    rows, hit_nodes, scores = map(np.concatenate, zip(*hits, strict=True))
    id_columns = {name: nodes[name].take(hit_nodes) for name in ("digest", "first_id")}
    return {"query_id": queries["query_id"].take(rows), **id_columns, "score": scores}


def _tune_beam_width(
    sample_queries: np.ndarray,
    points: np.ndarray,
    links: np.ndarray,
    n_hits: int,
    min_recall: float,
) -> int:
    """Widen the beam until the sample queries reach ``min_recall`` against brute force.

    Clustered vectors need a narrow beam, while vectors spread over many dimensions need a wide one.
    """
    scores = sample_queries @ points.T
    beam = 2 * n_hits
    is_nearest = scores >= np.partition(scores, -n_hits)[:, [-n_hits]]
    while beam < len(points):
        n_found = np.take_along_axis(
            is_nearest, greedy_search(sample_queries, points, links, beam), axis=1
        ).sum(axis=1)
        if np.minimum(n_found, n_hits).mean() >= min_recall * n_hits:
            break
        beam += beam // 2
    return beam


def greedy_search(
    queries: np.ndarray, points: np.ndarray, links: np.ndarray, beam: int
) -> np.ndarray:
    """Return each query's best ``beam`` visited nodes, following ``links`` until all of them have been expanded."""
    beam = min(beam, len(points))
    query_indices = np.arange(len(queries))
    rows, best = np.indices((len(queries), beam))
    scores = _scores(queries, points, rows.ravel(), best.ravel()).reshape(best.shape)
    is_open = np.ones(best.shape, bool)
    visited = np.zeros((len(queries), len(points)), bool)
    visited[:, :beam] = True
    while len(active := query_indices[is_open.any(axis=1)]):
        row = active[:, None]
        to_expand = np.argsort(
            np.where(is_open[active], -scores[active], np.inf), axis=1
        )[:, :STRIDE]
        is_open[row, to_expand] = False
        candidates = np.sort(
            links[best[row, to_expand]].reshape(len(active), -1), axis=1
        )
        is_new = ~visited[row, candidates] & (
            np.diff(candidates, axis=1, prepend=-1) != 0
        )
        visited[row, candidates] = True
        candidate_scores = np.full(candidates.shape, -np.inf, np.float32)
        candidate_scores[is_new] = _scores(
            queries, points, np.repeat(active, is_new.sum(axis=1)), candidates[is_new]
        )

        top_indices = np.argpartition(
            -np.hstack([scores[active], candidate_scores]), beam - 1, axis=1
        )[:, :beam]
        for state, additions in (
            (best, candidates),
            (scores, candidate_scores),
            (is_open, is_new),
        ):
            state[active] = np.take_along_axis(
                np.hstack([state[active], additions]), top_indices, axis=1
            )
    return best


def _nearest_members(hits: DataFrame, members: Checkpoint, k: int) -> DataFrame:
    """Expand each query's top nodes into member rows. Ties go to smaller ids, so ``k + 1`` ids per node suffice."""
    top_hits = members.derive(
        top_n_per_group(hits, "query_id", "score DESC, first_id, digest", k + 1).drop(
            "rank"
        )
    )
    first_members = top_n_per_group(members.frame.distinct(), "digest", "vec_id", k + 1)
    duplicate_ids = (
        first_members.groupBy("digest")
        .agg(F.expr("collect_list(vec_id) AS ids"))
        .where("size(ids) > 1")
    )
    candidates = join_lookup(top_hits, duplicate_ids, ["digest"], "left").selectExpr(
        "query_id", "explode(coalesce(ids, array(first_id))) AS vec_id", "score"
    )
    non_self_matches = candidates.where("vec_id <> query_id").repartition("query_id")
    scored = non_self_matches.groupBy("query_id", "vec_id").agg(
        F.expr("max(score) AS score")
    )
    return top_n_per_group(scored, "query_id", "score DESC, vec_id", k).select(
        "query_id", "rank", "vec_id", "score"
    )
