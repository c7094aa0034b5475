"""Cluster near-duplicate embeddings with an epsilon grid order join (Böhm, Braunmüller, Krebs and Kriegel 2001).

Unit vectors with cosine similarity of at least ``c`` are within ``epsilon = sqrt(2 - 2c)`` of each other, and remain
so when projected onto the leading principal axes. Vectors are sorted by their cell in a grid of width epsilon. Two
intervals of that order are joined by recursive splitting, and pruned once their bounding boxes are more than epsilon
apart. The first levels run as Spark joins on the bounding boxes only, down to pairs of *tiles* of a few megabytes.
Only those candidate pairs are shuffled. Splitting then continues within each task, down to a few hundred vectors.

The result is exact. Pruning efficiency depends on how much of the variance the leading axes explain.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coterie.functions.arithmetic import total
from coterie.llm.arrays import RaggedArray, utf8_bytes
from coterie.llm.frames import Columns, map_tiles
from coterie.llm.vectors import (
    downcast_if_lossless,
    pack_vectors,
    normalize_vectors,
    unpack_vectors,
)
from coterie.operators.components import connected_components, smallest_reachable
from coterie.operators.graph import Graph
from coterie.operators.joins import join_unskewed, join_lookup, union_by_name
from coterie.session import get_shuffle_partitions
from coterie.sources.checkpoints import Checkpoint, checkpoint

MIN_COSINE = 0.98
N_AXES = 8

# A tile is replicated once per neighboring tile, so larger tiles reduce shuffle volume.
TILE_COMPONENTS = 1 << 22

# Number of rows (blocks) used to store one tile.
BLOCKS_PER_TILE = 32

# Each Spark join splits an interval into 2 ** SPLIT_BITS parts. Tasks then bisect it down to LEAF_ROWS rows.
SPLIT_BITS = 4
LEAF_ROWS = 256

# Added to epsilon so that rounding error in the projection cannot prune a valid pair.
ROUNDING_MARGIN = 1e-6

# Vectors are only compared within the same space, i.e. the same label and dimension.
SPACE_KEYS = ["label", "width"]
BOUNDING_BOX_COLUMNS = [
    f"{side}_{axis}" for side in ("low", "high") for axis in range(N_AXES)
]
PAYLOAD_COLUMNS = ["ids", "digests", "weights", "components"]
BLOCK_SCHEMA = f"""label STRING, width INT, task INT, position INT, block_no INT,
    {", ".join(f"{name} DOUBLE" for name in BOUNDING_BOX_COLUMNS)}, {", ".join(f"{name} BINARY" for name in PAYLOAD_COLUMNS)}"""
MATCH_SCHEMA = (
    "label STRING, first_id BIGINT, digest BINARY, n_others BIGINT, root_id BIGINT"
)


def similar_vector_groups(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    tile_components: int = TILE_COMPONENTS,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each row of ``(vec_id, embedding, label)``.

    Two rows are linked if they have the same label and dimension and a cosine similarity of at least ``min_cosine``,
    computed in double precision. Each group is a connected component of these links. Its ``component_id`` is its
    smallest id, and the row with that id is marked ``kept``.

    A row has no links if its id or label is null, or if its vector is null, empty, zero or contains a null or
    non-finite value. A row with a null id gets a null ``component_id`` and is kept. Duplicate rows are linked to each
    other, and rows that share an id belong to the same group. Other columns are ignored, and empty input returns no
    rows. ``tile_components`` bounds per-task memory and does not affect the result.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("the cosine must be above 0 and at most 1")
    epsilon = math.sqrt(2 - 2 * min_cosine) + ROUNDING_MARGIN
    embedding_col = F.when(
        F.expr("vec_id IS NOT NULL AND label IS NOT NULL"),
        F.col("embedding").cast("array<double>"),
    )
    packed_df = pack_vectors(
        vectors.select(
            F.col("vec_id").cast("long"),
            F.col("label").cast("string"),
            embedding_col.alias("embedding"),
        )
    )
    metadata = checkpoint(
        packed_df.drop("vector"),
        usual_width="mode(IF(digest IS NULL, NULL, width), true)",
        n_components=total("width"),
    )
    valid_df = packed_df.where("vector IS NOT NULL")
    axes = _principal_axes(valid_df, metadata.totals["usual_width"] or 1)

    # Deduplicate identical vectors into one weighted row, so each is compared once however often it occurs.
    distinct_df = valid_df.groupBy(*SPACE_KEYS, "digest", "vector").agg(
        F.expr("min(vec_id) AS first_id"), F.expr("count(1) AS weight")
    )
    blocks = _grid_ordered_blocks(
        distinct_df, axes, epsilon, tile_components, metadata.totals["n_components"]
    )
    pairs_df = _candidate_tile_pairs(blocks, epsilon)
    pair_tiles = blocks.derive(
        pairs_df.selectExpr("*", "explode(array_distinct(array(a_id, b_id))) AS tile")
    )
    pair_blocks_df = join_unskewed(
        blocks.frame.select(*SPACE_KEYS, "tile", "block_no", *PAYLOAD_COLUMNS),
        pair_tiles,
        ["tile"],
    )
    join_fn = partial(_join_tiles, axes, epsilon, min_cosine)
    matches_df = metadata.derive(
        map_tiles(
            pair_blocks_df, ["a_id", "b_id"], join_fn, MATCH_SCHEMA, pair_tiles.n_rows
        )
    ).frame

    link_counts_df = matches_df.groupBy("label", "digest", "first_id").agg(
        F.expr("sum(n_others) AS n_links")
    )
    vertices = metadata.derive(
        join_lookup(metadata, link_counts_df, ["label", "digest"], "left").drop(
            "label", "width", "digest"
        )
    )
    duplicate_edges_df = vertices.frame.selectExpr("first_id AS src", "vec_id AS dst")
    edges = vertices.derive(
        union_by_name(
            [
                duplicate_edges_df,
                matches_df.selectExpr("root_id AS src", "first_id AS dst"),
            ]
        ).where("src <> dst")
    )
    components = edges.derive(
        connected_components(Graph.of(edges)).selectExpr(
            "vertex_id AS vec_id", "component_id"
        )
    )
    return (
        join_unskewed(vertices.frame, components, ["vec_id"], "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .selectExpr("*", "vec_id <=> component_id AS kept")
    )


def _principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Return the leading eigenvectors, as columns, of the covariance of the normalized vectors of dimension ``width``."""

    def accumulate_moments(batches):
        moments = np.zeros((width + 1, width + 1))
        for batch in filter(len, batches):
            augmented = np.column_stack(
                [normalize_vectors(unpack_vectors(batch)), np.ones(len(batch))]
            )
            moments += augmented.T @ augmented
        if moments.any():
            yield pa.record_batch(
                {"cell": np.arange(moments.size), "moment": moments.ravel()}
            )

    same_width_df = vectors.where(f"width = {width}").select("width", "vector")
    partial_moments_df = same_width_df.mapInArrow(
        accumulate_moments, "cell BIGINT, moment DOUBLE"
    )
    cells, sums = partial_moments_df.groupBy("cell").sum("moment").toArrow().columns
    moments = np.zeros((width + 1, width + 1))
    moments.flat[cells.to_numpy()] = sums.to_numpy()
    moments /= max(moments[-1, -1], 1)
    _, eigenvectors = np.linalg.eigh(
        moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    )
    return np.pad(eigenvectors[:, ::-1], [(0, 0), (0, N_AXES)])[:, :N_AXES].copy()


def _project(unit_vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Project vectors onto the axes. A dimension mismatch weakens pruning but never increases distances."""
    n_shared_dims = min(unit_vectors.shape[1], len(axes))
    return unit_vectors[:, :n_shared_dims] @ axes[:n_shared_dims]


def _grid_ordered_blocks(
    distinct_df: DataFrame,
    axes: np.ndarray,
    epsilon: float,
    tile_components: int,
    n_components: int,
) -> Checkpoint:
    """Sort vectors in grid order and pack them into one row per block, with its bounding box and ``tile`` id.

    Tile ids increase in grid order, so tiles whose ids share a bit prefix form a contiguous interval.
    """

    def compute_grid_cells(widths, vectors):
        batch = pa.record_batch({"width": widths, "vector": vectors})
        cells = np.zeros((len(widths), N_AXES), np.int32)
        for width in widths.unique():
            width_mask = widths.to_numpy() == width.as_py()
            cells[width_mask] = (
                _project(
                    normalize_vectors(unpack_vectors(batch.filter(width_mask))), axes
                )
                // epsilon
            )
        return RaggedArray(cells.ravel(), np.arange(len(batch) + 1) * N_AXES).to_lists()

    def pack_blocks(batches):
        position, block_no, previous_space = -1, 0, None
        for block in _split_into_blocks(batches, tile_components // BLOCKS_PER_TILE):
            space = block[:1].select(SPACE_KEYS)
            block_no = (
                (block_no + 1) % BLOCKS_PER_TILE if space == previous_space else 0
            )
            position = position + (block_no == 0)
            previous_space = space
            vectors = unpack_vectors(block)
            points = _project(normalize_vectors(vectors), axes)
            bounds = np.concatenate([points.min(axis=0), points.max(axis=0)])
            metadata = (
                block["first_id"].to_numpy(),
                utf8_bytes(block["digest"]).values,
                block["weight"].to_numpy(),
            )
            columns = {name: block[name][:1] for name in (*SPACE_KEYS, "task")}
            columns |= {
                "position": np.int32([position]),
                "block_no": np.int32([block_no]),
            }
            columns |= {
                name: [value]
                for name, value in zip(BOUNDING_BOX_COLUMNS, bounds, strict=True)
            }
            payload = zip(
                PAYLOAD_COLUMNS, (*metadata, downcast_if_lossless(vectors)), strict=True
            )
            yield pa.record_batch(
                columns | {name: [values.tobytes()] for name, values in payload}
            )

    # Tiles cannot span partitions, so use no more partitions than needed to keep the cluster busy.
    spark = distinct_df.sparkSession
    sort_keys = [*SPACE_KEYS, "cells", "first_id"]
    n_full_tiles = n_components // tile_components
    n_partitions = min(
        max(spark.sparkContext.defaultParallelism, n_full_tiles),
        get_shuffle_partitions(spark),
    )
    cells_df = distinct_df.withColumn(
        "cells", F.arrow_udf(compute_grid_cells, "ARRAY<INT>")("width", "vector")
    )
    sorted_df = cells_df.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    packed_df = (
        sorted_df.drop("cells")
        .withColumn("task", F.spark_partition_id())
        .mapInArrow(pack_blocks, BLOCK_SCHEMA)
    )
    blocks = checkpoint(
        packed_df,
        **{name: f"coalesce(max({name}), 0)" for name in ("task", "position")},
    )
    return blocks.select(
        "*",
        f"shiftleft(bigint(task), {blocks.totals['position'].bit_length()}) + position AS tile",
    )


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], n_components: int
) -> Iterator[pa.RecordBatch]:
    """Split sorted rows into blocks, starting a new one when the space changes or the current block is full."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        labels, widths = (
            rows["label"].dictionary_encode().indices.to_numpy(),
            rows["width"].to_numpy(),
        )
        space_ranges = pairwise(
            [0, *(1 + np.flatnonzero(np.diff(labels) | np.diff(widths))), len(rows)]
        )
        offsets = [
            offset
            for start, end in space_ranges
            for offset in range(start, end, max(1, n_components // widths[start]))
        ]
        yield from (rows[start:end] for start, end in pairwise(offsets))
        pending = [rows[offsets[-1] :]]
    yield from pending


def _candidate_tile_pairs(blocks: Checkpoint, epsilon: float) -> DataFrame:
    """Return ``(a_id, b_id)`` for each pair of tiles in the same space whose bounding boxes are within epsilon."""
    n_bits = max(
        1, blocks.totals["position"].bit_length() + blocks.totals["task"].bit_length()
    )
    bounds = [
        F.expr(f"{'min' if name.startswith('low') else 'max'}({name})").alias(name)
        for name in BOUNDING_BOX_COLUMNS
    ]
    squared_gaps = (
        f"pow(greatest(a.low_{n} - b.high_{n}, b.low_{n} - a.high_{n}, 0), 2)"
        for n in range(N_AXES)
    )
    within_epsilon = f"a_id <= b_id AND {' + '.join(squared_gaps)} <= {epsilon**2!r}D"

    pairs_df = (
        blocks.frame.select(*SPACE_KEYS)
        .distinct()
        .selectExpr("*", "0L AS a_id", "0L AS b_id")
    )
    for shift in reversed(range(0, n_bits, SPLIT_BITS)):
        grouped = blocks.frame.groupBy(
            *SPACE_KEYS, F.expr(f"shiftright(tile, {shift}) AS id")
        )
        intervals = blocks.derive(grouped.agg(F.struct(*bounds).alias("box")))
        for side in "ab":
            children = intervals.select(
                *SPACE_KEYS,
                f"id DIV {1 << SPLIT_BITS} AS whole",
                f"id AS {side}_id",
                f"box AS {side}",
            )
            pairs_df = join_unskewed(
                pairs_df.withColumnRenamed(f"{side}_id", "whole"),
                children,
                [*SPACE_KEYS, "whole"],
            ).drop("whole")
        pairs_df = (
            pairs_df.where(within_epsilon)
            .drop("a", "b")
            .repartition(*SPACE_KEYS, "a_id", "b_id")
        )
    return pairs_df.drop(*SPACE_KEYS)


class _Vectors(NamedTuple):
    ids: np.ndarray
    digests: np.ndarray
    weights: np.ndarray
    units: np.ndarray

    @classmethod
    def unpack(cls, blocks: pa.RecordBatch) -> Self:
        ids, digests, weights, components = (
            utf8_bytes(blocks[name]) for name in PAYLOAD_COLUMNS
        )
        unit_vectors = np.empty((len(ids.values) // 8, blocks["width"][0].as_py()))
        for block_index, chunk in enumerate(
            np.split(unit_vectors, ids.offsets[1:-1] // 8)
        ):
            packed = components.item(block_index)
            chunk[:] = normalize_vectors(
                packed.view(f"<f{len(packed) // chunk.size}")
                .reshape(chunk.shape)
                .astype(np.float64)
            )
        digests = digests.values.reshape(len(unit_vectors), -1)
        return cls(
            ids.values.view(np.int64),
            digests,
            weights.values.view(np.int64),
            unit_vectors,
        )


def _join_tiles(
    axes: np.ndarray, epsilon: float, min_cosine: float, blocks: pa.RecordBatch
) -> Columns:
    """Return the link count and local component root of each vector that has a link within a pair of tiles.

    When a tile is joined with itself, links between exact duplicates of a vector are also counted.
    """
    blocks = blocks.sort_by([("tile", "ascending"), ("block_no", "ascending")])
    ids, digests, weights, unit_vectors = _Vectors.unpack(blocks)
    a_size = (
        utf8_bytes(blocks["ids"])
        .sizes[blocks["tile"].to_numpy() == blocks["a_id"].to_numpy()]
        .sum()
        // 8
    )
    is_self_join = a_size == len(ids)
    b_start = 0 if is_self_join else a_size
    points = _project(unit_vectors, axes)

    link_counts = (weights - 1) * is_self_join
    roots = np.arange(len(ids))
    for rows, b_slice in candidate_interval_pairs(
        points[:a_size], points[b_start:], epsilon, is_self_join
    ):
        columns = slice(b_start + b_slice.start, b_start + b_slice.stop)
        is_linked = unit_vectors[rows] @ unit_vectors[columns].T >= min_cosine
        if not is_linked.any():
            continue
        is_linked = np.triu(is_linked, 1 + rows.start - columns.start)
        link_counts[rows] += is_linked @ weights[columns]
        link_counts[columns] += weights[rows] @ is_linked
        src, dst = np.nonzero(is_linked & (roots[rows, None] != roots[columns]))
        if len(src):
            roots = smallest_reachable(roots[rows][src], roots[columns][dst], len(ids))[
                roots
            ]
    matched = np.flatnonzero(link_counts)
    return {
        "label": pa.repeat(blocks["label"][0], len(matched)),
        "first_id": ids[matched],
        "digest": [digest.tobytes() for digest in digests[matched]],
        "n_others": link_counts[matched],
        "root_id": ids[roots[matched]],
    }


def candidate_interval_pairs(
    a: np.ndarray, b: np.ndarray, epsilon: float, same: bool = False
) -> Iterator[tuple[slice, slice]]:
    """Yield pairs of short intervals of ``a`` and ``b`` that together cover all pairs of points within epsilon.

    Set ``same`` for a self-join to skip interval pairs that only mirror other pairs.
    """
    stack = [(0, len(a), 0, len(b))]
    while stack:
        a_start, a_end, b_start, b_end = stack.pop()
        left, right = a[a_start:a_end], b[b_start:b_end]
        gaps = np.maximum(
            left.min(axis=0) - right.max(axis=0), right.min(axis=0) - left.max(axis=0)
        ).clip(0)
        if (same and a_start >= b_end) or gaps @ gaps > epsilon**2:
            continue
        if max(len(left), len(right)) <= LEAF_ROWS:
            yield slice(a_start, a_end), slice(b_start, b_end)
        elif len(left) >= len(right):
            middle = (a_start + a_end) // 2
            stack += [
                (a_start, middle, b_start, b_end),
                (middle, a_end, b_start, b_end),
            ]
        else:
            middle = (b_start + b_end) // 2
            stack += [
                (a_start, a_end, b_start, middle),
                (a_start, a_end, middle, b_end),
            ]
