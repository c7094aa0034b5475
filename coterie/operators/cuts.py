"""Count the cut edges of several clusterings, each stored as a column of one vertex table."""

from collections.abc import Sequence
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from coterie.functions.arithmetic import total
from coterie.functions.batch_lists import count_cuts, labelled_edges
from coterie.functions.parcels import shuffle_by_key
from coterie.operators.adjacency import Adjacency
from coterie.operators.edges import edge_ends
from coterie.operators.graph import Graph
from coterie.operators.joins import KeyProfile
from coterie.sources.checkpoints import Checkpoint, checkpoint

FINGERPRINT_BITS = 6
TAG_MASK = (1 << FINGERPRINT_BITS) - 1
FINGERPRINTS_PER_COLUMN = 10

# With fewer label columns, shuffling full labels costs no more than fingerprints plus the verification join.
MIN_LABELS_FOR_FINGERPRINTS = 5

# Above this fraction of intra-cluster edges, shuffling labels for verification outweighs the fingerprint savings.
MAX_INSIDE_SHARE = 0.25
EDGE_SAMPLE_SIZE = 2000


def count_cut_edges(
    graph: Graph, labels: DataFrame, label_cols: Sequence[str]
) -> DataFrame:
    """Return ``(n_edges, position, pos_across)`` rows that sum to the edge and cut counts of each label column."""
    label_table = graph.keys.sized(
        labels.select(*graph.scope, "vertex_id", *label_cols)
    )
    if (
        graph.adjacency
        and len(label_cols) >= MIN_LABELS_FOR_FINGERPRINTS
        and _is_majority_cut(graph, label_table, label_cols)
    ):
        return _count_cuts_by_fingerprint(graph, label_table, label_cols)
    if graph.adjacency and [
        dtype for _, dtype in labels.select(*label_cols).dtypes
    ] == ["bigint"]:
        return _count_cuts_batched(
            graph.adjacency, label_table.frame.toDF("vertex_id", "cluster_id")
        )
    cut_exprs = [f"count_if(src_{column} <> dst_{column})" for column in label_cols]
    return _aggregate_cut_counts(
        graph.attach(label_table), graph.scope, "count(1)", cut_exprs
    )


def _count_cuts_batched(adjacency: Adjacency, clustering: DataFrame) -> DataFrame:
    map_fn = partial(labelled_edges, list(adjacency.keys.hot().shards))
    n_partitions = adjacency.keys.n_partitions(clustering.sparkSession)
    counts = shuffle_by_key(
        adjacency.join(clustering.dropna()),
        map_fn,
        count_cuts,
        "n_edges BIGINT, pos_across BIGINT",
        n_partitions,
    )
    return _aggregate_cut_counts(counts, (), total("n_edges"), [total("pos_across")])


def _is_majority_cut(
    graph: Graph, label_table: Checkpoint, label_cols: Sequence[str]
) -> bool:
    """Estimate from a sample whether most edges are cut. This only selects the join strategy, never the result."""
    sample = checkpoint(
        graph.edges.sample(
            EDGE_SAMPLE_SIZE / max(graph.size.n_edges, EDGE_SAMPLE_SIZE), seed=0
        )
    )
    profile = KeyProfile.even(sample.frame.sparkSession, 2 * sample.n_rows)
    labels = checkpoint(
        profile.join(
            label_table.frame, edge_ends(sample.frame), ["vertex_id"], "left_semi"
        )
    )
    n_intra_cluster_expr = " + ".join(
        f"count_if(src_{column} = dst_{column})" for column in label_cols
    )
    (n_intra_cluster,) = (
        Graph(sample.frame, profile)
        .attach(labels)
        .selectExpr(n_intra_cluster_expr)
        .first()
    )
    return n_intra_cluster <= MAX_INSIDE_SHARE * sample.n_rows * len(label_cols)


def _count_cuts_by_fingerprint(
    graph: Graph, label_table: Checkpoint, label_cols: Sequence[str]
) -> DataFrame:
    """Count cut edges by shuffling a fingerprint (a few hash bits) of each label instead of the full label.

    If the endpoints' fingerprints differ, the edge is cut. If they match, a second join compares the full
    labels to rule out a hash collision.
    """
    packed_exprs = (
        " | ".join(
            f"shiftleft({_fingerprint_expr(f'dst_{column}')}, {FINGERPRINT_BITS * slot})"
            for slot, column in enumerate(batch)
        )
        for batch in batched(label_cols, FINGERPRINTS_PER_COLUMN)
    )
    fingerprinted = graph.attach_dst(label_table).selectExpr(
        "src",
        "dst",
        *(f"{packed} AS tags_{i}" for i, packed in enumerate(packed_exprs)),
    )
    match_conditions = [
        f"{_unpack_fingerprint_expr(position)} = {_fingerprint_expr(f'src_{column}')}"
        for position, column in enumerate(label_cols)
    ]
    candidate_labels = (
        expr(f"IF({condition}, src_{column}, NULL) AS src_{column}")
        for condition, column in zip(match_conditions, label_cols)
    )
    # From here on, src is only needed to distinguish a hub's edges when they are salted.
    hot_keys = graph.keys.hot()
    salt_source_cols = (
        [when(hot_keys.contains("dst"), expr("src")).alias("src")] if hot_keys else []
    )
    candidate_edges = (
        graph.attach_end(fingerprinted, label_table, "src")
        .where(" OR ".join(match_conditions))
        .select("dst", *salt_source_cols, *candidate_labels)
    )
    n_edges_expr = f"{graph.size.n_edges}L"
    cut_exprs = [
        f"{n_edges_expr} - count_if(src_{column} = dst_{column})"
        for column in label_cols
    ]
    return _aggregate_cut_counts(
        graph.attach_end(candidate_edges, label_table, "dst"),
        (),
        n_edges_expr,
        cut_exprs,
    )


def _fingerprint_expr(label: str) -> str:
    return f"(hash({label}) & {TAG_MASK}L)"


def _unpack_fingerprint_expr(position: int) -> str:
    column_index, slot = divmod(position, FINGERPRINTS_PER_COLUMN)
    return f"(shiftright(tags_{column_index}, {FINGERPRINT_BITS * slot}) & {TAG_MASK})"


def _aggregate_cut_counts(
    edges: DataFrame, scope: Sequence[str], n_edges_expr: str, cut_exprs: Sequence[str]
) -> DataFrame:
    return (
        edges.groupBy(*scope)
        .agg(
            expr(f"{n_edges_expr} AS n_edges"),
            expr(f"array({', '.join(cut_exprs)}) AS cuts"),
        )
        .selectExpr(*scope, "n_edges", "posexplode(cuts) AS (position, pos_across)")
    )
