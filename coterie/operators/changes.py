"""Apply a change feed ``(change_id, changed_at, op, src, dst)`` to a simple graph.

The latest change to a vertex pair, ordered by timestamp and then change id, determines whether the edge
exists. Results are therefore unaffected by out-of-order or duplicate delivery.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coterie.functions.arithmetic import pair_count, total
from coterie.functions.ranking import rank
from coterie.operators.clusterings import cluster_sizes
from coterie.operators.edges import both_directions, canonicalize_edges, vertices
from coterie.operators.graph import Graph
from coterie.operators.joins import KeyProfile, join_lookup, union_by_name
from coterie.sources.checkpoints import Checkpoint, checkpoint

IS_VALID_CHANGE = (
    "coalesce(op IN ('add', 'remove') AND changed_at IS NOT NULL AND src <> dst, false)"
)


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return timestamped edge additions and removals, canonicalized to ``src < dst``. Supports streaming input."""
    return canonicalize_edges(changes.where(IS_VALID_CHANGE))


def filter_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that fail validation, unmodified. Supports streaming input."""
    return changes.where(f"NOT {IS_VALID_CHANGE}")


def get_latest_changes(changes: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest change per vertex pair as ``(src, dst, live, last_change_id)``. Supports streaming input."""
    return (
        filter_valid_changes(changes)
        .groupBy(*group_cols, "src", "dst")
        .agg(expr("max(struct(changed_at, change_id, op = 'add' AS live)) AS last"))
        .selectExpr(
            *group_cols, "src", "dst", "last.live", "last.change_id AS last_change_id"
        )
    )


def apply_edge_changes(snapshot: Graph, latest_changes: Checkpoint) -> DataFrame:
    """Merge the output of :func:`get_latest_changes` into the snapshot and return the resulting edges.

    If there are few changes, the snapshot is scanned but not shuffled.
    """
    join_keys = ["src", "dst"]
    unchanged_edges = join_lookup(
        snapshot.edges, latest_changes.select(*join_keys), join_keys, "left_anti"
    )
    return unchanged_edges.unionByName(
        latest_changes.frame.where("live").select(*join_keys)
    )


def compute_pivot_label_updates(
    snapshot: Graph, changes: DataFrame, seed: int = 0
) -> DataFrame:
    """Recompute one-round pivot labels for the endpoints of changed edges, as ``(vertex_id, cluster_id, deleted)``.

    A label depends only on the vertex's direct neighbours, so no other vertex is affected. A vertex
    with no remaining edges is marked ``deleted``.
    """
    latest_changes = checkpoint(get_latest_changes(changes))
    affected_vertices = checkpoint(vertices(latest_changes.frame))
    current_edges = apply_edge_changes(snapshot.ignoring_repeats(), latest_changes)
    profile = snapshot.ends.plus(KeyProfile.of(latest_changes, "src", "dst"))
    arcs = profile.for_table(affected_vertices.n_rows).join(
        both_directions(current_edges),
        affected_vertices.frame,
        ["vertex_id"],
        "left_semi",
    )
    return (
        union_by_name(
            [
                arcs.selectExpr(
                    "vertex_id", f"{rank(seed, 'neighbor_id')} AS neighbor"
                ),
                affected_vertices.frame,
            ]
        )
        .groupBy("vertex_id")
        .agg(expr("min(neighbor) AS neighbor"))
        .selectExpr(
            "vertex_id",
            f"least(neighbor, {rank(seed, 'vertex_id')}).id AS cluster_id",
            "neighbor IS NULL AS deleted",
        )
    )


def compute_daily_cost_history(
    snapshot: Graph, changes: DataFrame, clustering: DataFrame
) -> DataFrame:
    """``(change_day, n_edges, pos_across, neg_inside, disagreements)`` at the end of each day with a change.

    The clustering is taken as listed, and every unlisted vertex is alone. The graph is labelled once:
    each day only adds the pairs that it switched on or off to running totals over the calendar.
    """
    # Snapshot rows have a null change_day, which sorts before every other day.
    edge_states = union_by_name(
        [
            get_latest_changes(
                changes.selectExpr("*", "to_date(changed_at) AS change_day"),
                "change_day",
            ),
            snapshot.edges.selectExpr("src", "dst", "true AS live"),
        ]
    )
    was_live = "lag(live, 1, false) OVER (PARTITION BY src, dst ORDER BY change_day)"
    edge_deltas = edge_states.selectExpr(
        "change_day", "src", "dst", f"int(live) - int({was_live}) AS step"
    )
    cost_deltas = (
        Graph(
            edge_deltas,
            snapshot.ends.plus(KeyProfile.of(changes, "src", "dst")),
            table_rows=clustering.count(),
        )
        .attach(clustering, "left")
        .selectExpr(
            "change_day",
            "step",
            "IF(src_cluster_id = dst_cluster_id, step, 0) AS inside_step",
        )
    )
    cluster_pair_counts = cluster_sizes(clustering).selectExpr(
        f"{pair_count('cluster_size')} AS n_pairs"
    )

    def running_total(value: str) -> str:
        return f"sum({total(value)}) OVER (ORDER BY change_day)"

    return (
        union_by_name([cost_deltas, cluster_pair_counts])
        .groupBy("change_day")
        .agg(
            expr(f"{running_total('step')} AS n_edges"),
            expr(f"{running_total('step - inside_step')} AS pos_across"),
            expr(
                f"{running_total('n_pairs')} - {running_total('inside_step')} AS neg_inside"
            ),
        )
        .where("change_day IS NOT NULL")
        .selectExpr("*", "pos_across + neg_inside AS disagreements")
    )
