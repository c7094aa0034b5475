"""Map new clusterings onto existing labels so that cluster ids stay stable across runs."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coterie.operators.joins import join_lookup, union_by_name
from coterie.operators.packing import first_at_every_resource
from coterie.sources.checkpoints import checkpoint

STATUS_EXPR = "CASE WHEN old_cluster IS NULL THEN 'new' WHEN old_cluster = cluster_id THEN 'stayed' ELSE 'moved' END"


def carry_over_labels(
    assignments: DataFrame, old_clustering: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(vertex_id, old_cluster, inherited_id, cluster_id, status)`` for the clusterings in ``assignments``.

    A new cluster inherits an old cluster's label if the two are each other's best match by vertex overlap. Ties are
    broken by the smallest shared vertex id. Every other cluster gets a label that ``old_clustering`` does not use.
    Rows containing nulls are dropped, and duplicate vertices are deduplicated by keeping the smallest label.
    """
    labels = (
        assignments.dropna()
        .groupBy(*by, "vertex_id")
        .agg(expr("min(cluster_id) AS label"))
    )
    members = checkpoint(
        labels.join(
            old_clustering.selectExpr("vertex_id", "cluster_id AS old_cluster"),
            "vertex_id",
            "left",
        )
    )
    overlaps = (
        members.frame.where("old_cluster IS NOT NULL")
        .groupBy(*by, "label", "old_cluster")
        .agg(expr("-count(1) AS position"), expr("min(vertex_id) AS first_shared"))
        .select(*by, "position", "first_shared", "label", "old_cluster")
    )
    match_keys = [
        "struct(true AS is_new, label AS id)",
        "struct(false AS is_new, old_cluster AS id)",
    ]
    label_mapping = checkpoint(
        union_by_name(
            [
                members.frame.select(*by, "label"),
                first_at_every_resource(overlaps, match_keys, by),
            ]
        )
        .groupBy(*by, "label")
        .agg(expr("max(old_cluster) AS inherited_id"))
    )
    new_label_expr = _unused_label_expr(
        label_mapping.frame.where("inherited_id IS NULL"), old_clustering
    )
    return (
        join_lookup(members, label_mapping, [*by, "label"])
        .selectExpr(
            *by,
            "vertex_id",
            "old_cluster",
            "inherited_id",
            f"coalesce(inherited_id, {new_label_expr}) AS cluster_id",
        )
        .selectExpr("*", f"{STATUS_EXPR} AS status")
    )


def _unused_label_expr(clusters: DataFrame, old_clustering: DataFrame) -> str:
    """Build an expression that maps each ``label`` to one that ``old_clustering`` does not use.

    The hash is injective on 64-bit integers, so labels stay distinct. Only a collision with an old label needs a retry.
    """
    existing_labels = old_clustering.select("cluster_id").distinct()
    hash_exprs = (f"xxhash64({attempt}, label)" for attempt in count())
    return next(
        h
        for h in hash_exprs
        if clusters.selectExpr(f"{h} AS cluster_id")
        .join(existing_labels, "cluster_id")
        .isEmpty()
    )
