"""Jobs that build and update stored graphs and solutions."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from coterie.functions.arithmetic import total
from coterie.operators.changes import compute_pivot_label_updates
from coterie.operators.clusterings import align_clustering_to_graph
from coterie.operators.edges import deduplicate_edges
from coterie.operators.graph import Graph
from coterie.operators.moves import propose_moves
from coterie.operators.submissions import (
    repair_clusterings,
    repair_matchings,
    get_submission_names,
)
from coterie.operators.verify import check_clustering, require_valid, verify_matching
from coterie.sources.tables import CLUSTERING_SCHEMA, write_table
from coterie.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


class SimpleGraphTable(NamedTuple):
    """The stored edges ``(src, dst, n_rows, both_directions)`` and the counts of dropped rows."""

    edges: DataFrame
    n_null_rows: int
    n_loops: int


def write_simple_graph(raw_edges: DataFrame, path: str) -> SimpleGraphTable:
    """Deduplicate raw edges into a new table, counting dropped null-endpoint and self-loop rows in the same pass."""
    quality_metrics = Observation()
    deduplicated = deduplicate_edges(raw_edges).observe(
        quality_metrics,
        expr(f"{total('IF(src IS NULL, n_rows, 0)')} AS n_null_rows"),
        expr(f"{total('IF(src = dst, n_rows, 0)')} AS n_loops"),
    )
    table = SimpleGraphTable(
        write_table(deduplicated.where("src <> dst"), path), **quality_metrics.get
    )
    log.info(
        "left out %d rows with a null end and %d loops",
        table.n_null_rows,
        table.n_loops,
    )
    return table


def get_clustering_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned clustering table at ``path``, keyed by ``vertex_id``."""
    return VersionedTable(spark, path, CLUSTERING_SCHEMA, keys=["vertex_id"])


def compute_sweep_labels(graph: Graph, table: VersionedTable) -> DataFrame:
    """Run one standard sweep on a stored clustering and return every vertex's label, ready to upsert."""
    proposals = propose_moves(*align_clustering_to_graph(graph, table.read()))
    return proposals.selectExpr("vertex_id", "target_id AS cluster_id")


def upsert_labels(table: VersionedTable, labels: DataFrame) -> DataFrame:
    """Upsert labels into a stored clustering, and return all its rows with their ``outcome``."""
    changes = table.merge(labels).selectExpr(
        "vertex_id", "IF(old IS NULL, 'inserted', 'updated') AS outcome"
    )
    return (
        table.read().join(changes, "vertex_id", "left").fillna({"outcome": "unchanged"})
    )


def update_pivot_clustering(
    table: VersionedTable, snapshot: Graph, edge_changes: DataFrame, seed: int = 0
) -> DataFrame:
    """Incrementally update the stored one-round clustering of ``snapshot`` from edge changes.

    Returns ``(vertex_id, old_cluster, new_cluster)`` for the assignments that changed.
    """
    label_changes = table.merge(
        compute_pivot_label_updates(snapshot, edge_changes, seed)
    )
    return label_changes.selectExpr(
        "vertex_id", "old.cluster_id AS old_cluster", "new.cluster_id AS new_cluster"
    )


def write_repaired_clusterings(
    graph: Graph, submissions: DataFrame, path: str
) -> DataFrame:
    """Repair submitted clusterings, write them to a new table, and validate the written output."""
    repaired = write_table(repair_clusterings(graph, submissions), path)
    require_valid(check_clustering(graph, repaired, get_submission_names(submissions)))
    return repaired


def write_repaired_matchings(
    graph: Graph, submissions: DataFrame, path: str
) -> DataFrame:
    """Repair and extend submitted matchings, write them to a new table, and validate the written output."""
    repaired = write_table(repair_matchings(graph, submissions), path)
    require_valid(verify_matching(graph, repaired, get_submission_names(submissions)))
    return repaired
