"""Streaming jobs that process edge change events.

Changes are processed however late they arrive, so there is no watermark and the state store keeps one small
row per changed pair. Use the RocksDB state store for long-running streams.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from coterie.functions.arithmetic import total
from coterie.operators.changes import (
    filter_valid_changes,
    get_latest_changes,
    filter_invalid_changes,
)
from coterie.operators.edges import (
    HUB_DEGREE_THRESHOLD,
    canonicalize_edges,
    degrees,
    edge_ends,
)
from coterie.operators.graph import Graph
from coterie.operators.joins import union_by_name
from coterie.operators.objective import label_edges
from coterie.sources.checkpoints import Checkpoint, checkpoint
from coterie.sources.tables import CHANGE_SCHEMA, EDGE_SCHEMA
from coterie.sources.versioned import VersionedTable
from coterie.streaming.job import StreamJob, create_batch_sink


class StreamingEdges(StreamJob):
    """Incrementally maintain a stored simple graph, initialized from the raw edges in ``snapshot``.

    The state store tracks the latest change per pair, so each micro-batch writes only the affected
    pairs and never reads the table.
    """

    def __init__(self, spark: SparkSession, job_dir: str, snapshot: DataFrame):
        super().__init__(spark, job_dir)
        self.edges = VersionedTable(
            spark,
            f"{job_dir}/edges",
            f"{EDGE_SCHEMA}, last_change_id BIGINT",
            ["src", "dst"],
        )
        if not self.edges.exists:
            initial_df = canonicalize_edges(snapshot.select("src", "dst"), simple=True)
            self.edges.replace(
                initial_df.selectExpr("*", "CAST(NULL AS BIGINT) AS last_change_id")
            )

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "edges": create_batch_sink(
                get_latest_changes(stream_df), self.take, "update"
            ),
            "rejected": self.append_sink(filter_invalid_changes(stream_df), "rejected"),
        }

    def take(self, latest_changes: Checkpoint, batch_id: int) -> None:
        """Upsert the latest change for each pair affected by a micro-batch."""
        if not self.edges.has_batch(batch_id):
            self.edges.upsert(
                latest_changes.frame.selectExpr("*", "NOT live AS deleted"),
                batch_id=batch_id,
            )

    def rejected(self) -> DataFrame:
        """Return all invalid changes, including duplicate deliveries."""
        return self.read_appended("rejected", CHANGE_SCHEMA)

    def result(self) -> DataFrame:
        """Return ``(src, dst, last_change_id)`` for the current edges."""
        return self.edges.read()


class StreamingDegrees(StreamingEdges):
    """Maintain a degree table alongside the edges. Degrees change only when an edge is actually added or removed."""

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        snapshot: DataFrame,
        max_degree: int = HUB_DEGREE_THRESHOLD,
    ):
        super().__init__(spark, job_dir, snapshot)
        self._max_degree = max_degree
        schema = (
            "vertex_id BIGINT, degree_before BIGINT, degree BIGINT, touched BOOLEAN"
        )
        self.degrees = VersionedTable(
            spark, f"{job_dir}/degrees", schema, ["vertex_id"]
        )
        if not self.degrees.exists:
            initial_df = degrees(self.edges.read())
            self.degrees.replace(
                initial_df.selectExpr(
                    "*", "degree AS degree_before", "false AS touched"
                )
            )

    def take(self, latest_changes: Checkpoint, batch_id: int) -> None:
        # Commit degrees first, so a retried batch that still needs to update them reads the edges
        # as they were before the batch.
        if not self.degrees.has_batch(batch_id):
            self.degrees.upsert(self._moved_degrees(latest_changes), batch_id=batch_id)
        super().take(latest_changes, batch_id)

    def _moved_degrees(self, latest_changes: Checkpoint) -> DataFrame:
        new_ends = edge_ends(latest_changes.frame, "int(live) AS step")
        old_ends = edge_ends(self.edges.read_keys(latest_changes), "-1 AS step")
        deltas = checkpoint(
            union_by_name([new_ends, old_ends])
            .groupBy("vertex_id")
            .agg(expr("sum(step) AS degree"))
        )
        return (
            union_by_name([self.degrees.read_keys(deltas), deltas.frame])
            .groupBy("vertex_id")
            .agg(
                expr(f"{total('degree_before')} AS degree_before"),
                expr("sum(degree) AS degree"),
            )
            .selectExpr("*", "true AS touched")
        )

    def result(self) -> DataFrame:
        """Return ``(vertex_id, degree_before, degree, is_hub)`` for the endpoints of all valid changes."""
        affected_df = self.degrees.read().where("touched").drop("touched")
        return affected_df.selectExpr(
            "*", f"degree > {int(self._max_degree)} AS is_hub"
        )


class DailyCutChanges(StreamJob):
    """Count the intra-cluster and inter-cluster changes for ``clustering``, per day and operation.

    Changes are deduplicated against a table of processed ids rather than with ``dropDuplicates``, whose state
    could never be expired and which would shuffle all duplicates of a change to one task.
    """

    def __init__(self, spark: SparkSession, job_dir: str, clustering: DataFrame):
        super().__init__(spark, job_dir)
        self._clustering = clustering
        self._n_labels = clustering.count()
        self.seen = VersionedTable(spark, f"{job_dir}/seen", "change_id BIGINT")
        schema = "change_day DATE, op STRING, n_inside BIGINT, n_across BIGINT"
        self.days = VersionedTable(spark, f"{job_dir}/days", schema)

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        columns = "change_id", "to_date(changed_at) AS change_day", "op", "src", "dst"
        return {
            "days": create_batch_sink(
                filter_valid_changes(stream_df).selectExpr(*columns), self.take
            )
        }

    def take(self, changes: Checkpoint, batch_id: int) -> None:
        """Add new changes to the daily totals. They are marked as seen only after the totals are committed."""
        if self.seen.has_batch(batch_id) or not changes.n_rows:
            return
        new_changes = checkpoint(self._unseen(changes))
        if not self.days.has_batch(batch_id):
            self.days.replace(self._totals_with(new_changes), batch_id=batch_id)
        self.seen.upsert(new_changes.frame, batch_id=batch_id)

    def _unseen(self, changes: Checkpoint) -> DataFrame:
        deduplicated_df = changes.frame.distinct()
        if not self.seen.exists:
            return deduplicated_df
        # Ids mostly increase over time, so this range filter lets Parquet skip most of the older ones.
        min_id, max_id = changes.frame.selectExpr(
            "min(change_id)", "max(change_id)"
        ).first()
        seen_ids_df = self.seen.read().where(
            f"change_id BETWEEN {min_id}L AND {max_id}L"
        )
        return deduplicated_df.join(seen_ids_df, "change_id", "left_anti")

    def _totals_with(self, changes: Checkpoint) -> DataFrame:
        labelled_df = label_edges(
            Graph.of(changes).for_table(self._n_labels), self._clustering
        )
        counts_df = labelled_df.selectExpr(
            "change_day", "op", "int(inside) AS n_inside", "int(NOT inside) AS n_across"
        )
        return (
            union_by_name([self.days.read(), counts_df])
            .groupBy("change_day", "op")
            .agg(expr("sum(n_inside) AS n_inside"), expr("sum(n_across) AS n_across"))
        )

    def result(self) -> DataFrame:
        """Return the daily totals as ``(change_day, op, n_inside, n_across)``."""
        return self.days.read()
