"""Incremental clustering and matching over a stream of ``(src, dst)`` edges.

State is stored per vertex. Input edges are not retained across batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from coterie.functions.ranking import rank
from coterie.operators.edges import both_directions
from coterie.operators.graph import Graph
from coterie.operators.matching import maximal_matching
from coterie.sources.checkpoints import Checkpoint, checkpoint
from coterie.sources.tables import CLUSTERING_SCHEMA
from coterie.sources.versioned import VersionedTable
from coterie.streaming.job import StreamJob, create_batch_sink


class StreamingPivotLabels(StreamJob):
    """Incrementally maintain a one-round pivot clustering.

    Each label is a running minimum held in the state store, so a batch writes only the labels of its own vertices
    and never reads the table.
    """

    def __init__(self, spark: SparkSession, job_dir: str, seed: int = 0):
        super().__init__(spark, job_dir)
        self._seed = seed
        self.labels = VersionedTable(
            spark, f"{job_dir}/labels", CLUSTERING_SCHEMA, ["vertex_id"]
        )

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        rank_exprs = (
            f"{rank(self._seed, endpoint)} AS {endpoint}_rank"
            for endpoint in ("src", "dst")
        )
        ranked_edges = stream.select("src", "dst").dropna().selectExpr("*", *rank_exprs)
        candidates = ranked_edges.selectExpr(
            "explode(array(src, dst)) AS vertex_id",
            "least(src_rank, dst_rank) AS offer",
        )
        min_ranks = candidates.groupBy("vertex_id").agg(expr("min(offer) AS first"))
        return {
            "labels": create_batch_sink(
                min_ranks.selectExpr("vertex_id", "first.id AS cluster_id"),
                self.take,
                "update",
            )
        }

    def take(self, labels: Checkpoint, batch_id: int) -> None:
        """Upsert the labels of the vertices in a batch, unless the batch is already committed."""
        if not self.labels.has_batch(batch_id):
            self.labels.upsert(labels.frame, batch_id=batch_id)

    def result(self) -> DataFrame:
        """Return the current clustering as ``(vertex_id, cluster_id)``."""
        return self.labels.read()


class StreamingMatching(StreamJob):
    """Greedily match incoming edges. Matched pairs are never removed, and the matching is always maximal.

    Each pair is stored under both endpoints, so a batch only needs to look up its own vertices.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.pairs = VersionedTable(
            spark,
            f"{job_dir}/pairs",
            "vertex_id BIGINT, neighbor_id BIGINT",
            ["vertex_id"],
        )

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"pairs": create_batch_sink(stream.select("src", "dst"), self.take)}

    def take(self, edges: Checkpoint, batch_id: int) -> None:
        """Append a maximal matching of the batch's edges whose endpoints are both unmatched."""
        if self.pairs.has_batch(batch_id):
            return
        batch_graph = Graph.of(edges, simple=True)
        candidate_edges = batch_graph.edges
        if self.pairs.exists:
            matched = checkpoint(self.pairs.read_keys(checkpoint(batch_graph.vertices)))
            candidate_edges = batch_graph.attach(matched, "left").where(
                "src_neighbor_id IS NULL AND dst_neighbor_id IS NULL"
            )
        self.pairs.upsert(
            both_directions(maximal_matching(candidate_edges, batch_graph.ends)),
            batch_id=batch_id,
        )

    def result(self) -> DataFrame:
        """Return the current matching as ``(src, dst)``."""
        return self.pairs.read().where("vertex_id < neighbor_id").toDF("src", "dst")
