"""Cache of arcs joined with their neighbours' cluster labels, reused across sweeps."""

from contextlib import ExitStack

from pyspark.sql import DataFrame

from coterie.operators.arcs import Arcs, Step
from coterie.operators.clusterings import cluster_sizes
from coterie.operators.graph import Graph
from coterie.sources.checkpoints import Checkpoint, checkpoint


class LabelledArcs(ExitStack):
    """Context manager that aggregates neighbour labels for a series of similar clusterings of one graph.

    Joining labels that are too large to broadcast requires a shuffle of all arcs. The result is cached on the
    executors and reused for later clusterings, as long as the vertices that have since moved can be broadcast.
    """

    def __init__(self, graph: Graph) -> None:
        super().__init__()
        graph.require_single()
        self._graph = graph
        self._arcs: Arcs | None = None

    def gather(self, clustering: DataFrame, aggregate_fn: Step) -> DataFrame | None:
        """Compute :meth:`Graph.gather` of ``cluster_id`` and ``cluster_size`` from the cached arcs.

        Returns None if caching would not avoid a shuffle. Checkpoint the result before the next call.
        """
        graph, key_profile = self._graph, self._graph.keys
        sizes = (
            None
            if graph.arcs.partitioned_by_vertex
            else _non_singleton_cluster_sizes(clustering)
        )
        if sizes is None or not key_profile.broadcasts(sizes):
            return None
        label_updates = self._catch_up(clustering)

        def aggregate_with_current_labels(arcs_df: DataFrame) -> DataFrame:
            if label_updates:
                arcs_df = key_profile.join(
                    arcs_df, label_updates, ["neighbor_id"], "left"
                ).selectExpr(
                    "vertex_id", "links", "coalesce(moved_to, cluster_id) AS cluster_id"
                )
            return aggregate_fn(
                key_profile.join(arcs_df, sizes, ["cluster_id"], "left").fillna(
                    {"cluster_size": 1}
                )
            )

        return self._arcs.summarise(aggregate_with_current_labels)

    def _catch_up(self, clustering: DataFrame) -> Checkpoint | None:
        """Return ``(neighbor_id, moved_to)`` for stale cached labels, or rebuild the cache and return None."""
        graph, key_profile = self._graph, self._graph.keys
        if self._arcs:
            cached_labels_df = self._arcs.rows.where("links = 0").select(
                "vertex_id", "cluster_id"
            )
            joined_df = key_profile.join(
                cached_labels_df,
                clustering.withColumnRenamed("cluster_id", "moved_to"),
                ["vertex_id"],
            )
            label_updates = checkpoint(
                joined_df.where("moved_to <> cluster_id").selectExpr(
                    "vertex_id AS neighbor_id", "moved_to"
                )
            )
            if key_profile.broadcasts(label_updates):
                return label_updates
        self.close()
        self._arcs = self.enter_context(
            graph.arcs.with_values(clustering, key_profile).cached()
        )
        return None


def _non_singleton_cluster_sizes(clustering: DataFrame) -> Checkpoint:
    return checkpoint(cluster_sizes(clustering).where("cluster_size > 1"))
