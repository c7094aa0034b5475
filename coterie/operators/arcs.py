"""Directed edges (arcs) in both directions, partitioned for per-vertex neighbourhood aggregation."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coterie.operators.joins import KeyProfile, union_by_name
from coterie.operators.skew import SALT_COL

type Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Arcs:
    """Each vertex's closed neighbourhood, stored as ``(vertex_id, neighbor_id, links)`` rows.

    An edge produces one arc in each direction with ``links = 1``, and a self-loop produces a single arc with
    ``links = 2``. Every vertex also has a self-arc with ``links = 0``, so that a single aggregation can read
    both the vertex's own values and those of its neighbours.

    Arcs are joined to a vertex table on ``neighbor_id`` and then grouped by ``vertex_id``. They are partitioned
    for the first of these steps that needs a shuffle. To avoid skew, the arcs of hub vertices are stored
    separately and are never shuffled into a single task.
    """

    ordinary: DataFrame
    at_hubs: DataFrame | None
    by: Sequence[str]
    partitioned_by_vertex: bool

    @classmethod
    def of(
        cls,
        edges: DataFrame,
        vertices: DataFrame,
        profile: KeyProfile,
        by: Sequence[str],
    ) -> Self:
        self_arcs = vertices.selectExpr("*", "vertex_id AS neighbor_id", "0 AS links")

        def build_arcs(edges_df: DataFrame) -> DataFrame:
            edge_arcs = edges_df.selectExpr(
                *by,
                """stack(2, src, dst, IF(src = dst, 2, 1), dst, src, IF(src = dst, 0, 1))
                   AS (vertex_id, neighbor_id, links)""",
            )
            return edge_arcs.where("links > 0").unionByName(self_arcs)

        non_hub_arcs, hub_arcs = build_arcs(edges), None
        if profile.hot():
            is_hub = profile.hot().contains
            non_hub_arcs = non_hub_arcs.where(~is_hub("vertex_id"))
            # The edge filter is pushed down to the scan, so the hub branch does not deduplicate all edges again.
            hub_arcs = build_arcs(edges.where(is_hub("src") | is_hub("dst"))).where(
                is_hub("vertex_id")
            )
        if profile.has_room():
            return cls(
                non_hub_arcs.repartition(
                    profile.n_partitions(edges.sparkSession), *by, "vertex_id"
                ),
                hub_arcs,
                by,
                True,
            )
        return cls(non_hub_arcs, hub_arcs, by, False)._map(
            lambda arcs: profile.partition(arcs, [*by, "neighbor_id"])
        )

    def _map(self, transform: Step) -> Self:
        hub_arcs = None if self.at_hubs is None else transform(self.at_hubs)
        return replace(self, ordinary=transform(self.ordinary), at_hubs=hub_arcs)

    @property
    def rows(self) -> DataFrame:
        return (
            self.ordinary
            if self.at_hubs is None
            else union_by_name([self.ordinary, self.at_hubs])
        )

    @property
    def edges(self) -> DataFrame:
        """The ``(src, dst)`` edges, including the salt column for ``dst`` if the arcs are salted."""
        forward_arcs = self.rows.where("vertex_id <= neighbor_id AND links > 0")
        salt_cols = [SALT_COL] if SALT_COL in forward_arcs.columns else []
        return forward_arcs.selectExpr(
            *self.by, "vertex_id AS src", "neighbor_id AS dst", *salt_cols
        )

    @property
    def degrees(self) -> DataFrame:
        """Vertex degrees as ``(vertex_id, degree)``. Arcs are symmetric, so they are grouped by their partition key."""
        partition_col = "vertex_id" if self.partitioned_by_vertex else "neighbor_id"
        return self.rows.groupBy(*self.by, expr(f"{partition_col} AS vertex_id")).agg(
            expr("sum(links) AS degree")
        )

    @contextmanager
    def cached(self) -> Iterator[Self]:
        """Yield the arcs sorted within partitions and persisted, then unpersist them on exit."""
        sort_cols = [
            *self.by,
            "vertex_id" if self.partitioned_by_vertex else "neighbor_id",
        ]
        salt_cols = [SALT_COL] if SALT_COL in self.ordinary.columns else []
        arcs = self._map(
            lambda df: df.sortWithinPartitions(*sort_cols, *salt_cols).persist()
        )
        try:
            yield arcs
        finally:
            arcs._map(lambda df: df.unpersist())

    def gather(
        self,
        table: DataFrame,
        profile: KeyProfile,
        agg_fn: Step,
        hub_agg_fn: Step | None = None,
        n_copies: int = 1,
    ) -> DataFrame:
        """Join each arc to its neighbour's values in ``table``, then aggregate by vertex with ``agg_fn``.

        Non-hub vertices have few arcs, so map-side aggregation gains nothing. Their arcs are shuffled
        unaggregated, at most once for all aggregations. Only hub arcs are pre-aggregated; pass ``hub_agg_fn``
        for them if ``agg_fn`` needs all arcs of a vertex in one task. ``n_copies`` is the number of rows per
        vertex in ``table``.
        """
        return self.with_values(table, profile, n_copies).summarise(agg_fn, hub_agg_fn)

    def with_values(
        self, table: DataFrame, profile: KeyProfile, n_copies: int = 1
    ) -> Self:
        """Return the arcs joined to their neighbours' values in ``table`` and partitioned by vertex."""
        if not self.partitioned_by_vertex:
            # Disable broadcasting: it would not avoid a shuffle here, and every task would hold the whole table.
            profile = replace(profile, budget=0)
        neighbors = profile.sized(table.withColumnRenamed("vertex_id", "neighbor_id"))
        join_keys = [*self.by, "neighbor_id"]
        non_hub_arcs = profile.join(self.ordinary, neighbors, join_keys)
        if not (self.partitioned_by_vertex and profile.broadcasts(neighbors)):
            spark = non_hub_arcs.sparkSession
            joined_profile = replace(profile, n_rows=profile.n_rows * n_copies)
            n_partitions = (
                [joined_profile.n_partitions(spark)]
                if joined_profile.overfills(spark)
                else []
            )
            non_hub_arcs = non_hub_arcs.repartition(
                *n_partitions, *self.by, "vertex_id"
            )
        hub_arcs = (
            None
            if self.at_hubs is None
            else profile.join(self.at_hubs, neighbors, join_keys)
        )
        return replace(
            self, ordinary=non_hub_arcs, at_hubs=hub_arcs, partitioned_by_vertex=True
        )

    def summarise(self, agg_fn: Step, hub_agg_fn: Step | None = None) -> DataFrame:
        """Run the aggregation step of :meth:`gather` on arcs already joined to their neighbours' values."""
        if self.at_hubs is None:
            return agg_fn(self.ordinary)
        return agg_fn(self.ordinary).unionByName((hub_agg_fn or agg_fn)(self.at_hubs))
