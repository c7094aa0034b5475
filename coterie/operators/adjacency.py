"""Pre-partitioned adjacency lists for large graphs, so that joins only shuffle the vertex tables."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from coterie.functions.batch_lists import both_ways, collect_lists
from coterie.functions.parcels import shuffle_by_key
from coterie.operators.arcs import Arcs
from coterie.operators.joins import KeyProfile, union_by_name
from coterie.operators.skew import SALT_COL


@dataclass(frozen=True)
class Adjacency:
    """Adjacency lists ``(vertex_id, neighbors, is_home)`` of a single graph with 64-bit ids, partitioned by vertex.

    Each edge is listed at both endpoints, and a self-loop once. A hub's list is salted across multiple partitions.
    Every vertex has exactly one primary row, flagged by ``is_home``.
    """

    lists: DataFrame
    keys: KeyProfile

    @classmethod
    def of(
        cls,
        edges_df: DataFrame,
        keys: KeyProfile,
        vertices_df: DataFrame | None = None,
        deduplicate: bool = False,
    ) -> Self:
        """Build adjacency lists, optionally deduplicating each one. ``vertices_df`` may include isolated vertices."""
        rows_df = edges_df.selectExpr("src", "dst", "true AS is_edge")
        hot_keys = keys.hot()
        if vertices_df is not None:
            rows_df = rows_df.union(
                vertices_df.selectExpr("vertex_id", "vertex_id", "false")
            )
        schema = "vertex_id BIGINT, neighbors ARRAY<BIGINT>, is_home BOOLEAN"
        n_partitions = keys.n_partitions(rows_df.sparkSession)
        lists_df = shuffle_by_key(
            rows_df,
            partial(both_ways, list(hot_keys.shards)),
            partial(collect_lists, deduplicate),
            schema,
            n_partitions,
        )
        if vertices_df is None:
            lists_df = lists_df.withColumn("is_home", lit(True))
        if not hot_keys:
            return cls(lists_df.repartition(n_partitions, "vertex_id"), keys)
        lists_df = lists_df.withColumn(SALT_COL, lit(0)).unionByName(
            _build_lists_with_hub_shards(edges_df, keys, vertices_df, deduplicate)
        )
        return cls(lists_df.repartition(n_partitions, "vertex_id", SALT_COL), keys)

    @property
    def _salt(self) -> list[str]:
        return [SALT_COL] if self.keys.hot() else []

    @contextmanager
    def cached(self) -> Iterator[Self]:
        """Yield a copy whose lists are sorted within partitions and persisted until the context exits."""
        lists_df = self.lists.sortWithinPartitions("vertex_id", *self._salt).persist()
        try:
            yield replace(self, lists=lists_df)
        finally:
            lists_df.unpersist()

    def join(
        self, values_df: DataFrame, join_key: str = "vertex_id", how: str = "inner"
    ) -> DataFrame:
        """Join each list to its vertex's values in ``values_df``, which is partitioned rather than broadcast."""
        keys = replace(self.keys, budget=0)
        return keys.join(
            self.lists.withColumnRenamed("vertex_id", join_key),
            values_df,
            [join_key],
            how,
        )

    @property
    def arcs(self) -> Arcs:
        """The graph exploded to one row per arc."""
        arcs_df = explode_to_arcs(self.lists, *self._salt)
        hot_keys = self.keys.hot()
        if not hot_keys:
            return Arcs(arcs_df, None, (), False)
        return Arcs(
            arcs_df.where(~hot_keys.contains("vertex_id")),
            arcs_df.where(hot_keys.contains("vertex_id")),
            (),
            False,
        )


def _build_lists_with_hub_shards(
    edges_df: DataFrame,
    keys: KeyProfile,
    vertices_df: DataFrame | None,
    deduplicate: bool,
) -> DataFrame:
    is_hub = keys.hot().contains
    endpoints_expr = (
        "stack(2, src, dst, nullif(dst, src), src) AS (vertex_id, neighbor_id)"
    )
    arcs_df = (
        edges_df.where(is_hub("src") | is_hub("dst"))
        .selectExpr(endpoints_expr)
        .where(is_hub("vertex_id"))
    )
    hubs_df = (
        arcs_df.select("vertex_id").distinct()
        if vertices_df is None
        else vertices_df.where(is_hub("vertex_id"))
    )
    neighbors_expr = (
        "array_distinct(collect_list(neighbor_id))"
        if deduplicate
        else "collect_list(neighbor_id)"
    )
    shards = keys.partition(union_by_name([arcs_df, hubs_df]), ["vertex_id"]).groupBy(
        "vertex_id", SALT_COL
    )
    return shards.agg(
        expr(f"{neighbors_expr} AS neighbors"),
        expr("bool_or(neighbor_id IS NULL) AS is_home"),
    )


def explode_to_arcs(lists_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each adjacency list into the :class:`Arcs` rows pointing to its vertex, keeping ``passthrough_cols``."""
    explode_expr = "explode(IF(is_home, array_append(neighbors, bigint(NULL)), neighbors)) AS other_end"
    return lists_df.selectExpr(
        "vertex_id AS neighbor_id", *passthrough_cols, explode_expr
    ).selectExpr(
        "coalesce(other_end, neighbor_id) AS vertex_id",
        "neighbor_id",
        "CASE WHEN other_end IS NULL THEN 0 WHEN other_end = neighbor_id THEN 2 ELSE 1 END AS links",
        *passthrough_cols,
    )
