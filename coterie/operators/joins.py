"""Skew-aware joins for tables in which one key holds a large share of the rows.

A table is broadcast only if its size in bytes is known to be small. Otherwise a shuffle join is used, with
hot keys salted across several tasks.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cache, reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coterie.functions.sizes import FIELD_BYTES, variable_bytes
from coterie.operators.skew import SALT_COL, HotKeys
from coterie.session import (
    get_broadcast_budget,
    count_full_partitions,
    get_shuffle_partitions,
)
from coterie.sources.checkpoints import Checkpoint, checkpoint

NARROW_TABLE_COLUMNS = 4
MIN_PARTITION_ROWS = 10_000
MAX_BLOCKS = 8192
BLOCKS_PER_PARTITION = 16
BLOCK_COL = "_block"
COMPOSITE_KEY_COL = "_whole_key"
GROUP_SIZE_COL = "_n_members"


@dataclass(frozen=True)
class KeyProfile:
    """Statistics for a join key of a large table, computed at most once and reused across joins.

    Attributes:
        n_rows: Upper bound on the number of occurrences of the key.
        table_rows: Upper bound on the row count of the tables that will be joined on the key.
        budget: Broadcast size threshold, in bytes.
        hot: Callable that returns the hot keys. Only called when a shuffle is required.
    """

    n_rows: int
    table_rows: int
    budget: int
    hot: Callable[[], HotKeys] = HotKeys

    @classmethod
    def of(cls, rows: DataFrame | Checkpoint, *columns: str) -> Self:
        """Profile the keys in ``columns`` for joins to tables with one row per key."""
        df, n_rows = (
            (rows.frame, rows.n_rows)
            if isinstance(rows, Checkpoint)
            else (rows, rows.count())
        )
        profile = cls.even(df.sparkSession, len(columns) * n_rows)
        return replace(profile, hot=cache(lambda: HotKeys.find(df, columns, n_rows)))

    @classmethod
    def even(cls, spark: SparkSession, n_rows: int) -> Self:
        """Create a profile for a key that is known not to be skewed."""
        return cls(n_rows, n_rows, get_broadcast_budget(spark))

    def for_table(self, table_rows: int) -> Self:
        """Return a copy of this profile for joining tables of at most ``table_rows`` rows."""
        return replace(self, table_rows=table_rows)

    def plus(self, other: Self) -> Self:
        """Return the profile of the union of two profiled tables."""
        return replace(
            self,
            n_rows=self.n_rows + other.n_rows,
            table_rows=self.table_rows + other.table_rows,
            hot=lambda: self.hot() | other.hot(),
        )

    def has_room(self, n_columns: int = NARROW_TABLE_COLUMNS) -> bool:
        """Return whether a joined table with ``n_columns`` numeric columns would fit the broadcast budget."""
        return self.table_rows * n_columns * FIELD_BYTES < self.budget

    def broadcasts(self, table: Checkpoint) -> bool:
        return table.n_bytes < self.budget

    def sized(self, table: DataFrame | Checkpoint) -> Checkpoint:
        """Return ``table`` with an upper bound on its size.

        The table is checkpointed and measured if string or array columns determine whether it can be broadcast.
        """
        if isinstance(table, Checkpoint):
            return table
        estimated = Checkpoint(table, self.table_rows)
        return (
            checkpoint(table)
            if self.broadcasts(estimated) and variable_bytes(table.schema)
            else estimated
        )

    def n_partitions(self, spark: SparkSession) -> int:
        """Return the partition count: one per core, fewer for small inputs, and more to avoid oversized partitions."""
        parallelism = min(
            _min_parallel_partitions(spark), 2 + self.n_rows // MIN_PARTITION_ROWS
        )
        return max(parallelism, count_full_partitions(spark, self.n_rows))

    def overfills(self, spark: SparkSession) -> bool:
        """Return whether Spark's partition sizing, which uses compressed bytes, may give tasks too many rows."""
        return count_full_partitions(spark, self.n_rows) > _min_parallel_partitions(
            spark
        )

    def partition(self, rows: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Repartition ``rows`` as :meth:`join` would, so that a cached copy is never shuffled again."""
        n_partitions = self.n_partitions(rows.sparkSession)
        if self.hot():
            return (
                self.hot()
                .spread(rows, join_keys[-1])
                .repartition(n_partitions, *join_keys, SALT_COL)
            )
        return rows.repartition(n_partitions, *join_keys)

    def aggregate(
        self,
        rows: DataFrame,
        group_cols: Sequence[str],
        key_cols: Sequence[str],
        *totals: Column,
        nulls: bool = False,
        wide: bool = False,
    ) -> DataFrame:
        """Group ``rows`` by ``group_cols`` and the profiled ``key_cols``, bounding the number of groups per task.

        Large inputs are shuffled without partial aggregation, except for rows whose keys are all hot, since those
        form few groups. ``nulls`` also treats null as a hot key. Without ``totals``, the distinct groups are returned.
        Set ``wide`` if partial aggregates are much larger than the rows, to shuffle first regardless of input size.
        """

        def aggregate_groups(df: DataFrame) -> DataFrame:
            return (
                df.groupBy(*group_cols, *key_cols).agg(*totals)
                if totals
                else df.select(*group_cols, *key_cols).distinct()
            )

        if not (wide or self.overfills(rows.sparkSession)):
            return aggregate_groups(rows)
        partitioning = self.n_partitions(rows.sparkSession), *group_cols, *key_cols
        if not (nulls or self.hot()):
            return aggregate_groups(rows.repartition(*partitioning))
        is_hot = reduce(
            and_, (F.isnull(key) | self.hot().contains(key) for key in key_cols)
        )
        return aggregate_groups(
            rows.where(~is_hot).repartition(*partitioning)
        ).unionByName(aggregate_groups(rows.where(is_hot)))

    def join(
        self,
        rows: DataFrame,
        table: DataFrame | Checkpoint,
        join_keys: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join ``rows`` to ``table`` (inner, left, semi or anti). The profiled key must be last in ``join_keys``.

        Every row of ``table`` with a hot key is replicated to each of that key's salt buckets. If there are many
        such rows, as in a join on vertex pairs, use :func:`join_lookup`.
        """
        table = self.sized(table)
        if self.broadcasts(table):
            return rows.join(F.broadcast(table.frame), list(join_keys), how)
        if not self.hot():
            return self._shuffle_join(rows, table.frame, list(join_keys), how)
        salted_df = (
            rows if SALT_COL in rows.columns else self.hot().spread(rows, join_keys[-1])
        )
        return self._shuffle_join(
            salted_df,
            self.hot().replicate(table.frame, join_keys[-1]),
            [*join_keys, SALT_COL],
            how,
        ).drop(SALT_COL)

    def _shuffle_join(
        self, rows: DataFrame, table: DataFrame, join_keys: list[str], how: str
    ) -> DataFrame:
        if self.overfills(rows.sparkSession):
            # Spark shuffles the left side to match the table's partition count, unless it is already partitioned for the join.
            table = table.repartition(self.n_partitions(rows.sparkSession), *join_keys)
        return rows.join(table, join_keys, how)

    def join_many(self, rows: DataFrame, right: Checkpoint, join_key: str) -> DataFrame:
        """Inner join to ``right``, which may also have hot keys. Those keys are salted on both sides."""
        right_profile = KeyProfile.of(right, join_key)
        if self.broadcasts(right) or not right_profile.hot():
            return self.join(rows, right, [join_key])
        salt_col = f"{SALT_COL}_of_others"
        replicated_df = right_profile.hot().replicate(rows, join_key, salt_col)
        salted_df = right_profile.hot().spread(right.frame, join_key, salt_col)
        return self.join(
            replicated_df, replace(right, frame=salted_df), [salt_col, join_key]
        ).drop(salt_col)


def _min_parallel_partitions(spark: SparkSession) -> int:
    return min(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))


def join_unskewed(
    rows: DataFrame, table: Checkpoint, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on a key that is known not to be skewed, such as an id."""
    return KeyProfile.even(rows.sparkSession, table.n_rows).join(
        rows, table, join_keys, how
    )


def join_lookup(
    rows: DataFrame | Checkpoint,
    table: DataFrame | Checkpoint,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table with one row per key, salting only where the full composite key is hot.

    ``rows`` is only profiled if ``table`` is too large to broadcast.
    """
    df, checkpointer = _get_frame_and_checkpointer(rows)

    def find_hot_keys() -> HotKeys:
        n_rows = rows.n_rows if isinstance(rows, Checkpoint) else df.count()
        return HotKeys.find(
            _with_composite_key(df, join_keys), [COMPOSITE_KEY_COL], n_rows
        )

    table_checkpoint = table if isinstance(table, Checkpoint) else checkpointer(table)
    return _join_on_composite_key(df, table_checkpoint, join_keys, how, find_hot_keys)


def with_group_aggregates(
    rows: DataFrame | Checkpoint, group_cols: Sequence[str], **totals: str
) -> DataFrame:
    """Add the named group-level aggregates to every row.

    The aggregation also computes group sizes, so only oversized groups are salted when the result is joined back.
    """
    agg_exprs = (
        F.expr(f"{agg_sql} AS {name}")
        for name, agg_sql in {**totals, GROUP_SIZE_COL: "count(1)"}.items()
    )
    df, checkpointer = _get_frame_and_checkpointer(rows)
    aggregates = checkpointer(
        df.groupBy(*group_cols).agg(*agg_exprs),
        n_members=f"coalesce(sum({GROUP_SIZE_COL}), 0)",
        largest=f"coalesce(max({GROUP_SIZE_COL}), 0)",
    )

    def find_hot_keys() -> HotKeys:
        return HotKeys.counted(
            _with_composite_key(aggregates.frame, group_cols).select(
                COMPOSITE_KEY_COL, GROUP_SIZE_COL
            ),
            **aggregates.totals,
        )

    joined_df = _join_on_composite_key(
        df, aggregates.select(*group_cols, *totals), group_cols, "inner", find_hot_keys
    )
    return joined_df.select(*df.columns, *totals)


def _get_frame_and_checkpointer(
    rows: DataFrame | Checkpoint,
) -> tuple[DataFrame, Callable[..., Checkpoint]]:
    return (
        (rows.frame, rows.derive)
        if isinstance(rows, Checkpoint)
        else (rows, checkpoint)
    )


def _with_composite_key(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    return rows.withColumn(COMPOSITE_KEY_COL, F.xxhash64(*key_cols))


def _join_on_composite_key(
    rows: DataFrame,
    table: Checkpoint,
    join_keys: Sequence[str],
    how: str,
    find_hot_keys: Callable[[], HotKeys],
) -> DataFrame:
    if table.n_bytes < get_broadcast_budget(rows.sparkSession) or not (
        hot_keys := find_hot_keys()
    ):
        return join_unskewed(rows, table, join_keys, how)
    # Cast the join keys first: equal values only hash identically if they have the same type.
    cast_df = table.frame.withColumns(
        {
            key: F.col(key).cast(rows.schema[key].dataType.simpleString())
            for key in join_keys
        }
    )
    salted_df = hot_keys.spread(
        _with_composite_key(rows, join_keys), COMPOSITE_KEY_COL
    ).drop(COMPOSITE_KEY_COL)
    replicated_df = hot_keys.replicate(
        _with_composite_key(cast_df, join_keys), COMPOSITE_KEY_COL
    ).drop(COMPOSITE_KEY_COL)
    return salted_df.join(replicated_df, [*join_keys, SALT_COL], how).drop(SALT_COL)


def replicate_rows(
    rows: DataFrame,
    variants_df: DataFrame,
    join_keys: Sequence[str] = (),
    row_id: str = "vertex_id",
) -> DataFrame:
    """Replicate each row once per matching row of ``variants_df``, e.g. a graph's vertices once per solution.

    Rows are hashed into blocks by ``row_id`` and every variant is replicated to every block, so the load is
    balanced regardless of key skew and the number of variants needs no bound. Also supports streaming DataFrames.
    """
    n_blocks = min(4 * get_shuffle_partitions(rows.sparkSession), MAX_BLOCKS)
    salted_df = rows.selectExpr(
        "*", f"pmod(xxhash64({row_id}), {n_blocks}) AS {SALT_COL}"
    )
    variants = checkpoint(variants_df)
    replicated_df = variants.frame.selectExpr(
        "*", f"explode(sequence(0L, {n_blocks - 1}L)) AS {SALT_COL}"
    )
    return (
        KeyProfile.even(rows.sparkSession, variants.n_rows * n_blocks)
        .join(salted_df, replicated_df, [*join_keys, SALT_COL])
        .drop(SALT_COL)
    )


def partition_into_blocks(
    rows: DataFrame, key_cols: Sequence[str], n_rows: int
) -> DataFrame:
    """Hash rows into blocks by ``key_cols``, which must not be skewed, and repartition by block.

    The partition count is derived from ``n_rows``. Grouping the result by ``BLOCK_COL`` and any other columns
    requires no further shuffle.
    """
    n_partitions = KeyProfile.even(rows.sparkSession, n_rows).n_partitions(
        rows.sparkSession
    )
    return rows.withColumn(
        BLOCK_COL, F.pmod(F.xxhash64(*key_cols), BLOCKS_PER_PARTITION * n_partitions)
    ).repartition(n_partitions, BLOCK_COL)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Aggregating a union can replace an outer join and, unlike a join, pre-aggregates hot keys before the shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
