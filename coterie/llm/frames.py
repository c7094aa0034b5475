"""Spark helpers shared by the corpus operators, for running NumPy code in tasks and preserving input columns."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, pairwise, starmap
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coterie.llm.arrays import slice_by_bytes
from coterie.operators.joins import join_lookup
from coterie.session import (
    get_broadcast_budget,
    get_hot_key_threshold,
    get_shuffle_partitions,
)
from coterie.sources.checkpoints import Checkpoint, checkpoint

type Columns = dict[str, np.ndarray | pa.Array | list]

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

# Small enough that the intermediate arrays for one slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 19

ROW_STRUCT_COLUMN = "row"

# Largest per-group limit that Spark automatically pushes down before a shuffle.
MAX_PUSHDOWN_LIMIT = 1000


def configure_workers(spark: SparkSession) -> None:
    """Apply defaults for the settings that limit Python worker memory, unless the session already sets them.

    In local mode, also add this library to the workers' path. On a cluster it must be shipped, e.g. with ``--py-files``.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    if spark.sparkContext.master.startswith("local"):
        paths = filter(
            None, [*environment.get("PYTHONPATH", "").split(os.pathsep), root]
        )
        environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(paths))
    # Spark reuses workers, and with Arrow's default allocator each would retain its peak memory usage.
    environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, converting nulls to empty strings and invalid UTF-8 to replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def make_struct_udf(
    spark: SparkSession,
    func: Callable[..., Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Wrap ``func`` in a struct-valued UDF. Each call receives about ``slice_bytes`` of the first input column."""
    configure_workers(spark)
    arrow_schema = _arrow_schema(schema)

    def apply_in_slices(*columns):
        results = (
            func(*(column[row_slice] for column in columns))
            for row_slice in slice_by_bytes(columns[0], slice_bytes)
        )
        structs = pa.concat_arrays(
            [
                pa.record_batch(result, arrow_schema).to_struct_array()
                for result in results
            ]
        )
        pa.default_memory_pool().release_unused()
        return structs

    return F.arrow_udf(apply_in_slices, schema)


def with_struct_fields(frame: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    field_names = frame.select(struct_col).schema[0].dataType.names
    # Filters are not pushed through a generator, so the struct is computed only once.
    return frame.drop(*field_names).select("*", F.inline(F.array(struct_col)))


def map_batches(
    frame: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Map each non-empty input batch to zero or more output batches."""
    return _map_partitions(
        frame,
        lambda batches: chain.from_iterable(map(func, filter(len, batches))),
        schema,
    )


def map_texts(
    frame: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Slice batches by the size of their ``text`` column and map each slice to zero or more output rows."""
    return map_batches(
        frame,
        lambda batch: (
            func(batch[row_slice])
            for row_slice in slice_by_bytes(batch["text"], SLICE_BYTES)
        ),
        schema,
    )


def map_tiles(
    frame: DataFrame,
    keys: Sequence[str],
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    n_tiles: int | None = None,
) -> DataFrame:
    """Group rows by the integer ``keys`` and apply ``work`` to each group (tile). The caller must keep tiles small.

    Unlike ``applyInArrow``, this transfers many tiles per batch, which matters when most have only two or three rows.
    Spark sizes partitions by bytes, so for small but compute-heavy tiles, pass ``n_tiles`` to increase parallelism.
    """

    def apply_per_tile(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
        result = pa.concat_batches(
            [
                pa.record_batch(work(batch[start:end]), arrow_schema)
                for start, end in pairwise(offsets)
            ]
        )
        yield dict(zip(arrow_schema.names, result.columns, strict=True))

    arrow_schema = _arrow_schema(schema)
    return map_tiles_together(frame, keys, apply_per_tile, schema, n_tiles)


def map_tiles_together(
    frame: DataFrame,
    keys: Sequence[str],
    work: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
    n_tiles: int | None = None,
) -> DataFrame:
    """Like :func:`map_tiles`, but ``work`` takes a batch of complete tiles and their offsets, and yields its results."""
    n_partitions = n_tiles and 4 * min(
        n_tiles, get_shuffle_partitions(frame.sparkSession)
    )
    partitioned_df = (
        frame.repartition(n_partitions, *keys)
        if n_partitions
        else frame.repartition(*keys)
    )
    return _map_partitions(
        partitioned_df.sortWithinPartitions(*keys),
        lambda batches: chain.from_iterable(
            starmap(work, _align_batches_to_tiles(batches, keys))
        ),
        schema,
    )


def _map_partitions(
    frame: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    configure_workers(frame.sparkSession)
    arrow_schema = _arrow_schema(schema)
    return frame.mapInArrow(
        lambda batches: (
            pa.record_batch(columns, arrow_schema) for columns in work(batches)
        ),
        schema,
    )


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        key_values = np.stack([rows[key].to_numpy() for key in keys])
        offsets = np.append(
            0, 1 + np.flatnonzero((key_values[:, 1:] != key_values[:, :-1]).any(axis=0))
        )
        pending = [rows[offsets[-1] :]]
        if offsets[-1]:
            yield rows[: offsets[-1]], offsets
    for rows in pending:
        yield rows, np.array([0, len(rows)])


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def nest_input_columns(frame: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a struct to avoid name collisions with internal columns, and add ``columns``."""
    return frame.select(
        F.struct("*").alias(ROW_STRUCT_COLUMN),
        *(column.alias(name) for name, column in columns.items()),
    )


def restore_input_columns(frame: DataFrame, **results: Column) -> DataFrame:
    """Unnest the input columns and append ``results``, replacing in place any columns with the same names."""
    input_columns = {
        name: F.col(ROW_STRUCT_COLUMN)[name]
        for name in frame.schema[ROW_STRUCT_COLUMN].dataType.names
    }
    columns = {
        name.lower() if name.lower() in results else name: column
        for name, column in input_columns.items()
    } | results
    return frame.select(*(column.alias(name) for name, column in columns.items()))


def split_large_counts(df: DataFrame, count_col: str) -> DataFrame:
    """Split rows with a large duplicate count into chunks, so that no single task has to expand all the duplicates.

    Each chunk has its own count in ``count_col`` and the total of the preceding chunks in ``n_before``. The first
    chunk is not shuffled.
    """
    chunk_size = get_hot_key_threshold(df.sparkSession)
    offsets_expr = (
        f"explode(sequence({chunk_size}L, {count_col} - 1, {chunk_size}L)) AS n_before"
    )
    overflow_df = (
        df.where(f"{count_col} > {chunk_size}")
        .selectExpr("*", offsets_expr)
        .repartition(get_shuffle_partitions(df.sparkSession))
    )
    chunks_df = df.selectExpr("*", "0L AS n_before").unionByName(overflow_df)
    return chunks_df.withColumn(
        count_col, F.expr(f"least({count_col} - n_before, {chunk_size})")
    )


def materialized_lookup(
    left: Checkpoint, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run :func:`join_lookup` for reuse by several jobs. A shuffle join is checkpointed so that it runs only once."""
    lookup = left.derive(lookup_df)
    joined_df = join_lookup(left, lookup, on, how)
    return (
        joined_df
        if lookup.n_bytes < get_broadcast_budget(lookup_df.sparkSession)
        else left.derive(joined_df).frame
    )


def collect_bounded(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a DataFrame that is expected to be small. Raises ValueError if it has more than ``limit`` rows."""
    rows = frame.limit(limit + 1).repartition(1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def top_n_per_group(df: DataFrame, group_col: str, order_by: str, n: int) -> DataFrame:
    """Return the top ``n`` rows per group with their ``rank``.

    ``group_col`` must not contain nulls, and ``order_by`` must define a total order. Each task emits only its local
    top rows. For large ``n``, these go through a distributed sort. Each range partition then numbers its own rows,
    and only the per-partition counts are combined to compute the final ranks.
    """

    def take_local_top_n(batches):
        current_group, n_seen = None, 0
        for batch in batches:
            for group, start, end in _iter_runs(batch[group_col]):
                n_seen = n_seen if group == current_group else 0
                if n_seen < n:
                    yield batch[start : min(end, start + n - n_seen)]
                current_group = group
                n_seen = n_seen + end - start

    if n <= MAX_PUSHDOWN_LIMIT:
        ranked_df = df.selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {group_col} ORDER BY {order_by}) AS rank",
        )
        return ranked_df.where(f"rank <= {int(n)}")

    spark = df.sparkSession
    configure_workers(spark)
    local_top_df = spark.sql(
        f"SELECT * FROM {{rows}} SORT BY {group_col}, {order_by}", rows=df
    ).mapInArrow(take_local_top_n, df.schema)
    sorted_df = spark.sql(
        f"SELECT * FROM {{rows}} ORDER BY {group_col}, {order_by}",
        rows=checkpoint(local_top_df).frame,
    )
    position_exprs = (
        "spark_partition_id() AS range_no",
        "monotonically_increasing_id() AS place",
    )
    indexed = checkpoint(sorted_df.selectExpr("*", *position_exprs))
    offsets_df = (
        indexed.frame.groupBy(group_col, "range_no")
        .agg(F.expr("count(1) AS n_rows"), F.expr("max(place) AS last"))
        .selectExpr(
            group_col,
            "range_no",
            f"sum(n_rows) OVER (PARTITION BY {group_col} ORDER BY range_no) - last AS shift",
        )
    )
    ranked_df = join_lookup(indexed, offsets_df, [group_col, "range_no"]).selectExpr(
        *df.columns, "place + shift AS rank"
    )
    return ranked_df.where(f"rank <= {int(n)}")


def _iter_runs(values: pa.Array) -> Iterator[tuple[object, int, int]]:
    """Return ``(value, start, end)`` for each run of consecutive equal values."""
    encoded = pc.run_end_encode(values)
    ends = encoded.run_ends.to_pylist()
    return zip(encoded.values.to_pylist(), [0, *ends], ends)
