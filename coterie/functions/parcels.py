"""Group large numbers of narrow integer rows by shuffling them as compressed columnar blocks.

Sorted columns take a fraction of the space of individual rows, and Spark only has to shuffle one row per block.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Serialize this module with the task closure, so clustering does not need the library installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Amount of input a task buffers before packing it into blocks.
CHUNK_BYTES = 8 << 20
HASH_FACTOR = 0x9E3779B97F4A7C15


def shuffle_by_key(
    df: DataFrame,
    map_fn: Callable[[pa.Table], Sequence[np.ndarray]],
    reduce_fn: Callable[..., Sequence],
    schema: str,
    n_partitions: int,
) -> DataFrame:
    """Shuffle integer columns into ``n_partitions`` partitions, keyed by the first column.

    ``map_fn`` builds the columns from a chunk of ``df`` and must pre-aggregate or drop records with hot keys.
    ``reduce_fn`` receives all records of one partition, in arbitrary order, and returns the columns of ``schema``.
    """
    names = StructType.fromDDL(schema).names

    def map_partition(batches):
        for chunk in _chunk_batches(batches):
            columns = np.array(map_fn(chunk), np.int64)
            if columns.size:
                yield _pack(columns, n_partitions)

    def reduce_partition(batches):
        if blocks := [
            _unpack(**block)
            for batch in batches
            for block in batch.drop_columns("task").to_pylist()
        ]:
            yield pa.record_batch(list(reduce_fn(*np.hstack(blocks))), names)

    blocks_df = df.mapInArrow(
        map_partition, "task INT, width INT, length INT, content BINARY"
    )
    return blocks_df.repartitionById(n_partitions, "task").mapInArrow(
        reduce_partition, schema
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all ``columns``."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_run_start)


def flatten(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Explode ``lists`` into parent row indices and element values."""
    return (
        np.arange(len(lists)).repeat(pc.list_value_length(lists).to_numpy()),
        pc.list_flatten(lists).to_numpy(),
    )


def _chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _pack(columns: np.ndarray, n_partitions: int) -> pa.RecordBatch:
    part_ids = ((columns[0].view(np.uint64) * HASH_FACTOR >> 32) % n_partitions).astype(
        np.min_scalar_type(n_partitions)
    )
    order = np.argsort(columns[0])
    order = order[np.argsort(part_ids[order], kind="stable")]
    starts = run_starts(part_ids[order])
    codec = pa.Codec("zstd")
    payloads = []
    for indices in np.split(order, starts[1:]):
        block = columns.take(indices, axis=1)
        block[0, 1:] = np.diff(block[0])
        # Group bytes by significance (byte stream split) to compress better, as most high-order bytes are zero.
        byte_planes = (
            block.view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1)
        )
        payloads.append(codec.compress(byte_planes.tobytes(), asbytes=True))
    metadata = (
        part_ids[order[starts]],
        np.full(len(starts), len(columns)),
        np.diff(starts, append=len(order)),
    )
    return pa.record_batch(
        [*np.array(metadata, np.int32), payloads],
        ["task", "width", "length", "content"],
    )


def _unpack(width: int, length: int, content: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(content, 8 * width * length, "zstd"), np.uint8
    ).reshape(width, 8, length)
    block = byte_planes.transpose(0, 2, 1).copy().view(np.int64).reshape(width, length)
    block[0] = np.cumsum(block[0])
    return block
