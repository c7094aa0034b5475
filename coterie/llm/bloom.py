"""A blocked Bloom filter that drops most non-matching rows before a shuffle join."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coterie.llm.arrays import RaggedArray
from coterie.llm.frames import configure_workers
from coterie.operators.joins import join_unskewed
from coterie.session import get_broadcast_budget
from coterie.sources.checkpoints import Checkpoint

BITS_PER_KEY = 16
MAX_BYTES = 64 << 20
BLOCK_WORDS = 8
BLOCK_BYTES = 8 * BLOCK_WORDS

# The odd multipliers of Parquet's split block Bloom filter. Each selects a key's bit in one word of its block.
SALTS = (
    0x47B6137B,
    0x44974D91,
    0x8824AD5B,
    0xA2B7289D,
    0x705495C7,
    0x2DF1424B,
    0x9EFC4947,
    0x5C6BFB31,
)
LOW_BITS_MASK = (1 << 31) - 1


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of keys that may return false positives. All bits for a key fall in one cache line.

    See Putze, Sanders and Singler 2007. Keys must be probed with the same data type they were inserted with.
    """

    blocks: Broadcast

    @classmethod
    def of(cls, checkpoint: Checkpoint, key: str, max_bytes: int = MAX_BYTES) -> Self:
        """Build the filter on the cluster, capped at ``max_bytes``. More keys only raise the false positive rate."""
        spark = checkpoint.frame.sparkSession
        configure_workers(spark)
        n_blocks = max(
            1, min(checkpoint.n_rows * BITS_PER_KEY // 8, max_bytes) // BLOCK_BYTES
        )
        bits = (
            f"shiftleft(1L, int(shiftright((hash & {LOW_BITS_MASK}) * {salt}L, 26) & 63))"
            for salt in SALTS
        )
        non_empty_blocks = (
            checkpoint.frame.select(F.xxhash64(key).alias("hash"))
            .groupBy(F.expr(f"shiftrightunsigned(hash, 32) % {n_blocks} AS block"))
            .agg(
                *(
                    F.expr(f"bit_or({bit}) AS word_{index}")
                    for index, bit in enumerate(bits)
                )
            )
            .toArrow()
        )
        block_ids, *words = (column.to_numpy() for column in non_empty_blocks.columns)
        blocks = np.zeros((n_blocks, BLOCK_WORDS), np.int64)
        blocks[block_ids] = np.column_stack(words)
        return cls(spark.sparkContext.broadcast(blocks))

    def may_contain(self, key: Column | str) -> Column:
        probe_udf = F.arrow_udf(
            lambda hashes: pa.array(self._probe(hashes.to_numpy())), "BOOLEAN"
        )
        # Mark as nondeterministic so Spark does not push the filter to the other join side, where every key passes.
        return probe_udf.asNondeterministic()(F.xxhash64(key))

    def may_contain_each(self, keys: Column | str) -> Column:
        """Probe each key in an array column and return an array of booleans."""

        def probe_lists(hashes):
            matches = self._probe(hashes.flatten().to_numpy())
            return RaggedArray.of_sizes(
                matches, hashes.value_lengths().to_numpy()
            ).to_lists()

        return F.arrow_udf(probe_lists, "ARRAY<BOOLEAN>")(
            F.transform(keys, lambda key: F.xxhash64(key))
        )

    def _probe(self, hashes: np.ndarray) -> np.ndarray:
        blocks = self.blocks.value
        words = blocks[(hashes.view(np.uint64) >> 32) % len(blocks)]
        bits = ((hashes & LOW_BITS_MASK)[:, None] * np.array(SALTS) >> 26) & 63
        return (words >> bits & 1).all(axis=1)


def bloom_filter_join(
    df: DataFrame, lookup: Checkpoint, on: Sequence[str]
) -> DataFrame:
    """Join a large ``df`` to a smaller ``lookup``, applying a Bloom filter first if the join needs a shuffle."""
    if lookup.n_bytes >= get_broadcast_budget(df.sparkSession):
        df = df.where(BloomFilter.of(lookup, on[0]).may_contain(on[0]))
    return join_unskewed(df, lookup, on)
