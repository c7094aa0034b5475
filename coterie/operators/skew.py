"""Hot key detection and salting to mitigate data skew."""

import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coterie.session import (
    count_full_partitions,
    get_hot_key_threshold,
    get_shuffle_partitions,
)

SALT_COL = "_salt"
SAMPLED_ROWS_PER_HOT_KEY = 100


@dataclass(frozen=True)
class HotKeys:
    """Hot keys, each with the number of ``shards`` that its rows are split into. Falsy if there are none.

    ``copies`` is true if a single row has enough duplicates to cause skew by itself.
    """

    shards: Mapping[Any, int] = field(default_factory=dict)
    copies: bool = False

    @classmethod
    def find(cls, df: DataFrame, key_cols: Sequence[str], n_rows: int) -> Self:
        """Find the keys in ``key_cols`` that account for more than half a shuffle partition's share of ``n_rows`` rows.

        This bounds the number of hot keys at about two per partition, regardless of data size. Keys are
        detected from a sample, which only affects partitioning and never changes a result.
        """
        threshold = _hot_key_threshold(df.sparkSession, len(key_cols) * n_rows)
        if len(key_cols) * n_rows < threshold:
            # There are too few rows for any key to reach the threshold.
            return cls()
        fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / threshold)
        sample_threshold = fraction * threshold
        hot_key_counts = (
            df.sample(fraction, seed=0)
            .select(
                F.xxhash64(*key_cols, *_integer_columns(df)).alias("row"),
                F.explode(F.array(*key_cols)).alias("key"),
            )
            .groupBy("key", "row")
            .agg(F.expr("count(key) AS n"))
            .groupBy("key")
            .agg(F.expr("sum(n) AS n_rows"), F.expr("max(n) AS n_copies"))
            .where(f"n_rows >= {sample_threshold}D")
            .collect()
        )
        shards = {
            row.key: _compute_shard_count(row.n_rows / sample_threshold)
            for row in hot_key_counts
        }
        return cls(
            shards, any(2 * row.n_copies >= sample_threshold for row in hot_key_counts)
        )

    @classmethod
    def counted(cls, sizes: DataFrame, n_members: int, largest: int) -> Self:
        """Find the hot keys from exact ``(key, size)`` rows, given the sum and the maximum of the sizes."""
        threshold = _hot_key_threshold(sizes.sparkSession, n_members)
        hot_key_counts = (
            sizes.where(sizes[1] >= threshold).collect() if largest >= threshold else []
        )
        return cls(
            {
                key: _compute_shard_count(size / threshold)
                for key, size in hot_key_counts
            }
        )

    def __bool__(self) -> bool:
        return bool(self.shards)

    def __or__(self, other: Self) -> Self:
        return type(self)(
            Counter(self.shards) | Counter(other.shards), self.copies or other.copies
        )

    def contains(self, key_col: str) -> Column:
        return F.col(key_col).isin(list(self.shards))

    def spread(
        self, df: DataFrame, key_col: str, salt_col: str = SALT_COL
    ) -> DataFrame:
        """Add ``salt_col``, holding a shard index for rows with a hot key and 0 for all other rows.

        Salts must be deterministic across task retries, so the salt is a hash of the row. When duplicate
        rows have to be distinguished by position, each partition is sorted first.
        """
        hash_cols = _integer_columns(df)
        if self.copies:
            df = df.sortWithinPartitions(*df.columns)
            hash_cols = [F.monotonically_increasing_id()]
        return df.withColumn(
            salt_col,
            F.pmod(F.xxhash64(*hash_cols), self._n_shards(key_col)).cast("int"),
        )

    def replicate(
        self, df: DataFrame, key_col: str, salt_col: str = SALT_COL
    ) -> DataFrame:
        """Replicate each row once per salt value that :meth:`spread` can assign to its key."""
        return df.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), self._n_shards(key_col) - 1))
        )

    def _n_shards(self, key_col: str) -> Column:
        keys_by_shard_count = defaultdict(list)
        for key, n_shards in self.shards.items():
            keys_by_shard_count[n_shards].append(key)
        cases = [
            F.when(F.col(key_col).isin(keys), n_shards)
            for n_shards, keys in keys_by_shard_count.items()
        ]
        return F.coalesce(*cases, F.lit(1))


def _hot_key_threshold(spark: SparkSession, n_rows: int) -> float:
    n_partitions = max(
        get_shuffle_partitions(spark), count_full_partitions(spark, n_rows)
    )
    return max(get_hot_key_threshold(spark), n_rows / (2 * n_partitions))


def _compute_shard_count(skew_ratio: float) -> int:
    """Return a power-of-four shard count, which limits the distinct counts and keeps the salt expression small."""
    return 4 ** math.ceil(1 + math.log(skew_ratio, 4))


def _integer_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype in ("int", "bigint")]
