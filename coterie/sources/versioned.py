"""A versioned Parquet table with atomic updates."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from heapq import nlargest
from itertools import pairwise
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from coterie.operators.joins import join_unskewed
from coterie.sources.checkpoints import Checkpoint, checkpoint
from coterie.sources.storage import FileSystem
from coterie.sources.tables import create_report_df

# Tiered compaction: this many parts at one level are merged into one part at the next, so a row is
# rewritten O(log n) times over n updates. The base part holds most of the data and is only rewritten by ``replace``.
PARTS_PER_FOLD = 8

# Maximum rows per Parquet page. Parts are sorted by key, so scans skip pages whose range has no requested key.
PAGE_ROWS = 4096

# Limits on the key ranges pushed down to a scan, and on the narrower ranges they are coalesced from.
MAX_PUSHED_RANGES = 256
MAX_LISTED_RANGES = 16_384

# An inclusive range of keys.
type KeyRange = tuple[int, int]


@dataclass(frozen=True)
class Commit:
    """A table snapshot: its Parquet directories, oldest first, and the writer's commit metadata (``notes``)."""

    version: int = 0
    parts: Sequence[str] = ()
    notes: dict[str, Any] = field(default_factory=dict)


class VersionedTable:
    """A single-writer table whose updates become visible when a small commit file is published.

    Each update writes only its own rows to a new directory, so readers never see a failed update.
    With integer ``keys``, later rows replace earlier ones; without keys, the table is append-only.
    Metadata is committed with the rows, so a restarted job can tell what it has already processed.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.columns = StructType.fromDDL(schema).names
        self._files = FileSystem(spark, path)
        commit_files = self._files.list_files(path, "commit-")
        self.head = (
            Commit(**json.loads(self._files.read_text(commit_files[-1])))
            if commit_files
            else Commit()
        )

    @property
    def exists(self) -> bool:
        return self.head.version > 0

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this ``batch_id`` or a later one has been committed."""
        return self.head.notes.get("batch_id", -1) >= batch_id

    def read(self) -> DataFrame:
        """Read the current snapshot. Later updates do not affect the returned DataFrame."""
        if not self.head.parts:
            return create_report_df(self.spark, [], self.schema)
        base_part, *delta_parts = self.head.parts
        if self.keys and delta_parts:
            unchanged_df = self._scan([base_part]).join(
                self._scan(delta_parts), self.keys, "left_anti"
            )
            rows = unchanged_df.unionByName(self._latest(self._scan(delta_parts)))
        else:
            rows = self._scan(self.head.parts)
        return rows.where("NOT deleted").select(*self.columns)

    def read_keys(self, lookup_keys: Checkpoint) -> DataFrame:
        """Read the committed rows matching ``lookup_keys``. For a small key set, no other rows are shuffled.

        Predicate pushdown on the first key column skips pages that cannot match. Above :data:`MAX_PUSHED_RANGES`
        values, the scan skips only the widest gaps between them.
        """
        if not self.head.parts:
            return self.read()
        ranges = _coalesce_ranges(_compute_key_ranges(lookup_keys.frame, self.keys[0]))
        pruned_df = self._scan(self.head.parts).where(
            _build_range_predicate(self.keys[0], ranges)
        )
        versions_df = join_unskewed(
            pruned_df, lookup_keys.select(*self.keys), self.keys, "left_semi"
        )
        return self._latest(versions_df).where("NOT deleted").select(*self.columns)

    def replace(self, rows: DataFrame, **metadata: Any) -> None:
        """Overwrite the table with ``rows``."""
        self._commit([self._write(rows)], metadata)

    def annotate(self, **metadata: Any) -> None:
        """Commit new metadata without changing the data."""
        self._commit(self.head.parts, metadata)

    def upsert(self, rows: DataFrame, **metadata: Any) -> None:
        """Upsert ``rows``, which must be unique by key. A true value in optional column ``deleted`` deletes the key."""
        parts, level = [*self.head.parts, self._write(rows)], 0
        while (
            sum(part.startswith(f"rows-{level}-") for part in parts[1:])
            == PARTS_PER_FOLD
        ):
            level += 1
            parts[-PARTS_PER_FOLD:] = [
                self._write(self._latest(self._scan(parts[-PARTS_PER_FOLD:])), level)
            ]
        self._commit(parts, metadata)

    def merge(self, rows: DataFrame) -> DataFrame:
        """Upsert only the ``rows`` that change the table, skipping the commit if there are none.

        Returns the changed keys with the structs ``old`` (null for an insert) and ``new`` (null for a delete).
        """
        values = f"struct({', '.join(column for column in self.columns if column not in self.keys)})"
        source = checkpoint(
            _with_deleted_flag(rows).selectExpr(
                *self.keys, f"IF(deleted, NULL, {values}) AS new"
            )
        )
        target_df = self.read_keys(source).selectExpr(*self.keys, f"{values} AS old")
        changes = checkpoint(
            source.frame.join(target_df, self.keys, "left").where(
                "old IS DISTINCT FROM new"
            )
        )
        if changes.n_rows:
            self.upsert(
                changes.frame.selectExpr(*self.keys, "new.*", "new IS NULL AS deleted")
            )
        return changes.frame

    def _write(self, rows: DataFrame, level: int = 0) -> str:
        part = f"rows-{level}-{uuid4().hex}"
        part_df = _with_deleted_flag(rows).selectExpr(
            *self.columns, "deleted", f"{self.head.version + 1}L AS version"
        )
        sorted_df = part_df.orderBy(*self.keys) if self.keys else part_df
        sorted_df.write.option("parquet.page.row.count.limit", PAGE_ROWS).parquet(
            f"{self.path}/{part}"
        )
        return part

    def _commit(self, parts: Sequence[str], metadata: dict[str, Any]) -> None:
        commit = Commit(self.head.version + 1, parts, {**self.head.notes, **metadata})
        self._files.publish_text(
            f"{self.path}/commit-{commit.version:012}.json", json.dumps(asdict(commit))
        )
        self.head = commit

    def _scan(self, parts: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, deleted BOOLEAN, version BIGINT"
        )
        return reader.parquet(*(f"{self.path}/{part}" for part in parts))

    def _latest(self, rows: DataFrame) -> DataFrame:
        """Return the latest row per key, including tombstones, or all rows if the table has no keys."""
        if not self.keys:
            return rows
        return (
            rows.groupBy(*self.keys)
            .agg(expr("max_by(struct(*), version) AS latest"))
            .select("latest.*")
        )


def _compute_key_ranges(rows: DataFrame, key: str) -> list[KeyRange]:
    """Return at most :data:`MAX_LISTED_RANGES` sorted, disjoint ranges covering every value of an integer column.

    Each distinct value gets its own range if the limit allows. Otherwise values are bucketed by their high bits.
    """
    keys_df = rows.selectExpr(f"bigint({key}) AS value").dropna()

    def collect_ranges(shift_bits: int) -> list[KeyRange]:
        buckets = keys_df.groupBy(expr(f"shiftright(value, {shift_bits})"))
        ranges_df = buckets.agg(
            expr("min(value) AS low"), expr("max(value) AS high")
        ).select("low", "high")
        return list(map(tuple, ranges_df.orderBy("low").take(MAX_LISTED_RANGES + 1)))

    if len(ranges := collect_ranges(0)) <= MAX_LISTED_RANGES:
        return ranges
    shifts = range(3, 64, 4)
    estimates = keys_df.selectExpr(
        *(f"approx_count_distinct(shiftright(value, {bits}))" for bits in shifts)
    ).first()
    candidates = (
        collect_ranges(bits)
        for bits, n_buckets in zip(shifts, estimates)
        if n_buckets <= MAX_LISTED_RANGES
    )
    return next(ranges for ranges in candidates if len(ranges) <= MAX_LISTED_RANGES)


def _coalesce_ranges(ranges: Sequence[KeyRange]) -> Sequence[KeyRange]:
    """Merge sorted, disjoint ranges into at most :data:`MAX_PUSHED_RANGES` ranges of minimal total width."""
    if len(ranges) <= MAX_PUSHED_RANGES:
        return ranges
    splits = nlargest(
        MAX_PUSHED_RANGES - 1,
        range(1, len(ranges)),
        key=lambda i: ranges[i][0] - ranges[i - 1][1],
    )
    return [
        (ranges[start][0], ranges[end - 1][1])
        for start, end in pairwise([0, *sorted(splits), len(ranges)])
    ]


def _build_range_predicate(key: str, ranges: Sequence[KeyRange]) -> str:
    """Build a binary search predicate over sorted ranges. Parquet would only use the min and max of an ``IN`` list."""
    if len(ranges) <= 4:
        terms = (
            (
                f"{key} = {low}L"
                if low == high
                else f"{key} >= {low}L AND {key} <= {high}L"
            )
            for low, high in ranges
        )
        return " OR ".join(terms) or "false"
    mid = len(ranges) // 2
    left = _build_range_predicate(key, ranges[:mid])
    right = _build_range_predicate(key, ranges[mid:])
    return f"{key} < {ranges[mid][0]}L AND ({left}) OR {key} >= {ranges[mid][0]}L AND ({right})"


def _with_deleted_flag(rows: DataFrame) -> DataFrame:
    return (
        rows if "deleted" in rows.columns else rows.selectExpr("*", "false AS deleted")
    )
