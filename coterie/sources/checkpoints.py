"""Reliable checkpoints that collect metrics while writing."""

from dataclasses import dataclass, field, replace
from typing import Any, Self

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from coterie.functions.sizes import fixed_bytes, variable_bytes
from coterie.session import is_partition_coalescing_enabled, get_shuffle_partitions
from coterie.sources.storage import get_checkpoint_dir

BYTES_PER_FILE = 8 << 20


@dataclass(frozen=True)
class Checkpoint:
    """A DataFrame checkpointed to shared storage, with its size statistics and any observed aggregates."""

    frame: DataFrame
    n_rows: int
    totals: dict[str, Any] = field(default_factory=dict)
    n_variable_bytes: int = 0
    n_source_bytes: int = 0

    @property
    def n_bytes(self) -> int:
        """Estimated in-memory size of the rows when broadcast."""
        return self.n_rows * fixed_bytes(self.frame.schema) + self.n_variable_bytes

    def subset(self, condition: str, n_rows: int | None = None) -> Self:
        """Filter the rows without checkpointing again. If ``n_rows`` is omitted, the size is an upper bound."""
        n_rows = self.n_rows if n_rows is None else n_rows
        return replace(
            self, frame=self.frame.where(condition), n_rows=n_rows, totals={}
        )

    def select(self, *columns: str) -> Self:
        """Project columns without checkpointing again. The projection must not enlarge any string or array."""
        return replace(self, frame=self.frame.selectExpr(*columns))

    def expand(self, frame: DataFrame, max_rows: int) -> Self:
        """Wrap a derived DataFrame of at most ``max_rows`` rows without checkpointing or counting it.

        String and array sizes are not measured, so it may be joined to a lookup table but should not be used as one.
        """
        return type(self)(
            frame, max_rows, n_source_bytes=max(self.n_bytes, self.n_source_bytes)
        )

    def derive(self, frame: DataFrame, **totals: str) -> "Checkpoint":
        """Run :func:`checkpoint` on a derived DataFrame, limiting the file count based on the source size.

        Adaptive query execution normally handles this. Without it, every small step of a job would write and
        read one file per shuffle partition. Using ``coalesce`` is not an option, because some operators hold
        the memory of every partition until their task ends.
        """
        spark = frame.sparkSession
        n_bytes = max(self.n_bytes, self.n_source_bytes)
        n_files = max(spark.sparkContext.defaultParallelism, n_bytes // BYTES_PER_FILE)
        if not is_partition_coalescing_enabled(
            spark
        ) and n_files < get_shuffle_partitions(spark):
            frame = frame.repartition(n_files)
        return replace(checkpoint(frame, **totals), n_source_bytes=n_bytes)


def checkpoint(frame: DataFrame, **totals: str) -> Checkpoint:
    """Materialize ``frame`` as a reliable checkpoint that survives executor loss.

    ``totals`` maps names to aggregate expressions. They are evaluated in the pass that writes the rows,
    so a loop can check its stopping condition without an extra Spark job.
    """
    get_checkpoint_dir(frame.sparkSession)
    observation = Observation()
    size_exprs = {
        "n_rows": "count(1)",
        "n_variable_bytes": f"coalesce(sum({variable_bytes(frame.schema) or 0}), 0)",
    }
    metric_exprs = [
        expr(f"{agg_expr} AS {name}")
        for name, agg_expr in {**size_exprs, **totals}.items()
    ]
    checkpointed_df = frame.observe(observation, *metric_exprs).checkpoint()
    metrics = dict(observation.get)
    n_rows, n_variable_bytes = (metrics.pop(name) for name in size_exprs)
    return Checkpoint(
        _drop_size_estimate(checkpointed_df), n_rows, metrics, n_variable_bytes
    )


def _drop_size_estimate(checkpointed_df: DataFrame) -> DataFrame:
    """Drop the optimizer's size estimate that a checkpoint inherits from its source plan.

    Every join multiplies the estimate, so in a loop its digit count grows geometrically until planning takes
    longer than execution. Without it, Spark chooses join strategies from runtime statistics.
    """
    spark = checkpointed_df.sparkSession
    plan = checkpointed_df._jdf.queryExecution().analyzed()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(plan.rdd(), plan.schema(), False),
        spark,
    )
