"""Base class and helpers for streaming jobs with persistent state and exactly-once batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from coterie.sources.checkpoints import Checkpoint, checkpoint
from coterie.sources.storage import FileSystem, scratch_workspace


class StreamJob(ABC):
    """A streaming job that stores its tables and stream offsets in ``job_dir``.

    A new instance on the same directory resumes from the last checkpoint. Spark may then replay the last
    batch; each table records its last committed batch, so no row is lost or counted twice.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.folder = job_dir

    @abstractmethod
    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name, without starting them."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    def start(self, stream: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        """Start the job with the given ``DataStreamWriter.trigger`` options. By default, batches run back to back."""
        return [
            sink.option("checkpointLocation", f"{self.folder}/offsets/{name}")
            .trigger(**trigger or {"processingTime": "0 seconds"})
            .start()
            for name, sink in self.sinks(stream).items()
        ]

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        queries = self.start(stream, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def append_sink(self, df: DataFrame, table_name: str) -> DataStreamWriter:
        """Return a writer that appends to a Parquet table in the job directory using Spark's exactly-once file sink."""
        return df.writeStream.format("parquet").option(
            "path", f"{self.folder}/{table_name}"
        )

    def read_appended(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table_name}")


def create_batch_sink(
    df: DataFrame,
    process_batch: Callable[[Checkpoint, int], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Create a ``foreachBatch`` sink that passes each micro-batch and its id to ``process_batch``.

    Each batch is fully materialized once, even if ``process_batch`` skips it, because upstream stateful
    operators only commit their state when the whole batch is consumed.
    """
    return df.writeStream.outputMode(output_mode).foreachBatch(
        lambda batch_df, batch_id: process_batch(checkpoint(batch_df), batch_id)
    )


def backfill(
    history_df: DataFrame, job_factory: Callable[[], StreamJob], n_deliveries: int = 2
) -> DataFrame:
    """Replay a stored table through a streaming job in ``n_deliveries`` increments and return the job's result.

    Rows are randomly partitioned, and each partition is published atomically to a temporary input directory.
    The job is recreated for each increment, as it would be by a scheduler, and resumes from its own directory.
    """
    spark = history_df.sparkSession
    with scratch_workspace(spark) as scratch_dir:
        fs = FileSystem(spark, scratch_dir)
        input_dir = f"{scratch_dir}/feed"
        fs.make_folder(input_dir)
        stream = spark.readStream.schema(history_df.schema).parquet(
            input_dir, recursiveFileLookup=True
        )
        deliveries_df = history_df.selectExpr(
            "*", f"int(rand(0) * {n_deliveries}) AS delivery"
        )
        deliveries_df.write.partitionBy("delivery").parquet(f"{scratch_dir}/pending")
        for delivery_id in range(n_deliveries):
            if fs.exists(
                partition_dir := f"{scratch_dir}/pending/delivery={delivery_id}"
            ):
                fs.publish(partition_dir, f"{input_dir}/{delivery_id}")
            job = job_factory()
            job.catch_up(stream)
    return job.result()
