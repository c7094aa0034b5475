"""Streaming ingestion of edge file lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from coterie.operators.edges import canonicalize_edges
from coterie.operators.joins import replicate_rows, union_by_name
from coterie.sources.tables import EDGE_SCHEMA, LINE_SCHEMA
from coterie.sources.text import find_malformed_edge_lines, parse_pairs
from coterie.streaming.job import StreamJob


class EdgeLineIngest(StreamJob):
    """Split a stream of ``(line_id, file_name, line_text)`` into an edge table and a quarantine table.

    Only lines from files listed in ``edge_files`` are ingested. Each file must be listed only once.
    """

    def __init__(self, spark: SparkSession, job_dir: str, edge_files: DataFrame):
        super().__init__(spark, job_dir)
        self._edge_files = edge_files.select("file_name")

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        lines = replicate_rows(
            stream, self._edge_files, ["file_name"], row_id="line_id"
        )
        edges = canonicalize_edges(
            parse_pairs(lines).select("line_id", "file_name", "src", "dst")
        )
        return {
            "edges": self.append_sink(edges, "edges"),
            "quarantine": self.append_sink(
                find_malformed_edge_lines(lines), "quarantine"
            ),
        }

    def edges(self) -> DataFrame:
        """Return the ingested edges as ``(line_id, file_name, src, dst)``, with ``src <= dst``."""
        return self.read_appended(
            "edges", f"line_id BIGINT, file_name STRING, {EDGE_SCHEMA}"
        )

    def quarantine(self) -> DataFrame:
        """The malformed lines, each with its ``reason``."""
        return self.read_appended("quarantine", f"{LINE_SCHEMA}, reason STRING")

    def result(self) -> DataFrame:
        """Return per-file counts as ``(file_name, n_edges, n_loops, n_quarantined)``."""
        return (
            union_by_name([self.edges(), self.quarantine()])
            .groupBy("file_name")
            .agg(
                expr("count(src) AS n_edges"),
                expr("count_if(src = dst) AS n_loops"),
                expr("count(reason) AS n_quarantined"),
            )
        )
