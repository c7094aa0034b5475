"""Batch jobs over a catalog of graph and solution files.

All files are processed in the same passes, with the file name as an additional key. The number of Spark
stages therefore does not grow with the number of files, and a very large file is partitioned like any other.
"""

import logging
import posixpath
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from coterie.operators.clusterings import count_clusters
from coterie.operators.edges import canonicalize_edges
from coterie.operators.graph import Graph
from coterie.operators.joins import join_lookup, union_by_name
from coterie.operators.refine import refine_clusterings
from coterie.operators.trials import select_best_trial_per_graph
from coterie.operators.verify import verify_clustering, verify_matching
from coterie.sources.checkpoints import checkpoint
from coterie.sources.storage import FileSystem
from coterie.sources.tables import TABLE_SCHEMAS, create_report_df, write_table
from coterie.sources.text import (
    find_malformed_edge_lines,
    parse_pairs,
    read_lines,
    write_clustering_per_graph,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FileCatalog:
    """A collection of text files represented as two tables.

    Attributes:
        entries: ``(file_name, file_kind, graph_file)``. The kind is ``edges``, ``clustering`` or
            ``matching``, and ``graph_file`` is the edge file that a solution refers to.
        lines: ``(line_id, file_name, line_text)``. Empty files have no rows in this table.
    """

    entries: DataFrame
    lines: DataFrame

    @classmethod
    def of_edge_folder(cls, spark: SparkSession, folder: str) -> Self:
        """Build a catalog from a folder of edge files. Line ids are unique but are not line numbers."""
        paths = FileSystem(spark, folder).list_files(folder)
        file_names = [
            name
            for name in map(posixpath.basename, paths)
            if not name.startswith(("_", "."))
        ]
        entries = create_report_df(
            spark,
            [(name, "edges", None) for name in file_names],
            TABLE_SCHEMAS["data_files"],
        )
        return cls(
            entries,
            read_lines(spark, folder).selectExpr(
                "monotonically_increasing_id() AS line_id", "*"
            ),
        )

    def without_byte_order_marks(self) -> Self:
        """Return a copy with one leading byte order mark (BOM) stripped from each file, as a file reader would do."""
        bom_lines = (
            self.lines.groupBy("file_name")
            .agg(
                expr("min(line_id) AS line_id"),
                expr(r"min_by(startswith(line_text, '\uFEFF'), line_id) AS marked"),
            )
            .where("marked")
        )
        lines = join_lookup(
            self.lines, bom_lines.drop("file_name"), ["line_id"], "left"
        )
        stripped = lines.withColumn(
            "line_text", expr("IF(marked, substr(line_text, 2), line_text)")
        )
        return type(self)(self.entries, stripped.select(*self.lines.columns))

    def files(self, *kinds: str) -> DataFrame:
        return self.entries.where(self.entries["file_kind"].isin(*kinds))

    def lines_of(self, files: DataFrame) -> DataFrame:
        """Join the lines to ``files`` on ``file_name``, which must be unique in ``files``."""
        return join_lookup(self.lines, files, ["file_name"])

    def edge_lines(self) -> DataFrame:
        return self.lines_of(self.files("edges").select("file_name")).select(
            *self.lines.columns
        )


class EdgeFiles(NamedTuple):
    """The edges ``(line_id, file_name, src, dst)`` of the well-formed files, and the names of the rejected files."""

    edges: DataFrame
    refused: DataFrame


def read_edge_files(catalog: FileCatalog) -> EdgeFiles:
    """Load the edge files strictly. A file with any malformed line is refused whole, and named in the log."""
    parsed = parse_pairs(catalog.edge_lines())
    rejected_files = checkpoint(
        parsed.where("NOT well_formed").select("file_name").distinct()
    )
    for (file_name,) in rejected_files.frame.toLocalIterator():
        log.warning("refused edge file %s: it has malformed lines", file_name)
    edges = join_lookup(parsed, rejected_files, ["file_name"], "left_anti").select(
        "line_id", "file_name", "src", "dst"
    )
    return EdgeFiles(canonicalize_edges(edges), rejected_files.frame)


def quarantine_edge_lines(catalog: FileCatalog, path: str) -> DataFrame:
    """Write every malformed line of the edge files, with its ``reason``, to a new table.

    A line is judged without the byte order mark that may open its file, but is stored as it was written.
    """
    with_raw_text = replace(
        catalog, lines=catalog.lines.selectExpr("*", "line_text AS as_written")
    )
    malformed = find_malformed_edge_lines(
        with_raw_text.without_byte_order_marks().edge_lines()
    )
    return write_table(
        malformed.withColumn("line_text", expr("as_written")).drop("as_written"), path
    )


def read_solution_files(catalog: FileCatalog) -> DataFrame:
    """Parse each solution line into a ``well_formed`` flag and two ids. Matched pairs have the smaller id first."""
    lines = catalog.lines_of(
        catalog.files("clustering", "matching").select("file_name", "file_kind")
    )
    needs_swap = "file_kind = 'matching' AND first_id > second_id"
    return parse_pairs(lines, "first_id", "second_id", extra_columns=True).selectExpr(
        "line_id",
        "file_name",
        "file_kind",
        "well_formed",
        f"IF({needs_swap}, second_id, first_id) AS first_id",
        f"IF({needs_swap}, first_id, second_id) AS second_id",
    )


def read_matched_pairs(catalog: FileCatalog) -> tuple[Graph, DataFrame]:
    """Return the graphs, keyed by ``graph_file``, and the matched pairs ``(graph_file, file_name, src, dst)``."""
    graphs, pairs, _, _ = _load_solutions(catalog, "matching", "src", "dst")
    return graphs, pairs


def verify_clustering_files(catalog: FileCatalog) -> DataFrame:
    """``(file_name, valid, reason, n_clusters, disagreements)`` for every clustering file."""
    return verify_clustering(
        *_load_solutions(catalog, "clustering", "vertex_id", "cluster_id")
    ).drop("graph_file")


def verify_matching_files(catalog: FileCatalog) -> DataFrame:
    """Validate every matching file, returning ``(file_name, valid, reason, n_pairs)``."""
    return verify_matching(*_load_solutions(catalog, "matching", "src", "dst")).drop(
        "graph_file"
    )


def _load_solutions(
    catalog: FileCatalog, kind: str, first_col: str, second_col: str
) -> tuple[Graph, DataFrame, DataFrame, DataFrame]:
    """Return the graphs, the solution rows, the solution keys and the keys of solutions whose graph is malformed.

    Each graph is parsed once, regardless of how many solutions refer to it.
    """
    solutions = catalog.files(kind).select("graph_file", "file_name")
    solution_rows = parse_pairs(
        catalog.lines_of(solutions), first_col, second_col, extra_columns=True
    )
    graph_lines = catalog.lines_of(
        solutions.selectExpr("graph_file AS file_name").distinct()
    )
    edges = checkpoint(
        parse_pairs(graph_lines, extra_columns=True).selectExpr(
            "file_name AS graph_file", "src", "dst"
        )
    )
    malformed_graphs = edges.frame.where("src IS NULL").select("graph_file").distinct()
    return (
        Graph.of(edges, by=["graph_file"]),
        checkpoint(
            solution_rows.select("graph_file", "file_name", first_col, second_col)
        ).frame,
        solutions,
        solutions.join(malformed_graphs, "graph_file"),
    )


def cluster_edge_files(catalog: FileCatalog, output_path: str) -> DataFrame:
    """Run the standard clustering pipeline on every edge file.

    Writes one file per well-formed graph to ``clusterings`` and the returned table ``(file_name, n_edges,
    n_clusters, disagreements)`` to ``summary``. A malformed file gets null metrics and does not affect the others.
    """
    FileSystem(catalog.lines.sparkSession, output_path).require_absent(output_path)
    edges, rejected_files = read_edge_files(catalog)
    valid_files = checkpoint(
        catalog.files("edges")
        .select("file_name")
        .join(rejected_files, "file_name", "left_anti")
    ).frame
    graphs = Graph.of(checkpoint(edges.drop("line_id")), by=["file_name"])
    with graphs.cached() as cached_graphs:
        refined = refine_clusterings(
            cached_graphs, select_best_trial_per_graph(cached_graphs), valid_files
        )
    clusterings = checkpoint(refined.clusterings).frame
    write_clustering_per_graph(clusterings, valid_files, f"{output_path}/clusterings")

    metrics = (
        union_by_name(
            [graphs.edges, count_clusters(clusterings, ["file_name"]), refined.trace]
        )
        .groupBy("file_name")
        .agg(
            expr("count(src) AS n_edges"),
            expr("coalesce(max(n_clusters), 0) AS n_clusters"),
            expr("min(disagreements) AS disagreements"),
        )
    )
    return write_table(
        union_by_name([metrics, rejected_files]), f"{output_path}/summary"
    )
