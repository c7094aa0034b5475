"""File-based jobs. Each takes two paths and is also available as a ``python -m coterie`` command.

Jobs that write output fail fast if the output path already exists, and fail on malformed input lines.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession

from coterie.operators.graph import Graph
from coterie.operators.matching import greedy_matching
from coterie.operators.verify import require_valid, verify_clustering, verify_matching
from coterie.plans.catalog import FileCatalog, cluster_edge_files
from coterie.plans.clustering import (
    ClusteringRun,
    auto_cluster,
    correlation_cluster,
    correlation_cluster_hub,
    multi_round_cluster,
)
from coterie.session import timed
from coterie.sources.checkpoints import Checkpoint, checkpoint
from coterie.sources.storage import FileSystem
from coterie.sources.tables import EDGE_SCHEMA, create_report_df, write_table
from coterie.sources.text import (
    has_byte_order_mark,
    find_malformed_edge_lines,
    parse_pairs,
    read_edges,
    read_lines,
    read_matching,
    write_clustering,
    write_edges,
)

log = logging.getLogger(__name__)


def cluster_file(
    spark: SparkSession, input_path: str, output_path: str
) -> ClusteringRun:
    """Cluster an edge file: best of ten one-round pivot trials, then standard sweeps."""
    return _cluster_file(
        spark, input_path, output_path, correlation_cluster, simple=False
    )


def cluster_file_hub(
    spark: SparkSession, input_path: str, output_path: str
) -> ClusteringRun:
    """Cluster a follower graph: best of ten one-round pivot trials, then sweeps with hub assignments fixed."""
    return _cluster_file(
        spark, input_path, output_path, correlation_cluster_hub, simple=False
    )


def cluster_file_multi_round(
    spark: SparkSession, input_path: str, output_path: str
) -> ClusteringRun:
    """Cluster an edge file: best of ten multi-round pivot trials, then cost-reducing moves and merges."""
    return _cluster_file(
        spark, input_path, output_path, multi_round_cluster, simple=True
    )


def cluster_file_auto(
    spark: SparkSession, input_path: str, output_path: str
) -> ClusteringRun:
    """Cluster an edge file with a preset chosen from its size and degree skew."""
    return _cluster_file(spark, input_path, output_path, auto_cluster, simple=True)


def _cluster_file(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    cluster_fn: Callable[[Graph], ClusteringRun],
    simple: bool,
) -> ClusteringRun:
    FileSystem(spark, output_path).require_absent(output_path)
    with timed("the whole run"):
        with timed("load"):
            graph = _load_graph(spark, input_path, simple)
        run = cluster_fn(graph)
        with timed("save"):
            write_clustering(run.clustering, output_path)
    log.info("wrote a clustering with %d disagreements to %s", run.cost, output_path)
    return run


def cluster_folder(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Cluster every edge file in a folder and write a summary table. A malformed file does not fail the others."""
    return cluster_edge_files(
        FileCatalog.of_edge_folder(spark, input_path), output_path
    )


def quarantine_file(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Write an edge file's malformed lines to a quarantine table, each with its rejection reason."""
    FileSystem(spark, output_path).require_absent(output_path)
    malformed = write_table(
        find_malformed_edge_lines(read_lines(spark, input_path)), output_path
    )
    log.info("wrote %d malformed lines to %s", malformed.count(), output_path)
    return malformed


def _load_graph(spark: SparkSession, path: str, simple: bool = False) -> Graph:
    """Parse an edge file once, failing at once on a malformed line."""
    return Graph.of(checkpoint(read_edges(spark, path)), simple)


def match_file(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write a greedy maximal matching of an edge file, then read it back and verify it."""
    FileSystem(spark, output_path).require_absent(output_path)
    graph = _load_graph(spark, input_path, simple=True)
    write_edges(greedy_matching(graph), output_path)
    matching = read_matching(spark, output_path)
    require_valid(verify_matching(graph, matching))
    log.info("wrote a verified matching to %s", output_path)
    return matching


def verify_clustering_file(
    spark: SparkSession, graph_path: str, solution_path: str
) -> Row:
    """Check a clustering file against its edge file, and report its clusters and disagreements."""
    graph, malformed = _read_graph_permissive(spark, graph_path)
    clustering = _read_pairs_permissive(
        spark, solution_path, "vertex_id", "cluster_id"
    ).frame
    return verify_clustering(graph, clustering, malformed_graph=malformed).first()


def verify_matching_file(
    spark: SparkSession, graph_path: str, solution_path: str
) -> Row:
    """Validate a matching file against its edge file, and report the matching size."""
    graph, malformed = _read_graph_permissive(spark, graph_path)
    matching = _read_pairs_permissive(spark, solution_path, "src", "dst").frame
    return verify_matching(graph, matching, malformed_graph=malformed).first()


def _read_graph_permissive(spark: SparkSession, path: str) -> tuple[Graph, DataFrame]:
    raw_edges = _read_pairs_permissive(spark, path, "src", "dst")
    return Graph.of(raw_edges), raw_edges.frame.where("src IS NULL")


def _read_pairs_permissive(
    spark: SparkSession, path: str, first_col: str, second_col: str
) -> Checkpoint:
    """Read the first two fields of each line. Malformed lines become null rows, and a byte order mark adds one."""
    pairs = parse_pairs(
        read_lines(spark, path), first_col, second_col, extra_columns=True
    ).select(first_col, second_col)
    if has_byte_order_mark(spark, path):
        pairs = pairs.union(create_report_df(spark, [(None, None)], EDGE_SCHEMA))
    return checkpoint(pairs)
