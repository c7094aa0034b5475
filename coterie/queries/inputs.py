"""Input loaders and helpers shared by the query modules."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from coterie.operators.clusterings import align_clustering_to_graph
from coterie.operators.edges import canonicalize_edges
from coterie.operators.graph import Graph
from coterie.operators.joins import union_by_name
from coterie.plans.catalog import FileCatalog
from coterie.session import run_concurrently
from coterie.sources.storage import scratch_workspace
from coterie.sources.tables import read_table
from coterie.sources.text import write_edges

FRIEND_EDGES_TABLE = "friend_edges"
FOLLOW_EDGES_TABLE = "follow_edges"

# Maps each edge table to the table that stores its current clustering.
CLUSTERING_TABLES = {
    FRIEND_EDGES_TABLE: "friend_clusters",
    FOLLOW_EDGES_TABLE: "follow_clusters",
}

# The friendship graph has much lower degrees than the follower graph, so it uses a lower hub threshold.
FRIEND_HUB_DEGREE_THRESHOLD = 20


def load_edges(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return canonicalize_edges(read_table(spark, data_dir, name))


def load_graph(
    spark: SparkSession, data_dir: str, name: str, simple: bool = False
) -> Graph:
    return Graph.of(read_table(spark, data_dir, name), simple)


def load_graph_with_clustering(
    spark: SparkSession, data_dir: str, name: str, simple: bool = False
) -> tuple[Graph, DataFrame]:
    """Load a graph and its stored clustering without aligning them."""
    return load_graph(spark, data_dir, name, simple), read_table(
        spark, data_dir, CLUSTERING_TABLES[name]
    )


def load_graph_with_aligned_clustering(
    spark: SparkSession, data_dir: str, name: str, simple: bool = False
) -> tuple[Graph, DataFrame]:
    """Load a graph and its stored clustering, aligned to the graph's current vertices."""
    return align_clustering_to_graph(
        *load_graph_with_clustering(spark, data_dir, name, simple)
    )


def load_catalog(spark: SparkSession, data_dir: str) -> FileCatalog:
    return FileCatalog(
        read_table(spark, data_dir, "data_files"),
        read_table(spark, data_dir, "file_lines"),
    )


@contextmanager
def exported_edge_file(spark: SparkSession, data_dir: str, name: str) -> Iterator[str]:
    """Export an edge table as text for file-based jobs and yield its path. The export is deleted on exit."""
    with scratch_workspace(spark) as scratch_dir:
        write_edges(read_table(spark, data_dir, name), f"{scratch_dir}/{name}")
        yield f"{scratch_dir}/{name}"


def union_over_graphs(
    spark: SparkSession, query: Callable[[str], DataFrame]
) -> DataFrame:
    """Run ``query`` on each edge table and union the results, prepending a ``graph_name`` column."""

    def query_with_graph_name(name: str) -> DataFrame:
        return query(name).selectExpr(f"'{name}' AS graph_name", "*")

    return union_by_name(
        run_concurrently(
            spark, query_with_graph_name, [FRIEND_EDGES_TABLE, FOLLOW_EDGES_TABLE]
        )
    )
