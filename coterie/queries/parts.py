"""Queries that cluster catalogue parts using implicit graphs with rule-based edges."""

from pyspark.sql import DataFrame, SparkSession

from coterie.operators.clusterings import with_cluster_size
from coterie.operators.implicit import cluster_by_proximity, cluster_by_shared_group
from coterie.queries import sql_parts as sql
from coterie.sources.checkpoints import checkpoint
from coterie.sources.tables import read_table

MAX_SIZE_DIFFERENCE = 5


def cluster_similar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster parts of the same brand and similar size in one pivot round, and count disagreements per part."""
    parts = read_table(spark, data_dir, "part")
    vertices = parts.selectExpr(
        "p_partkey AS vertex_id", "p_brand AS block", "p_size AS position"
    )
    return cluster_by_proximity(vertices, MAX_SIZE_DIFFERENCE).withColumnRenamed(
        "vertex_id", "p_partkey"
    )


CLUSTER_SIMILAR_PARTS_SQL = sql.statement(
    """alike AS (
        SELECT a.p_partkey AS src, b.p_partkey AS dst FROM part a JOIN part b USING (p_brand)
        WHERE abs(a.p_size::BIGINT - b.p_size) <= 5)""",
    sql.graph("alike", simple=True),
    sql.trials(1),
    "labels AS (SELECT vertex_id, cluster_id FROM trials)",
    sql.VERTEX_AUDIT_CTE,
    "SELECT vertex_id AS p_partkey, cluster_id, disagreements FROM audit",
)


def cluster_copurchased_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster parts that appear in the same orders using multi-round pivoting."""
    line_items = read_table(spark, data_dir, "lineitem").selectExpr(
        "l_orderkey AS group_id", "l_partkey AS vertex_id"
    )
    clustering = checkpoint(cluster_by_shared_group(line_items))
    return with_cluster_size(clustering.frame).withColumnRenamed(
        "vertex_id", "l_partkey"
    )
