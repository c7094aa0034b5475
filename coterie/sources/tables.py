"""Schemas and I/O for the Parquet tables in a data directory, plus small report tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_SCHEMA = "src BIGINT, dst BIGINT"
CLUSTERING_SCHEMA = "vertex_id BIGINT, cluster_id BIGINT"
LINE_SCHEMA = "line_id BIGINT, file_name STRING, line_text STRING"
CHANGE_SCHEMA = f"change_id BIGINT, changed_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, op STRING, {EDGE_SCHEMA}"

# Read schema for each table in a data directory.
TABLE_SCHEMAS = {
    "friend_edges": EDGE_SCHEMA,
    "follow_edges": EDGE_SCHEMA,
    "friend_clusters": CLUSTERING_SCHEMA,
    "follow_clusters": CLUSTERING_SCHEMA,
    "vertex_keys": "vertex_id BIGINT, pivot_key DOUBLE",
    "submitted_clusterings": f"submission STRING, {CLUSTERING_SCHEMA}",
    "submitted_matchings": f"submission STRING, {EDGE_SCHEMA}",
    "data_files": "file_name STRING, file_kind STRING, graph_file STRING",
    "file_lines": LINE_SCHEMA,
    "edge_changes": CHANGE_SCHEMA,
    "signed_pairs": f"pair_id BIGINT, {EDGE_SCHEMA}, weight DOUBLE",
    "part": "p_partkey BIGINT, p_brand STRING, p_size BIGINT",
    "lineitem": "l_orderkey BIGINT, l_partkey BIGINT",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of job metrics, such as the cost per sweep."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
