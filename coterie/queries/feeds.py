"""Queries over changing graphs. Streaming jobs are backfilled from their source table, with a restart partway through."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from coterie.operators import changes
from coterie.operators.pivot import pivot_cluster
from coterie.plans.maintenance import get_clustering_table, update_pivot_clustering
from coterie.queries import sql_parts as sql
from coterie.queries.inputs import (
    FOLLOW_EDGES_TABLE,
    FRIEND_EDGES_TABLE,
    load_catalog,
    load_graph,
)
from coterie.sources.storage import make_scratch_path
from coterie.sources.tables import read_table
from coterie.streaming.changes import DailyCutChanges, StreamingDegrees, StreamingEdges
from coterie.streaming.ingest import EdgeLineIngest
from coterie.streaming.job import StreamJob, backfill
from coterie.streaming.solutions import StreamingMatching, StreamingPivotLabels

CHANGES_TABLE = "edge_changes"


def _run_backfill(
    spark: SparkSession,
    data_dir: str,
    source_table: str,
    job_factory: Callable[..., StreamJob],
    *inputs: DataFrame,
) -> DataFrame:
    job_dir = make_scratch_path(spark, "stream")
    return backfill(
        read_table(spark, data_dir, source_table),
        lambda: job_factory(spark, job_dir, *inputs),
    )


def stream_edge_line_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream edge lines into an edge table and a quarantine table, and return per-file row counts for both."""
    return _run_backfill(
        spark,
        data_dir,
        "file_lines",
        EdgeLineIngest,
        load_catalog(spark, data_dir).files("edges"),
    )


STREAM_EDGE_LINE_INGEST_SQL = sql.statement(
    sql.PARSED_LINES_CTES,
    """SELECT file_name, count(*) FILTER (is_edge) AS n_edges, count(*) FILTER (is_edge AND a = b) AS n_loops,
              count(*) FILTER (NOT is_edge) AS n_quarantined
       FROM parsed WHERE file_kind = 'edges' GROUP BY file_name""",
)


def stream_edge_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to the stored friendship graph, handling late and duplicate events."""
    return _run_backfill(
        spark,
        data_dir,
        CHANGES_TABLE,
        StreamingEdges,
        read_table(spark, data_dir, FRIEND_EDGES_TABLE),
    )


_CHANGE_FEED_CTES = sql.graph(FRIEND_EDGES_TABLE, simple=True), sql.EDGE_CHANGES_CTES
STREAM_EDGE_TABLE_UPSERT_SQL = sql.statement(*_CHANGE_FEED_CTES, "FROM live")


def stream_live_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the degrees of friendship vertices in the change feed, flagging those above the hub threshold."""
    return _run_backfill(
        spark,
        data_dir,
        CHANGES_TABLE,
        StreamingDegrees,
        read_table(spark, data_dir, FRIEND_EDGES_TABLE),
    )


STREAM_LIVE_DEGREES_SQL = sql.statement(
    *_CHANGE_FEED_CTES,
    "now AS (SELECT vertex_id, count(*) AS n FROM (SELECT unnest([src, dst]) AS vertex_id FROM live) GROUP BY 1)",
    """SELECT vertex_id, coalesce(degrees.degree, 0) AS degree_before, coalesce(n, 0) AS degree,
              coalesce(n, 0) > 50000 AS is_hub
       FROM (SELECT DISTINCT unnest([src, dst]) AS vertex_id FROM counted)
       LEFT JOIN degrees USING (vertex_id) LEFT JOIN now USING (vertex_id)""",
)


def stream_daily_cut_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily edge changes within and across friendship clusters, to signal when to recluster."""
    return _run_backfill(
        spark,
        data_dir,
        CHANGES_TABLE,
        DailyCutChanges,
        read_table(spark, data_dir, "friend_clusters"),
    )


_ENDPOINT_CLUSTER_JOINS = "LEFT JOIN friend_clusters a ON a.vertex_id = src LEFT JOIN friend_clusters b ON b.vertex_id = dst"
STREAM_DAILY_CUT_CHANGES_SQL = sql.statement(
    *_CHANGE_FEED_CTES,
    f"""SELECT changed_at::DATE AS change_day, op,
               count(*) FILTER (coalesce(a.cluster_id, src) = coalesce(b.cluster_id, dst)) AS n_inside,
               count(*) - n_inside AS n_across
        FROM counted {_ENDPOINT_CLUSTER_JOINS} GROUP BY 1, 2""",
)


def stream_pivot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain a one-round pivot clustering over the stream of follower edges."""
    return _run_backfill(spark, data_dir, FOLLOW_EDGES_TABLE, StreamingPivotLabels)


def _one_round_sql(table: str, simple: bool) -> str:
    return sql.statement(
        sql.graph(table, simple),
        sql.trials(1),
        "SELECT vertex_id, cluster_id FROM trials",
    )


STREAM_PIVOT_LABELS_SQL = _one_round_sql(FOLLOW_EDGES_TABLE, simple=False)


def stream_greedy_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an append-only maximal matching over the stream of friendship edges."""
    return _run_backfill(spark, data_dir, FRIEND_EDGES_TABLE, StreamingMatching)


def daily_cost_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily cost of the stored friendship clustering as the graph changes."""
    return changes.compute_daily_cost_history(
        load_graph(spark, data_dir, FRIEND_EDGES_TABLE, simple=True),
        read_table(spark, data_dir, CHANGES_TABLE),
        read_table(spark, data_dir, "friend_clusters"),
    )


DAILY_COST_HISTORY_SQL = sql.statement(
    *_CHANGE_FEED_CTES,
    "days AS (SELECT DISTINCT changed_at::DATE AS change_day FROM counted)",
    """daily AS (
        SELECT change_day, src, dst FROM days JOIN events ON coalesce(changed_at::DATE, change_day) <= change_day
        QUALIFY op = 'add' AND row_number() OVER (
            PARTITION BY change_day, src, dst ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1)""",
    f"""member_pairs AS (
        SELECT coalesce(sum(size * (size - 1) // 2), 0)::BIGINT AS n FROM {sql.sizes("friend_clusters")})""",
    f"""SELECT change_day, count(src) AS n_edges, n_edges - count(*) FILTER (a.cluster_id = b.cluster_id) AS pos_across,
               max(n) - (n_edges - pos_across) AS neg_inside, pos_across + neg_inside AS disagreements
        FROM days LEFT JOIN daily USING (change_day) {_ENDPOINT_CLUSTER_JOINS}, member_pairs GROUP BY change_day""",
)


def incremental_pivot_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the friendship snapshot's pivot clustering, apply the change feed, and return the changed assignments."""
    snapshot = load_graph(spark, data_dir, FRIEND_EDGES_TABLE, simple=True)
    table = get_clustering_table(spark, make_scratch_path(spark, "pivot-clusters"))
    table.replace(pivot_cluster(snapshot))
    return update_pivot_clustering(
        table, snapshot, read_table(spark, data_dir, CHANGES_TABLE)
    )


INCREMENTAL_PIVOT_UPDATE_SQL = f"""
    SELECT vertex_id, a.cluster_id AS old_cluster, b.cluster_id AS new_cluster
    FROM ({_one_round_sql(FRIEND_EDGES_TABLE, simple=True)}) a
    FULL JOIN ({_one_round_sql(f"({STREAM_EDGE_TABLE_UPSERT_SQL})", simple=True)}) b USING (vertex_id)
    WHERE a.cluster_id IS DISTINCT FROM b.cluster_id"""
