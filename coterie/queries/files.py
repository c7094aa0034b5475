"""Queries that read, write and validate text files."""

from pyspark.sql import DataFrame, SparkSession

from coterie.operators import verify
from coterie.plans import catalog
from coterie.queries import sql_parts as sql
from coterie.queries.inputs import FOLLOW_EDGES_TABLE, exported_edge_file, load_catalog
from coterie.sources import text
from coterie.sources.checkpoints import checkpoint
from coterie.sources.storage import make_scratch_path
from coterie.sources.tables import read_table


def read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the follower edges to an edge file and read them back."""
    with exported_edge_file(spark, data_dir, FOLLOW_EDGES_TABLE) as path:
        return checkpoint(text.read_edges(spark, path)).frame


READ_EDGES_SQL = "FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL"


def read_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the submitted pairs to a matching file and read them back with the smaller id first."""
    with exported_edge_file(spark, data_dir, "submitted_matchings") as path:
        return checkpoint(text.read_matching(spark, path)).frame


READ_MATCHING_SQL = sql.statement(sql.graph("submitted_matchings"), "FROM edges")


def _export_clustering(
    spark: SparkSession, data_dir: str, table_name: str, single_file: bool
) -> str:
    path = make_scratch_path(spark, table_name)
    text.write_clustering(read_table(spark, data_dir, table_name), path, single_file)
    return path


def read_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored friendship clustering to a clustering file and read it back."""
    return text.read_clustering(
        spark, _export_clustering(spark, data_dir, "friend_clusters", single_file=True)
    )


READ_CLUSTERING_SQL = "FROM friend_clusters"

_NUMBERED_LINES_TEMPLATE = """
    SELECT row_number() OVER (ORDER BY line_text) AS line_no, line_text
    FROM (SELECT concat(vertex_id, ',', cluster_id) AS line_text FROM {})"""


def write_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the friendship clustering as ordered part files, and return their numbered lines."""
    return text.read_numbered_lines(
        spark, _export_clustering(spark, data_dir, "friend_clusters", single_file=False)
    )


WRITE_CLUSTERING_SQL = _NUMBERED_LINES_TEMPLATE.format("friend_clusters")


def write_clustering_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the follower clustering as a single lexicographically sorted file, and return its numbered lines."""
    return text.read_numbered_lines(
        spark, _export_clustering(spark, data_dir, "follow_clusters", single_file=True)
    )


WRITE_CLUSTERING_FILE_SQL = _NUMBERED_LINES_TEMPLATE.format("follow_clusters")


def read_edge_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The oriented edges of the catalogued edge files that have no malformed line. A file may open with a BOM."""
    return catalog.read_edge_files(
        load_catalog(spark, data_dir).without_byte_order_marks()
    ).edges


_BOM_STRIPPED_LINES_CTE = """
    file_lines AS (
        SELECT line_id, file_name, line_text AS as_written,
               if(line_id = min(line_id) OVER (PARTITION BY file_name) AND starts_with(line_text, chr(65279)),
                  line_text[2:], line_text) AS line_text
        FROM file_lines)"""
READ_EDGE_FILES_SQL = sql.statement(
    _BOM_STRIPPED_LINES_CTE,
    sql.PARSED_LINES_CTES,
    """SELECT line_id, file_name, least(a, b) AS src, greatest(a, b) AS dst FROM parsed
       WHERE file_kind = 'edges' QUALIFY bool_and(is_edge) OVER (PARTITION BY file_name)""",
)


def edge_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return every malformed edge line, with its rejection reason."""
    return catalog.quarantine_edge_lines(
        load_catalog(spark, data_dir), make_scratch_path(spark, "quarantine")
    )


EDGE_LINE_QUARANTINE_SQL = sql.statement(
    _BOM_STRIPPED_LINES_CTE,
    sql.PARSED_LINES_CTES,
    """SELECT line_id, file_name, file_lines.as_written AS line_text,
              CASE WHEN body = '' THEN 'blank' WHEN n_fields <> 2 THEN 'field_count'
                   WHEN NOT integers THEN 'not_integer' ELSE 'out_of_range' END AS reason
       FROM parsed JOIN file_lines USING (line_id, file_name) WHERE file_kind = 'edges' AND NOT is_edge""",
)


def read_solution_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lines of the catalog's clustering and matching files using the verifiers' rules."""
    return catalog.read_solution_files(load_catalog(spark, data_dir))


READ_SOLUTION_FILES_SQL = sql.statement(
    sql.PARSED_LINES_CTES,
    """SELECT line_id, file_name, file_kind, well_formed, if(file_kind = 'matching', least(a, b), a) AS first_id,
              if(file_kind = 'matching', greatest(a, b), b) AS second_id
       FROM parsed WHERE file_kind IN ('clustering', 'matching')""",
)


def duplicate_matched_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate pairs within each matching file in the catalog."""
    _, pairs = catalog.read_matched_pairs(load_catalog(spark, data_dir))
    return verify.find_duplicate_matched_edges(pairs, ["file_name"])


def foreign_matched_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs in each matching file in the catalog that are missing from its graph file's well-formed lines."""
    graphs, pairs = catalog.read_matched_pairs(load_catalog(spark, data_dir))
    return verify.find_matched_non_edges(
        graphs.edges, pairs, ["graph_file", "file_name"]
    )


_FILE_PAIRS_CTE = """
    pairs AS (
        SELECT file_name, least(a, b) AS src, greatest(a, b) AS dst, count(*) AS n_rows
        FROM parsed WHERE well_formed GROUP BY ALL),
    matched AS (SELECT graph_file, pairs.* FROM pairs JOIN data_files USING (file_name) WHERE file_kind = 'matching')"""
DUPLICATE_MATCHED_EDGES_SQL = sql.statement(
    sql.PARSED_LINES_CTES,
    _FILE_PAIRS_CTE,
    "SELECT * EXCLUDE (graph_file) FROM matched WHERE n_rows > 1",
)
FOREIGN_MATCHED_EDGES_SQL = sql.statement(
    sql.PARSED_LINES_CTES,
    _FILE_PAIRS_CTE,
    "FROM matched m ANTI JOIN pairs g ON g.file_name = m.graph_file AND g.src = m.src AND g.dst = m.dst",
)

_SOLUTION_LINES_SQL = "parsed p WHERE p.file_name = f.file_name"
_GRAPH_LINES_SQL = "parsed p WHERE p.file_name = f.graph_file"


def verify_clustering_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each clustering in the catalog against its graph file, and report its cluster count and cost."""
    return catalog.verify_clustering_files(load_catalog(spark, data_dir))


VERIFY_CLUSTERING_FILES_SQL = sql.statement(
    sql.PARSED_LINES_CTES,
    """costs AS (
        SELECT file_name, sum(cost)::BIGINT AS cost FROM (
            SELECT f.file_name, if(x.b = y.b, -1, 1) AS cost
            FROM data_files f JOIN parsed e ON e.file_name = f.graph_file
            JOIN parsed x ON x.file_name = f.file_name AND x.a = e.a
            JOIN parsed y ON y.file_name = f.file_name AND y.a = e.b
            UNION ALL SELECT file_name, count(*) * (count(*) - 1) // 2 FROM parsed GROUP BY file_name, b)
        GROUP BY file_name)""",
    f"""verdicts AS (
        SELECT file_name, (SELECT count(DISTINCT b) FROM {_SOLUTION_LINES_SQL}) AS n_labels, CASE
            WHEN EXISTS (FROM {_SOLUTION_LINES_SQL} AND NOT well_formed) THEN 'malformed_solution'
            WHEN (SELECT count(a) > count(DISTINCT a) FROM {_SOLUTION_LINES_SQL}) THEN 'duplicate_vertex'
            WHEN EXISTS (FROM {_GRAPH_LINES_SQL} AND NOT well_formed) THEN 'malformed_graph'
            WHEN (SELECT list_sort(list(a)) FROM {_SOLUTION_LINES_SQL}) IS DISTINCT FROM
                 (SELECT list_sort(list_distinct(flatten(list([a, b])))) FROM {_GRAPH_LINES_SQL}) THEN 'vertex_set_mismatch'
            ELSE 'ok' END AS reason
        FROM data_files f WHERE file_kind = 'clustering')""",
    """SELECT file_name, reason = 'ok' AS valid, reason, if(valid, n_labels, NULL) AS n_clusters,
              if(valid, coalesce(cost, 0), NULL) AS disagreements
       FROM verdicts LEFT JOIN costs USING (file_name)""",
)


def verify_matching_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each matching in the catalog against its graph file, and report its size."""
    return catalog.verify_matching_files(load_catalog(spark, data_dir))


VERIFY_MATCHING_FILES_SQL = sql.statement(
    sql.PARSED_LINES_CTES,
    f"""verdicts AS (
        SELECT file_name, (SELECT count(*) FROM {_SOLUTION_LINES_SQL}) AS n_lines, CASE
            WHEN EXISTS (FROM {_SOLUTION_LINES_SQL} AND NOT well_formed) THEN 'malformed_solution'
            WHEN (SELECT count(*) > count(DISTINCT list_sort([a, b])) FROM {_SOLUTION_LINES_SQL}) THEN 'duplicate_edge'
            WHEN EXISTS (FROM {_GRAPH_LINES_SQL} AND NOT well_formed) THEN 'malformed_graph'
            WHEN EXISTS (SELECT list_sort([a, b]) FROM {_SOLUTION_LINES_SQL} EXCEPT SELECT list_sort([a, b]) FROM {_GRAPH_LINES_SQL})
                THEN 'not_in_graph'
            WHEN (SELECT 2 * count(*) > list_unique(flatten(list([a, b]))) FROM {_SOLUTION_LINES_SQL}) THEN 'shared_vertex'
            ELSE 'ok' END AS reason
        FROM data_files f WHERE file_kind = 'matching')""",
    "SELECT file_name, reason = 'ok' AS valid, reason, if(valid, n_lines, NULL) AS n_pairs FROM verdicts",
)


def graph_results_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster every catalogued edge file, and tabulate its edges, clusters and disagreements."""
    bom_stripped_catalog = load_catalog(spark, data_dir).without_byte_order_marks()
    return catalog.cluster_edge_files(
        bom_stripped_catalog, make_scratch_path(spark, "graph-results")
    )
