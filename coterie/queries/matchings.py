"""Queries that compute, validate and repair matchings of the friendship graph."""

from pyspark.sql import DataFrame, SparkSession

from coterie.operators import matching, submissions, verify
from coterie.operators.submissions import SUBMISSION_COL, get_submission_names
from coterie.plans.maintenance import write_repaired_matchings
from coterie.queries import sql_parts as sql
from coterie.queries.inputs import FRIEND_EDGES_TABLE, load_edges, load_graph
from coterie.sources.storage import make_scratch_path
from coterie.sources.tables import read_table


def _load_submitted_matchings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "submitted_matchings")


def greedy_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a deterministic maximal matching, which is at least half the size of a maximum matching."""
    return matching.greedy_matching(
        load_graph(spark, data_dir, FRIEND_EDGES_TABLE, simple=True)
    )


def matching_augment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a maximal matching with no length-3 augmenting path, a 2/3-approximation of the maximum size."""
    graph = load_graph(spark, data_dir, FRIEND_EDGES_TABLE, simple=True)
    return matching.augment_matching(
        graph, matching.maximal_matching(graph.edges, graph.keys)
    )


_PAIRS_CTE = """
    pairs AS (
        SELECT submission, least(src, dst) AS src, greatest(src, dst) AS dst, count(*) AS n_rows
        FROM submitted_matchings m WHERE m.src IS NOT NULL AND m.dst IS NOT NULL GROUP BY 1, 2, 3)"""


def duplicate_matched_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate pairs in each submitted matching, ignoring direction."""
    return verify.find_duplicate_matched_edges(
        _load_submitted_matchings(spark, data_dir), [SUBMISSION_COL]
    )


DUPLICATE_MATCHED_PAIRS_SQL = sql.statement(_PAIRS_CTE, "FROM pairs WHERE n_rows > 1")


def foreign_matched_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs in each submitted matching that are not edges of the graph."""
    return verify.find_matched_non_edges(
        load_edges(spark, data_dir, FRIEND_EDGES_TABLE),
        _load_submitted_matchings(spark, data_dir),
        [SUBMISSION_COL],
    )


FOREIGN_MATCHED_PAIRS_SQL = sql.statement(
    sql.graph(FRIEND_EDGES_TABLE),
    _PAIRS_CTE,
    "FROM pairs ANTI JOIN edges USING (src, dst)",
)


def matching_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vertices that appear more than once in a submitted matching."""
    return verify.find_matching_conflicts(
        _load_submitted_matchings(spark, data_dir), [SUBMISSION_COL]
    )


MATCHING_CONFLICTS_SQL = sql.statement(
    _PAIRS_CTE,
    """SELECT submission, vertex_id, sum(n_rows)::BIGINT AS degree, count(*) FILTER (src <> dst) AS n_partners
       FROM (SELECT *, unnest([src, dst]) AS vertex_id FROM pairs) GROUP BY 1, 2 HAVING degree > 1""",
)


def verify_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each submitted matching and report its size if valid."""
    submitted_matchings = _load_submitted_matchings(spark, data_dir)
    return verify.verify_matching(
        load_graph(spark, data_dir, FRIEND_EDGES_TABLE),
        submitted_matchings,
        get_submission_names(submitted_matchings),
    )


VERIFY_MATCHING_SQL = f"""
    SELECT submission, reason = 'ok' AS valid, reason, if(valid, n_rows, NULL) AS n_pairs FROM (
        SELECT submission, count(*) AS n_rows, CASE
            WHEN bool_or(src IS NULL OR dst IS NULL) THEN 'malformed_solution'
            WHEN submission IN (SELECT submission FROM ({DUPLICATE_MATCHED_PAIRS_SQL})) THEN 'duplicate_edge'
            WHEN submission IN (SELECT submission FROM ({FOREIGN_MATCHED_PAIRS_SQL})) THEN 'not_in_graph'
            WHEN submission IN (SELECT submission FROM ({MATCHING_CONFLICTS_SQL})) THEN 'shared_vertex'
            ELSE 'ok' END AS reason
        FROM submitted_matchings GROUP BY submission)"""


def matching_maximality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each submitted matching is maximal, which ``verify_matching`` does not cover."""
    return submissions.check_matching_maximality(
        load_graph(spark, data_dir, FRIEND_EDGES_TABLE, simple=True),
        _load_submitted_matchings(spark, data_dir),
    )


MATCHING_MAXIMALITY_SQL = sql.statement(
    sql.graph(FRIEND_EDGES_TABLE, simple=True),
    _PAIRS_CTE,
    "names AS (SELECT DISTINCT submission FROM submitted_matchings)",
    "true_pairs AS (FROM pairs SEMI JOIN edges USING (src, dst))",
    "covered AS (SELECT DISTINCT submission, unnest([src, dst]) AS vertex_id FROM true_pairs)",
    """free AS (
        FROM (FROM names, edges) e ANTI JOIN covered a ON a.submission = e.submission AND a.vertex_id = src
        ANTI JOIN covered b ON b.submission = e.submission AND b.vertex_id = dst)""",
    """SELECT submission, n_pairs, n_covered, (SELECT count(*) FROM degrees) - n_covered AS n_uncovered, n_free_edges,
              n_free_edges = 0 AND n_covered = 2 * n_pairs AS is_maximal
       FROM (SELECT submission,
                    (SELECT count(*) FROM true_pairs WHERE submission = names.submission) AS n_pairs,
                    (SELECT count(*) FROM covered WHERE submission = names.submission) AS n_covered,
                    (SELECT count(*) FROM free WHERE submission = names.submission) AS n_free_edges
             FROM names)""",
)


def repair_and_extend_matchings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop invalid pairs from each submitted matching, extend it until maximal, then write and return the result."""
    graph = load_graph(spark, data_dir, FRIEND_EDGES_TABLE, simple=True)
    return write_repaired_matchings(
        graph,
        _load_submitted_matchings(spark, data_dir),
        make_scratch_path(spark, "repaired-matchings"),
    )
