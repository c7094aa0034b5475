"""Queries that refine the stored clusterings through vertex moves, merges and splits."""

from pyspark.sql import DataFrame, SparkSession

from coterie.operators import merge, moves, reshape
from coterie.operators import refine as refinement
from coterie.plans.maintenance import (
    get_clustering_table,
    upsert_labels,
    compute_sweep_labels,
)
from coterie.queries import sql_parts as sql
from coterie.queries.inputs import (
    FOLLOW_EDGES_TABLE,
    FRIEND_HUB_DEGREE_THRESHOLD,
    FRIEND_EDGES_TABLE,
    load_graph,
    load_graph_with_aligned_clustering,
    load_graph_with_clustering,
)
from coterie.sources.storage import make_scratch_path
from coterie.sources.tables import read_table, write_table

CANDIDATE_HUB_LIMITS = (5, 50, 500, 5_000, 50_000)


def neighbor_cluster_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each follower vertex's edges to each adjacent cluster. Move scores are based on these counts."""
    return moves.count_neighbor_clusters(
        *load_graph_with_aligned_clustering(spark, data_dir, FOLLOW_EDGES_TABLE)
    )


def neighbor_cluster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each friendship vertex's edges to each adjacent cluster."""
    return moves.count_neighbor_clusters(
        *load_graph_with_aligned_clustering(spark, data_dir, FRIEND_EDGES_TABLE)
    )


_SELECT_CLUSTER_LINKS = f"SELECT l.*, l.cluster_id = labels.cluster_id AS is_own FROM {sql.links()} l JOIN labels USING (vertex_id)"
NEIGHBOR_CLUSTER_LINKS_SQL = sql.statement(
    sql.stored(FOLLOW_EDGES_TABLE), _SELECT_CLUSTER_LINKS
)
NEIGHBOR_CLUSTER_COUNTS_SQL = sql.statement(
    sql.stored(FRIEND_EDGES_TABLE), _SELECT_CLUSTER_LINKS
)


def move_proposals_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose each friendship vertex's best adjacent cluster by standard score, without applying the moves."""
    proposals = moves.propose_moves(
        *load_graph_with_aligned_clustering(spark, data_dir, FRIEND_EDGES_TABLE)
    )
    return proposals.select("vertex_id", "cluster_id", "target_id", "score")


def propose_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose each follower vertex's best adjacent cluster by standard score, without applying the moves."""
    proposals = moves.propose_moves(
        *load_graph_with_aligned_clustering(spark, data_dir, FOLLOW_EDGES_TABLE)
    )
    return proposals.select("vertex_id", "cluster_id", "target_id", "score")


_SELECT_PROPOSALS = f"SELECT vertex_id, cluster_id, target_id, score FROM {sql.proposals(sql.STANDARD_SCORE)}"
MOVE_PROPOSALS_STANDARD_SQL = sql.statement(
    sql.stored(FRIEND_EDGES_TABLE), _SELECT_PROPOSALS
)
PROPOSE_MOVES_SQL = sql.statement(sql.stored(FOLLOW_EDGES_TABLE), _SELECT_PROPOSALS)


def move_proposals_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a target cluster for each follower vertex by hub score, keeping hubs fixed."""
    return moves.propose_moves_by_hub_score(
        *load_graph_with_aligned_clustering(spark, data_dir, FOLLOW_EDGES_TABLE)
    ).drop("degree", "disagreements")


def propose_moves_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a target cluster for each friendship vertex by hub score, keeping high-degree vertices fixed."""
    proposals = moves.propose_moves_by_hub_score(
        *load_graph_with_aligned_clustering(spark, data_dir, FRIEND_EDGES_TABLE),
        FRIEND_HUB_DEGREE_THRESHOLD,
    )
    return proposals.drop("degree", "disagreements")


def _hub_proposals_sql(table_name: str, max_degree: int) -> str:
    proposals_sql = sql.proposals(sql.HUB_SCORE, max_degree=max_degree)
    return sql.statement(
        sql.stored(table_name),
        f"SELECT * EXCLUDE (change, degree) FROM {proposals_sql}",
    )


MOVE_PROPOSALS_HUB_SQL = _hub_proposals_sql(FOLLOW_EDGES_TABLE, 50_000)
PROPOSE_MOVES_HUB_SQL = _hub_proposals_sql(
    FRIEND_EDGES_TABLE, FRIEND_HUB_DEGREE_THRESHOLD
)


def apply_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all standard moves to the follower clustering simultaneously, even if the total cost increases."""
    graph, initial_clustering = load_graph_with_aligned_clustering(
        spark, data_dir, FOLLOW_EDGES_TABLE
    )
    return moves.apply_moves(
        initial_clustering,
        moves.propose_moves(graph, initial_clustering).where("score < 0"),
    )


APPLY_MOVES_SQL = sql.statement(
    sql.stored(FOLLOW_EDGES_TABLE),
    f"SELECT vertex_id, target_id AS cluster_id FROM ({_SELECT_PROPOSALS})",
)


def apply_moves_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one standard sweep's labels into a copy of the friendship clustering, inserting missing vertices."""
    table = get_clustering_table(spark, make_scratch_path(spark, "friend-clusters"))
    table.replace(read_table(spark, data_dir, "friend_clusters"))
    return upsert_labels(
        table,
        compute_sweep_labels(load_graph(spark, data_dir, FRIEND_EDGES_TABLE), table),
    )


APPLY_MOVES_UPSERT_SQL = sql.statement(
    sql.stored(FRIEND_EDGES_TABLE),
    f"""SELECT vertex_id, coalesce(target_id, listed.cluster_id) AS cluster_id,
               CASE WHEN listed.cluster_id IS NULL THEN 'inserted' WHEN listed.cluster_id <> target_id THEN 'updated'
                    ELSE 'unchanged' END AS outcome
        FROM friend_clusters listed FULL JOIN ({_SELECT_PROPOSALS}) USING (vertex_id)""",
)


def refine_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the friendship clustering before and after up to three standard sweeps."""
    return refinement.refine(
        *load_graph_with_aligned_clustering(spark, data_dir, FRIEND_EDGES_TABLE)
    ).before_and_after()


def refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the follower clustering before and after up to three standard sweeps."""
    return refinement.refine(
        *load_graph_with_aligned_clustering(spark, data_dir, FOLLOW_EDGES_TABLE)
    ).before_and_after()


REFINE_STANDARD_SQL = sql.statement(
    sql.stored(FRIEND_EDGES_TABLE),
    sql.sweeps(sql.STANDARD_SCORE),
    sql.SELECT_BEFORE_AND_AFTER,
)
REFINE_SQL = sql.statement(
    sql.stored(FOLLOW_EDGES_TABLE),
    sql.sweeps(sql.STANDARD_SCORE),
    sql.SELECT_BEFORE_AND_AFTER,
)


def refine_hub_veto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the follower clustering before and after up to three hub-score sweeps that keep hubs fixed."""
    return refinement.refine_hub(
        *load_graph_with_aligned_clustering(spark, data_dir, FOLLOW_EDGES_TABLE)
    ).before_and_after()


def refine_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the follower clustering by hub score, allowing only degree-1 vertices to move."""
    return refinement.refine_hub(
        *load_graph_with_aligned_clustering(spark, data_dir, FOLLOW_EDGES_TABLE),
        max_degree=1,
    ).before_and_after()


REFINE_HUB_VETO_SQL = sql.statement(
    sql.stored(FOLLOW_EDGES_TABLE),
    sql.sweeps(sql.HUB_SCORE, 3, 50_000),
    sql.SELECT_BEFORE_AND_AFTER,
)
REFINE_HUB_SQL = sql.statement(
    sql.stored(FOLLOW_EDGES_TABLE),
    sql.sweeps(sql.HUB_SCORE, 3, 1),
    sql.SELECT_BEFORE_AND_AFTER,
)


def hub_limit_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the effect of one hub-score sweep on the follower clustering across several degree limits."""
    return moves.compare_hub_limits(
        *load_graph_with_aligned_clustering(spark, data_dir, FOLLOW_EDGES_TABLE),
        CANDIDATE_HUB_LIMITS,
    )


def _hub_limit_sql(limit: int) -> str:
    updated_labels_sql = f"(SELECT vertex_id, if(degree > {limit}, cluster_id, target_id) AS cluster_id FROM proposals)"
    return f"""
        SELECT {limit} AS max_degree, count(*) FILTER (degree > {limit}) AS n_vetoed,
               count(*) FILTER (degree <= {limit} AND target_id <> cluster_id) AS n_moved,
               {sql.cost("labels")} AS cost_before, {sql.cost(updated_labels_sql)} AS cost_after
        FROM proposals"""


HUB_LIMIT_COMPARISON_SQL = sql.statement(
    sql.stored(FOLLOW_EDGES_TABLE),
    f"proposals AS MATERIALIZED {sql.proposals(sql.HUB_SCORE)}",
    " UNION ALL ".join(map(_hub_limit_sql, CANDIDATE_HUB_LIMITS)),
)


def move_score_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each scoring rule, report how many friendship moves reduce the cost, and the cost after a full sweep."""
    return moves.audit_move_rules(
        *load_graph_with_aligned_clustering(
            spark, data_dir, FRIEND_EDGES_TABLE, simple=True
        )
    )


def _audit_sql(rule_name: str, score_expr: str) -> str:
    return f"""(
        WITH proposals AS MATERIALIZED {sql.proposals(score_expr)}
        SELECT '{rule_name}' AS score_rule, count(*) AS n_moves, count(*) FILTER (change < 0) AS n_improving,
               count(*) FILTER (change = 0) AS n_neutral, count(*) FILTER (change > 0) AS n_worsening,
               {sql.cost("(SELECT vertex_id, target_id AS cluster_id FROM proposals)")} AS cost_after
        FROM proposals WHERE target_id <> cluster_id)"""


MOVE_SCORE_AUDIT_SQL = sql.statement(
    sql.stored(FRIEND_EDGES_TABLE, simple=True),
    f"""{_audit_sql("standard", sql.STANDARD_SCORE)}
        UNION ALL {_audit_sql("true_change", sql.TRUE_CHANGE_SCORE)}
        UNION ALL {_audit_sql("hub", sql.HUB_SCORE)}""",
)


def refine_true_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the friendship clustering before and after three sweeps of non-conflicting moves."""
    return refinement.refine_exact(
        *load_graph_with_aligned_clustering(
            spark, data_dir, FRIEND_EDGES_TABLE, simple=True
        )
    ).before_and_after()


def refine_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the follower clustering before and after three sweeps of non-conflicting moves."""
    return refinement.refine_exact(
        *load_graph_with_aligned_clustering(
            spark, data_dir, FOLLOW_EDGES_TABLE, simple=True
        )
    ).before_and_after()


def refine_until_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the friendship clustering until at most 1% of vertices have a cost-reducing move."""
    return refinement.refine_until_converged(
        *load_graph_with_aligned_clustering(
            spark, data_dir, FRIEND_EDGES_TABLE, simple=True
        )
    ).before_and_after()


def merge_clusters_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The friendship clustering before and after merging the clusters that are each other's best partner."""
    return merge.merge_clusters(
        *load_graph_with_aligned_clustering(
            spark, data_dir, FRIEND_EDGES_TABLE, simple=True
        )
    ).clustering


def merge_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The follower clustering before and after merging the clusters that are each other's best partner."""
    return merge.merge_clusters(
        *load_graph_with_aligned_clustering(
            spark, data_dir, FOLLOW_EDGES_TABLE, simple=True
        )
    ).clustering


_MERGE_ONCE_QUERY_PARTS = (
    sql.PAIR_LINKS_CTE,
    """picks AS (
        SELECT cluster_a AS cluster_id, first(cluster_b ORDER BY merge_change, cluster_b) AS partner
        FROM (SELECT cluster_a, cluster_b, merge_change FROM pair_links
              UNION ALL SELECT cluster_b, cluster_a, merge_change FROM pair_links)
        WHERE merge_change < 0 GROUP BY 1)""",
    "mutual AS (FROM picks INTERSECT SELECT partner, cluster_id FROM picks)",
    """SELECT vertex_id, cluster_id AS start_cluster, least(labels.cluster_id, partner) AS cluster_id
       FROM labels LEFT JOIN mutual USING (cluster_id)""",
)
MERGE_CLUSTERS_ONCE_SQL = sql.statement(
    sql.stored(FRIEND_EDGES_TABLE, simple=True), *_MERGE_ONCE_QUERY_PARTS
)
MERGE_CLUSTERS_SQL = sql.statement(
    sql.stored(FOLLOW_EDGES_TABLE, simple=True), *_MERGE_ONCE_QUERY_PARTS
)


def merge_clusters_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge friendship clusters until no merge reduces the cost, write the result and return the merge history."""
    merge_result = merge.merge_clusters(
        *load_graph_with_aligned_clustering(
            spark, data_dir, FRIEND_EDGES_TABLE, simple=True
        ),
        max_rounds=None,
    )
    write_table(
        merge_result.clustering.drop("start_cluster"),
        make_scratch_path(spark, "merged-clusters"),
    )
    return merge_result.history


def dissolve_sparse_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split follower clusters into singletons where doing so reduces the cost."""
    return reshape.dissolve_sparse_clusters(
        *load_graph_with_clustering(spark, data_dir, FOLLOW_EDGES_TABLE, simple=True)
    )


DISSOLVE_SPARSE_CLUSTERS_SQL = sql.statement(
    sql.stored(FOLLOW_EDGES_TABLE, simple=True),
    sql.VERTEX_AUDIT_CTE,
    """clusters AS (
        SELECT cluster_id, min(vertex_id) AS smallest_id,
               sum(cluster_size - 1 - same_degree) > sum(same_degree) AS dissolved
        FROM audit GROUP BY 1)""",
    """SELECT vertex_id, cluster_id AS start_cluster, dissolved, if(dissolved, vertex_id, smallest_id) AS cluster_id
       FROM labels JOIN clusters USING (cluster_id)""",
)


def split_disconnected_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the friendship clustering before and after splitting each cluster into its connected components."""
    return reshape.split_disconnected_clusters(
        *load_graph_with_aligned_clustering(spark, data_dir, FRIEND_EDGES_TABLE)
    )
