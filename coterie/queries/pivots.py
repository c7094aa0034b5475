"""Queries that run pivot clustering and compare seeded trials."""

from pyspark.sql import DataFrame, SparkSession

from coterie.operators import pivot, reshape, trials
from coterie.queries import sql_parts as sql
from coterie.queries.inputs import (
    FOLLOW_EDGES_TABLE,
    FRIEND_EDGES_TABLE,
    union_over_graphs,
    load_graph,
)
from coterie.sources.tables import read_table

# Default for vertices without a caller-supplied key. It sorts after all keys in the usual range.
DEFAULT_PIVOT_KEY = 1.0

MAX_TRACED_ROUNDS = 30


def vertex_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each follower vertex a reproducible random priority using seed 0."""
    return pivot.assign_vertex_priorities(
        load_graph(spark, data_dir, FOLLOW_EDGES_TABLE).vertices
    )


VERTEX_PRIORITIES_SQL = sql.statement(
    sql.graph(FOLLOW_EDGES_TABLE),
    f"SELECT vertex_id, {sql.priority('0', 'vertex_id')} AS priority FROM degrees",
)


def pivot_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the follower vertices assigned to a neighbouring pivot under seed 0, with their pivot IDs."""
    graph = load_graph(spark, data_dir, FOLLOW_EDGES_TABLE)
    claims = pivot.compute_pivot_claims(
        graph, pivot.assign_vertex_priorities(graph.vertices)
    )
    return claims.select("vertex_id", "pivot_id").dropna()


PIVOT_CLAIMS_SQL = sql.statement(
    sql.graph(FOLLOW_EDGES_TABLE),
    sql.trials(1),
    "SELECT vertex_id, cluster_id AS pivot_id FROM trials WHERE cluster_id <> vertex_id",
)


def pivot_claims_supplied_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each friendship vertex's pivot and cluster, using caller-supplied keys as priorities."""
    graph = load_graph(spark, data_dir, FRIEND_EDGES_TABLE)
    pivot_keys = graph.restrict(read_table(spark, data_dir, "vertex_keys")).fillna(
        {"pivot_key": DEFAULT_PIVOT_KEY}
    )
    return pivot.compute_pivot_claims(
        graph, pivot_keys.withColumnRenamed("pivot_key", "priority")
    ).drop("priority")


PIVOT_CLAIMS_SUPPLIED_KEYS_SQL = sql.statement(
    sql.graph(FRIEND_EDGES_TABLE),
    """keys AS (
        SELECT vertex_id, if(pivot_key IS NULL OR isnan(pivot_key), 1, pivot_key) AS value
        FROM degrees LEFT JOIN vertex_keys USING (vertex_id))""",
    """claims AS (
        SELECT arcs.vertex_id, first(neighbor_id ORDER BY other.value, neighbor_id) AS pivot_id
        FROM arcs JOIN keys own USING (vertex_id) JOIN keys other ON other.vertex_id = neighbor_id
        WHERE other.value < own.value GROUP BY 1)""",
    """SELECT vertex_id, pivot_id, coalesce(pivot_id, vertex_id) AS cluster_id
       FROM degrees LEFT JOIN claims USING (vertex_id)""",
)


def pivot_one_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one pivot round on the friendship graph and return each vertex's cluster and priority."""
    return pivot.pivot_cluster(load_graph(spark, data_dir, FRIEND_EDGES_TABLE))


def pivot_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one pivot round on the follower graph and return each vertex's cluster and priority."""
    return pivot.pivot_cluster(load_graph(spark, data_dir, FOLLOW_EDGES_TABLE))


_SELECT_WITH_PRIORITY = f"SELECT vertex_id, {sql.priority('0', 'vertex_id')} AS priority, cluster_id FROM trials"
PIVOT_ONE_ROUND_SQL = sql.statement(
    sql.graph(FRIEND_EDGES_TABLE), sql.trials(1), _SELECT_WITH_PRIORITY
)
PIVOT_CLUSTER_SQL = sql.statement(
    sql.graph(FOLLOW_EDGES_TABLE), sql.trials(1), _SELECT_WITH_PRIORITY
)


def pivot_trial_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score ten pivot trials on the follower graph to measure sensitivity to the seed."""
    return trials.score_seeds(load_graph(spark, data_dir, FOLLOW_EDGES_TABLE))


def seed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score ten pivot trials on the friendship graph."""
    return trials.score_seeds(load_graph(spark, data_dir, FRIEND_EDGES_TABLE))


_SELECT_TRIAL_SCORES = "SELECT *, seed = (SELECT seed FROM best) AS is_best FROM scores"
PIVOT_TRIAL_SCORES_SQL = sql.statement(
    sql.graph(FOLLOW_EDGES_TABLE),
    sql.trials(),
    sql.BEST_TRIAL_CTES,
    _SELECT_TRIAL_SCORES,
)
SEED_SCORES_SQL = sql.statement(
    sql.graph(FRIEND_EDGES_TABLE),
    sql.trials(),
    sql.BEST_TRIAL_CTES,
    _SELECT_TRIAL_SCORES,
)


def pivot_best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest-cost friendship clustering from ten single-round pivot trials, with its seed and cost."""
    best_trial = trials.select_best_trial(
        load_graph(spark, data_dir, FRIEND_EDGES_TABLE)
    )
    return best_trial.clustering.selectExpr(
        "*", f"{best_trial.seed} AS seed", f"{best_trial.cost}L AS disagreements"
    )


PIVOT_BEST_TRIAL_SQL = sql.statement(
    sql.graph(FRIEND_EDGES_TABLE),
    sql.trials(),
    sql.BEST_TRIAL_CTES,
    "FROM labels, best",
)


def best_of_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest-cost follower clustering from ten pivot trials."""
    return trials.select_best_trial(
        load_graph(spark, data_dir, FOLLOW_EDGES_TABLE)
    ).clustering


BEST_OF_SEEDS_SQL = sql.statement(
    sql.graph(FOLLOW_EDGES_TABLE), sql.trials(), sql.BEST_TRIAL_CTES, "FROM labels"
)


def pivot_multi_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the follower graph using multi-round pivoting, a 3-approximation in expectation."""
    return pivot.iterative_pivot_cluster(
        load_graph(spark, data_dir, FOLLOW_EDGES_TABLE, simple=True)
    )


def iterative_pivot_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the friendship graph using multi-round pivoting."""
    return pivot.iterative_pivot_cluster(
        load_graph(spark, data_dir, FRIEND_EDGES_TABLE, simple=True)
    )


def pivot_round_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-round pivot clustering progress on the friendship graph to help size a run."""
    trace = pivot.trace_pivot_rounds(
        load_graph(spark, data_dir, FRIEND_EDGES_TABLE, simple=True)
    )
    return trace.where(f"round_no <= {MAX_TRACED_ROUNDS}")


def pivot_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the follower graph with pivots ranked by degree band, so followers are not assigned to a hub."""
    return pivot.stratified_pivot_cluster(
        load_graph(spark, data_dir, FOLLOW_EDGES_TABLE, simple=True)
    )


def stratified_pivot_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the friendship graph with pivots ranked by degree band."""
    return pivot.stratified_pivot_cluster(
        load_graph(spark, data_dir, FRIEND_EDGES_TABLE, simple=True)
    )


_STRATIFIED_QUERY_PARTS = (
    sql.trials(1, stratified=True),
    """SELECT vertex_id, length(bin(degree))::INTEGER AS degree_band, cluster_id
       FROM trials JOIN degrees USING (vertex_id)""",
)
PIVOT_STRATIFIED_SQL = sql.statement(
    sql.graph(FOLLOW_EDGES_TABLE, simple=True), *_STRATIFIED_QUERY_PARTS
)
STRATIFIED_PIVOT_CLUSTER_SQL = sql.statement(
    sql.graph(FRIEND_EDGES_TABLE, simple=True), *_STRATIFIED_QUERY_PARTS
)


def pivot_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cost of each pivot method and the all-singletons baseline on both graphs."""
    return union_over_graphs(
        spark,
        lambda table_name: trials.compare_methods(
            load_graph(spark, data_dir, table_name, simple=True)
        ),
    )


def trial_edge_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each friendship edge, count how many of ten pivot trials put both endpoints in the same cluster."""
    return trials.compute_edge_stability(
        load_graph(spark, data_dir, FRIEND_EDGES_TABLE, simple=True)
    )


TRIAL_EDGE_STABILITY_SQL = sql.statement(
    sql.graph(FRIEND_EDGES_TABLE, simple=True),
    sql.trials(),
    sql.BEST_TRIAL_CTES,
    "SELECT src, dst, (count(*) FILTER (inside))::INTEGER AS n_together FROM trial_edges GROUP BY src, dst",
)


def consensus_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine ten pivot trials on the friendship graph into one clustering by majority vote on each edge."""
    return reshape.consensus_clustering(
        load_graph(spark, data_dir, FRIEND_EDGES_TABLE, simple=True)
    )
