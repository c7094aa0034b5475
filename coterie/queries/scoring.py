"""Queries that compute and break down the disagreement cost of the stored clusterings."""

from pyspark.sql import DataFrame, SparkSession

from coterie.operators import clusterings, merge, objective, suggestions
from coterie.queries import sql_parts as sql
from coterie.queries.inputs import (
    FOLLOW_EDGES_TABLE,
    FRIEND_EDGES_TABLE,
    CLUSTERING_TABLES,
    union_over_graphs,
    load_graph_with_aligned_clustering,
    load_graph_with_clustering,
)
from coterie.sources.tables import read_table


def labelled_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each follower edge with its endpoints' clusters and flag intra-cluster edges."""
    return objective.label_edges(
        *load_graph_with_clustering(spark, data_dir, FOLLOW_EDGES_TABLE)
    )


def label_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each friendship edge with its endpoints' clusters and flag intra-cluster edges."""
    return objective.label_edges(
        *load_graph_with_clustering(spark, data_dir, FRIEND_EDGES_TABLE)
    )


LABELLED_EDGES_SQL = sql.statement(
    sql.stored(FOLLOW_EDGES_TABLE), f"FROM {sql.labelled_edges_subquery()}"
)
LABEL_EDGES_SQL = sql.statement(
    sql.stored(FRIEND_EDGES_TABLE), f"FROM {sql.labelled_edges_subquery()}"
)


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each stored follower cluster."""
    return clusterings.cluster_sizes(read_table(spark, data_dir, "follow_clusters"))


CLUSTER_SIZES_SQL = (
    "SELECT cluster_id, count(*) AS cluster_size FROM follow_clusters GROUP BY ALL"
)


def cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct cluster IDs in each submitted clustering."""
    return clusterings.count_clusters(
        read_table(spark, data_dir, "submitted_clusterings"), ["submission"]
    )


CLUSTER_COUNT_SQL = """
    SELECT submission, count(DISTINCT cluster_id) AS n_clusters FROM submitted_clusterings GROUP BY ALL"""


def with_cluster_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored follower clustering with an added ``cluster_size`` column."""
    return clusterings.with_cluster_size(read_table(spark, data_dir, "follow_clusters"))


WITH_CLUSTER_SIZE_SQL = """
    SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM follow_clusters"""


def cut_edge_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the friendship edges cut by the stored clustering."""
    return objective.cut_edge_count(
        *load_graph_with_clustering(spark, data_dir, FRIEND_EDGES_TABLE)
    )


CUT_EDGE_COUNT_SQL = sql.statement(
    sql.stored(FRIEND_EDGES_TABLE),
    f"SELECT count(*) AS pos_across FROM {sql.labelled_edges_subquery()} WHERE NOT inside",
)


def cluster_internal_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the internal edges of each friendship cluster, omitting clusters that have none."""
    return objective.count_internal_edges(
        *load_graph_with_clustering(spark, data_dir, FRIEND_EDGES_TABLE)
    )


_INTERNAL_EDGES_SUBQUERY = f"(SELECT src_cluster AS cluster_id, count(*) AS pos_inside FROM {sql.labelled_edges_subquery()} WHERE inside GROUP BY ALL)"
_MISSING_PAIRS_EXPR = "size * (size - 1) // 2 - coalesce(pos_inside, 0)"
CLUSTER_INTERNAL_EDGES_SQL = sql.statement(
    sql.stored(FRIEND_EDGES_TABLE), f"FROM {_INTERNAL_EDGES_SUBQUERY}"
)


def cluster_missing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-adjacent vertex pairs in each friendship cluster."""
    return objective.count_missing_pairs(
        *load_graph_with_aligned_clustering(spark, data_dir, FRIEND_EDGES_TABLE)
    )


CLUSTER_MISSING_PAIRS_SQL = sql.statement(
    sql.stored(FRIEND_EDGES_TABLE),
    f"SELECT cluster_id, {_MISSING_PAIRS_EXPR} AS neg_inside FROM {sql.sizes()} LEFT JOIN {_INTERNAL_EDGES_SUBQUERY} USING (cluster_id)",
)


def _cost_sql(
    edges_table: str, clustering_table: str, extra_columns_sql: str = ""
) -> str:
    return sql.statement(
        sql.stored(edges_table),
        f"""SELECT *, pos_across + neg_inside AS disagreements FROM (
            SELECT count(*) AS n_clusters, {extra_columns_sql}
                   (SELECT count(*) FROM {sql.labelled_edges_subquery()} WHERE NOT inside) AS pos_across,
                   coalesce(sum({_MISSING_PAIRS_EXPR}), 0)::BIGINT AS neg_inside
            FROM {sql.sizes(clustering_table)} LEFT JOIN {_INTERNAL_EDGES_SUBQUERY} USING (cluster_id))""",
    )


def disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of the stored friendship clustering after aligning it to the graph's current vertices."""
    return objective.disagreements(
        *load_graph_with_aligned_clustering(spark, data_dir, FRIEND_EDGES_TABLE),
        missing="error",
    )


DISAGREEMENTS_SQL = _cost_sql(FRIEND_EDGES_TABLE, "labels")


def clustering_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored clustering's cost without aligning it, and count the graph vertices missing from it."""

    def score_clustering(table_name: str) -> DataFrame:
        graph, clustering = load_graph_with_clustering(spark, data_dir, table_name)
        missing_vertex_count = (
            graph.vertices.join(clustering, "vertex_id", "left_anti")
            .groupBy()
            .count()
            .scalar()
        )
        return objective.disagreements(graph, clustering).select(
            "n_clusters",
            missing_vertex_count.alias("n_unlisted"),
            "pos_across",
            "neg_inside",
            "disagreements",
        )

    return union_over_graphs(spark, score_clustering)


CLUSTERING_COST_SQL = sql.union_both_graphs(
    lambda table_name: _cost_sql(
        table_name,
        CLUSTERING_TABLES[table_name],
        f"(SELECT count(*) FROM degrees ANTI JOIN {CLUSTERING_TABLES[table_name]} USING (vertex_id)) AS n_unlisted,",
    )
)


def cluster_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members, internal edges, missing pairs and cut edges of each follower cluster."""
    return objective.compute_cluster_metrics(
        *load_graph_with_aligned_clustering(spark, data_dir, FOLLOW_EDGES_TABLE)
    )


CLUSTER_SCORECARD_SQL = sql.statement(
    sql.stored(FOLLOW_EDGES_TABLE),
    sql.VERTEX_AUDIT_CTE,
    """SELECT cluster_id, count(*) AS n_members, (sum(same_degree) // 2)::BIGINT AS pos_inside,
              n_members * (n_members - 1) // 2 - pos_inside AS neg_inside,
              sum(degree - same_degree)::BIGINT AS cut_edges
       FROM audit GROUP BY cluster_id""",
)


def same_cluster_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total and intra-cluster degree of each friendship vertex."""
    return objective.compute_intra_cluster_degree(
        *load_graph_with_clustering(spark, data_dir, FRIEND_EDGES_TABLE)
    )


SAME_CLUSTER_DEGREE_SQL = sql.statement(
    sql.stored(FRIEND_EDGES_TABLE),
    sql.VERTEX_AUDIT_CTE,
    "SELECT vertex_id, cluster_id, degree, same_degree FROM audit",
)


def vertex_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count disagreements per vertex in the follower clustering."""
    return objective.count_vertex_disagreements(
        *load_graph_with_clustering(spark, data_dir, FOLLOW_EDGES_TABLE)
    )


VERTEX_DISAGREEMENTS_SQL = sql.statement(
    sql.stored(FOLLOW_EDGES_TABLE), sql.VERTEX_AUDIT_CTE, "FROM audit"
)


def worst_members_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three members of each follower cluster by disagreement count."""
    return objective.top_members_by_disagreements(vertex_disagreements(spark, data_dir))


WORST_MEMBERS_PER_CLUSTER_SQL = sql.statement(
    sql.stored(FOLLOW_EDGES_TABLE),
    sql.VERTEX_AUDIT_CTE,
    """SELECT cluster_id,
              (row_number() OVER (PARTITION BY cluster_id ORDER BY disagreements DESC, vertex_id))::INTEGER AS place,
              vertex_id, disagreements
       FROM audit WHERE disagreements > 0 QUALIFY place <= 3""",
)


def cost_by_degree_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the follower clustering's cost by degree band to show whether hubs need special handling."""
    return objective.cost_by_degree_band(vertex_disagreements(spark, data_dir))


COST_BY_DEGREE_BAND_SQL = sql.statement(
    sql.stored(FOLLOW_EDGES_TABLE),
    sql.VERTEX_AUDIT_CTE,
    """SELECT length(bin(degree))::INTEGER AS degree_band, count(*) AS n_vertices, sum(degree)::BIGINT AS edge_ends,
              sum(degree - same_degree)::BIGINT AS cut_ends, sum(cluster_size - 1 - same_degree)::BIGINT AS missing_ends
       FROM audit GROUP BY 1""",
)


def cluster_pair_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate friendship edges by cluster pair and compute the cost change from merging each pair."""
    return merge.cluster_pair_links(
        *load_graph_with_aligned_clustering(spark, data_dir, FRIEND_EDGES_TABLE)
    )


CLUSTER_PAIR_LINKS_SQL = sql.statement(
    sql.stored(FRIEND_EDGES_TABLE), sql.PAIR_LINKS_CTE, "FROM pair_links"
)


def suggest_missing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to three new intra-cluster links per friendship vertex, ranked by common neighbour count."""
    return suggestions.suggest_links(
        *load_graph_with_aligned_clustering(
            spark, data_dir, FRIEND_EDGES_TABLE, simple=True
        )
    )


SUGGEST_MISSING_LINKS_SQL = sql.statement(
    sql.stored(FRIEND_EDGES_TABLE, simple=True),
    "fans AS (FROM arcs JOIN labels USING (vertex_id))",
    """mates AS (
        SELECT a.vertex_id, b.vertex_id AS neighbor_id, count(*) AS n_common
        FROM fans a JOIN fans b USING (neighbor_id, cluster_id) WHERE a.vertex_id <> b.vertex_id GROUP BY 1, 2)""",
    """SELECT vertex_id,
              (row_number() OVER (PARTITION BY vertex_id ORDER BY n_common DESC, neighbor_id))::INTEGER AS place,
              neighbor_id AS suggested_id, n_common
       FROM mates ANTI JOIN arcs USING (vertex_id, neighbor_id) QUALIFY place <= 3""",
)
