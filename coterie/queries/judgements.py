"""Queries over judgements: signed, weighted vertex pairs in the friendship graph."""

from pyspark.sql import DataFrame, SparkSession

from coterie.operators import matching, signed
from coterie.plans import learned
from coterie.queries.inputs import FRIEND_EDGES_TABLE, load_graph
from coterie.sources.tables import read_table


def _load_judgements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "signed_pairs")


def signed_clustering_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted cost of violated judgements for each stored friendship cluster."""
    graph = signed.build_signed_graph(_load_judgements(spark, data_dir))
    return signed.compute_signed_cluster_costs(
        graph, read_table(spark, data_dir, "friend_clusters")
    )


SIGNED_CLUSTERING_COST_SQL = """
    WITH judged AS (
        SELECT weight, coalesce(a.cluster_id, src) AS src_cluster, coalesce(b.cluster_id, dst) AS dst_cluster
        FROM signed_pairs LEFT JOIN friend_clusters a ON a.vertex_id = src
        LEFT JOIN friend_clusters b ON b.vertex_id = dst
        WHERE src <> dst AND isfinite(weight))
    SELECT cluster_id, sum(if(src_cluster <> dst_cluster, greatest(weight, 0), 0)) AS positive_cut,
           sum(if(src_cluster = dst_cluster AND weight < 0, -weight, 0)) / 2 AS negative_inside,
           positive_cut / 2 + negative_inside AS weighted_cost
    FROM (SELECT *, unnest([src_cluster, dst_cluster]) AS cluster_id FROM judged) GROUP BY cluster_id"""


def cluster_signed_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the signed graph, selecting the best of ten multi-round pivot trials by weighted cost."""
    return signed.cluster_signed_graph(
        signed.build_signed_graph(_load_judgements(spark, data_dir))
    )


def weighted_greedy_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily match positive pairs by descending weight, achieving at least half the maximum total weight."""
    return matching.weighted_greedy_matching(
        signed.build_signed_graph(_load_judgements(spark, data_dir))
    )


def learned_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's predicted same-cluster probability and its role in model training."""
    graph = load_graph(spark, data_dir, FRIEND_EDGES_TABLE, simple=True)
    scored_pairs = learned.score_judgements(
        graph, _load_judgements(spark, data_dir)
    ).judgements
    return scored_pairs.select("pair_id", "role", "affinity")


def learned_weight_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the friendship graph after dropping edges that the trained model classifies as spurious."""
    graph = load_graph(spark, data_dir, FRIEND_EDGES_TABLE, simple=True)
    return learned.cluster_by_learned_weights(graph, _load_judgements(spark, data_dir))
