"""Weighted signed graphs: a positive ``weight`` favours the same cluster, a negative one different clusters."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coterie.functions.arithmetic import total
from coterie.operators.clusterings import complete_clustering
from coterie.operators.graph import Graph
from coterie.operators.objective import label_edges
from coterie.operators.trials import DEFAULT_SEEDS, run_trials
from coterie.sources.checkpoints import checkpoint

log = logging.getLogger(__name__)


def build_signed_graph(signed_edges: DataFrame) -> Graph:
    """Build a graph from the signed edges that have two distinct endpoints and a finite weight."""
    valid_edges = signed_edges.where(
        "src <> dst AND abs(weight) < CAST('Infinity' AS DOUBLE)"
    )
    return Graph.of(valid_edges.select("src", "dst", "weight"))


def compute_signed_cluster_costs(graph: Graph, clustering: DataFrame) -> DataFrame:
    """Return ``(cluster_id, positive_cut, negative_inside, weighted_cost)``, counting parallel edges separately.

    A cut edge's cost is split between its two clusters, so ``weighted_cost`` sums to the total disagreement weight.
    """
    cluster_edges = label_edges(graph, clustering).selectExpr(
        "weight",
        "inside",
        "explode(array_distinct(array(src_cluster, dst_cluster))) AS cluster_id",
    )
    return (
        cluster_edges.groupBy("cluster_id")
        .agg(
            expr("sum(IF(weight > 0 AND NOT inside, weight, 0)) AS positive_cut"),
            expr("sum(IF(weight < 0 AND inside, -weight, 0)) AS negative_inside"),
        )
        .selectExpr("*", "positive_cut / 2 + negative_inside AS weighted_cost")
    )


def cluster_signed_graph(
    graph: Graph, seeds: Iterable[int] = DEFAULT_SEEDS
) -> DataFrame:
    """Return ``(vertex_id, cluster_id, seed, weighted_cost)`` for the multi-round trial with the lowest weighted cost.

    Weights are summed per vertex pair, and pivoting runs on the positive pairs. Pairs without an edge have no cost.
    """
    graph.require_single()
    net_graph = Graph.of(
        checkpoint(graph.edges.groupBy("src", "dst").agg(expr("sum(weight) AS weight")))
    )
    trials = run_trials(
        net_graph.with_edges(net_graph.edges.where("weight > 0")), seeds, "multi_round"
    )
    # A vertex without a positive edge has no label in any trial and is treated as a singleton.
    cost_exprs = (
        total(f"greatest(IF(src_{column} = dst_{column}, -weight, weight), 0)")
        for column in trials.columns
    )
    costs = list(
        net_graph.attach(trials.labels, "left").selectExpr(*cost_exprs).first()
    )
    best_cost, best_seed, best_column = min(
        zip(costs, trials.seeds, trials.columns, strict=True)
    )
    log.info(
        "weighted costs by seed: %s; kept seed %d",
        dict(zip(trials.seeds, costs, strict=True)),
        best_seed,
    )
    clustering = complete_clustering(
        net_graph, trials.labels.selectExpr("vertex_id", f"{best_column} AS cluster_id")
    )
    return clustering.selectExpr(
        "*", f"{best_seed} AS seed", f"{best_cost!r}D AS weighted_cost"
    )
