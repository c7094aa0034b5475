"""Pivot clustering trials with multiple seeds.

Each trial is a column of the same vertex table, so adding trials does not increase the number of shuffled rows.
"""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Literal, get_args

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, row_number

from coterie.functions.arithmetic import select_by_index
from coterie.functions.ranking import pack_priority_buckets
from coterie.operators.graph import WIDE_TABLE_COLUMNS, Graph
from coterie.operators.joins import join_lookup
from coterie.operators.objective import score_label_columns
from coterie.operators.pivot import elect_pivots, find_min_priority_neighbors
from coterie.sources.checkpoints import checkpoint

log = logging.getLogger(__name__)

DEFAULT_SEEDS = range(10)

PivotMethod = Literal["one_round", "stratified", "multi_round"]
PIVOT_METHODS = get_args(PivotMethod)


@dataclass(frozen=True)
class Trials:
    """A checkpointed vertex table with one label column per seed, in ascending seed order."""

    labels: DataFrame
    columns: Sequence[str]
    seeds: Sequence[int]


@dataclass(frozen=True)
class BestTrial:
    """The lowest-cost trial, along with the cost of every trial keyed by seed."""

    clustering: DataFrame
    seed: int
    costs: dict[int, int]

    @property
    def cost(self) -> int:
        return self.costs[self.seed]


def run_trials(
    graph: Graph,
    seeds: Iterable[int] = DEFAULT_SEEDS,
    method: PivotMethod = "one_round",
) -> Trials:
    """Cluster the graph once per seed."""
    seeds = sorted(set(seeds))
    if not seeds:
        raise ValueError("at least one seed is needed")
    if method not in PIVOT_METHODS:
        raise ValueError(f"the pivot method must be one of {PIVOT_METHODS}")
    columns = [f"trial_{index}" for index in range(len(seeds))]
    if method == "multi_round":
        bucket_exprs = pack_priority_buckets(seeds, "vertex_id")
        vertices = (
            graph.known_vertices
            if graph.adjacency
            else checkpoint(graph.vertices.selectExpr("*", *bucket_exprs))
        )
        labels = elect_pivots(graph, vertices, columns, seeds=seeds).labels
    else:
        labels = find_min_priority_neighbors(
            graph, seeds, columns, stratified=method == "stratified"
        )
    return Trials(checkpoint(labels).frame, columns, seeds)


def score_trials(graph: Graph, trials: Trials) -> DataFrame:
    """``(seed, n_clusters, largest_cluster, pos_across, neg_inside, disagreements)``"""
    return score_label_columns(graph, trials.labels, trials.columns).selectExpr(
        *graph.by,
        f"{select_by_index('position', trials.seeds)} AS seed",
        "n_clusters",
        "largest_cluster",
        "pos_across",
        "neg_inside",
        "disagreements",
    )


def score_seeds(
    graph: Graph,
    seeds: Iterable[int] = DEFAULT_SEEDS,
    method: PivotMethod = "one_round",
) -> DataFrame:
    """Run and score one trial per seed. ``is_best`` flags the lowest cost, with ties broken by the lower seed."""
    with graph.cached(WIDE_TABLE_COLUMNS) as graph:
        scores = score_trials(graph, run_trials(graph, seeds, method))
        cost_window = Window.partitionBy(*graph.by).orderBy("disagreements", "seed")
        return checkpoint(
            scores.withColumn("is_best", row_number().over(cost_window) == 1)
        ).frame


def select_best_trial(
    graph: Graph,
    seeds: Iterable[int] = DEFAULT_SEEDS,
    method: PivotMethod = "one_round",
) -> BestTrial:
    """Return the lowest-cost trial for a single graph, with ties broken by the lower seed."""
    graph.require_single()
    with graph.cached(WIDE_TABLE_COLUMNS) as graph:
        trials = run_trials(graph, seeds, method)
        costs = dict(
            sorted(
                score_trials(graph, trials).select("seed", "disagreements").collect()
            )
        )
    best_seed = min(costs, key=costs.get)
    for seed, cost in costs.items():
        log.info(
            "trial with seed %d: %d disagreements%s",
            seed,
            cost,
            " (kept)" if seed == best_seed else "",
        )
    column = trials.columns[trials.seeds.index(best_seed)]
    return BestTrial(
        trials.labels.selectExpr("vertex_id", f"{column} AS cluster_id"),
        best_seed,
        costs,
    )


def select_best_trial_per_graph(
    graph: Graph, seeds: Iterable[int] = DEFAULT_SEEDS
) -> DataFrame:
    """Return the clustering from the lowest-cost trial of each graph, keyed by ``graph.by``."""
    with graph.cached() as graph:
        trials = run_trials(graph, seeds)
        scores = score_label_columns(graph, trials.labels, trials.columns)
        best_trials = scores.groupBy(*graph.by).agg(
            expr("min(struct(disagreements, position)).position AS best")
        )
        joined = join_lookup(trials.labels, best_trials, graph.by)
    return joined.selectExpr(
        *graph.by,
        "vertex_id",
        f"{select_by_index('best', trials.columns)} AS cluster_id",
    )


def compute_edge_stability(
    graph: Graph, seeds: Iterable[int] = DEFAULT_SEEDS
) -> DataFrame:
    """Count the trials in which each edge's endpoints share a label, returning ``(src, dst, n_together)``."""
    trials = run_trials(graph, seeds)
    same_label_count = " + ".join(
        f"CAST(src_{column} = dst_{column} AS INT)" for column in trials.columns
    )
    return graph.attach(trials.labels).selectExpr(
        *graph.by, "src", "dst", f"{same_label_count} AS n_together"
    )


def compare_methods(graph: Graph, seed: int = 0) -> DataFrame:
    """``(method, n_clusters, disagreements, per_edge)`` for each pivot method and for ``singletons``."""
    method_names = ["singletons", *PIVOT_METHODS]
    with graph.cached() as graph:
        stratified = find_min_priority_neighbors(
            graph, [seed], ["stratified"], stratified=True
        )
        single_round = find_min_priority_neighbors(graph, [seed], ["one_round"]).join(
            stratified, [*graph.by, "vertex_id"]
        )
        multi_round = elect_pivots(
            graph, graph.known_vertices, ["multi_round"], seeds=[seed]
        ).labels
        labels = checkpoint(
            single_round.join(multi_round, [*graph.by, "vertex_id"]).selectExpr(
                "*", "vertex_id AS singletons"
            )
        )
        scores = checkpoint(score_label_columns(graph, labels.frame, method_names))
    return scores.frame.selectExpr(
        *graph.by,
        f"{select_by_index('position', map(repr, method_names))} AS method",
        "n_clusters",
        "disagreements",
        "try_divide(disagreements, n_edges) AS per_edge",
    )
