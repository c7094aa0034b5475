"""Clustering pipelines: select the best of several pivot trials, then refine it."""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from coterie.operators.edges import HUB_DEGREE_THRESHOLD
from coterie.operators.graph import WIDE_TABLE_COLUMNS, Graph, GraphSize
from coterie.operators.merge import merge_clusters
from coterie.operators.refine import (
    MAX_SWEEPS,
    RefinementResult,
    refine,
    refine_hub,
    refine_until_converged,
)
from coterie.operators.trials import (
    DEFAULT_SEEDS,
    BestTrial,
    PivotMethod,
    select_best_trial,
)
from coterie.session import timed

log = logging.getLogger(__name__)

# Graphs below this edge count use the sparse preset, which runs fewer sweeps.
SPARSE_EDGE_THRESHOLD = 1_000_000
SPARSE_MAX_SWEEPS = 2


@dataclass(frozen=True)
class ClusteringRun:
    """The final clustering ``(vertex_id, cluster_id)``, its cost, and the intermediate stage results."""

    clustering: DataFrame
    cost: int
    preset: str
    size: GraphSize
    trial: BestTrial
    refinement: RefinementResult


def correlation_cluster(
    graph: Graph, seeds: Iterable[int] = DEFAULT_SEEDS, max_sweeps: int = MAX_SWEEPS
) -> ClusteringRun:
    """Select the lowest-cost one-round trial and refine it using the standard score."""
    return _run_pipeline(
        "standard", graph, seeds, "one_round", partial(refine, max_sweeps=max_sweeps)
    )


def correlation_cluster_hub(
    graph: Graph,
    seeds: Iterable[int] = DEFAULT_SEEDS,
    max_sweeps: int = MAX_SWEEPS,
    max_degree: int = HUB_DEGREE_THRESHOLD,
    method: PivotMethod = "one_round",
) -> ClusteringRun:
    """Select the lowest-cost trial and refine it using the hub score, keeping hub assignments fixed."""
    return _run_pipeline(
        "hub",
        graph,
        seeds,
        method,
        partial(refine_hub, max_sweeps=max_sweeps, max_degree=max_degree),
    )


def multi_round_cluster(
    graph: Graph, seeds: Iterable[int] = DEFAULT_SEEDS, max_sweeps: int = MAX_SWEEPS
) -> ClusteringRun:
    """Select the lowest-cost multi-round trial of a simple graph, then apply cost-reducing moves and merges.

    This pipeline has an approximation guarantee: its expected cost is at most three times the optimum.
    """
    refine_fn = partial(refine_until_converged, tolerance=0, max_sweeps=max_sweeps)
    with graph.cached(WIDE_TABLE_COLUMNS) as graph:
        run = _run_pipeline("multi_round", graph, seeds, "multi_round", refine_fn)
        with timed("merging"):
            merge_result = merge_clusters(graph, run.clustering)
    cost = run.cost + merge_result.cost_change
    log.info("after merging: %d disagreements", cost)
    return replace(
        run, clustering=merge_result.clustering.drop("start_cluster"), cost=cost
    )


def auto_cluster(
    graph: Graph,
    seeds: Iterable[int] = DEFAULT_SEEDS,
    sparse_edges: int = SPARSE_EDGE_THRESHOLD,
    max_degree: int = HUB_DEGREE_THRESHOLD,
) -> ClusteringRun:
    """Cluster a simple graph with a preset chosen from its maximum degree and edge count.

    Uses ``hub`` (stratified trials, hub sweeps) if any degree exceeds ``max_degree``, then ``sparse`` (two
    standard sweeps) if there are fewer than ``sparse_edges`` edges, and ``standard`` otherwise.
    """
    with graph.cached() as graph:
        (highest_degree,) = graph.degrees.selectExpr("coalesce(max(degree), 0)").first()
        if highest_degree > max_degree:
            preset, cluster_fn = "hub", partial(
                correlation_cluster_hub, max_degree=max_degree, method="stratified"
            )
        elif graph.size.n_edges < sparse_edges:
            preset, cluster_fn = "sparse", partial(
                correlation_cluster, max_sweeps=SPARSE_MAX_SWEEPS
            )
        else:
            preset, cluster_fn = "standard", correlation_cluster
        log.info(
            "preset %s for %d edges and highest degree %d",
            preset,
            graph.size.n_edges,
            highest_degree,
        )
        return replace(cluster_fn(graph, seeds), preset=preset)


def _run_pipeline(
    preset: str,
    graph: Graph,
    seeds: Iterable[int],
    method: PivotMethod,
    refine_fn: Callable[[Graph, DataFrame], RefinementResult],
) -> ClusteringRun:
    with graph.cached() as graph:
        log.info("%d vertices, %d edges", *graph.size)
        with timed("trials"):
            trial = select_best_trial(graph, seeds, method)
        with timed("refinement"):
            refinement = refine_fn(graph, trial.clustering)
    log.info("after refinement: %d disagreements", refinement.cost)
    return ClusteringRun(
        refinement.clustering, refinement.cost, preset, graph.size, trial, refinement
    )
