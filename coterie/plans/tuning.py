"""Tune the number of trials and sweeps on a sample of the graph."""

import logging
from collections.abc import Sequence
from math import comb, sqrt
from typing import NamedTuple

import numpy as np

from coterie.operators.graph import Graph
from coterie.operators.refine import MAX_SWEEPS, refine_clusterings
from coterie.operators.trials import DEFAULT_SEEDS, run_trials, score_trials
from coterie.plans.clustering import ClusteringRun, correlation_cluster
from coterie.sources.checkpoints import checkpoint
from coterie.sources.tables import create_report_df

log = logging.getLogger(__name__)

SAMPLE_FRACTION = 0.1


class TunedParams(NamedTuple):
    n_trials: int
    n_sweeps: int


def sample_neighborhoods(
    graph: Graph, share: float = SAMPLE_FRACTION, seed: int = 0
) -> Graph:
    """Return the subgraph induced by random vertices and their neighbors, up to about ``share`` of all vertices.

    Sampling whole neighborhoods preserves the dense communities that edge sampling would thin out.
    A hub whose degree exceeds half the target sample size is never sampled directly, but can be included as a neighbor.
    """
    n_vertices, n_edges = graph.size
    mean_neighborhood_size = 1 + 2 * n_edges / max(n_vertices, 1)
    is_sampled = f"shiftrightunsigned(xxhash64({int(seed)}, vertex_id), 1) < {share / mean_neighborhood_size * 2**63}D"
    sampled = graph.degrees.where(
        f"{is_sampled} AND degree <= {share * n_vertices / 2}D"
    )
    arcs = graph.ends.join(
        graph.arcs.rows,
        checkpoint(sampled.selectExpr("vertex_id AS neighbor_id")),
        ["neighbor_id"],
    )
    subgraph_vertices = checkpoint(arcs.select("vertex_id").distinct())
    return Graph.of(checkpoint(graph.attach(subgraph_vertices).select("src", "dst")))


def expected_final_cost(trials: Sequence[tuple[int, int]], n_trials: int) -> float:
    """Return the expected final cost of refining the best of ``n_trials`` random trials, given ``(initial, final)`` costs."""
    weighted_costs = (
        final * comb(len(trials) - 1 - rank, n_trials - 1)
        for rank, (_, final) in enumerate(sorted(trials))
    )
    return sum(weighted_costs) / comb(len(trials), n_trials)


def tune_params(
    sample: Graph,
    share: float = SAMPLE_FRACTION,
    max_sweeps: int = 5,
    tolerance: float = 0.01,
) -> TunedParams:
    """Choose trial and sweep counts by running all trials on ``sample``, a ``share`` fraction of the full graph.

    Refinement often removes a trial's initial advantage. Only the best and worst trials are refined to measure how much
    remains, and the other final costs are interpolated. Variance between trials also averages out on the full graph, so
    the trial count is the smallest whose expected excess cost there is within ``tolerance``. The sweep count is the most
    accepted by either trial, as early stopping makes a high limit cheap. Returns the defaults if the sample has no edges.
    """
    with sample.cached() as sample:
        if not sample.size.n_vertices:
            log.warning("the sample has no edges, so the effort is not tuned")
            return TunedParams(len(DEFAULT_SEEDS), MAX_SWEEPS)
        initial_costs, cost_histories = _refine_best_and_worst_trials(
            sample, max_sweeps
        )
    final_costs = np.interp(
        initial_costs,
        [costs[0] for costs in cost_histories],
        [costs[-1] for costs in cost_histories],
    )
    expected_costs = [
        expected_final_cost(list(zip(initial_costs, final_costs, strict=True)), n + 1)
        for n in range(len(initial_costs))
    ]
    threshold = min(expected_costs) + tolerance * abs(min(expected_costs)) / sqrt(share)
    return TunedParams(
        next(n for n, cost in enumerate(expected_costs, 1) if cost <= threshold),
        max(map(len, cost_histories)) - 1,
    )


def tune_and_cluster(
    graph: Graph, sample_fraction: float = SAMPLE_FRACTION
) -> tuple[ClusteringRun, TunedParams]:
    """Tune the standard pipeline on a sample, then run it on the full graph."""
    with graph.cached() as graph:
        params = tune_params(
            sample_neighborhoods(graph, sample_fraction), sample_fraction
        )
        log.info("the sample calls for %d trials and %d sweeps", *params)
        return (
            correlation_cluster(
                graph, DEFAULT_SEEDS[: params.n_trials], params.n_sweeps
            ),
            params,
        )


def _refine_best_and_worst_trials(
    graph: Graph, max_sweeps: int
) -> tuple[list[int], list[list[int]]]:
    """Return every trial's initial cost, and the best and worst trials' costs before and after each accepted sweep."""
    trials = run_trials(graph)
    initial_costs = [
        cost
        for _, cost in sorted(
            score_trials(graph, trials).select("seed", "disagreements").collect()
        )
    ]
    label_cols = [
        trials.columns[initial_costs.index(cost)]
        for cost in (min(initial_costs), max(initial_costs))
    ]
    labels = trials.labels.selectExpr(
        "vertex_id",
        f"posexplode(array({', '.join(label_cols)})) AS (trial, cluster_id)",
    )
    trial_ids = create_report_df(labels.sparkSession, [(0,), (1,)], "trial INT")
    trace = refine_clusterings(
        graph.for_solutions(["trial"], 2 * graph.size.n_vertices),
        labels,
        trial_ids,
        max_sweeps,
    ).trace
    cost_histories = [[], []]
    for trial, _, cost in sorted(
        trace.where("accepted").select("trial", "sweep", "disagreements").collect()
    ):
        cost_histories[trial].append(cost)
    return initial_costs, cost_histories
