"""Test that the arcs of large graphs are shuffled only when a result requires it."""

from hashlib import md5
from itertools import combinations

import numpy as np
import pytest

from coterie import Graph
from coterie.functions.batch_ranking import compute_priorities
from coterie.operators import edges, refine, trials, triples
from coterie.operators.arcs import Arcs
from coterie.operators.labelled_arcs import LabelledArcs
from coterie.operators.moves import count_neighbor_clusters, propose_moves
from coterie.plans.clustering import multi_round_cluster
from coterie.plans.learned import cluster_by_learned_weights
from coterie.session import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from coterie.sources.checkpoints import checkpoint
from tests import brute_force as brute
from tests.folders import to_multiset
from tests.sessions import LARGE_SCALE_SETTINGS, settings

CLIQUES = [
    pair
    for start in range(0, 120, 6)
    for pair in combinations(range(start, start + 6), 2)
]
CLIQUES_WITH_HUB = CLIQUES + [(-1, vertex) for vertex in range(120)]

# The broadcast limit fits two numeric values per vertex for half of the vertices.
SMALL_BROADCAST_SETTINGS = {BROADCAST_BYTES_SETTING: "2000", HOT_KEY_ROWS_SETTING: "1"}


@pytest.fixture
def calls(monkeypatch):
    """Return a helper that patches a function to record the positional arguments of each call."""

    def spy_on(target, name):
        original, call_args = getattr(target, name), []

        def wrapper(*args, **kwargs):
            call_args.append(args)
            return original(*args, **kwargs)

        monkeypatch.setattr(target, name, wrapper)
        return call_args

    return spy_on


@pytest.fixture
def arc_joins(calls):
    """Record every join between the full arc table and a vertex table."""
    return calls(Arcs, "with_values")


def test_refine_until_converged_shuffles_arcs_once(
    spark, graph_of, clustering_of, arc_joins
):
    initial_df = clustering_of(
        {
            vertex: vertex if vertex % 6 == 5 else vertex // 6 * 6
            for vertex in range(120)
        }
    )
    expected = refine.refine_until_converged(graph_of(CLIQUES), initial_df)
    arc_joins.clear()
    with settings(spark, SMALL_BROADCAST_SETTINGS):
        actual = refine.refine_until_converged(graph_of(CLIQUES), initial_df)
    assert len(actual.sweeps) > 1 and len(arc_joins) == 1
    assert (to_multiset(actual.clustering), to_multiset(actual.trace())) == (
        to_multiset(expected.clustering),
        to_multiset(expected.trace()),
    )


def test_cached_labels_are_refreshed_when_too_many_vertices_move(
    spark, graph_of, clustering_of, arc_joins
):
    initial_labels = {vertex: vertex // 4 for vertex in range(-1, 120)}
    shifted_labels = {vertex: 1000 + vertex // 3 for vertex in initial_labels}
    with settings(spark, SMALL_BROADCAST_SETTINGS), graph_of(
        CLIQUES_WITH_HUB
    ).cached() as graph, LabelledArcs(graph) as labelled_arcs:
        for labels, n_joins in (
            (initial_labels, 1),
            ({**initial_labels, -1: 3, 7: 500}, 1),
            (shifted_labels, 2),
        ):
            moves = (
                propose_moves(graph, clustering_of(labels), kept=labelled_arcs)
                .where("score < 0")
                .collect()
            )
            assert {
                row.vertex_id: (row.score, row.target_id) for row in moves
            } == brute.proposals(CLIQUES_WITH_HUB, labels)
            assert len(arc_joins) == n_joins


def test_learned_weights_compute_degrees_and_orient_edges_once(spark, graph_of, calls):
    labelled_pairs_df = spark.range(1, 5).selectExpr(
        "id AS pair_id", "0L AS src", "id AS dst", "1D AS weight"
    )
    degree_calls = calls(edges, "degrees")
    orient_calls = calls(triples, "_upward")
    clustering_df = cluster_by_learned_weights(
        graph_of(CLIQUES, simple=True), labelled_pairs_df, seeds=[0]
    )
    assert [row.cluster_size for row in clustering_df.collect()] == [6] * 120
    assert (len(degree_calls), len(orient_calls)) == (1, 1)


def test_batch_priorities_match_md5():
    seeds = [0, 9, -17, 2**63 - 1]
    ids = [0, -1, -(2**63), 2**63 - 1, *(10**power for power in range(19))]
    for seed, priorities in zip(
        seeds, compute_priorities(seeds, np.array(ids)), strict=True
    ):
        assert priorities.tolist() == [
            int(md5(f"{seed}:{vertex}".encode()).hexdigest()[:15], 16) for vertex in ids
        ]


def test_trials_rank_cached_arcs_without_arc_joins(spark, graph_of, arc_joins):
    rows = [*CLIQUES_WITH_HUB, (0, 1), (500, 500), (-(2**63), 2**63 - 1)]
    small_batch_settings = {
        **LARGE_SCALE_SETTINGS,
        "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
    }
    with settings(spark, small_batch_settings), graph_of(rows).cached() as graph:
        labels_df = trials.run_trials(graph, range(3)).labels
    expected = [brute.one_round(rows, brute.make_rank_key(seed)) for seed in range(3)]
    assert to_multiset(labels_df) == to_multiset(
        [(vertex, *(trial[vertex] for trial in expected)) for vertex in expected[0]]
    )
    assert not arc_joins


@pytest.mark.parametrize("method", [refine.refine, refine.refine_hub])
def test_sweep_moving_many_vertices_to_hub_is_scored_without_proposals(
    graph_of, clustering_of, arc_joins, method
):
    star = [(0, leaf) for leaf in range(1, 40)]
    initial_labels = {
        vertex: 0 if vertex < 3 and method is refine.refine_hub else vertex
        for vertex in range(40)
    }
    result = method(graph_of(star), clustering_of(initial_labels))
    rejected_cost = brute.cost(star, dict(result.sweeps[1].clustering.collect()))
    assert result.trace().collect() == [
        (0, brute.cost(star, initial_labels), True),
        (1, rejected_cost, False),
    ]
    assert len(arc_joins) == 1


def test_multi_round_sweeps_shuffle_arcs_once(spark, graph_of, arc_joins):
    bridged_cliques = CLIQUES + [
        (vertex, vertex + 6) for vertex in range(114) if vertex % 12 < 3
    ]
    with settings(spark, SMALL_BROADCAST_SETTINGS):
        run = multi_round_cluster(graph_of(bridged_cliques, simple=True), seeds=[0])
    assert len(run.refinement.sweeps) > 1 and len(arc_joins) == 1
    assert (
        run.cost
        == brute.cost(bridged_cliques, dict(run.clustering.collect()))
        < run.trial.cost
    )


def test_hub_arcs_are_filtered_before_deduplication(spark, pairs):
    with settings(spark, LARGE_SCALE_SETTINGS):
        hub_arcs_df = Graph.of(
            checkpoint(pairs(CLIQUES_WITH_HUB * 2)), simple=True
        ).arcs.at_hubs
        _, aggregate_node, child_plan = (
            hub_arcs_df._jdf.queryExecution()
            .optimizedPlan()
            .toString()
            .partition("Aggregate")
        )
        assert aggregate_node and "= -1" in child_plan.partition("LogicalRDD")[0]
        assert sorted(row.neighbor_id for row in hub_arcs_df.collect()) == list(
            range(-1, 120)
        )


def test_best_trial_is_selected_without_arc_joins(spark, graph_of, arc_joins):
    with settings(spark, LARGE_SCALE_SETTINGS):
        best = trials.select_best_trial(graph_of(CLIQUES_WITH_HUB))
    expected = [
        brute.one_round(CLIQUES_WITH_HUB, brute.make_rank_key(seed))
        for seed in trials.DEFAULT_SEEDS
    ]
    assert dict(best.clustering.collect()) == min(
        expected, key=lambda labels: brute.cost(CLIQUES_WITH_HUB, labels)
    )
    assert not arc_joins


def test_trials_without_hubs_are_scored_without_arc_joins(spark, graph_of, arc_joins):
    chain = [(vertex, vertex + 1) for vertex in range(200)]
    with settings(spark, LARGE_SCALE_SETTINGS):
        costs = dict(
            trials.score_seeds(graph_of(chain))
            .select("seed", "disagreements")
            .collect()
        )
    assert costs == {
        seed: brute.cost(chain, brute.one_round(chain, brute.make_rank_key(seed)))
        for seed in trials.DEFAULT_SEEDS
    }
    assert not arc_joins


def test_labels_are_not_broadcast_when_arcs_are_partitioned_by_neighbor(
    spark, graph_of, clustering_of
):
    labels_df = clustering_of({vertex: vertex // 4 for vertex in range(120)})
    expected = to_multiset(count_neighbor_clusters(graph_of(CLIQUES), labels_df))
    with settings(
        spark,
        {BROADCAST_BYTES_SETTING: "5000", "spark.sql.autoBroadcastJoinThreshold": "1"},
    ):
        counts_df = count_neighbor_clusters(graph_of(CLIQUES), labels_df)
        assert (
            "Broadcast" not in counts_df._jdf.queryExecution().executedPlan().toString()
        )
        assert to_multiset(counts_df) == expected
