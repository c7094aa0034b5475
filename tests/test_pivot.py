from itertools import combinations, pairwise

import pytest

from coterie import Graph
from coterie.operators.objective import cost
from coterie.operators.pivot import (
    iterative_pivot_cluster,
    compute_pivot_claims,
    pivot_cluster,
    stratified_pivot_cluster,
    assign_vertex_priorities,
)
from coterie.operators.trials import select_best_trial, run_trials
from tests import brute_force as brute
from tests.folders import collect_ordered_labels, collect_labels, make_irregular_edges

PATH = [(1, 2), (2, 3)]
STAR = [(1, 2), (2, 3), (2, 4), (2, 5), (2, 6)]


def get_id_priorities(graph):
    return graph.vertices.selectExpr("vertex_id", "vertex_id AS priority")


def test_priority_is_md5_prefix(graph_of):
    priorities = collect_labels(
        assign_vertex_priorities(graph_of([(1, -1)]).vertices), "priority"
    )
    assert priorities == {1: 584510723610351349, -1: brute.priority(0, -1)}


@pytest.mark.parametrize(
    ("edges", "labels", "disagreements"),
    [(PATH, [1, 1, 2], 1), (STAR, [1, 1, 2, 2, 2, 2], 10)],
)
def test_one_round_allows_assigned_vertex_to_act_as_pivot(
    graph_of, edges, labels, disagreements
):
    graph = graph_of(edges)
    clustering = pivot_cluster(graph, priorities=get_id_priorities(graph))
    assert collect_ordered_labels(clustering) == labels
    assert cost(graph, clustering) == disagreements


@pytest.mark.parametrize(
    ("edges", "labels"),
    [
        (PATH, [1, 1, 3]),
        (STAR, [1, 1, 3, 4, 5, 6]),
        pytest.param(
            [(1, 2), (2, 3), (3, 5), (4, 5)], [1, 1, 3, 4, 3], id="late pivot"
        ),
        pytest.param(
            [(1, 2), (2, 1), (2, 2), (3, 3)], [1, 1, 3], id="repeats and loops"
        ),
    ],
)
def test_multi_round_assigns_vertices_only_to_pivots(graph_of, edges, labels):
    graph = graph_of(edges)
    assert (
        collect_ordered_labels(
            iterative_pivot_cluster(graph, priorities=get_id_priorities(graph))
        )
        == labels
    )


def test_raises_if_vertices_remain_active_after_max_rounds(graph_of):
    graph = graph_of(list(pairwise(range(8))))
    with pytest.raises(RuntimeError, match="still active"):
        iterative_pivot_cluster(
            graph, priorities=get_id_priorities(graph), max_rounds=1
        )


def test_pivot_claims_require_strictly_lower_priority_and_break_ties_by_id(graph_of):
    graph = graph_of([(1, 2), (1, 3), (2, 3)])
    priorities = graph.vertices.selectExpr(
        "vertex_id", "IF(vertex_id = 3, 0.9, 0.5) AS priority"
    )
    assert collect_labels(compute_pivot_claims(graph, priorities), "pivot_id") == {
        1: None,
        2: None,
        3: 1,
    }


def test_stratified_pivot_does_not_assign_leaves_to_hub(graph_of):
    hub = min(range(30), key=brute.make_rank_key(0))
    labels = collect_labels(
        stratified_pivot_cluster(
            graph_of([(hub, leaf) for leaf in range(30)], simple=True)
        )
    )
    assert [vertex for vertex, label in labels.items() if label != vertex] == [hub]


def test_batched_trials_match_individual_trials(graph_of):
    edges = make_irregular_edges(5)
    trials = run_trials(graph_of(edges, simple=True), [7, -3, 40], "multi_round")
    for seed, column in zip(trials.seeds, trials.columns, strict=True):
        assert collect_labels(trials.labels, column) == brute.multi_round(
            brute.simple(edges), brute.make_rank_key(seed)
        )


def test_best_trial_breaks_cost_ties_by_lowest_seed(graph_of):
    best = select_best_trial(graph_of(list(combinations(range(4), 2))), [8, 3, 5])
    assert (best.seed, best.costs) == (3, {3: 0, 5: 0, 8: 0})


def test_best_trial_is_independent_of_edge_order_direction_and_partitioning(pairs):
    edges = make_irregular_edges(6)
    reordered_graph = Graph.of(
        pairs([edge[::-1] for edge in reversed(edges)]).repartition(5)
    )
    assert (
        collect_labels(select_best_trial(reordered_graph).clustering)
        == brute.best_trial(brute.orient_edges(edges))[0]
    )


@pytest.mark.parametrize(("seeds", "method"), [([], "one_round"), ([0], "guess")])
def test_rejects_invalid_trial_parameters(graph_of, seeds, method):
    with pytest.raises(ValueError):
        run_trials(graph_of(PATH), seeds, method)
