from itertools import combinations, pairwise

import pytest

from coterie.operators import refine as refinement
from coterie.operators.moves import propose_moves, propose_moves_by_hub_score
from coterie.operators.refine import (
    refine,
    refine_exact,
    refine_hub,
    refine_until_converged,
)
from tests import brute_force as brute
from tests.folders import collect_ordered_labels, collect_labels

BRIDGED_TRIANGLES = [(1, 2), (1, 3), (2, 3), (3, 4), (4, 5), (4, 6), (5, 6)]
CLIQUE = list(combinations(range(1, 6), 2))


@pytest.mark.parametrize(
    ("method", "tried", "cost"),
    [(refine, [1, 1, 1, 4, 3, 3], 3), (refine_hub, [1, 1, 1, 1, 4, 4], 4)],
)
def test_non_improving_sweep_is_rolled_back(
    graph_of, clustering_of, method, tried, cost
):
    result = method(graph_of(BRIDGED_TRIANGLES), clustering_of([1, 1, 1, 3, 4, 4]))
    assert collect_ordered_labels(result.sweeps[-1].clustering) == tried
    assert collect_ordered_labels(result.clustering) == [1, 1, 1, 3, 4, 4]
    assert result.trace().collect() == [(0, 3, True), (1, cost, False)]


def test_simultaneous_moves_swap_labels_while_exact_moves_merge_clusters(
    graph_of, clustering_of
):
    graph = graph_of([(1, 2)])
    initial_labels = clustering_of([1, 2])
    assert collect_ordered_labels(
        refine(graph, initial_labels).sweeps[-1].clustering
    ) == [2, 1]
    assert collect_ordered_labels(refine_exact(graph, initial_labels).clustering) == [
        2,
        2,
    ]


def test_hub_score_misses_move_proposed_by_standard_score(graph_of, clustering_of):
    graph = graph_of(CLIQUE)
    initial_labels = clustering_of([1, 1, 1, 1, 5])
    moves = (
        propose_moves(graph, initial_labels)
        .where("score < 0")
        .select("vertex_id", "target_id", "score")
    )
    assert moves.collect() == [(5, 1, -5)]
    assert (
        propose_moves_by_hub_score(graph, initial_labels)
        .where("target_id <> cluster_id")
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("max_degree", "labels"), [(2, [1, 1, 1, 4, 4]), (1, [1, 1, 3, 4, 4])]
)
def test_hub_refinement_freezes_only_vertices_above_max_degree(
    graph_of, clustering_of, max_degree, labels
):
    result = refine_hub(
        graph_of(list(pairwise(range(1, 6)))),
        clustering_of([1, 1, 3, 4, 3]),
        1,
        max_degree,
    )
    assert (collect_ordered_labels(result.clustering), result.cost) == (labels, 2)


def test_refinement_converges_to_local_optimum_after_rejected_sweeps(
    graph_of, clustering_of, monkeypatch
):
    # Force the worst case: every proposed move is applied, so the endpoints of each edge swap clusters.
    monkeypatch.setattr(
        refinement,
        "_move_most",
        lambda proposals, sweep: refinement._apply_all_moves(proposals.frame),
    )
    edges = [(2 * i, 2 * i + 1) for i in range(6)]
    result = refine_until_converged(
        graph_of(edges), clustering_of(brute.align_labels(edges, {})), tolerance=0
    )
    assert not all(sweep.accepted for sweep in result.sweeps)
    assert result.cost == brute.cost(edges, collect_labels(result.clustering)) == 0


def test_refinement_converges_with_giant_cluster_and_hub(graph_of, clustering_of):
    clique_edges = [
        pair
        for start in range(0, 600, 6)
        for pair in combinations(range(start, start + 6), 2)
    ]
    edges = clique_edges + [(-1, vertex) for vertex in range(600)]
    initial_labels = {
        vertex: 0 if vertex % 3 == 0 else vertex for vertex in range(-1, 600)
    }
    result = refine_until_converged(
        graph_of(edges), clustering_of(initial_labels), max_sweeps=15
    )
    assert len(brute.proposals(edges, collect_labels(result.clustering), offset=1)) <= 6
