"""Check that batching hundreds of small random graphs in one table matches processing each separately."""

import random
from collections import defaultdict

import pytest

from coterie import (
    Graph,
    correlation_cluster,
    disagreements,
    greedy_matching,
    verify_clustering,
    verify_matching,
)
from coterie.operators.pivot import iterative_pivot_cluster
from coterie.operators.refine import refine_clusterings
from coterie.operators.trials import select_best_trial_per_graph
from coterie.sources.checkpoints import checkpoint
from coterie.sources.tables import EDGE_SCHEMA, create_report_df
from tests import brute_force as brute
from tests.folders import to_multiset


def make_random_edges(seed):
    rng = random.Random(seed)
    ids = rng.sample(range(-10, 30), rng.randint(2, 14))
    return [
        tuple(ids[:2]),
        *(tuple(rng.choices(ids, k=2)) for _ in range(rng.randrange(4 * len(ids)))),
    ]


EDGES_BY_GRAPH = {graph_id: make_random_edges(graph_id) for graph_id in range(300)}


@pytest.fixture
def table(spark):
    rows = [
        (graph_id, *edge)
        for graph_id, edges in EDGES_BY_GRAPH.items()
        for edge in edges
    ]
    return checkpoint(create_report_df(spark, rows, f"number INT, {EDGE_SCHEMA}")).frame


def collect_labels_by_graph(clusterings):
    labels = defaultdict(dict)
    for row in clusterings.collect():
        labels[row.number][row.vertex_id] = row.cluster_id
    return labels


def test_multi_round_labels_and_costs_match_brute_force(table):
    graphs = Graph.of(table, simple=True, by=["number"])
    clusterings = checkpoint(iterative_pivot_cluster(graphs)).frame
    expected = {
        graph_id: brute.multi_round(brute.simple(edges), brute.make_rank_key(0))
        for graph_id, edges in EDGES_BY_GRAPH.items()
    }
    assert collect_labels_by_graph(clusterings) == expected
    costs = to_multiset(
        (
            graph_id,
            brute.cost_over_all_pairs(
                brute.simple(EDGES_BY_GRAPH[graph_id]), expected[graph_id]
            ),
        )
        for graph_id in EDGES_BY_GRAPH
    )
    verification = verify_clustering(
        graphs, clusterings, table.select("number").distinct()
    )
    assert to_multiset(verification.select("number", "disagreements")) == costs
    assert (
        to_multiset(
            disagreements(graphs, clusterings).select("number", "disagreements")
        )
        == costs
    )


def test_greedy_matchings_equal_sequential_reference_and_are_valid(table):
    graphs = Graph.of(table, simple=True, by=["number"])
    matchings = greedy_matching(graphs, seed=5)
    expected = []
    for graph_id, edges in EDGES_BY_GRAPH.items():
        sorted_edges = sorted(
            brute.simple(edges), key=lambda edge: brute.priority(5, *edge)
        )
        expected += [(graph_id, *pair) for pair in brute.greedy_matching(sorted_edges)]
    assert to_multiset(matchings) == to_multiset(expected)
    assert verify_matching(graphs, matchings, table.select("number").distinct()).where(
        "valid"
    ).count() == len(EDGES_BY_GRAPH)


def test_trial_selection_and_early_stopping_are_per_graph(table):
    with Graph.of(table, by=["number"]).cached() as graphs:
        refined = refine_clusterings(
            graphs,
            select_best_trial_per_graph(graphs),
            table.select("number").distinct(),
        )
    oriented_edges = {
        graph_id: brute.orient_edges(edges)
        for graph_id, edges in EDGES_BY_GRAPH.items()
    }
    expected = {
        graph_id: brute.refine(edges, brute.best_trial(edges)[0])
        for graph_id, edges in oriented_edges.items()
    }
    assert collect_labels_by_graph(refined.clusterings) == {
        graph_id: labels for graph_id, (labels, _) in expected.items()
    }
    assert to_multiset(refined.trace) == to_multiset(
        (graph_id, *sweep)
        for graph_id, (_, trace) in expected.items()
        for sweep in trace
    )


def test_correlation_cluster_rejects_multiple_graphs(table):
    with pytest.raises(ValueError, match="one graph"):
        correlation_cluster(Graph.of(table, by=["number"]))
