"""Check that large-graph sweeps match small-graph moves and costs without shuffling one row per arc."""

import pytest

from coterie.functions.scores import HUB, STANDARD, TRUE_CHANGE
from coterie.operators.clusterings import align_clustering_to_graph
from coterie.operators.moves import score_moves
from coterie.operators.objective import score_label_columns
from coterie.operators.refine import refine_hub
from tests.folders import to_multiset
from tests.large_graphs import EDGE_LISTS, SMALL_TASK_SETTINGS, get_shuffle_schemas
from tests.sessions import settings

SCORE_RULES = STANDARD, TRUE_CHANGE, HUB


def make_clusters_of_five(edges):
    return {vertex: vertex // 5 for edge in edges for vertex in edge}


@pytest.mark.parametrize("shape", EDGE_LISTS)
def test_moves_and_costs_are_independent_of_layout(
    spark, graph_of, clustering_of, shape
):
    edges = EDGE_LISTS[shape]
    valid_labels = clustering_of(make_clusters_of_five(edges))
    invalid_labels = valid_labels.where("vertex_id <> 7").union(
        valid_labels.where("vertex_id = 20")
    )

    def collect_moves_and_costs():
        with graph_of(edges).cached() as graph:
            return [
                (
                    sorted(score_moves(graph, labels, SCORE_RULES).collect()),
                    score_label_columns(graph, labels).collect(),
                )
                for labels in (valid_labels, invalid_labels)
            ]

    expected = collect_moves_and_costs()
    with settings(spark, SMALL_TASK_SETTINGS):
        assert collect_moves_and_costs() == expected


def test_hub_refinement_is_independent_of_layout(spark, graph_of, clustering_of):
    edges = EDGE_LISTS["hub"]

    def run_refinement():
        refined = refine_hub(
            *align_clustering_to_graph(
                graph_of(edges), clustering_of(make_clusters_of_five(edges[:50]))
            ),
            max_degree=100
        )
        return to_multiset(refined.sweeps[-1].clustering), to_multiset(refined.trace())

    expected = run_refinement()
    with settings(spark, SMALL_TASK_SETTINGS):
        assert run_refinement() == expected


def test_scoring_does_not_shuffle_individual_arcs(spark, graph_of, clustering_of):
    labels = clustering_of(make_clusters_of_five(EDGE_LISTS["even"]))
    with settings(spark, SMALL_TASK_SETTINGS), graph_of(
        EDGE_LISTS["even"]
    ).cached() as graph:
        assert not any(
            "links" in columns
            for columns in get_shuffle_schemas(score_moves(graph, labels, SCORE_RULES))
        )
        assert not any(
            "src" in columns
            for columns in get_shuffle_schemas(score_label_columns(graph, labels))
        )
