"""Test that multiple clusterings of a large graph are scored without shuffling all their labels with every edge."""

from itertools import combinations

import pytest

from coterie.operators import cuts, trials
from tests import brute_force as brute
from tests.large_graphs import EDGE_LISTS, SMALL_TASK_SETTINGS, get_shuffle_schemas
from tests.sessions import settings

TRIANGLE_FREE_EDGES = [
    (vertex, (vertex + step) % 200)
    for vertex in range(200)
    for step in (1, 3, 9, 27, 41)
]
CLIQUES = [
    pair
    for start in range(0, 120, 6)
    for pair in combinations(range(start, start + 6), 2)
]


def costs(rows, seeds):
    return {
        seed: brute.cost(rows, brute.one_round(rows, brute.make_rank_key(seed)))
        for seed in seeds
    }


@pytest.mark.parametrize("shape", EDGE_LISTS)
def test_costs_are_exact_when_seeds_span_multiple_tag_columns(
    spark, graph_of, monkeypatch, shape
):
    monkeypatch.setattr(cuts, "MAX_INSIDE_SHARE", 1)
    with settings(spark, SMALL_TASK_SETTINGS):
        assert trials.select_best_trial(
            graph_of(EDGE_LISTS[shape]), range(12)
        ).costs == costs(EDGE_LISTS[shape], range(12))


def test_costs_are_exact_even_if_all_tags_collide(spark, graph_of, monkeypatch):
    monkeypatch.setattr(cuts, "MAX_INSIDE_SHARE", 1)
    monkeypatch.setattr(cuts, "TAG_MASK", 0)
    with settings(spark, SMALL_TASK_SETTINGS):
        assert trials.select_best_trial(graph_of(EDGE_LISTS["hub"])).costs == costs(
            EDGE_LISTS["hub"], trials.DEFAULT_SEEDS
        )


@pytest.mark.parametrize(
    ("rows", "carries_labels"), [(TRIANGLE_FREE_EDGES, False), (CLIQUES, True)]
)
def test_full_labels_are_shuffled_only_when_many_edges_are_intra_cluster(
    spark, graph_of, rows, carries_labels
):
    with settings(spark, SMALL_TASK_SETTINGS), graph_of(rows).cached() as graph:
        scores_df = trials.score_trials(graph, trials.run_trials(graph))
        edge_shuffle_schemas = [
            schema for schema in get_shuffle_schemas(scores_df) if "src:" in schema
        ]
        assert dict(scores_df.select("seed", "disagreements").collect()) == costs(
            rows, trials.DEFAULT_SEEDS
        )
    assert (
        edge_shuffle_schemas
        and any("dst_trial" in schema for schema in edge_shuffle_schemas)
        == carries_labels
    )
