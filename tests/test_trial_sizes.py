"""Scoring many trials on a large graph must aggregate cluster sizes without shuffling one row per cluster."""

from collections import Counter

import pytest

from coterie.operators import trials
from tests import brute_force as brute
from tests.large_graphs import EDGE_LISTS, SMALL_TASK_SETTINGS, get_shuffle_schemas
from tests.sessions import settings


@pytest.mark.parametrize("shape", ["even", "hub"])
def test_cluster_sizes_are_exact_and_shuffled_in_batches(spark, graph_of, shape):
    edges = EDGE_LISTS[shape]
    with settings(spark, SMALL_TASK_SETTINGS), graph_of(edges).cached() as graph:
        scores_df = trials.score_trials(graph, trials.run_trials(graph))
        assert not any(
            "cluster_id" in columns for columns in get_shuffle_schemas(scores_df)
        )
        actual = {
            row.seed: (row.n_clusters, row.largest_cluster)
            for row in scores_df.collect()
        }
    sizes = {
        seed: Counter(brute.one_round(edges, brute.make_rank_key(seed)).values())
        for seed in trials.DEFAULT_SEEDS
    }
    assert actual == {
        seed: (len(counts), max(counts.values())) for seed, counts in sizes.items()
    }
