from itertools import combinations
from statistics import mean

import pytest

from coterie.plans.tuning import (
    TunedParams,
    tune_params,
    expected_final_cost,
    sample_neighborhoods,
    tune_and_cluster,
)


def test_expected_final_cost_is_mean_over_trial_combinations():
    trials = [(9, 3), (4, 4), (5, 2), (7, 7), (12, 1)]
    for n_trials in range(1, 6):
        final_costs = [min(subset)[1] for subset in combinations(trials, n_trials)]
        assert expected_final_cost(trials, n_trials) == pytest.approx(mean(final_costs))


def test_tuning_selects_minimal_params_for_cliques_and_more_trials_for_stars(graph_of):
    clique_edges = [
        pair
        for start in range(0, 1000, 5)
        for pair in combinations(range(start, start + 5), 2)
    ]
    run, params = tune_and_cluster(graph_of(clique_edges))
    assert (params, run.cost) == (TunedParams(n_trials=1, n_sweeps=0), 0)
    star_edges = [(-1 - leaf % 3, leaf) for leaf in range(1500)]
    assert tune_params(sample_neighborhoods(graph_of(star_edges))).n_trials > 5


def test_sample_stays_near_target_fraction_when_hub_is_sampled(spark, graph_of):
    (hub,) = (
        spark.range(5000)
        .selectExpr("min_by(id, shiftrightunsigned(xxhash64(0, id), 1))")
        .first()
    )
    star = graph_of([(hub, leaf) for leaf in range(5000) if leaf != hub])
    assert 0.02 < sample_neighborhoods(star, share=0.1).size.n_vertices / 5000 < 0.12


def test_empty_sample_is_logged_and_returns_default_params(graph_of, caplog):
    assert tune_params(graph_of([])) == TunedParams(n_trials=10, n_sweeps=3)
    assert "not tuned" in caplog.text
