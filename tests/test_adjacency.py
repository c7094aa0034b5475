"""Test that large graphs are cached as adjacency lists, so pivot election needs no edge shuffle."""

from itertools import pairwise

import pytest

from coterie.operators import pivot, trials
from tests import brute_force as brute
from tests.folders import to_multiset, collect_labels
from tests.large_graphs import EDGE_LISTS, SMALL_TASK_SETTINGS
from tests.sessions import settings


@pytest.mark.parametrize("simple", [False, True])
@pytest.mark.parametrize("shape", EDGE_LISTS)
def test_adjacency_lists_preserve_graph(spark, graph_of, shape, simple):
    uncached = graph_of(EDGE_LISTS[shape], simple)
    expected = (
        uncached.size,
        to_multiset(uncached.edges),
        to_multiset(uncached.vertices),
        to_multiset(uncached.degrees),
    )
    with settings(spark, SMALL_TASK_SETTINGS), graph_of(
        EDGE_LISTS[shape], simple
    ).cached() as graph:
        assert graph.adjacency
        assert (
            graph.size,
            to_multiset(graph.edges),
            to_multiset(graph.vertices),
            to_multiset(graph.degrees),
        ) == expected


@pytest.mark.parametrize("shape", EDGE_LISTS)
def test_pivot_election_checkpoint_rows_do_not_exceed_vertex_count(
    spark, graph_of, monkeypatch, shape
):
    rows = EDGE_LISTS[shape]
    checkpoint = pivot.checkpoint
    checkpoints = []

    def spy_checkpoint(df, **kwargs):
        checkpoints.append(checkpoint(df, **kwargs))
        return checkpoints[-1]

    monkeypatch.setattr(pivot, "checkpoint", spy_checkpoint)
    with settings(spark, SMALL_TASK_SETTINGS), graph_of(
        rows, simple=True
    ).cached() as graph:
        result = trials.run_trials(graph, [-3, 0, 40], "multi_round")
    for seed, column in zip(result.seeds, result.columns, strict=True):
        assert collect_labels(result.labels, column) == brute.multi_round(
            brute.simple(rows), brute.make_rank_key(seed)
        )
    assert max(table.n_rows for table in checkpoints) <= graph.size.n_vertices


def test_pivot_election_on_adjacency_lists_enforces_max_rounds(spark, graph_of):
    chain = list(pairwise(sorted(range(4), key=brute.make_rank_key(0))))
    with settings(spark, SMALL_TASK_SETTINGS), graph_of(chain).cached() as graph:
        assert (
            len(
                pivot.elect_pivots(
                    graph, graph.known_vertices, ["label"], 2, [0]
                ).rounds
            )
            == 2
        )
        with pytest.raises(RuntimeError, match="still active"):
            pivot.elect_pivots(graph, graph.known_vertices, ["label"], 1, [0])
