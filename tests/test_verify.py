import pytest

from coterie import verify_clustering, verify_matching
from coterie.operators.verify import require_valid

PATH = [(1, 2), (2, 3), (3, 4)]
TWO_CLUSTER_LABELS = [(1, 7), (2, 7), (3, 9), (4, 9)]


@pytest.mark.parametrize(
    ("entries", "verdict"),
    [
        (TWO_CLUSTER_LABELS, (True, "ok", 2, 1)),
        ([*TWO_CLUSTER_LABELS, (1, 7)], (False, "duplicate_vertex", None, None)),
        (TWO_CLUSTER_LABELS[:3], (False, "vertex_set_mismatch", None, None)),
        ([*TWO_CLUSTER_LABELS, (5, 9)], (False, "vertex_set_mismatch", None, None)),
        ([*TWO_CLUSTER_LABELS[:3], (1, 7)], (False, "duplicate_vertex", None, None)),
        ([*TWO_CLUSTER_LABELS, (1, None)], (False, "malformed_solution", None, None)),
    ],
)
def test_clustering_validation_results(graph_of, pairs, entries, verdict):
    assert verify_clustering(
        graph_of(PATH), pairs(entries).toDF("vertex_id", "cluster_id")
    ).collect() == [verdict]


@pytest.mark.parametrize(
    ("matching", "verdict"),
    [
        ([(1, 2), (4, 3)], (True, "ok", 2)),
        ([(1, 2)], (True, "ok", 1)),
        ([], (True, "ok", 0)),
        ([(1, 2), (2, 1)], (False, "duplicate_edge", None)),
        ([(1, 4), (1, 2)], (False, "not_in_graph", None)),
        ([(1, 2), (2, 3)], (False, "shared_vertex", None)),
        ([(4, 4)], (False, "shared_vertex", None)),
        ([(1, None)], (False, "malformed_solution", None)),
    ],
)
def test_matching_validation_results(graph_of, pairs, matching, verdict):
    assert verify_matching(graph_of([*PATH, (4, 4)]), pairs(matching)).collect() == [
        verdict
    ]


def test_require_valid_raises_with_failure_reason(graph_of, pairs):
    with pytest.raises(RuntimeError, match="not_in_graph"):
        require_valid(verify_matching(graph_of(PATH), pairs([(1, 4)])))
