import random

import pytest
from pyspark.errors import PySparkException

from coterie.functions.arithmetic import pair_count
from coterie.operators.objective import cost, disagreements, count_vertex_disagreements
from tests import brute_force as brute
from tests.folders import collect_labels, make_irregular_edges


@pytest.mark.parametrize("seed", range(3))
def test_cost_formulas_match_brute_force_pair_count(graph_of, clustering_of, seed):
    edges = brute.simple(make_irregular_edges(seed))
    rng = random.Random(seed)
    labels = {vertex: rng.randrange(-2, 4**seed) for vertex in brute.neighbors(edges)}
    graph = graph_of(edges)
    clustering = clustering_of(labels)
    expected = brute.cost_over_all_pairs(edges, labels)
    assert cost(graph, clustering) == expected
    assert disagreements(graph, clustering).first().disagreements == expected
    assert (
        sum(
            collect_labels(
                count_vertex_disagreements(graph, clustering), "disagreements"
            ).values()
        )
        == 2 * expected
    )


def test_duplicates_and_self_loops_count_unless_graph_is_simple(
    graph_of, clustering_of
):
    edges = [(1, 2), (2, 1), (3, 3)]
    clustering = clustering_of([1, 1, 3])
    assert disagreements(graph_of(edges), clustering).first().disagreements == -2
    assert (
        disagreements(graph_of(edges, simple=True), clustering).first().disagreements
        == 0
    )


def test_missing_label_defaults_to_vertex_id_or_raises(graph_of, clustering_of):
    graph = graph_of([(1, 2), (2, 3)])
    partial_clustering = clustering_of({2: 1})
    assert disagreements(graph, partial_clustering).first() == (1, 1, -1, 0)
    with pytest.raises(PySparkException, match="has no cluster"):
        disagreements(graph, partial_clustering, missing="error").collect()


def test_pair_count_is_exact_up_to_bigint_limit(spark):
    sizes = [0, 1, 2, 3, 2**32 - 1, 2**32]
    counts = spark.range(1).selectExpr(*(pair_count(f"{n}L") for n in sizes)).first()
    assert list(counts) == [n * (n - 1) // 2 for n in sizes]
