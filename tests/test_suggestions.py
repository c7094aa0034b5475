"""Link suggestions must be exact regardless of the fan-out threshold (`narrow_fan_size`)."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from coterie import Graph
from coterie.operators import suggestions
from coterie.operators.suggestions import suggest_links
from tests.folders import to_multiset
from tests.sessions import LARGE_SCALE_SETTINGS, settings


def brute_force_suggestions(edges, labels):
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    for vertex, neighbors in adjacency.items():
        candidates = (
            other
            for other in adjacency.keys() - neighbors - {vertex}
            if labels[other] == labels[vertex]
        )
        ranked = sorted(
            (-len(neighbors & adjacency[other]), other)
            for other in candidates
            if neighbors & adjacency[other]
        )
        yield from (
            (vertex, rank, other, -score)
            for rank, (score, other) in enumerate(ranked[:3], 1)
        )


@pytest.mark.parametrize(
    ("narrow_fan_size", "session"),
    [(0, {}), (4, LARGE_SCALE_SETTINGS)],
    ids=["all wide", "mixed and huge"],
)
def test_suggestions_match_brute_force(
    spark, graph_of, clustering_of, narrow_fan_size, session
):
    rng = random.Random(0)
    # Vertices 0 and 1 are adjacent to nearly all others, which exhausts their initial candidate lists.
    edges = [
        (a, b)
        for a, b in combinations(range(48), 2)
        if (b < 44 if a < 2 else rng.random() < 0.1)
    ]
    edges += [(50, vertex) for vertex in range(48)]
    labels = {vertex: int(vertex % 5 == 4) for edge in edges for vertex in edge}
    with settings(spark, session):
        result_df = suggest_links(
            graph_of(edges, simple=True),
            clustering_of(labels),
            narrow_fan_size=narrow_fan_size,
        )
        assert to_multiset(result_df) == to_multiset(
            brute_force_suggestions(edges, labels)
        )


def test_nearest_classes_row_count_is_bounded_with_many_hubs(
    graph_of, clustering_of, monkeypatch
):
    captured = []
    original = suggestions._nearest_classes
    monkeypatch.setattr(
        suggestions,
        "_nearest_classes",
        lambda *args: captured.append(original(*args)) or captured[-1],
    )
    monkeypatch.setattr(suggestions, "BLOCK_LOAD", 100_000)
    monkeypatch.setattr(suggestions, "HUBS_PER_PRODUCT", 5)
    rng, n_followers = random.Random(1), 1200
    edges = [
        (hub, follower)
        for hub in range(-14, 0)
        for follower in range(n_followers)
        if rng.random() < 0.5
    ]
    labels = {vertex: 0 for edge in edges for vertex in edge}
    result_df = suggest_links(graph_of(edges, simple=True), clustering_of(labels))
    assert to_multiset(result_df) == to_multiset(brute_force_suggestions(edges, labels))
    assert 0 < sum(table.n_rows for table in captured) <= 12 * n_followers


def test_suggestions_scale_to_hub_with_billions_of_neighbor_pairs(spark):
    n_followers = 70_000
    star = Graph.of(
        spark.range(1, n_followers + 1).selectExpr("0L AS src", "id AS dst"),
        simple=True,
    )
    result_df = suggest_links(
        star,
        spark.range(n_followers + 1).selectExpr("id AS vertex_id", "0L AS cluster_id"),
    )
    expected = [
        (1, 1, n_followers - 1),
        (2, 1, n_followers - 1),
        (3, 1, n_followers - 1),
        (4, 1, 3),
    ]
    assert to_multiset(
        result_df.groupBy("suggested_id", "n_common").count()
    ) == to_multiset(expected)
