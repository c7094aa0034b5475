"""Test connected components, matchings and conflict triples on worst-case graph topologies."""

import logging
import random
from itertools import combinations, pairwise, product

import pytest

from coterie import Graph
from coterie.operators import components, triples
from coterie.operators.affinity import compute_edge_features, compute_pair_features
from coterie.operators.implicit import cluster_by_proximity, cluster_by_shared_group
from coterie.operators.joins import KeyProfile
from coterie.operators.matching import augment_matching, weighted_greedy_matching
from coterie.session import get_shuffle_partitions
from coterie.sources.checkpoints import checkpoint
from tests import brute_force as brute
from tests.folders import to_multiset, collect_labels, make_irregular_edges
from tests.sessions import LARGE_SCALE_SETTINGS, settings


def test_components_of_long_chains(graph_of):
    edges = [*pairwise(range(400)), *pairwise(range(1000, 500, -7)), (-5, -5)]
    labels = collect_labels(
        components.connected_components(graph_of(edges)), "component_id"
    )
    assert labels == brute.components(brute.neighbors(edges), edges)


def test_star_is_contracted_before_arcs_are_shuffled(spark, monkeypatch):
    arc_counts, partition = [], KeyProfile.partition
    monkeypatch.setattr(
        KeyProfile,
        "partition",
        lambda *args: arc_counts.append(args[1].count()) or partition(*args),
    )
    star = Graph.of(
        spark.range(1, 20_000, numPartitions=8).selectExpr("0L AS src", "id AS dst")
    )
    assert components.connected_components(star).drop(
        "vertex_id"
    ).distinct().collect() == [(0, 20_000)]
    assert max(arc_counts) <= 2 * 8


def test_long_equal_weight_chain_is_matched_in_logarithmic_steps(pairs, caplog):
    caplog.set_level(logging.DEBUG, "coterie.operators.packing")
    chain = list(pairwise(range(2**13)))
    matching_df = weighted_greedy_matching(
        Graph.of(pairs(chain).selectExpr("*", "1D AS weight"))
    )
    assert to_multiset(matching_df.drop("weight")) == to_multiset(
        brute.greedy_matching(chain)
    )
    assert (
        caplog.text.count("packing took") == 2
        and caplog.text.count("open chains") <= 13
    )


def test_matching_rounds_on_long_equal_weight_strip_are_bounded_by_partition_count(
    spark, pairs, caplog
):
    caplog.set_level(logging.DEBUG, "coterie.operators.packing")
    strip = [(vertex, vertex + step) for vertex in range(100_000) for step in (1, 2)]
    matching_df = weighted_greedy_matching(
        Graph.of(pairs(strip).selectExpr("*", "1D AS weight"))
    )
    assert to_multiset(matching_df.drop("weight")) == to_multiset(
        brute.greedy_matching(strip)
    )
    assert caplog.text.count("packing took") <= 1 + get_shuffle_partitions(spark)


def test_equal_weight_grid_and_clique_match_sequential_greedy_without_broadcasts(
    spark, pairs
):
    grid = [(vertex, vertex + step) for vertex in range(10_000) for step in (1, 100)]
    edges = sorted([*grid, *combinations(range(-60, 0), 2), (-1, 9000), (77, 7777)])
    with settings(spark, LARGE_SCALE_SETTINGS):
        matching_df = weighted_greedy_matching(
            Graph.of(pairs(edges).selectExpr("*", "1D AS weight"))
        )
        assert to_multiset(matching_df.drop("weight")) == to_multiset(
            brute.greedy_matching(edges)
        )


@pytest.mark.parametrize(("n_free", "size"), [(1, 6), (7, 9), (30, 12)])
def test_augmentation_resolves_conflicts_over_free_vertices(
    graph_of, pairs, n_free, size
):
    matching = [(2 * pair, 2 * pair + 1) for pair in range(6)]
    edges = [*matching, *product(range(12), range(100, 100 + n_free))]
    augmented = augment_matching(graph_of(edges), pairs(matching)).collect()
    brute.assert_maximal_matching(edges, augmented)
    brute.assert_no_length_3_augmenting_path(edges, augmented)
    assert len(augmented) == size


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param(
            [*combinations(range(20), 2), *combinations(range(30, 35), 2)], id="cliques"
        ),
        pytest.param([(0, leaf) for leaf in range(1, 5000)], id="star"),
        pytest.param(list(product(range(3), range(10, 400))), id="three hubs"),
        pytest.param(
            random.Random(0).sample(list(combinations(range(30), 2)), 330), id="dense"
        ),
    ],
)
def test_conflict_triples_are_disjoint_and_maximal(graph_of, edges, caplog):
    caplog.set_level(logging.INFO, "coterie")
    conflict_triples = triples.find_disjoint_conflict_triples(graph_of(edges)).collect()
    brute.assert_maximal_disjoint_triples(edges, conflict_triples)
    assert f"costs less than {len(conflict_triples)}\n" in caplog.text


def test_triangle_based_edge_features_match_walk_based_features(graph_of):
    graph = graph_of(make_irregular_edges(3), simple=True)
    walk_features_df = compute_pair_features(graph, graph.edges)
    assert to_multiset(
        compute_edge_features(graph).select(*walk_features_df.columns)
    ) == to_multiset(walk_features_df)


def test_large_group_is_clustered_without_materializing_pairs(spark):
    members_df = spark.range(100_000).selectExpr(
        "id AS vertex_id", "1L AS group_id", "'x' AS block", "id % 3 AS position"
    )
    pivot_id = min(range(100_000), key=brute.make_rank_key(0))
    assert cluster_by_shared_group(members_df).groupBy(
        "cluster_id"
    ).count().collect() == [(pivot_id, 100_000)]
    proximity_clusters_df = cluster_by_proximity(members_df, radius=2)
    assert proximity_clusters_df.groupBy(
        "cluster_id", "disagreements"
    ).count().collect() == [(pivot_id, 0, 100_000)]


def test_clique_edges_shuffle_one_neighbor_per_triangle(graph_of, monkeypatch):
    neighbor_counts = []
    later_neighbors = triples._later_neighbors

    def spy_later_neighbors(adjacency_lists):
        neighbor_counts.extend(
            later_neighbors(adjacency_lists).selectExpr("sum(size(later))").first()
        )
        return later_neighbors(adjacency_lists)

    monkeypatch.setattr(triples, "_later_neighbors", spy_later_neighbors)
    clique = [(src, dst) for src in range(20) for dst in range(src)]
    # Attach leaves so that the clique's degree order runs opposite to its ID order.
    leaves = [
        (member, 100 * (member + 1) + leaf)
        for member in range(20)
        for leaf in range((20 - member) // 2)
    ]
    counts_df = triples.count_conflict_triples(
        graph_of(clique + leaves, simple=True)
    ).where("n_triangles > 0")
    assert dict(
        counts_df.select("vertex_id", "n_triangles").collect()
    ) == dict.fromkeys(range(20), 19 * 18 // 2)
    assert neighbor_counts == [20 * 19 * 18 // 6]
