"""Check queries with no SQL equivalent against sequential reference implementations or expected invariants."""

import math
from collections import Counter, defaultdict
from statistics import mean

import pytest
from pyspark.sql import Row

from coterie.queries import (
    feeds,
    files,
    graphs,
    judgements,
    matchings,
    parts,
    pivots,
    refinement,
)
from coterie.queries.inputs import (
    FOLLOW_EDGES_TABLE,
    FRIEND_EDGES_TABLE,
    CLUSTERING_TABLES,
)
from tests import brute_force as brute
from tests.folders import to_multiset, collect_labels


def parametrize_query(query):
    return pytest.mark.parametrize("query", [query], ids=[pytest.HIDDEN_PARAM])


@pytest.fixture
def rows(result):
    return [Row(**record) for record in result.to_pylist()]


def load_simple_edges_and_labels(folder, table_name):
    edges = folder.simple_edges(table_name)
    return edges, brute.align_labels(
        edges, folder.stored(CLUSTERING_TABLES[table_name])
    )


def load_submitted_labels(folder, edges):
    labels_by_submission = defaultdict(dict)
    for name, vertex, label in folder.rows(
        "FROM submitted_clusterings ORDER BY cluster_id DESC"
    ):
        labels_by_submission[name].update({} if label is None else {vertex: label})
    return {
        name: brute.align_labels(edges, labels)
        for name, labels in labels_by_submission.items()
    }


def before_and_after(initial_labels, final_labels):
    return to_multiset(
        (vertex, initial_labels[vertex], final_labels[vertex])
        for vertex in initial_labels
    )


def with_cluster_sizes(labels):
    sizes = Counter(labels.values())
    return to_multiset(
        (vertex, label, sizes[label]) for vertex, label in labels.items()
    )


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (pivots.pivot_multi_round, FOLLOW_EDGES_TABLE),
        (pivots.iterative_pivot_cluster, FRIEND_EDGES_TABLE),
    ],
)
def test_multi_round_pivoting_equals_sequential_reference(folder, rows, name):
    expected = brute.multi_round(folder.simple_edges(name), brute.make_rank_key(0))
    assert to_multiset(rows) == to_multiset(expected.items())


@parametrize_query(pivots.pivot_round_trace)
def test_pivot_round_trace(folder, rows):
    expected = brute.trace_pivot_rounds(
        folder.simple_edges(FRIEND_EDGES_TABLE), brute.make_rank_key(0)
    )
    assert to_multiset(rows) == to_multiset(expected)


@parametrize_query(pivots.pivot_method_comparison)
def test_pivot_method_comparison(folder, rows):
    expected = []
    for name in (FRIEND_EDGES_TABLE, FOLLOW_EDGES_TABLE):
        edges = folder.simple_edges(name)
        clusterings = {
            "singletons": brute.align_labels(edges, {}),
            "one_round": brute.one_round(edges, brute.make_rank_key(0)),
            "stratified": brute.one_round(edges, brute.stratified(edges, 0)),
            "multi_round": brute.multi_round(edges, brute.make_rank_key(0)),
        }
        for method, labels in clusterings.items():
            cost = brute.cost(edges, labels)
            expected.append(
                (
                    name,
                    method,
                    len(set(labels.values())),
                    cost,
                    cost / len(edges) if edges else None,
                )
            )
    assert to_multiset(rows) == to_multiset(expected)


@parametrize_query(pivots.consensus_clustering)
def test_consensus_clustering(folder, rows):
    edges = folder.simple_edges(FRIEND_EDGES_TABLE)
    trials = [brute.one_round(edges, brute.make_rank_key(seed)) for seed in range(10)]
    consensus_edges = [
        (a, b)
        for a, b in edges
        if sum(labels[a] == labels[b] for labels in trials) >= 6
    ]
    expected = brute.components(brute.neighbors(edges), consensus_edges)
    assert to_multiset(rows) == to_multiset(expected.items())


@parametrize_query(graphs.graph_components)
def test_graph_components(folder, rows):
    edges = folder.edges(FRIEND_EDGES_TABLE)
    expected = brute.components(brute.neighbors(edges), edges)
    assert to_multiset(rows) == with_cluster_sizes(expected)


@parametrize_query(refinement.split_disconnected_clusters)
def test_split_disconnected_clusters(folder, rows):
    edges = folder.edges(FRIEND_EDGES_TABLE)
    initial_labels = brute.align_labels(edges, folder.stored("friend_clusters"))
    components = brute.components(
        initial_labels,
        [(a, b) for a, b in edges if initial_labels[a] == initial_labels[b]],
    )
    assert to_multiset(rows) == before_and_after(initial_labels, components)


@parametrize_query(files.graph_results_table)
def test_graph_results_table(folder, rows):
    malformed_files = {row[1] for row in folder.rows(files.EDGE_LINE_QUARANTINE_SQL)}
    edge_rows = folder.rows(files.READ_EDGE_FILES_SQL)
    expected = []
    for (name,) in folder.rows(
        "SELECT file_name FROM data_files WHERE file_kind = 'edges'"
    ):
        edges = [
            (src, dst) for _, file_name, src, dst in edge_rows if file_name == name
        ]
        labels, _ = brute.refine(edges, brute.best_trial(edges)[0])
        metrics = len(edges), len(set(labels.values())), brute.cost(edges, labels)
        expected.append(
            (name, None, None, None) if name in malformed_files else (name, *metrics)
        )
    assert to_multiset(rows) == to_multiset(expected)


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (refinement.refine_true_gain, FRIEND_EDGES_TABLE),
        (refinement.refine_exact, FOLLOW_EDGES_TABLE),
    ],
)
def test_exact_refinement(folder, rows, name):
    edges, initial_labels = load_simple_edges_and_labels(folder, name)
    assert to_multiset(rows) == before_and_after(
        initial_labels, brute.refine_exact(edges, initial_labels)
    )


@parametrize_query(refinement.refine_until_converged)
def test_refine_until_converged(folder, rows):
    edges, initial_labels = load_simple_edges_and_labels(folder, FRIEND_EDGES_TABLE)
    final_labels = collect_labels(rows)
    max_proposals = len(initial_labels) // 100
    assert collect_labels(rows, "start_cluster") == initial_labels
    assert set(final_labels.values()) <= set(initial_labels.values())
    assert len(brute.proposals(edges, final_labels, offset=1)) <= max_proposals
    must_improve = len(brute.proposals(edges, initial_labels, offset=1)) > max_proposals
    assert (
        brute.cost(edges, final_labels)
        <= brute.cost(edges, initial_labels) - must_improve
    )


@parametrize_query(refinement.merge_clusters_until_stable)
def test_merge_clusters_until_stable(folder, rows):
    _, history = brute.merge_until_stable(
        *load_simple_edges_and_labels(folder, FRIEND_EDGES_TABLE)
    )
    assert to_multiset(rows) == to_multiset(history)


@pytest.mark.parametrize(
    ("query", "name"), [(matchings.greedy_matching, FRIEND_EDGES_TABLE)]
)
def test_greedy_matching_equals_sequential_reference(folder, rows, name):
    sorted_edges = sorted(
        folder.simple_edges(name), key=lambda edge: (brute.priority(0, *edge), edge)
    )
    assert to_multiset(rows) == to_multiset(brute.greedy_matching(sorted_edges))


@parametrize_query(matchings.matching_augment)
def test_matching_augment(folder, rows):
    edges = folder.simple_edges(FRIEND_EDGES_TABLE)
    brute.assert_maximal_matching(edges, rows)
    brute.assert_no_length_3_augmenting_path(edges, rows)


@parametrize_query(feeds.stream_greedy_matching)
def test_stream_greedy_matching(folder, rows):
    brute.assert_maximal_matching(folder.simple_edges(FRIEND_EDGES_TABLE), rows)


@parametrize_query(matchings.repair_and_extend_matchings)
def test_repair_and_extend_matchings(folder, rows):
    edges = folder.simple_edges(FRIEND_EDGES_TABLE)
    entries = folder.rows("FROM submitted_matchings")
    assert {row.submission for row in rows} == {name for name, _, _ in entries if edges}
    for name in {name for name, _, _ in entries}:
        valid_pairs = set(
            brute.simple(entry[1:] for entry in entries if entry[0] == name)
        ) & set(edges)
        vertex_counts = Counter(vertex for pair in valid_pairs for vertex in pair)
        repaired_rows = [row for row in rows if row.submission == name]
        assert {row[1:3] for row in repaired_rows if row.kept} == {
            (a, b) for a, b in valid_pairs if vertex_counts[a] == vertex_counts[b] == 1
        }
        brute.assert_maximal_matching(edges, [row[1:3] for row in repaired_rows])


@parametrize_query(graphs.cost_lower_bound)
def test_cost_lower_bound(folder, rows):
    brute.assert_maximal_disjoint_triples(folder.simple_edges(FRIEND_EDGES_TABLE), rows)


@parametrize_query(graphs.approx_graph_size)
def test_approx_graph_size(folder, rows):
    assert sorted(row.graph_name for row in rows) == [
        FOLLOW_EDGES_TABLE,
        FRIEND_EDGES_TABLE,
    ]
    for name, n_edges, n_vertices, n_simple_edges in rows:
        edges = folder.edges(name)
        assert n_edges == len(edges)
        assert n_vertices == pytest.approx(len(brute.neighbors(edges)), rel=0.05, abs=2)
        assert n_simple_edges == pytest.approx(
            len(brute.simple(edges)), rel=0.05, abs=2
        )


@parametrize_query(graphs.approx_degree_quantiles)
def test_approx_degree_quantiles(folder, rows):
    degrees = {
        name: sorted(map(len, brute.neighbors(folder.edges(name)).values()))
        for name in (FRIEND_EDGES_TABLE, FOLLOW_EDGES_TABLE)
    }
    expected_keys = [
        (name, per_mille)
        for name in degrees
        if degrees[name]
        for per_mille in (500, 900, 990, 999)
    ]
    assert to_multiset(row[:2] for row in rows) == to_multiset(expected_keys)
    for name, per_mille, degree in rows:
        n = len(degrees[name])
        ranks = [rank for rank, value in enumerate(degrees[name], 1) if value == degree]
        assert any(abs(rank - n * per_mille / 1000) <= n / 2000 + 1 for rank in ranks)


@parametrize_query(graphs.approx_heavy_hubs)
def test_approx_heavy_hubs(folder, rows):
    degrees = Counter(
        vertex for edge in folder.edges(FOLLOW_EDGES_TABLE) for vertex in edge
    )
    n_endpoints = degrees.total()
    assert {
        vertex for vertex, degree in degrees.items() if degree >= 0.002 * n_endpoints
    } <= {row[0] for row in rows}
    for vertex, estimate, reported_total in rows:
        assert reported_total == n_endpoints
        assert abs(estimate - degrees[vertex]) <= 0.001 * n_endpoints <= degrees[vertex]


def load_pair_weights(folder, agg_func):
    rows = folder.rows(
        f"""SELECT least(src, dst), greatest(src, dst), {agg_func}(weight) FROM signed_pairs
            WHERE src <> dst AND isfinite(weight) GROUP BY 1, 2"""
    )
    return {(a, b): weight for a, b, weight in rows}


@parametrize_query(judgements.cluster_signed_graph)
def test_cluster_signed_graph(folder, rows):
    net_weights = load_pair_weights(folder, "sum")
    positive_edges = [pair for pair, weight in net_weights.items() if weight > 0]
    trials = [
        brute.align_labels(
            net_weights, brute.multi_round(positive_edges, brute.make_rank_key(seed))
        )
        for seed in range(10)
    ]
    costs = [
        sum(
            abs(w)
            for (a, b), w in net_weights.items()
            if (w > 0) != (labels[a] == labels[b])
        )
        for labels in trials
    ]
    seed = costs.index(min(costs))
    expected = [
        (vertex, label, seed, costs[seed]) for vertex, label in trials[seed].items()
    ]
    assert to_multiset(rows) == to_multiset(expected)


@parametrize_query(judgements.weighted_greedy_matching)
def test_weighted_greedy_matching(folder, rows):
    weights = {
        pair: weight
        for pair, weight in load_pair_weights(folder, "max").items()
        if weight > 0
    }
    matched_pairs = brute.greedy_matching(
        sorted(weights, key=lambda pair: (-weights[pair], pair))
    )
    expected = [(*pair, weights[pair]) for pair in matched_pairs]
    assert to_multiset(rows) == to_multiset(expected)


@parametrize_query(judgements.learned_pair_affinity)
def test_learned_pair_affinity_meets_common_neighbors_baseline_on_holdout(folder, rows):
    adjacency = brute.neighbors(folder.simple_edges(FRIEND_EDGES_TABLE))
    pairs = folder.rows(
        "SELECT pair_id, least(src, dst), greatest(src, dst), weight FROM signed_pairs WHERE src <> dst"
    )
    assert sorted(row.pair_id for row in rows) == sorted(pair[0] for pair in pairs)
    rows_by_id = {row.pair_id: row for row in rows}
    affinity_by_pair = {}
    holdout = []
    for pair_id, a, b, weight in pairs:
        _, split, affinity = rows_by_id[pair_id]
        assert split == (
            "unlabelled"
            if not weight or math.isnan(weight)
            else "train" if pair_id % 5 else "test"
        )
        assert (
            0 <= affinity <= 1
            and affinity_by_pair.setdefault((a, b), affinity) == affinity
        )
        if split == "test":
            holdout.append(
                (
                    affinity,
                    len(set(adjacency.get(a, ())) & set(adjacency.get(b, ()))),
                    weight > 0,
                )
            )
    if min(sum(row[2] == label for row in holdout) for label in (True, False)) >= 50:
        affinities, n_common, labels = zip(*holdout, strict=True)
        assert (
            brute.area_under_roc(affinities, labels)
            >= brute.area_under_roc(n_common, labels) - 0.02
        )
        assert abs(mean(affinities) - mean(labels)) <= 0.15


@parametrize_query(judgements.learned_weight_clustering)
def test_learned_weight_clustering_labels_every_vertex(folder, rows):
    labels = collect_labels(rows)
    assert (
        labels.keys() == brute.neighbors(folder.simple_edges(FRIEND_EDGES_TABLE)).keys()
    )
    assert to_multiset(rows) == with_cluster_sizes(labels)


@parametrize_query(parts.cluster_copurchased_parts)
def test_cluster_copurchased_parts(folder, rows):
    order_parts_sql = "(SELECT DISTINCT l_orderkey, l_partkey FROM lineitem)"
    copurchase_pairs = folder.rows(
        f"SELECT a.l_partkey, b.l_partkey FROM {order_parts_sql} a JOIN {order_parts_sql} b USING (l_orderkey)"
    )
    expected = brute.multi_round(brute.simple(copurchase_pairs), brute.make_rank_key(0))
    assert to_multiset(rows) == with_cluster_sizes(expected)
