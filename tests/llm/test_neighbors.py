import math

import numpy as np
import pytest

from coterie.llm import neighbors
from coterie.llm.neighbors import build_index, greedy_search, search_index
from coterie.llm.queries import nearest_embeddings
from tests.folders import to_multiset

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def brute_force_nearest_neighbors(rows, queries, k):
    def is_valid(vec_id, vector):
        return (
            None not in (vec_id, vector)
            and None not in vector
            and np.isfinite(vector).all()
            and any(vector)
        )

    rows = [row[:2] for row in rows if is_valid(*row[:2])]
    for query_id, query in {
        row[0]: row[1] for row in queries if is_valid(*row[:2])
    }.items():
        candidates = {
            vec_id: vector
            for vec_id, vector in rows
            if vec_id != query_id and len(vector) == len(query)
        }
        scores = (
            np.reshape(list(candidates.values()), (-1, len(query))) * query
        ).cumsum(axis=1)[:, -1]
        top_k = sorted(zip(-scores, candidates))[:k]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        )


def recall(actual, expected):
    actual, expected = (
        {(row[0], *row[2:]) for row in rows} for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    return len(actual & expected) / len(expected)


def test_sample_has_high_recall_and_exact_scores(spark, sample_dir, sample):
    rows = sample("embeddings")
    result_df = nearest_embeddings(spark, sample_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        recall(
            result_df.collect(),
            brute_force_nearest_neighbors(
                rows, [row for row in rows if row[0] % 20 == 0], 20
            ),
        )
        > 0.98
    )


def test_recall_with_varying_norms_and_many_duplicates(table):
    rng = np.random.default_rng(0)
    random_vectors = rng.normal(size=(8000, 32)) * rng.lognormal(0, 0.3, (8000, 1))
    near_duplicates = random_vectors[0] + 0.01 * rng.normal(size=(2000, 32))
    rows = list(
        enumerate(
            rng.permutation(
                np.vstack(
                    [
                        random_vectors,
                        near_duplicates,
                        np.tile(random_vectors[1], (2000, 1)),
                    ]
                )
            ).tolist()
        )
    )
    actual = search_index(
        build_index(table(rows, SCHEMA)), table(rows[::150], SCHEMA), k=20
    ).collect()
    assert recall(actual, brute_force_nearest_neighbors(rows, rows[::150], 20)) > 0.95


def test_queries_on_clustered_data_probe_few_shards(table, monkeypatch):
    shard_visits = []
    original_visits = neighbors._visits
    monkeypatch.setattr(
        neighbors,
        "_visits",
        lambda *args: shard_visits.append(original_visits(*args)) or shard_visits[-1],
    )
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(200, 32))[
        rng.integers(0, 200, 16_000)
    ] + 0.2 * rng.normal(size=(16_000, 32))
    rows = list(enumerate(vectors.tolist()))
    index = build_index(table(rows, SCHEMA), degree=8, shard_components=64 * 250)
    actual = search_index(index, table(rows[::160], SCHEMA), k=10).collect()
    assert recall(actual, brute_force_nearest_neighbors(rows, rows[::160], 10)) > 0.9
    assert len(index.regions.centres) == 64 and shard_visits[0].frame.count() < 8 * len(
        rows[::160]
    )


def test_nn_descent_finds_true_neighbors_regardless_of_partitioning(table):
    vectors = np.random.default_rng(1).normal(size=(250, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = list(enumerate(vectors.tolist()))
    index = build_index(table(rows, SCHEMA), degree=8)
    points = vectors[
        [row.first_id for row in index.nodes.frame.orderBy("digest").collect()]
    ]
    true_neighbors = np.argsort(-points @ points.T)[:, 1:9]
    graph = index.graph.frame.orderBy("node").collect()
    assert (
        np.mean([np.isin(true_neighbors[row.node], row.neighbors) for row in graph])
        > 0.95
    )
    repartitioned_index = build_index(
        table(rows[::-1], SCHEMA).repartition(5), degree=8
    )
    assert repartitioned_index.graph.frame.orderBy("node").collect() == graph


def test_greedy_search_scores_small_fraction_of_graph(monkeypatch):
    points = np.random.default_rng(2).normal(size=(4000, 4)).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = np.argpartition(-points @ points.T, 12)[:, :12]
    n_scored = []
    original_scores = neighbors._scores
    monkeypatch.setattr(
        neighbors,
        "_scores",
        lambda *args: n_scored.append(len(args[2])) or original_scores(*args),
    )
    neighbor_indices = greedy_search(points[-50:], points, adjacency, beam=16)
    assert (neighbor_indices == np.arange(3950, 4000)[:, None]).any(
        axis=1
    ).all() and sum(n_scored) < 0.1 * 50 * len(points)


def test_edge_cases_ties_and_few_candidates_match_brute_force(table, any_size):
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1e150, 1e150],
        [1e-150, 0.1],
    ]
    rows = [
        *enumerate(edge_cases),
        (None, [1.0, 1.0]),
        (-(2**63), [-1.0, 0.0]),
        (2**63 - 1, [0.0, 1.0]),
        (20, [5.0]),
    ]
    rows += [(30 + n, [1.0, float(n % 2)]) for n in range(20)] + [(30, [1.0, 0.0])]
    rows += [(60 + n, [n - 1.0] + 20_000 * [0.5]) for n in range(3)]
    result_df = search_index(build_index(table(rows, SCHEMA)), table(rows, SCHEMA), k=4)
    assert to_multiset(result_df) == to_multiset(
        brute_force_nearest_neighbors(rows, rows, 4)
    )


def test_empty_inputs_and_invalid_degree(table):
    empty_df = table([], SCHEMA)
    single_row_df = table([(1, [1.0])], SCHEMA)
    assert (
        search_index(build_index(empty_df), single_row_df).collect()
        == search_index(build_index(single_row_df), empty_df).collect()
        == []
    )
    with pytest.raises(ValueError):
        build_index(single_row_df, degree=0)
