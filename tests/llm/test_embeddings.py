import math
from collections import defaultdict

import numpy as np

from coterie.llm import embeddings
from coterie.llm.embeddings import candidate_interval_pairs, similar_vector_groups
from coterie.llm.queries import near_duplicate_embeddings
from tests.folders import to_multiset
from tests.llm.brute_force import make_component_lookup

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def brute_force_duplicate_groups(rows):
    indices_by_label_and_dim = defaultdict(list)
    n_links = [0] * len(rows)
    links = []
    for index, (vec_id, vector, label) in enumerate(rows):
        if (
            None not in (vec_id, vector, label)
            and None not in vector
            and np.isfinite(vector).all()
            and any(vector)
        ):
            indices_by_label_and_dim[label, len(vector)].append(index)
    for indices in indices_by_label_and_dim.values():
        unit_vectors = np.array(
            [
                np.array(rows[index][1]) / math.hypot(*rows[index][1])
                for index in indices
            ]
        )
        for a, b in zip(*np.nonzero(unit_vectors @ unit_vectors.T >= 0.98)):
            n_links[indices[a]] += int(a != b)
            links.append((rows[indices[a]][0], rows[indices[b]][0]))
    find_component = make_component_lookup(links)
    return [
        (vec_id, n, find_component(vec_id), find_component(vec_id) == vec_id)
        for (vec_id, *_), n in zip(rows, n_links)
    ]


def test_sample_matches_brute_force(spark, sample_dir, sample):
    assert to_multiset(near_duplicate_embeddings(spark, sample_dir)) == to_multiset(
        brute_force_duplicate_groups(sample("embeddings"))
    )


def test_edge_cases_clusters_and_chains_across_tiles_match_brute_force(table, any_size):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 12))
    clustered_vectors = centres[rng.integers(0, 12, 500)] + 0.17 * rng.normal(
        size=(500, 12)
    )
    rows = [
        (2**60 + n, vector.tolist(), n % 2)
        for n, vector in enumerate([*clustered_vectors, *rng.normal(size=(300, 3))])
    ]
    rows += [(-n, [math.cos(n / 6), math.sin(n / 6)], 0) for n in range(1, 30)]
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1e300, 1e300],
        [1e-300, 1e-300],
    ]
    rows += [(n, vector, 7) for n, vector in enumerate(2 * edge_cases)]
    rows += [
        (None, [1.0, 1.0], 7),
        (50, [1.0, 1.0], None),
        (51, [1.0, 1.0], None),
        (52, [1.0, 1.0], 8),
    ]
    rows += [
        (53, [2.0, 2.0], 7),
        (53, [2.0, 2.0], 7),
        (53, [-1.0, 0.0], 7),
        (54, [-3.0, 0.0], 7),
    ]
    assert to_multiset(
        similar_vector_groups(table(rows, SCHEMA), tile_components=800)
    ) == to_multiset(brute_force_duplicate_groups(rows))


def test_single_label_has_bounded_replication_and_exact_dense_cluster_counts(
    table, monkeypatch
):
    n_bytes_sent = []
    original_map_tiles = embeddings.map_tiles

    def spy_map_tiles(blocks_df, *args):
        n_bytes_sent.extend(blocks_df.selectExpr("sum(length(components))").first())
        return original_map_tiles(blocks_df, *args)

    monkeypatch.setattr(embeddings, "map_tiles", spy_map_tiles)
    vectors = np.random.default_rng(2).normal(size=(20_000, 64)).astype(np.float32)
    vectors[:1500] = vectors[0] + vectors[:1500] / 100
    result_df = similar_vector_groups(
        table([(n, vector, 0) for n, vector in enumerate(vectors.tolist())], SCHEMA)
    )
    assert to_multiset(
        result_df.where("n_links > 0").groupBy("n_links", "component_id").count()
    ) == to_multiset([(1499, 0, 1500)])
    assert n_bytes_sent[0] <= 8 * vectors.nbytes


def test_candidate_intervals_prune_distant_pairs_and_cover_all_near_pairs():
    points = np.random.default_rng(1).uniform(0, 3, (4000, 2))
    points = points[np.lexsort((points // 0.2).T[::-1])]
    coverage = np.zeros((4000, 4000), np.int8)
    for rows, columns in candidate_interval_pairs(points, points, 0.2, same=True):
        coverage[rows, columns] += 1
    complex_points = points[:, 0] + 1j * points[:, 1]
    assert (
        coverage[np.triu(np.abs(complex_points[:, None] - complex_points) <= 0.2)] == 1
    ).all()
    assert coverage.mean() < 0.2


def test_empty_input(table):
    assert similar_vector_groups(table([], SCHEMA)).collect() == []
