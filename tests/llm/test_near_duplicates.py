import random

import numpy as np
import pyarrow as pa
import pytest

from coterie.llm import hyperminhash, near_duplicates
from coterie.llm.arrays import RaggedArray
from coterie.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from coterie.llm.queries import near_duplicate_documents
from tests.folders import to_multiset
from tests.llm import brute_force as brute
from tests.llm.corpora import (
    make_document,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
)


def numbers(start, end):
    return " ".join(map(str, range(start, end)))


def sketches(sets):
    return hyperminhash.sketch(
        RaggedArray.of_sizes(np.sort(sets).ravel(), np.full(len(sets), sets.shape[1]))
    )


def test_sample_matches_brute_force(spark, sample_dir, sample):
    expected = brute.near_duplicate_groups(sample("documents"), 2)
    assert sum(not is_kept for *_, is_kept in expected) > 50
    assert to_multiset(near_duplicate_documents(spark, sample_dir)) == to_multiset(
        expected
    )


def test_edge_cases_and_groups_near_threshold_match_brute_force(table, any_size):
    cluster = [
        make_document(
            100 + n, replace_random_words(generate_text(1, 200), n, 4 + n % 9)
        )
        for n in range(90)
    ]
    chain = [make_document(300 - n, numbers(9 * n, 9 * n + 100)) for n in range(30)]
    at_threshold = [
        make_document(1, numbers(1000, 1081)),
        make_document(2, numbers(1000, 1101)),
    ]
    below_threshold = [
        make_document(3, numbers(2000, 2080)),
        make_document(4, numbers(2000, 2101)),
    ]
    short_docs = [
        make_document(5, "One"),
        make_document(6, " oNE\n"),
        make_document(7, "É"),
        make_document(8, "é"),
        make_document(9, "one two"),
    ]
    docs = [
        *cluster,
        *chain,
        *at_threshold,
        *below_threshold,
        *short_docs,
        make_document(10, generate_text(906)),
        *make_edge_case_documents(),
    ]
    actual = near_duplicate_groups(
        table(docs), shingle_words=2, block_load=20_000
    ).collect()
    assert to_multiset(actual) == to_multiset(brute.near_duplicate_groups(docs, 2))
    component_by_doc_id = {row.doc_id: row.component_id for row in actual}
    assert [component_by_doc_id[doc_id] for doc_id in (2, 4, 6, 8, 300, 9007)] == [
        1,
        4,
        5,
        8,
        271,
        10,
    ]


def test_finds_links_between_non_anchor_documents(table):
    """Lower IDs anchor most buckets of the two highest IDs, but are not similar enough to link to them."""
    shared_prefix = numbers(0, 300)
    docs = [
        make_document(
            n, f"{shared_prefix} {numbers(1000 * (n + 1), 1000 * (n + 1) + 60)}"
        )
        for n in range(12)
    ]
    docs += [
        make_document(n, f"{shared_prefix} {numbers(1000 * n, 1000 * n + 30)}")
        for n in (20, 21)
    ]
    actual = near_duplicate_groups(table(docs), block_load=6000).collect()
    assert to_multiset(actual) == to_multiset(brute.near_duplicate_groups(docs, 5))
    assert [row.doc_id for row in actual if not row.kept] == [21]


def test_large_near_duplicate_group_scales_linearly(table, monkeypatch):
    n_texts_sent = []
    original_confirmed_links = near_duplicates._confirmed_links

    def spy_confirmed_links(texts, requests, search):
        n_texts_sent.append(requests.n_rows)
        return original_confirmed_links(texts, requests, search)

    monkeypatch.setattr(near_duplicates, "_confirmed_links", spy_confirmed_links)
    docs = [
        make_document(n, replace_random_words(generate_text(2, 300), n, 2))
        for n in range(2000)
    ]
    assert near_duplicate_groups(table(docs)).select(
        "component_id"
    ).distinct().collect() == [(0,)]
    assert sum(n_texts_sent) < 2 * len(docs)


def test_group_with_many_outliers_is_tiled_once_not_per_band(table, monkeypatch):
    n_members = []
    original_tile_requests = near_duplicates._tile_requests

    def spy_tile_requests(members_df, search):
        n_members.append(members_df.count())
        return original_tile_requests(members_df, search)

    monkeypatch.setattr(near_duplicates, "_tile_requests", spy_tile_requests)
    monkeypatch.setattr(near_duplicates, "CROWDED_SHARE", 0)
    docs = [
        make_document(
            n, replace_random_words(generate_text(2, 300), n, 8 if n % 4 == 3 else 1)
        )
        for n in range(200)
    ]
    assert to_multiset(near_duplicate_groups(table(docs))) == to_multiset(
        brute.near_duplicate_groups(docs, 5)
    )
    assert 0 < n_members[0] <= len(docs)


def make_templated_pages(n_pages, vocab_size):
    """Generate pages with a shared 300-word template and 60 random words. Every tenth is followed by a near-duplicate."""
    rng, texts = random.Random(0), []
    for n in range(n_pages):
        suffix = " ".join(f"w{word}" for word in rng.choices(range(vocab_size), k=60))
        texts.append(
            replace_random_words(texts[-1], n, 3)
            if n % 10 == 1
            else f"{numbers(0, 300)} {suffix}"
        )
    return [make_document(n, text) for n, text in enumerate(texts)]


@pytest.mark.parametrize(
    "vocabulary", [10**9, 200], ids=["own words unique", "own words shared by chance"]
)
def test_templated_pages_generate_few_candidate_pairs_per_page(
    table, monkeypatch, vocabulary
):
    n_pairs = []
    original_confirmed_links = near_duplicates._confirmed_links

    def spy_confirmed_links(texts, requests, search):
        n_pairs.append(requests.frame.selectExpr("explode(partners)").count())
        return original_confirmed_links(texts, requests, search)

    monkeypatch.setattr(near_duplicates, "_confirmed_links", spy_confirmed_links)
    result_df = near_duplicate_groups(
        table(make_templated_pages(1200, vocabulary)), shingle_words=2
    )
    assert to_multiset(
        result_df.where("NOT kept").select("doc_id", "component_id")
    ) == to_multiset((n + 1, n) for n in range(0, 1200, 10))
    *anchor_pair_counts, tile_pair_count = n_pairs
    assert sum(anchor_pair_counts) < 12 * 1200 and tile_pair_count < 40 * 1200 // (
        1 if vocabulary == 200 else 400
    )


def test_dense_cluster_near_threshold_matches_brute_force(table, any_size):
    """Pages with short suffixes match on the template alone, while the rest also need overlapping suffixes."""
    rng = random.Random(1)
    suffixes = [
        numbers(start := rng.randrange(1000, 2500), start + rng.randrange(10, 45))
        for _ in range(150)
    ]
    docs = [
        make_document(n, f"{numbers(rng.randrange(8), 100)} {suffix}")
        for n, suffix in enumerate(suffixes)
    ]
    docs += [
        make_document(149 + n, f"{numbers(n, 100)} {numbers(5000, 5040)}")
        for n in range(2)
    ]
    expected = brute.near_duplicate_groups(docs, 2)
    assert 10 < sum(is_kept for *_, is_kept in expected) < 120
    assert to_multiset(
        near_duplicate_groups(table(docs), shingle_words=2, block_load=16_000)
    ) == to_multiset(expected)


def test_other_versions_link_documents_but_are_excluded_from_output(table):
    docs = [make_document(n, generate_text(n)) for n in (1, 2, 3)]
    earlier_versions = [make_document(3, replace_random_words(generate_text(1), 0, 1))]
    deduped_df = drop_near_duplicates(
        table(docs), other_versions=table(earlier_versions)
    )
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        row[:2] for row in docs[:2]
    )


def test_keeps_one_row_per_group_and_preserves_columns(table):
    docs = [
        make_document(n, replace_random_words(generate_text(3, 300), n, 1))
        for n in (5, 3, 4)
    ] + make_edge_case_documents()
    deduped_df = drop_near_duplicates(table(docs))
    assert deduped_df.columns == table(docs).columns
    expected_ids = [3, None, None, None, -(2**63), *range(9001, 9009)]
    assert to_multiset(deduped_df.select("doc_id", "kept")) == to_multiset(
        (doc_id, "extra") for doc_id in expected_ids
    )


def test_empty_input(table):
    assert drop_near_duplicates(table([])).count() == 0


@pytest.mark.parametrize("size", [10, 300, 20_000])
def test_jaccard_estimate_is_unbiased_with_no_false_negatives_at_threshold(size):
    hashes = np.random.default_rng(size).integers(0, 2**64, (200, size), np.uint64)
    sizes = np.full(200, size * 9 // 10)
    left = sketches(hashes[:, : sizes[0]])
    right = sketches(hashes[:, -sizes[0] :])
    assert hyperminhash.estimate_jaccard(
        left, sizes, right, sizes
    ).mean() == pytest.approx(0.8, abs=0.01)
    assert hyperminhash.may_reach_threshold(0.8, left, sizes, right, sizes).all()
    assert not hyperminhash.may_reach_threshold(
        0.8, left, sizes, right[::-1], sizes
    ).any()
    width = hyperminhash.band_width(0.8)
    assert (
        (hyperminhash.band_keys(left, width) == hyperminhash.band_keys(right, width))
        .any(axis=1)
        .all()
    )


def test_expected_collisions_match_observed_for_disjoint_sets():
    left, right = map(
        sketches, np.random.default_rng(0).integers(0, 2**64, (2, 300, 2000), np.uint64)
    )
    collisions = ((left[:, None] == right) & (right != 0)).sum(axis=2).mean()
    assert collisions == pytest.approx(
        hyperminhash.expected_collisions(np.array([2000]), np.array([2000]))[0], rel=0.1
    )


def test_shingles_are_independent_of_batching():
    texts = ["a b", "", "w" * 33 + " x" * 7, "a", "twelve-bytes " * 3 + "A B"]
    batch_shingles = hyperminhash.shingle_sets(pa.array(texts), 5)
    for index, text in enumerate(texts):
        assert (
            batch_shingles.item(index).tolist()
            == hyperminhash.shingle_sets(pa.array([text]), 5).values.tolist()
        )


def test_anchors_count_towards_destination_tile_load(table, monkeypatch):
    tile_sizes = []
    original_confirmed_links = near_duplicates._confirmed_links

    def spy_confirmed_links(texts, requests, search):
        tile_sizes.append(
            [
                row["count"]
                for row in requests.frame.groupBy(*near_duplicates.TILE_KEYS)
                .count()
                .collect()
            ]
        )
        return original_confirmed_links(texts, requests, search)

    monkeypatch.setattr(near_duplicates, "_confirmed_links", spy_confirmed_links)
    base_text = generate_text(1, 200)
    docs = [
        make_document(n, replace_random_words(base_text, n, 4)) for n in range(1500)
    ]
    groups_df = near_duplicate_groups(table(docs), 2, block_load=100 * 2000)
    assert to_multiset(groups_df.select("component_id")) == {(0,): 1500}
    assert max(tile_sizes[0]) <= 100 and sum(map(sum, tile_sizes)) <= 1.2 * len(docs)
