from collections import Counter
from fractions import Fraction
from itertools import product

import numpy as np
import pytest

from coterie.llm import mixing
from coterie.llm.mixing import (
    cycling_weights,
    flight_phase,
    mix_sources,
    plan_mix,
    compute_source_targets,
)
from coterie.llm.queries import source_mix
from tests.folders import to_multiset
from tests.llm.corpora import make_document, make_edge_case_documents, words


def test_excess_from_capped_sources_is_redistributed_by_weight():
    targets = compute_source_targets(
        {"a": 900, "b": 10, "c": 90, "d": 0}, {"a": 1, "b": 2, "c": 3, "d": 1}
    )
    assert targets == {"a": 700, "b": 30, "c": 270, "d": 0}
    assert compute_source_targets({"a": 10, None: 90}, {"a": 1}) == {"a": 30, None: 0}


def test_targets_match_iterative_redistribution():
    rng = np.random.default_rng(0)
    for _ in range(300):
        sizes = dict(enumerate((rng.integers(0, 12, rng.integers(1, 9)) ** 3).tolist()))
        weights, capped = cycling_weights(list(sizes)), set()
        while True:
            remaining_budget = sum(sizes.values()) - sum(
                3 * sizes[source] for source in capped
            )
            budget_per_weight = Fraction(
                remaining_budget,
                sum(weights[source] for source in sizes.keys() - capped),
            )
            expected = {source: budget_per_weight * weights[source] for source in sizes}
            expected |= {source: 3 * sizes[source] for source in capped}
            if not (
                over_cap := {
                    source for source, n in sizes.items() if expected[source] > 3 * n
                }
            ):
                break
            capped |= over_cap
        assert compute_source_targets(sizes, weights) == expected


def test_sample_of_each_source_is_among_the_best_balanced(table):
    sizes = np.random.default_rng(1).integers(20, 400, (12, 10))
    docs = [
        make_document(n, "w " * size, source=f"s{n // 10:02}")
        for n, size in enumerate(sizes.ravel())
    ]
    selections = np.array(list(product((0, 1), repeat=10)))
    percentile_ranks = []
    for _, source_pdf in (
        plan_mix(table(docs), cycling_weights).toPandas().groupby("source")
    ):
        doc_sizes = source_pdf["size"].to_numpy()
        target = source_pdf.target.iloc[0]
        epochs, inclusion_prob = divmod(target / doc_sizes.sum(), 1)
        assert (
            set(source_pdf.copies) <= {epochs, epochs + 1}
            and abs((source_pdf.copies - epochs).sum() - 10 * inclusion_prob) < 2
        )
        selection_probs = np.where(selections, inclusion_prob, 1 - inclusion_prob).prod(
            axis=1
        )
        percentile_ranks.append(
            selection_probs[
                np.abs((epochs + selections) @ doc_sizes - target)
                < abs(source_pdf.taken.sum() - target)
            ].sum()
        )
    # Independent Bernoulli sampling would give a mean percentile rank of about 0.5.
    assert np.mean(percentile_ranks) < 0.15


def test_duplicate_rows_are_sampled_to_target_size(table):
    docs_df = table(
        1000 * [make_document(1, "w " * 100, source="a")]
        + 1000 * [make_document(2, "w " * 100, source="b")]
    )
    assert to_multiset(
        plan_mix(docs_df, cycling_weights).groupBy("source").sum("taken")
    ) == to_multiset([("a", 66_700), ("b", 133_300)])
    assert to_multiset(
        mix_sources(docs_df, cycling_weights).groupBy("source").count()
    ) == to_multiset([("a", 667), ("b", 1333)])
    with pytest.raises(ValueError, match="more than 1 sources"):
        plan_mix(docs_df, cycling_weights, max_sources=1)


@pytest.mark.parametrize(
    "sizes", [[900, 80, 70, 31, 30, 9, 4, 0], [5] * 8, [1000] + [5] * 7]
)
def test_flight_phase_preserves_totals_and_expected_inclusion_probabilities(sizes):
    initial_probs, sizes = np.linspace(0.1, 0.9, 8), np.array(sizes, float)
    final_probs = np.array(
        [
            flight_phase(initial_probs, sizes, np.random.default_rng(seed))
            for seed in range(1500)
        ]
    )
    assert ((final_probs > 0) & (final_probs < 1)).sum(axis=1).max() <= 2
    assert np.allclose(final_probs @ sizes, initial_probs @ sizes) and np.allclose(
        final_probs.sum(axis=1), initial_probs.sum()
    )
    assert np.allclose(final_probs.mean(axis=0), initial_probs, atol=0.05)


def test_sample_mix_is_within_tolerance_of_source_targets(spark, sample_dir, sample):
    mix_pdf = source_mix(spark, sample_dir).toPandas()
    assert to_multiset(zip(mix_pdf.doc_id, mix_pdf["size"])) == to_multiset(
        (row[0], len(words(row[1]))) for row in sample("documents")
    )
    by_source = mix_pdf.groupby("source")
    assert by_source.target.first().sum() == pytest.approx(mix_pdf["size"].sum())
    assert np.allclose(
        by_source.target.first()[:4] / by_source.target.first().iloc[0], [1, 2, 3, 1]
    )
    assert np.allclose(by_source.taken.sum(), by_source.target.first(), rtol=0.02)
    assert np.allclose(
        by_source.copies.sum(),
        by_source.size() * by_source.target.first() / by_source["size"].sum(),
        atol=2,
    )


def test_large_source_is_balanced_hierarchically_regardless_of_partitioning(
    table, monkeypatch
):
    monkeypatch.setattr(mixing, "SHARD_DOCUMENTS", 16)
    docs = [
        make_document(
            n, "w " * (1 + n * n % 97), source="small" if n % 20 == 0 else "large"
        )
        for n in range(2000)
    ]
    plan = plan_mix(table(docs), {"large": 1, "small": 1}).collect()
    assert {row.copies for row in plan if row.source == "small"} == {3}
    large_source_rows = [row for row in plan if row.source == "large"]
    assert (
        abs(sum(row.taken for row in large_source_rows) - large_source_rows[0].target)
        < 50
    )
    assert to_multiset(
        plan_mix(table(docs[::-1]).repartition(5), {"large": 1, "small": 1})
    ) == to_multiset(plan)


def test_edge_case_rows_are_replicated_as_planned(table, any_size):
    rows = make_edge_case_documents() + [
        make_document(n, "w " * 3000, source=[None, "", "é", "z"][n % 4])
        for n in range(60)
    ]
    plan = plan_mix(table(rows), cycling_weights).collect()
    mixed_df = mix_sources(table(rows), cycling_weights)
    assert to_multiset((row.doc_id, row.size) for row in plan) == to_multiset(
        (row[0], len(words(row[1]))) for row in rows
    )
    targets = {row.source: row.target for row in plan}
    assert [
        targets[source] / targets[""] for source in ("web", "z", "é", None)
    ] == pytest.approx([2, 3, 1, 2])
    assert mixed_df.columns == table(rows).columns
    expected = Counter(
        (row.doc_id, row.source, "extra") for row in plan for _ in range(row.copies)
    )
    assert to_multiset(mixed_df.select("doc_id", "source", "copies")) == expected


def test_empty_input(table):
    assert mix_sources(table([]), cycling_weights).collect() == []
