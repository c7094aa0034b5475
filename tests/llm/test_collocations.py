import random
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from coterie.llm.collocations import (
    find_collocations,
    frequent_phrases,
    rank_collocations,
)
from coterie.llm.queries import PHRASE_COLLOCATIONS_SQL, phrase_collocations
from coterie.sources.tables import create_report_df
from tests.folders import to_multiset
from tests.llm.brute_force import ASCII_LOWERCASE_TABLE
from tests.llm.corpora import make_document, make_edge_case_documents


def brute_force_collocations(docs, max_words, min_count, per_language):
    counts_by_lang = defaultdict(Counter)
    for _, text, lang, *_ in docs:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII_LOWERCASE_TABLE)
        ):
            words = re.findall(r"[^ \t]+", segment)
            for size in range(1, max_words + 1):
                counts_by_lang["und" if lang is None else lang].update(
                    zip(*(words[offset:] for offset in range(size)))
                )
    for lang, counts in counts_by_lang.items():
        n_words, rows = (
            sum(count for phrase, count in counts.items() if len(phrase) == 1),
            [],
        )
        candidates = {
            " ".join(phrase): phrase
            for phrase, count in counts.items()
            if len(phrase) > 1 and count >= min_count
        }
        for text, phrase in candidates.items():
            count = counts[phrase]
            containing_phrases = (
                words
                for other, words in candidates.items()
                if other != text and f" {text} " in f" {other} "
            )
            if not any(2 * counts[words] >= count for words in containing_phrases):
                split_counts = [
                    (counts[phrase[:split]], counts[phrase[split:]])
                    for split in range(1, len(phrase))
                ]
                score, split = min(
                    (10**6 * count * count // (left * right), split)
                    for split, (left, right) in enumerate(split_counts)
                )
                rows.append((text, count, *split_counts[split], n_words, score))
        rows.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from (
            (lang, rank, *row) for rank, row in enumerate(rows[:per_language], 1)
        )


def test_sample_matches_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(PHRASE_COLLOCATIONS_SQL).fetchall()
    assert len(expected) > 1000 and to_multiset(
        phrase_collocations(spark, sample_dir)
    ) == to_multiset(expected)


def test_edge_cases_overlaps_and_ties_match_brute_force(table, any_size):
    rng = random.Random(0)
    fragments = [
        *"aAbéÉ😀￿\x00 ",
        *10 * " ",
        *"\t.,;:!?\n\x0b\x0c\r",
        " New York City ",
        " new york ",
        " ha ha ha ",
    ]
    langs = ["en", None, "und", ""]
    docs = [
        make_document(n, "".join(rng.choices(fragments, k=n)), langs[n % 4])
        for n in range(300)
    ]
    docs += [
        *make_edge_case_documents(),
        make_document(1, "all words differ", "rare"),
        make_document(2, "?!", "mute"),
    ]
    result_df = find_collocations(
        table(docs).repartition(3), max_words=4, min_count=4, per_language=7
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_collocations(docs, 4, 4, 7)
    )


def test_phrases_are_counted_across_partitions_but_never_span_documents(table):
    docs_df = table([make_document(n, "b a") for n in range(300)]).repartition(6)
    assert to_multiset(frequent_phrases(docs_df, min_count=300)) == to_multiset(
        ("en", phrase, 300, 600) for phrase in ("a", "b", "b a")
    )


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 10**15
    left_count = 10**15 + 1
    right_count = 10**15
    rows = [
        ("en", phrase, count, 2**62)
        for phrase, count in [
            ("x y", phrase_count),
            ("x", left_count),
            ("y", right_count),
        ]
    ]
    phrases_df = create_report_df(
        spark, rows, "lang STRING, phrase STRING, a BIGINT, n BIGINT"
    )
    assert rank_collocations(phrases_df).collect() == [
        ("en", 1, "x y", phrase_count, left_count, right_count, 2**62, 999_999)
    ]


def test_large_rankings_with_ties_are_merged_across_partitions(spark):
    bigrams = [(lang, f"x {n:04}", 10 + n % 3, 0) for lang in "ab" for n in range(5000)]
    unigrams = [(lang, phrase[2:], 100, 0) for lang, phrase, *_ in bigrams] + [
        (lang, "x", 100, 0) for lang in "ab"
    ]
    phrases_df = create_report_df(
        spark, bigrams + unigrams, "lang STRING, phrase STRING, a BIGINT, n BIGINT"
    ).repartition(3)
    top_bigrams = sorted(bigrams[:5000], key=lambda row: (-row[2], row[1]))[:1200]
    result_df = rank_collocations(phrases_df, per_language=1200).select(
        "lang", "rank", "phrase"
    )
    assert to_multiset(result_df) == to_multiset(
        (lang, rank, row[1]) for lang in "ab" for rank, row in enumerate(top_bigrams, 1)
    )


def test_empty_input_and_invalid_min_count(table):
    assert find_collocations(table([])).collect() == []
    with pytest.raises(ValueError):
        find_collocations(table([]), min_count=0)
