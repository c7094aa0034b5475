import math
import random
from collections import Counter
from statistics import median_low

import numpy as np
import pytest
import regex

from coterie.llm.quality import (
    CHARACTER_CLASSES,
    fit_language_profiles,
    jensen_shannon_distance,
    evaluate_quality,
)
from coterie.llm.queries import document_quality
from tests.folders import to_multiset
from tests.llm.brute_force import compute_base_quality
from tests.llm.corpora import (
    LANGUAGES,
    make_document,
    make_edge_case_documents,
    generate_text,
    words,
)

BASE_QUALITY_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def class_shares(text):
    counts = []
    for pattern in CHARACTER_CLASSES:
        text, n_removed = regex.subn(pattern, "", text)
        counts.append(n_removed)
    return [count / (sum(counts) + len(text)) for count in (*counts, len(text))]


def brute_force_reference_profile(texts, pooled):
    doc_freq, shares = Counter(), Counter()
    for tokens in map(words, texts):
        short_word_counts = Counter(word for word in tokens if len(word) <= 4)
        doc_freq.update(set(short_word_counts))
        shares.update(
            {word: n * 10**6 // len(tokens) for word, n in short_word_counts.items()}
        )
    common_words = sorted(
        doc_freq, key=lambda word: (-doc_freq[word], -shares[word], word)
    )[:32]
    medians = [median_low(column) for column in zip(*map(class_shares, texts))]
    return medians, {
        word: shares[word]
        / 10**6
        / (doc_freq[common_words[0]] if pooled else len(texts))
        for word in common_words
    }


def brute_force_quality_verdict(text, profiles):
    """Return the expected ``(kept, nearest_lang, class_distance, word_distance)`` for a text."""

    def js_distance(p, q):
        pairs = [(a / sum(p), b / sum(q)) for a, b in zip(p, q)]
        return math.sqrt(
            sum(
                x * math.log2(2 * x / sum(pair)) / 2
                for pair in pairs
                for x in pair
                if x
            )
        )

    def bucket_by_rank(frequencies, total):
        return [
            sum(frequencies[:2]),
            sum(frequencies[2:8]),
            sum(frequencies[8:]),
            max(total - sum(frequencies), 0),
        ]

    tokens, candidates = words(text), []
    for lang, (char_shares, word_shares) in profiles.items():
        class_distance = js_distance(class_shares(text), char_shares)
        word_distance = js_distance(
            bucket_by_rank(list(map(tokens.count, word_shares)), len(tokens)),
            bucket_by_rank(list(word_shares.values()), 1),
        )
        noise = 1 / (2 * math.log(2) * len(tokens))
        is_outlier = (
            class_distance**2 / (0.16**2 + 5 * noise)
            + word_distance**2 / (0.2**2 + 3 * noise)
            > 1
        )
        candidates.append(
            (
                is_outlier,
                lang == "und",
                class_distance + word_distance,
                lang,
                class_distance,
                word_distance,
            )
        )
    is_outlier, _, _, *nearest = min(candidates)
    return not is_outlier and not compute_base_quality(text)[-1], *nearest


def test_profiles_distances_and_verdicts_match_brute_force(table, sample):
    rows = sample("documents")[:300]
    docs = [
        make_document(n, text, [lang, lang, None, f"rare {n}"][n % 4])
        for n, text, lang, *_ in rows
    ]
    profiles = fit_language_profiles(table(docs), max_languages=3)
    long_docs = [(text, lang) for _, text, lang, *_ in docs if len(words(text)) >= 50]
    lang_counts = Counter(sorted(lang for _, lang in long_docs if lang))
    assert set(profiles) == {"und", *dict(lang_counts.most_common(3))}
    for name, (char_shares, word_shares) in profiles.items():
        expected = brute_force_reference_profile(
            [text for text, lang in long_docs if name in (lang, "und")], name == "und"
        )
        assert char_shares == pytest.approx(expected[0], abs=0.001)
        assert list(word_shares) == list(expected[1]) and word_shares == pytest.approx(
            expected[1]
        )
    for row in evaluate_quality(table(docs), profiles).where("n_words > 0").collect():
        actual = row.kept, row.nearest_lang, row.class_distance, row.word_distance
        assert actual == pytest.approx(brute_force_quality_verdict(row.text, profiles))


def test_jensen_shannon_distance_ranges_from_zero_to_one():
    distances = jensen_shannon_distance(
        np.array([[4, 0], [0, 7], [3, 3]]), np.array([1.0, 0.0])
    )
    assert distances == pytest.approx([0, 1, 0.55792], abs=1e-5)


def test_sample_counts_are_exact_and_verdicts_match_labels(spark, sample_dir, sample):
    rows_by_id = {
        row.doc_id: row for row in document_quality(spark, sample_dir).collect()
    }
    assert to_multiset(row[:7] for row in rows_by_id.values()) == to_multiset(
        (row[0], *compute_base_quality(row[1])) for row in sample("documents")
    )
    assert not any(row.kept and row.base_failed for row in rows_by_id.values())
    for label, expected_pass_rate in (0, 0.0), (1, 1.0):
        rows = [
            rows_by_id[doc_id]
            for doc_id, quality, _ in sample("labels")
            if quality == label
        ]
        assert np.mean(
            [row.kept for row in rows if not row.base_failed]
        ) == pytest.approx(expected_pass_rate, abs=0.01)


def test_edge_case_counts_match_brute_force(table):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a", "A", "é", "#", " ", " ", "\n", "\r", "\u00a0"], k=n))
        for n in range(400)
    ]
    rows = [
        make_document(n, text) for n, text in enumerate(texts)
    ] + make_edge_case_documents()
    result_df = evaluate_quality(
        table(rows), fit_language_profiles(table(rows))
    ).select(BASE_QUALITY_COLUMNS)
    assert to_multiset(result_df) == to_multiset(
        (row[0], *compute_base_quality(row[1])) for row in rows
    )


def test_histograms_reject_keyword_and_symbol_spam_regardless_of_language_label(table):
    langs = ["en", "de", "ru"]
    labels = ["en", "de", "und", "rare", "", None]
    clean_docs = [
        make_document(n, generate_text(n, 50 + 7 * n, langs[n % 3]), langs[n % 3])
        for n in range(90)
    ]
    clean_docs += [
        make_document(90, generate_text(90, lang="de"), label) for label in labels
    ]
    # Synthetic text, deliberately corrupted.
    source_words = words(generate_text(100, 300))
    keyword_spam = " ".join(
        word for word in source_words if word not in LANGUAGES["en"][0]
    )
    symbol_spam = " ".join(
        word if len(word) < 5 else f"{word}$$$$" for word in source_words
    )
    spam_docs = [
        make_document(n, text, label)
        for n, text in [(100, keyword_spam), (101, symbol_spam)]
        for label in labels + 10 * [None]
    ]
    docs_df = table(clean_docs + spam_docs)
    profiles = fit_language_profiles(docs_df)
    assert (
        list(profiles) == [*sorted(langs), "und"]
        and "the" in profiles["en"].word_shares
    )
    rejected = evaluate_quality(docs_df, profiles).where("NOT kept").collect()
    assert to_multiset(row[:5] for row in rejected) == to_multiset(spam_docs)
    assert all(
        row.class_distance < 0.1 if row.doc_id == 100 else row.word_distance < 0.15
        for row in rejected
    )


def test_small_unlabelled_corpus_uses_pooled_profile_and_ties_break_by_name(table):
    # Synthetic text with no common words.
    keyword_spam = " ".join(
        word for word in words(generate_text(9, 300)) if len(word) > 4
    )
    docs_df = table(
        [
            *(make_document(n, generate_text(n, 300), None) for n in range(4)),
            make_document(9, keyword_spam, None),
        ]
    )
    ((name, pooled_profile),) = fit_language_profiles(docs_df).items()
    assert evaluate_quality(docs_df, {name: pooled_profile}).where("NOT kept").select(
        "doc_id"
    ).collect() == [(9,)]
    assert to_multiset(
        evaluate_quality(
            docs_df, {"zz": pooled_profile, "und": pooled_profile, "yy": pooled_profile}
        ).select("nearest_lang")
    ) == to_multiset(5 * [("yy",)])


def test_only_base_rules_apply_without_profiles(table):
    profiles = fit_language_profiles(table([]))
    assert profiles == {} and evaluate_quality(table([]), profiles).collect() == []
    result_df = evaluate_quality(
        table(
            [
                make_document(1, generate_text(1, 50)),
                make_document(2, generate_text(2, 49)),
            ]
        ),
        profiles,
    )
    assert to_multiset(
        result_df.select("doc_id", "kept", "word_distance")
    ) == to_multiset([(1, True, None), (2, False, None)])
