import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from coterie.llm.language import (
    LanguageModel,
    codewords,
    fit_language_model,
    identify_languages,
)
from coterie.llm.queries import document_languages
from tests.llm.corpora import (
    LANGUAGES,
    make_document,
    make_edge_case_documents,
    generate_text,
    words,
)


@pytest.mark.parametrize("n_languages", [2, 3, 4, 5, 6, 16, 100])
def test_codewords_have_large_hamming_distance_and_no_constant_bits(n_languages):
    codebook = codewords(n_languages)
    assert (
        min((a != b).sum() for a, b in combinations(codebook, 2))
        > codebook.shape[1] / 2
    )
    assert (np.abs(codebook.sum(axis=0)) < n_languages).all()


def test_decode_corrects_single_bit_errors_and_flags_ties():
    codebook = codewords(4)
    model = LanguageModel("abcd", codebook, np.zeros((7, 1)), np.ones(codebook.shape))
    nearest, _, ambiguous = model.decode(5.0 * codebook[2] * (1 - 2 * np.eye(7)))
    assert (nearest == 2).all() and not ambiguous.any()
    _, scores, ambiguous = model.decode(5.0 * (codebook[[1]] + codebook[[2]]))
    assert scores == pytest.approx(0.5, abs=0.01) and ambiguous.all()


def test_predictions_match_reference_implementation(table):
    def count_hashed_ngrams(text):
        counts = Counter()
        for word in words(text.lower()):
            padded = (
                " " + "".join(char if char.isalpha() else " " for char in word) + " "
            )
            for ngram in (
                padded[start : start + size]
                for size in (1, 2, 3)
                for start in range(len(padded) - size + 1)
            ):
                ngram_hash = 0
                for char in ngram:
                    ngram_hash = (ngram_hash + ord(char)) * 0x9E3779B97F4A7C15 % 2**64
                counts[ngram_hash >> 48] += not ngram.isspace()
        return np.bincount(list(counts), list(counts.values()), 2**16)

    langs, codebook = sorted(LANGUAGES), codewords(4)
    train_texts = [[generate_text(n, 4 + n, lang) for n in range(12)] for lang in langs]
    ngram_counts = np.array(
        [count_hashed_ngrams(" ".join(texts)) for texts in train_texts]
    )
    probs = 0.99 * ngram_counts / ngram_counts.sum(axis=1, keepdims=True) + 0.01 / 2**16
    log_odds = np.array(
        [
            np.log(probs[bit > 0].mean(axis=0) / probs[bit < 0].mean(axis=0))
            for bit in codebook.T
        ]
    )

    def compute_margins(text):
        return (
            log_odds
            @ count_hashed_ngrams(text)
            / np.sqrt(count_hashed_ngrams(text).sum())
        )

    n_correct = np.array(
        [
            1 + sum(compute_margins(text) * codeword > 0 for text in texts)
            for codeword, texts in zip(codebook, train_texts)
        ]
    )
    model = fit_language_model(
        table(
            [
                make_document(0, text, lang)
                for lang, texts in zip(langs, train_texts)
                for text in texts
            ]
        )
    )
    mixed_docs = [
        make_document(
            n,
            f"{generate_text(n, 2, langs[n % 4])} {generate_text(n, 1, langs[n % 3])}",
        )
        for n in range(100, 160)
    ]
    for row in identify_languages(table(mixed_docs), model).collect():
        losses = (
            np.log1p(np.exp(-codebook * compute_margins(row.text))) * n_correct
        ).sum(axis=1) / n_correct.mean(axis=1)
        expected = langs[losses.argmin()], np.exp(-losses).max() / np.exp(-losses).sum()
        assert (row.lang_pred, row.score) == pytest.approx(expected, abs=1e-4)


def test_ties_are_broken_alphabetically(table):
    duplicates_df = table(
        [make_document(1, "same text", "b"), make_document(2, "same text", "a")]
    )
    result_df = identify_languages(
        duplicates_df, fit_language_model(duplicates_df)
    ).select("lang_pred", "score", "ambiguous")
    assert result_df.collect() == 2 * [("a", 0.5, True)]


def test_identifies_languages_of_held_out_sample_documents(spark, sample_dir, sample):
    lang_by_doc_id = {doc_id: lang for doc_id, _, lang, *_ in sample("documents")}
    predictions = document_languages(spark, sample_dir).collect()
    assert len(predictions) == len(lang_by_doc_id) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == lang_by_doc_id[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )


@pytest.mark.parametrize(
    ("n_languages", "n_texts", "n_right"), [(20, 2400, 392), (300, 6400, 360)]
)
def test_identifies_many_same_alphabet_languages_from_bounded_training_sample(
    table, n_languages, n_texts, n_right
):
    def generate_synthetic_text(lang, seed):
        syllables = [
            "".join(random.Random(f"{lang} {n}").choices("aeioukmnprst", k=2))
            for n in range(25)
        ]
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(30))

    docs_df = table(
        [
            make_document(
                n, generate_synthetic_text(n % n_languages, n), f"l{n % n_languages}"
            )
            for n in range(n_texts)
        ]
    )
    model = fit_language_model(docs_df.where("doc_id >= 400"), texts_per_language=40)
    assert (
        identify_languages(docs_df.where("doc_id < 400"), model)
        .where("lang = lang_pred")
        .count()
        >= n_right
    )


def test_edge_case_predictions_depend_only_on_text(table):
    train_docs = [
        make_document(n, generate_text(n, lang=lang), lang)
        for n in range(10)
        for lang in LANGUAGES
    ]
    model = fit_language_model(
        table(
            [
                *train_docs,
                make_document(1, "123", "digits"),
                make_document(2, "abc", None),
            ]
        )
    )
    assert model.languages == sorted(LANGUAGES)
    mostly_russian = f"{generate_text(1, 300)} {generate_text(2, 3000, 'ru')}"
    rows = [
        *make_edge_case_documents(),
        make_document(1, mostly_russian, "de"),
        make_document(2, "12 + 3 😀 \u0301"),
    ]
    predictions = identify_languages(table(rows), model).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        assert (
            (row.lang_pred == "und")
            == (row.score == 0)
            == (not any(map(str.isalpha, row.text or "")))
        )
    assert [
        row.lang_pred for row in predictions if row.doc_id in (2**63 - 1, 9005, 1)
    ] == ["en", "en", "ru"]


@pytest.mark.parametrize(
    ("training", "expected"),
    [([], ("und", 0)), ([make_document(1, "abc", "xx")], ("xx", 1))],
)
def test_zero_or_one_training_language(table, training, expected):
    model = fit_language_model(table(training))
    assert (
        identify_languages(table([make_document(1, "hello")]), model)
        .select("lang_pred", "score")
        .first()
        == expected
    )
    assert identify_languages(table([]), model).collect() == []
