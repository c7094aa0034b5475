import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa

from coterie.llm import spelling
from coterie.llm.spelling import (
    decompose_into_grams,
    build_gram_dictionary,
    group_spelling_variants,
    extract_words,
)
from tests.folders import to_multiset
from tests.llm import brute_force as brute
from tests.llm.corpora import make_document, make_edge_case_documents


def make_word_variants(alphabet, n_words):
    """Yield synthetic words, each within one edit of the previous word."""
    rng, word = random.Random(0), list(alphabet)
    for _ in range(n_words):
        pos = rng.randrange(len(word) + 1)
        word[pos : pos + (len(word) > 2 and rng.randint(0, 1))] = rng.choices(
            alphabet, k=rng.random() < 6 / len(word)
        )
        yield "".join(word)


def test_extract_words_returns_full_letter_runs_and_lowercases_only_ascii(table):
    docs_df = table(
        [
            make_document(1, "ÉCOLE d'Été×2, naïveŒuf"),
            make_document(2, None),
            make_document(None, "Ok"),
        ]
    )
    expected = [(1, word) for word in ("École", "d", "Été×", "naïve", "uf")] + [
        (None, "ok")
    ]
    assert to_multiset(extract_words(docs_df)) == to_multiset(expected)
    assert to_multiset(extract_words(docs_df, min_length=5)) == to_multiset(
        [(1, "École"), (1, "naïve")]
    )


def test_canonical_forms_resolve_ties_and_chains(table):
    counts = {
        "colour": 625,
        "collour": 125,
        "kollour": 25,
        "kolloor": 5,
        "bitter": 25,
        "butter": 25,
        "better": 5,
    }
    counts |= {
        "letters": 24,
        "lettres": 5,
        "setters": 5,
        "colours": 4,
        "color": 9,
        None: 9,
        "": 9,
    }
    result_df = group_spelling_variants(
        table(zip(Counter(counts).elements()), "word STRING")
    )
    assert to_multiset(result_df) == to_multiset(
        [
            ("colour", None, "colour", 625, 1, None),
            ("collour", "colour", "colour", 125, 2, 625),
            ("kollour", "collour", "colour", 25, 2, 125),
            ("kolloor", "kollour", "colour", 5, 1, 25),
            ("bitter", None, "bitter", 25, 2, None),
            ("butter", None, "butter", 25, 2, None),
            ("better", "bitter", "bitter", 5, 2, 25),
            ("letters", None, "letters", 24, 1, None),
            ("lettres", None, "lettres", 5, 0, None),
            ("setters", None, "setters", 5, 1, None),
        ]
    )


def test_oversized_tiles_and_very_long_words_match_brute_force(table, any_size):
    words = [
        *make_word_variants("abé😀", 1500),
        "x" * 50_000,
        "x" * 50_001,
        "x" * 20_000 + "y" + "x" * 29_999,
    ]
    result_df = group_spelling_variants(
        table(zip(words), "word STRING"), 2, 1, dominance=2, tile_words=12
    )
    assert to_multiset(result_df) == to_multiset(
        brute.find_spelling_variants(words, 2, 1, 2)
    )


def test_sample_and_edge_cases_match_brute_force(table, sample):
    docs = sample("documents") + make_edge_case_documents()
    words = [word for _, text, *_ in docs for word in brute.extract_letter_runs(text)]
    assert to_multiset(
        group_spelling_variants(extract_words(table(docs)))
    ) == to_multiset(brute.find_spelling_variants(words))


def test_frequent_letters_yield_longer_grams_and_min_overlap_holds(table):
    words = sorted(
        {word for word in make_word_variants("aaabc", 3000) if len(word) in (12, 13)}
        | {"qrstuvwxyzjk"}
    )
    dictionary = build_gram_dictionary(table(zip(words), "word STRING"), frequency=20)
    decomposition = decompose_into_grams(
        pa.array(words), np.full(len(words), 12), dictionary
    )
    assert (
        decomposition["head"][-1] == spelling.SHORTEST_GRAM
        and decomposition["head"][0] == spelling.LONGEST_GRAM
    )
    assert decomposition["min_shared"][-1] == 11 - 2
    gram_sets = [set(grams) for grams in decomposition["grams"].to_pylist()]
    one_edit_pairs = [
        pair
        for pair in combinations(range(len(words)), 2)
        if brute.is_one_edit_apart(*(words[i] for i in pair))
    ]
    assert len(one_edit_pairs) > 100 and all(
        len(gram_sets[a] & gram_sets[b]) >= decomposition["min_shared"][[a, b]].max()
        for a, b in one_edit_pairs
    )


def test_words_with_long_common_prefix_are_split_across_tiles(table, monkeypatch):
    tile_sizes = []
    map_tiles_together = spelling.map_tiles_together

    def spy_map_tiles_together(tiles_df, *args):
        tile_sizes.extend(
            row["count"] for row in tiles_df.groupBy("tile").count().collect()
        )
        return map_tiles_together(tiles_df, *args)

    monkeypatch.setattr(spelling, "map_tiles_together", spy_map_tiles_together)
    words = [
        "international" + "".join(suffix) for suffix in product("abcdefgh", repeat=4)
    ]
    result_df = group_spelling_variants(
        table(zip(words), "word STRING"), min_count=1, tile_words=100
    )
    assert (
        to_multiset(result_df.groupBy("n_near").count())
        == to_multiset([(4 * 7, len(words))])
        and max(tile_sizes) <= 100
    )


def test_empty_input_returns_no_rows(table):
    assert group_spelling_variants(extract_words(table([]))).collect() == []
