"""Quality filters based on repetition counts and the distance of a text from reference language profiles.

A *profile* is a pair of histograms, of character classes and common words, fitted on a corpus. There is one per
language, plus one pooled over all texts as a fallback for other languages. A document is compared with every profile
by Jensen-Shannon distance and evaluated against the nearest, so its own language label does not affect the result.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coterie.llm.arrays import (
    RaggedArray,
    class_table,
    code_points,
    split_lines,
    utf8_bytes,
    window_hashes,
    word_hashes,
)
from coterie.llm.frames import (
    Columns,
    top_n_per_group,
    map_texts,
    make_struct_udf,
    sanitize_text,
    with_struct_fields,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))

# Uppercase letters, other letters, digits, whitespace and prose punctuation. Everything else forms one extra class.
CHARACTER_CLASSES = (
    r"\p{Lu}",
    r"[\p{L}\p{M}]",
    r"\p{N}",
    r"\s",
    r"[\p{Term}\p{Pd}\p{Quotation_Mark}()¿¡]",
)
N_CLASSES = len(CHARACTER_CLASSES) + 1

# Common words are the short words with the highest document frequency. Their histogram has one bin per rank band
# (roughly equal in mass by Zipf's law) and one for all other words.
N_COMMON_WORDS = 32
COMMON_WORD_LENGTH = 4
RANK_BANDS = slice(0, 2), slice(2, 8), slice(8, None)

MIN_REFERENCE_DOCUMENTS = 10
MAX_LANGUAGES = 1000
POOLED_LANGUAGE = "und"

# Shares are summed as fixed-point integers with these scales, so the result is independent of summation order.
WORD_SHARE_UNITS = 1_000_000
CLASS_SHARE_UNITS = 2000

METRICS_SCHEMA = """n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT,
    base_failed BOOLEAN, kept BOOLEAN, nearest_lang STRING, class_distance DOUBLE, word_distance DOUBLE"""


class LanguageProfile(NamedTuple):
    """Typical relative frequencies of character classes and common words (in rank order) for one language."""

    class_shares: list[float]
    word_shares: dict[str, float]


@dataclass(frozen=True)
class QualityThresholds:
    """Maximum distances, from 0 to 1, at which a long text passes the filter.

    The thresholds are the semi-axes of an ellipse, so a text close to both also fails. Short texts have noisier
    histograms, so the thresholds widen by ``noise_factor`` times the divergence expected from sampling noise.
    """

    class_distance: float = 0.16
    word_distance: float = 0.2
    noise_factor: float = 4.0

    def widened(self, threshold: float, n_bins: int, n_words: np.ndarray) -> np.ndarray:
        return np.sqrt(
            threshold**2
            + self.noise_factor
            * (n_bins - 1)
            / (8 * np.log(2) * np.maximum(n_words, 1))
        )


def fit_language_profiles(
    docs: DataFrame,
    min_documents: int = MIN_REFERENCE_DOCUMENTS,
    max_languages: int = MAX_LANGUAGES,
) -> dict[str, LanguageProfile]:
    """Fit profiles on all texts with at least :data:`MIN_WORDS` words. Return an empty dict if there are none.

    Every text contributes to the pooled profile, ``und``. A ``lang`` also gets its own profile if it has at least
    ``min_documents`` texts and is among the ``max_languages`` most frequent, with ties broken by name. This prevents
    junk with a rare or null label from defining its own baseline. Duplicate rows are counted each time.

    Class shares are medians over documents and word shares are means, so junk has little effect regardless of length.
    The pooled means are normalised by the document frequency of the most common word. Otherwise a mix of many languages
    would dilute the shares until text without any common words looked typical.
    """
    texts = docs.select(
        F.coalesce("lang", F.lit(POOLED_LANGUAGE)).alias("lang"),
        sanitize_text().alias("text"),
    )
    sum_aggs = F.expr("sum(n_docs) AS n_docs"), F.expr("sum(share) AS share")
    stats = (
        map_texts(
            texts,
            _count_profile_stats,
            "lang STRING, class INT, word STRING, share BIGINT, n_docs BIGINT",
        )
        .groupBy(
            "lang",
            "class",
            "word",
            F.expr("IF(word IS NULL, share, NULL) AS class_share"),
        )
        .agg(*sum_aggs)
        .withColumn(
            "lang", F.expr(f"explode(array_distinct(array(lang, '{POOLED_LANGUAGE}')))")
        )
        .groupBy("lang", "class", "word", "class_share")
        .agg(*sum_aggs)
        .persist()
    )
    try:
        lang_counts = (
            stats.where(f"class = 0 AND lang <> '{POOLED_LANGUAGE}'")
            .groupBy("lang")
            .agg(*sum_aggs)
        )
        top_langs = (
            lang_counts.where(f"n_docs >= {int(min_documents)}")
            .orderBy(F.desc("n_docs"), "lang")
            .take(max_languages)
        )
        selected_stats = stats.where(
            F.col("lang").isin(POOLED_LANGUAGE, *(row.lang for row in top_langs))
        )
        window_spec = "PARTITION BY lang, class"
        medians = (
            selected_stats.where("class >= 0")
            .selectExpr("*", f"sum(n_docs) OVER ({window_spec}) AS n_all")
            .selectExpr(
                "*", f"sum(n_docs) OVER ({window_spec} ORDER BY class_share) AS n_up_to"
            )
            .where("n_all BETWEEN 2 * (n_up_to - n_docs) + 1 AND 2 * n_up_to")
            .collect()
        )
        frequency_order = "n_docs DESC, share DESC, word"
        common_words = top_n_per_group(
            selected_stats.where("class < 0"), "lang", frequency_order, N_COMMON_WORDS
        ).collect()
    finally:
        stats.unpersist()

    n_docs = {row.lang: row.n_all for row in medians}
    n_docs |= {
        POOLED_LANGUAGE: row.n_docs
        for row in common_words
        if (row.lang, row.rank) == (POOLED_LANGUAGE, 1)
    }
    profiles = defaultdict(lambda: LanguageProfile([0.0] * N_CLASSES, {}))
    for row in medians:
        profiles[row.lang].class_shares[row["class"]] = (
            row.class_share / CLASS_SHARE_UNITS
        )
    for row in sorted(common_words, key=lambda row: row.rank):
        profiles[row.lang].word_shares[row.word] = (
            row.share / n_docs[row.lang] / WORD_SHARE_UNITS
        )
    return dict(sorted(profiles.items()))


def evaluate_quality(
    docs: DataFrame,
    references: dict[str, LanguageProfile],
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics for the ``text`` column, replacing any existing columns with the same names.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line of the text.
    - ``n_repeat_words``: words inside a word trigram that occurs more than once.
    - ``base_failed``: fewer than :data:`MIN_WORDS` words, or more than half of them repeated.
    - ``nearest_lang``, ``class_distance`` and ``word_distance``: the best-matching profile and the distances to it.
    - ``kept``: the base rules pass and the distances are within ``limits``.

    Each text is compared in full and independently with both histograms of every profile, so duplicate rows get the
    same result. Profiles that accept the text rank first, then specific languages before the pooled profile, then by
    the smaller sum of distances, then by name. A null text is treated as empty and fails. If ``references`` is empty,
    only the base rules apply and the distances are null. Empty input produces no rows.
    """
    quality_udf = make_struct_udf(
        docs.sparkSession,
        partial(_evaluate_batch, dict(sorted(references.items())), limits),
        METRICS_SCHEMA,
    )
    return with_struct_fields(docs, quality_udf(sanitize_text()))


def jensen_shannon_distance(
    histograms: np.ndarray, reference: np.ndarray
) -> np.ndarray:
    """Return the Jensen-Shannon distance, from 0 to 1, between each row of counts and the reference."""
    p = histograms / np.maximum(histograms.sum(axis=1, keepdims=True), 1)
    q = np.broadcast_to(reference / reference.sum(), p.shape)

    def kl_divergence(probs: np.ndarray) -> np.ndarray:
        ratios = np.divide(2 * probs, p + q, out=np.ones(p.shape), where=probs > 0)
        return (probs * np.log2(ratios)).sum(axis=1)

    return np.sqrt(np.clip((kl_divergence(p) + kl_divergence(q)) / 2, 0, 1))


def _histograms(items: RaggedArray, bins: np.ndarray, n_bins: int) -> np.ndarray:
    n_items = len(items.sizes)
    flat_indices = np.repeat(np.arange(n_items) * n_bins, items.sizes) + bins
    return np.bincount(flat_indices, minlength=n_items * n_bins).reshape(
        n_items, n_bins
    )


def _class_histograms(texts: pa.Array) -> np.ndarray:
    characters = code_points(texts)
    return _histograms(
        characters, class_table(*CHARACTER_CLASSES).take(characters.values), N_CLASSES
    )


def _count_profile_stats(docs: pa.RecordBatch) -> Columns:
    """Count documents by the share of each character class, and sum the shares of each short word under class -1."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(docs["text"]))
    has_min_words = pc.greater_equal(word_lists.value_lengths(), MIN_WORDS)
    docs = docs.filter(has_min_words)
    word_lists = word_lists.filter(has_min_words)

    counts = _class_histograms(docs["text"])
    doc_indices, classes = np.indices(counts.shape, np.int32).reshape(2, -1)
    shares = (counts * CLASS_SHARE_UNITS // counts.sum(axis=1, keepdims=True)).ravel()
    class_stats = pa.table(
        {"lang": docs["lang"].take(doc_indices), "class": classes, "share": shares}
    )

    words = pa.table(
        {"doc": word_lists.value_parent_indices(), "word": word_lists.flatten()}
    )
    short_words = words.filter(
        pc.less_equal(pc.utf8_length(words["word"]), COMMON_WORD_LENGTH)
    )
    word_counts = short_words.group_by(["doc", "word"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    shares = pc.divide(
        pc.multiply(word_counts["count_all"], WORD_SHARE_UNITS),
        word_lists.value_lengths().take(word_counts["doc"]),
    )
    word_stats = (
        pa.table(
            {
                "lang": docs["lang"].take(word_counts["doc"]),
                "word": word_counts["word"],
                "share": shares,
            }
        )
        .group_by(["lang", "word"], use_threads=False)
        .aggregate([("share", "sum"), ([], "count_all")])
        .rename_columns({"share_sum": "share", "count_all": "n_docs"})
    )
    stats = pa.concat_tables([class_stats, word_stats], promote_options="default")
    columns = {name: stats[name].combine_chunks() for name in stats.column_names}
    return columns | {
        "class": columns["class"].fill_null(-1),
        "n_docs": columns["n_docs"].fill_null(1),
    }


def _evaluate_batch(
    references: dict[str, LanguageProfile], limits: QualityThresholds, texts: pa.Array
) -> Columns:
    line_words, lines = split_lines(texts)
    words = RaggedArray(line_words.values, line_words.offsets[lines.offsets])
    metrics = _compute_base_metrics(texts, words, lines)
    if not references:
        null_metrics = dict.fromkeys(
            ["nearest_lang", "class_distance", "word_distance"], [None] * len(texts)
        )
        return metrics | null_metrics | {"kept": ~metrics["base_failed"]}

    class_counts = _class_histograms(texts)
    class_distances = np.array(
        [
            jensen_shannon_distance(class_counts, np.array(r.class_shares))
            for r in references.values()
        ]
    )
    word_distances = _word_distances(words, references)
    normalized_distances = np.hypot(
        class_distances / limits.widened(limits.class_distance, N_CLASSES, words.sizes),
        word_distances
        / limits.widened(limits.word_distance, len(RANK_BANDS) + 1, words.sizes),
    )
    is_pooled = np.broadcast_to(
        [[lang == POOLED_LANGUAGE] for lang in references], normalized_distances.shape
    )
    nearest = np.lexsort(
        (class_distances + word_distances, is_pooled, normalized_distances > 1), axis=0
    )[0], np.arange(len(texts))
    return metrics | {
        "kept": ~metrics["base_failed"] & (normalized_distances[nearest] <= 1),
        "nearest_lang": pa.array(list(references)).take(
            pa.array(nearest[0], mask=words.sizes == 0)
        ),
        "class_distance": pa.array(class_distances[nearest], mask=words.sizes == 0),
        "word_distance": pa.array(word_distances[nearest], mask=words.sizes == 0),
    }


def _word_distances(
    words: RaggedArray, references: dict[str, LanguageProfile]
) -> np.ndarray:
    """Return the distance between the word histograms (common and other words) of each profile and each text."""
    vocabulary = pd.Index(
        sorted(
            {
                word
                for reference in references.values()
                for word in reference.word_shares
            }
        )
    )
    hashes = pd.Index(word_hashes(pa.array(list(vocabulary), pa.string())).values)
    counts = _histograms(
        words, hashes.get_indexer(words.values) + 1, len(vocabulary) + 1
    )[:, 1:]
    distances = []
    for _, shares in references.values():
        observed = _sum_by_rank_band(
            counts[:, vocabulary.get_indexer(list(shares))], words.sizes
        )
        distances.append(
            jensen_shannon_distance(
                observed, _sum_by_rank_band(np.array([list(shares.values())]), 1)[0]
            )
        )
    return np.array(distances)


def _sum_by_rank_band(common_freqs: np.ndarray, totals: np.ndarray | int) -> np.ndarray:
    other_freqs = np.maximum(totals - common_freqs.sum(axis=1), 0)
    return np.column_stack(
        [*(common_freqs[:, band].sum(axis=1) for band in RANK_BANDS), other_freqs]
    )


def _compute_base_metrics(
    texts: pa.Array, words: RaggedArray, lines: RaggedArray
) -> Columns:
    text_bytes = utf8_bytes(texts)
    n_spaces = text_bytes.counts(
        (text_bytes.values == 0x20) | (text_bytes.values - np.uint8(0x09) <= 4)
    )

    line_codes = (
        pc.split_pattern(texts, "\n").flatten().dictionary_encode().indices.to_numpy()
    )
    is_duplicate_line = pd.Index(
        lines.owners * len(line_codes) + line_codes
    ).duplicated() & (lines.values > 0)

    ngram_starts = np.flatnonzero(
        words.positions <= np.repeat(words.sizes - REPEAT_WINDOW, words.sizes)
    )
    ngram_hashes = window_hashes(words.values, REPEAT_WINDOW) + words.owners.view(
        np.uint64
    )
    repeat_starts = ngram_starts[
        pd.Index(ngram_hashes[ngram_starts]).duplicated(keep=False)
    ]
    is_repeated_word = np.zeros(len(ngram_hashes), bool)
    is_repeated_word[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    n_repeat_words = words.counts(is_repeated_word)
    return {
        "n_words": words.sizes,
        "word_chars": pc.utf8_length(texts).to_numpy() - n_spaces,
        "n_symbols": text_bytes.counts(IS_SYMBOL.take(text_bytes.values)),
        "n_dup_lines": lines.counts(is_duplicate_line),
        "n_repeat_words": n_repeat_words,
        "base_failed": (words.sizes < MIN_WORDS)
        | (100 * n_repeat_words > MAX_REPEAT_PERCENT * words.sizes),
    }
