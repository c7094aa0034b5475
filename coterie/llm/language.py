"""Language identification using error-correcting output codes (Dietterich and Bakiri 1995).

Each language is assigned a codeword. Each bit defines a binary split of the languages and is predicted by a naive
Bayes classifier on character n-grams. Decoding is loss-weighted (Escalera, Pujol and Radeva 2010): it selects the
codeword with the lowest loss, weighting each bit by its accuracy on that language's training texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coterie.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    class_table,
    code_points,
    mix64,
)
from coterie.llm.frames import (
    Columns,
    collect_bounded,
    map_texts,
    make_struct_udf,
    sanitize_text,
    with_struct_fields,
)
from coterie.sources.checkpoints import checkpoint

UNDETERMINED = "und"
TEXTS_PER_LANGUAGE = 3000
MAX_LANGUAGES = 512

MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 16
N_FEATURES = 1 << FEATURE_BITS

# Fraction of each language's probability mass spread uniformly over all n-grams, including unseen ones.
SMOOTHING = 0.01

# Up to this many languages, use an exhaustive code with one bit per possible binary split.
MAX_EXHAUSTIVE_LANGUAGES = 5

# Each bit requires a pass over the text, so longer codes are subsampled to this many bits.
MAX_BITS = 127

MIN_UNAMBIGUOUS_SCORE = 0.9
PREDICTION_SCHEMA = "lang_pred STRING, score DOUBLE, ambiguous BOOLEAN"

# Each distinct word is scored once per slice, so larger slices reduce repeated work.
SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``codewords`` and ``reliability`` have one row per language, ``log_odds`` one per bit."""

    languages: Sequence[str]
    codewords: np.ndarray
    log_odds: np.ndarray
    reliability: np.ndarray

    def margins(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's signed margin per bit, and a mask of the texts that contain a letter."""
        words, ngrams = _extract_features(texts)
        ngram_counts = words.sums(ngrams.sizes.take(words.values))
        margins = np.zeros((len(texts), len(self.log_odds)))
        for bit, log_odds in enumerate(self.log_odds):
            margins[:, bit] = words.sums(
                ngrams.sums(log_odds.take(ngrams.values)).take(words.values), np.float64
            )
        # N-grams overlap and words repeat, so evidence grows sublinearly with the n-gram count.
        return margins / np.sqrt(np.maximum(ngram_counts, 1))[:, None], ngram_counts > 0

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the index of the nearest codeword, its score and an ambiguity flag for each row of margins."""
        weights = (
            self.reliability
            * len(self.log_odds)
            / self.reliability.sum(axis=1, keepdims=True)
        )
        losses = sum(
            np.logaddexp(0, -sign * margins) @ (weights * (self.codewords == sign)).T
            for sign in (-1, 1)
        )
        nearest = losses.argmin(axis=1)
        scores = 1 / np.exp(losses.min(axis=1, keepdims=True) - losses).sum(axis=1)
        # Codewords differ in about half their bits, so the code cannot correct errors in more than a quarter of them.
        n_bit_errors = (margins * self.codewords[nearest] <= 0).sum(axis=1)
        return (
            nearest,
            scores,
            (scores < MIN_UNAMBIGUOUS_SCORE) | (4 * n_bit_errors > len(self.log_odds)),
        )

    def predict(self, texts: pa.Array) -> Columns:
        margins, is_scorable = self.margins(texts)
        is_scorable &= bool(self.languages)
        nearest = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        ambiguous = ~is_scorable
        if is_scorable.any():
            nearest[is_scorable], scores[is_scorable], ambiguous[is_scorable] = (
                self.decode(margins[is_scorable])
            )
        labels = pa.array([*self.languages, UNDETERMINED])
        return {
            "lang_pred": labels.take(nearest),
            "score": scores.round(9),
            "ambiguous": ambiguous,
        }


def fit_language_model(
    labeled_df: DataFrame,
    texts_per_language: int = TEXTS_PER_LANGUAGE,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Train a model from distributed n-gram counts over the ``(text, lang)`` rows where both values are present.

    ``texts_per_language`` limits the training sample: languages with more rows are downsampled by text hash to that
    many rows on average. Duplicate texts count once, and empty input produces a model with no languages.

    Raises:
        ValueError: if there are more than ``max_languages`` languages. Fitting uses about 2 MB of memory per language.
    """
    texts_df = labeled_df.select("lang", sanitize_text().alias("text")).where(
        "lang IS NOT NULL"
    )
    language_counts = collect_bounded(
        texts_df.groupBy("lang").count(), max_languages, "languages"
    )
    count_by_language = F.create_map(
        *(F.lit(value) for row in language_counts for value in row)
    ).cast("map<string, bigint>")
    is_sampled = (
        F.pmod(F.xxhash64("text"), count_by_language[F.col("lang")])
        < texts_per_language
    )
    sample_df = checkpoint(texts_df.where(is_sampled).distinct()).frame

    ngram_table = (
        map_texts(sample_df, _count_ngrams, "lang STRING, feature BIGINT, n BIGINT")
        .groupBy("lang", "feature")
        .agg(F.expr("sum(n) AS n"))
        .toArrow()
    )
    languages = sorted(ngram_table["lang"].unique().to_pylist())
    counts = np.zeros((len(languages), N_FEATURES))
    counts[
        _language_indexes(ngram_table["lang"], languages),
        ngram_table["feature"].to_numpy(),
    ] = ngram_table["n"].to_numpy()
    probs = (1 - SMOOTHING) * counts / counts.sum(
        axis=1, keepdims=True
    ) + SMOOTHING / N_FEATURES
    code_matrix = codewords(len(languages))
    positive_probs, negative_probs = (
        (mask / mask.sum(axis=0)).T @ probs
        for mask in (code_matrix > 0, code_matrix < 0)
    )
    model = LanguageModel(
        languages,
        code_matrix,
        np.log(positive_probs / negative_probs).astype(np.float32),
        np.ones(code_matrix.shape),
    )
    return replace(model, reliability=_measure_reliability(model, sample_df))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` columns, replacing existing columns with those names.

    Each prediction uses the row's full ``text`` and nothing else. If the text is null or has no letters, or the model
    has no languages, the prediction is ``und`` with score 0. Ties go to the language that sorts first. Duplicate rows
    get the same result, and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    predict_udf = make_struct_udf(
        docs.sparkSession,
        lambda texts: broadcast_model.value.predict(texts),
        PREDICTION_SCHEMA,
        SLICE_BYTES,
    )
    return with_struct_fields(docs, predict_udf(sanitize_text()))


def codewords(n_languages: int) -> np.ndarray:
    """Return codewords of 1 and -1 that differ in about half their bits, from an exhaustive code or a Hadamard matrix."""
    if n_languages <= MAX_EXHAUSTIVE_LANGUAGES:
        masks = (1 << np.arange(n_languages)) >> 1
        n_splits = (1 << n_languages) >> 1
    else:
        masks = np.arange(n_languages)
        n_splits = 1 << (n_languages - 1).bit_length()
    splits = 1 + np.sort(
        np.argsort(mix64(np.arange(1, n_splits, dtype=np.uint64)))[:MAX_BITS]
    )
    return np.where(np.bitwise_count(masks[:, None] & splits) % 2, -1, 1)


def _extract_features(texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
    """Return the vocabulary indexes of each text's words, and each distinct word's hashed n-grams that contain a letter."""
    tokens = pc.ascii_split_whitespace(texts)
    words = tokens.flatten().dictionary_encode()
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    padded = code_points(
        pc.binary_join_element_wise(
            empty, pc.utf8_lower(words.dictionary), empty, space
        )
    )
    char_classes = class_table(r"\p{L}", r"\p{M}").take(padded.values)
    characters = np.where(char_classes < 2, padded.values, ord(" "))
    is_letter = char_classes == 0

    shape = len(characters), MAX_NGRAM_LENGTH
    features = np.zeros(shape, np.uint16)
    is_valid = np.zeros(shape, bool)
    hashes = np.zeros(len(characters), np.uint64)
    has_letter = False
    within_word = np.ones(len(characters), bool)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes + np.roll(characters, -offset)) * GOLDEN_GAMMA
        has_letter = has_letter | np.roll(is_letter, -offset)
        features[:, offset], is_valid[:, offset] = (
            hashes >> (64 - FEATURE_BITS),
            has_letter & within_word,
        )
        within_word[
            np.maximum(padded.offsets[1:] - 1 - offset, padded.offsets[:-1])
        ] = False
    ngrams = RaggedArray(features.ravel(), padded.offsets * MAX_NGRAM_LENGTH).where(
        is_valid.ravel()
    )
    word_indexes = RaggedArray.of_sizes(
        words.indices.to_numpy().astype(np.intp), tokens.value_lengths().to_numpy()
    )
    return word_indexes, RaggedArray(ngrams.values.astype(np.intp), ngrams.offsets)


def _count_ngrams(docs: pa.RecordBatch) -> Columns:
    languages = docs["lang"].unique()
    features = []
    counts = []
    for language in languages:
        words, ngrams = _extract_features(
            docs["text"].filter(pc.equal(docs["lang"], language))
        )
        feature_counts = np.bincount(
            ngrams.values, np.bincount(words.values).take(ngrams.owners)
        )
        features.append(np.flatnonzero(feature_counts))
        counts.append(feature_counts[features[-1]].astype(np.int64))
    language_indexes = np.repeat(np.arange(len(languages)), list(map(len, counts)))
    return {
        "lang": languages.take(language_indexes),
        "feature": np.concatenate(features),
        "n": np.concatenate(counts),
    }


def _measure_reliability(model: LanguageModel, sample_df: DataFrame) -> np.ndarray:
    """Return the Laplace-smoothed accuracy of each bit's classifier on each language's texts."""
    broadcast_model = sample_df.sparkSession.sparkContext.broadcast(model)

    def evaluate_bits(docs: pa.RecordBatch) -> Columns:
        margins, has_letter = broadcast_model.value.margins(docs["text"])
        language_indexes = _language_indexes(
            docs["lang"].filter(has_letter), broadcast_model.value.languages
        )
        is_correct = (
            margins[has_letter] * broadcast_model.value.codewords[language_indexes] > 0
        )
        text_indexes, bits = np.indices(is_correct.shape).reshape(2, -1)
        return {
            "language": language_indexes[text_indexes],
            "bit": bits,
            "is_right": is_correct.ravel(),
        }

    results_df = map_texts(
        sample_df, evaluate_bits, "language INT, bit BIGINT, is_right BOOLEAN"
    )
    reliability = np.ones(model.codewords.shape)
    accuracy_expr = F.expr("(count_if(is_right) + 1) / (count(1) + 2)")
    for language, bit, accuracy in (
        results_df.groupBy("language", "bit").agg(accuracy_expr).collect()
    ):
        reliability[language, bit] = accuracy
    return reliability


def _language_indexes(
    labels: pa.Array | pa.ChunkedArray, languages: Sequence[str]
) -> np.ndarray:
    return pc.index_in(labels, pa.array(languages, labels.type)).to_numpy()
