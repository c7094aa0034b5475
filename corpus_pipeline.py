"""Pipeline from raw documents to token ids: quality filtering, line dedup, near-dedup, source mixing and BPE encoding.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return the ``documents`` schema and drop any extra input
columns. Handling of nulls, duplicate rows and ties is documented by the operator that each stage calls. Every stage
processes texts of any length without truncation and returns an empty table for empty input.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coterie.llm.lines import dedup_lines, find_original_texts
from coterie.llm.mixing import cycling_weights, mix_sources
from coterie.llm.near_duplicates import drop_near_duplicates
from coterie.llm.quality import MIN_WORDS, fit_language_profiles, evaluate_quality
from coterie.llm.queries import read_corpus_table, tokenize_and_decode
from coterie.sources.storage import make_scratch_path
from coterie.sources.tables import write_table

type Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_WORDS_PATTERN = rf"\A\s*+(?:\S++\s*+){{{MIN_WORDS}}}"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return (
        evaluate_quality(docs, fit_language_profiles(docs))
        .where("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and recompute ``n_chars``.

    A document is dropped if removing lines leaves it below the quality rules' minimum word count.
    """
    deduplicated = dedup_lines(docs.select(*DOCUMENT_COLUMNS))
    had_duplicates = F.expr("n_exact_lines + n_near_lines > 0")
    filtered = deduplicated.where(
        ~had_duplicates | F.col("text").rlike(MIN_WORDS_PATTERN)
    )
    n_chars = F.when(had_duplicates, F.length("text")).otherwise(F.col("n_chars"))
    return filtered.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str, shingle_words: int = 5
) -> DataFrame:
    """Drop near-duplicate documents (80% shingle overlap), keeping the smallest id in each group.

    Line dedup removes exactly the lines that a near-duplicate shares with its original, so the two may no longer look
    similar. Documents are therefore also compared on their original text from the ``documents`` table.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    original_texts = find_original_texts(docs, read_corpus_table(spark, sf_dir))
    return drop_near_duplicates(
        docs, shingle_words, threshold=0.8, other_versions=original_texts
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to source weights that cycle through 1, 2 and 3. Upsampled copies keep their ``doc_id``."""
    return mix_sources(
        docs.select(*DOCUMENT_COLUMNS), cycling_weights, share=1, max_epochs=3
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row as packed token ids, with digests of the ids and of the decoded text."""
    return tokenize_and_decode(docs.select("doc_id", "lang", "source", "text"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", tokenize),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    stages: Sequence[tuple[str, Stage]] = STAGES,
) -> DataFrame:
    """Run the stages on the ``documents`` table and return the output of the last stage.

    Each stage's output is written as Parquet to a new subdirectory of ``output_dir`` and read back by the next stage.
    ``output_dir`` defaults to a scratch path on the cluster's shared storage.
    """
    output_dir = output_dir or make_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in stages:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
