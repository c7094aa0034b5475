"""Predefined reports. Most take ``(spark, data_dir)`` and read the corpus tables from that directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coterie.llm.bpe import Vocabulary, encode_texts
from coterie.llm.chat import format_conversations, extract_masked_texts, parse_turns
from coterie.llm.collocations import find_collocations
from coterie.llm.embeddings import similar_vector_groups
from coterie.llm.language import fit_language_model, identify_languages
from coterie.llm.licenses import scan_licenses
from coterie.llm.lines import dedup_lines
from coterie.llm.mixing import cycling_weights, plan_mix
from coterie.llm.near_duplicates import near_duplicate_groups
from coterie.llm.neighbors import build_index, search_index
from coterie.llm.quality import fit_language_profiles, evaluate_quality
from coterie.llm.urls import classify_urls

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 80% of their word bigrams, and flag the one to keep in each group."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir), shingle_words=2, threshold=0.8
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and group among same-label vectors with a cosine similarity of at least 0.98."""
    return similar_vector_groups(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.98
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occurred earlier in the corpus from each document, and count the removed lines."""
    return dedup_lines(read_corpus_table(spark, data_dir).select("doc_id", "text"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's contribution to a corpus-sized data mix with source weights cycling through 1, 2, 3."""
    return plan_mix(
        read_corpus_table(spark, data_dir), cycling_weights, share=1, max_epochs=3
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using language profiles fitted on all documents."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text", "lang")
    return evaluate_quality(docs, fit_language_profiles(docs)).drop("text", "lang")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are ``held_out`` from training for evaluation."""
    held_out_expr = "crc32(string(doc_id)) % 3 <=> 1 AS held_out"
    docs = read_corpus_table(spark, data_dir).selectExpr(
        "doc_id", held_out_expr, "text", "lang"
    )
    return identify_languages(
        docs, fit_language_model(docs.where("NOT held_out"))
    ).drop("text", "lang")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    return tokenize_and_decode(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).drop("token_ids")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per license notice in each document, or a row of nulls for a document with none."""
    return scan_licenses(read_corpus_table(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for each vector whose id is a multiple of 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return search_index(build_index(vectors), vectors.where("vec_id % 20 = 0"), k=20)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 highest-scoring collocations of two or three words in each language."""
    docs = read_corpus_table(spark, data_dir)
    return find_collocations(
        docs, max_words=3, min_count=10, absorb_percent=50, per_language=2000
    )


PHRASE_COLLOCATIONS_SQL = r"""
    WITH pieces AS (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents),
    split AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces),
    occurrences AS (
        SELECT lang, unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
        FROM split, range(1, 4) sizes(size)),
    counts AS MATERIALIZED (SELECT lang, words, count(*) AS a FROM occurrences GROUP BY ALL),
    totals AS (SELECT lang, sum(a)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang),
    candidates AS (FROM counts WHERE len(words) > 1 AND a >= 10),
    held AS (SELECT lang, unnest([words[1:2], words[2:3]]) AS words, a FROM candidates WHERE len(words) = 3),
    cuts AS (
        SELECT *, unnest(range(1, len(words))) AS cut
        FROM candidates c ANTI JOIN held h ON (h.lang, h.words) = (c.lang, c.words) AND 100 * h.a >= 50 * c.a),
    scored AS (
        SELECT c.lang, array_to_string(c.words, ' ') AS phrase, c.a, x.a AS l, y.a AS r,
               (1000000::HUGEINT * c.a * c.a // (x.a::HUGEINT * y.a))::BIGINT AS score
        FROM cuts c
        JOIN counts x ON x.lang = c.lang AND x.words = c.words[:cut]
        JOIN counts y ON y.lang = c.lang AND y.words = c.words[cut + 1:]
        QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, cut) = 1)
    SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
           phrase, a, l, r, n, score
    FROM scored JOIN totals USING (lang) QUALIFY rank <= 2000"""


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as conversations, parse them back and hash the round-trip result.

    ``turns_sha256`` covers the role and text of every turn, and ``loss_sha256`` the text under the loss mask. If they
    match the digests of the input, no turn was dropped, injected or incorrectly masked.
    """
    parsed = format_conversations(turns).select(
        "conv_id",
        "formatted",
        parse_turns("formatted").alias("turns"),
        F.array_join(extract_masked_texts("formatted", "loss_spans"), "").alias("loss"),
    )
    return parsed.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), ''), 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
    )


def classify_pages(
    pages: DataFrame, rules: DataFrame, blocklist: DataFrame
) -> DataFrame:
    """Classify each page as allowed or blocked by the longest rule matching its URL, falling back to the blocklist."""
    return classify_urls(pages, rules, blocklist).select(
        "page_id", "host", "path", "rule", "verdict", "listed"
    )


def tokenize_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, packed ``token_ids``, ``ids_sha256`` and ``decoded_sha256``.

    The vocabulary is read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    vocabulary = Vocabulary.read(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    decoded = encode_texts(docs, vocabulary, packed=True, round_trip=True).drop("text")
    digest_exprs = (
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
    return decoded.drop("ids_sha256", "decoded_sha256").selectExpr(
        "* EXCEPT (decoded)", *digest_exprs
    )
