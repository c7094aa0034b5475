"""Group the spelling variants in a corpus using a variable-length gram index (VGRAM; Li, Wang and Yang 2007).

The *dictionary* holds high-frequency grams. At each position in a word, a gram is extended until it is no longer in
the dictionary, so common letter sequences produce long grams and inverted lists stay short. A gram depends only on its
own letters, so a single edit affects only the grams that overlap it and the word shares all its other grams with each
neighbour. This lower bound is used as a count filter when merging inverted lists, before candidate pairs are verified.

No gram is longer than half a word, so neighbours also share their first or last gram. These two serve as blocking keys
that partition the index into *tiles*, each of which merges its inverted lists independently.
"""

from collections.abc import Iterator
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coterie.llm.arrays import (
    RaggedArray,
    code_points,
    mix64,
    slice_by_load,
    slice_by_bytes,
    window_hashes,
)
from coterie.llm.frames import (
    SLICE_BYTES,
    Columns,
    map_batches,
    map_tiles_together,
    make_struct_udf,
    sanitize_text,
    with_struct_fields,
)
from coterie.operators.joins import join_lookup, union_by_name
from coterie.sources.checkpoints import Checkpoint, checkpoint

LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"

SHORTEST_GRAM, LONGEST_GRAM = 2, 6

# The dictionary keeps the most frequent DICTIONARY_GRAMS grams that occur more than GRAM_FREQUENCY times.
GRAM_FREQUENCY = 64
DICTIONARY_GRAMS = 1 << 18

# Split tiles above TILE_WORDS words. Words longer than USUAL_LENGTH weigh more, but HANDFUL words or fewer are never split.
TILE_WORDS = 512
USUAL_LENGTH, HANDFUL = 16, 4

# Batch size for merging and verifying tiles within a task, measured in letters across all their pairs.
MERGE_LETTERS = 2_000_000

GRAM_SCHEMA = "grams ARRAY<INT>, min_shared INT, head INT, tail INT"
PAIR_SCHEMA = "word STRING, n BIGINT, other STRING, other_n BIGINT"


def extract_words(docs_df: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``(doc_id, word)`` for each maximal run of at least ``min_length`` Latin-1 letters, lowercasing A-Z only."""
    tokens = F.regexp_extract_all(
        sanitize_text(), F.lit(f"{LETTER_PATTERN}{{{int(min_length)},}}"), 0
    )
    translate_expr = f"translate(run, '{ascii_uppercase}', '{ascii_lowercase}')"
    lowercase_expr = (
        f"IF(octet_length(run) = length(run), lower(run), {translate_expr})"
    )
    return docs_df.select("doc_id", F.explode(tokens).alias("run")).selectExpr(
        "doc_id", f"{lowercase_expr} AS word"
    )


def group_spelling_variants(
    occurrences_df: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    dominance: int = 5,
    tile_words: int = TILE_WORDS,
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` for each ``word`` that meets ``min_length`` and ``min_count``.

    ``n`` is the word's row count, and ``n_near`` is the number of words one code point insertion, deletion or
    substitution away. The most frequent of those (ties go to the smallest word) is its canonical ``form`` if it is at
    least ``dominance`` times as frequent; otherwise ``form`` and ``form_n`` are null. The group's ``root`` is found by
    following ``form`` links transitively.

    Null words, empty words and other columns are ignored. Duplicate rows are all counted, long words are not
    truncated, and empty input returns no rows. ``tile_words`` does not affect the result.
    """
    if min_length < 2 or dominance < 2:
        raise ValueError(
            "words need two letters, and a form must be at least twice as common as its variant"
        )
    word_counts_df = occurrences_df.groupBy(sanitize_text("word").alias("word")).agg(
        F.expr("count(1) AS n")
    )
    words = checkpoint(word_counts_df.where(f"n >= {int(min_count)}")).subset(
        f"length(word) >= {int(min_length)}"
    )
    neighbors_df = find_single_edit_pairs(words, tile_words).selectExpr(
        "stack(2, word, other, other_n, other, word, n) AS (word, other, other_n)"
    )
    forms_df = (
        union_by_name([words.frame, neighbors_df])
        .groupBy("word")
        .agg(
            F.expr("max(n) AS n"),
            F.expr("count(other) AS n_near"),
            F.expr(
                "min_by(other, IF(other IS NULL, NULL, struct(-other_n, other))) AS commonest"
            ),
            F.expr(
                f"IF(max(other_n) DIV {int(dominance)} >= max(n), max(other_n), NULL) AS form_n"
            ),
        )
        .selectExpr(
            "word",
            "IF(form_n IS NULL, NULL, commonest) AS form",
            "n",
            "n_near",
            "form_n",
        )
    )
    return _resolve_roots(words.derive(forms_df)).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def find_single_edit_pairs(
    words: Checkpoint, tile_words: int = TILE_WORDS
) -> DataFrame:
    """Return one ``(word, n, other, other_n)`` row per pair at edit distance 1, given distinct ``(word, n)`` rows.

    Pairs are matched at the ``length`` of the shorter word, so each word is indexed at its own length and at one less.
    """
    spark = words.frame.sparkSession
    dictionary = spark.sparkContext.broadcast(build_gram_dictionary(words.frame))
    decompose_udf = make_struct_udf(
        spark, partial(_decompose_with_broadcast, dictionary), GRAM_SCHEMA
    )
    lengths_df = words.frame.selectExpr(
        "*", "explode(array(length(word), length(word) - 1)) AS length"
    ).where("length > 1")
    entries = with_struct_fields(
        lengths_df, decompose_udf("word", "length")
    ).selectExpr("* EXCEPT (head, tail)", "stack(2, head, 0, 0, tail) AS (head, tail)")
    tiles_df = _assign_blocks(entries, tile_words).drop("head", "tail")
    return (
        map_tiles_together(tiles_df, ["tile"], _join_within_blocks, PAIR_SCHEMA)
        .where("word < other")
        .distinct()
    )


def build_gram_dictionary(
    words: DataFrame, frequency: int = GRAM_FREQUENCY, max_grams: int = DICTIONARY_GRAMS
) -> np.ndarray:
    """Return the sorted hashes of grams frequent enough to extend. Omitting some only makes inverted lists longer."""
    partial_counts_df = map_batches(
        words.select("word"), _count_ngrams, "gram BIGINT, n BIGINT"
    )
    frequent_df = (
        partial_counts_df.groupBy("gram")
        .agg(F.expr("sum(n) AS n"))
        .where(f"n > {int(frequency)}")
    )
    return np.sort(
        frequent_df.orderBy(F.desc("n"), "gram")
        .limit(max_grams)
        .toArrow()["gram"]
        .to_numpy()
    )


def decompose_into_grams(
    words: pa.Array, lengths: np.ndarray, dictionary: np.ndarray
) -> Columns:
    """Split each word into distinct ``grams`` no longer than half its indexed length.

    ``min_shared`` is a lower bound on the number of grams shared with any word one edit away. ``head`` is the number
    of letters up to the end of the first gram, and ``tail`` the number from the start of the last gram.
    """
    letters = _hash_characters(words)
    max_spans = np.repeat(np.minimum(lengths // 2, LONGEST_GRAM), letters.sizes)
    n_remaining = np.repeat(letters.sizes, letters.sizes) - letters.positions
    grams = np.zeros(len(n_remaining), np.int64)
    spans = np.zeros(len(n_remaining), np.int64)
    active = np.arange(len(n_remaining))
    for span in range(1, LONGEST_GRAM + 1):
        grams[active], spans[active] = (
            window_hashes(letters.values, span).view(np.int64)[active],
            span,
        )
        active = active[(span < max_spans[active]) & (span <= n_remaining[active])]
        if span >= SHORTEST_GRAM:
            active = active[np.isin(grams[active], dictionary)]
    starts = RaggedArray(np.arange(len(n_remaining)), letters.offsets).where(
        spans <= n_remaining
    )

    start_counts = np.bincount(starts.values, minlength=len(n_remaining) + 1)
    end_counts = np.bincount(
        starts.values + spans[starts.values], minlength=len(n_remaining) + 1
    )
    n_affected = np.maximum.reduceat(
        np.cumsum(start_counts - end_counts), letters.offsets[:-1]
    )
    distinct_keys = np.unique(starts.owners << 32 | grams[starts.values] & 0xFFFFFFFF)
    n_grams = np.bincount(distinct_keys >> 32, minlength=len(words))
    return {
        "grams": RaggedArray.of_sizes(
            distinct_keys.astype(np.int32), n_grams
        ).to_lists(),
        "min_shared": (n_grams - n_affected).astype(np.int32),
        "head": spans[letters.offsets[:-1]].astype(np.int32),
        "tail": n_remaining[starts.values[starts.offsets[1:] - 1]].astype(np.int32),
    }


def _decompose_with_broadcast(
    dictionary: Broadcast, words: pa.Array, lengths: pa.Array
) -> Columns:
    return decompose_into_grams(words, lengths.to_numpy(), dictionary.value)


def _hash_characters(words: pa.Array) -> RaggedArray:
    letters = code_points(words)
    return RaggedArray(mix64(letters.values.astype(np.uint64)), letters.offsets)


def _count_ngrams(words: pa.RecordBatch) -> Iterator[Columns]:
    for chunk in slice_by_bytes(words["word"], SLICE_BYTES):
        letters = _hash_characters(words["word"][chunk])
        n_remaining = np.repeat(letters.sizes, letters.sizes) - letters.positions
        for span in range(SHORTEST_GRAM, LONGEST_GRAM):
            grams, counts = np.unique(
                window_hashes(letters.values, span)[span <= n_remaining],
                return_counts=True,
            )
            yield {"gram": grams.view(np.int64), "n": counts}


def _assign_blocks(entries: DataFrame, tile_words: int) -> DataFrame:
    """Add a ``tile`` blocking key based on ``length``, the first ``head`` letters and the last ``tail`` letters.

    Oversized tiles are split repeatedly. Their words can differ only in the middle segment between prefix and suffix,
    and a single edit leaves one half of it unchanged, so each word is reassigned to two smaller tiles. A one-letter
    segment is not split, as the size of its tile is bounded by the alphabet.
    """
    tile_key = F.expr(
        "xxhash64(length, head, tail, left(word, head), right(word, tail))"
    )
    middle_length = "(length - head - tail)"
    split_expr = f"stack(2, int(head + {middle_length} DIV 2), tail, head, int(tail + ({middle_length} + 1) DIV 2)) AS (head, tail)"
    load = F.expr(f"sum(sqrt(greatest(length / {USUAL_LENGTH}, 1))) AS load")
    pending = checkpoint(entries.withColumn("tile", tile_key))
    finished_dfs = []
    while True:
        sizes_df = (
            pending.frame.where(f"{middle_length} > 1")
            .groupBy("tile")
            .agg(F.expr("count(1) AS count"), load)
        )
        oversized = pending.derive(
            sizes_df.where(f"count > {HANDFUL} AND load > {int(tile_words)}").select(
                "tile"
            )
        )
        if not oversized.n_rows:
            return union_by_name([*finished_dfs, pending.frame])
        finished_dfs.append(join_lookup(pending, oversized, ["tile"], "left_anti"))
        split_df = join_lookup(pending, oversized, ["tile"], "left_semi").selectExpr(
            "* EXCEPT (head, tail)", split_expr
        )
        pending = pending.derive(split_df.withColumn("tile", tile_key))


def _join_within_blocks(
    entries: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[Columns]:
    """Self-join each tile and yield the pairs at edit distance 1, in both directions."""
    sizes = np.diff(offsets)
    for chunk in slice_by_load(
        sizes**2 * entries["length"].to_numpy()[offsets[:-1]], MERGE_LETTERS
    ):
        rows = entries[offsets[chunk.start] : offsets[chunk.stop]]
        tile_ids = np.repeat(np.arange(chunk.stop - chunk.start), sizes[chunk])
        letters = code_points(rows["word"])
        grams = RaggedArray.of_lists(rows["grams"])
        is_longer = letters.sizes > rows["length"].to_numpy()
        matches = _filter_one_edit_pairs(
            letters,
            *_find_candidate_pairs(
                tile_ids, is_longer, grams, rows["min_shared"].to_numpy()
            ),
        )
        left, right = (
            rows.select(["word", "n"]).take(np.concatenate(indices))
            for indices in (matches, matches[::-1])
        )
        yield {
            "word": left["word"],
            "n": left["n"],
            "other": right["word"],
            "other_n": right["n"],
        }


def _find_candidate_pairs(
    tile_ids: np.ndarray,
    is_longer: np.ndarray,
    grams: RaggedArray,
    min_shared: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs in the same tile whose shared gram count meets both rows' ``min_shared`` bounds.

    The first word of a pair always has the tile's length. Two longer words are matched at their own length instead.
    """
    index_keys = tile_ids[grams.owners] << 32 | grams.values.view(np.uint32)
    order = np.argsort(2 * index_keys + is_longer[grams.owners], kind="stable")
    index_keys = index_keys[order]
    postings = grams.owners[order]
    next_positions = np.arange(1, len(order) + 1)
    later_positions = RaggedArray.ranges(
        next_positions,
        (np.searchsorted(index_keys, index_keys, "right") - next_positions)
        * ~is_longer[postings],
    )
    pair_keys = (
        np.repeat(postings, later_positions.sizes) * len(tile_ids)
        + postings[later_positions.values]
    )
    pairs, n_shared = np.unique(pair_keys, return_counts=True)
    first, second = np.divmod(pairs, len(tile_ids))
    is_candidate = n_shared >= np.maximum(min_shared[first], min_shared[second])
    return first[is_candidate], second[is_candidate]


def _filter_one_edit_pairs(
    letters: RaggedArray, short: np.ndarray, long: np.ndarray
) -> list[np.ndarray]:
    """Keep the row pairs whose common prefix and suffix cover all but at most one letter of the longer word."""
    sizes = letters.sizes
    prefix_lengths = _common_prefix_length(
        letters.values, letters.offsets[short], letters.offsets[long], sizes[short]
    )
    reversed_starts = len(letters.values) - letters.offsets[1:]
    suffix_lengths = _common_prefix_length(
        letters.values[::-1],
        reversed_starts[short],
        reversed_starts[long],
        sizes[short],
    )
    is_match = prefix_lengths + suffix_lengths >= sizes[long] - 1
    return [short[is_match], long[is_match]]


def _common_prefix_length(
    letters: np.ndarray,
    starts: np.ndarray,
    other_starts: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length of the substrings at ``starts`` and ``other_starts``, capped at ``limits``."""
    indices = RaggedArray.ranges(starts, limits)
    differs = (
        letters[indices.values]
        != letters[indices.values + np.repeat(other_starts - starts, limits)]
    )
    mismatches = np.append(np.flatnonzero(differs), len(differs))
    return np.minimum(
        mismatches[np.searchsorted(mismatches, indices.offsets[:-1])]
        - indices.offsets[:-1],
        limits,
    )


def _resolve_roots(words: Checkpoint) -> DataFrame:
    """Add each word's ``root`` by pointer doubling. Counts grow geometrically along ``form`` links, so chains are short."""
    pointers = words.derive(
        words.frame.where("form IS NOT NULL").selectExpr("word", "form AS root")
    )
    n_updated = pointers.n_rows
    while n_updated:
        next_pointers = pointers.select("word AS root", "root AS next")
        joined_df = join_lookup(
            pointers.select("word", "root"), next_pointers, ["root"], "left"
        )
        updated_df = joined_df.selectExpr(
            "word", "coalesce(next, root) AS root", "next IS NOT NULL AS moved"
        )
        pointers = pointers.derive(updated_df, n_moved="count_if(moved)")
        n_updated = pointers.totals["n_moved"]
    with_roots_df = join_lookup(
        words, pointers.select("word", "root"), ["word"], "left"
    )
    return with_roots_df.withColumn("root", F.coalesce("root", "word"))
