"""Collocation mining with SETM, the set-oriented frequent pattern mining algorithm (Houtsma and Swami 1995).

Text is split into *segments* at punctuation and line breaks, and every word is assigned a *position*. Positions are
consecutive within a segment and skip one between segments, so two words are adjacent in a segment if and only if their
positions are consecutive. The *occurrence relation* for a phrase length holds the sorted start positions of the
frequent phrases of that length. Each length is processed in three steps:

1. Generate candidates by merge-joining the previous length's relation with itself on adjacent positions.
2. Group the candidates by phrase and count them across the corpus.
3. Semi-join the candidates with the frequent groups to produce the input relation for the next length.

Relations are stored in *runs*, each covering a few megabytes of text in one language. A segment never spans runs, so
step 1 needs no shuffle. Steps 2 and 3 share one shuffle: each run pre-aggregates its phrases, sends each distinct
phrase to a *shard* once, and receives one bit per phrase indicating whether it is frequent. All counts are exact.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from coterie.functions.arithmetic import total
from coterie.llm.arrays import GOLDEN_GAMMA, RaggedArray, mix64, utf8_bytes, word_hashes
from coterie.llm.frames import (
    Columns,
    top_n_per_group,
    map_batches,
    map_tiles,
    sanitize_text,
)
from coterie.operators.joins import join_unskewed, join_lookup, union_by_name
from coterie.session import get_shuffle_partitions
from coterie.sources.checkpoints import Checkpoint, checkpoint

UNKNOWN_LANGUAGE = "und"

IS_PHRASE_DELIMITER = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
IS_WORD_BYTE = ~IS_PHRASE_DELIMITER & ~np.isin(np.arange(256), list(b" \t"))

# Target number of words per shard within a language. Smaller shards are used if this would leave tasks idle.
SHARD_WORDS = 4_000_000

PARTITION_KEYS = ["lang", "part"]
RUN_SCHEMA = (
    "lang STRING, n_words BIGINT, vocabulary BINARY, codes BINARY, relation BINARY"
)
CANDIDATE_COUNT_SCHEMA = (
    "lang STRING, shard BIGINT, run_id BIGINT, phrases BINARY, counts BINARY"
)
GROUP_SCHEMA = """lang STRING, shard BIGINT, phrases STRING, totals ARRAY<BIGINT>,
    run_ids ARRAY<BIGINT>, verdicts ARRAY<BINARY>"""


def find_collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    absorb_percent: int = 50,
    per_language: int = 2000,
) -> DataFrame:
    """Return the top-scoring collocations per language as ``(lang, rank, phrase, a, l, r, n, score)``.

    Candidates are the multi-word results of :func:`frequent_phrases`, which also documents edge cases. ``a`` is the
    phrase count and ``n`` is the total word count of its language. See :func:`rank_collocations` for the other columns.
    """
    return rank_collocations(
        frequent_phrases(docs, max_words, min_count), absorb_percent, per_language
    )


def frequent_phrases(
    docs: DataFrame, max_words: int = 3, min_count: int = 10
) -> DataFrame:
    """Return ``(lang, phrase, a, n)`` for phrases of up to ``max_words`` words occurring at least ``min_count`` times.

    Each row's ``text`` is lowercased (ASCII only), split into segments at ``.,;:!?`` and line breaks, and tokenized on
    spaces and tabs. Phrases never cross segment boundaries, and their occurrences may overlap. ``a`` is the phrase
    count within one ``lang``, and ``n`` is the total word count for that language.

    Null text is treated as empty, and a null ``lang`` as ``und``. Duplicate rows are counted each time, long texts are
    not truncated, and other columns are ignored. Input with no rows or no words returns no rows.
    """
    if min(max_words, min_count) < 1:
        raise ValueError("a phrase has at least one word and occurs at least once")
    lang = F.coalesce(
        F.make_valid_utf8(F.col("lang").cast("string")), F.lit(UNKNOWN_LANGUAGE)
    )
    encoded = map_batches(
        docs.select(lang.alias("lang"), sanitize_text().alias("text")),
        _encode_runs,
        RUN_SCHEMA,
    )
    runs = checkpoint(
        encoded.withColumn("run_id", F.monotonically_increasing_id()),
        n_words=total("n_words"),
    )
    word_counts = runs.derive(
        runs.frame.groupBy("lang").agg(F.expr("sum(n_words) AS n"))
    )

    shard_words = min(
        SHARD_WORDS,
        1 + runs.totals["n_words"] // (2 * get_shuffle_partitions(docs.sparkSession)),
    )
    shards = word_counts.select("lang", f"ceil(n / {shard_words}) AS n_shards")

    counts_by_length = []
    for length in range(1, max_words + 1):
        if counts_by_length:
            filtered_runs = _semi_join(runs, shards, counts_by_length[-1], length - 1)
            # The last relation is read only once, so it is not worth checkpointing.
            runs = (
                checkpoint(filtered_runs)
                if length < max_words
                else runs.expand(filtered_runs, runs.n_rows)
            )
        partial_counts = map_batches(
            join_lookup(runs, shards, ["lang"]),
            partial(_count_candidates, length),
            CANDIDATE_COUNT_SCHEMA,
        )
        keyed = partial_counts.withColumn("tile", F.xxhash64("lang", "shard"))
        counts_by_length.append(
            checkpoint(
                map_tiles(
                    keyed, ["tile"], partial(_count_shard, min_count), GROUP_SCHEMA
                )
            ).frame
        )
    with_word_counts = join_lookup(
        union_by_name(counts_by_length), word_counts, ["lang"]
    )
    return with_word_counts.selectExpr(
        "lang", r"inline(arrays_zip(split(phrases, '\n'), totals)) AS (phrase, a)", "n"
    )


def rank_collocations(
    phrases: DataFrame, absorb_percent: int = 50, per_language: int = 2000
) -> DataFrame:
    """Score and rank the multi-word phrases returned by :func:`frequent_phrases`.

    Each two-way split of a phrase has left and right parts with counts ``l`` and ``r``, and an exact ``score`` of
    ``floor(1000000 * a * a / (l * r))``. The lowest-scoring split is used, with ties going to the leftmost. A phrase is
    dropped if a longer phrase contains it and has at least ``absorb_percent`` percent of its count. Results are ranked
    by score, then count, then phrase. ``phrases`` is scanned multiple times.
    """
    candidates = phrases.withColumn(
        "n_words", F.expr("size(split(phrase, ' '))")
    ).where("n_words > 1")
    part_exprs = (
        "substring_index(phrase, ' ', cut)",
        "substring_index(phrase, ' ', cut - n_words)",
    )
    subphrases = candidates.selectExpr(
        "*", "explode(sequence(1, n_words - 1)) AS cut"
    ).selectExpr(
        "lang", f"explode(array({', '.join(part_exprs)})) AS part", "a", "n_words"
    )
    # A phrase is never more frequent than its parts, so the most frequent containing phrase is just one word longer.
    parent_stats = checkpoint(
        subphrases.groupBy("lang", "part").agg(
            F.expr("max(a) AS longer"), F.expr("max(n_words) AS n_words")
        ),
        max_words="coalesce(max(n_words), 2)",
    )
    absorbed_expr = f"100 * {_cast_to_decimal('longer')} >= {int(absorb_percent)} * {_cast_to_decimal('a')} AS absorbed"
    joined = join_unskewed(
        phrases.selectExpr("lang", "phrase AS part", "a"),
        parent_stats.select("* EXCEPT (n_words)"),
        PARTITION_KEYS,
    )
    part_counts = parent_stats.derive(
        joined.selectExpr(*PARTITION_KEYS, "a", absorbed_expr),
        n_absorbed="count_if(absorbed)",
    )

    absorbed = part_counts.subset("absorbed", part_counts.totals["n_absorbed"]).select(
        "lang", "part AS phrase"
    )
    retained = join_unskewed(candidates, absorbed, ["lang", "phrase"], "left_anti")
    scored = union_by_name(
        _score_weakest_splits(retained, part_counts, n_words)
        for n_words in range(2, parent_stats.totals["max_words"] + 1)
    )
    top_phrases = top_n_per_group(
        scored, "lang", "score DESC, a DESC, phrase", per_language
    )
    return top_phrases.selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def _cast_to_decimal(column: str) -> str:
    return f"CAST({column} AS DECIMAL(38, 0))"


def _score_weakest_splits(
    candidates: DataFrame, part_counts: Checkpoint, n_words: int
) -> DataFrame:
    """Return the candidates of length ``n_words`` with the ``score``, ``l`` and ``r`` of their lowest-scoring split."""
    df = candidates.where(f"n_words = {n_words}")
    split_exprs = []
    for split in range(1, n_words):
        for count_col, signed_length in (f"l{split}", split), (
            f"r{split}",
            split - n_words,
        ):
            with_part = df.withColumn(
                "part", F.substring_index("phrase", " ", signed_length)
            )
            df = join_lookup(
                with_part,
                part_counts.select(*PARTITION_KEYS, f"a AS {count_col}"),
                PARTITION_KEYS,
            )
        score = f"({_cast_to_decimal('a')} * a * 1000000) DIV ({_cast_to_decimal(f'l{split}')} * r{split})"
        split_exprs.append(
            f"struct({score} AS score, {split} AS cut, l{split} AS l, r{split} AS r)"
        )
    return df.selectExpr(
        "lang",
        "phrase",
        "a",
        "n",
        f"inline(array(array_min(array({', '.join(split_exprs)}))))",
    )


class _EncodedRun(NamedTuple):
    """A dictionary-encoded run. ``codes`` holds each position's 1-based ``vocabulary`` index, or 0 for no word."""

    vocabulary: pa.Array
    codes: np.ndarray
    relation: np.ndarray

    def pack(self) -> Columns:
        relation_mask = np.zeros(len(self.codes), bool)
        relation_mask[self.relation] = True
        # The high bytes of the codes are mostly zero, so they compress better when separated from the low bytes.
        byte_planes = self.codes.view(np.uint8).reshape(-1, 4).T
        arrays = (
            _encode_phrases(self.vocabulary).values,
            byte_planes,
            np.packbits(relation_mask),
        )
        return {
            name: [ZstdCompressor(1).compress(array.tobytes())]
            for name, array in zip(self._fields, arrays)
        }

    @classmethod
    def unpack(cls, row: dict) -> Self:
        vocab_bytes, byte_planes, bitmap = (
            ZstdDecompressor().decompress(row[name]) for name in cls._fields
        )
        codes = (
            np.stack(np.frombuffer(byte_planes, np.uint8).reshape(4, -1), axis=1)
            .view(np.int32)
            .ravel()
        )
        return cls(
            _decode_phrases([vocab_bytes]).flatten(),
            codes,
            np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8))),
        )

    def candidates(self, length: int) -> np.ndarray:
        """Return the positions in the relation whose successor is also in it, or all positions if ``length`` is 1."""
        if length == 1:
            return self.relation
        # Both sides are sorted, so pandas uses a single-pass merge join.
        return (
            pd.Index(self.relation)
            .join(pd.Index(self.relation - 1), how="inner")
            .to_numpy()
        )


class _CandidateGroups(NamedTuple):
    """A run's candidates grouped by phrase, with groups ordered by shard.

    ``places`` holds one start position per group, and ``of_candidates`` maps each candidate to its group.
    """

    places: np.ndarray
    shards: np.ndarray
    of_candidates: np.ndarray

    @classmethod
    def of(
        cls, run: _EncodedRun, candidates: np.ndarray, length: int, n_shards: int
    ) -> Self:
        group_ids = np.zeros(len(candidates), np.int64)
        for offset in range(length):
            group_ids, group_keys = pd.factorize(
                group_ids * (len(run.vocabulary) + 1) + run.codes[candidates + offset]
            )
        positions = np.zeros(len(group_keys), np.int64)
        hashes = np.zeros(len(group_keys), np.uint64)
        positions[group_ids] = candidates
        vocab_hashes = word_hashes(run.vocabulary).values
        for offset in range(length):
            hashes = mix64(
                hashes * GOLDEN_GAMMA + vocab_hashes[run.codes[positions + offset] - 1]
            )
        shards = (hashes % np.uint64(n_shards)).astype(np.min_scalar_type(n_shards))
        # Keep phrases with a common prefix adjacent to improve compression.
        order = np.argsort(group_keys)
        order = order[np.argsort(shards[order], kind="stable")]
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return cls(positions[order], shards[order], inverse_order[group_ids])


def _encode_phrases(*word_columns: pa.Array) -> RaggedArray:
    """Serialize each row of words as space-separated, newline-terminated UTF-8 bytes."""
    interleaved = [part for column in word_columns for part in (" ", column)]
    return utf8_bytes(pc.binary_join_element_wise(*interleaved[1:], "\n", ""))


def _decode_phrases(texts: list[bytes]) -> pa.ListArray:
    return pc.split_pattern(
        pa.array([text[:-1] or None for text in texts], pa.string()), "\n"
    )


def _encode_runs(docs: pa.RecordBatch) -> Iterator[Columns]:
    """Yield one run per language in the batch, with every word position in its initial relation."""
    for lang in docs["lang"].unique():
        words, positions = _tokenize_with_positions(
            pc.ascii_lower(docs["text"].filter(pc.equal(docs["lang"], lang)))
        )
        if len(words):
            encoded = words.dictionary_encode()
            codes = np.zeros(positions[-1] + 1, np.int32)
            codes[positions] = encoded.indices.to_numpy() + 1
            run = _EncodedRun(encoded.dictionary.cast(pa.string()), codes, positions)
            yield {"lang": [lang.as_py()], "n_words": [len(words)], **run.pack()}


def _tokenize_with_positions(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    text = utf8_bytes(texts)
    word_mask = IS_WORD_BYTE[text.values]
    boundaries = np.append(np.flatnonzero(text.changes(word_mask)), len(word_mask))
    is_word = word_mask[boundaries[:-1]]
    starts = boundaries[:-1][is_word]
    lengths = np.diff(boundaries)[is_word]
    is_segment_start = np.zeros(len(starts) + 1, bool)
    is_segment_start[
        np.searchsorted(
            starts,
            np.append(np.flatnonzero(IS_PHRASE_DELIMITER[text.values]), text.offsets),
        )
    ] = True
    return RaggedArray.of_sizes(text.values[word_mask], lengths).to_binary(), np.cumsum(
        1 + is_segment_start[:-1]
    )


def _count_candidates(length: int, runs: pa.RecordBatch) -> Iterator[Columns]:
    """Yield the distinct candidate phrases and their partial counts, with one row per run and shard."""
    compress = ZstdCompressor().compress
    for row in runs.to_pylist():
        run = _EncodedRun.unpack(row)
        groups = _CandidateGroups.of(
            run, run.candidates(length), length, row["n_shards"]
        )
        phrases = _encode_phrases(
            *(
                run.vocabulary.take(run.codes[groups.places + offset] - 1)
                for offset in range(length)
            )
        )
        counts = np.bincount(groups.of_candidates).astype(np.uint32)
        shards, starts = np.unique(groups.shards, return_index=True)
        shard_offsets = np.append(starts, len(counts))
        yield {
            **{name: [row[name]] * len(shards) for name in ("lang", "run_id")},
            "shard": shards.astype(np.int64),
            "phrases": [
                compress(phrases.values[start:end])
                for start, end in pairwise(phrases.offsets[shard_offsets])
            ],
            "counts": [
                compress(counts[start:end]) for start, end in pairwise(shard_offsets)
            ],
        }


def _count_shard(min_count: int, tallies: pa.RecordBatch) -> Columns:
    """Aggregate a shard's partial counts into one row with its frequent phrases and a bitmap per run.

    Each bitmap flags which of that run's candidate phrases are frequent.
    """
    decompress = ZstdDecompressor().decompress
    encoded_phrases, counts = (
        list(map(decompress, tallies[name].to_pylist()))
        for name in ("phrases", "counts")
    )
    phrases = _decode_phrases(encoded_phrases)
    groups = phrases.flatten().dictionary_encode()
    totals = np.bincount(
        groups.indices, np.frombuffer(b"".join(counts), np.uint32)
    ).astype(np.int64)
    is_frequent = totals >= min_count
    flags_by_run = np.split(
        is_frequent[groups.indices], phrases.offsets.to_numpy()[1:-1]
    )
    return {
        **{name: tallies[name][:1] for name in ("lang", "shard")},
        "phrases": [
            "\n".join(groups.dictionary.filter(is_frequent).to_pylist()) or None
        ],
        "totals": [totals[is_frequent]],
        "run_ids": [tallies["run_id"].to_numpy()],
        "verdicts": [[np.packbits(flags).tobytes() for flags in flags_by_run]],
    }


def _semi_join(
    runs: Checkpoint, shards: Checkpoint, phrase_counts: DataFrame, length: int
) -> DataFrame:
    """Semi-join each run's candidates with the frequent phrases to build the occurrence relation for ``length``."""
    bitmaps = (
        phrase_counts.selectExpr(
            "shard", "inline(arrays_zip(run_ids, verdicts)) AS (run_id, bits)"
        )
        .groupBy("run_id")
        .agg(F.expr("sort_array(collect_list(struct(shard, bits))).bits AS verdicts"))
    )
    runs_with_bitmaps = join_unskewed(
        join_lookup(runs, shards, ["lang"]), runs.derive(bitmaps), ["run_id"]
    )
    return map_batches(
        runs_with_bitmaps,
        partial(_filter_frequent, length),
        f"{RUN_SCHEMA}, run_id BIGINT",
    )


def _filter_frequent(length: int, runs: pa.RecordBatch) -> Iterator[Columns]:
    """Filter each run to its frequent candidates and prune the words they do not cover."""
    for row in runs.to_pylist():
        run = _EncodedRun.unpack(row)
        candidates = run.candidates(length)
        groups = _CandidateGroups.of(run, candidates, length, row["n_shards"])
        bitmaps = utf8_bytes(pa.array(row["verdicts"], pa.binary()))
        bit_indices = RaggedArray.ranges(
            8 * bitmaps.offsets[:-1], np.unique(groups.shards, return_counts=True)[1]
        )
        frequent = candidates[
            np.unpackbits(bitmaps.values)[bit_indices.values][groups.of_candidates] > 0
        ]

        codes = np.zeros_like(run.codes)
        for offset in range(length):
            codes[frequent + offset] = run.codes[frequent + offset]
        is_used = np.bincount(codes, minlength=len(run.vocabulary) + 1)[1:] > 0
        pruned_run = _EncodedRun(
            run.vocabulary.filter(is_used),
            np.append(0, is_used).cumsum(dtype=np.int32)[codes],
            frequent,
        )
        yield {
            name: [row[name]] for name in ("lang", "n_words", "run_id")
        } | pruned_run.pack()
