"""Line-level corpus deduplication, covering exact duplicates and near duplicates within a small edit distance.

This uses a deletion-neighbourhood join (Bocek, Hunt and Stiller 2007). A line's *variants* are the strings produced by
deleting up to ``max_edits`` characters. Two lines match if they share a variant and need at most ``max_edits`` edits to
reach it, where two deletions at the same position count as one substitution. Each line is therefore compared only with
the earliest line for each variant, so a billion lines from one template cost no more than a billion unrelated lines.

A line has more variants than characters, so two prefilters prune most of them. Neither introduces false negatives.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import batched, combinations, product
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from coterie.functions.arithmetic import select_by_index, total
from coterie.llm.arrays import GOLDEN_GAMMA, RaggedArray, code_points, mix64
from coterie.llm.bloom import bloom_filter_join
from coterie.llm.frames import (
    ROW_STRUCT_COLUMN,
    Columns,
    materialized_lookup,
    map_batches,
    map_texts,
    make_struct_udf,
    restore_input_columns,
    sanitize_text,
    with_struct_fields,
    nest_input_columns,
)
from coterie.operators.joins import join_unskewed, join_lookup, union_by_name
from coterie.sources.checkpoints import Checkpoint, checkpoint

MAX_EDITS = 1

# Window size in characters. Variants are generated for either all positions in a window or none of them.
WINDOW = 16

VARIANTS_PER_BATCH = 100_000

# ``version`` is a hash of the text that distinguishes different texts with the same ID.
DOCUMENT_KEYS = ["doc_id", "version"]
LINE_KEYS = [*DOCUMENT_KEYS, "line_no"]
LINE_POSITION_EXPR = "struct(doc_id, version, line_no)"
LINE_SCHEMA = "doc_id BIGINT, version INT, line_no INT, high BIGINT, low BIGINT, segments ARRAY<BIGINT>"
VARIANT_SCHEMA = "doc_id BIGINT, version INT, line_no INT, variant BIGINT, n_dropped BIGINT, n_spare BIGINT"


def dedup_lines(docs: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Remove duplicate lines from each row's ``text`` and count them in ``n_exact_lines`` and ``n_near_lines``.

    Lines are split on line feeds, ordered by ``doc_id`` and position, and compared after whitespace normalization.
    A line is removed if any earlier line, retained or not, is identical or within ``max_edits`` code point insertions,
    deletions or substitutions. This applies to lines of any length, even a single character; only blank lines are
    always retained. For ``max_edits`` above 1, the cost per candidate line is O(length ** max_edits).

    All rows are returned. Null text stays null, and rows with a null ID are unchanged and do not affect other rows.
    Duplicate rows count as one document and get the same result. Different texts with the same ID are ordered by
    hash. Empty input produces empty output. Other columns are preserved, but the two count columns overwrite any
    existing columns with the same names.
    """
    if max_edits < 0:
        raise ValueError("the number of edits cannot be negative")
    keys = {"doc_id": F.col("doc_id").cast("long"), "version": F.hash("text")}
    texts = docs.select(
        *(key.alias(name) for name, key in keys.items()), sanitize_text().alias("text")
    ).dropna()
    line_hashes = map_texts(texts, partial(_hash_lines, max_edits), LINE_SCHEMA)
    lines = checkpoint(line_hashes, n_segments=total("size(segments)"))

    duplicate_hashes = (
        lines.frame.groupBy("high", "low")
        .agg(
            F.expr(f"min({LINE_POSITION_EXPR}) AS first"), F.expr("count(1) AS n_lines")
        )
        .where("n_lines > 1")
    )
    lines_with_first = materialized_lookup(
        lines, duplicate_hashes.drop("n_lines"), ["high", "low"], "left"
    )
    exact_duplicates = lines_with_first.where(
        f"first < {LINE_POSITION_EXPR}"
    ).selectExpr(*DOCUMENT_KEYS, "line_no AS exact")
    segments = lines_with_first.where(
        f"first IS NULL OR first = {LINE_POSITION_EXPR}"
    ).selectExpr(*LINE_KEYS, "explode(segments) AS segment")
    candidates = _find_candidate_lines(
        texts, lines.expand(segments, lines.totals["n_segments"])
    )
    near_duplicates = _near_copies(
        _with_candidate_windows(candidates, max_edits), max_edits
    ).selectExpr(*DOCUMENT_KEYS, "line_no AS near")

    removals = (
        union_by_name([exact_duplicates, near_duplicates])
        .groupBy(*DOCUMENT_KEYS)
        .agg(*(F.collect_set(name).alias(name) for name in ("exact", "near")))
    )
    text = F.col(ROW_STRUCT_COLUMN)["text"]
    return restore_input_columns(
        join_unskewed(
            nest_input_columns(docs, **keys),
            lines.derive(removals),
            DOCUMENT_KEYS,
            "left",
        ),
        text=F.when(F.isnull("exact"), text).otherwise(
            _remove_lines(text, F.concat("exact", "near"))
        ),
        n_exact_lines=F.expr("coalesce(array_size(exact), 0L)"),
        n_near_lines=F.expr("coalesce(array_size(near), 0L)"),
    )


def find_original_texts(deduplicated: DataFrame, originals: DataFrame) -> DataFrame:
    """Return checkpointed ``(doc_id, text)`` rows for the ``originals`` that had lines removed in ``deduplicated``.

    An original matches if it has the same ID as the deduplicated text, is longer, and contains that text's prefix.
    Null IDs and texts never match. If several deduplicated texts share an ID, only the shortest is used. A Bloom
    filter keeps most non-matching texts out of the shuffle.
    """
    deduplicated, originals = (
        df.selectExpr("bigint(doc_id) AS doc_id", "text").dropna()
        for df in (deduplicated, originals)
    )
    signature_expr = r"struct(octet_length(text) AS n_bytes, substring_index(left(text, 16), '\n', 1) AS opening) AS mark"
    shortened_docs = checkpoint(
        union_by_name(
            [
                deduplicated.selectExpr("doc_id", signature_expr),
                originals.selectExpr("doc_id", "octet_length(text) AS n_before"),
            ]
        )
        .groupBy("doc_id")
        .agg(F.expr("min(mark) AS mark"), F.expr("max(n_before) AS n_before"))
        .where("mark.n_bytes < n_before")
        .select("doc_id", "mark.*")
    )
    candidates = bloom_filter_join(originals, shortened_docs, ["doc_id"])
    matches = candidates.where(
        "octet_length(text) > n_bytes AND contains(text, opening)"
    )
    return checkpoint(matches.select("doc_id", "text")).frame


def within_edit_distance(line: str, other: str, max_edits: int) -> bool:
    """Check whether the edit distance is at most ``max_edits`` by recursively trying each edit at the first mismatch."""
    if max_edits == 0 or abs(len(line) - len(other)) > max_edits:
        return line == other
    prefix_len = len(commonprefix([line, other]))
    return any(
        within_edit_distance(
            line[prefix_len + a :], other[prefix_len + b :], max_edits - 1
        )
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def _hash_lines(max_edits: int, docs: pa.RecordBatch) -> Columns:
    """Compute a 128-bit hash (split into ``high`` and ``low``) and the segment hashes for each non-blank line."""
    line_metadata, digests, segments = [], [], []
    for row, text in enumerate(docs["text"].cast(pa.large_binary()).to_pylist()):
        for line_no, raw_line in enumerate(text.split(b"\n")):
            if line := b" ".join(raw_line.split()):
                segment_hashes = _hash_segments(line.decode(), max_edits)
                line_metadata += row, line_no, len(segment_hashes)
                digests.append(xxh3_128_digest(line))
                segments += segment_hashes
    row_indexes, line_numbers, segment_counts = (
        np.array(line_metadata, np.int32).reshape(-1, 3).T
    )
    high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
    return {
        **{name: docs[name].take(row_indexes) for name in DOCUMENT_KEYS},
        **{"line_no": line_numbers, "high": high, "low": low},
        "segments": RaggedArray.of_sizes(
            np.array(segments, np.uint64).view(np.int64), segment_counts
        ).to_lists(),
    }


def _hash_segments(line: str, max_edits: int) -> set[int]:
    return {
        xxh3_64_intdigest(line[span].encode(), segment_no)
        for segment_no, span in _segments(len(line), max_edits)
    }


@lru_cache(maxsize=4096)
def _segments(length: int, max_edits: int) -> list[tuple[int, slice]]:
    """Return numbered slices of a line such that any two lines within ``max_edits`` share at least one segment.

    The shorter line has ``max_edits + 1`` segments, so at least one is unedited (pigeonhole principle). The first and
    last segments are anchored to the ends of both lines, and any other is shifted by at most ``max_edits``.
    """
    segments = []
    # Round each width down to its four most significant bits so that lengths that may match usually share a width.
    widths = (
        max(shorter_length, 0) // (max_edits + 1)
        for shorter_length in (length, length - max_edits)
    )
    for width in {width & -(1 << max(width.bit_length() - 4, 0)) for width in widths}:
        inner_shifts = product(range(1, max_edits), range(-max_edits, max_edits + 1))
        starts = [
            (0, 0),
            (max_edits, length - width),
            *(
                (segment_no, segment_no * width + shift)
                for segment_no, shift in inner_shifts
            ),
        ]
        segments += [
            (segment_no, slice(start, start + width))
            for segment_no, start in starts
            if start >= 0
        ]
    return segments


def _duplicate_keys(keys: DataFrame) -> DataFrame:
    return keys.groupBy(*keys.columns).count().where("count > 1").drop("count")


def _find_candidate_lines(texts: DataFrame, segments: Checkpoint) -> Checkpoint:
    """First prefilter: fetch each ``line`` that shares a segment with another. Only these can be near duplicates."""
    shared_segments = join_lookup(
        segments,
        _duplicate_keys(segments.frame.select("segment")),
        ["segment"],
        "left_semi",
    )
    candidate_line_numbers = segments.derive(
        shared_segments.groupBy(*DOCUMENT_KEYS).agg(
            F.expr("collect_set(line_no) AS numbers")
        )
    )
    candidate_docs = bloom_filter_join(texts, candidate_line_numbers, DOCUMENT_KEYS)

    def select_lines(all_lines: Column) -> Column:
        return F.transform(
            "numbers",
            lambda line_no: F.struct(
                line_no.alias("line_no"), all_lines[line_no].alias("spaced")
            ),
        )

    def normalize_whitespace(lines: pa.Array) -> Columns:
        return {
            "line": [
                b" ".join(line.split())
                for line in lines.cast(pa.large_binary()).to_pylist()
            ]
        }

    raw_lines = candidate_docs.select(
        *DOCUMENT_KEYS, F.inline(_apply_to_lines(F.col("text"), select_lines))
    ).distinct()
    normalized_lines = with_struct_fields(
        raw_lines,
        make_struct_udf(texts.sparkSession, normalize_whitespace, "line STRING")(
            "spaced"
        ),
    )
    return candidate_line_numbers.derive(
        normalized_lines.drop("spaced"),
        n_windows=total(f"length(line) DIV {WINDOW} + 1"),
    )


def _with_candidate_windows(candidates: Checkpoint, max_edits: int) -> Checkpoint:
    """Second prefilter: add a ``windows`` column listing the windows of each line that may contain an edit.

    A single edit affects only one window, so a near duplicate must match the line outside that window. With multiple
    edits, every window is a candidate.
    """
    n_variants = total(f"pow({2 * WINDOW} * size(windows) + 1, {max_edits})")
    if max_edits != 1:
        all_windows = F.expr(f"sequence(0L, length(line) DIV {WINDOW})")
        return candidates.derive(
            candidates.frame.withColumn("windows", all_windows), n_variants=n_variants
        )
    masked_hash_udf = make_struct_udf(
        candidates.frame.sparkSession, _hash_around_windows, "rests ARRAY<BIGINT>"
    )
    masked_hashes = with_struct_fields(
        candidates.frame, masked_hash_udf("line")
    ).selectExpr(*LINE_KEYS, "posexplode(rests) AS (slot, rest)")
    sized_hashes = candidates.expand(masked_hashes, 2 * candidates.totals["n_windows"])
    shared_hashes = join_lookup(
        sized_hashes,
        _duplicate_keys(masked_hashes.select("rest")),
        ["rest"],
        "left_semi",
    )
    candidate_windows = candidates.derive(
        shared_hashes.groupBy(*LINE_KEYS).agg(
            F.expr("collect_set(slot DIV 2) AS windows")
        )
    )
    return candidates.derive(
        join_unskewed(candidates.frame, candidate_windows, LINE_KEYS),
        n_variants=n_variants,
    )


def _prefix_hashes(characters: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return prefix sums of (character, position) hashes. The difference of two sums is the hash of a substring."""
    prefix_sums = np.zeros(len(characters) + 1, np.uint64)
    np.cumsum(
        mix64(characters + (positions + 1).view(np.uint64) * GOLDEN_GAMMA),
        out=prefix_sums[1:],
    )
    return prefix_sums


def _hash_around_windows(lines: pa.Array) -> Columns:
    """For each window, hash the rest of the line twice: unchanged, and assuming one deletion inside the window."""
    characters = code_points(lines)
    windows = RaggedArray.ranges(
        np.zeros(len(lines), np.int64), characters.sizes // WINDOW + 1
    )
    line_starts = characters.offsets[windows.owners]
    line_ends = characters.offsets[windows.owners + 1]
    window_starts = line_starts + WINDOW * windows.values
    prefix_sums = [
        _prefix_hashes(characters.values, characters.positions - n_deleted)
        for n_deleted in (0, 1)
    ]
    masked_hashes = [
        (prefix_sums[0][window_starts] - prefix_sums[0][line_starts])
        + (
            shifted_sums[line_ends]
            - shifted_sums[np.minimum(window_starts + WINDOW + n_deleted, line_ends)]
        )
        + mix64(
            (windows.values << 32 | line_ends - line_starts - n_deleted).view(np.uint64)
        )
        for n_deleted, shifted_sums in enumerate(prefix_sums)
    ]
    return {
        "rests": RaggedArray(
            np.column_stack(masked_hashes).ravel().view(np.int64), 2 * windows.offsets
        ).to_lists()
    }


def _hash_variants(
    line: np.ndarray, positions: Sequence[int], max_edits: int
) -> Iterator[tuple[np.ndarray, int, int]]:
    """Yield ``(hashes, n_dropped, n_spare)`` for the variants of a line with deletions at the given ``positions``.

    Each deletion either drops its character or leaves a position marker. Matching markers in two lines represent a
    substitution. ``n_dropped`` counts the unmarked deletions, and ``n_spare`` is the remaining edit budget.
    """
    prefix_sums = [
        _prefix_hashes(line, np.arange(len(line)) - n_deleted)
        for n_deleted in range(max_edits + 1)
    ]
    for n_deleted in range(max_edits + 1):
        for batch in batched(combinations(positions, n_deleted), VARIANTS_PER_BATCH):
            hashes = np.full(len(batch), prefix_sums[n_deleted][-1])
            markers = []
            for n_before, deleted_positions in enumerate(np.array(batch, np.int64).T):
                hashes += (
                    prefix_sums[n_before][deleted_positions]
                    - prefix_sums[n_before + 1][deleted_positions + 1]
                )
                markers.append(
                    mix64((deleted_positions - n_before + 1).view(np.uint64))
                )
            for n_marked in range(n_deleted + 1):
                for selected_markers in combinations(markers, n_marked):
                    yield sum(
                        selected_markers, hashes
                    ), n_deleted - n_marked, max_edits - n_deleted


def _emit_variants(max_edits: int, lines: pa.RecordBatch) -> Iterator[Columns]:
    def to_columns(groups: list[tuple]) -> Columns:
        hashes, *metadata = zip(*groups, strict=True)
        n_dropped, n_spare, row_indexes = np.repeat(
            metadata, list(map(len, hashes)), axis=1
        )
        variants = {
            "variant": np.concatenate(hashes).view(np.int64),
            "n_dropped": n_dropped,
            "n_spare": n_spare,
        }
        return {name: lines[name].take(row_indexes) for name in LINE_KEYS} | variants

    characters = code_points(lines["line"])
    buffer = []
    n_buffered = 0
    for row, windows in enumerate(lines["windows"].to_pylist()):
        line = characters.item(row)
        positions = [
            pos
            for window in sorted(windows)
            for pos in range(len(line))[WINDOW * window :][:WINDOW]
        ]
        for group in _hash_variants(line, positions, max_edits):
            if n_buffered >= VARIANTS_PER_BATCH:
                yield to_columns(buffer)
                buffer, n_buffered = [], 0
            buffer.append((*group, row))
            n_buffered += len(group[0])
    yield to_columns(buffer)


def _near_copies(lines: Checkpoint, max_edits: int) -> DataFrame:
    """Return the lines within ``max_edits`` of an earlier line.

    For a shared variant, the earlier line's ``n_dropped`` must not exceed the later line's ``n_spare``.
    """
    variants = map_batches(
        lines.frame, partial(_emit_variants, max_edits), VARIANT_SCHEMA
    )
    first_cols = [f"first_{n_dropped}" for n_dropped in range(max_edits + 1)]
    first_occurrences = (
        variants.groupBy("variant")
        .agg(
            F.expr(f"max({LINE_POSITION_EXPR}) AS last"),
            *(
                F.expr(
                    f"min(IF(n_dropped <= {n}, {LINE_POSITION_EXPR}, NULL)) AS {name}"
                )
                for n, name in enumerate(first_cols)
            ),
        )
        .where(f"{first_cols[-1]} < last")
    )
    candidate_pairs = lines.derive(
        join_lookup(
            lines.expand(variants, int(lines.totals["n_variants"])),
            first_occurrences.drop("last"),
            ["variant"],
        )
        .selectExpr(
            *LINE_KEYS, f"{select_by_index('int(n_spare)', first_cols)} AS earlier"
        )
        .where(f"earlier < {LINE_POSITION_EXPR}")
        .distinct()
    )
    with_earlier_line = join_lookup(
        candidate_pairs,
        lines.select(f"{LINE_POSITION_EXPR} AS earlier", "line AS earlier_line"),
        ["earlier"],
    )

    def verify_pairs(current_lines: pa.Array, earlier_lines: pa.Array) -> Columns:
        return {
            "near": [
                within_edit_distance(a, b, max_edits)
                for a, b in zip(current_lines.to_pylist(), earlier_lines.to_pylist())
            ]
        }

    is_near_duplicate = make_struct_udf(
        variants.sparkSession, verify_pairs, "near BOOLEAN"
    )("line", "earlier_line")["near"]
    return join_unskewed(
        with_earlier_line, lines.select(*LINE_KEYS, "line"), LINE_KEYS
    ).where(is_near_duplicate)


def _apply_to_lines(text: Column, func) -> Column:
    """Apply ``func`` to the array of lines in ``text``, splitting only once however often ``func`` references it."""
    return F.transform(F.array(F.split(text, "\n")), func)[0]


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_line_numbers, lambda line_no: lines[line_no]), "\n"
        )

    return _apply_to_lines(text, join_remaining_lines)
