"""License notice detection using conditional compression.

A text block that contains a notice compresses better with that notice's template as the compression dictionary, even
if it is wrapped, commented out or slightly reworded. Templates are ranked by bytes saved. Compression cannot tell
version 2 from version 3 or detect a single added restriction, so candidates are then verified by word-level alignment.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coterie.llm import license_templates as wordings
from coterie.llm.frames import Columns, make_struct_udf, sanitize_text
from coterie.llm.license_templates import (
    CUE_PATTERN,
    DECISIVE_WORDS,
    TEMPLATES,
    Template,
)

# Characters of context included in a candidate block on each side of a cue match.
BLOCK_CONTEXT_SIZE = 300

# Maximum characters to search for a sentence boundary around a notice. If none is found, the limit is the boundary.
SENTENCE_CONTEXT_SIZE = 1000

# Maximum word count of a one-liner template. Its candidate windows start at its first word and span twice this limit.
ONE_LINER_WORDS = 16

# Minimum bytes saved for a template to be a candidate, as a fraction of the bytes it saves on its own core.
MIN_COMPRESSION_GAIN = 0.35

# Minimum fraction of a template's core words that must match to confirm a candidate.
MIN_AGREEMENT = 0.85

# Changes of up to this many words count as rewording and must not involve decisive words. Longer ones count as clauses.
REWORDING_WORDS = 3

# The fastest levels store literals uncompressed. Entropy coding would add noise to the savings on short notices.
COMPRESSION_PARAMS = dict(
    strategy=zstandard.STRATEGY_FAST,
    target_length=1,
    min_match=5,
    hash_log=12,
    window_log=16,
)

WORD_PATTERN = re.compile(r"[^\W_]+(?:(?<=\d)(?:\.\d+)+)?")
LIST_MARKER_PATTERN = re.compile(r"\d|[a-h]")
SENTENCE_END_PATTERN = re.compile(r"[.!?](?=\W|\Z)|\n[^\w\n]*\n")
CLAUSE_START_PATTERN = re.compile(
    rf"{SENTENCE_END_PATTERN.pattern}|;|\n[^\w\n]*(?=[A-Z][a-z]|SPDX)|(?i:{wordings.CONTRAST_PATTERN})"
)
NAME_SUFFIX_PATTERN = re.compile(r"-[^\W_]|\+")
NEGATION, QUALIFIER, SUBJECT = (
    re.compile(pattern, re.IGNORECASE)
    for pattern in (
        wordings.NEGATION_PATTERN,
        wordings.QUALIFIER_PATTERN,
        wordings.SUBJECT_PATTERN,
    )
)
DIFF_MARKERS = "[-%s-]", "{+%s+}"

FINDING_SCHEMA = "license STRING, start BIGINT, end BIGINT, saved_bytes BIGINT, agreement DOUBLE, differences STRING"

type Change = tuple[list[str], list[str]]


class Finding(NamedTuple):
    license: str
    start: int
    end: int
    saved_bytes: int
    agreement: float
    differences: str


class _Match(NamedTuple):
    """A confirmed template match, with its text offsets and the missing and added words of each change."""

    score: int
    template: int
    start: int
    end: int
    saved_bytes: int
    n_agreeing: int
    changes: list[Change]


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, cues: str = CUE_PATTERN
) -> DataFrame:
    """Return ``(doc_id, license, start, end, saved_bytes, agreement, differences)`` for each license notice.

    The entire ``text`` is searched. ``start`` and ``end`` (exclusive) are zero-based code point offsets.
    ``differences`` is a word diff against the full template, marked as ``[-missing-]`` and ``{+added+}``. It includes
    omitted paragraphs, inserted clauses and qualifying clauses directly after the notice. Only an exact match has an
    empty diff and an ``agreement`` of 1. Case, punctuation, line breaks and list numbering are ignored. Negated
    notices are not reported, nor are license names that are only a prefix of a longer name. ``cues`` is a regular
    expression that should match at least once every few lines of every template.

    A row without a notice, including one with null text, produces one row with null finding columns. Empty input
    produces no rows. Duplicate rows and null IDs are scanned normally, and extra columns are ignored. When notices
    overlap, the highest alignment score is reported, with ties going to the shorter template, then the earlier one.
    """
    schema = f"findings ARRAY<STRUCT<{FINDING_SCHEMA}>>"
    scan_udf = make_struct_udf(
        docs.sparkSession, partial(_scan_batch, tuple(templates), cues), schema
    )
    return docs.select("doc_id", F.inline_outer(scan_udf(sanitize_text())["findings"]))


def _scan_batch(templates: tuple[Template, ...], cues: str, texts: pa.Array) -> Columns:
    scanner = _get_scanner(templates, cues)
    findings = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(pc.match_substring_regex(texts, cues, ignore_case=True)):
        findings[row] = scanner.scan(texts[row].as_py())
    return {"findings": findings}


class Scanner:
    """License scanner with one compressor per template, each using the template's words as its raw dictionary."""

    def __init__(
        self, templates: Sequence[Template] = TEMPLATES, cues: str = CUE_PATTERN
    ):
        self.templates = templates
        self._cue = re.compile(cues, re.IGNORECASE)
        self._words = [_words(template.text) for template in templates]
        self._cores = [_words(template.core) for template in templates]
        self._plain = _build_compressor([])
        self._primed = list(map(_build_compressor, self._words))
        self._own_savings = [
            self.savings(core, [index])[0] for index, core in enumerate(self._cores)
        ]
        self._window = 2 * max(map(len, self._words), default=1)
        self._passages = []
        self._one_liners = defaultdict(list)
        for index, words in enumerate(self._words):
            (
                self._passages
                if len(words) > ONE_LINER_WORDS
                else self._one_liners[words[0]]
            ).append(index)

    def scan(self, text: str) -> list[Finding]:
        matches = [
            match
            for start, end in self.blocks(text)
            for match in self._scan_block(text, start, end)
        ]
        limits = [*(match.start for match in matches[1:]), len(text)]
        return [
            self._finding(text, match, limit) for match, limit in zip(matches, limits)
        ]

    def savings(self, words: Sequence[str], indexes: Sequence[int]) -> list[int]:
        """Return the bytes saved by compressing ``words`` with each given template as the dictionary."""
        block = _encode_for_compression(words)
        baseline_size = len(self._plain.compress(block))
        return [
            baseline_size - len(self._primed[index].compress(block))
            for index in indexes
        ]

    def blocks(self, text: str) -> list[list[int]]:
        """Return the ``[start, end]`` ranges around cue matches, merging any that overlap."""
        blocks = []
        for cue in self._cue.finditer(text):
            if not blocks or cue.start() - BLOCK_CONTEXT_SIZE > blocks[-1][1]:
                blocks.append([max(0, cue.start() - BLOCK_CONTEXT_SIZE), 0])
            blocks[-1][1] = cue.end() + BLOCK_CONTEXT_SIZE
        return blocks

    def winners(self, words: list[str]) -> Iterator[tuple[slice, int, int]]:
        """Yield ``(word window, template index, bytes saved)`` for candidates that meet the minimum compression gain.

        For passage templates, long blocks are scanned in sliding windows that overlap by twice the longest template.
        """
        offsets = range(0, max(1, len(words) - self._window), self._window)
        candidates = [
            (slice(pos, pos + 2 * self._window), self._passages) for pos in offsets
        ]
        one_liner_starts = (
            (pos, self._one_liners[word])
            for pos, word in enumerate(words)
            if word in self._one_liners
        )
        candidates += [
            (slice(pos, pos + 2 * ONE_LINER_WORDS), indexes)
            for pos, indexes in one_liner_starts
        ]
        for window, indexes in candidates:
            for saved_bytes, index in sorted(
                zip(self.savings(words[window], indexes), indexes, strict=True),
                reverse=True,
            ):
                if saved_bytes >= MIN_COMPRESSION_GAIN * self._own_savings[index]:
                    yield window, index, saved_bytes

    def _scan_block(self, text: str, start: int, end: int) -> list[_Match]:
        """Return a block's confirmed matches in text order, resolving overlaps in favor of the best match."""
        tokens = list(WORD_PATTERN.finditer(text, start, end))
        words = [token[0].lower() for token in tokens]
        confirmed = []
        for window, index, saved_bytes in self.winners(words):
            for score, pairs in _find_alignments(
                self._words[index], self._cores[index], words[window]
            ):
                match_start = tokens[window.start + pairs[0][1]].start()
                match_end = tokens[window.start + pairs[-1][1]].end()
                changes = self._changes(index, words[window], pairs)
                if changes is not None and _is_valid_match(
                    text, match_start, match_end, self._is_tag(index)
                ):
                    confirmed.append(
                        _Match(
                            score,
                            index,
                            match_start,
                            match_end,
                            saved_bytes,
                            len(pairs),
                            changes,
                        )
                    )

        covered_mask = np.zeros(end - start, bool)
        selected = []
        for match in sorted(
            confirmed,
            key=lambda m: (-m.score, len(self._words[m.template]), m.template, m.start),
        ):
            if not (
                span_mask := covered_mask[match.start - start : match.end - start]
            ).any():
                span_mask[:] = True
                selected.append(match)
        return sorted(selected, key=lambda match: match.start)

    def _is_tag(self, index: int) -> bool:
        return (
            len(self._words[index]) <= ONE_LINER_WORDS
            and ":" in self.templates[index].core
        )

    def _changes(
        self, index: int, words: list[str], pairs: list[tuple[int, int]]
    ) -> list[Change] | None:
        """Return an alignment's word diff, or None if too much of the core or a decisive word in it differs."""
        template = self._words[index]
        n_core = len(self._cores[index])
        is_one_liner = len(template) <= ONE_LINER_WORDS
        if sum(
            template_pos < n_core for template_pos, _ in pairs
        ) < MIN_AGREEMENT * n_core or (is_one_liner and pairs[0][0] > 0):
            return None
        changes = []
        sentinels = (-1, pairs[0][1] - 1), (len(template), pairs[-1][1] + 1)
        for (template_pos, word_pos), (next_template_pos, next_word_pos) in pairwise(
            [sentinels[0], *pairs, sentinels[1]]
        ):
            missing, added = (
                template[template_pos + 1 : next_template_pos],
                words[word_pos + 1 : next_word_pos],
            )
            if (
                not is_one_liner
                and not missing
                and len(added) == 1
                and LIST_MARKER_PATTERN.fullmatch(added[0])
            ):
                continue
            missing_core = template[template_pos + 1 : min(next_template_pos, n_core)]
            if is_one_liner or (
                template_pos + 1 < n_core
                and max(len(missing_core), len(added)) <= REWORDING_WORDS
            ):
                ends_with_digit = (
                    word[-1].isdigit() for word in missing_core + added * is_one_liner
                )
                if any(ends_with_digit) or not DECISIVE_WORDS.isdisjoint(
                    missing_core + added
                ):
                    return None
            changes.append((missing, added))
        return changes

    def _finding(self, text: str, match: _Match, limit: int) -> Finding:
        end = _find_qualifying_clauses_end(text, match.end, limit)
        changes = [*match.changes, ([], _words(text[match.end : end]))]
        n_changed = sum(max(map(len, change)) for change in changes)
        diff_parts = (
            marker % " ".join(words)
            for change in changes
            for marker, words in zip(DIFF_MARKERS, change)
            if words
        )
        agreement = match.n_agreeing / (match.n_agreeing + n_changed)
        license_id = self.templates[match.template].license
        return Finding(
            license_id,
            match.start,
            end,
            match.saved_bytes,
            agreement,
            " ".join(diff_parts),
        )


_get_scanner = lru_cache(maxsize=1)(Scanner)


def align(
    template: Sequence[str], words: Sequence[str]
) -> tuple[int, list[tuple[int, int]]]:
    """Return the score and matching word positions of the best local alignment (Smith and Waterman 1981).

    Each matching word scores 2, and each missing or added word between matches has a gap penalty of 1.
    """
    positions_by_word = defaultdict(list)
    for pos, word in enumerate(words):
        positions_by_word[word].append(pos)
    scores = np.zeros((len(template) + 1, len(words) + 1), np.int64)
    gap_penalties = np.arange(len(words) + 1)
    for row, word in enumerate(template):
        row_scores = np.maximum(scores[row] - 1, 0)
        match_positions = np.array(positions_by_word[word], np.int64)
        row_scores[match_positions + 1] = np.maximum(
            row_scores[match_positions + 1], scores[row, match_positions] + 2
        )
        scores[row + 1] = (
            np.maximum.accumulate(row_scores + gap_penalties) - gap_penalties
        )

    row, column = divmod(int(scores.argmax()), len(gap_penalties))
    best_score, pairs = int(scores[row, column]), []
    while score := scores[row, column]:
        if (
            template[row - 1] == words[column - 1]
            and score == scores[row - 1, column - 1] + 2
        ):
            row, column = row - 1, column - 1
            pairs.append((row, column))
        elif score == scores[row - 1, column] - 1:
            row -= 1
        else:
            column -= 1
    return best_score, pairs[::-1]


def _find_alignments(
    template: list[str], core: list[str], words: list[str]
) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Yield the best alignment, then repeat on each side of it while the score is at least the core word count."""
    pending_ranges = [(0, len(words))]
    while pending_ranges:
        start, end = pending_ranges.pop()
        if sum(map(set(words[start:end]).__contains__, core)) < MIN_AGREEMENT * len(
            core
        ):
            continue
        score, pairs = align(template, words[start:end])
        if score >= len(core):
            yield score, [
                (template_pos, start + word_pos) for template_pos, word_pos in pairs
            ]
            pending_ranges += [
                (start, start + pairs[0][1]),
                (start + pairs[-1][1] + 1, end),
            ]


def _is_valid_match(text: str, start: int, end: int, is_tag: bool) -> bool:
    """Check that a match is not negated, is not a prefix of a longer name, and contains a colon if it is a tag."""
    context_start = max(0, start - SENTENCE_CONTEXT_SIZE)
    # Search slightly past the start of the match, since a capital letter there may begin the sentence.
    clause_starts = (
        boundary.end()
        for boundary in CLAUSE_START_PATTERN.finditer(text, context_start, start + 4)
    )
    negation = NEGATION.search(
        text,
        max((pos for pos in clause_starts if pos <= start), default=context_start),
        start,
    )
    return (
        not negation
        and not NAME_SUFFIX_PATTERN.match(text, end)
        and (not is_tag or ":" in text[start:end])
    )


def _find_qualifying_clauses_end(text: str, end: int, limit: int) -> int:
    """Extend a notice's ``end`` offset over any qualifying clauses, up to the next notice at ``limit``."""
    while first_word := WORD_PATTERN.search(
        text, end, min(limit, end + SENTENCE_CONTEXT_SIZE)
    ):
        search_end = min(limit, first_word.start() + SENTENCE_CONTEXT_SIZE)
        sentence_end = SENTENCE_END_PATTERN.search(text, first_word.start(), search_end)
        clause = text[
            first_word.start() : sentence_end.start() if sentence_end else search_end
        ]
        is_new_sentence = "\n" in text[
            end : first_word.start()
        ] or SENTENCE_END_PATTERN.search(text, end, first_word.start())
        if not QUALIFIER.search(clause) or (
            is_new_sentence and not SUBJECT.search(clause)
        ):
            break
        end = first_word.start() + len(clause.rstrip())
    return end


def _words(text: str) -> list[str]:
    return [word.lower() for word in WORD_PATTERN.findall(text)]


def _encode_for_compression(words: Sequence[str]) -> bytes:
    """Encode words as padded compressor input.

    Zstandard finds no matches in the last bytes of its input, and stores a block uncompressed unless compression
    saves a minimum number of bytes. Appending compressible padding avoids both problems.
    """
    return f" {' '.join(words)} ".encode() + bytes(128)


def _build_compressor(template: Sequence[str]) -> zstandard.ZstdCompressor:
    content = (
        bytes(range(1, 9)) + f" {' '.join(template)} ".encode() + bytes(range(1, 17))
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    parameters = zstandard.ZstdCompressionParameters(**COMPRESSION_PARAMS)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
