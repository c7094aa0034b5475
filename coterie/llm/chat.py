"""Format conversations as training text with a loss mask, using only native Spark expressions.

A message consists of ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. Adjacent turns with the
same role are merged into one message, separated by ``<|im_sep|>``. Text is escaped by adding a backslash wherever
``<`` and ``|`` are separated by zero or more backslashes, which prevents marker injection and lets every turn be
parsed back.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coterie.llm.frames import sanitize_text

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"

# Appending to an array copies it, so prefix sums are computed in blocks of this size.
PREFIX_SUM_BLOCK_SIZE = 128


def format_conversations(
    turns: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_segment: int | None = None,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as ``(conv_id, n_messages, formatted, loss_spans)``.

    ``loss_spans`` holds the ``start`` and exclusive ``end``, as zero-based code point offsets, of each turn whose role
    is in ``trained_roles``. Other input columns are ignored.

    Each output row holds a whole conversation. If conversations are too long for one row, set ``turns_per_segment``:
    each range of that many turn numbers then becomes a separate row, identified by ``segment``, that can be formatted
    in parallel with the others.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by role and text.
    Duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Empty input returns
    no rows.
    """
    group_keys = [F.col("conv_id")]
    if turns_per_segment is not None:
        group_keys.append(F.expr(f"turn DIV {int(turns_per_segment)} AS segment"))
    turn = F.struct(
        F.isnull("turn"),
        "turn",
        *(sanitize_text(name).alias(name) for name in ("role", "text")),
    )
    conversations = turns.groupBy(*group_keys).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    # Wrapping each array in a generator (explode) stops Spark from recomputing it at every reference in the next step.
    messages = conversations.withColumn(
        "messages", F.explode(F.array(_merge_adjacent_turns(F.col("turns"))))
    )
    parts = messages.withColumn(
        "pieces",
        F.explode(F.array(_build_output_parts(F.col("messages"), trained_roles))),
    )
    return parts.select(
        *conversations.columns[:-1],
        F.size("messages").cast("long").alias("n_messages"),
        F.array_join("pieces.text", "").alias("formatted"),
        _loss_spans(F.col("pieces")).alias("loss_spans"),
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted conversation back into an array of ``(role, text)`` structs."""

    def parse_message(message: Column) -> Column:
        header = F.substring_index(message, "\n", 1)
        texts = F.split(F.substr(message, F.length(header) + 2), re.escape(SEPARATOR))
        role = F.url_decode(F.substr(header, F.lit(len(START) + 1)))
        return _let(
            role,
            lambda r: F.transform(
                texts, lambda t: F.struct(r.alias("role"), unescape(t).alias("text"))
            ),
        )

    messages = F.filter(
        F.split(formatted, re.escape(END)), lambda message: message != ""
    )
    return F.flatten(F.transform(messages, parse_message))


def extract_masked_texts(formatted: Column | str, spans: Column | str) -> Column:
    """Return the unescaped text covered by each span of a loss mask."""

    # UTF-32 uses four bytes per code point, so a span can be sliced without scanning the preceding text.
    def slice_span(utf32: Column, span: Column) -> Column:
        return F.decode(
            F.substring(
                utf32, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
            ),
            "UTF-32",
        )

    # A leading U+FEFF would be read as a byte order mark, so decode from one character before the span, then drop it.
    def extract_text(utf32: Column, span: Column) -> Column:
        return unescape(
            F.substr(
                slice_span(utf32, span.withField("start", span["start"] - 1)), F.lit(2)
            )
        )

    return _let(
        F.encode(formatted, "UTF-32"),
        lambda utf32: F.transform(spans, lambda span: extract_text(utf32, span)),
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge each run of adjacent turns with the same role into a ``(role, texts)`` struct."""
    indices = F.sequence(F.lit(0), F.size(turns))
    boundaries = F.filter(
        indices,
        lambda i: ~F.get(turns, i)["role"].eqNullSafe(F.get(turns, i - 1)["role"]),
    )

    def build_message(start: Column, end: Column) -> Column:
        texts = F.transform(F.sequence(start, end - 1), lambda i: turns[i]["text"])
        return F.struct(turns[start]["role"].alias("role"), texts.alias("texts"))

    return _let(
        boundaries,
        lambda b: F.zip_with(
            F.slice(b, 1, F.size(b) - 1), F.slice(b, 2, F.size(b)), build_message
        ),
    )


def _build_output_parts(messages: Column, trained_roles: Sequence[str]) -> Column:
    """Return the markers and escaped texts in output order, as ``(text, trained)`` structs."""

    def make_part(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    def format_message(message: Column) -> Column:
        header = F.concat(F.lit(START), F.url_encode(message["role"]), F.lit("\n"))

        def format_turn(text: Column, index: Column) -> Column:
            marker = F.when(index == 0, header).otherwise(SEPARATOR)
            return F.array(
                make_part(marker, F.lit(False)),
                make_part(escape(text), message["role"].isin(*trained_roles)),
            )

        return F.array_append(
            F.flatten(F.transform(message["texts"], format_turn)),
            make_part(F.lit(END), F.lit(False)),
        )

    return F.flatten(F.transform(messages, format_message))


def _loss_spans(parts: Column) -> Column:
    def make_span(part: Column, end: Column) -> Column:
        return F.when(
            part["trained"],
            F.struct((end - F.length(part["text"])).alias("start"), end.alias("end")),
        )

    end_offsets = _let(
        F.transform(parts, lambda part: F.length(part["text"])), _running_totals
    )
    return F.array_compact(F.zip_with(parts, end_offsets, make_span))


def _running_totals(numbers: Column) -> Column:
    def append_block(blocks: Column, start: Column) -> Column:
        indices = F.sequence(
            start, F.least(start + PREFIX_SUM_BLOCK_SIZE, F.size(numbers)) - 1
        )
        carry = F.array(
            F.coalesce(
                F.try_element_at(F.try_element_at(blocks, F.lit(-1)), F.lit(-1)),
                F.lit(0),
            )
        )
        sums = F.aggregate(
            indices,
            carry,
            lambda acc, i: F.array_append(acc, F.element_at(acc, -1) + numbers[i]),
        )
        return F.array_append(blocks, F.slice(sums, 2, PREFIX_SUM_BLOCK_SIZE))

    block_starts = F.sequence(
        F.lit(0), F.size(numbers) - 1, F.lit(PREFIX_SUM_BLOCK_SIZE)
    )
    return F.flatten(
        F.aggregate(block_starts, F.array().cast("array<array<int>>"), append_block)
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once."""
    return F.transform(F.array(value), func)[0]
