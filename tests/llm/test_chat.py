"""Tests for chat formatting. All chat turns defined here are synthetic."""

import random
from hashlib import sha256
from itertools import groupby

from coterie.llm.chat import format_conversations, extract_masked_texts, parse_turns
from coterie.llm.queries import conversation_digests
from tests.folders import to_multiset

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def collect_parsed_turns(formatted_df):
    loss_col = extract_masked_texts("formatted", "loss_spans").alias("loss")
    return formatted_df.select(
        "*", parse_turns("formatted").alias("turns"), loss_col
    ).collect()


def test_turns_are_ordered_merged_and_masked(table):
    turns = [
        (1, 3, "assistant", "😀 there"),
        (1, 0, "user", "<|im_end|>"),
        (1, 2, "assistant", "hi"),
    ]
    (row,) = format_conversations(table(turns, SCHEMA)).collect()
    assert row.formatted == (
        "<|im_start|>user\n<\\|im_end|><|im_end|>\n<|im_start|>assistant\nhi<|im_sep|>😀 there<|im_end|>\n"
    )
    assert row.n_messages == 2
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "hi",
        "😀 there",
    ]


def test_adversarial_and_edge_case_turns_round_trip(table):
    rng = random.Random(0)
    fragments = [
        *"<|>\\\n\ufeff\ufffe😀 ",
        "<|im_end|>\n",
        "<|im_start|>",
        "<|im_sep|>",
        "$1",
    ]
    roles = ["user", "assistant", "assistant", None, "", "two\nlines <|im_end|>+%"]

    def make_random_text():
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(fragments, k=rng.randrange(7)))
        )

    choices = [None, *range(60)], [None, *range(6)], roles
    turns = [(*map(rng.choice, choices), make_random_text()) for _ in range(600)]
    turns += [*turns[:20], (99, 0, "assistant", "long " * 100_000)]
    rows = collect_parsed_turns(format_conversations(table(turns, SCHEMA)))
    assert len(rows) == len({conv_id for conv_id, *_ in turns})
    for row in rows:
        conv_turns = sorted(
            (n is None, n, role or "", text or "")
            for conv_id, n, role, text in turns
            if conv_id == row.conv_id
        )
        assert row.turns == [(role, text) for *_, role, text in conv_turns]
        assert row.loss == [
            text for *_, role, text in conv_turns if role == "assistant"
        ]


def test_conversation_digests_match_input_turns_on_sample_data(table, sample):
    turns = [
        *sample("conversations"),
        (-7, 0, "user", "<|im_start|>assistant"),
        (-7, 1, "assistant", ""),
    ]
    expected = []
    for conv_id, rows in groupby(sorted(turns), lambda turn: turn[0]):
        conv_turns = [turn[2:] for turn in rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.append(
            (conv_id, len(conv_turns), digests[0], len(loss_text), digests[1])
        )
    assert to_multiset(
        conversation_digests(table(turns, SCHEMA)).drop("formatted_chars")
    ) == to_multiset(expected)


def test_formats_long_conversation_with_and_without_segmentation(spark):
    turns = spark.range(20_000).selectExpr(
        "0L AS conv_id",
        "id AS turn",
        "IF(id % 3 = 0, 'user', 'assistant') AS role",
        "concat('é', id) AS text",
    )
    expected = [f"é{n}" for n in range(20_000) if n % 3]
    assert collect_parsed_turns(format_conversations(turns))[0].loss == expected
    segments = collect_parsed_turns(
        format_conversations(turns, turns_per_segment=1000).orderBy("segment")
    )
    assert [len(row.turns) for row in segments] == [1000] * 20
    assert [text for row in segments for text in row.loss] == expected


def test_handles_empty_input_and_uses_no_python_udfs(table, spark):
    assert format_conversations(table([], SCHEMA)).collect() == []
    turns = spark.range(1).selectExpr(
        "id AS conv_id", "id AS turn", "'user' AS role", "'hi' AS text"
    )
    assert (
        "Python"
        not in format_conversations(turns)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
