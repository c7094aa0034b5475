import random

import pytest

from coterie.llm import lines as line_dedup
from coterie.llm.lines import dedup_lines, find_original_texts
from coterie.llm.queries import deduplicated_lines
from tests.folders import to_multiset
from tests.llm import brute_force as brute
from tests.llm.corpora import make_document, make_edge_case_documents, generate_text

RESULT_COLUMNS = ["doc_id", "text", "n_exact_lines", "n_near_lines"]


def make_near_duplicate_line_documents(lengths, n_lines):
    """Generate near-duplicate lines for each length and distribute a sample of them across 20 documents."""
    rng, lines = random.Random(0), []
    for length in lengths:
        chars = rng.choices("aab中😀 ", k=length)
        for _ in range(12):
            position = rng.choice(
                [0, len(chars), *rng.choices(range(len(chars) + 1), k=4)]
            )
            chars[position : position + rng.randint(0, 1)] = rng.choices(
                "ab中😀\x00", k=rng.randint(0, 1)
            )
            lines.append("".join(chars))
    lines = rng.sample(lines, n_lines)
    return [make_document(n, "\n".join(lines[n::20])) for n in range(20)]


def test_sample_matches_brute_force(spark, sample_dir, sample):
    assert to_multiset(deduplicated_lines(spark, sample_dir)) == to_multiset(
        brute.dedup_lines(sample("documents"))
    )


def test_deduplicates_each_edit_type_in_short_and_long_lines(table):
    original_lines = [
        "Copyright 2023 Acme Inc. All rights reserved",
        "这是一个没有空格的很长的句子",
        "Page 1",
    ]
    duplicate_lines = [
        "Copyright 2024 Acme Inc. All rights reserved",
        "",
        "这是一个没有空格的很长句子",
        "Page 12",
        " Page \t1\r",
        "",
    ]
    distinct_lines = ["Copyright 2032 Acme Inc. All rights reserved", "Pages 2"]
    docs = [
        make_document(2, "\n".join(duplicate_lines + distinct_lines)),
        make_document(1, "\n".join([*original_lines, "", original_lines[0]])),
    ]
    result_df = dedup_lines(table(docs))
    assert result_df.columns == [*table(docs).columns, "n_exact_lines", "n_near_lines"]
    expected = [
        (1, "\n".join([*original_lines, ""]), 1, 0, "extra"),
        (2, "\n".join(["", "", *distinct_lines]), 1, 3, "extra"),
    ]
    assert to_multiset(result_df.select(*RESULT_COLUMNS, "version")) == to_multiset(
        expected
    )


def test_edge_cases_and_near_duplicate_lines_of_varying_length_match_brute_force(
    table, any_size
):
    docs = [
        *make_near_duplicate_line_documents(range(1, 75), 600),
        *make_edge_case_documents(),
    ]
    docs.append(make_document(9100, "x" * 123_456 + "y" + "x" * 176_544))
    expected = brute.dedup_lines(docs)
    assert expected[-1] == (9100, "", 0, 1) and to_multiset(
        dedup_lines(table(docs)).select(RESULT_COLUMNS)
    ) == to_multiset(expected)


@pytest.mark.parametrize("max_edits", [0, 2, 3])
def test_non_default_max_edits_matches_brute_force(table, max_edits):
    docs = make_near_duplicate_line_documents(range(1, 64 - 14 * max_edits), 100)
    assert to_multiset(
        dedup_lines(table(docs), max_edits).select(RESULT_COLUMNS)
    ) == to_multiset(brute.dedup_lines(docs, max_edits))


def test_variants_are_generated_only_for_windows_where_long_lines_differ(
    table, monkeypatch
):
    windows = []
    original_near_copies = line_dedup._near_copies

    def spy_near_copies(lines, max_edits):
        windows.extend(lines.frame.select("doc_id", "windows").collect())
        return original_near_copies(lines, max_edits)

    monkeypatch.setattr(line_dedup, "_near_copies", spy_near_copies)
    line = generate_text(0, 2000, line_words=2000)
    texts = [
        line,
        f"{line[:1000]}#{line[1001:]}",
        f"{line[:-100]}#{line[-99:-1]}#",
        generate_text(1, 2000, line_words=2000),
    ]
    result_df = dedup_lines(
        table([make_document(n, text) for n, text in enumerate(texts)])
    ).where("n_near_lines > 0")
    assert result_df.select("doc_id").collect() == [(1,)] and sorted(windows) == [
        (0, [1000 // 16]),
        (1, [1000 // 16]),
    ]


def test_templated_line_in_every_document_is_kept_once(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "concat('you are visitor ', id, ' of our own page') AS text"
    )
    assert dedup_lines(docs_df).where("text <> ''").select("doc_id").collect() == [(0,)]


def test_finds_originals_only_for_texts_with_removed_lines(table):
    original_docs = [
        make_document(n, "first line\nsecond line") for n in (1, 2, 3, 4, None)
    ]
    deduped_docs = [
        make_document(1, "second line"),
        original_docs[1],
        make_document(3, "unrelated"),
        make_document(4, None),
        make_document(None, ""),
    ]
    assert find_original_texts(table(deduped_docs), table(original_docs)).collect() == [
        original_docs[0][:2]
    ]


def test_empty_input(table):
    assert dedup_lines(table([])).collect() == []
