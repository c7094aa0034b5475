from functools import partial
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from coterie.llm.quality import MIN_WORDS
from tests.folders import to_multiset
from tests.llm import brute_force as brute
from tests.llm.corpora import (
    make_document,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    words,
)


@pytest.fixture
def run_stages(spark, table, tmp_path):
    def run(rows):
        table(rows).write.parquet(str(tmp_path / "documents.parquet"))
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages"))
        tables = [
            pq.read_table(tmp_path / "stages" / name)
            for name, _ in corpus_pipeline.STAGES
        ]
        assert all(
            stage.column_names == corpus_pipeline.DOCUMENT_COLUMNS
            for stage in tables[:-1]
        )
        return [[tuple(row.values()) for row in stage.to_pylist()] for stage in tables]

    return run


def ids(rows):
    return {row[0] for row in rows}


def test_each_stage_processes_previous_stage_output(run_stages):
    footer = generate_text(500, 12)
    article = generate_text(501, 600, line_words=600)
    clean_docs = [
        make_document(n, f"{generate_text(n)}\n{footer}", source=f"s{n % 3}")
        for n in range(40)
    ]
    # Synthetic text, deliberately corrupted.
    corrupted_doc = make_document(50, generate_text(50).replace(" ", "### "))
    duplicates = [
        make_document(51, clean_docs[0][1]),
        make_document(52, article),
        make_document(53, replace_random_words(article, 0, 3)),
    ]
    # Line deduplication removes the lines each near-duplicate shares with its original, leaving the two dissimilar.
    originals = [
        make_document(60 + n, generate_text(600 + n, 800), source=f"s{n % 3}")
        for n in range(5)
    ]
    duplicates += [
        make_document(70 + n, replace_random_words(original[1], n, 9))
        for n, original in enumerate(originals)
    ]
    short_after_dedup = make_document(
        80, f"{generate_text(1)}\n{generate_text(80, 49)}"
    )
    filtered, line_deduped, near_deduped, mixed, tokenized = run_stages(
        [
            *clean_docs,
            corrupted_doc,
            *originals,
            *duplicates,
            short_after_dedup,
            *make_edge_case_documents(),
        ]
    )

    assert ids([*clean_docs, *originals, *duplicates, short_after_dedup]) <= ids(
        filtered
    ) and ids(filtered).isdisjoint([50, 9001, 9002, 9003, 9004])
    expected_deduped = [
        (doc_id, text, len(text)) for doc_id, text, *_ in brute.dedup_lines(filtered)
    ]
    assert to_multiset((row[0], row[1], row[4]) for row in line_deduped) == to_multiset(
        row for row in expected_deduped if len(words(row[1])) >= MIN_WORDS
    )
    assert (
        ids(filtered) - ids(line_deduped) == {51, 80}
        and sum(footer in row[1] for row in line_deduped) == 1
    )
    assert {
        row[0] for row in brute.near_duplicate_groups(line_deduped, 5) if not row[-1]
    } == {53}
    assert ids(line_deduped) - ids(near_deduped) == {53, *range(70, 75)}
    assert set(mixed) <= set(near_deduped) and max(to_multiset(mixed).values()) == 3
    digests = to_multiset(
        (doc_id, sha256(text.encode()).hexdigest()) for doc_id, text, *_ in mixed
    )
    assert to_multiset((row[0], row[-1]) for row in tokenized) == digests


def test_empty_input_produces_empty_stages(run_stages):
    assert run_stages([]) == [[]] * 5


@pytest.mark.parametrize("shingle_words", [5, 2])
def test_near_dedup_removes_only_near_duplicates_from_sample(
    spark, sample_dir, tmp_path, shingle_words
):
    near_dedup = "near_dedup", partial(
        corpus_pipeline.keep_one_of_each_group, shingle_words=shingle_words
    )
    near_deduped = corpus_pipeline.run(
        spark, sample_dir, str(tmp_path), [*corpus_pipeline.STAGES[:2], near_dedup]
    ).collect()
    filtered, line_deduped = (
        spark.read.parquet(str(tmp_path / name)).collect()
        for name, _ in corpus_pipeline.STAGES[:2]
    )
    originals = [row for row in filtered if row.doc_id in ids(line_deduped)]
    assert ids(near_deduped) == {
        row[0]
        for row in brute.near_duplicate_groups(
            list({*originals, *line_deduped}), shingle_words
        )
        if row[-1]
    }
    assert (
        len(near_deduped) < len(line_deduped)
        and min(len(words(row.text)) for row in near_deduped) >= MIN_WORDS
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_downstream_stages_handle_unfiltered_edge_cases(
    spark, table, tmp_path, name, stage
):
    table(make_edge_case_documents()).write.parquet(str(tmp_path / "documents.parquet"))
    rows = stage(spark, table(make_edge_case_documents()), str(tmp_path)).collect()
    assert ids(rows) <= ids(make_edge_case_documents())
    # Source mixing includes the two small sources in full.
    assert (
        {-(2**63), 9007} if name == "source_mixing" else {None, 9001, 9002, 9003}
    ) <= ids(rows)
