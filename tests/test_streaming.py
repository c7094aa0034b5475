"""Jobs must be idempotent: Spark replays a batch after a crash between the table commit and its own commit."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from coterie.queries import feeds
from coterie.sources.tables import CHANGE_SCHEMA, read_table, create_report_df
from coterie.sources.versioned import VersionedTable
from coterie.streaming.changes import DailyCutChanges, StreamingDegrees, StreamingEdges
from coterie.streaming.ingest import EdgeLineIngest
from coterie.streaming.job import backfill
from coterie.streaming.solutions import StreamingMatching, StreamingPivotLabels
from tests import brute_force as brute
from tests.folders import to_multiset


@pytest.fixture
def run_with_crashes(spark, odd_folder, tmp_path, monkeypatch):
    """Run a job over three batches, crashing after each commit in the second, and return each attempt's result."""
    original_commit = VersionedTable._commit

    def commit_then_crash(table, parts, notes):
        original_commit(table, parts, notes)
        if notes.get("batch_id") == 1:
            raise RuntimeError("planned crash")

    monkeypatch.setattr(VersionedTable, "_commit", commit_then_crash)

    def run_job(job_class, feed_name, *table_names):
        feed_df, *static_dfs = (
            read_table(spark, odd_folder.path, name)
            for name in (feed_name, *table_names)
        )
        feed_df.repartition(3).write.parquet(str(tmp_path / "feed"))
        stream = (
            spark.readStream.schema(feed_df.schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(str(tmp_path / "feed"))
        )
        results = []
        for _ in range(3):
            job = job_class(spark, str(tmp_path / "job"), *static_dfs)
            try:
                job.catch_up(stream)
            except StreamingQueryException as error:
                assert "planned crash" in str(error)
                results.append(to_multiset(job.result()))
            else:
                assert results
                return [*results, to_multiset(job.result())]
        pytest.fail("a committed batch was committed again")

    return run_job


@pytest.mark.parametrize(
    ("job_class", "tables", "statement"),
    [
        (
            StreamingEdges,
            ["edge_changes", "friend_edges"],
            feeds.STREAM_EDGE_TABLE_UPSERT_SQL,
        ),
        (
            StreamingDegrees,
            ["edge_changes", "friend_edges"],
            feeds.STREAM_LIVE_DEGREES_SQL,
        ),
        (
            DailyCutChanges,
            ["edge_changes", "friend_clusters"],
            feeds.STREAM_DAILY_CUT_CHANGES_SQL,
        ),
        (StreamingPivotLabels, ["follow_edges"], feeds.STREAM_PIVOT_LABELS_SQL),
    ],
    ids=["edges", "degrees", "daily cuts", "pivot labels"],
)
def test_batch_replay_is_idempotent(
    run_with_crashes, odd_folder, job_class, tables, statement
):
    assert run_with_crashes(job_class, *tables)[-1] == to_multiset(
        odd_folder.rows(statement)
    )


def test_batch_replay_does_not_retract_or_duplicate_matched_pairs(
    run_with_crashes, odd_folder
):
    pairs_at_crash, final_pairs = run_with_crashes(StreamingMatching, "friend_edges")
    assert pairs_at_crash and pairs_at_crash <= final_pairs
    brute.assert_maximal_matching(
        odd_folder.simple_edges("friend_edges"), list(final_pairs.elements())
    )


def test_invalid_changes_are_quarantined(spark, odd_folder, pairs, tmp_path):
    def create_job():
        return StreamingEdges(spark, str(tmp_path / "job"), pairs([]))

    backfill(read_table(spark, odd_folder.path, "edge_changes"), create_job)
    expected = odd_folder.rows(
        "FROM edge_changes WHERE (op IN ('add', 'remove') AND changed_at IS NOT NULL AND src <> dst) IS NOT TRUE"
    )
    assert to_multiset(create_job().rejected()) == to_multiset(expected)


def test_vertex_becomes_hub_above_degree_50000(spark, tmp_path):
    stars_df = spark.range(10, 50_010).selectExpr(
        "explode(array(1L, 2L)) AS src", "id AS dst"
    )
    stars_df = stars_df.where("src = 1 OR dst > 10")
    day = datetime(2026, 1, 1)
    changes_df = create_report_df(
        spark, [(1, day, day, "add", 1, 3), (2, day, day, "add", 2, 3)], CHANGE_SCHEMA
    )
    degrees_df = backfill(
        changes_df,
        lambda: StreamingDegrees(spark, str(tmp_path), stars_df),
        n_deliveries=1,
    )
    assert to_multiset(degrees_df) == to_multiset(
        [(1, 50_000, 50_001, True), (2, 49_999, 50_000, False), (3, 0, 2, False)]
    )


def test_line_ingest_recovers_when_only_one_sink_committed(spark, odd_folder, tmp_path):
    lines_df, files_df = (
        read_table(spark, odd_folder.path, name)
        for name in ("file_lines", "data_files")
    )
    feed_path = str(tmp_path / "feed")
    job_args = (spark, str(tmp_path / "job"), files_df.where("file_kind = 'edges'"))

    class EdgesOnlyIngest(EdgeLineIngest):
        def sinks(self, stream):
            return {"edges": super().sinks(stream)["edges"]}

    for batch_index, job_class in enumerate(
        [EdgeLineIngest, EdgesOnlyIngest, EdgeLineIngest]
    ):
        lines_df.where(f"pmod(xxhash64(line_id), 3) = {batch_index}").write.mode(
            "append"
        ).parquet(feed_path)
        job_class(*job_args).catch_up(
            spark.readStream.schema(lines_df.schema).parquet(feed_path)
        )
    assert to_multiset(EdgeLineIngest(*job_args).result()) == to_multiset(
        odd_folder.rows(feeds.STREAM_EDGE_LINE_INGEST_SQL)
    )
