from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from coterie.plans.maintenance import get_clustering_table
from coterie.sources import versioned
from coterie.sources.checkpoints import checkpoint
from coterie.sources.storage import get_checkpoint_dir
from tests.folders import to_multiset, collect_labels
from tests.sessions import settings


def test_checkpoint_writes_to_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed = checkpoint(spark.range(10), top="max(id)")
    assert (checkpointed.n_rows, checkpointed.totals) == (10, {"top": 9})
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_paths) == 1


def test_cluster_session_requires_checkpoint_directory():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


@pytest.fixture
def table(spark, clustering_of, tmp_path):
    clustering_table = get_clustering_table(spark, str(tmp_path))
    clustering_table.replace(clustering_of([1, 1, 3]))
    return clustering_table


def test_merge_returns_changes_and_is_idempotent(spark, table, clustering_of):
    updates_df = clustering_of({1: 1, 2: 3, 3: 3, 4: 4, 5: 5}).selectExpr(
        "*", "vertex_id IN (3, 5) AS deleted"
    )
    changes_df = table.merge(updates_df).selectExpr(
        "vertex_id", "old.cluster_id AS old", "new.cluster_id AS new"
    )
    assert to_multiset(changes_df) == to_multiset(
        [(2, 1, 3), (3, 3, None), (4, None, 4)]
    )
    assert table.merge(updates_df).isEmpty()
    reopened = get_clustering_table(spark, table.path)
    assert (reopened.head.version, collect_labels(reopened.read())) == (
        2,
        {1: 1, 2: 3, 4: 4},
    )


def test_failed_upsert_leaves_table_unchanged(spark, table):
    failing_df = spark.range(8).selectExpr(
        "id AS vertex_id", "IF(id = 7, raise_error('stop'), id) AS cluster_id"
    )
    with pytest.raises(PySparkException):
        table.upsert(failing_df)
    assert collect_labels(get_clustering_table(spark, table.path).read()) == {
        1: 1,
        2: 1,
        3: 3,
    }


def test_compaction_preserves_deletes_latest_rows_and_earlier_snapshots(
    table, clustering_of, monkeypatch
):
    monkeypatch.setattr(versioned, "PARTS_PER_FOLD", 3)
    snapshot_df = table.read()
    table.upsert(clustering_of({1: 0, 2: 0}).selectExpr("*", "true AS deleted"))
    table.upsert(clustering_of({2: 5, 4: 5}))
    table.upsert(clustering_of({4: 6}))
    assert (len(table.head.parts), collect_labels(table.read())) == (
        2,
        {2: 5, 3: 3, 4: 6},
    )
    assert collect_labels(snapshot_df) == {1: 1, 2: 1, 3: 3}


def test_compaction_does_not_rewrite_older_compacted_parts(
    table, clustering_of, monkeypatch
):
    monkeypatch.setattr(versioned, "PARTS_PER_FOLD", 2)
    parts_history = []
    for step in range(1, 7):
        table.upsert(clustering_of({1: step, 10 + step: step}))
        parts_history.append(table.head.parts)
    assert (
        list(map(len, parts_history)) == [2, 2, 3, 2, 3, 3]
        and parts_history[5][:2] == parts_history[3]
    )
    assert collect_labels(table.read()) == {1: 6, 2: 1, 3: 3} | {
        10 + step: step for step in range(1, 7)
    }


def test_small_key_lookup_filters_all_parts_before_shuffle(spark, table, clustering_of):
    table.upsert(
        clustering_of({1: 0, 2: 5, 4: 5}).selectExpr("*", "vertex_id = 1 AS deleted")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        result_df = table.read_keys(checkpoint(clustering_of([0, 0, 0])))
        plan = result_df._jdf.queryExecution().executedPlan().toString()
    _, semi_join, subplan = plan.partition("LeftSemi, BuildRight")
    assert (
        semi_join
        and plan.count("FileScan") == subplan.count("FileScan") == 1
        and "hashpartitioning" not in subplan
    )
    assert collect_labels(result_df) == {2: 5, 3: 3}


@pytest.mark.parametrize(
    "keys",
    [
        [],
        [-5, 17, 500_000, 999_999],
        range(0, 1_000_000, 100_000),
        range(700_000, 701_000),
        [*range(500), 400_000, *range(999_000, 1_000_000, 3)],
        [-(2**63), *range(10_000), 400_000, *range(990_000, 1_000_000)],
    ],
    ids=[
        "none",
        "a few",
        "scattered",
        "many close together",
        "many at both ends",
        "too many to list",
    ],
)
def test_read_keys_skips_most_rows_of_large_table(spark, table, clustering_of, keys):
    table.replace(
        spark.range(1_000_000).selectExpr(
            "id * 7919 % 1000000 AS vertex_id", "1L AS cluster_id"
        )
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = table.read_keys(checkpoint(clustering_of(dict.fromkeys(keys, 0))))
        assert sorted(result_df.collect()) == [(key, 1) for key in keys if key >= 0]
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 100_000 and (
        not keys or "parquet" in scan.nodeName()
    )


@pytest.mark.parametrize(("n_pushed", "n_listed"), [(1, 2), (3, 8), (6, 100)])
def test_read_keys_returns_all_matches_for_any_range_limit(
    table, clustering_of, monkeypatch, n_pushed, n_listed
):
    monkeypatch.setattr(versioned, "MAX_PUSHED_RANGES", n_pushed)
    monkeypatch.setattr(versioned, "MAX_LISTED_RANGES", n_listed)
    keys = sorted(
        {
            -(2**63),
            0,
            2**63 - 1,
            *(sign * 3**power for sign in (1, -1) for power in range(39)),
        }
    )
    table.replace(clustering_of(dict.fromkeys(keys, 1)))
    expected = dict.fromkeys(keys[::2], 1)
    assert (
        collect_labels(
            table.read_keys(checkpoint(clustering_of(expected | {None: 1, 2: 1})))
        )
        == expected
    )
