"""Scalability tests for large, skewed graphs: broadcast size checks, salting and partitioning reuse."""

import pytest
from pyspark.sql.functions import spark_partition_id

from coterie import Graph
from coterie.operators.affinity import compute_pair_features
from coterie.operators.changes import apply_edge_changes
from coterie.operators.clusterings import with_cluster_size
from coterie.operators.joins import KeyProfile, join_lookup
from coterie.operators.moves import propose_moves
from coterie.operators.objective import label_edges, top_members_by_disagreements
from coterie.operators.skew import HotKeys
from coterie.session import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from coterie.sources.checkpoints import checkpoint
from tests import brute_force as brute
from tests.folders import to_multiset, make_irregular_edges
from tests.sessions import LARGE_SCALE_SETTINGS, settings

N_ROWS = 60_000


@pytest.fixture
def huge(spark):
    with settings(
        spark, {**LARGE_SCALE_SETTINGS, "spark.sql.adaptive.enabled": "false"}
    ):
        yield spark


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def make_skewed_pairs(spark, dst_expr="id"):
    """Generate (src, dst) pairs where a third of the rows have src = 0."""
    return spark.range(N_ROWS, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id DIV 2) AS src", f"{dst_expr} AS dst"
    )


def clustering(spark):
    return checkpoint(make_skewed_pairs(spark).toDF("cluster_id", "vertex_id")).frame


@pytest.mark.parametrize(
    "other_end", ["id", "IF(id % 3 = 0, 1, id)"], ids=["hub", "copies of one edge"]
)
def test_skewed_edges_are_spread_across_partitions(huge, other_end):
    graph = Graph.of(make_skewed_pairs(huge, other_end))
    labeled_df = label_edges(graph, clustering(huge))
    assert labeled_df.count() == N_ROWS
    assert max_partition_share(labeled_df) < 0.25
    assert max_partition_share(graph.arcs.rows) < 0.25


def test_large_cluster_is_spread_across_partitions(huge):
    sized_df = with_cluster_size(clustering(huge))
    assert sized_df.where("cluster_id = 0 AND cluster_size = 20001").count() == 20_001
    assert max_partition_share(sized_df) < 0.25


def test_join_with_hot_key_on_both_sides_matches_plain_join(huge):
    left_df = huge.range(3000).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id AS a")
    right_df = huge.range(900).selectExpr(
        "IF(id % 3 = 2, id, id % 3) AS key", "id AS b"
    )
    joined_df = KeyProfile.of(left_df, "key").join_many(
        left_df, checkpoint(right_df), "key"
    )
    assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "key"))
    assert max_partition_share(joined_df) < 0.25


def test_pair_joins_limit_replication_of_hub_edges(spark, monkeypatch):
    row_counts = []
    original_replicate = HotKeys.replicate

    def replicate_spy(hot_keys, df, *columns):
        row_counts.append(
            (df.count(), original_replicate(hot_keys, df, *columns).count())
        )
        return original_replicate(hot_keys, df, *columns)

    def run_pair_joins():
        graph = Graph.of(make_skewed_pairs(spark), simple=True)
        pairs_df = graph.edges.where("dst % 2 = 0")
        removals = checkpoint(pairs_df.selectExpr("*", "false AS live"))
        return to_multiset(compute_pair_features(graph, pairs_df)), to_multiset(
            apply_edge_changes(graph, removals)
        )

    expected = run_pair_joins()
    monkeypatch.setattr(HotKeys, "replicate", replicate_spy)
    with settings(
        spark, {**LARGE_SCALE_SETTINGS, "spark.sql.shuffle.partitions": "200"}
    ):
        assert run_pair_joins() == expected
    assert row_counts and all(
        n_replicated <= 2 * n_rows for n_rows, n_replicated in row_counts
    )


def test_hot_composite_key_is_spread_across_partitions(huge):
    pairs_df = make_skewed_pairs(huge, "IF(id % 3 = 0, 1, id)")
    joined_df = join_lookup(
        pairs_df,
        pairs_df.distinct().selectExpr("int(src) AS src", "dst"),
        ["src", "dst"],
    )
    assert joined_df.count() == N_ROWS and max_partition_share(joined_df) < 0.25


@pytest.mark.parametrize(
    ("value", "broadcasts"),
    [
        ("'short'", True),
        ("space(2000)", False),
        ("sequence(1, 200)", False),
        ("array(struct(space(2000)))", False),
    ],
)
def test_broadcast_depends_on_table_size_in_bytes(spark, value, broadcasts):
    df = spark.range(100)
    with settings(
        spark,
        {
            BROADCAST_BYTES_SETTING: "100000",
            "spark.sql.autoBroadcastJoinThreshold": "1",
        },
    ):
        joined_df = KeyProfile.of(df, "id").join(
            df, df.selectExpr("id", f"{value} AS value"), ["id"]
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == broadcasts


def test_sweep_reuses_cached_partitioning_for_join_and_shuffles_once(huge):
    with Graph.of(make_skewed_pairs(huge)).cached() as graph:
        above_cache, _, _ = get_physical_plan(
            propose_moves(graph, clustering(huge))
        ).partition("InMemoryTableScan")
    above_join, join, below_join = above_cache.partition("SortMergeJoin")
    assert join and above_join.count("Exchange") == 1
    assert "Exchange" not in below_join and "Sort [" not in below_join
    assert not graph.arcs.ordinary.is_cached and not graph.arcs.at_hubs.is_cached


def test_sweep_does_not_shuffle_cached_arcs_when_labels_are_broadcast(spark):
    with Graph.of(make_skewed_pairs(spark)).cached() as graph:
        above_cache, scan, _ = get_physical_plan(
            propose_moves(graph, clustering(spark))
        ).partition("InMemoryTableScan")
    assert scan and "Exchange" not in above_cache


def test_isolating_hubs_does_not_change_proposed_moves(spark, graph_of, clustering_of):
    edges = brute.orient_edges(make_irregular_edges(1))
    labels = brute.one_round(edges, brute.make_rank_key(0))
    with settings(spark, {HOT_KEY_ROWS_SETTING: "1"}), graph_of(
        edges
    ).cached() as graph:
        assert graph.arcs.partitioned_by_vertex and graph.arcs.at_hubs is not None
        moves = propose_moves(graph, clustering_of(labels)).where("score < 0").collect()
    assert {
        row.vertex_id: (row.score, row.target_id) for row in moves
    } == brute.proposals(edges, labels)


@pytest.mark.parametrize(
    ("budget", "broadcasts"), [(320 * N_ROWS, True), (N_ROWS, False)]
)
def test_vertex_tables_are_broadcast_only_within_budget(spark, budget, broadcasts):
    with settings(spark, {BROADCAST_BYTES_SETTING: str(budget)}):
        plan = get_physical_plan(
            propose_moves(Graph.of(make_skewed_pairs(spark)), clustering(spark))
        )
    assert ("BroadcastHashJoin" in plan) == broadcasts
    assert not any(node in plan for node in ("Python", "Cartesian", "NestedLoop"))


def test_top_members_limit_is_applied_before_shuffle(spark):
    audit_df = clustering(spark).selectExpr("*", "vertex_id % 100 AS disagreements")
    assert (
        "WindowGroupLimit"
        in get_physical_plan(top_members_by_disagreements(audit_df)).partition(
            "Exchange"
        )[2]
    )
