"""Check that shuffle rows stay narrow and task sizes stay bounded as graphs grow."""

import re

import pytest

from coterie import Graph
from coterie.operators import components, moves, pivot, trials
from coterie.operators import edges as edge_tables
from coterie.operators.clusterings import compute_rand_index
from coterie.operators.joins import KeyProfile
from coterie.session import TASK_ROWS_SETTING
from coterie.sources.checkpoints import checkpoint
from tests import brute_force as brute
from tests.folders import to_multiset
from tests.sessions import LARGE_SCALE_SETTINGS, settings

N_EDGES = 3000
TASK_ROWS = 500
SMALL_TASK_SETTINGS = {**LARGE_SCALE_SETTINGS, TASK_ROWS_SETTING: str(TASK_ROWS)}


@pytest.fixture
def rows(spark):
    """Edges with a hub, copies of one edge, loops and null ends."""
    return spark.range(N_EDGES, numPartitions=2).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 97 <> 1 THEN pmod(xxhash64(id), 700) END AS src",
        "CASE WHEN id % 9 = 0 THEN 1 WHEN id % 300 = 3 THEN 0 ELSE pmod(xxhash64(-id), 700) END AS dst",
    )


@pytest.fixture
def shuffled(spark, monkeypatch):
    """Record the schema of every shuffle in the plans of checkpointed DataFrames."""
    df_class, schemas = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def collect_shuffle_schemas(node):
        if node.nodeName() == "Exchange":
            schemas.append(node.schema().catalogString())
        for index in range(node.children().size()):
            collect_shuffle_schemas(node.children().apply(index))

    def checkpoint_spy(df):
        plan = df._jdf.queryExecution().executedPlan()
        collect_shuffle_schemas(
            plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
        )
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return schemas


def max_shuffle_width(schemas):
    return max(
        len(re.findall(r":(?:bigint|int|string)\b", schema)) for schema in schemas
    )


def count_partitions(df):
    return df.rdd.getNumPartitions()


def test_partition_count_scales_with_rows_beyond_session_default(spark):
    assert [
        KeyProfile.even(spark, n * 10**8).n_partitions(spark) for n in (1, 7)
    ] == [100, 700]


@pytest.mark.parametrize("method", ["one_round", "stratified", "multi_round"])
def test_trials_do_not_shuffle_priorities(spark, rows, shuffled, method):
    with settings(spark, SMALL_TASK_SETTINGS):
        trials.run_trials(Graph.of(rows.where("src > 1")), method=method)
    assert max_shuffle_width(shuffled) <= 4


def test_grades_match_full_priorities_when_seeds_span_multiple_columns(spark, rows):
    edges = brute.orient_edges([tuple(row) for row in rows.dropna().collect()])
    with settings(spark, SMALL_TASK_SETTINGS), Graph.of(rows).cached() as graph:
        labels = trials.run_trials(graph, range(12)).labels.collect()
    for seed in range(12):
        assert {
            row.vertex_id: row[f"trial_{seed}"] for row in labels
        } == brute.one_round(edges, brute.make_rank_key(seed))


def test_sweep_partitions_scale_with_arcs_across_all_clusterings(spark, rows):
    name_expr = "explode(array('a', 'b', 'c', 'd')) AS name"
    labels = checkpoint(
        Graph.of(rows).vertices.selectExpr(
            name_expr, "vertex_id", "vertex_id DIV 3 AS cluster_id"
        )
    )
    expected = to_multiset(
        moves.propose_moves(
            Graph.of(rows).for_solutions(["name"], labels.n_rows), labels.frame
        )
    )
    with settings(spark, SMALL_TASK_SETTINGS), Graph.of(rows).for_solutions(
        ["name"], labels.n_rows
    ).cached() as graph:
        proposals = moves.propose_moves(graph, labels.frame)
        assert (
            count_partitions(proposals) >= 4 * 2 * N_EDGES // TASK_ROWS
            and to_multiset(proposals) == expected
        )


def test_pivot_selection_by_grades_matches_selection_by_priorities(spark, rows):
    graph = Graph.of(rows, simple=True)
    expected = to_multiset(
        pivot.iterative_pivot_cluster(
            graph, priorities=pivot.assign_vertex_priorities(graph.vertices, 5)
        )
    )
    with settings(spark, SMALL_TASK_SETTINGS):
        labels = trials.run_trials(
            Graph.of(rows, simple=True), [2, 5], "multi_round"
        ).labels
    assert to_multiset(labels.select("vertex_id", "trial_1")) == expected


def test_compare_methods_does_not_shuffle_priorities(spark, rows, shuffled):
    expected = to_multiset(trials.compare_methods(Graph.of(rows, simple=True)))
    with settings(spark, SMALL_TASK_SETTINGS):
        assert (
            to_multiset(trials.compare_methods(Graph.of(rows, simple=True))) == expected
        )
    assert not any("priority" in schema for schema in shuffled)


def test_profile_counts_hubs_duplicates_and_null_endpoints_in_small_tasks(spark, rows):
    expected = to_multiset(edge_tables.profile_graph(rows)), to_multiset(
        edge_tables.build_vertex_table(rows)
    )
    with settings(spark, SMALL_TASK_SETTINGS):
        vertices = edge_tables.build_vertex_table(rows)
        assert (
            to_multiset(edge_tables.profile_graph(rows)),
            to_multiset(vertices),
        ) == expected
        assert count_partitions(vertices) >= 2 * N_EDGES // TASK_ROWS


@pytest.mark.parametrize("table", ["edges", "vertices", "degrees"])
def test_simple_graph_tables_are_built_in_small_tasks(spark, rows, table):
    expected = to_multiset(getattr(Graph.of(rows, simple=True), table))
    with settings(spark, SMALL_TASK_SETTINGS):
        actual = getattr(Graph.of(rows, simple=True), table)
        assert (
            count_partitions(actual) >= 2 * N_EDGES // TASK_ROWS
            and to_multiset(actual) == expected
        )


def test_connected_components_processes_partitions_in_bounded_batches(
    spark, rows, monkeypatch
):
    expected = to_multiset(components.connected_components(Graph.of(rows)))
    original_fn = components.smallest_reachable
    max_arcs = 300

    def bounded_smallest_reachable(tails, heads, n_vertices):
        if len(tails) > max_arcs:
            raise MemoryError(f"{len(tails)} arcs at once")
        return original_fn(tails, heads, n_vertices)

    monkeypatch.setattr(components, "smallest_reachable", bounded_smallest_reachable)
    with settings(
        spark,
        {**SMALL_TASK_SETTINGS, "spark.sql.execution.arrow.maxRecordsPerBatch": "50"},
    ):
        assert to_multiset(components.connected_components(Graph.of(rows))) == expected


def test_rand_index_partitions_scale_with_label_pairs(spark):
    labels_expr = (
        "stack(3, 'a', 0L, 'b', id DIV 2, 'c', id DIV 4) AS (name, cluster_id)"
    )
    with settings(spark, SMALL_TASK_SETTINGS):
        agreement = compute_rand_index(
            spark.range(2000).selectExpr("id AS vertex_id", labels_expr), "name"
        )
        actual = {
            (row.name_a, row.name_b): (row.together_both, row.only_a, row.only_b)
            for row in agreement.collect()
        }
    assert actual == {
        ("a", "b"): (1000, 1_998_000, 0),
        ("a", "c"): (3000, 1_996_000, 0),
        ("b", "c"): (1000, 0, 2000),
    }
    partition_counts = re.findall(
        r"hashpartitioning\(.*, (\d+)\)",
        agreement._jdf.queryExecution().executedPlan().toString(),
    )
    assert max(map(int, partition_counts)) >= 3 * 2000 // TASK_ROWS


def test_single_seed_pivot_selection_does_not_shuffle_priorities(spark, rows, shuffled):
    with settings(spark, SMALL_TASK_SETTINGS):
        pivot.iterative_pivot_cluster(Graph.of(rows.where("src = 0"), simple=True))
    assert shuffled and not any(
        "priority" in schema or "grades" in schema for schema in shuffled
    )


def test_neighbor_cluster_links_are_counted_in_small_tasks(spark, rows):
    labels = Graph.of(rows).vertices.selectExpr(
        "vertex_id", "vertex_id DIV 3 AS cluster_id"
    )
    expected = to_multiset(moves.count_neighbor_clusters(Graph.of(rows), labels))
    with settings(spark, SMALL_TASK_SETTINGS):
        link_counts = moves.count_neighbor_clusters(Graph.of(rows), labels)
        assert (
            count_partitions(link_counts) >= 2 * N_EDGES // TASK_ROWS
            and to_multiset(link_counts) == expected
        )
