import logging
import os
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from coterie import Graph, auto_cluster, multi_round_cluster, read_clustering
from coterie.cli import main
from coterie.operators.pivot import pivot_cluster
from coterie.plans.learned import cluster_by_learned_weights, score_judgements
from coterie.plans.maintenance import (
    get_clustering_table,
    update_pivot_clustering,
    write_simple_graph,
)
from coterie.plans.resumable import ResumableRun
from coterie.queries import sql_parts as sql
from coterie.queries.feeds import STREAM_EDGE_TABLE_UPSERT_SQL
from coterie.sources.tables import TABLE_SCHEMAS, read_table, create_report_df
from tests import brute_force as brute
from tests.folders import (
    DataFolder,
    collect_labels,
    make_irregular_edges,
    list_visible_files,
)

# A graph on which the standard job accepts two sweeps and rejects the third.
EDGES = brute.orient_edges(make_irregular_edges(7))


@pytest.fixture
def edge_file(tmp_path):
    path = tmp_path / "edges.csv"
    path.write_text("".join(f"{dst},{src}\r\n" for src, dst in EDGES))
    return path


@pytest.fixture
def command(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def test_cluster_command_logs_progress_and_writes_valid_output(
    command, edge_file, caplog, capsys
):
    output = edge_file.with_name("clustering")
    trial, costs = brute.best_trial(EDGES)
    labels, trace = brute.refine(EDGES, trial)
    assert command("cluster", edge_file, output) == 0
    (output_file,) = list_visible_files(output)
    assert output_file.read_text().splitlines() == sorted(
        f"{vertex},{label}" for vertex, label in labels.items()
    )
    assert f"{len(labels)} vertices, {len(EDGES)} edges" in caplog.text
    assert all(
        f"seed {seed}: {cost} disagreements" in caplog.text
        for seed, cost in enumerate(costs)
    )
    assert all(
        f"sweep {sweep}: {cost} disagreements" in caplog.text
        for sweep, _, cost, _ in trace[1:]
    )
    assert all(
        f"{phase} took" in caplog.text
        for phase in ("load", "trials", "refinement", "save", "the whole run")
    )

    assert command("verify-clustering", edge_file, output) == 0
    report = f"n_clusters: {len(set(labels.values()))}, disagreements: {brute.cost(EDGES, labels)}"
    assert report in capsys.readouterr().out
    assert command("cluster", edge_file, output) == 1


def test_match_command_writes_valid_output(command, edge_file):
    assert command("match", edge_file, edge_file.with_name("matching")) == 0
    assert command("verify-matching", edge_file, edge_file.with_name("matching")) == 0


# The corrupted files are synthetic test data.
@pytest.mark.parametrize(
    ("verifier", "graph", "solution", "reason"),
    [
        ("verify-clustering", "1,2\n", "1,1\n", "vertex_set_mismatch"),
        ("verify-clustering", "from,to\n1,2\n", "1,1\n2,1\n", "malformed_graph"),
        ("verify-matching", "1,2\n", "1;2\n", "malformed_solution"),
        ("verify-matching", "1,2\n", "\ufeff1,2\n", "malformed_solution"),
        ("verify-matching", "1,2\n", "\ufeff", "malformed_solution"),
        ("verify-clustering", "1,2\n", "\ufeff1,1\n2,1\n", "malformed_solution"),
        ("verify-clustering", "\ufeff1,2\n", "1,1\n2,1\n", "malformed_graph"),
    ],
)
def test_failed_verification_prints_reason_and_exits_nonzero(
    command, tmp_path, capsys, verifier, graph, solution, reason
):
    (tmp_path / "graph").write_text(graph)
    (tmp_path / "solution").write_text(solution)
    assert command(verifier, tmp_path / "graph", tmp_path / "solution") == 1
    assert reason in capsys.readouterr().out


def test_malformed_edge_file_fails_job_before_writing(command, edge_file):
    # Use a synthetic header line as the malformed record.
    edge_file.write_text("from,to\n1,2\n")
    with pytest.raises(PySparkException, match="malformed line"):
        command("cluster-hub", edge_file, edge_file.with_name("clustering"))
    assert list(edge_file.parent.iterdir()) == [edge_file]


@pytest.mark.parametrize("name", ["_x.csv", ".x.csv"])
def test_rejects_hidden_files_that_spark_would_skip(command, edge_file, capsys, name):
    hidden_file = edge_file.with_name(name)
    output = edge_file.with_name("output")
    hidden_file.write_text("1,2\n")
    invocations = [(job, hidden_file, output) for job in ("cluster", "match")]
    for verifier in "verify-clustering", "verify-matching":
        invocations += [
            (verifier, edge_file, hidden_file),
            (verifier, hidden_file, edge_file),
        ]
    for args in invocations:
        assert command(*args) == 1
        assert name in capsys.readouterr().err
    assert set(edge_file.parent.iterdir()) == {edge_file, hidden_file}


def test_empty_matching_file_is_valid(command, edge_file):
    edge_file.with_name("empty.csv").touch()
    assert command("verify-matching", edge_file, edge_file.with_name("empty.csv")) == 0


def test_malformed_file_in_folder_is_isolated_and_can_be_quarantined(
    spark, command, tmp_path
):
    input_dir = tmp_path / "graphs"
    input_dir.mkdir()
    # Use a synthetic header line as the malformed record.
    for name, content in {
        "a b+%é.csv": "1,2\n2,3\n1,3\n",
        "empty.csv": "",
        "headed.csv": "u,v\n1,2\n",
    }.items():
        (input_dir / name).write_text(content)
    assert command("cluster-folder", input_dir, tmp_path / "out") == 0
    summary = spark.read.parquet(str(tmp_path / "out" / "summary")).collect()
    assert sorted(summary) == [
        ("a b+%é.csv", 3, 1, 0),
        ("empty.csv", 0, 0, 0),
        ("headed.csv", None, None, None),
    ]
    assert [
        len(path.read_text().splitlines())
        for path in list_visible_files(tmp_path / "out" / "clusterings")
    ] == [3, 0]
    assert command("quarantine", input_dir, tmp_path / "faults") == 0
    assert spark.read.parquet(str(tmp_path / "faults")).collect() == [
        ("headed.csv", "u,v", "not_integer")
    ]


@pytest.mark.parametrize("paths", [["in"], ["in", "out", "more"]])
def test_command_requires_exactly_two_paths(command, paths):
    with pytest.raises(SystemExit):
        command("cluster", *paths)


@pytest.mark.parametrize(
    ("sparse_edges", "max_degree", "preset"),
    [(4, 3, "sparse"), (3, 3, "standard"), (4, 2, "hub")],
)
def test_preset_selection_at_threshold_boundaries(
    graph_of, sparse_edges, max_degree, preset
):
    assert (
        auto_cluster(
            graph_of([(0, 1), (0, 2), (0, 3)]), [0], sparse_edges, max_degree
        ).preset
        == preset
    )


def test_standard_preset_runs_one_more_sweep_than_sparse_and_both_are_logged(
    graph_of, caplog
):
    caplog.set_level(logging.INFO, "coterie")
    edges = brute.simple(make_irregular_edges(10))
    trial = brute.one_round(edges, brute.make_rank_key(0))
    max_degree = max(map(len, brute.neighbors(edges).values()))
    assert brute.refine(edges, trial, 2)[0] != brute.refine(edges, trial, 3)[0]
    for sparse_edges, preset, n_sweeps in (len(edges), "standard", 3), (
        len(edges) + 1,
        "sparse",
        2,
    ):
        run = auto_cluster(graph_of(edges), [0], sparse_edges)
        assert collect_labels(run.clustering) == brute.refine(edges, trial, n_sweeps)[0]
        assert (
            f"preset {preset} for {len(edges)} edges and highest degree {max_degree}"
            in caplog.text
        )


@pytest.fixture
def sample():
    return DataFolder(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


def test_multi_round_job_logs_cost_after_each_stage(graph_of, caplog):
    caplog.set_level(logging.INFO, "coterie")
    edges = brute.simple(EDGES)
    run = multi_round_cluster(graph_of(edges), [0])
    stages = {
        "seed 0": run.trial,
        "after refinement": run.refinement,
        "after merging": run,
    }
    for name, stage in stages.items():
        assert (
            f"{name}: {brute.cost(edges, collect_labels(stage.clustering))} disagreements"
            in caplog.text
        )


def test_resumed_run_skips_completed_steps_and_writes_once(
    spark, graph_of, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "coterie")
    output = tmp_path / "out"
    paths = str(tmp_path / "progress"), str(output)
    labels, trace = brute.refine(EDGES, brute.best_trial(EDGES)[0])
    ResumableRun(graph_of(EDGES), *paths).run(stop_after_sweep=1)
    assert not output.exists()

    for graph, options in [
        (graph_of(EDGES[1:]), {}),
        (graph_of(EDGES), {"seeds": [0]}),
    ]:
        with pytest.raises(ValueError, match="other input or parameters"):
            ResumableRun(graph, *paths, **options)

    caplog.clear()
    reordered_graph = graph_of([edge[::-1] for edge in reversed(EDGES)])
    ResumableRun(reordered_graph, *paths).run()
    assert "trial with" not in caplog.text and "sweep 1:" not in caplog.text
    assert f"sweep 2: {trace[2][2]} disagreements" in caplog.text
    assert collect_labels(read_clustering(spark, str(output))) == labels

    written_at = list_visible_files(output)[0].stat().st_mtime_ns
    ResumableRun(reordered_graph, *paths).run()
    assert list_visible_files(output)[0].stat().st_mtime_ns == written_at


def test_write_simple_graph_counts_duplicates_nulls_and_self_loops(pairs, tmp_path):
    table = write_simple_graph(
        pairs([(1, 2), (2, 1), (3, 3), (3, 3), (None, 1)]), str(tmp_path / "graph")
    )
    assert (table.edges.collect(), table.n_null_rows, table.n_loops) == (
        [(1, 2, 2, True)],
        1,
        2,
    )


def test_incremental_clustering_update_matches_full_recompute(
    spark, odd_folder, tmp_path
):
    snapshot = Graph.of(read_table(spark, odd_folder.path, "friend_edges"), simple=True)
    changes = read_table(spark, odd_folder.path, "edge_changes")
    table = get_clustering_table(spark, str(tmp_path))
    table.replace(pivot_cluster(snapshot))
    assert (
        not update_pivot_clustering(table, snapshot, changes)
        .where("new_cluster IS NULL")
        .isEmpty()
    )
    current_edges = [row[:2] for row in odd_folder.rows(STREAM_EDGE_TABLE_UPSERT_SQL)]
    assert collect_labels(table.read()) == brute.one_round(
        current_edges, brute.make_rank_key(0)
    )
    assert update_pivot_clustering(table, snapshot, changes).isEmpty()


@pytest.fixture
def planted(spark, graph_of):
    """Return a graph of 5-cliques and isolated spurious edges, labels for a sample of each, and the true edges."""
    true_edges = [
        pair
        for start in range(0, 100, 5)
        for pair in combinations(range(start, start + 5), 2)
    ]
    spurious_edges = [(vertex, vertex + 1) for vertex in range(100, 200, 2)]
    labeled_pairs = [(*pair, 1.0) for pair in true_edges[::3]] + [
        (*pair, -1.0) for pair in spurious_edges[::2]
    ]
    judgements = create_report_df(
        spark,
        [(pair_id, *row) for pair_id, row in enumerate(labeled_pairs)],
        TABLE_SCHEMAS["signed_pairs"],
    )
    return graph_of(true_edges + spurious_edges), judgements, true_edges


def test_learned_weights_also_drop_unlabeled_spurious_edges(planted):
    graph, judgements, true_edges = planted
    assert (
        brute.cost(
            true_edges, collect_labels(cluster_by_learned_weights(graph, judgements))
        )
        == 0
    )


def test_holdout_pairs_are_evaluated_but_excluded_from_training(planted):
    graph, judgements, _ = planted
    flipped_judgements = judgements.selectExpr(
        "pair_id", "src", "dst", "IF(pair_id % 5 = 0, -weight, weight) AS weight"
    )
    baseline_result = score_judgements(graph, judgements)
    flipped_result = score_judgements(graph, flipped_judgements)
    assert baseline_result.model.coefficients == pytest.approx(
        flipped_result.model.coefficients
    )
    assert (
        baseline_result.quality.area_under_roc,
        flipped_result.quality.area_under_roc,
    ) == (1, 0)
