import pytest
from pyspark.errors import PySparkException

from coterie import read_clustering, read_edges, read_matching, write_clustering
from coterie.plans.catalog import FileCatalog, read_edge_files
from coterie.queries.files import (
    EDGE_LINE_QUARANTINE_SQL,
    edge_line_quarantine,
    graph_results_table,
)
from coterie.sources.tables import TABLE_SCHEMAS, create_report_df
from coterie.sources.text import (
    find_malformed_edge_lines,
    read_lines,
    read_numbered_lines,
    write_clustering_per_graph,
)
from tests.folders import (
    MALFORMED_LINES,
    MAX_ID,
    MIN_ID,
    to_multiset,
    collect_labels,
    list_visible_files,
    write_data_folder,
)
from tests.sessions import settings

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def text_file(tmp_path):
    def write(content):
        (tmp_path / "input.csv").write_bytes(content.encode())
        return str(tmp_path / "input.csv")

    return write


def test_parses_irregular_but_valid_lines(spark, text_file):
    path = text_file(f"2,1\r\n+3,004,,\r\n{MAX_ID},{MIN_ID}\n5,5,\n2,1")
    assert to_multiset(read_edges(spark, path)) == to_multiset(
        [(2, 1), (3, 4), (MAX_ID, MIN_ID), (5, 5), (2, 1)]
    )
    assert to_multiset(read_matching(spark, path)) == to_multiset(
        [(1, 2), (3, 4), (MIN_ID, MAX_ID), (5, 5), (1, 2)]
    )


def test_reports_reason_for_each_malformed_line(spark, text_file):
    expected = [
        (line, reason) for reason, lines in MALFORMED_LINES.items() for line in lines
    ]
    path = text_file("1,2\n" + "".join(f"{line}\n" for line, _ in expected))
    assert to_multiset(
        find_malformed_edge_lines(read_lines(spark, path)).drop("file_name")
    ) == to_multiset(expected)


# The malformed lines are synthetic test data.
@pytest.mark.parametrize("line", ["a,b", "", "1,", "1, 2", "1,2,3", f"1,{MAX_ID + 1}"])
def test_malformed_line_raises_error_with_file_name(spark, text_file, line):
    with pytest.raises(PySparkException, match="malformed line in .*input.csv"):
        read_edges(spark, text_file(f"1,2\n{line}\n3,4\n")).collect()


def test_extra_columns_option_ignores_trailing_fields(spark, text_file):
    assert read_edges(
        spark, text_file("1,2,0.5,x\n"), extra_columns=True
    ).collect() == [(1, 2)]


@pytest.mark.parametrize("single_file", [True, False])
def test_clustering_round_trips_in_lexicographic_order(
    spark, clustering_of, tmp_path, single_file
):
    labels = {vertex: vertex % 7 for vertex in [MIN_ID, MAX_ID, *range(-20, 300)]}
    lines = sorted(f"{vertex},{label}" for vertex, label in labels.items())
    output_dir = tmp_path / "out"
    with settings(spark, NO_COALESCE_SETTINGS):
        write_clustering(clustering_of(labels), str(output_dir), single_file)
    assert (len(list_visible_files(output_dir)) == 1) == single_file
    assert (
        "".join(
            part.read_text() for part in list_visible_files(output_dir)
        ).splitlines()
        == lines
    )
    assert list(tmp_path.iterdir()) == [output_dir]
    assert collect_labels(read_clustering(spark, str(output_dir))) == labels
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        assert to_multiset(read_numbered_lines(spark, str(output_dir))) == to_multiset(
            enumerate(lines, 1)
        )


def test_write_to_existing_path_fails_without_overwriting(clustering_of, tmp_path):
    (tmp_path / "kept").write_text("kept")
    with pytest.raises(FileExistsError):
        write_clustering(clustering_of([1]), str(tmp_path))
    assert [path.read_text() for path in tmp_path.iterdir()] == ["kept"]


def test_writes_one_file_per_graph_with_url_encoded_name(
    spark, clustering_of, tmp_path
):
    clusterings_df = clustering_of(range(30)).selectExpr(
        "explode(array('a', '../b c')) AS graph", "*"
    )
    graph_names_df = spark.range(1).selectExpr(
        "explode(array('a', '../b c', 'empty')) AS graph"
    )
    with settings(spark, NO_COALESCE_SETTINGS):
        write_clustering_per_graph(
            clusterings_df, graph_names_df, str(tmp_path / "out")
        )
    lines = sorted(f"{label + 1},{label}" for label in range(30))
    lines_by_file = {
        path.name: path.read_text().splitlines()
        for path in list_visible_files(tmp_path / "out")
    }
    assert lines_by_file == {
        "clustering-a": lines,
        "clustering-..%2Fb%20c": lines,
        "clustering-empty": [],
    }


def test_strips_only_one_bom_at_start_of_file(spark, text_file):
    assert read_edges(spark, text_file("\ufeff1,2\n")).collect() == [(1, 2)]
    # The malformed files are synthetic test data.
    files = {
        "opening": ["\ufeff2,1", "3,4"],
        "twice": ["\ufeff\ufeff1,2"],
        "later": ["1,2", "\ufeff3,4"],
    }
    lines = [(name, line) for name in files for line in files[name]]
    catalog = FileCatalog(
        create_report_df(
            spark,
            [(name, "edges", None) for name in files],
            TABLE_SCHEMAS["data_files"],
        ),
        create_report_df(
            spark,
            [(line_id, *line) for line_id, line in enumerate(lines)],
            TABLE_SCHEMAS["file_lines"],
        ),
    )
    edges_df = read_edge_files(catalog.without_byte_order_marks()).edges
    assert to_multiset(edges_df) == to_multiset(
        [(0, "opening", 1, 2), (1, "opening", 3, 4)]
    )


@pytest.fixture
def marked_files(tmp_path):
    # The malformed files are synthetic test data. A file's first line has its lowest line_id, regardless of row order.
    lines = [
        (2, "opening", "2,3"),
        (1, "opening", "\ufeff3,2\r"),
        (3, "twice", "\ufeff\ufeff1,2"),
        (5, "later", "\ufeff3,4"),
        (4, "later", "1,2"),
        (6, "mark alone", "\ufeff\r"),
        (7, "too large", f"\ufeff{MAX_ID + 1},1"),
    ]
    file_entries = {(name, "edges", None) for _, name, _ in lines}
    return write_data_folder(
        tmp_path, {"data_files": file_entries, "file_lines": lines}
    )


def test_quarantine_validates_without_leading_bom_but_stores_raw_line(
    spark, marked_files
):
    expected = [
        (3, "twice", "\ufeff\ufeff1,2", "not_integer"),
        (5, "later", "\ufeff3,4", "not_integer"),
        (6, "mark alone", "\ufeff\r", "blank"),
        (7, "too large", f"\ufeff{MAX_ID + 1},1", "out_of_range"),
    ]
    result_df = edge_line_quarantine(spark, marked_files.path)
    assert result_df.columns == ["line_id", "file_name", "line_text", "reason"]
    assert (
        to_multiset(result_df)
        == to_multiset(expected)
        == to_multiset(marked_files.rows(EDGE_LINE_QUARANTINE_SQL))
    )


def test_graph_file_with_leading_bom_is_clustered(spark, marked_files):
    rejected = [
        (name, None, None, None)
        for name in ("twice", "later", "mark alone", "too large")
    ]
    assert to_multiset(graph_results_table(spark, marked_files.path)) == to_multiset(
        [("opening", 2, 1, -1), *rejected]
    )
