import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from coterie import Graph, build_session
from coterie.sources.tables import CLUSTERING_SCHEMA, EDGE_SCHEMA, create_report_df
from tests.folders import DataFolder, make_edge_case_tables, write_data_folder
from tests.sessions import LARGE_SCALE_SETTINGS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "coterie-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Thousands of tiny plans run once each, so the optimizing JIT compiler would only add overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def folder(request, odd_folder, tmp_path_factory):
    if request.param == "sample":
        return DataFolder(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")
    return (
        odd_folder
        if request.param == "odd"
        else write_data_folder(tmp_path_factory.mktemp("empty"), {})
    )


@pytest.fixture(scope="session")
def finished_queries(request, spark, folder, odd_folder):
    """Run every ``query`` of the selected tests on ``folder``. The edge-case tables use large-scale settings.

    Queries run concurrently because planning dominates their runtime on small tables.
    """
    test_params = (
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    )
    queries = dict.fromkeys(
        params["query"] for params in test_params if "query" in params
    )

    def run_query(query):
        return query(spark, folder.path).toArrow()

    with settings(
        spark, LARGE_SCALE_SETTINGS if folder is odd_folder else {}
    ), ThreadPoolExecutor(6) as pool:
        return {query: pool.submit(run_query, query) for query in queries}


@pytest.fixture
def result(finished_queries, query):
    return finished_queries[query].result()


@pytest.fixture
def pairs(spark):
    return lambda rows: create_report_df(spark, rows, EDGE_SCHEMA)


@pytest.fixture
def graph_of(pairs):
    return lambda rows, simple=False: Graph.of(pairs(rows), simple)


@pytest.fixture
def clustering_of(spark):
    """Return a factory that builds a clustering from a dict, or from a list of labels for vertices 1, 2, 3, etc."""

    def build_clustering(labels):
        rows = labels.items() if isinstance(labels, dict) else enumerate(labels, 1)
        return create_report_df(spark, rows, CLUSTERING_SCHEMA)

    return build_clustering
