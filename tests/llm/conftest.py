import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from coterie.sources.tables import create_report_df
from tests.llm.corpora import DOCUMENT_SCHEMA
from tests.sessions import LARGE_SCALE_SETTINGS, settings

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """row version kept component_id n_shingles size target copies identity count first exact near digest
    n_words score n_tokens token_ids decoded host path rule verdict key width formatted turns license""".split()


@pytest.fixture
def table(spark):
    """Return a DataFrame factory that adds extra columns to expose name collisions. Defaults to the document schema."""

    def build_df(rows, schema=DOCUMENT_SCHEMA):
        return create_report_df(spark, rows, schema).select(
            "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
        )

    return build_df


@pytest.fixture(params=["small", "as if huge"])
def any_size(request, spark):
    with settings(spark, {} if request.param == "small" else LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def sample(sample_dir):
    """Return a function that reads a sample table as a list of tuples."""
    return lambda table_name: [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/{table_name}.parquet").to_pylist()
    ]
