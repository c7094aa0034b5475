"""Test that operators that collapse duplicate rows expand them again across many tasks without losing any."""

import pytest
from pyspark.sql.functions import spark_partition_id

from coterie.llm.mixing import mix_sources, plan_mix
from coterie.llm.urls import RULE_SCHEMA, classify_urls
from coterie.session import HOT_KEY_ROWS_SETTING
from coterie.sources.tables import create_report_df
from tests.folders import to_multiset
from tests.llm.corpora import make_document
from tests.sessions import settings

DOCUMENTS = [make_document(0, "w w", source="copies")] * 1003 + [
    make_document(n, "w " * 100) for n in range(1, 21)
]
WEIGHTS = {"copies": 1, "web": 2}


def judged_pages(table):
    # These URLs are synthetic.
    pages_df = table(
        [(1, "http://a.test/")] * 1003 + [(2, "http://b.test/")],
        "page_id BIGINT, url STRING",
    )
    return classify_urls(
        pages_df,
        create_report_df(pages_df.sparkSession, [("block", "test", "/")], RULE_SCHEMA),
    )


def planned_mix(table):
    return plan_mix(table(DOCUMENTS), WEIGHTS)


def mix(table):
    return mix_sources(table(DOCUMENTS), WEIGHTS)


@pytest.mark.parametrize("job", [judged_pages, planned_mix, mix])
def test_duplicate_rows_are_expanded_across_partitions(spark, table, job):
    expected = to_multiset(job(table))
    with settings(spark, {HOT_KEY_ROWS_SETTING: "25"}):
        rows = job(table).withColumn("task", spark_partition_id()).collect()
    assert len(rows) > 600 and to_multiset(row[:-1] for row in rows) == expected
    assert max(to_multiset(row[-1:] for row in rows).values()) < len(rows) / 4
