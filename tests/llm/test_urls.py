"""Tests for URL classification. All URLs are synthetic."""

import re

import pytest

from coterie.llm.bloom import BloomFilter
from coterie.llm.queries import classify_pages
from coterie.llm.urls import RULE_SCHEMA, classify_urls
from coterie.sources.checkpoints import checkpoint
from tests.folders import to_multiset
from tests.llm.brute_force import ASCII_LOWERCASE_TABLE

SCHEMA = "page_id BIGINT, url STRING"
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("allow", "net", "/es/"),
    ("block", "example.org", "/d"),
    ("block", "test", None),
    ("block", None, "/"),
]
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://EXAMPLE.com/en/",
    "http://example.com/EN/",
    "http://example.com",
    "http://example.com?to=/en/",
    "http://example.com:80/en/",
    "http://notexample.com/en/",
    "http://a.www.example.com/en/#http://x.net/es/",
    "http://É.test",
    "http://" + "a." * 20_000 + "net/es/" + "b/" * 20_000,
]


def brute_force(url):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (match[1].translate(ASCII_LOWERCASE_TABLE), match[2]) if match else ("", "")
    )
    matching_rules = [
        (len(name := rule_host + (rule_path or "")), verdict, name)
        for verdict, rule_host, rule_path in RULES
        if rule_host
        and f".{host}".endswith(f".{rule_host}")
        and path.startswith(rule_path or "")
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return host, path, rule, verdict


def test_rule_classification_matches_brute_force(table, sample, any_size):
    pages = [row[:2] for row in sample("pages")] + 2 * [
        (None, url) for url in EDGE_CASE_URLS
    ]
    result_df = classify_urls(
        table(pages, SCHEMA),
        table([], SCHEMA).sparkSession.createDataFrame(RULES, RULE_SCHEMA),
    )
    assert to_multiset(result_df) == to_multiset(
        (page_id, url, *brute_force(url), False) for page_id, url in pages
    )


def test_report_applies_blocklist_only_when_no_rule_matches(spark, table):
    urls = [
        f"http://{host}/en/{n}"
        for host in ("a.org", "example.com", "www.example.com")
        for n in range(4)
    ]
    rules_df = spark.createDataFrame(RULES, RULE_SCHEMA)
    blocklist_df = table(zip(urls[::2]), "url STRING")
    expected = []
    for page_id, (host, path, rule, verdict) in enumerate(map(brute_force, urls)):
        is_blocklisted = page_id % 2 == 0
        expected.append(
            (
                page_id,
                host,
                path,
                rule,
                "block" if is_blocklisted and not rule else verdict,
                is_blocklisted,
            )
        )
    assert to_multiset(
        classify_pages(table(enumerate(urls), SCHEMA), rules_df, blocklist_df)
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "filter_bytes", [64, 1 << 20], ids=["all false positives", "roomy"]
)
def test_blocklist_matches_exactly_after_url_normalization(spark, table, filter_bytes):
    blocklisted_urls = [
        f"http://bad.example/{n}?a=1&b=2" for n in range(0, 2000, 2)
    ] + [None, "nonsense", "http://ok.com/x"]
    pages = [
        (n, f"HTTPS://me@WWW.Bad.example.:443/{n}/?b=2&utm_source=x&a=1#top")
        for n in range(2000)
    ]
    pages += [
        (-1, None),
        (-3, "nonsense"),
        (-5, "http://bad.example/0?a=1"),
        (-2, "http://ok.com/x"),
    ]
    rules_df = spark.createDataFrame(RULES, RULE_SCHEMA)
    blocklist_df = table(zip(blocklisted_urls), "url STRING")
    result_df = classify_urls(
        table(pages, SCHEMA), rules_df, blocklist_df, filter_bytes
    ).select("page_id", "verdict", "listed")
    assert to_multiset(result_df) == to_multiset(
        (n, "block" if n % 2 == 0 and n >= 0 else "allow", n % 2 == 0) for n, _ in pages
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BloomFilter.of(checkpoint(spark.range(20_000)), "id")
    candidates_df = spark.range(120_000).where(bloom.may_contain("id"))
    n_true_positives, n_false_positives = candidates_df.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert n_true_positives == 20_000 and n_false_positives < 300


def test_handles_empty_tables_and_rejects_invalid_verdict(spark, table):
    empty_rules_df = spark.createDataFrame([], RULE_SCHEMA)
    assert classify_urls(table([], SCHEMA), empty_rules_df).collect() == []
    assert (
        classify_urls(table([(1, "http://a.b/")], SCHEMA), empty_rules_df)
        .first()
        .verdict
        == "allow"
    )
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(
            table([], SCHEMA),
            spark.createDataFrame([("deny", "com", "/")], RULE_SCHEMA),
        )
