"""Classify URLs using host and path rules and an arbitrarily large blocklist.

Rules and blocklisted URLs share one lookup table. Each URL is expanded into the few lookup keys that could match it.
A blocked Bloom filter prefilters those keys before an exact join, so URLs with no possible match are never shuffled.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coterie.llm.bloom import MAX_BYTES, BloomFilter
from coterie.llm.frames import split_large_counts, with_struct_fields
from coterie.operators.joins import join_lookup, union_by_name
from coterie.sources.checkpoints import Checkpoint, checkpoint

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict STRING, host STRING, path STRING"

# Tracking parameters identify the traffic source rather than the page.
TRACKING_PARAM_PATTERN = "^(utm_[a-z]+|fbclid|gclid|msclkid|ref)(=|$)"

PAGE_COLUMNS = ["page_id", "url", "host", "path"]


def extract_host(url: Column | str) -> Column:
    """Extract the text from the first ``://`` to the next ``/``, ``?`` or ``#``, lowercasing A-Z only."""
    return _ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the text after the host, up to the query string or fragment."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column | str) -> Column:
    """Normalize a URL so that equivalent URLs compare equal.

    Removes the scheme, user info, ``www.``, default port, trailing dot or slash, tracking parameters and fragment, and
    sorts the remaining query parameters.
    """
    host = F.regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:(80|443)?)?$", "")
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.concat_ws(
        "?", F.concat(host, F.rtrim(extract_path(url), F.lit("/"))), query
    )


def classify_urls(
    pages_df: DataFrame,
    rules_df: DataFrame,
    blocklist_df: DataFrame | None = None,
    max_filter_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Return ``(page_id, url, host, path, rule, verdict, listed)`` for each ``(page_id, url)`` row.

    A rule ``(verdict, host, path)`` matches URLs on its host or any subdomain whose path starts with the rule's path.
    The longest matching ``rule`` (host plus path) takes precedence, with ties resolved in favour of ``block``. If no
    rule matches, a URL is blocked when it is ``listed``, meaning a ``url`` in ``blocklist_df`` has the same canonical form.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. Duplicate rows and null ids are
    classified like any other row, and extra columns are ignored. Rules and blocklist entries without a host never
    match, and a null rule path matches every path. Long URLs are not truncated, and empty input returns no rows.
    ``max_filter_bytes`` caps the size of the Bloom filter and does not affect the result.

    Raises:
        ValueError: if a rule's verdict is neither ``allow`` nor ``block``.
    """
    lookup = _build_rule_lookup(rules_df, blocklist_df)
    bloom = BloomFilter.of(lookup, "key", max_filter_bytes)
    parsed_df = pages_df.select(
        "page_id",
        "url",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
    )
    keyed_df = with_struct_fields(
        parsed_df,
        F.struct(
            _lookup_keys(lookup.totals["depths"], lookup.totals["lengths"]).alias(
                "keys"
            )
        ),
    )
    candidate_keys = F.zip_with(
        "keys",
        bloom.may_contain_each("keys"),
        lambda key, may_match: F.when(may_match, key),
    )
    probed_df = with_struct_fields(
        keyed_df, F.struct(F.array_compact(candidate_keys).alias("hits"))
    )

    hits = checkpoint(
        probed_df.select(*PAGE_COLUMNS, F.posexplode("hits").alias("position", "key"))
    )
    distinct_pages_df = (
        join_lookup(hits, lookup.select("key", "rule", "verdict"), ["key"], "left")
        .groupBy(*PAGE_COLUMNS)
        .agg(
            F.expr("max(struct(length(rule), verdict, rule)) AS best"),
            F.expr("bool_or(rule IS NULL AND verdict IS NOT NULL) AS listed"),
            F.expr("count_if(position = 0) AS n_rows"),
        )
    )
    checked_df = split_large_counts(distinct_pages_df, "n_rows").selectExpr(
        *PAGE_COLUMNS,
        "best.rule",
        "best.verdict",
        "listed",
        "explode(sequence(1, n_rows)) AS copy",
    )
    return union_by_name(
        [checked_df, probed_df.where("size(hits) = 0").select(*PAGE_COLUMNS)]
    ).selectExpr(
        *PAGE_COLUMNS,
        "rule",
        f"coalesce(verdict, '{ALLOW}') AS verdict",
        "coalesce(listed, false) AS listed",
    )


def _build_rule_lookup(
    rules_df: DataFrame, blocklist_df: DataFrame | None
) -> Checkpoint:
    """Build a lookup table with one row per ``key``. Its totals hold the rules' host ``depths`` and path ``lengths``."""
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    entries_df = rules_df.where(host != "").select(
        _rule_key(host, path).alias("key"),
        F.concat(host, path).alias("rule"),
        F.size(F.split(host, r"\.")).alias("depth"),
        F.length(path).alias("length"),
        F.when(F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict"))
        .otherwise("invalid")
        .alias("verdict"),
    )
    if blocklist_df is not None:
        blocked_keys_df = blocklist_df.where(extract_host("url") != "").select(
            canonicalize_url("url").alias("key")
        )
        entries_df = union_by_name(
            [entries_df, blocked_keys_df.withColumn("verdict", F.lit(BLOCK))]
        )
    lookup = checkpoint(
        entries_df.groupBy("key", "rule", "depth", "length").agg(
            F.expr("max(verdict) AS verdict")
        ),
        depths="collect_set(depth)",
        lengths="collect_set(length)",
        n_invalid="count_if(verdict = 'invalid')",
    )
    if lookup.totals["n_invalid"]:
        raise ValueError(f"the verdict of a rule must be {ALLOW!r} or {BLOCK!r}")
    return lookup


def _lookup_keys(host_depths: list[int], path_lengths: list[int]) -> Column:
    """Return a URL's join keys: each host suffix and path prefix pair of the given sizes, plus the canonical URL."""

    def filter_sizes(sizes: list[int], limit: Column) -> Column:
        return F.filter(
            F.lit(sorted(sizes)).cast("array<int>"), lambda size: size <= limit
        )

    def build_keys_for_depth(depth: Column) -> Column:
        domain = F.call_function("substring_index", F.col("host"), F.lit("."), -depth)
        return F.transform(
            filter_sizes(path_lengths, F.length("path")),
            lambda length: _rule_key(domain, F.left("path", length)),
        )

    keys_by_depth = F.transform(
        filter_sizes(host_depths, F.size(F.split("host", r"\."))), build_keys_for_depth
    )
    return F.array_append(F.flatten(keys_by_depth), canonicalize_url("url"))


def _rule_key(host: Column, path: Column) -> Column:
    """Build a rule's join key. Canonical URLs never contain ``#``, so it cannot collide with a blocklist key."""
    return F.concat(host, F.lit("#"), path)


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.coalesce(
        F.regexp_extract(url, r"://([^/?#]*)([^?#]*)\??([^#]*)", group), F.lit("")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
