"""Group near-duplicate documents by HyperMinHash LSH banding, verifying every link on the full shingle sets.

Documents whose sketches share a band fall into the same *bucket*. The pairs in a bucket are never materialised:

1. Documents with identical shingle sets are linked immediately and deduplicated, keeping the first.
2. Every member of a bucket is compared with the bucket's first document, its *anchor*. This takes linear time and
   connects a group of near duplicates of any size.
3. A bucket is resolved once all its members are in one connected component. It is *crowded* if many are still outside
   its largest component, as with pages that share a site template. An exact filter on their rarest shingles splits it.
4. The remaining buckets are partitioned into tiles of bounded size, which compare only members of different
   components, so no link that could change a group is missed.

Steps 2 and 4 first estimate similarity from the sketches. Only the texts of candidates that pass are sent to a tile.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coterie.llm import hyperminhash
from coterie.llm.arrays import RaggedArray
from coterie.llm.bloom import BloomFilter
from coterie.llm.frames import (
    ROW_STRUCT_COLUMN,
    Columns,
    materialized_lookup,
    map_tiles,
    make_struct_udf,
    restore_input_columns,
    sanitize_text,
    with_struct_fields,
    nest_input_columns,
)
from coterie.llm.rare_shingles import (
    RareShingleLists,
    build_rare_shingle_lists,
    find_candidate_shingles,
)
from coterie.operators.components import connected_components
from coterie.operators.graph import Graph
from coterie.operators.joins import (
    join_unskewed,
    join_lookup,
    union_by_name,
    with_group_aggregates,
)
from coterie.sources.checkpoints import Checkpoint, checkpoint
from coterie.sources.tables import EDGE_SCHEMA

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Target shingle count per block: about 250 short documents, or fewer long ones. A tile holds two blocks.
BLOCK_LOAD = 500_000
DOCUMENT_LOAD_EXPR = "greatest(n_shingles, 2000)"

# A bucket is crowded if the members outside its largest component fill more than this fraction of a block.
CROWDED_SHARE = 1 / 8

# Sentinel band for a bucket that covers all the bands of its members.
ANY_BAND = -1

SKETCH_SCHEMA = "n_shingles BIGINT, digest BINARY, sketch BINARY, bands ARRAY<BIGINT>"
REQUESTER_COLUMNS = ["owner", "text_id", "load"]
TILE_KEYS = ["bucket", "low_block", "high_block"]
REQUEST_SCHEMA = "bucket BIGINT, low_block BIGINT, high_block BIGINT, text_id BIGINT, partners ARRAY<BIGINT>"


@dataclass(frozen=True)
class _SearchConfig:
    shingle_words: int
    threshold: float
    band_width: int
    block_load: int


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    other_versions: DataFrame | None = None,
    block_load: int = BLOCK_LOAD,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each ``(doc_id, text)`` row, ignoring other columns.

    Documents are linked if the Jaccard similarity of their word shingles is at least ``threshold``. Each connected
    component is a group, identified by its smallest id. The document with that id is marked ``kept``.

    ``other_versions`` holds additional ``(doc_id, text)`` rows for the same documents, such as their texts before line
    removal. They create links like the documents' own texts but produce no output rows.

    Null texts and texts without words are never linked. Neither are rows with a null id, which get a null
    ``component_id`` and are kept. Rows with the same id count as one document and are all assigned its group. Texts are
    never truncated, and empty input returns no rows. ``block_load`` bounds memory use per task and does not affect the
    result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    search = _SearchConfig(
        shingle_words, threshold, hyperminhash.band_width(threshold), block_load
    )
    versions = union_by_name(
        rows.select(
            F.col("doc_id").cast("long"),
            sanitize_text().alias("text"),
            F.lit(is_own).alias("is_own"),
        )
        for rows, is_own in ((docs, True), (other_versions, False))
        if rows is not None
    ).withColumn("text_id", F.xxhash64("doc_id", "text"))
    texts = versions.drop("is_own")
    sketch_udf = make_struct_udf(
        docs.sparkSession, partial(_sketch_texts, search), SKETCH_SCHEMA
    )
    sketched = with_struct_fields(versions, sketch_udf("text")).drop("text")
    summaries = checkpoint(
        sketched.withColumn("row_no", F.monotonically_increasing_id())
    )
    materialize = summaries.derive

    distinct_sets, duplicate_links = _deduplicate_shingle_sets(
        summaries.subset("doc_id IS NOT NULL AND n_shingles > 0")
    )
    members = _bucket_members(summaries.expand(distinct_sets, summaries.n_rows), search)
    bucketed_ids = materialize(
        members.frame.selectExpr(
            "explode(array(text_id, anchor)) AS text_id"
        ).distinct()
    )
    distinct_sketches = distinct_sets.selectExpr(
        "text_id", "doc_id AS owner", "n_shingles", "sketch"
    )
    sketches = materialize(join_unskewed(distinct_sketches, bucketed_ids, ["text_id"]))

    candidate_pairs = members.expand(
        _find_candidate_anchors(members, sketches, search), members.n_rows
    )
    anchor_links = _anchor_links(texts, candidate_pairs, search)
    labelled_members = materialize(_with_component(members.frame, anchor_links))
    unresolved_members = _unresolved_members(labelled_members, sketches, texts, search)
    tile_links = _confirmed_links(
        texts, materialize(_tile_requests(unresolved_members, search)), search
    )

    links = materialize(
        union_by_name([duplicate_links, anchor_links.frame, tile_links.frame])
    )
    groups = _with_component(
        summaries.frame.where("is_own").select("doc_id", "n_shingles"), links
    )
    return groups.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    other_versions: DataFrame | None = None,
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`near_duplicate_groups`, plus all rows with a null id.

    If several rows share a group's smallest id, the one whose text sorts first is kept.
    """
    groups = checkpoint(
        near_duplicate_groups(docs, shingle_words, threshold, other_versions).select(
            "doc_id", "kept"
        )
    )
    duplicate_ids = groups.derive(
        groups.frame.groupBy("doc_id", "kept")
        .count()
        .where("doc_id IS NOT NULL AND (NOT kept OR count > 1)"),
        n_repeated="count_if(kept)",
    )
    rows = nest_input_columns(docs, doc_id=F.col("doc_id").cast("long"))
    deduplicated = join_unskewed(rows, duplicate_ids, ["doc_id"], "left_anti")
    if n_repeated := duplicate_ids.totals["n_repeated"]:
        repeated_rows = join_unskewed(
            rows, duplicate_ids.subset("kept", n_repeated), ["doc_id"], "left_semi"
        )
        first_row = F.expr(
            f"min_by({ROW_STRUCT_COLUMN}, struct({ROW_STRUCT_COLUMN}.text, string({ROW_STRUCT_COLUMN}))) AS {ROW_STRUCT_COLUMN}"
        )
        deduplicated = deduplicated.unionByName(
            repeated_rows.groupBy("doc_id").agg(first_row)
        )
    return restore_input_columns(deduplicated)


def _sketch_texts(search: _SearchConfig, texts: pa.Array) -> Columns:
    sets = hyperminhash.shingle_sets(texts, search.shingle_words)
    registers = hyperminhash.sketch(sets)
    bands = hyperminhash.band_keys(registers, search.band_width)
    return {
        "n_shingles": sets.sizes,
        "digest": [xxhash.xxh3_128_digest(sets.item(i)) for i in range(len(texts))],
        "sketch": hyperminhash.pack(registers),
        "bands": RaggedArray(
            bands.ravel(), np.arange(len(texts) + 1) * bands.shape[1]
        ).to_lists(),
    }


def _deduplicate_shingle_sets(summaries: Checkpoint) -> tuple[DataFrame, DataFrame]:
    """Return the first row for each distinct shingle set, and the links between that row and its duplicates."""
    duplicate_digests = (
        summaries.frame.groupBy("digest")
        .agg(
            F.expr("min(struct(doc_id, row_no)) AS first"), F.expr("count(1) AS n_rows")
        )
        .where("n_rows > 1")
    )
    with_first = materialized_lookup(
        summaries, duplicate_digests.drop("n_rows"), ["digest"], "left"
    )
    duplicate_links = with_first.where("first.doc_id <> doc_id").selectExpr(
        "first.doc_id AS src", "doc_id AS dst"
    )
    return with_first.where("first IS NULL OR first.row_no = row_no"), duplicate_links


def _bucket_members(summaries: Checkpoint, search: _SearchConfig) -> Checkpoint:
    """Return ``(bucket, band, doc_id, text_id, load, anchor)`` for every text in a bucket except its anchor."""
    entries = summaries.frame.selectExpr(
        "doc_id",
        "text_id",
        f"{DOCUMENT_LOAD_EXPR} AS load",
        "posexplode(bands) AS (band, bucket)",
    )
    agg_exprs = (
        "min_by(text_id, doc_id) AS anchor",
        "min(doc_id) < max(doc_id) AS is_shared",
    )
    shared_buckets = (
        entries.groupBy("bucket").agg(*map(F.expr, agg_exprs)).where("is_shared")
    )
    n_entries = summaries.n_rows * (hyperminhash.N_BUCKETS // search.band_width)
    members = join_lookup(
        summaries.expand(entries, n_entries),
        shared_buckets.drop("is_shared"),
        ["bucket"],
    )
    return summaries.derive(members.where("text_id <> anchor"))


def _with_component(
    rows: DataFrame,
    links: Checkpoint,
    key: str = "doc_id",
    output_col: str = "component_id",
) -> DataFrame:
    if not links.n_rows:
        return rows.withColumn(output_col, F.col(key))
    components = connected_components(Graph.of(links)).selectExpr(
        f"vertex_id AS {key}", f"component_id AS {output_col}"
    )
    joined = join_unskewed(rows, links.derive(components), [key], "left")
    return joined.withColumn(output_col, F.coalesce(output_col, key))


def _find_candidate_anchors(
    members: Checkpoint, sketches: Checkpoint, search: _SearchConfig
) -> DataFrame:
    """Return ``(owner, text_id, load, anchor_owner, anchor)`` for each text-anchor pair with similar sketches."""

    def compare_sketches(text_sketches, text_sizes, anchor_sketches, anchor_sizes):
        left = hyperminhash.unpack(text_sketches)
        right = hyperminhash.unpack(anchor_sketches)
        is_candidate = hyperminhash.may_reach_threshold(
            search.threshold,
            left,
            text_sizes.to_numpy(),
            right,
            anchor_sizes.to_numpy(),
        )
        return {"close": is_candidate}

    compare_udf = make_struct_udf(
        members.frame.sparkSession, compare_sketches, "close BOOLEAN"
    )
    pairs = members.frame.select("text_id", "load", "anchor").distinct()
    anchors = sketches.select(
        "text_id AS anchor",
        "owner AS anchor_owner",
        "sketch AS anchor_sketch",
        "n_shingles AS anchor_size",
    )
    return (
        join_unskewed(
            join_lookup(members.expand(pairs, members.n_rows), anchors, ["anchor"]),
            sketches,
            ["text_id"],
        )
        .where(
            compare_udf("sketch", "n_shingles", "anchor_sketch", "anchor_size")["close"]
        )
        .select(*REQUESTER_COLUMNS, "anchor_owner", "anchor")
    )


def _anchor_links(
    texts: DataFrame, pairs: Checkpoint, search: _SearchConfig
) -> Checkpoint:
    """Compare each text with its first candidate anchor, then with any others that the first pass did not link it to.

    In a group of near duplicates, a text and its other anchors share the same first anchor, so most texts are shuffled
    only once.
    """
    materialize = pairs.derive
    sorted_anchors = F.expr(
        "sort_array(collect_list(struct(anchor_owner, anchor))) AS anchors"
    )
    requesters = materialize(
        pairs.frame.groupBy(*REQUESTER_COLUMNS).agg(sorted_anchors)
    )
    first_anchors = requesters.select(
        *REQUESTER_COLUMNS, "slice(anchors, 1, 1) AS anchors"
    )
    links = _confirmed_links(
        texts, materialize(_build_anchor_requests(first_anchors, search)), search
    )

    min_neighbours = materialize(
        links.frame.groupBy("src").agg(F.expr("min(dst) AS head"))
    )
    labelled_requesters = join_unskewed(
        requesters.frame,
        min_neighbours.select("src AS owner", "head"),
        ["owner"],
        "left",
    )
    remaining_pairs = pairs.expand(
        labelled_requesters.selectExpr(
            *REQUESTER_COLUMNS, "head", "inline(slice(anchors, 2, size(anchors)))"
        ),
        pairs.n_rows,
    )
    labelled_pairs = join_lookup(
        remaining_pairs,
        min_neighbours.select("src AS anchor_owner", "head AS anchor_head"),
        ["anchor_owner"],
        "left",
    )
    unlinked_pairs = labelled_pairs.where(
        "coalesce(head, owner) <> coalesce(anchor_head, anchor_owner)"
    )
    if not (
        requesters := materialize(
            unlinked_pairs.groupBy(*REQUESTER_COLUMNS).agg(sorted_anchors)
        )
    ).n_rows:
        return links
    extra_links = _confirmed_links(
        texts, materialize(_build_anchor_requests(requesters, search)), search
    )
    return links.expand(
        union_by_name([links.frame, extra_links.frame]),
        links.n_rows + extra_links.n_rows,
    )


def _build_anchor_requests(requesters: Checkpoint, search: _SearchConfig) -> DataFrame:
    """Build the requests to compare each text with its ``anchors``.

    Each text is assigned to a single tile, partitioned by its first anchor, and its anchors are replicated to that
    tile. They are about as long as the text and count towards the tile's load.
    """
    anchor_lists = requesters.select(
        "text_id", "load", "anchors.anchor AS anchors", "anchors[0].anchor AS bucket"
    )
    return (
        with_group_aggregates(
            anchor_lists,
            ["bucket"],
            n_blocks=f"ceil(sum(load * (1 + size(anchors))) / {search.block_load})",
        )
        .selectExpr("*", "pmod(xxhash64(text_id), n_blocks) AS high_block")
        .selectExpr(
            "*", "0L AS low_block", "explode(array_append(anchors, text_id)) AS needed"
        )
        .selectExpr(
            *TILE_KEYS,
            "needed AS text_id",
            "IF(needed = text_id, anchors, array()) AS partners",
        )
        .distinct()
    )


def _unresolved_buckets(
    members: Checkpoint, search: _SearchConfig, *extra_keys: str
) -> Checkpoint:
    """Return the buckets that span multiple components.

    Each row has the largest component, the block counts for it and for the rest, and the comparison cost (``work``).
    """
    return members.derive(
        members.frame.groupBy("bucket", *extra_keys, "component_id")
        .agg(F.expr("sum(load) AS load"))
        .groupBy("bucket", *extra_keys)
        .agg(
            F.expr("max(struct(load, component_id)) AS main"),
            F.expr("sum(load) AS load"),
        )
        .where("load > main.load")
        .selectExpr(
            "bucket",
            *extra_keys,
            "main.component_id AS main_id",
            f"ceil(main.load / {search.block_load}) AS n_main",
            f"ceil((load - main.load) / {search.block_load}) AS n_other",
            "double(load) * (load - main.load) AS work",
            f"load - main.load > {search.block_load * CROWDED_SHARE}D AS crowded",
        ),
        n_crowded="count_if(crowded)",
    )


def _unresolved_members(
    members: Checkpoint, sketches: Checkpoint, texts: DataFrame, search: _SearchConfig
) -> DataFrame:
    """Return the members of unresolved buckets with their sketches, filtering crowded buckets by ``rare`` shingles.

    Texts connected by rare shingles form a *family*. Links never cross families.
    """
    unresolved_buckets = _unresolved_buckets(members, search)
    with_bucket_stats = join_lookup(members, unresolved_buckets, ["bucket"])
    uncrowded = join_unskewed(
        with_bucket_stats.where("NOT crowded"), sketches, ["text_id"]
    )
    if not unresolved_buckets.totals["n_crowded"]:
        return uncrowded.withColumn("rare", F.lit(None).cast("array<int>"))

    materialize = members.derive
    crowded = with_bucket_stats.where("crowded")
    crowded_ids = materialize(
        crowded.select("text_id", "load", "component_id").distinct()
    )
    crowded_texts = crowded_ids.expand(
        _fetch_texts(texts, crowded_ids), crowded_ids.n_rows
    )
    candidate_shingles = find_candidate_shingles(
        crowded_texts, search.shingle_words, search.threshold
    ).frame
    family_edges = materialize(
        candidate_shingles.where("first_id < text_id")
        .selectExpr("first_id AS src", "text_id AS dst")
        .distinct()
    )
    candidates = join_unskewed(
        join_unskewed(
            build_rare_shingle_lists(candidate_shingles), crowded_ids, ["text_id"]
        ),
        sketches,
        ["text_id"],
    )
    families = materialize(
        _with_component(candidates, family_edges, "text_id", "family")
    )
    return union_by_name(
        [
            uncrowded,
            _family_members(
                crowded.select("bucket", "band", "text_id"), families, search
            ),
        ]
    )


def _family_members(
    entries: DataFrame, families: Checkpoint, search: _SearchConfig
) -> DataFrame:
    """Split the buckets by family and return the members of those that remain unresolved.

    Near duplicates collide in almost every band, so a family is treated as a single bucket when that is cheaper.
    """
    family_labels = families.select("text_id", "family", "load", "component_id")
    single_bucket_entries = family_labels.frame.selectExpr(
        "*", "0L AS bucket", f"{ANY_BAND} AS band"
    )
    all_entries = union_by_name(
        [join_unskewed(entries, family_labels, ["text_id"]), single_bucket_entries]
    )
    members = families.derive(
        all_entries.withColumn("bucket", F.xxhash64("bucket", "family"))
    )
    cost_exprs = {
        "at_once": f"sum(IF(band = {ANY_BAND}, work, 0))",
        "by_band": f"sum(IF(band = {ANY_BAND}, 0, work))",
    }
    bucket_costs = with_group_aggregates(
        _unresolved_buckets(members, search, "family", "band"), ["family"], **cost_exprs
    )
    selected_buckets = bucket_costs.where(
        f"(band = {ANY_BAND}) = (at_once <= by_band)"
    ).drop("family", "band")
    sketches = families.select("text_id", "n_shingles", "sketch", "rare")
    return join_unskewed(
        join_lookup(members, selected_buckets, ["bucket"]), sketches, ["text_id"]
    )


def _tile_requests(members: DataFrame, search: _SearchConfig) -> DataFrame:
    """Build the remaining comparison requests, between members of the same bucket in different components.

    The blocks of a bucket's largest component are numbered last. They are paired with all the other blocks but not
    with each other.
    """
    is_main = "component_id = main_id"
    hash_expr = "xxhash64(text_id)"
    tiles = (
        members.selectExpr(
            "*",
            f"IF({is_main}, n_other + pmod({hash_expr}, n_main), pmod({hash_expr}, n_other)) AS block",
            f"explode(sequence(0L, IF({is_main}, n_other, n_other + n_main) - 1)) AS met",
        )
        .selectExpr(
            "*", "least(block, met) AS low_block", "greatest(block, met) AS high_block"
        )
        .select(
            *TILE_KEYS,
            "band",
            "block",
            "text_id",
            "component_id",
            "n_shingles",
            "sketch",
            "rare",
        )
    )
    return map_tiles(
        tiles, TILE_KEYS, partial(_find_tile_candidates, search), REQUEST_SCHEMA
    )


def _find_tile_candidates(search: _SearchConfig, tile: pa.RecordBatch) -> Columns:
    """Find tile members with a candidate match in another component. A pair is checked only in its first shared band."""
    ids, blocks, components = (
        tile[name].to_numpy() for name in ("text_id", "block", "component_id")
    )
    band, low_block, high_block = (
        tile[name][0].as_py() for name in ("band", "low_block", "high_block")
    )
    registers = hyperminhash.unpack(tile["sketch"])
    sizes = tile["n_shingles"].to_numpy()
    bands = hyperminhash.band_keys(registers, search.band_width)
    rare_shingles = (
        None if tile["rare"].null_count else RareShingleLists.of(tile["rare"])
    )

    partners = [ids[:0]] * len(ids)
    is_needed = np.zeros(len(ids), bool)
    for row in np.flatnonzero(blocks == low_block):
        pair_mask = ids > ids[row] if low_block == high_block else blocks == high_block
        candidates = np.flatnonzero(pair_mask & (components != components[row]))
        band_matches = bands[candidates] == bands[row]
        candidates = candidates[
            (
                band_matches.any(axis=1)
                if band == ANY_BAND
                else band_matches.argmax(axis=1) == band
            )
        ]
        if rare_shingles and len(candidates):
            candidates = candidates[rare_shingles.may_match(row, candidates)]
        if len(candidates):
            sketch_and_size = registers[row], sizes[row]
            matches = candidates[
                hyperminhash.may_reach_threshold(
                    search.threshold,
                    *sketch_and_size,
                    registers[candidates],
                    sizes[candidates],
                )
            ]
            partners[row], is_needed[matches] = ids[matches], True
            is_needed[row] |= len(matches) > 0
    rows = np.flatnonzero(is_needed)
    return {name: tile[name].take(rows) for name in (*TILE_KEYS, "text_id")} | {
        "partners": [partners[row] for row in rows]
    }


def _fetch_texts(texts: DataFrame, wanted: Checkpoint) -> DataFrame:
    """Join ``doc_id`` and ``text`` onto ``wanted``. A Bloom filter keeps most other texts out of the shuffle."""
    prefiltered = texts.where(BloomFilter.of(wanted, "text_id").may_contain("text_id"))
    return join_unskewed(prefiltered.distinct(), wanted, ["text_id"])


def _confirmed_links(
    texts: DataFrame, wanted: Checkpoint, search: _SearchConfig
) -> Checkpoint:
    """Verify requested pairs on the full shingle sets, sending each text once per tile regardless of partner count."""
    if not wanted.n_rows:
        return wanted.select("text_id AS src", "text_id AS dst")
    links = map_tiles(
        _fetch_texts(texts, wanted),
        TILE_KEYS,
        partial(_verify_tile_links, search),
        EDGE_SCHEMA,
    )
    return wanted.derive(links.where("src <> dst"))


def _verify_tile_links(search: _SearchConfig, tile: pa.RecordBatch) -> Columns:
    """Return a spanning forest of the verified links in a tile, skipping pairs that are already connected."""
    ids, sets = tile["text_id"].to_numpy(), hyperminhash.shingle_sets(
        tile["text"], search.shingle_words
    )
    codes, distinct_shingles = pd.factorize(sets.values)
    sets, sizes = RaggedArray(codes, sets.offsets), sets.sizes
    numerator, denominator = (
        Fraction(search.threshold).limit_denominator().as_integer_ratio()
    )

    roots = np.arange(len(ids))
    in_current_set = np.zeros(len(distinct_shingles), bool)
    src = []
    dst = []
    for row in np.flatnonzero(tile["partners"].value_lengths()):
        candidates = np.flatnonzero(
            np.isin(ids, tile["partners"][row].values) & (roots != roots[row])
        )
        if not len(candidates):
            continue
        candidate_sets = RaggedArray.of_sizes(
            np.concatenate([sets.item(candidate) for candidate in candidates]),
            sizes[candidates],
        )
        in_current_set[sets.item(row)] = True
        n_common = candidate_sets.sums(in_current_set[candidate_sets.values], np.int64)
        in_current_set[sets.item(row)] = False
        matches = candidates[
            n_common * denominator
            >= (sizes[row] + sizes[candidates] - n_common) * numerator
        ]
        for root in set(roots[matches]):
            src.append(roots[row])
            dst.append(root)
            roots[roots == roots[row]] = root
    return {
        "src": tile["doc_id"].to_numpy()[src],
        "dst": tile["doc_id"].to_numpy()[dst],
    }
