"""Exact prefix filtering for set-similarity joins, robust to shared boilerplate (Xiao, Wang, Lin and Yu 2008).

Shingles are ordered globally by ascending document frequency. Two sets with a large overlap must share a shingle early
in that order: within the *probing prefix* of the larger set and the shorter *indexing prefix* of the smaller one.
Template shingles are frequent and sort last, so pages built from the same template only pass the filter if their own
content also overlaps.
"""

from fractions import Fraction
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coterie.functions.arithmetic import total
from coterie.llm.arrays import RaggedArray
from coterie.llm.frames import Columns, map_texts, map_tiles
from coterie.llm.hyperminhash import shingle_sets
from coterie.operators.joins import join_lookup, union_by_name
from coterie.sources.checkpoints import Checkpoint

# Approximate number of shingles per block of texts, and per shard of the shingle counts.
BLOCK_SHINGLES = 500_000
COUNT_SCHEMA = (
    "block BIGINT, shard BIGINT, shingles ARRAY<BIGINT>, counts ARRAY<BIGINT>"
)


def find_candidate_shingles(
    texts: Checkpoint, shingle_words: int, threshold: float
) -> Checkpoint:
    """Return ``(text_id, shingle, leads, first_id)`` for prefix shingles that could be a similar pair's first match.

    A candidate shingle is in the indexing prefix of one text (``leads``) and the probing prefix of another.
    ``first_id`` is the smallest id among the texts with that shingle in their prefix. An input row ``(text_id, text)``
    that produces no output has no match at the similarity ``threshold``.

    Counts are pre-aggregated by block, so a shingle is shuffled once per block however many of its texts contain it.
    """
    shingled_df = map_texts(
        texts.frame,
        partial(_list_shingles, shingle_words),
        "text_id BIGINT, shingles ARRAY<BIGINT>",
    )
    sets = texts.derive(shingled_df, n_shingles=total("size(shingles)"))
    n_blocks = 1 + sets.totals["n_shingles"] // BLOCK_SHINGLES
    blocks_df = sets.frame.selectExpr(
        "*", f"pmod(xxhash64(text_id), {n_blocks}) AS block"
    )
    block_counts_df = map_tiles(
        blocks_df, ["block"], partial(_count_block, n_blocks), COUNT_SCHEMA
    )
    global_counts_df = map_tiles(
        block_counts_df, ["shard"], _sum_shard_counts, COUNT_SCHEMA
    ).drop("shard")
    schema = "text_id BIGINT, shingle BIGINT, leads BOOLEAN"
    prefixes = sets.derive(
        map_tiles(
            union_by_name([blocks_df, global_counts_df]),
            ["block"],
            partial(_list_prefixes, threshold),
            schema,
        )
    )
    candidates_df = (
        prefixes.frame.groupBy("shingle")
        .agg(
            F.expr("min(text_id) AS first_id"),
            F.expr("bool_or(leads) AND min(text_id) < max(text_id) AS tells"),
        )
        .where("tells")
    )
    return prefixes.derive(
        join_lookup(prefixes, candidates_df.drop("tells"), ["shingle"])
    )


def build_rare_shingle_lists(candidates_df: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`find_candidate_shingles` into ``(text_id, rare)``.

    Each entry of ``rare`` packs a 31-bit shingle hash with the ``leads`` flag in the lowest bit.
    """
    return candidates_df.groupBy("text_id").agg(
        F.expr("collect_set(hash(shingle) & -2 | int(leads)) AS rare")
    )


class RareShingleLists(NamedTuple):
    """The decoded output of :func:`build_rare_shingle_lists` for the texts in one tile."""

    codes: RaggedArray
    leads: np.ndarray

    @classmethod
    def of(cls, lists: pa.ListArray) -> Self:
        entries = RaggedArray.of_lists(lists)
        return cls(
            RaggedArray(pd.factorize(entries.values >> 1)[0], entries.offsets),
            (entries.values & 1).astype(bool),
        )

    def may_match(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return whether each of ``other_rows`` shares a shingle with ``row`` that is in either text's indexing prefix."""
        row_slice = slice(*self.codes.offsets[row : row + 2])
        in_probe_prefix, in_index_prefix = np.zeros((2, len(self.leads)), bool)
        in_probe_prefix[self.codes.values[row_slice]] = in_index_prefix[
            self.codes.values[row_slice][self.leads[row_slice]]
        ] = True
        other_indices = RaggedArray.ranges(
            self.codes.offsets[other_rows], self.codes.sizes[other_rows]
        )
        codes = self.codes.values[other_indices.values]
        return (
            other_indices.counts(
                in_index_prefix[codes]
                | in_probe_prefix[codes] & self.leads[other_indices.values]
            )
            > 0
        )


def _list_shingles(shingle_words: int, texts: pa.RecordBatch) -> Columns:
    sets = shingle_sets(texts["text"], shingle_words)
    return {
        "text_id": texts["text_id"],
        "shingles": RaggedArray(sets.values.view(np.int64), sets.offsets).to_lists(),
    }


def _count_block(n_shards: int, block: pa.RecordBatch) -> Columns:
    """Compute the document frequency of each shingle within a block, returning one row per shard."""
    shingles, counts = np.unique(
        RaggedArray.of_lists(block["shingles"]).values, return_counts=True
    )
    order = np.argsort(shingles % n_shards)
    shards, sizes = np.unique(shingles % n_shards, return_counts=True)
    return {
        "block": np.full(len(shards), block["block"][0].as_py()),
        "shard": shards,
        "shingles": RaggedArray.of_sizes(shingles[order], sizes).to_lists(),
        "counts": RaggedArray.of_sizes(counts[order], sizes).to_lists(),
    }


def _sum_shard_counts(shard: pa.RecordBatch) -> Columns:
    """Replace each row's block-level counts with global counts, dropping shingles that occur in only one text."""
    shingles = RaggedArray.of_lists(shard["shingles"])
    codes = pd.factorize(shingles.values)[0]
    counts = np.bincount(codes, RaggedArray.of_lists(shard["counts"]).values).astype(
        np.int64
    )[codes]
    return {
        "block": shard["block"],
        "shard": shard["shard"],
        "shingles": shingles.where(counts > 1).to_lists(),
        "counts": RaggedArray(counts, shingles.offsets).where(counts > 1).to_lists(),
    }


def _list_prefixes(threshold: float, block: pa.RecordBatch) -> Columns:
    """Return the non-unique shingles in each text's probing prefix, given a block's texts and global shingle counts."""
    texts = block.filter(block["counts"].is_null())
    count_rows = block.filter(block["counts"].is_valid())
    sets, shingles, counts = map(
        RaggedArray.of_lists,
        (texts["shingles"], count_rows["shingles"], count_rows["counts"]),
    )
    rarest_first = shingles.values[np.lexsort((shingles.values, counts.values))]
    ranks = pd.Index(rarest_first).get_indexer(sets.values)
    shared_ranks = RaggedArray(ranks, sets.offsets).where(ranks >= 0)
    row_indices = shared_ranks.owners
    positions = shared_ranks.positions
    sorted_ranks = shared_ranks.values[np.lexsort((shared_ranks.values, row_indices))]

    numerator, denominator = Fraction(threshold).limit_denominator().as_integer_ratio()
    # Shingles unique to one text sort first. They count towards the prefix length but are not emitted.
    in_probe_prefix, in_index_prefix = (
        positions
        < (shared_ranks.sizes + 1 - (sets.sizes * num + den - 1) // den)[row_indices]
        for num, den in (
            (numerator, denominator),
            (2 * numerator, numerator + denominator),
        )
    )
    return {
        "text_id": texts["text_id"].take(row_indices[in_probe_prefix]),
        "shingle": rarest_first[sorted_ranks[in_probe_prefix]],
        "leads": in_index_prefix[in_probe_prefix],
    }
