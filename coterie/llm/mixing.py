"""Mix the sources of a corpus to target weights using balanced sampling.

If a source's target is 1.4 times its size, every document is included once, plus once more with probability 0.4.
Independent draws would miss the target by several long documents. The cube method (Deville and Tillé 2004) instead
updates the inclusion probabilities by a random walk that preserves the expected word and document counts, until all
but two are 0 or 1. Each source is split into small shards that are sampled in parallel. Their undecided documents are
pooled and sampled again (Chauvet 2009), so only the last two documents of each source are rounded.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coterie.llm.frames import (
    ROW_STRUCT_COLUMN,
    Columns,
    collect_bounded,
    split_large_counts,
    map_tiles,
    restore_input_columns,
    nest_input_columns,
)
from coterie.operators.joins import join_unskewed, join_lookup, union_by_name
from coterie.sources.checkpoints import checkpoint
from coterie.sources.tables import create_report_df

type Source = str | None
type Weights = Mapping[Source, float] | Callable[
    [Sequence[Source]], Mapping[Source, float]
]

MAX_EPOCHS = 3
MAX_SOURCES = 100_000
SHARD_DOCUMENTS = 256
N_CONSTRAINTS = 2
TOLERANCE = 1e-9

SOURCE_SCHEMA = """source STRING, source_no BIGINT, source_size BIGINT, target DOUBLE,
    epochs BIGINT, chance DOUBLE, n_shards BIGINT"""
SAMPLE_SCHEMA = """source_no BIGINT, shard BIGINT, n_shards BIGINT,
    doc_id BIGINT, identity BIGINT, size BIGINT, n_rows BIGINT, chance DOUBLE"""


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
    max_sources: int = MAX_SOURCES,
) -> DataFrame:
    """Return ``(doc_id, size, source_size, target, taken, copies, source)`` for each ``(doc_id, text, source)`` row.

    Sizes are word counts. The mix is ``share`` times the corpus size, allocated by :func:`compute_source_targets`.
    ``weights`` is a mapping from source to weight (0 if missing), or a callable that builds one from the sources
    sorted by code point, nulls last. The result is deterministic for a given seed, regardless of row order or
    partitioning.

    A null text has size 0, and a null source or id is treated as a regular value. For duplicate rows, the inclusion
    probabilities are summed: the integer part is the number of extra copies, and only the fractional part is sampled.
    Texts are never truncated. Other columns are ignored, and empty input returns no rows.

    Raises:
        ValueError: if there are more than ``max_sources`` sources, since targets are computed on the driver.
    """
    sampled = _sample_documents(docs, weights, share, max_epochs, seed, max_sources)
    copies = F.expr("epochs + bigint(n_before + copy_no < n_extra)")
    rows = _replicate_rows(split_large_counts(sampled, "n_rows"), "n_rows").withColumn(
        "copies", copies
    )
    return rows.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
    max_sources: int = MAX_SOURCES,
) -> DataFrame:
    """Replicate each row, with all its columns, the number of times given by :func:`plan_mix`.

    If only some of the rows with the same id, source and text get an extra copy, one representative row is used for
    all of those copies.
    """
    sampled = _sample_documents(
        docs, weights, share, max_epochs, seed, max_sources
    ).where("epochs + n_extra > 0")
    planned = sampled.selectExpr(
        "coalesce(doc_id, 0) AS doc_id",
        "identity",
        "epochs + n_extra DIV n_rows AS copies",
        "n_extra % n_rows AS n_odd",
    )
    copy_counts = checkpoint(planned, n_odd="count_if(n_odd > 0)")
    join_keys = ["doc_id", "identity"]
    rows = nest_input_columns(
        docs, doc_id=F.expr("coalesce(bigint(doc_id), 0)"), identity=_row_fingerprint()
    )
    selected = join_unskewed(rows, copy_counts, join_keys).select(
        ROW_STRUCT_COLUMN, "copies"
    )
    if n_with_remainder := copy_counts.totals["n_odd"]:
        remainder_groups = join_lookup(
            rows, copy_counts.subset("n_odd > 0", n_with_remainder), join_keys
        ).groupBy(*join_keys, "n_odd")
        representatives = remainder_groups.agg(
            F.expr(
                f"min_by({ROW_STRUCT_COLUMN}, string({ROW_STRUCT_COLUMN})) AS {ROW_STRUCT_COLUMN}"
            )
        )
        selected = selected.union(
            split_large_counts(representatives, "n_odd").select(
                ROW_STRUCT_COLUMN, "n_odd"
            )
        )
    return restore_input_columns(
        _replicate_rows(selected.where("copies > 0"), "copies")
    )


def cycling_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign the repeating weights 1, 2, 3 to the sources in order."""
    return {source: position % 3 + 1 for position, source in enumerate(sources)}


def compute_source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    share: float = 1,
    max_epochs: float = MAX_EPOCHS,
) -> dict[Source, Fraction]:
    """Allocate words by weight, capping each source at ``max_epochs`` times its size and redistributing the excess."""
    if min(share, max_epochs, *weights.values()) < 0:
        raise ValueError("weights, share and epochs cannot be negative")
    positive_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    remaining_words = Fraction(share) * sum(sizes.values())
    remaining_weight = sum(positive_weights.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        targets[source] = min(
            remaining_words * positive_weights[source] / remaining_weight,
            Fraction(max_epochs) * sizes[source],
        )
        remaining_words -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


def _row_fingerprint() -> Column:
    return F.xxhash64(F.isnull("doc_id"), F.isnull("source"), "source", "text")


def _replicate_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times with a zero-based ``copy_no``, exploding twice to bound the array size."""
    return rows.selectExpr(
        "*", f"explode(sequence(0L, {count_col} - 1, 65536L)) AS first_copy"
    ).selectExpr(
        "*",
        f"explode(sequence(first_copy, least(first_copy + 65536, {count_col}) - 1)) AS copy_no",
    )


def _sample_documents(
    docs: DataFrame,
    weights: Weights,
    share: float,
    max_epochs: float,
    seed: int,
    max_sources: int,
) -> DataFrame:
    """Sample each distinct row: all ``n_rows`` occurrences get ``epochs`` copies, and ``n_extra`` get one more."""
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("long")
    # Wrap the source in a struct to make the join null-safe.
    group_keys = (
        F.col("doc_id").cast("long"),
        F.struct("source").alias("stratum"),
        _row_fingerprint().alias("identity"),
    )
    distinct_docs = checkpoint(
        docs.groupBy(*group_keys, word_count.alias("size")).agg(
            F.expr("count(1) AS n_rows")
        )
    )
    sources = checkpoint(
        _build_source_table(
            distinct_docs.frame, weights, share, max_epochs, max_sources
        )
    )

    with_rates = join_lookup(
        distinct_docs,
        sources.select("struct(source) AS stratum", "source_no", "chance", "n_shards"),
        ["stratum"],
    )
    shard_cols = {
        "shard": F.expr("pmod(xxhash64(doc_id, identity), n_shards)"),
        "chance": F.expr("chance * n_rows % 1"),
    }
    undecided = with_rates.drop("stratum").withColumns(shard_cols)
    decided = []
    fan_in = SHARD_DOCUMENTS // N_CONSTRAINTS
    while True:
        shard_samples = map_tiles(
            undecided,
            ["source_no", "shard"],
            partial(_sample_shard, seed),
            SAMPLE_SCHEMA,
        )
        round_result = distinct_docs.derive(
            shard_samples, n_undecided="count_if(chance NOT IN (0, 1))"
        )
        decided.append(round_result.frame.where("chance IN (0, 1)"))
        if not round_result.totals["n_undecided"]:
            break
        merged_shard_cols = {
            "shard": F.expr(f"shard DIV {fan_in}"),
            "n_shards": F.expr(f"ceil(n_shards / {fan_in})"),
        }
        undecided = round_result.frame.where("chance NOT IN (0, 1)").withColumns(
            merged_shard_cols
        )
    sampled = join_lookup(
        union_by_name(decided),
        sources.select("* EXCEPT (chance, n_shards)", "chance AS rate"),
        ["source_no"],
    )
    return sampled.withColumn(
        "n_extra", F.expr("floor(rate * n_rows) + bigint(chance)")
    )


def _build_source_table(
    distinct_docs: DataFrame,
    weights: Weights,
    share: float,
    max_epochs: float,
    max_sources: int,
) -> DataFrame:
    totals = distinct_docs.groupBy("stratum.source").agg(
        F.expr("sum(size * n_rows) AS size"), F.expr("count(1) AS n_units")
    )
    sources = sorted(
        collect_bounded(totals, max_sources, "sources"),
        key=lambda row: (row.source is None, row.source),
    )
    sizes = {row.source: row.size for row in sources}
    targets = compute_source_targets(
        sizes, weights(list(sizes)) if callable(weights) else weights, share, max_epochs
    )
    rows = []
    for source_no, (source, size, n_distinct) in enumerate(sources):
        epochs, probability = divmod(targets[source] / max(size, 1), 1)
        n_shards = math.ceil(n_distinct / SHARD_DOCUMENTS)
        rows.append(
            (
                source,
                source_no,
                size,
                float(targets[source]),
                epochs,
                float(probability),
                n_shards,
            )
        )
    return create_report_df(distinct_docs.sparkSession, rows, SOURCE_SCHEMA)


def _sample_shard(seed: int, shard: pa.RecordBatch) -> Columns:
    shard = shard.sort_by(
        [("size", "descending"), ("doc_id", "ascending"), ("identity", "ascending")]
    )
    source_no, shard_no, n_shards = (
        shard[name][0].as_py() for name in ("source_no", "shard", "n_shards")
    )
    word_counts = shard["size"].to_numpy().astype(np.float64)
    probs = flight_phase(
        shard["chance"].to_numpy(),
        word_counts,
        np.random.default_rng([seed, source_no, shard_no, n_shards]),
    )
    columns = dict(zip(shard.schema.names, shard.columns, strict=True))
    return columns | {
        "chance": landing_phase(probs, word_counts) if n_shards == 1 else probs
    }


def flight_phase(
    probs: np.ndarray, word_counts: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Run the flight phase of the cube method, moving all but at most two inclusion probabilities to 0 or 1.

    Preserves the sum of ``probs``, their sum weighted by ``word_counts``, and the expected value of each one.
    Documents are decided roughly in input order, so passing the longest first leaves only short ones to round.
    """
    probs = probs.copy()
    undecided = np.flatnonzero((probs > 0) & (probs < 1))
    while len(undecided) > N_CONSTRAINTS:
        current = probs[undecided]
        direction = _balanced_direction(word_counts[undecided], current * (1 - current))
        rate_to_one = direction / (1 - current)
        rate_to_zero = direction / current
        forward_step = 1 / max(rate_to_one.max(), -rate_to_zero.min())
        backward_step = 1 / max(rate_to_zero.max(), -rate_to_one.min())
        current += direction * (
            forward_step
            if rng.random() * (forward_step + backward_step) < backward_step
            else -backward_step
        )
        is_decided = np.abs(current - 0.5) > 0.5 - TOLERANCE
        probs[undecided] = np.where(is_decided, current > 0.5, current)
        undecided = undecided[~is_decided]
    return probs


def _balanced_direction(word_counts: np.ndarray, variances: np.ndarray) -> np.ndarray:
    """Return a vector in the null space of both constraints that updates the first document they leave free to change.

    The other documents offset the update in proportion to their ``variances``.
    """
    variances = variances / variances.sum()
    shifted = word_counts - word_counts[-1]
    centred = shifted - variances @ shifted
    slopes = centred / (variances @ centred**2 or 1)
    pivot = np.argmax(variances * (1 + centred * slopes) < 0.999)
    direction = -variances * (1 + centred[pivot] * slopes)
    direction[pivot] += 1
    return direction


def landing_phase(probs: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Round the few undecided probabilities to minimise the word count error, then the document count error."""
    undecided = np.flatnonzero((probs > 0) & (probs < 1))

    def rounding_errors(rounded: tuple[float, ...]) -> tuple[float, float]:
        deltas = np.array(rounded) - probs[undecided]
        return abs(deltas @ word_counts[undecided]), abs(deltas.sum())

    rounded_probs = probs.copy()
    rounded_probs[undecided] = min(
        product((0.0, 1.0), repeat=len(undecided)), key=rounding_errors
    )
    return rounded_probs
