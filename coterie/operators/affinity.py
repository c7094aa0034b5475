"""Train a model on labelled pairs to predict whether two vertices of a simple graph belong together."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coterie.functions.arithmetic import total
from coterie.operators.edges import both_directions, canonicalize_edges
from coterie.operators.graph import Graph
from coterie.operators.joins import join_lookup, union_by_name
from coterie.operators.triples import count_edge_triangles
from coterie.sources.checkpoints import Checkpoint, checkpoint

log = logging.getLogger(__name__)

# Hold out every fifth labelled pair for evaluation.
SPLIT_EXPR = """
    CASE WHEN weight IS NULL OR isnan(weight) OR weight = 0 THEN 'unlabelled'
         WHEN pair_id % 5 = 0 THEN 'test'
         ELSE 'train' END"""

FEATURE_INPUT_COLUMNS = ["is_edge", "n_common", "low_degree", "high_degree"]
FEATURE_EXPRS = [
    "CAST(is_edge AS DOUBLE)",
    "CAST(n_common > 0 AS DOUBLE)",
    "CAST(is_edge AND n_common > 0 AS DOUBLE)",
    "log1p(n_common)",
    "n_common / greatest(low_degree, 1)",
    "n_common / greatest(low_degree + high_degree - n_common, 1)",
    "log1p(low_degree)",
    "log1p(high_degree)",
]


class CachedGraph(NamedTuple):
    """A graph's edges and degrees, checkpointed once for reuse across feature computations."""

    edges: Checkpoint
    degrees: Checkpoint

    @classmethod
    def of(cls, graph: Graph) -> Self:
        graph.require_single()
        edges = checkpoint(graph.edges.select("src", "dst"))
        return cls(edges, checkpoint(graph.with_edges(edges.frame).degrees))


def compute_edge_features(
    graph: Graph, cached_graph: CachedGraph | None = None
) -> DataFrame:
    """Return the :func:`compute_pair_features` columns for every edge, using triangle counts instead of two-hop walks."""
    edges, degrees = cached_graph or CachedGraph.of(graph)
    return count_edge_triangles(graph.with_edges(edges.frame), degrees).selectExpr(
        "*", "true AS is_edge"
    )


def compute_pair_features(
    graph: Graph, pairs_df: DataFrame, cached_graph: CachedGraph | None = None
) -> DataFrame:
    """Return ``(src, dst, is_edge, n_common, low_degree, high_degree)`` for each distinct oriented pair.

    Common neighbours are found by expanding the lower-degree endpoint and checking each neighbour for an edge to
    the other endpoint, so a hub's neighbours are only expanded when both endpoints are hubs.
    """
    edges, degrees = cached_graph or CachedGraph.of(graph)
    src_is_low = "coalesce(src_degree, 0) <= coalesce(dst_degree, 0)"
    pair_degrees = checkpoint(
        Graph.of(pairs_df, simple=True)
        .attach(degrees, "left")
        .selectExpr(
            f"IF({src_is_low}, src, dst) AS vertex_id",
            f"IF({src_is_low}, dst, src) AS goal",
            "least(coalesce(src_degree, 0), coalesce(dst_degree, 0)) AS low_degree",
            "greatest(src_degree, dst_degree, 0) AS high_degree",
        ),
        n_walks=total("low_degree"),
    )
    arcs_df = both_directions(edges.frame)
    walks_df = graph.ends.join_many(arcs_df, pair_degrees, "vertex_id").select(
        "vertex_id", "neighbor_id", "goal"
    )
    closing_arcs = Checkpoint(
        arcs_df.selectExpr("vertex_id AS goal", "neighbor_id", "true AS closes"),
        2 * edges.n_rows,
    )
    joined_df = join_lookup(
        Checkpoint(walks_df, pair_degrees.totals["n_walks"]),
        closing_arcs,
        ["goal", "neighbor_id"],
        "left",
    )
    matched_df = joined_df.where("closes OR neighbor_id = goal")
    return (
        union_by_name([pair_degrees.frame, matched_df])
        .groupBy(
            expr("least(vertex_id, goal) AS src"),
            expr("greatest(vertex_id, goal) AS dst"),
        )
        .agg(
            expr("count_if(neighbor_id = goal) > 0 AS is_edge"),
            expr("count(closes) AS n_common"),
            expr("max(low_degree) AS low_degree"),
            expr("max(high_degree) AS high_degree"),
        )
    )


@dataclass(frozen=True)
class AffinityModel:
    """A logistic regression on :data:`FEATURE_EXPRS`, scored as a SQL expression without a Python UDF."""

    intercept: float
    coefficients: Sequence[float]

    @classmethod
    def fit(cls, examples_df: DataFrame) -> Self:
        """Fit a model that predicts the sign of ``weight`` from :data:`FEATURE_INPUT_COLUMNS`.

        Identical examples are first aggregated into one weighted row to reduce the data scanned per iteration.
        If either class is missing, return an intercept-only model that predicts the smoothed base rate.
        """
        weighted_examples = checkpoint(
            examples_df.groupBy(
                *FEATURE_INPUT_COLUMNS, expr("CAST(weight > 0 AS DOUBLE) AS label")
            ).agg(expr("count(1) AS n")),
            n_positive=total("n * label"),
            n_negative=total("n * (1 - label)"),
        )
        n_positive = weighted_examples.totals["n_positive"]
        n_negative = weighted_examples.totals["n_negative"]
        if not n_positive or not n_negative:
            return cls(
                math.log((n_positive + 1) / (n_negative + 1)),
                [0.0] * len(FEATURE_EXPRS),
            )
        train_df = weighted_examples.frame.withColumn(
            "features", array_to_vector(expr(f"array({', '.join(FEATURE_EXPRS)})"))
        )
        reg_param = 1 / (n_positive + n_negative)
        model = LogisticRegression(
            weightCol="n", regParam=reg_param, maxIter=30, tol=1e-4
        ).fit(train_df)
        return cls(model.intercept, model.coefficients.toArray().tolist())

    def score(self, pairs_df: DataFrame) -> DataFrame:
        """Add ``affinity``, the predicted probability of a positive label, to rows with :data:`FEATURE_INPUT_COLUMNS`."""
        terms = [
            f"{weight!r}D * ({feature})"
            for weight, feature in zip(self.coefficients, FEATURE_EXPRS, strict=True)
        ]
        return pairs_df.selectExpr(
            "*",
            f"1 / (1 + exp(-({self.intercept!r}D + {' + '.join(terms)}))) AS affinity",
        )


class EvaluationMetrics(NamedTuple):
    """Model metrics on the held-out test set. Metrics that are undefined for that set are None."""

    n_pairs: int
    positive_share: float | None
    mean_affinity: float | None
    area_under_roc: float | None


class AffinityTrainingResult(NamedTuple):
    model: AffinityModel
    judgements: DataFrame
    quality: EvaluationMetrics


def train_affinity_model(
    pair_features: Checkpoint, labels_df: DataFrame
) -> AffinityTrainingResult:
    """Fit on the ``train`` split of ``labels_df``, score all its pairs and evaluate on the ``test`` split.

    ``pair_features`` is the output of :func:`compute_pair_features` and must cover every pair in ``labels_df``.
    """
    split_df = canonicalize_edges(labels_df.where("src <> dst")).selectExpr(
        "*", f"{SPLIT_EXPR} AS role"
    )
    examples_df = checkpoint(join_lookup(split_df, pair_features, ["src", "dst"])).frame
    model = AffinityModel.fit(examples_df.where("role = 'train'"))
    scored_df = model.score(examples_df)
    metrics = _evaluate_model(scored_df.where("role = 'test'"))
    log.info("affinity on held-out judgements: %s", metrics)
    return AffinityTrainingResult(model, scored_df, metrics)


def _evaluate_model(test_df: DataFrame) -> EvaluationMetrics:
    predictions_df = test_df.selectExpr(
        "CAST(weight > 0 AS DOUBLE) AS label", "affinity"
    )
    n_pairs, positive_share, mean_affinity = predictions_df.selectExpr(
        "count(1)", "avg(label)", "avg(affinity)"
    ).first()
    has_both_classes = n_pairs and 0 < positive_share < 1
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="affinity").evaluate(
            predictions_df
        )
        if has_both_classes
        else None
    )
    return EvaluationMetrics(n_pairs, positive_share, mean_affinity, auc)
