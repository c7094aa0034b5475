"""Single-vertex moves between clusters. Every clustering must contain exactly the graph's vertices."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coterie.functions.arithmetic import select_by_index, total
from coterie.functions.batch_moves import labelled_arcs, standings
from coterie.functions.parcels import shuffle_by_key
from coterie.functions.scores import HUB, STANDARD, TRUE_CHANGE, MoveRule
from coterie.operators.adjacency import Adjacency, explode_to_arcs
from coterie.operators.arcs import Step
from coterie.operators.clusterings import with_cluster_size
from coterie.operators.edges import HUB_DEGREE_THRESHOLD
from coterie.operators.graph import Graph
from coterie.operators.labelled_arcs import LabelledArcs
from coterie.operators.objective import score_label_columns
from coterie.sources.checkpoints import checkpoint

# Aggregate over a proposals table that gives the clustering's cost before any move is applied.
CURRENT_COST_EXPR = f"{total('disagreements')} DIV 2"


def count_neighbor_clusters(graph: Graph, clustering: DataFrame) -> DataFrame:
    """Count each vertex's edges into every adjacent cluster, returning ``(vertex_id, cluster_id, n_links, is_own)``."""
    columns = [*graph.scope, "vertex_id", "cluster_id"]
    return graph.gather(
        clustering.select(*columns),
        lambda arcs_df: _count_cluster_links(arcs_df, columns),
    ).where("n_links > 0")


def _count_cluster_links(arcs_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count links per vertex and cluster. A vertex's own cluster always has a row, even with zero links."""
    return arcs_df.groupBy(*group_cols).agg(
        expr("sum(links) AS n_links"), expr("bool_or(links = 0) AS is_own")
    )


def score_moves(
    graph: Graph,
    clustering: DataFrame,
    rules: Sequence[MoveRule],
    kept: LabelledArcs | None = None,
) -> DataFrame:
    """Compute each vertex's current statistics and its best move under each rule in one pass over the arcs.

    Returns ``(vertex_id, cluster_id, degree, disagreements)`` plus one ``(target_id, score, change)`` struct
    column named after each rule, which is null if no score is negative. Ties are broken by the smaller label.
    ``kept`` is an optional cache that lets successive calls share one shuffle of the arcs.
    """
    vertex_cols = [*graph.scope, "vertex_id"]

    def aggregate_vertex_stats(arcs_df: DataFrame) -> DataFrame:
        link_counts_df = _count_cluster_links(
            arcs_df, [*vertex_cols, "cluster_id", "cluster_size"]
        )
        # This is a sort-based aggregation, which is much faster when the first key has high cardinality.
        return link_counts_df.groupBy("vertex_id", *graph.scope).agg(
            expr("max(IF(is_own, cluster_id, NULL)) AS cluster_id"),
            expr("max(IF(is_own, cluster_size, NULL)) AS own_size"),
            expr("max(IF(is_own, n_links, NULL)) AS own_links"),
            expr("sum(n_links) AS degree"),
            *(expr(f"{_best_target_expr(rule)} AS {rule.name}") for rule in rules),
        )

    labels_df = clustering.select(*vertex_cols, "cluster_id")
    stats_df = kept.gather(labels_df, aggregate_vertex_stats) if kept else None
    if stats_df is None:
        sized_labels_df = with_cluster_size(labels_df, graph.scope)
        use_batches = (
            graph.adjacency and dict(labels_df.dtypes)["cluster_id"] == "bigint"
        )
        stats_df = (
            _score_moves_from_adjacency(
                graph.adjacency, sized_labels_df, rules, aggregate_vertex_stats
            )
            if use_batches
            else graph.gather(sized_labels_df, aggregate_vertex_stats)
        )
    return stats_df.selectExpr(
        *vertex_cols,
        "cluster_id",
        "degree",
        "(own_size - 1 - own_links) + (degree - own_links) AS disagreements",
        *(f"{_improving_move_expr(rule)} AS {rule.name}" for rule in rules),
    )


def _score_moves_from_adjacency(
    adjacency: Adjacency,
    sized_labels_df: DataFrame,
    rules: Sequence[MoveRule],
    aggregate_fn: Step,
) -> DataFrame:
    """Compute per-vertex move statistics for a large graph from its adjacency lists.

    Only the arcs of hubs are exploded into rows, and these are aggregated immediately by ``aggregate_fn``.
    """
    adjacency_df = adjacency.join(sized_labels_df)
    hot_keys = adjacency.keys.hot()
    stats_cols = ["vertex_id", "cluster_id", "own_size", "own_links", "degree"]
    target_cols = [
        f"{rule.name}_{field}"
        for rule in rules
        for field in ("cluster_id", "cluster_size", "n_links")
    ]
    stats_df = shuffle_by_key(
        adjacency_df,
        partial(labelled_arcs, list(hot_keys.shards)),
        partial(
            standings,
            [(rule.size_weight, rule.link_weight, rule.own_competes) for rule in rules],
        ),
        ", ".join(f"{name} BIGINT" for name in stats_cols + target_cols),
        adjacency.keys.n_partitions(adjacency_df.sparkSession),
    )
    target_exprs = (
        f"IF({r.name}_cluster_id IS NULL, NULL, {_target_expr(r, f'{r.name}_')}) AS {r.name}"
        for r in rules
    )
    non_hub_stats_df = stats_df.selectExpr(*stats_cols, *target_exprs)
    if not hot_keys:
        return non_hub_stats_df
    hub_arcs_df = explode_to_arcs(adjacency_df, "cluster_id", "cluster_size").where(
        hot_keys.contains("vertex_id")
    )
    return non_hub_stats_df.unionByName(aggregate_fn(hub_arcs_df))


def _target_expr(rule: MoveRule, prefix: str = "") -> str:
    term = rule.target_term(prefix)
    true_term = TRUE_CHANGE.target_term(prefix)
    return f"struct({term} AS term, {prefix}cluster_id AS cluster_id, {true_term} AS true_term)"


def _best_target_expr(rule: MoveRule) -> str:
    is_candidate = "n_links > 0" if rule.own_competes else "NOT is_own"
    return f"min(IF({is_candidate}, {_target_expr(rule)}, NULL))"


def _improving_move_expr(rule: MoveRule) -> str:
    score = f"{rule.name}.term + {rule.own_term}"
    cost_change = f"{rule.name}.true_term + {TRUE_CHANGE.own_term}"
    move = f"struct({rule.name}.cluster_id AS target_id, {score} AS score, {cost_change} AS change)"
    return f"IF({score} < 0, {move}, NULL)"


def propose_moves(
    graph: Graph,
    clustering: DataFrame,
    rule: MoveRule = STANDARD,
    max_degree: int | None = None,
    kept: LabelledArcs | None = None,
) -> DataFrame:
    """``(vertex_id, cluster_id, target_id, score, vetoed, degree, disagreements)`` for every vertex.

    A vertex without a negative score, or with a degree above ``max_degree``, keeps its cluster as
    target with score 0. All proposals see the same, unchanged clustering.
    """
    exceeds_max_degree = (
        "false" if max_degree is None else f"degree > {int(max_degree)}"
    )
    keeps_cluster = f"{exceeds_max_degree} OR {rule.name} IS NULL"
    return score_moves(graph, clustering, [rule], kept).selectExpr(
        *graph.scope,
        "vertex_id",
        "cluster_id",
        f"IF({keeps_cluster}, cluster_id, {rule.name}.target_id) AS target_id",
        f"IF({keeps_cluster}, 0, {rule.name}.score) AS score",
        f"{exceeds_max_degree} AS vetoed",
        "degree",
        "disagreements",
    )


def propose_moves_by_hub_score(
    graph: Graph, clustering: DataFrame, max_degree: int = HUB_DEGREE_THRESHOLD
) -> DataFrame:
    """Propose moves using the hub score. Hubs never move, but still count towards link counts and cluster sizes."""
    return propose_moves(graph, clustering, HUB, max_degree)


def apply_moves(
    clustering: DataFrame, moves_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Apply all ``(vertex_id, target_id)`` moves simultaneously. Other vertices keep their label."""
    vertex_cols = [*group_cols, "vertex_id"]
    joined_df = clustering.select(*vertex_cols, "cluster_id").join(
        moves_df.select(*vertex_cols, "target_id"), vertex_cols, "left"
    )
    return joined_df.selectExpr(
        *vertex_cols, "coalesce(target_id, cluster_id) AS cluster_id"
    )


def audit_move_rules(
    graph: Graph,
    clustering: DataFrame,
    rules: Sequence[MoveRule] = (STANDARD, TRUE_CHANGE, HUB),
) -> DataFrame:
    """Count each rule's improving, neutral and worsening moves, and compute the cost after applying them all.

    Each move is classified by its effect on the cost when applied in isolation.
    """
    predicates = {
        "n_moves": "IS NOT NULL",
        "n_improving": "< 0",
        "n_neutral": "= 0",
        "n_worsening": "> 0",
    }
    rule_names = [rule.name for rule in rules]
    metrics = {
        metric: [
            f"count_if({name}.target_id <> cluster_id AND {name}.change {predicate})"
            for name in rule_names
        ]
        for metric, predicate in predicates.items()
    }
    label_exprs = [f"coalesce({name}.target_id, cluster_id)" for name in rule_names]
    with graph.cached() as graph:
        comparison_df = _compare_sweeps(
            graph, score_moves(graph, clustering, rules), label_exprs, metrics
        )
    return comparison_df.selectExpr(
        f"{select_by_index('position', map(repr, rule_names))} AS score_rule",
        *metrics,
        "cost_after",
    )


def compare_hub_limits(
    graph: Graph, clustering: DataFrame, limits: Sequence[int]
) -> DataFrame:
    """Return ``(max_degree, n_vetoed, n_moved, cost_before, cost_after)`` for one hub sweep per degree limit.

    Excluding a vertex does not affect other vertices' proposals, so proposals are computed once for all limits.
    """
    metrics = {
        "n_vetoed": [f"count_if(degree > {limit})" for limit in limits],
        "n_moved": [
            f"count_if(degree <= {limit} AND target_id <> cluster_id)"
            for limit in limits
        ],
        "cost_before": [CURRENT_COST_EXPR] * len(limits),
    }
    label_exprs = [f"IF(degree > {limit}, cluster_id, target_id)" for limit in limits]
    comparison_df = _compare_sweeps(
        graph, propose_moves(graph, clustering, HUB), label_exprs, metrics
    )
    return comparison_df.selectExpr(
        f"{select_by_index('position', limits)} AS max_degree", *metrics, "cost_after"
    )


def _compare_sweeps(
    graph: Graph,
    proposals_df: DataFrame,
    label_exprs: Sequence[str],
    metrics: dict[str, list[str]],
) -> DataFrame:
    """Return one row per alternative sweep, given its labels and metrics as SQL expressions over the proposals."""
    graph.require_single()
    proposals = checkpoint(
        proposals_df,
        **{name: f"array({', '.join(exprs)})" for name, exprs in metrics.items()},
    )
    label_cols = {
        f"sweep_{position}": expr(label_expr)
        for position, label_expr in enumerate(label_exprs)
    }
    scores = checkpoint(
        score_label_columns(
            graph, proposals.frame.withColumns(label_cols), list(label_cols)
        )
    )
    metric_exprs = (
        f"CAST({select_by_index('position', values)} AS BIGINT) AS {name}"
        for name, values in proposals.totals.items()
    )
    return scores.frame.selectExpr(
        "position", *metric_exprs, "disagreements AS cost_after"
    )
