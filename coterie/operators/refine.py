"""Local search refinement using sweeps of simultaneous vertex moves.

A sweep is accepted only if it lowers the cost, so the result is never worse than the initial clustering. One pass
over the arcs yields both the cost of a clustering and the proposals for the next sweep. The initial clustering must
contain exactly the graph's vertices; see :func:`coterie.operators.clusterings.align_clustering_to_graph`.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coterie.functions.scores import HUB, STANDARD, TRUE_CHANGE, MoveRule
from coterie.operators.clusterings import with_start_cluster
from coterie.operators.edges import HUB_DEGREE_THRESHOLD
from coterie.operators.graph import Graph
from coterie.operators.joins import join_lookup, union_by_name, with_group_aggregates
from coterie.operators.labelled_arcs import LabelledArcs
from coterie.operators.moves import CURRENT_COST_EXPR, apply_moves, propose_moves
from coterie.operators.objective import cost, cost_lower_bound
from coterie.operators.packing import first_at_every_resource
from coterie.sources.checkpoints import Checkpoint, checkpoint
from coterie.sources.tables import create_report_df

log = logging.getLogger(__name__)

MAX_SWEEPS = 3
N_PROPOSED_EXPR = "count_if(target_id <> cluster_id)"


class SweepResult(NamedTuple):
    """The outcome of one sweep. Sweep 0 is the initial clustering."""

    number: int
    cost: int
    accepted: bool
    clustering: DataFrame


@dataclass(frozen=True)
class RefinementResult:
    """The initial clustering and every attempted sweep."""

    sweeps: Sequence[SweepResult]

    @property
    def clustering(self) -> DataFrame:
        return self._last_accepted.clustering

    @property
    def cost(self) -> int:
        return self._last_accepted.cost

    @property
    def _last_accepted(self) -> SweepResult:
        return next(sweep for sweep in reversed(self.sweeps) if sweep.accepted)

    def before_and_after(self) -> DataFrame:
        """Return each vertex's initial and final cluster as ``(vertex_id, start_cluster, cluster_id)``."""
        return with_start_cluster(self.clustering, self.sweeps[0].clustering)

    def trace(self) -> DataFrame:
        """``(sweep, disagreements, accepted)``"""
        rows = [(sweep.number, sweep.cost, sweep.accepted) for sweep in self.sweeps]
        return create_report_df(
            self.clustering.sparkSession,
            rows,
            "sweep INT, disagreements BIGINT, accepted BOOLEAN",
        )


def refine(
    graph: Graph, clustering: DataFrame, max_sweeps: int = MAX_SWEEPS
) -> RefinementResult:
    """Refine using the standard score, stopping early if a sweep fails to lower the cost."""
    with graph.cached() as graph:
        return RefinementResult(list(sweeps(graph, clustering, max_sweeps)))


def refine_hub(
    graph: Graph,
    clustering: DataFrame,
    max_sweeps: int = MAX_SWEEPS,
    max_degree: int = HUB_DEGREE_THRESHOLD,
) -> RefinementResult:
    """Refine using the hub score, keeping vertices with a degree above ``max_degree`` fixed."""
    with graph.cached() as graph:
        return RefinementResult(
            list(sweeps(graph, clustering, max_sweeps, HUB, max_degree))
        )


def refine_exact(
    graph: Graph,
    clustering: DataFrame,
    max_sweeps: int = MAX_SWEEPS,
    max_degree: int | None = None,
) -> RefinementResult:
    """Refine a simple graph with at most one move per cluster per sweep, so that predicted gains are exact."""
    with graph.cached() as graph:
        return RefinementResult(
            list(
                sweeps(
                    graph,
                    clustering,
                    max_sweeps,
                    TRUE_CHANGE,
                    max_degree,
                    _apply_non_conflicting_moves,
                )
            )
        )


def _apply_all_moves(proposals: DataFrame) -> DataFrame:
    return proposals.selectExpr("vertex_id", "target_id AS cluster_id")


def _apply_non_conflicting_moves(proposals: DataFrame) -> DataFrame:
    """Apply the moves that score best in both their source and their target cluster."""
    candidate_moves = proposals.where("target_id <> cluster_id").select(
        "score", "vertex_id", "cluster_id", "target_id"
    )
    return checkpoint(
        apply_moves(
            proposals,
            first_at_every_resource(candidate_moves, ["cluster_id", "target_id"]),
        )
    ).frame


def _move_most(proposals: Checkpoint, sweep_no: int) -> DataFrame:
    """Apply a random subset of the moves, each with probability ``gain / max(gain + 1, entrants)``.

    Skipping some moves stops vertices from repeatedly swapping clusters. Every other vertex entering the same
    cluster can reduce a move's gain by one, so the probability also limits moves into a popular cluster, such
    as a hub's, to as many as the gain can offset.
    """
    improving_moves = with_group_aggregates(
        proposals.frame.where("score < 0"), ["target_id"], entrants="count(1)"
    )
    should_move = (
        f"pmod(xxhash64({sweep_no}, vertex_id), greatest(1 - score, entrants)) < -score"
    )
    unchanged = proposals.frame.where("score >= 0").select("vertex_id", "cluster_id")
    return union_by_name(
        [
            unchanged,
            improving_moves.selectExpr(
                "vertex_id", f"IF({should_move}, target_id, cluster_id) AS cluster_id"
            ),
        ]
    )


def sweeps(
    graph: Graph,
    clustering: DataFrame,
    max_sweeps: int = MAX_SWEEPS,
    rule: MoveRule = STANDARD,
    max_degree: int | None = None,
    move_fn: Callable[[DataFrame], DataFrame] = _apply_all_moves,
    done: int = 0,
) -> Iterator[SweepResult]:
    """Yield the initial clustering, then each sweep as soon as it is scored, stopping after the first rejected one.

    ``move_fn`` turns proposals into the next clustering. ``done`` is the number of sweeps already completed.
    """
    current = _evaluate_clustering(graph, clustering, rule, max_degree)
    yield _record_initial_sweep(current, done)
    for sweep_no in range(done + 1, max_sweeps + 1):
        cost_before = current.totals["cost"]
        if not current.totals["n_proposed"]:
            labels, cost_after = current.frame, cost_before
        else:
            labels = move_fn(current.frame)
            # The last sweep, or one that is certain to be rejected, needs no new proposals, so only compute its cost.
            if sweep_no == max_sweeps or cost_lower_bound(graph, labels) >= cost_before:
                cost_after = cost(graph, labels)
            else:
                current = _evaluate_clustering(graph, labels, rule, max_degree)
                labels = current.frame
                cost_after = current.totals["cost"]
        yield _record_sweep(sweep_no, cost_after, cost_after < cost_before, labels)
        if cost_after >= cost_before:
            return


def refine_until_converged(
    graph: Graph,
    clustering: DataFrame,
    tolerance: float = 0.01,
    max_sweeps: int | None = None,
) -> RefinementResult:
    """Refine a simple graph by exact gain until at most a fraction ``tolerance`` of vertices have an improving move.

    Most improving moves are applied at once. If they conflict and the cost does not drop, the sweep is discarded
    and retried with a single move per cluster, which is guaranteed to improve. The cost therefore keeps
    decreasing, and the loop ends on convergence or after ``max_sweeps`` accepted sweeps.
    """
    with graph.cached() as graph, LabelledArcs(graph) as labelled_arcs:
        current = _evaluate_clustering(
            graph, clustering, TRUE_CHANGE, kept=labelled_arcs
        )
        history = [_record_initial_sweep(current)]
        n_accepted = 0
        while (
            current.totals["n_proposed"] > tolerance * current.n_rows
            and n_accepted != max_sweeps
        ):
            use_fallback = not history[-1].accepted
            new_labels = (
                _apply_non_conflicting_moves(current.frame)
                if use_fallback
                else _move_most(current, len(history))
            )
            candidate = _evaluate_clustering(
                graph, new_labels, TRUE_CHANGE, kept=labelled_arcs
            )
            accepted = candidate.totals["cost"] < current.totals["cost"]
            history.append(
                _record_sweep(
                    len(history), candidate.totals["cost"], accepted, candidate.frame
                )
            )
            if accepted:
                current, n_accepted = candidate, n_accepted + 1
            elif use_fallback:
                raise ValueError(
                    "a move failed to gain what it predicted; the graph must be simple"
                )
    return RefinementResult(history)


def _evaluate_clustering(
    graph: Graph,
    clustering: DataFrame,
    rule: MoveRule,
    max_degree: int | None = None,
    kept: LabelledArcs | None = None,
) -> Checkpoint:
    graph.require_single()
    proposals = propose_moves(graph, clustering, rule, max_degree, kept).drop(
        "vetoed", "degree"
    )
    return checkpoint(proposals, cost=CURRENT_COST_EXPR, n_proposed=N_PROPOSED_EXPR)


def _record_initial_sweep(initial: Checkpoint, sweep_no: int = 0) -> SweepResult:
    log.info("start of refinement: %d disagreements", initial.totals["cost"])
    return SweepResult(
        sweep_no,
        initial.totals["cost"],
        True,
        initial.frame.select("vertex_id", "cluster_id"),
    )


def _record_sweep(
    sweep_no: int, disagreements: int, accepted: bool, labels: DataFrame
) -> SweepResult:
    log.info(
        "sweep %d: %d disagreements%s",
        sweep_no,
        disagreements,
        "" if accepted else " (discarded)",
    )
    return SweepResult(
        sweep_no, disagreements, accepted, labels.select("vertex_id", "cluster_id")
    )


class BatchRefinementResult(NamedTuple):
    """Final clusterings, and ``(sweep, n_moved, disagreements, accepted)`` for each sweep that each tried."""

    clusterings: DataFrame
    trace: DataFrame


def refine_clusterings(
    graph: Graph,
    clusterings: DataFrame,
    clustering_keys: DataFrame,
    max_sweeps: int = MAX_SWEEPS,
) -> BatchRefinementResult:
    """Refine multiple clusterings in shared passes using the standard score, with early stopping per clustering.

    ``clustering_keys`` has one row of the ``graph.scope`` columns per clustering, including empty clusterings.
    """
    scope = graph.scope
    active_clusterings = clustering_keys.selectExpr(
        *scope, "CAST(NULL AS BIGINT) AS cost_before", "0L AS n_moved"
    )
    accepted_labels, trace = [], []
    for sweep_no in range(max_sweeps + 1):
        # The last sweep needs no new proposals, so only compute its cost.
        target_expr = (
            "target_id" if sweep_no < max_sweeps else "cluster_id AS target_id"
        )
        columns = *scope, "vertex_id", "cluster_id", target_expr, "disagreements"
        proposals = checkpoint(
            propose_moves(graph, clusterings).selectExpr(*columns)
        ).frame
        summary = checkpoint(
            _summarize_sweep(proposals, active_clusterings, scope),
            n_accepted="count_if(accepted)",
        )
        trace.append(
            summary.frame.selectExpr(
                *scope, f"{sweep_no} AS sweep", "n_moved", "disagreements", "accepted"
            )
        )
        accepted = summary.subset("accepted", summary.totals["n_accepted"])
        active_proposals = join_lookup(proposals, accepted, scope, "left_semi")
        accepted_labels.append(
            active_proposals.selectExpr(
                *scope, "vertex_id", "cluster_id", f"{sweep_no} AS sweep"
            )
        )
        if not accepted.n_rows:
            break
        active_clusterings = accepted.frame.selectExpr(
            *scope, "disagreements AS cost_before", "n_proposed AS n_moved"
        )
        clusterings = active_proposals.selectExpr(
            *scope, "vertex_id", "target_id AS cluster_id"
        )
    latest_labels = (
        union_by_name(accepted_labels)
        .groupBy(*scope, "vertex_id")
        .agg(expr("max_by(cluster_id, sweep) AS cluster_id"))
    )
    return BatchRefinementResult(latest_labels, union_by_name(trace))


def _summarize_sweep(
    proposals: DataFrame, active_clusterings: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Return each active clustering's current cost, whether it decreased, and its applied and proposed move counts."""
    return (
        union_by_name([proposals, active_clusterings])
        .groupBy(*scope)
        .agg(
            expr("max(n_moved) AS n_moved"),
            expr(f"{CURRENT_COST_EXPR} AS disagreements"),
            expr(f"coalesce({CURRENT_COST_EXPR} < max(cost_before), true) AS accepted"),
            expr(f"{N_PROPOSED_EXPR} AS n_proposed"),
        )
    )
