"""The standard clustering job, with progress persisted so that a new Spark application can resume it."""

import logging
from collections.abc import Iterable
from itertools import islice

from pyspark.sql import DataFrame

from coterie.functions.arithmetic import total
from coterie.operators.graph import Graph
from coterie.operators.refine import MAX_SWEEPS, sweeps
from coterie.operators.trials import DEFAULT_SEEDS, select_best_trial
from coterie.sources.storage import FileSystem
from coterie.sources.tables import CLUSTERING_SCHEMA, create_report_df
from coterie.sources.text import write_clustering
from coterie.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

LOG_SCHEMA = "stage STRING, step INT, disagreements BIGINT, kept BOOLEAN"


class ResumableRun:
    """A run whose best clustering and cost log are committed together after the trials and each sweep.

    Raises:
        ValueError: if the progress at ``progress_path`` was saved for different edges or parameters.
    """

    def __init__(
        self,
        graph: Graph,
        progress_path: str,
        output_path: str,
        seeds: Iterable[int] = DEFAULT_SEEDS,
        max_sweeps: int = MAX_SWEEPS,
    ):
        self._spark = graph.edges.sparkSession
        self._graph = graph
        self._output_path = output_path
        self._seeds = sorted(set(seeds))
        self._max_sweeps = max_sweeps
        self._progress = VersionedTable(self._spark, progress_path, CLUSTERING_SCHEMA)
        identity = {
            "edges": _graph_fingerprint(graph),
            "seeds": self._seeds,
            "max_sweeps": max_sweeps,
            "output": output_path,
        }
        if not self._progress.exists:
            FileSystem(self._spark, output_path).require_absent(output_path)
            self._progress.annotate(identity=identity, steps=[])
        elif self._progress.head.notes.get("identity") != identity:
            raise ValueError(
                f"the progress in {progress_path} was saved for other input or parameters"
            )

    @property
    def _steps(self) -> list[list]:
        return self._progress.head.notes["steps"]

    @property
    def _sweeps_kept(self) -> list[bool]:
        return [accepted for stage, _, _, accepted in self._steps if stage == "sweep"]

    @property
    def finished(self) -> bool:
        """Whether all trials and sweeps are done."""
        accepted_flags = self._sweeps_kept
        return bool(self._steps) and (
            len(accepted_flags) == self._max_sweeps or not all(accepted_flags)
        )

    def cost_log(self) -> DataFrame:
        """``(stage, step, disagreements, kept)`` for every trial and sweep so far."""
        return create_report_df(self._spark, self._steps, LOG_SCHEMA)

    def run(self, stop_after_sweep: int | None = None) -> None:
        """Run the remaining steps and write the clustering, or pause once ``stop_after_sweep`` is committed."""
        fs = FileSystem(self._spark, self._output_path)
        if not self.finished:
            fs.require_absent(self._output_path)
            self._advance(
                self._max_sweeps
                if stop_after_sweep is None
                else min(stop_after_sweep, self._max_sweeps)
            )
        # The output is committed by an atomic rename, so any output from an earlier attempt is complete.
        if self.finished and not fs.exists(self._output_path):
            write_clustering(self._progress.read(), self._output_path)

    def _advance(self, last_sweep: int) -> None:
        completed_sweeps = len(self._sweeps_kept)
        with self._graph.cached() as graph:
            if self._steps:
                log.info("resuming after the trials and %d sweeps", completed_sweeps)
            else:
                best_trial = select_best_trial(graph, self._seeds)
                steps = [
                    ["trial", seed, cost, seed == best_trial.seed]
                    for seed, cost in best_trial.costs.items()
                ]
                self._progress.replace(best_trial.clustering, steps=steps)
            for sweep in islice(
                sweeps(graph, self._progress.read(), last_sweep, done=completed_sweeps),
                1,
                None,
            ):
                steps = [
                    *self._steps,
                    ["sweep", sweep.number, sweep.cost, sweep.accepted],
                ]
                if sweep.accepted:
                    self._progress.replace(sweep.clustering, steps=steps)
                else:
                    self._progress.annotate(steps=steps)


def _graph_fingerprint(graph: Graph) -> str:
    """Fingerprint a graph by its edge count and sum of edge hashes, ignoring row order and edge direction."""
    n_edges, digest = graph.edges.selectExpr(
        "count(1)", total("CAST(xxhash64(src, dst) AS DECIMAL(38))")
    ).first()
    return f"{n_edges}:{digest}"
