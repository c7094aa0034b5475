"""Jobs that use an affinity model trained on labeled pairs."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame

from coterie.operators.affinity import (
    AffinityTrainingResult,
    CachedGraph,
    compute_edge_features,
    train_affinity_model,
    compute_pair_features,
)
from coterie.operators.clusterings import complete_clustering, with_cluster_size
from coterie.operators.graph import Graph
from coterie.operators.trials import DEFAULT_SEEDS
from coterie.plans.clustering import multi_round_cluster
from coterie.sources.checkpoints import checkpoint

log = logging.getLogger(__name__)


def score_judgements(
    graph: Graph, judgements: DataFrame, cached_graph: CachedGraph | None = None
) -> AffinityTrainingResult:
    """Train on the labeled pairs and predict an affinity for every pair in ``judgements``, labeled or not."""
    return train_affinity_model(
        checkpoint(compute_pair_features(graph, judgements, cached_graph)), judgements
    )


def cluster_by_learned_weights(
    graph: Graph,
    judgements: DataFrame,
    min_affinity: float = 0.5,
    seeds: Iterable[int] = DEFAULT_SEEDS,
) -> DataFrame:
    """Cluster a simple graph after dropping edges with a predicted affinity below ``min_affinity``.

    Returns ``(vertex_id, cluster_id, cluster_size)`` for every vertex of the original graph. A vertex that
    loses all its edges becomes a singleton cluster.
    """
    cached_graph = CachedGraph.of(graph)
    scored_edges = score_judgements(graph, judgements, cached_graph).model.score(
        compute_edge_features(graph, cached_graph)
    )
    filtered_edges = checkpoint(
        scored_edges.where(f"affinity >= {float(min_affinity)}D").select("src", "dst")
    )
    log.info("kept %d edges", filtered_edges.n_rows)
    run = multi_round_cluster(Graph.of(filtered_edges), seeds)
    clustering = checkpoint(
        complete_clustering(graph.with_vertices(cached_graph.degrees), run.clustering)
    )
    return with_cluster_size(clustering.frame)
