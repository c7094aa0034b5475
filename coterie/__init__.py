"""Correlation clustering, matching and verification of large graphs on Spark."""

from coterie.operators.graph import Graph
from coterie.operators.matching import greedy_matching
from coterie.operators.objective import disagreements
from coterie.operators.verify import verify_clustering, verify_matching
from coterie.plans.clustering import (
    auto_cluster,
    correlation_cluster,
    correlation_cluster_hub,
    multi_round_cluster,
)
from coterie.session import build_session
from coterie.sources.text import (
    read_clustering,
    read_edges,
    read_matching,
    write_clustering,
    write_edges,
)

__all__ = [
    "Graph",
    "build_session",
    "disagreements",
    "greedy_matching",
    "multi_round_cluster",
    "read_clustering",
    "read_edges",
    "read_matching",
    "verify_matching",
    "write_clustering",
    "write_edges",
]
