"""Scoring rules for moving a vertex into an adjacent cluster."""

from dataclasses import dataclass


@dataclass(frozen=True)
class MoveRule:
    """A rule that scores a move as ``target_term + own_term``. The move with the lowest negative score is chosen.

    ``target_term`` is a weighted sum of ``n_links`` (the vertex's edges into the target cluster) and
    ``cluster_size`` (the target's size). ``own_term`` uses ``own_links`` and ``own_size``, the equivalents
    for the current cluster. The best target depends only on ``target_term``, so one aggregation per
    vertex finds it without joining the current cluster's statistics to every candidate.
    """

    name: str
    size_weight: int
    link_weight: int
    own_term: str
    own_competes: bool = False

    def target_term(self, prefix: str = "") -> str:
        """Build the SQL expression for the target term, using columns whose names start with ``prefix``."""
        return f"{self.size_weight} * {prefix}cluster_size + {self.link_weight} * {prefix}n_links"


# The exact change in cost, assuming no other vertex moves.
TRUE_CHANGE = MoveRule(
    "true_change",
    size_weight=1,
    link_weight=-2,
    own_term="2 * own_links - own_size + 1",
)

# The exact change minus one, so cost-neutral moves are also accepted.
STANDARD = MoveRule(
    "standard", size_weight=1, link_weight=-2, own_term="2 * own_links - own_size"
)

# Heuristic used by the follower-graph job. It favours large target clusters and is not a cost delta, so it
# relies on each sweep being validated as a whole.
HUB = MoveRule(
    "hub",
    size_weight=-1,
    link_weight=2,
    own_term="own_links - own_size",
    own_competes=True,
)
