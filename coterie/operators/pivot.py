"""Pivot clustering: vertices are put in a random order, and early ones claim their neighbours.

A *priority table* is a vertex table with one column per ordering. The lower priority comes first, and
the smaller id among equals.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coterie.functions import batch_election
from coterie.functions.batch_ranking import first_neighbors
from coterie.functions.parcels import shuffle_by_key
from coterie.functions.ranking import (
    PRIORITY_BUCKET_BITS,
    degree_band,
    unpack_priority_bucket,
    pack_priority_buckets,
    priority,
    priority_hex,
    rank,
    stratified_priority,
)
from coterie.operators.adjacency import Adjacency, explode_to_arcs
from coterie.operators.edges import edge_ends
from coterie.operators.graph import Graph
from coterie.operators.joins import KeyProfile, union_by_name
from coterie.operators.skew import SALT_COL
from coterie.sources.checkpoints import Checkpoint, checkpoint
from coterie.sources.tables import create_report_df

log = logging.getLogger(__name__)

# Orderings are elected together, as the bits of a positive 64-bit integer.
MAX_ORDERINGS = 63


def assign_vertex_priorities(vertices: DataFrame, seed: int = 0) -> DataFrame:
    """Add a reproducible random ``priority`` to every ``vertex_id``."""
    return vertices.selectExpr("*", f"{priority(seed, 'vertex_id')} AS priority")


def _min_priority_neighbor_expr(ordering: str) -> str:
    """An aggregate over arcs: the struct ``(priority, neighbor_id)`` of the first neighbour with a priority."""
    return f"min(IF({ordering} IS NULL, NULL, struct({ordering} AS priority, neighbor_id)))"


def _aggregate_min_priority_labels(
    arcs: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    return arcs.groupBy(*by, "vertex_id").agg(
        *(expr(f"{_min_priority_neighbor_expr(c)}.neighbor_id AS {c}") for c in columns)
    )


def find_min_priority_neighbors(
    graph: Graph, seeds: Sequence[int], columns: Sequence[str], stratified: bool = False
) -> DataFrame:
    """A vertex table in which each of ``columns`` holds the first of the vertex and its neighbours under its seed.

    Priorities do not compress, and ten of them are several times the size of an arc. So arcs carry grades, and
    priorities are computed only for the neighbours with the lowest. ``stratified`` puts low degree bands first.
    Without bands, the cached arcs of a single graph are ranked where they lie if grades would take a shuffle.
    """
    if graph.cache and not (stratified or graph.by or graph.arcs.partitioned_by_vertex):
        return _find_min_priority_neighbors_colocated(graph, seeds, columns)
    vertex = [*graph.by, "vertex_id"]
    vertices, bands = (
        (graph.degrees, [f"{degree_band('degree')} AS band"])
        if stratified
        else (graph.vertices, [])
    )
    graded = checkpoint(
        vertices.selectExpr(*vertex, *bands, *pack_priority_buckets(seeds, "vertex_id"))
    )
    band = f"shiftleft(band, {PRIORITY_BUCKET_BITS}) + " if stratified else ""
    grades = [band + unpack_priority_bucket(position) for position in range(len(seeds))]
    ranks = [
        f"struct({g}, {priority_hex(seed, 'neighbor_id')}, neighbor_id)"
        for g, seed in zip(grades, seeds)
    ]

    def first(arcs: DataFrame, offers: Sequence[str] = ranks) -> DataFrame:
        return arcs.groupBy(*vertex).agg(
            *(expr(f"min({r}).neighbor_id AS {c}") for r, c in zip(offers, columns))
        )

    def first_of_lowest_grade(arcs: DataFrame) -> DataFrame:
        lowest = (
            f"{g} = min({g}) OVER (PARTITION BY {', '.join(vertex)}) AS {c}"
            for g, c in zip(grades, columns)
        )
        contenders = arcs.selectExpr("*", *lowest).where(" OR ".join(columns))
        return first(
            contenders, [f"IF({c}, {r}, NULL)" for r, c in zip(ranks, columns)]
        )

    return graph.with_vertices(graded).gather(
        graded.frame, first_of_lowest_grade, first
    )


def _find_min_priority_neighbors_colocated(
    graph: Graph, seeds: Sequence[int], columns: Sequence[str]
) -> DataFrame:
    """:func:`first_ranked` from arcs that are partitioned by neighbour, without moving any.

    Every arc has its reverse, so the arcs that lead to a vertex list its whole neighbourhood, and priorities follow
    from the ids. A hub's arcs lie in many tasks, and only their winners are shuffled.
    """
    hot = graph.keys.hot()
    names = ["vertex_id", *columns]
    salt = [SALT_COL] if hot else []
    is_listed = graph.adjacency is not None
    arcs = (
        explode_to_arcs(graph.adjacency.lists, *salt) if is_listed else graph.arcs.rows
    )
    id_type = dict(arcs.dtypes)["vertex_id"]

    def first(offers: DataFrame, *shard: str, in_runs: bool = is_listed) -> DataFrame:
        # The window guarantees that a vertex's offers follow one another, and costs no shuffle where they do already.
        vertex = (
            "vertex_id"
            if in_runs
            else f"first(vertex_id) OVER (PARTITION BY {', '.join(['vertex_id', *shard])})"
        )
        return (
            offers.selectExpr(
                f"bigint({vertex}) AS vertex_id", "bigint(neighbor_id) AS neighbor_id"
            )
            .mapInArrow(
                partial(first_neighbors, seeds, columns),
                ", ".join(f"{name} BIGINT" for name in names),
            )
            .selectExpr(*(f"CAST({name} AS {id_type}) AS {name}" for name in names))
        )

    reverse = arcs.selectExpr(
        "neighbor_id AS vertex_id", "vertex_id AS neighbor_id", *salt
    )
    if not hot:
        return first(reverse)
    is_hub = hot.contains("vertex_id")
    shards = first(reverse.where(is_hub), SALT_COL)
    winners = shards.selectExpr(
        "vertex_id", f"explode(array({', '.join(columns)})) AS neighbor_id"
    )
    return first(reverse.where(~is_hub), SALT_COL).unionByName(
        first(winners, in_runs=False)
    )


def _get_own_and_min_priority(graph: Graph, priorities: DataFrame) -> DataFrame:
    """Each vertex's own ``priority``, and the ``first`` of itself and its neighbours."""
    own = expr("min(IF(links = 0, priority, NULL)) AS priority")
    first = expr(f"{_min_priority_neighbor_expr('priority')} AS first")
    return graph.gather(
        priorities, lambda arcs: arcs.groupBy(*graph.by, "vertex_id").agg(own, first)
    )


def compute_pivot_claims(graph: Graph, priorities: DataFrame) -> DataFrame:
    """``(vertex_id, priority, pivot_id, cluster_id)``, given a ``priority`` for every vertex.

    ``pivot_id`` is the first neighbour with a strictly lower priority, or null if there is none, so
    equal priorities make no claim. ``cluster_id`` falls back on the vertex itself.
    """
    claims = _get_own_and_min_priority(graph, priorities).selectExpr(
        *graph.by,
        "vertex_id",
        "priority",
        "IF(first.priority < priority, first.neighbor_id, NULL) AS pivot_id",
    )
    return claims.selectExpr("*", "coalesce(pivot_id, vertex_id) AS cluster_id")


def pivot_cluster(
    graph: Graph, seed: int = 0, priorities: DataFrame | None = None
) -> DataFrame:
    """One-round pivoting: ``(vertex_id, priority, cluster_id)``.

    Each vertex is labelled with the first of itself and its neighbours, which may in turn be claimed
    by another. This takes one aggregation, but a hub that ranks early gathers most of its followers.
    Supplied ``priorities`` follow the rules of :func:`pivot_claims`.
    """
    if priorities is not None:
        return compute_pivot_claims(graph, priorities).drop("pivot_id")
    # For a single ordering, hashing both ends of every edge is cheaper than joining their priorities.
    first_end = f"least({rank(seed, 'src')}, {rank(seed, 'dst')}) AS first"
    offers = edge_ends(
        graph.ignoring_repeats().edges.selectExpr("*", first_end), *graph.by, "first"
    )
    labels = offers.groupBy(*graph.by, "vertex_id").agg(
        expr("min(first).id AS cluster_id")
    )
    return assign_vertex_priorities(labels, seed).select(
        *graph.by, "vertex_id", "priority", "cluster_id"
    )


def stratified_pivot_cluster(graph: Graph, seed: int = 0) -> DataFrame:
    """One-round pivoting with low degree bands first: ``(vertex_id, degree_band, cluster_id)``."""
    priorities = graph.degrees.selectExpr(
        *graph.by,
        "vertex_id",
        f"{stratified_priority(seed, 'vertex_id', 'degree')} AS priority",
    )
    return _get_own_and_min_priority(graph, priorities).selectExpr(
        *graph.by,
        "vertex_id",
        "priority.band AS degree_band",
        "first.neighbor_id AS cluster_id",
    )


class ElectionRoundStats(NamedTuple):
    """The work in one round: edges between active vertices, their later ends, and those of them claimed.

    An election on lists of neighbours keeps no edges, and does not count them.
    """

    n_edges: int | None
    n_outranked: int
    n_claimed: int


class ElectionResult(NamedTuple):
    """A vertex table with each vertex's pivot in every ordering, and the rounds that it took."""

    labels: DataFrame
    rounds: list[ElectionRoundStats]


def elect_pivots(
    graph: Graph,
    priorities: Checkpoint,
    columns: Sequence[str],
    max_rounds: int | None = None,
    seeds: Sequence[int] = (),
) -> ElectionResult:
    """Multi-round pivoting under several orderings: a vertex is a pivot unless an earlier one is adjacent.

    In a round, every active vertex that comes before all its active neighbours becomes a pivot and
    retires them. That equals one pass in order, and takes O(log n) rounds for a random order (Blelloch,
    Fineman and Shun 2012; Fischer and Noever 2018). An edge carries a bit for each ordering in which it
    is still active, so all orderings share the same joins.

    If ``seeds`` gives the seed of each of ``columns``, ``priorities`` holds just their :func:`packed_grades`. For a
    single seed, or a graph that is cached as lists of neighbours, the vertices are enough.

    Raises:
        RuntimeError: if work remains after ``max_rounds``.
    """
    if len(columns) > MAX_ORDERINGS:
        raise ValueError(f"at most {MAX_ORDERINGS} orderings can be elected together")
    if seeds and graph.adjacency:
        return _elect_pivots_colocated(graph.adjacency, columns, max_rounds, seeds)
    active = contests = checkpoint(
        _orient_edges_by_priority(graph, priorities, columns, seeds)
    )
    claims, rounds = [], []
    while active.n_rows:
        if len(rounds) == max_rounds:
            raise RuntimeError(
                f"{active.n_rows} edges are still active after {max_rounds} rounds"
            )
        keys = graph.ends.for_table(min(priorities.n_rows, active.n_rows))
        outranked = checkpoint(
            _compute_round_claims(active.frame, keys, graph.by),
            n_claimed="count_if(claimed <> 0)",
            n_waiting="count_if(claimed <> outranked)",
        )
        claims.append(outranked.frame.where("claimed <> 0").drop("outranked"))
        rounds.append(
            ElectionRoundStats(
                active.n_rows, outranked.n_rows, outranked.totals["n_claimed"]
            )
        )
        log.debug("pivot round %d: %s", len(rounds), rounds[-1])
        if not outranked.totals["n_waiting"]:
            break
        active = checkpoint(
            _deactivate_claimed_edges(active.frame, claims[-1], keys, graph.by)
        )
    if seeds:
        return ElectionResult(
            _assign_pivots_by_seed(
                graph, contests.frame, priorities, claims, columns, seeds
            ),
            rounds,
        )
    return ElectionResult(
        _assign_pivots(graph, contests.frame, priorities, claims, columns), rounds
    )


def _elect_pivots_colocated(
    graph: Adjacency,
    columns: Sequence[str],
    max_rounds: int | None,
    seeds: Sequence[int],
) -> ElectionResult:
    """:func:`elect_pivots` without moving or saving any edge.

    The vertices carry the bits of the orderings in which they are active. In a round they challenge their later
    neighbours, and those that hear no challenge claim theirs.
    """
    n_tasks = graph.keys.n_partitions(graph.lists.sparkSession)

    def tell(lists: DataFrame, send: Callable) -> Checkpoint:
        news = shuffle_by_key(
            lists,
            send,
            batch_election.hear,
            "vertex_id BIGINT, bits BIGINT, heard BIGINT",
            n_tasks,
        )
        return checkpoint(
            news, n_reached="count_if(heard <> 0)", n_left="count_if(heard <> bits)"
        )

    active = graph.lists.selectExpr(
        "vertex_id", "neighbors", f"{(1 << len(seeds)) - 1}L AS bits"
    )
    elected, rounds = [], []
    while True:
        ranked = tell(active, partial(batch_election.challenges, seeds, not rounds))
        elected.append(ranked.frame.where("heard <> bits"))
        n_outranked = ranked.totals["n_reached"]
        if not n_outranked:
            break
        if len(rounds) == max_rounds:
            raise RuntimeError(
                f"{ranked.n_rows} vertices are still active after {max_rounds} rounds"
            )
        claimed = tell(graph.join(ranked.frame), batch_election.claims)
        rounds.append(
            ElectionRoundStats(None, n_outranked, claimed.totals["n_reached"])
        )
        log.debug("pivot round %d: %s", len(rounds), rounds[-1])
        if not claimed.totals["n_left"]:
            break
        active = graph.join(
            claimed.frame.where("heard <> bits").selectExpr(
                "vertex_id", "bits ^ heard AS bits"
            )
        )
    pivots = graph.keys.aggregate(
        union_by_name(elected), [], ["vertex_id"], expr("bit_or(bits ^ heard) AS bits")
    )
    offers = partial(batch_election.offers, seeds)
    accept = partial(batch_election.accept, seeds)
    schema = ", ".join(f"{name} BIGINT" for name in ["vertex_id", *columns])
    return ElectionResult(
        shuffle_by_key(graph.join(pivots), offers, accept, schema, n_tasks), rounds
    )


def _orient_edges_by_priority(
    graph: Graph, priorities: Checkpoint, columns: Sequence[str], seeds: Sequence[int]
) -> DataFrame:
    """Edges as ``(early, late, active)``, with a bit for each ordering in which ``early`` is earlier."""
    if len(seeds) == 1:
        # For a single ordering, hashing both ends of every edge is cheaper than any join.
        edges, tests = graph.edges, [_src_hash_precedes_expr(*seeds)]
    else:
        edges = graph.attach(priorities)
        tests = [_src_precedes_expr(*each) for each in enumerate(seeds)] or [
            f"src_{c} <= dst_{c}" for c in columns
        ]
    src_first = " | ".join(
        f"IF({test}, {1 << bit}L, 0L)" for bit, test in enumerate(tests)
    )
    dst_first = f"src_first ^ {(1 << len(columns)) - 1}L"
    return (
        edges.where("src <> dst")
        .selectExpr(*graph.by, "src", "dst", f"{src_first} AS src_first")
        .selectExpr(
            *graph.by,
            f"stack(2, src, dst, src_first, dst, src, {dst_first}) AS (early, late, active)",
        )
        .where("active <> 0")
    )


def _src_hash_precedes_expr(seed: int) -> str:
    return f"{priority_hex(seed, 'src')} <= {priority_hex(seed, 'dst')}"


def _src_precedes_expr(position: int, seed: int) -> str:
    src = unpack_priority_bucket(position, "src_")
    dst = unpack_priority_bucket(position, "dst_")
    return f"IF({src} = {dst}, {_src_hash_precedes_expr(seed)}, {src} < {dst})"


def _compute_round_claims(
    contests: DataFrame, keys: KeyProfile, by: Sequence[str]
) -> DataFrame:
    """For each late end: the orderings in which it is ``outranked``, and ``claimed`` by one that is not."""
    outranked = contests.groupBy(*by, expr("late AS early")).agg(
        expr("bit_or(active) AS outranked")
    )
    return (
        keys.join(contests, outranked, [*by, "early"], "left")
        .groupBy(*by, expr("late AS vertex_id"))
        .agg(
            expr("bit_or(active & ~coalesce(outranked, 0L)) AS claimed"),
            expr("bit_or(active) AS outranked"),
        )
    )


def _deactivate_claimed_edges(
    contests: DataFrame, claims: DataFrame, keys: KeyProfile, by: Sequence[str]
) -> DataFrame:
    """Deactivate the edges of claimed vertices. A pivot's edges all lead to such vertices."""
    for end in ("late", "early"):
        contests = (
            keys.join(
                contests, claims.withColumnRenamed("vertex_id", end), [*by, end], "left"
            )
            .selectExpr(
                *by, "early", "late", "active & ~coalesce(claimed, 0L) AS active"
            )
            .where("active <> 0")
        )
    return contests


def _assign_pivots(
    graph: Graph,
    contests: DataFrame,
    priorities: Checkpoint,
    claims: Sequence[DataFrame],
    columns: Sequence[str],
) -> DataFrame:
    """Give each vertex its first adjacent pivot.

    This has to wait for the last round, because an earlier pivot can emerge after a later one has
    retired the vertex.
    """
    if_pivot = (
        f"IF(bit_get(bit_or(claimed), {bit}) = 1, NULL, min({c})) AS {c}"
        for bit, c in enumerate(columns)
    )
    fates = union_by_name([priorities.frame.selectExpr("*", "0L AS claimed"), *claims])
    pivots = fates.groupBy(*graph.by, "vertex_id").agg(*map(expr, if_pivot))
    offers = graph.ends.for_table(priorities.n_rows).join(
        contests.selectExpr(*graph.by, "late AS vertex_id", "early AS neighbor_id"),
        pivots.withColumnRenamed("vertex_id", "neighbor_id"),
        [*graph.by, "neighbor_id"],
    )
    arcs = offers.unionByName(pivots.selectExpr("*", "vertex_id AS neighbor_id"))
    return _aggregate_min_priority_labels(
        arcs.dropna("all", subset=list(columns)), columns, graph.by
    )


def _assign_pivots_by_seed(
    graph: Graph,
    contests: DataFrame,
    vertices: Checkpoint,
    claims: Sequence[DataFrame],
    columns: Sequence[str],
    seeds: Sequence[int],
) -> DataFrame:
    """Like :func:`_assign`, but an offer carries one bit for each ordering, and its priorities are computed last."""
    vertex = [*graph.by, "vertex_id"]
    fates = union_by_name(
        [vertices.frame.selectExpr(*vertex, "0L AS claimed"), *claims]
    )
    elected = expr(f"bit_or(claimed) ^ {(1 << len(columns)) - 1}L AS elected")
    pivots = vertices.derive(fates.groupBy(*vertex).agg(elected).where("elected <> 0"))
    offers = graph.ends.join(
        contests.withColumnsRenamed({"late": "vertex_id", "early": "neighbor_id"}),
        pivots.select(*graph.by, "vertex_id AS neighbor_id", "elected"),
        [*graph.by, "neighbor_id"],
    ).selectExpr(*vertex, "neighbor_id", "elected & active AS elected")
    arcs = offers.where("elected <> 0").unionByName(
        pivots.frame.selectExpr("*", "vertex_id AS neighbor_id")
    )

    def first(bit: int, seed: int) -> str:
        # A pivot gets no offer but its own, which therefore needs no priority.
        digits = f"IF(neighbor_id = vertex_id, '', {priority_hex(seed, 'neighbor_id')})"
        return f"min(IF(bit_get(elected, {bit}) = 1, struct({digits}, neighbor_id), NULL)).neighbor_id"

    firsts = (
        expr(f"{first(bit, seed)} AS {columns[bit]}") for bit, seed in enumerate(seeds)
    )
    return graph.ends.aggregate(arcs, graph.by, ["vertex_id"], *firsts, wide=True)


def iterative_pivot_cluster(
    graph: Graph,
    seed: int = 0,
    priorities: DataFrame | None = None,
    max_rounds: int | None = None,
) -> DataFrame:
    """Multi-round pivoting, within three times the best cost in expectation (Ailon et al. 2008)."""
    order, seeds = (graph.vertices, [seed]) if priorities is None else (priorities, [])
    election = elect_pivots(
        graph.ignoring_repeats(), checkpoint(order), ["priority"], max_rounds, seeds
    )
    return election.labels.withColumnRenamed("priority", "cluster_id")


def trace_pivot_rounds(graph: Graph, seed: int = 0) -> DataFrame:
    """``(round_no, n_active, n_active_edges, n_pivots, n_claimed)`` of multi-round pivoting."""
    order = checkpoint(assign_vertex_priorities(graph.vertices, seed))
    rounds = elect_pivots(graph, order, ["priority"]).rounds
    rows, n_active = [], order.n_rows
    # Vertices that outlast every edge become pivots in one more round, which needs no job.
    for number, (n_edges, n_outranked, n_claimed) in enumerate(
        [*rounds, ElectionRoundStats(0, 0, 0)], 1
    ):
        if n_active:
            rows.append((number, n_active, n_edges, n_active - n_outranked, n_claimed))
        n_active = n_outranked - n_claimed
    schema = "round_no INT, n_active BIGINT, n_active_edges BIGINT, n_pivots BIGINT, n_claimed BIGINT"
    return create_report_df(graph.edges.sparkSession, rows, schema)
