"""An undirected graph, with the two joins that every algorithm on it needs."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coterie.operators import edges as edge_tables
from coterie.operators.adjacency import Adjacency
from coterie.operators.arcs import Arcs, Step
from coterie.operators.joins import NARROW_TABLE_COLUMNS, KeyProfile
from coterie.operators.skew import SALT_COL
from coterie.sources.checkpoints import Checkpoint, checkpoint

# The width of a vertex table that holds ten trials.
WIDE_TABLE_COLUMNS = 12


class GraphSize(NamedTuple):
    n_vertices: int
    n_edges: int


class ArcCache(NamedTuple):
    """Persisted arcs, and the size of their graph. Those of a large graph are read from its ``adjacency``."""

    arcs: Arcs
    size: GraphSize
    adjacency: Adjacency | None = None


@dataclass(frozen=True)
class Graph:
    """Edges ``(src, dst)`` with ``src <= dst``, and what is known about their size and their hubs.

    A *vertex table*, such as a clustering, has one row per ``vertex_id``. :meth:`attach` and
    :meth:`gather` join one to the edges by broadcast if it is proven small, and otherwise by a
    shuffle in which the edges of every hub are split.

    Attributes:
        ends: the profile of the edges' ends.
        by: columns that tell apart several graphs held in one table, which are then processed together.
        per: further columns that tell apart several vertex tables of one graph; see :meth:`for_solutions`.
        table_rows: a bound on the rows of the vertex tables, if it is not the number of vertices.
        unfolded: the edges of a simple graph before their repeats were removed.
    """

    edges: DataFrame
    ends: KeyProfile
    by: tuple[str, ...] = ()
    per: tuple[str, ...] = ()
    table_rows: int | None = None
    unfolded: DataFrame | None = None
    known_vertices: Checkpoint | None = None
    cache: ArcCache | None = None

    @classmethod
    def of(
        cls, rows: DataFrame | Checkpoint, simple: bool = False, by: Sequence[str] = ()
    ) -> Self:
        """The graph of the rows without a null end. Repeats and loops count unless ``simple`` is set."""
        frame = rows.frame if isinstance(rows, Checkpoint) else rows
        ends = KeyProfile.of(rows, "src", "dst")
        if not simple:
            return cls(edge_tables.canonicalize_edges(frame), ends, tuple(by))
        pairs = edge_tables.canonicalize_edges(
            frame.select(*by, "src", "dst").where("src <> dst")
        )
        return cls(
            ends.aggregate(pairs, by, ["src", "dst"]), ends, tuple(by), unfolded=pairs
        )

    def with_edges(self, edges: DataFrame) -> Self:
        """The graph of some of these edges, which needs no profile of its own."""
        return replace(
            self, edges=edges, unfolded=None, known_vertices=None, cache=None
        )

    def ignoring_repeats(self) -> Self:
        """This graph, for steps to which repeats make no difference, and which need not pay to remove them."""
        return (
            self
            if self.unfolded is None or self.cache
            else replace(self, edges=self.unfolded)
        )

    def with_vertices(self, table: Checkpoint) -> Self:
        """This graph, given a vertex table that lists exactly its vertices, which saves finding them."""
        return replace(
            self,
            known_vertices=Checkpoint(
                table.frame.select(*self.by, "vertex_id"), table.n_rows
            ),
        )

    def for_table(self, n_rows: int) -> Self:
        """This graph, for vertex tables of at most ``n_rows`` rows, be they of vertices or not."""
        return replace(self, table_rows=n_rows)

    def for_solutions(self, per: Sequence[str], n_rows: int) -> Self:
        """This graph, for vertex tables of at most ``n_rows`` rows that hold one solution per ``per``."""
        return replace(self, per=tuple(per), table_rows=n_rows)

    def require_single(self) -> None:
        if self.scope:
            raise ValueError(
                f"this operation takes one graph and one clustering, not one per {self.scope}"
            )

    @property
    def scope(self) -> tuple[str, ...]:
        """The columns that identify one vertex table."""
        return (*self.by, *self.per)

    def _find_vertices(self) -> DataFrame:
        if self.known_vertices:
            return self.known_vertices.frame
        return edge_tables.vertices(self.ignoring_repeats().edges, self.by, self.ends)

    @cached_property
    def _counted_vertices(self) -> Checkpoint | None:
        """The vertices, counted unless the number of edges already shows that their tables are small."""
        if self.known_vertices or self.ends.has_room(WIDE_TABLE_COLUMNS):
            return self.known_vertices
        return checkpoint(self._find_vertices())

    @cached_property
    def keys(self) -> KeyProfile:
        """The profile for joining vertex tables to the edges."""
        if self.table_rows is not None:
            return self.ends.for_table(self.table_rows)
        return (
            self.ends.for_table(self._counted_vertices.n_rows)
            if self._counted_vertices
            else self.ends
        )

    @property
    def size(self) -> GraphSize:
        """The exact numbers of vertices and edges; known without further work while the graph is cached."""
        return (
            self.cache.size
            if self.cache
            else GraphSize(self.vertices.count(), self.edges.count())
        )

    @cached_property
    def vertices(self) -> DataFrame:
        """``(vertex_id)``"""
        return (
            self._counted_vertices.frame
            if self._counted_vertices
            else self._find_vertices()
        )

    @cached_property
    def degrees(self) -> DataFrame:
        """``(vertex_id, degree)``"""
        if not self.cache:
            return edge_tables.degrees(self.edges, self.by, self.ends)
        return self.arcs.degrees

    @cached_property
    def arcs(self) -> Arcs:
        return (
            self.cache.arcs
            if self.cache
            else Arcs.of(self.edges, self.vertices, self.keys, self.by)
        )

    @property
    def adjacency(self) -> Adjacency | None:
        """The lists of neighbours, while a large graph is cached and has one vertex table at a time."""
        return self.cache.adjacency if self.cache and not self.scope else None

    def _outgrows_broadcasts(self, n_columns: int) -> bool:
        """Whether vertex tables of this width do. An estimate is enough, as it only chooses the layout."""
        if self.ends.has_room(n_columns):
            return False
        if self.known_vertices:
            return not self.keys.has_room(n_columns)
        ends = edge_tables.edge_ends(self.ignoring_repeats().edges)
        (n_vertices,) = ends.selectExpr("approx_count_distinct(vertex_id)").first()
        return not self.ends.for_table(n_vertices).has_room(n_columns)

    @contextmanager
    def _cached_as_lists(self) -> Iterator[Self]:
        # The copies of a hot edge lie in different lists, so they have to be removed beforehand.
        fold = self.unfolded is not None and not self.ends.hot().copies
        vertices = self.known_vertices.frame if self.known_vertices else None
        with Adjacency.of(
            self.unfolded if fold else self.edges, self.ends, vertices, fold
        ).cached() as adjacency:
            n_loops = "size(neighbors) - size(array_remove(neighbors, vertex_id))"
            n_edges = f"coalesce(sum(size(neighbors) + {n_loops}), 0) DIV 2"
            size = GraphSize(
                *adjacency.lists.selectExpr("count_if(is_home)", n_edges).first()
            )
            arcs = adjacency.arcs
            own = Checkpoint(adjacency.lists.where("is_home"), size.n_vertices)
            yield replace(
                self,
                edges=arcs.edges.drop(SALT_COL),
                cache=ArcCache(arcs, size, adjacency),
            ).with_vertices(own)

    @contextmanager
    def cached(self, n_columns: int = NARROW_TABLE_COLUMNS) -> Iterator[Self]:
        """Keep the graph partitioned and sorted on the executors for several passes.

        A lost partition is rebuilt from the input. Results that outlive the block should be
        checkpointed inside it. Nested use shares the outer cache. A single graph is kept as lists
        of neighbours if its vertex tables of ``n_columns`` columns are too large to broadcast.
        """
        if self.cache:
            yield self
            return
        if (
            not self.scope
            and dict(self.edges.dtypes)["src"] == "bigint"
            and self._outgrows_broadcasts(n_columns)
        ):
            with self._cached_as_lists() as graph:
                yield graph
            return
        with self.arcs.cached() as arcs:
            size = GraphSize(
                *arcs.rows.selectExpr(
                    "count_if(links = 0)", "coalesce(sum(links), 0) DIV 2"
                ).first()
            )
            own = Checkpoint(arcs.rows.where("links = 0"), size.n_vertices)
            yield replace(
                self, edges=arcs.edges.drop(SALT_COL), cache=ArcCache(arcs, size)
            ).with_vertices(own)

    def restrict(self, table: DataFrame) -> DataFrame:
        """One row per vertex with its values in ``table``, or nulls. Other entries are dropped."""
        return self._find_vertices().join(table, [*self.by, "vertex_id"], "left")

    def gather(
        self, table: DataFrame, summarise: Step, summarise_hubs: Step | None = None
    ) -> DataFrame:
        """Aggregate, per vertex, its own and its neighbours' values in a table of this graph's vertices.

        ``summarise`` gets :class:`Arcs` rows with those values. All its aggregations must group by vertex.
        """
        n_solutions = (
            self.table_rows // max(self.size.n_vertices, 1)
            if self.per and self.cache
            else 1
        )
        return self.arcs.gather(
            table, self.keys, summarise, summarise_hubs, n_solutions
        )

    def attach(self, table: DataFrame | Checkpoint, how: str = "inner") -> DataFrame:
        """The edges with both ends' values in a table of this graph's vertices, as ``src_*`` and ``dst_*``."""
        sized = table if isinstance(table, Checkpoint) else self.keys.sized(table)
        return self.attach_end(self.attach_dst(sized, how), sized, "src", how)

    def attach_dst(self, table: Checkpoint, how: str = "inner") -> DataFrame:
        """The first half of :meth:`attach`, for which a large cached graph moves no edge."""
        values = self._as_end(table, "dst")
        if self.adjacency:
            lists = self.adjacency.join(values.frame, "dst", how)
            return lists.selectExpr(
                "explode(neighbors) AS src", *values.frame.columns
            ).where("src <= dst")
        edges = self.cache.arcs.edges if self.cache else self.edges
        return self.ends.join(edges, values, [*self.by, "dst"], how).drop(SALT_COL)

    def attach_end(
        self, rows: DataFrame, table: Checkpoint, end: str, how: str = "inner"
    ) -> DataFrame:
        """Add the values of one ``end`` to rows that stem from :meth:`attach_dst`."""
        if self.adjacency and not self.ends.broadcasts(table):
            # With the partitions of the lists, one shuffle of the table serves both ends.
            rows = self.ends.partition(rows, [end])
        return self.ends.join(rows, self._as_end(table, end), [*self.scope, end], how)

    def _as_end(self, table: Checkpoint, end: str) -> Checkpoint:
        values = [
            column
            for column in table.frame.columns
            if column not in (*self.scope, "vertex_id")
        ]
        return table.select(
            *self.scope,
            f"vertex_id AS {end}",
            *(f"{column} AS {end}_{column}" for column in values),
        )
