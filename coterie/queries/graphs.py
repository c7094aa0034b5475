"""Queries that prepare and profile graphs."""

from pyspark.sql import DataFrame, SparkSession

from coterie.operators import edges, sketches, triples
from coterie.operators.components import connected_components
from coterie.plans.maintenance import write_simple_graph
from coterie.queries import sql_parts as sql
from coterie.queries.inputs import (
    FOLLOW_EDGES_TABLE,
    FRIEND_EDGES_TABLE,
    union_over_graphs,
    load_edges,
    load_graph,
)
from coterie.sources.storage import make_scratch_path
from coterie.sources.tables import read_table

HUB_LIMITS = (50, 500, 5_000, 50_000)


def canonical_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The friendship edges with the smaller id first, repeats and loops included."""
    return load_edges(spark, data_dir, FRIEND_EDGES_TABLE)


CANONICAL_EDGES_SQL = sql.statement(sql.graph(FRIEND_EDGES_TABLE), "FROM edges")


def vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices of the friendship graph."""
    return edges.vertices(load_edges(spark, data_dir, FRIEND_EDGES_TABLE))


VERTICES_SQL = sql.statement(
    sql.graph(FRIEND_EDGES_TABLE), "SELECT vertex_id FROM degrees"
)


def degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree of every friendship vertex."""
    return edges.degrees(load_edges(spark, data_dir, FRIEND_EDGES_TABLE))


DEGREES_SQL = sql.statement(sql.graph(FRIEND_EDGES_TABLE), "FROM degrees")


def graph_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vertices and edges of the follower graph."""
    return edges.compute_graph_stats(load_edges(spark, data_dir, FOLLOW_EDGES_TABLE))


GRAPH_STATS_SQL = sql.statement(
    sql.graph(FOLLOW_EDGES_TABLE),
    "SELECT count(*) AS n_vertices, (SELECT count(*) FROM edges) AS n_edges FROM degrees",
)


def simple_graph_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store deduplicated follower edges with their source row counts, dropping null endpoints and self-loops."""
    return write_simple_graph(
        read_table(spark, data_dir, FOLLOW_EDGES_TABLE),
        make_scratch_path(spark, "simple-graph"),
    ).edges


SIMPLE_GRAPH_TABLE_SQL = """
    SELECT least(src, dst) AS src, greatest(src, dst) AS dst, count(*) AS n_rows,
           count(DISTINCT e.src) = 2 AS both_directions
    FROM follow_edges e WHERE e.src <> e.dst GROUP BY 1, 2"""


def graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each graph's size, data quality and maximum degree, to help choose a clustering strategy."""
    return union_over_graphs(
        spark, lambda name: edges.profile_graph(read_table(spark, data_dir, name))
    )


GRAPH_PROFILE_SQL = sql.union_both_graphs(
    lambda name: sql.statement(
        sql.graph(name),
        f"""SELECT (SELECT count(*) FROM degrees) AS n_vertices, count(*) AS n_edges,
                   count(*) FILTER (src = dst) AS n_loops,
                   count(DISTINCT (src, dst)) FILTER (src <> dst) AS n_simple_edges,
                   (SELECT count(*) FROM {name}) - count(*) AS n_null_rows,
                   (SELECT coalesce(max(degree), 0) FROM degrees) AS max_degree
            FROM edges""",
    )
)


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each follower vertex's degree and distinct neighbor count."""
    return edges.build_vertex_table(
        load_edges(spark, data_dir, FOLLOW_EDGES_TABLE)
    ).drop("n_loops")


VERTEX_DEGREES_SQL = sql.statement(
    sql.graph(FOLLOW_EDGES_TABLE),
    """SELECT vertex_id, count(*) AS degree,
              count(DISTINCT neighbor_id) FILTER (neighbor_id <> vertex_id) AS n_neighbors
       FROM arcs GROUP BY vertex_id""",
)


def hub_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the follower vertices that hub refinement would keep fixed at each degree threshold in ``HUB_LIMITS``."""
    hubs = edges.find_hub_vertices(
        load_edges(spark, data_dir, FOLLOW_EDGES_TABLE), min(HUB_LIMITS)
    )
    return hubs.selectExpr(f"explode(array{HUB_LIMITS}) AS max_degree", "*").where(
        "degree > max_degree"
    )


HUB_VERTICES_SQL = sql.statement(
    sql.graph(FOLLOW_EDGES_TABLE),
    "FROM (SELECT unnest([50, 500, 5000, 50000]) AS max_degree) JOIN degrees ON degree > max_degree",
)


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the friendship graph, which can be clustered and matched independently."""
    return connected_components(load_graph(spark, data_dir, FRIEND_EDGES_TABLE))


def conflict_triple_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles and conflict triples per follower vertex, showing where disagreements are unavoidable."""
    return triples.count_conflict_triples(
        load_graph(spark, data_dir, FOLLOW_EDGES_TABLE, simple=True)
    )


CONFLICT_TRIPLE_COUNTS_SQL = sql.statement(
    sql.graph(FOLLOW_EDGES_TABLE, simple=True),
    """upward AS MATERIALIZED (
        SELECT a.vertex_id AS low, b.vertex_id AS high
        FROM arcs JOIN degrees a USING (vertex_id) JOIN degrees b ON b.vertex_id = neighbor_id
        WHERE (a.degree, a.vertex_id) < (b.degree, b.vertex_id))""",
    "paths AS MATERIALIZED (SELECT a.low, a.high AS middle, b.high FROM upward a JOIN upward b ON a.high = b.low)",
    "corners AS (SELECT unnest([low, middle, high]) AS corner FROM paths SEMI JOIN upward USING (low, high))",
    """SELECT vertex_id, degree, count(corner) AS n_triangles, degree * (degree - 1) // 2 - n_triangles AS n_conflicts
       FROM degrees LEFT JOIN corners ON corner = vertex_id GROUP BY 1, 2""",
)


def cost_lower_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair-disjoint conflict triples of the friendship graph. No clustering costs less than their number."""
    return triples.find_disjoint_conflict_triples(
        load_graph(spark, data_dir, FRIEND_EDGES_TABLE, simple=True)
    )


def approx_graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each graph's vertex and distinct edge counts, to size a run."""
    return union_over_graphs(
        spark,
        lambda name: sketches.approx_graph_size(load_edges(spark, data_dir, name)),
    )


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each graph's degree quantiles, to detect a heavy tail and choose a hub threshold."""
    return union_over_graphs(
        spark,
        lambda name: sketches.approx_degree_quantiles(
            load_edges(spark, data_dir, name)
        ),
    )


def approx_heavy_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find follower vertices with an estimated 0.2% or more of all edge endpoints, without building a degree table."""
    return sketches.approx_heavy_hitters(
        load_edges(spark, data_dir, FOLLOW_EDGES_TABLE)
    )
