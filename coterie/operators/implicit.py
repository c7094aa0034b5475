"""Pivot clustering of implicit graphs, whose edges are defined by a rule and never materialized."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coterie.functions.ranking import priority, rank
from coterie.operators.joins import KeyProfile, join_lookup, union_by_name
from coterie.sources.checkpoints import checkpoint


def cluster_by_proximity(records: DataFrame, radius: int, seed: int = 0) -> DataFrame:
    """One-round pivoting of ``(vertex_id, block, position)`` records, with each one's disagreements.

    Two records are neighbours if they share a block and their whole-numbered positions differ by at most
    ``radius``. Records in one cell, that is with equal block and position, have the same neighbours, so
    all the work is done on counts per cell. Returns ``(vertex_id, cluster_id, disagreements)`` for the
    records that have a neighbour.
    """
    cell_keys = ["block", "position"]
    records = records.dropna(subset=cell_keys)

    def explode_to_nearby_cells(cells: DataFrame) -> DataFrame:
        shifted = cells.selectExpr(
            "*", f"explode(sequence({-int(radius)}, {int(radius)})) AS shift"
        )
        return shifted.withColumn("position", expr("position + shift"))

    cell_size_expr = expr("max(IF(shift = 0, n, NULL)) AS n")
    cells = records.groupBy(*cell_keys).agg(
        expr("count(1) AS n"), expr(f"min({rank(seed, 'vertex_id')}) AS first")
    )
    labelled_cells = (
        explode_to_nearby_cells(cells)
        .groupBy(*cell_keys)
        .agg(
            cell_size_expr,
            expr("sum(n) AS n_near"),
            expr("min(first).id AS cluster_id"),
        )
        .where("n > 0 AND n_near > 1")
    )
    # A cluster spans at most 2 * radius + 1 cells, which bounds the size of each window partition.
    cluster_size_expr = "sum(n) OVER (PARTITION BY cluster_id)"
    scored_cells = (
        explode_to_nearby_cells(labelled_cells)
        .groupBy(*cell_keys, "cluster_id")
        .agg(
            cell_size_expr,
            expr("max(IF(shift = 0, n_near, NULL)) AS n_near"),
            expr("sum(n) AS n_same"),
        )
        .where("n > 0")
        .selectExpr(
            *cell_keys,
            "cluster_id",
            f"(n_near - n_same) + ({cluster_size_expr} - n_same) AS disagreements",
        )
    )
    return join_lookup(records, scored_cells, cell_keys).select(
        "vertex_id", "cluster_id", "disagreements"
    )


def cluster_by_shared_group(memberships: DataFrame, seed: int = 0) -> DataFrame:
    """Run multi-round pivot clustering on ``(group_id, vertex_id)`` rows, treating a group's members as neighbours.

    A vertex becomes a pivot once it is the top-ranked active member of all its groups, so each round is linear
    in the number of memberships regardless of group size. Returns the clustering of vertices with at least one
    neighbour.
    """
    distinct_memberships = (
        memberships.select("group_id", "vertex_id").dropna().distinct()
    )
    members = checkpoint(
        distinct_memberships.selectExpr(
            "*", f"{priority(seed, 'vertex_id')} AS priority"
        )
    )
    group_profile = KeyProfile.of(members, "group_id")
    vertex_profile = KeyProfile.of(members, "vertex_id")

    active = members.frame
    n_active = members.n_rows
    assigned_per_round = []
    while (
        members_with_leader := checkpoint(
            _with_group_leader(active, group_profile.for_table(n_active))
        )
    ).n_rows:
        n_active = members_with_leader.n_rows
        round_profile = KeyProfile.of(
            members_with_leader, "vertex_id", "leader"
        ).for_table(n_active)
        non_leaders = members_with_leader.frame.where("vertex_id <> leader")
        non_pivot_ids = non_leaders.selectExpr("vertex_id AS leader").distinct()
        pivot_neighbors = round_profile.join(
            non_leaders, non_pivot_ids, ["leader"], "left_anti"
        )
        assigned_per_round.append(
            checkpoint(pivot_neighbors.select("vertex_id").distinct()).frame
        )
        active = round_profile.join(
            members_with_leader.frame.drop("leader"),
            assigned_per_round[-1],
            ["vertex_id"],
            "left_anti",
        )

    assigned = union_by_name(
        [members.frame.select("vertex_id").limit(0), *assigned_per_round]
    ).selectExpr("*", "true AS claimed")
    pivots = (
        vertex_profile.join(members.frame, assigned, ["vertex_id"], "left")
        .groupBy("group_id")
        .agg(
            expr("min(IF(claimed, NULL, struct(priority, vertex_id))) AS pivot"),
            expr("count(1) AS n_members"),
        )
        .where("n_members > 1")
    )
    members_with_pivot = group_profile.join(members.frame, pivots, ["group_id"])
    return members_with_pivot.groupBy("vertex_id").agg(
        expr("min(pivot).vertex_id AS cluster_id")
    )


def _with_group_leader(members: DataFrame, group_profile: KeyProfile) -> DataFrame:
    """Add each group's top-ranked member as ``leader``, dropping groups with fewer than two members."""
    leaders = (
        members.groupBy("group_id")
        .agg(
            expr("min(struct(priority, vertex_id)).vertex_id AS leader"),
            expr("count(1) AS n_members"),
        )
        .where("n_members > 1")
    )
    return group_profile.join(members, leaders.drop("n_members"), ["group_id"])
