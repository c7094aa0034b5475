"""Common table expressions (CTEs) shared by the queries' DuckDB statements.

They follow the definitions as directly as possible and are not optimized for scale.
"""

from collections.abc import Callable

STANDARD_SCORE = "2 * (own_links - n_links) + size - own_size"
TRUE_CHANGE_SCORE = f"{STANDARD_SCORE} + 1"
HUB_SCORE = "2 * n_links + own_links - size - own_size"


def statement(*parts: str) -> str:
    """Build a SQL statement from CTEs followed by a final ``SELECT``."""
    *ctes, select = parts
    return f"WITH {', '.join(ctes)}\n{select}"


def union_both_graphs(build_query: Callable[[str], str]) -> str:
    names = ("friend_edges", "follow_edges")
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS graph_name, * FROM ({build_query(name)})" for name in names
    )


def priority(seed: str, vertex: str) -> str:
    return f"('0x' || substr(md5(concat({seed}, ':', {vertex})), 1, 15))::BIGINT"


def graph(table: str, simple: bool = False) -> str:
    """Build the ``edges``, ``arcs`` (edges in both directions) and ``degrees`` CTEs."""
    return f"""
    edges AS MATERIALIZED (
        SELECT {"DISTINCT" if simple else ""} least(src, dst) AS src, greatest(src, dst) AS dst FROM {table}
        WHERE {"src <> dst" if simple else "src IS NOT NULL AND dst IS NOT NULL"}),
    arcs AS (SELECT src AS vertex_id, dst AS neighbor_id FROM edges UNION ALL SELECT dst, src FROM edges),
    degrees AS (SELECT vertex_id, count(*) AS degree FROM arcs GROUP BY ALL)"""


def stored(table: str, simple: bool = False) -> str:
    """Build the graph CTEs plus ``labels``: each vertex's stored cluster id, defaulting to its own id."""
    return f"""{graph(table, simple)},
    labels AS MATERIALIZED (
        SELECT vertex_id, coalesce(cluster_id, vertex_id) AS cluster_id
        FROM degrees LEFT JOIN {table.replace("edges", "clusters")} USING (vertex_id))"""


def labelled_edges_subquery(labels: str = "labels") -> str:
    """Build a subquery that joins each edge to the cluster labels of both endpoints."""
    return f"""(
        SELECT src, dst, a.cluster_id AS src_cluster, b.cluster_id AS dst_cluster,
               a.cluster_id = b.cluster_id AS inside
        FROM edges JOIN {labels} a ON a.vertex_id = src JOIN {labels} b ON b.vertex_id = dst)"""


def sizes(labels: str = "labels") -> str:
    """Build a subquery of cluster sizes: ``(cluster_id, size)``."""
    return f"(SELECT cluster_id, count(*) AS size FROM {labels} GROUP BY ALL)"


def links(labels: str = "labels") -> str:
    """Build a subquery of edge counts per vertex and neighboring cluster: ``(vertex_id, cluster_id, n_links)``."""
    return f"""(
        SELECT arcs.vertex_id, cluster_id, count(*) AS n_links
        FROM arcs JOIN {labels} other ON other.vertex_id = neighbor_id GROUP BY ALL)"""


def cost(labels: str) -> str:
    """Build the scalar cost expression: cut edges plus intra-cluster pairs minus intra-cluster edges."""
    return f"""(
        (SELECT coalesce(sum(if(inside, -1, 1)), 0) FROM {labelled_edges_subquery(labels)})
        + (SELECT coalesce(sum(size * (size - 1) // 2), 0) FROM {sizes(labels)}))::BIGINT"""


VERTEX_AUDIT_CTE = f"""
    audit AS (
        SELECT vertex_id, cluster_id, size AS cluster_size, degree, coalesce(n_links, 0) AS same_degree,
               (size - 1 - same_degree) + (degree - same_degree) AS disagreements
        FROM labels JOIN degrees USING (vertex_id) JOIN {sizes()} USING (cluster_id)
        LEFT JOIN {links()} USING (vertex_id, cluster_id))"""


def trials(n_seeds: int = 10, stratified: bool = False) -> str:
    """Build the CTEs for ``trials``, one single-round clustering per seed: ``(seed, vertex_id, cluster_id)``."""
    stratum = "length(bin(degree))" if stratified else "0"
    return f"""
    seeds AS (SELECT range::INTEGER AS seed FROM range({n_seeds})),
    ranks AS (SELECT seed, vertex_id AS id, ({stratum}, {priority("seed", "vertex_id")}, vertex_id) AS rank
              FROM degrees, seeds),
    trials AS MATERIALIZED (
        SELECT seed, vertex_id, arg_min(id, rank) AS cluster_id
        FROM (FROM arcs UNION SELECT vertex_id, vertex_id FROM degrees) JOIN ranks ON id = neighbor_id GROUP BY ALL)"""


BEST_TRIAL_CTES = """
    trial_edges AS (
        SELECT a.seed, src, dst, a.cluster_id = b.cluster_id AS inside
        FROM edges JOIN trials a ON a.vertex_id = src JOIN trials b ON b.vertex_id = dst AND b.seed = a.seed),
    scores AS MATERIALIZED (
        SELECT seed, count(size) AS n_clusters, coalesce(max(size), 0) AS largest_cluster,
               count(*) FILTER (NOT inside) AS pos_across,
               (coalesce(sum(size * (size - 1) // 2), 0) - count(*) FILTER (inside))::BIGINT AS neg_inside,
               pos_across + neg_inside AS disagreements
        FROM (FROM seeds UNION ALL BY NAME FROM trial_edges
              UNION ALL BY NAME SELECT seed, count(*) AS size FROM trials GROUP BY seed, cluster_id)
        GROUP BY seed),
    best AS (SELECT seed, disagreements FROM scores ORDER BY disagreements, seed LIMIT 1),
    labels AS MATERIALIZED (SELECT vertex_id, cluster_id FROM trials JOIN best USING (seed))"""


def proposals(score: str, labels: str = "labels", max_degree: int | None = None) -> str:
    """Build a subquery of proposed moves: ``(vertex_id, cluster_id, target_id, score, change, degree, vetoed)``."""
    exceeds_max_degree = "false" if max_degree is None else f"degree > {max_degree}"
    return f"""(
        WITH own AS (
            SELECT vertex_id, cluster_id AS own_id, size AS own_size, coalesce(n_links, 0) AS own_links, degree
            FROM {labels} JOIN degrees USING (vertex_id) JOIN {sizes(labels)} USING (cluster_id)
            LEFT JOIN {links(labels)} USING (vertex_id, cluster_id)),
        picks AS (
            SELECT vertex_id, cluster_id, {score} AS score, {TRUE_CHANGE_SCORE} AS change
            FROM {links(labels)} JOIN {sizes(labels)} USING (cluster_id) JOIN own USING (vertex_id)
            WHERE {score} < 0 AND NOT {exceeds_max_degree} AND {"true" if score == HUB_SCORE else "cluster_id <> own_id"}
            QUALIFY row_number() OVER (PARTITION BY vertex_id ORDER BY {score}, cluster_id) = 1)
        SELECT vertex_id, own_id AS cluster_id, coalesce(picks.cluster_id, own_id) AS target_id,
               coalesce(picks.score, 0) AS score, change, degree, {exceeds_max_degree} AS vetoed
        FROM own LEFT JOIN picks USING (vertex_id))"""


def sweeps(score: str, n_sweeps: int = 3, max_degree: int | None = None) -> str:
    """Build the CTEs that sweep ``labels`` to produce ``refined``.

    No early stopping is needed, because a rejected sweep would only be rejected again.
    """
    ctes, current = [], "labels"
    for sweep in range(1, n_sweeps + 1):
        proposed = f"tried_{sweep}"
        accepted = "refined" if sweep == n_sweeps else f"kept_{sweep}"
        ctes.append(
            f"""
        {proposed} AS MATERIALIZED (
            SELECT vertex_id, cluster_id AS old_id, target_id AS cluster_id
            FROM {proposals(score, current, max_degree)}),
        {accepted} AS MATERIALIZED (
            SELECT vertex_id, if({cost(proposed)} < {cost(current)}, cluster_id, old_id) AS cluster_id FROM {proposed})"""
        )
        current = accepted
    return ",".join(ctes)


SELECT_BEFORE_AND_AFTER = """
    SELECT vertex_id, labels.cluster_id AS start_cluster, refined.cluster_id
    FROM labels JOIN refined USING (vertex_id)"""

PAIR_LINKS_CTE = f"""
    pair_links AS (
        SELECT a.cluster_id AS cluster_a, b.cluster_id AS cluster_b, a.size AS size_a, b.size AS size_b,
               count(*) AS n_links, a.size * b.size - 2 * count(*) AS merge_change
        FROM {labelled_edges_subquery()} JOIN {sizes()} a ON a.cluster_id = least(src_cluster, dst_cluster)
        JOIN {sizes()} b ON b.cluster_id = greatest(src_cluster, dst_cluster)
        WHERE NOT inside GROUP BY 1, 2, 3, 4)"""

# These CTEs split lines into fields, whereas the library parses them with a regex.
PARSED_LINES_CTES = """
    fields AS (
        SELECT *, if(ends_with(line_text, chr(13)), line_text[:-2], line_text) AS body,
               string_split(rtrim(body, ','), ',') AS field
        FROM file_lines),
    parsed AS MATERIALIZED (
        SELECT line_id, file_name, file_kind, line_text, body, len(field) AS n_fields,
               coalesce(field[1] SIMILAR TO '[+-]?[0-9]+' AND field[2] SIMILAR TO '[+-]?[0-9]+', false) AS integers,
               integers AND try_cast(field[1] AS BIGINT) IS NOT NULL AND try_cast(field[2] AS BIGINT) IS NOT NULL
                   AS well_formed,
               well_formed AND n_fields = 2 AS is_edge,
               if(well_formed, try_cast(field[1] AS BIGINT), NULL) AS a,
               if(well_formed, try_cast(field[2] AS BIGINT), NULL) AS b
        FROM fields LEFT JOIN data_files USING (file_name))"""

EDGE_CHANGES_CTES = """
    counted AS (
        SELECT DISTINCT change_id, changed_at, op, least(src, dst) AS src, greatest(src, dst) AS dst
        FROM edge_changes WHERE op IN ('add', 'remove') AND changed_at IS NOT NULL AND src <> dst),
    events AS (FROM counted UNION ALL BY NAME SELECT 'add' AS op, * FROM edges),
    live AS (
        SELECT src, dst, change_id AS last_change_id FROM events
        QUALIFY op = 'add'
            AND row_number() OVER (PARTITION BY src, dst ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1)"""
