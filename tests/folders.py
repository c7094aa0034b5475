"""Test data helpers: DuckDB access to data folders and generators for small edge-case tables."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations, pairwise
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from coterie.sources.tables import TABLE_SCHEMAS
from tests import brute_force

MIN_ID, MAX_ID = -(2**63), 2**63 - 1
ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "STRING": pa.string(),
    "DOUBLE": pa.float64(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}

# Synthetic, deliberately malformed edge lines, grouped by rejection reason.
MALFORMED_LINES = {
    "blank": ["", "\r"],
    "field_count": [
        ",",
        "1",
        "1,",
        "1,2,3",
        "1,,2",
        "1;2",
        "1\t2",
        "   ",
        "# note",
        "1,2,\r\r",
    ],
    "not_integer": [
        "a,b",
        ",2",
        " 1,2",
        "1, 2",
        "1,2 ",
        "1,2\r\r",
        "1.0,2",
        '"1","2"',
        "\ufeff1,2",
        "\u0661,2",
        "1,-",
    ],
    "out_of_range": [f"{MAX_ID + 1},1", f"1,{MIN_ID - 1}", f"1,{'9' * 50}"],
}


class DataFolder:
    """A directory containing all tables as Parquet, each exposed as a DuckDB view."""

    def __init__(self, path):
        self.path = str(path)
        self._db = duckdb.connect()
        for table_name in TABLE_SCHEMAS:
            self._db.execute(
                f"CREATE VIEW {table_name} AS FROM '{self.path}/{table_name}.parquet'"
            )

    def arrow(self, statement):
        return self._db.cursor().sql(statement).to_arrow_table()

    def rows(self, statement):
        return self._db.cursor().execute(statement).fetchall()

    def edges(self, table_name):
        return brute_force.orient_edges(self.rows(f"SELECT src, dst FROM {table_name}"))

    def simple_edges(self, table_name):
        return brute_force.simple(self.edges(table_name))

    def stored(self, table_name):
        return dict(self.rows(f"SELECT vertex_id, cluster_id FROM {table_name}"))


def to_multiset(rows):
    """Convert rows to a multiset for order-independent comparison, rounding floats to 9 decimal places."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def collect_labels(clustering, label_col="cluster_id"):
    rows = clustering if isinstance(clustering, list) else clustering.collect()
    labels = {row.vertex_id: row[label_col] for row in rows}
    assert len(labels) == len(rows)
    return labels


def collect_ordered_labels(clustering):
    return [label for _, label in sorted(collect_labels(clustering).items())]


def list_visible_files(folder):
    return sorted(path for path in folder.iterdir() if path.name[0] not in "._")


def write_data_folder(path: Path, tables: dict) -> DataFolder:
    """Write every table as Parquet. Tables missing from ``tables`` are written empty."""
    for table_name, schema in TABLE_SCHEMAS.items():
        fields = {
            column: ARROW_TYPES[sql_type]
            for column, sql_type in map(str.split, schema.split(", "))
        }
        records = [
            dict(zip(fields, row, strict=True)) for row in tables.get(table_name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(fields)),
            path / f"{table_name}.parquet",
        )
    return DataFolder(path)


def make_irregular_edges(seed, n_vertices=90):
    """Generate an edge list with dense communities, random edges, a chain and a hub.

    Includes extreme ids, duplicate edges, self-loops and null endpoints.
    """
    rng = random.Random(seed)
    ids = [
        MIN_ID,
        MAX_ID,
        -1,
        0,
        2**53,
        2**53 + 1,
        *rng.sample(range(1, 400), n_vertices),
    ]
    rng.shuffle(ids)
    isolated = ids[0]
    hub = ids[1]
    chain = ids[2:16]
    members = ids[16:]
    communities = [members[start : start + 8] for start in range(0, len(members), 8)]
    edges = [
        pair
        for community in communities
        for pair in combinations(community, 2)
        if rng.random() < 0.7
    ]
    edges += [tuple(rng.sample(members, 2)) for _ in range(20)] + list(pairwise(chain))
    edges += [(follower, hub) for follower in rng.sample(members, len(members) // 2)]
    edges += [(b, a) for a, b in rng.sample(edges, 15)] + [edges[0]] * 5
    return [
        *edges,
        (isolated, isolated),
        (hub, hub),
        (hub, hub),
        (None, hub),
        (777, None),
        (None, None),
    ]


def make_edge_case_tables():
    rng = random.Random(0)
    friend_edges, follow_edges = make_irregular_edges(7), make_irregular_edges(2)
    follow_edges += [(leaf, follow_edges[-4][0]) for leaf in range(500, 530)]
    ids = sorted(brute_force.neighbors(brute_force.orient_edges(friend_edges)))
    weights = [
        None,
        0.0,
        math.nan,
        math.inf,
        -math.inf,
        0.5,
        0.5,
        1.0,
        1.0,
        2.25,
        -0.5,
        -1.0,
        -3.0,
    ]
    sampled_pairs = [
        *rng.choices(friend_edges, k=200),
        *(rng.choices([*ids, 901], k=2) for _ in range(80)),
    ]
    return {
        "friend_edges": friend_edges,
        "follow_edges": follow_edges,
        "friend_clusters": _make_stale_clustering(friend_edges, rng),
        "follow_clusters": _make_stale_clustering(follow_edges, rng),
        "vertex_keys": [
            (v, rng.choice([None, math.nan, -0.0, 0.0, 0.1, 0.5, 1.0, 7.0]))
            for v in [*ids[5:], 900]
        ],
        "submitted_clusterings": [
            (name, *row)
            for name, rows in _make_submitted_clusterings(friend_edges).items()
            for row in rows
        ],
        "submitted_matchings": [
            (name, *row)
            for name, rows in _make_submitted_matchings(friend_edges).items()
            for row in rows
        ],
        "edge_changes": _changes(friend_edges, ids, rng),
        "signed_pairs": [
            (pair_id, *pair, rng.choice(weights))
            for pair_id, pair in enumerate(sampled_pairs, -20)
        ],
        "part": [
            (
                v,
                rng.choice(["A", "a", "A ", "", None]),
                rng.choice([None, *range(-9, 30)]),
            )
            for v in ids
        ],
        "lineitem": [
            (min(rng.randrange(60), 50), rng.choice([None, *ids])) for _ in range(160)
        ],
        **_make_file_catalog(),
    }


def _make_stale_clustering(edge_rows, rng):
    labels = brute_force.one_round(
        brute_force.orient_edges(edge_rows), brute_force.make_rank_key(99)
    )
    return [entry for entry in labels.items() if rng.random() < 0.8] + [
        (900, 900),
        (901, max(labels.values())),
    ]


def _make_submitted_clusterings(edge_rows):
    edges = brute_force.orient_edges(edge_rows)
    valid = list(brute_force.one_round(edges, brute_force.make_rank_key(1)).items())
    return {
        "oak": valid,
        "Oak": [(vertex, ~label) for vertex, label in valid],
        "all in one": [(vertex, 0) for vertex, _ in valid],
        "érable": [*valid[1:], valid[2], (valid[3][0], MIN_ID)],
        "short": valid[3:],
        "long": [*valid, (900, 1)],
        "no label": [*valid[1:], (valid[0][0], None)],
        "": [(None, None)],
    }


def _make_submitted_matchings(edge_rows):
    edges = brute_force.simple(edge_rows)
    valid = brute_force.greedy_matching(edges)
    return {
        "oak": [(b, a) for a, b in valid],
        "Oak": valid[:5],
        "twice": [*valid, valid[0][::-1]],
        "érable": [*valid[1:], (valid[0][0], 900)],
        "shared": edges[:20],
        "loop": [(a, b) for a, b in brute_force.orient_edges(edge_rows) if a == b][:1],
        "": [(None, 1)],
    }


def _changes(edge_rows, ids, rng):
    pairs = [
        *rng.sample(edge_rows, 25),
        *(rng.sample([*ids, 900, 901], 2) for _ in range(15)),
        (5, 5),
        (None, 5),
    ]
    start, changes = datetime(2026, 3, 2), []
    for change_id in rng.sample(range(1000), 150):
        event_time = rng.choice(
            [
                None,
                *(start + timedelta(hours=12 * step, seconds=-1) for step in range(9)),
            ]
        )
        op = rng.choice([*["add", "remove"] * 6, "ADD", "remove ", "", None])
        changes.append(
            (change_id, event_time, start, op, *rng.sample(rng.choice(pairs), 2))
        )
    # Remove all edges of one vertex, including any added by the changes above.
    removed_edges = [pair for pair in [*edge_rows, *pairs] if ids[10] in pair]
    changes += [
        (1000 + n, start + timedelta(days=9), start, "remove", *pair)
        for n, pair in enumerate(removed_edges)
    ]
    return changes + rng.sample(changes, 30)


def _make_file_catalog():
    def format_lines(rows, template="{},{}"):
        return [template.format(*row) for row in rows]

    edges = brute_force.orient_edges(make_irregular_edges(3, n_vertices=40))
    files = {
        ("plain.csv", "edges", None): format_lines(edges),
        ("Plain.csv", "edges", None): [
            "+1,002\r",
            "2,3,,,\r",
            "-0,1,",
            "3,3",
            f"{'0' * 30}7,{MIN_ID}",
        ],
        ("../a b=c.csv", "edges", None): format_lines(
            brute_force.orient_edges(make_irregular_edges(4, n_vertices=30)),
            "{1},{0}\r",
        ),
        ("rated.csv", "edges", None): format_lines(edges, "{},{},4.5,x"),
        ("broken.csv", "edges", None): [
            "1,2",
            *(line for group in MALFORMED_LINES.values() for line in group),
        ],
        ("empty.csv", "edges", None): [],
        ("notes.txt", "other", None): ["1,2"],
    }
    for kind, solutions in (
        ("clustering", _make_submitted_clusterings(edges)),
        ("matching", _make_submitted_matchings(edges)),
    ):
        for name, solution in solutions.items():
            files[f"{kind} {name}", kind, "plain.csv"] = format_lines(solution)
        for graph_file in ("rated.csv", "broken.csv", "empty.csv", "lost.csv", None):
            files[f"{kind} of {graph_file}", kind, graph_file] = format_lines(
                solutions["oak"], "{},{},extra\r"
            )
            files[f"empty {kind} of {graph_file}", kind, graph_file] = []
        files[f"doubled {kind}", kind, "broken.csv"] = ["1,2", "+01,2"]
    file_lines = [
        (entry[0], text) for entry, content in files.items() for text in content
    ] + [("stray.csv", "1,2")]
    return {
        "data_files": list(files),
        "file_lines": [(3 * index, *line) for index, line in enumerate(file_lines)],
    }
