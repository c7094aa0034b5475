"""Small edge lists and Spark settings that exercise the large-graph code paths."""

from coterie.session import TASK_ROWS_SETTING
from tests.sessions import LARGE_SCALE_SETTINGS

SMALL_TASK_SETTINGS = {
    **LARGE_SCALE_SETTINGS,
    TASK_ROWS_SETTING: "1000",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}

_REGULAR_EDGES = [
    (vertex, (vertex + step) % 90) for vertex in range(90) for step in (1, 2, 17)
]
_REGULAR_EDGES += [
    (1, 0),
    (0, 1),
    (5, 5),
    (5, 5),
    (500, 500),
    (-(2**63), 2**63 - 1),
    (2**63 - 1, 2**63 - 2),
]
EDGE_LISTS = {
    "even": _REGULAR_EDGES,
    "hub": _REGULAR_EDGES + [(45, vertex) for vertex in range(-100, 200)] + [(46, 45)],
    "copies of an edge": _REGULAR_EDGES + [(3, 4)] * 400,
    "empty": [],
}


def get_shuffle_schemas(df):
    """Return the schema of every shuffle in the physical plan, excluding those upstream of a cache."""

    def visit(node):
        if node.nodeName() == "Exchange":
            yield node.schema().catalogString()
        for index in range(node.children().size()):
            yield from visit(node.children().apply(index))

    return list(visit(df._jdf.queryExecution().executedPlan().initialPlan()))
