"""Check that every query with a ``*_SQL`` constant returns the same columns, types and rows as that statement."""

import importlib
import pkgutil

import pytest

import coterie.queries
from tests.folders import to_multiset


def discover_queries_with_sql():
    for module_info in pkgutil.iter_modules(
        coterie.queries.__path__, "coterie.queries."
    ):
        module = importlib.import_module(module_info.name)
        for name, statement in vars(module).items():
            if name.endswith("_SQL"):
                query = getattr(module, name.removesuffix("_SQL").lower())
                yield pytest.param(query, statement, id=query.__name__)


@pytest.mark.parametrize(("query", "statement"), list(discover_queries_with_sql()))
def test_query_matches_reference_sql(folder, result, statement):
    expected = folder.arrow(statement)
    assert result.schema.names == expected.schema.names
    assert result.schema.types == expected.schema.types
    assert to_multiset(result) == to_multiset(expected)
