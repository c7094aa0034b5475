"""SQL expressions for counting, summing and indexing."""

from collections.abc import Iterable


def pair_count(n: str) -> str:
    """Build ``n * (n - 1) / 2``, dividing first to avoid intermediate overflow."""
    return f"(({n}) DIV 2 * (({n}) - 1 + ({n}) % 2))"


def total(value: str) -> str:
    """Build a sum that returns 0 instead of null for empty or all-null input."""
    return f"coalesce(sum({value}), 0)"


def select_by_index(index: str, choices: Iterable[object]) -> str:
    """Build an expression that selects from ``choices`` by zero-based index."""
    return f"array({', '.join(map(str, choices))})[{index}]"
