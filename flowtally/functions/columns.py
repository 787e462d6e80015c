"""Helpers for building projection, aggregation and filter expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(**expressions: str | Column) -> list[Column]:
    """Alias each expression with its keyword, e.g. `df.agg(*named(total="sum(amount)"))`."""
    return [
        F.expr(f"{expr} AS {name}") if isinstance(expr, str) else expr.alias(name)
        for name, expr in expressions.items()
    ]


def sums(*names: str) -> list[Column]:
    """Sum each column, keeping its original name."""
    return named(**{name: f"sum({name})" for name in names})


def is_in(expr: str, keys: Iterable[str | int]) -> Column:
    """Build an IN predicate as one SQL expression, far faster than `isin` for thousands of keys."""
    literals = ", ".join(
        f"string(X'{key.encode().hex()}')" if isinstance(key, str) else f"{key:d}L"
        for key in keys
    )
    return F.expr(f"{expr} IN ({literals})" if literals else "false")
