"""Helpers for building Spark SQL expression strings.

Wide projections are written as SQL strings because every ``Column`` operation is a call into
the JVM, and hundreds of such calls cost more than planning the query.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote and escape a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def join_quoted_names(names: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(quoted, names))


def double(value: float | None) -> str:
    """Format ``value`` as a SQL double literal without loss of precision."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def double_array(values: Iterable[float | None]) -> str:
    """Format ``values`` as a SQL array literal of doubles."""
    return f"array({', '.join(map(double, values))})"


def balanced_sum(terms: Sequence[str]) -> str:
    """Sum the terms as a balanced expression tree, which Spark analyses much faster than a long chain."""
    if mid := len(terms) // 2:
        return f"({balanced_sum(terms[:mid])} + {balanced_sum(terms[mid:])})"
    return f"({terms[0]})" if terms else "0D"


def alias_expressions(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, aliased to their keyword names."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]
