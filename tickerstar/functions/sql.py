"""Helpers for building SQL expression strings.

A SQL string reaches the JVM in one call, whereas the equivalent `Column` takes several calls per
expression node. That overhead adds up in jobs that are replanned for every micro-batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL strings to Columns for `agg`, which unlike `selectExpr` does not accept them."""
    return [expr(expression) for expression in expressions]


def comma_join(expressions: Iterable[str]) -> str:
    """Join expressions into a comma-separated list."""
    return ", ".join(expressions)


def quoted(value: str) -> str:
    """Escape and quote a value as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_safe_in(column: str, sql_type: str, values: Iterable[object]) -> str:
    """Build an IN predicate in which a None value matches null."""
    values = set(values)
    literals = sorted(f"CAST({quoted(str(v))} AS {sql_type})" for v in values - {None})
    predicates = [f"{column} IN ({comma_join(literals)})"] if literals else []
    if None in values:
        predicates.append(f"{column} IS NULL")
    return f"({' OR '.join(predicates) or 'false'})"


def names_where(predicates: Mapping[str, str]) -> str:
    """Build an array of the names whose predicate is true, preserving input order."""
    name_exprs = comma_join(
        f"IF({predicate}, {quoted(name)}, NULL)"
        for name, predicate in predicates.items()
    )
    return f"array_remove(split(concat_ws(',', {name_exprs}), ','), '')"
