"""Helpers for using SQL expression strings with the DataFrame API.

Operators define their columns as SQL strings. An indicator row has several hundred expression
nodes, and a string takes one JVM call per column, whereas ``Column`` objects need several per node.
"""

import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Comparison tolerance: mathematically equal values can differ due to floating-point error.
TOLERANCE = 1e-9


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions, each optionally ending in ``AS name``, to columns."""
    return [expr(expression) for expression in expressions]


def alias_exprs(columns: dict[str, str]) -> list[str]:
    """Format each entry as ``expression AS name``."""
    return [f"{expression} AS {name}" for name, expression in columns.items()]


def unused_name(purpose: str) -> str:
    """Generate a temporary column name with a random suffix to avoid collisions."""
    return f"{purpose}_{uuid.uuid4().int % 10**12}"


def with_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns given as SQL expressions."""
    return rows.withColumns(
        {name: expr(expression) for name, expression in columns.items()}
    )


def summarize(rows: DataFrame, keys: Iterable[str], /, **aggregates: str) -> DataFrame:
    """Group by the key expressions and compute the named SQL aggregates."""
    return rows.groupBy(*exprs(*keys)).agg(*exprs(*alias_exprs(aggregates)))


def filter_without_pushdown(rows: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive derived columns, such as parsed values, without predicate pushdown.

    Spark pushes a regular filter below the projection and evaluates the expressions again in it.
    Generators are not pushed down, so one that emits zero or one row acts as an equivalent filter.
    """
    return rows.selectExpr(
        "*", f"explode(IF({condition}, array(0), NULL)) AS kept"
    ).drop("kept")


def exceeds(value: str, threshold: str | float, tolerance: float = TOLERANCE) -> str:
    """Build the predicate ``value - threshold > tolerance``, null if either operand is null."""
    return f"(({value}) - ({threshold}) > {tolerance}D)"


def labels_where(conditions: dict[str, str]) -> str:
    """Build an array with the label of each true condition and null for the others."""
    labels = ", ".join(
        f"IF({cond}, '{label}', NULL)" for label, cond in conditions.items()
    )
    return f"array({labels})"


def explode_variants(variants: Iterable[dict[str, str]]) -> str:
    """Build a generator that emits one row per variant. Variants must share column names."""
    structs = ", ".join(
        f"struct({', '.join(alias_exprs(variant))})" for variant in variants
    )
    return f"inline(array({structs}))"


def date_literal(day: date) -> str:
    """Format a date as a SQL literal."""
    return f"DATE'{day.isoformat()}'"


def date_array(dates: Iterable[date]) -> str:
    """Build a SQL array literal of the sorted distinct dates, typed even when empty."""
    return f"CAST(array({', '.join(map(date_literal, sorted(set(dates))))}) AS ARRAY<DATE>)"


def date_in(column: str, dates: Iterable[date]) -> str:
    """Build an ``IN`` predicate on the dates that can be pushed down to Parquet scans."""
    literals = ", ".join(map(date_literal, sorted(set(dates))))
    return f"({column} IN ({literals}))" if literals else "false"
