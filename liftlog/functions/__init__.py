"""Helpers that build Spark SQL expression strings from built-in functions.

Each helper takes SQL fragments, usually column names, and returns an expression string. Spark
parses the string in one call, whereas every `Column` method needs its own JVM round trip, and a
load would need thousands of them per batch. User input and data values are never interpolated
into these strings; they are passed to query plans as literals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL strings to Columns for `groupBy` and `agg`, which lack a `selectExpr` variant."""
    return [expr(expression) for expression in expressions]


def column_name(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"
