"""Build wide projections and aggregations from SQL text.

Every ``Column`` call made in Python is a round trip to the JVM; composing
each of 70 projected columns or 65 band aggregates from several calls costs
thousands of them before Spark runs anything.  Writing each expression as
SQL text costs one parse per expression, and the executed plan is the same.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """A column name as a quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value) -> str:
    """A Python value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return repr(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def map_literal(mapping: dict) -> str:
    """SQL text of a literal map."""
    return "map(" + ", ".join(f"{literal(k)}, {literal(v)}" for k, v in mapping.items()) + ")"


def select_sql(df: DataFrame, named: Iterable[tuple[str, str]]) -> DataFrame:
    """``df`` projected to the (name, SQL expression) pairs, in order."""
    return df.selectExpr(*[f"{expr} AS {quote(name)}" for name, expr in named])


def agg_sql(df: DataFrame, keys: list[str], named: Iterable[tuple[str, str]]) -> DataFrame:
    """Group ``df`` by ``keys`` and compute the (name, SQL aggregate expression) pairs."""
    return df.groupBy(*keys).agg(*[F.expr(f"{expr} AS {quote(name)}") for name, expr in named])
