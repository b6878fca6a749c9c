"""Aggregates with the missing-value rules of the products.

Spark's ``avg`` and ``max`` skip NULLs.  Several products instead treat one
missing input as a missing result ("strict"); these helpers express that
with a second count in the same aggregation, so it stays a single partial
and final hash aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plotspark.operators.sqltext import quote


def strict_avg(c: Column | str) -> Column:
    """Mean over the group, NULL when any value in the group is NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.count(col) == F.count(F.lit(1)), F.avg(col))


def strict_max(c: Column | str) -> Column:
    """Maximum over the group, NULL when any value in the group is NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.count(col) == F.count(F.lit(1)), F.max(col))


# SQL-text forms for aggregations over many columns: one parsed expression per
# column instead of a chain of Column calls, and one aggregation buffer instead
# of three, which keeps a 65-band aggregate under the code-generation field limit.

def strict_mean_sql(name: str, weight: str) -> str:
    """SQL text of a weighted strict mean.

    A missing value is summed as NaN, so the sum turns NaN exactly when some
    value is missing (a stored NaN counts as missing too).
    """
    value = f"coalesce(CAST({quote(name)} AS DOUBLE), double('NaN'))"
    return f"nanvl(sum({value} * {weight}) / sum({weight}), CAST(NULL AS DOUBLE))"


def strict_max_sql(name: str, missing: int = 2**31 - 1) -> str:
    """SQL text of an integer column's strict maximum.

    A missing value is replaced by ``missing`` (larger than any real value),
    so the maximum equals ``missing`` exactly when some value is missing.
    """
    top = f"max(coalesce(CAST({quote(name)} AS BIGINT), {missing}))"
    return f"CASE WHEN {top} != {missing} THEN {top} END"
