"""Fill gaps in optical bands, such as clouds leave, from the same band in other periods.

A band is predicted by least squares from its value in every other period that
the cell has.  The fits come from means, variances and covariances that Spark
aggregates in one pass over the raster; there is one small set per band, so the
second pass fills all gaps with plain arithmetic and no shuffle.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotspark import vocabularies as V
from plotspark.operators.sqltext import quote

OPTICAL = [f"{band}_{period}" for period in V.OPTICAL_PERIODS for band in V.OPTICAL_BANDS]


def _known(column: str) -> str:
    """The value as a double, NULL if it is NULL or NaN."""
    return f"nullif(CAST({quote(column)} AS DOUBLE), double('NaN'))"


def period_statistics(cells: DataFrame) -> dict[tuple[str, tuple[str, ...]], tuple[np.ndarray, np.ndarray]]:
    """Means and covariance matrix of a band's periods, over the cells where a set of periods is known.

    Keys are ``(band, periods)`` for each single period, pair and so on; sets
    that no cell has are left out.
    """
    periods = V.OPTICAL_PERIODS
    bands = ["named_struct('band', '%s', %s)" % (band, ", ".join(f"'p{p}', {_known(f'{band}_{p}')}" for p in periods))
             for band in V.OPTICAL_BANDS]
    long = cells.select(F.expr(f"inline(array({', '.join(bands)}))"))
    sets = [c for n in range(1, len(periods) + 1) for c in combinations(periods, n)]
    sums = []
    for chosen in sets:
        name, present = "_".join(chosen), " AND ".join(f"p{p} IS NOT NULL" for p in chosen)
        sums += [f"avg(p{a}) FILTER (WHERE {present}) AS m_{name}_{a}" for a in chosen]
        sums += [f"covar_pop(p{a}, p{b}) FILTER (WHERE {present}) AS c_{name}_{a}_{b}" for a in chosen for b in chosen if a <= b]
    found = {}
    for row in long.groupBy("band").agg(*map(F.expr, sums)).collect():
        for chosen in sets:
            name = "_".join(chosen)
            if row[f"m_{name}_{chosen[0]}"] is not None:
                found[row.band, chosen] = (
                    np.array([row[f"m_{name}_{a}"] for a in chosen]),
                    np.array([[row[f"c_{name}_{min(a, b)}_{max(a, b)}"] for b in chosen] for a in chosen]))
    return found


def prediction(band: str, period: str, statistics: dict) -> str:
    """SQL for a band's expected value: from most other periods first, down to its mean."""
    others = [p for p in V.OPTICAL_PERIODS if p != period]
    choices = []
    for n in range(len(others), -1, -1):
        for chosen in combinations(others, n):
            found = statistics.get((band, tuple(sorted((period, *chosen)))))
            if found is None:
                continue
            means, covariances = found
            order = sorted((period, *chosen))
            y, x = order.index(period), [order.index(p) for p in chosen]
            slopes = np.linalg.pinv(covariances[np.ix_(x, x)], rcond=1e-9, hermitian=True) @ covariances[x, y]
            terms = [f"CAST({float(means[y] - slopes @ means[x])!r} AS DOUBLE)"]
            terms += [f"CAST({float(slope)!r} AS DOUBLE) * {_known(f'{band}_{p}')}" for slope, p in zip(slopes, chosen)]
            choices.append(" + ".join(terms))
    return f"coalesce({', '.join([*choices, '0D'])})"


def fill_optical_gaps(cells: DataFrame) -> DataFrame:
    """``tile, col, row``, all optical bands without gaps, and ``n_filled``, how many were estimated.

    Known values stay as they are.  A cell where every band of the whole stack
    is missing keeps its gaps.  A band that no cell has in any period is
    estimated as 0.
    """
    statistics = period_statistics(cells)
    empty = " AND ".join(f"{_known(band)} IS NULL" for band in V.ALL_BANDS)
    marked = cells.selectExpr("*", f"({empty}) AS _empty")
    filled = [f"CASE WHEN {_known(c)} IS NOT NULL THEN {quote(c)} WHEN NOT _empty THEN "
              f"CAST({prediction(*c.rsplit('_', 1), statistics)} AS FLOAT) END AS {quote(c)}" for c in OPTICAL]
    missing = " + ".join(f"CAST({_known(c)} IS NULL AS INT)" for c in OPTICAL)
    return marked.selectExpr("tile", "col", "row", *filled, f"CASE WHEN _empty THEN 0 ELSE {missing} END AS n_filled")
