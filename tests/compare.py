"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["site_register", "inventory_plot", "inventory_subplot", "inventory_condition",
          "inventory_soil_sample", "inventory_soil_lab", "env_observation", "env_lookup",
          "taxon", "taxon_hierarchy", "cover_observation", "raster_cells", "area_boundary"]


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def canonical(rows, digits: int = 6):
    normed = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(normed, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_df, folder: str, sql: str, digits: int = 6):
    columns, expected = duckdb_rows(folder, sql)
    assert list(spark_df.columns) == columns, (spark_df.columns, columns)
    actual = [tuple(r) for r in spark_df.collect()]
    a, e = canonical(actual, digits), canonical(expected, digits)
    if a != e:
        only_a = [r for r in a if r not in e][:5]
        only_e = [r for r in e if r not in a][:5]
        raise AssertionError(f"{len(a)} vs {len(e)} rows; spark only {only_a}; sql only {only_e}")
