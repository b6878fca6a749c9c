"""Relational joins shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def dimension_join(fact: DataFrame, dim: DataFrame, on, how: str = "left") -> DataFrame:
    """Join a fact to a small dimension read straight from storage.

    No hint is given: the planner broadcasts the dimension when its
    estimated size (from the files read) is under
    ``spark.sql.autoBroadcastJoinThreshold``, and AQE re-checks with the
    real size at run time; a larger dimension gets a shuffle join.
    """
    return fact.join(dim, on, how)


def attach_sites(df: DataFrame, sites: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep rows whose ``site_code`` is registered and add the register's columns.

    A code registered twice multiplies rows; a NULL code matches nothing.
    Both sides grow with the data, so this is a shuffle join on
    ``site_code``; AQE splits a hot code's partition.
    """
    cols = columns or [c for c in sites.columns if c != "site_code"]
    return df.join(sites.select("site_code", *cols), "site_code", "inner")


def missing_keys(keys: DataFrame, present: DataFrame, key: str = "site_code") -> DataFrame:
    """Distinct values of ``keys[key]`` that equal no value of ``present[key]``.

    NULL equals NULL here, so a NULL key is missing only when the other side
    has no NULL.  Both sides are reduced to distinct keys before the
    null-safe anti-join.
    """
    left = keys.select(key).distinct()
    right = present.select(F.col(key).alias("_present")).distinct()
    return left.join(right, left[key].eqNullSafe(right["_present"]), "left_anti")
