"""Survey-area jobs: which points lie in which irregular area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotspark.operators.polygons import points_in_polygons, ring_edges
from plotspark.plans.sites import sampling_points
from plotspark.session import fresh_dir
from plotspark.sources.tables import Tables


def points_by_area(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write the sampling points of every survey area to a folder of its own and return them as read back.

    A point on a shared edge, or where areas overlap, belongs to each of them; a
    point in a hole or in no area is left out.
    """
    out = out or fresh_dir(spark, "points-by-area")
    edges = ring_edges(Tables(spark, tables).area_boundary.withColumnRenamed("area_id", "poly_id"))
    held = points_in_polygons(sampling_points(spark, tables).select("site_code", "x", "y", "cell_size"), edges)
    # Gathers the points of an area in few files, but splits an area that holds very many.
    rows = held.withColumnRenamed("poly_id", "area_id").hint("rebalance", "area_id")
    rows.write.partitionBy("area_id").parquet(out)
    return spark.read.schema(rows.schema).parquet(out).select("area_id", "site_code", "x", "y", "cell_size")
