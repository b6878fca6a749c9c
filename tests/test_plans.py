"""Plan checks: main jobs stay in the JVM and never fall back to Cartesian or nested-loop joins."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from plotspark.operators.polygons import cell_index, clip_points, ring_edges
from plotspark.sources.tables import Tables
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
             "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clip_plan_is_an_equi_join(spark):
    polys = spark.createDataFrame([(1, [[{"x": 0.0, "y": 0.0}, {"x": 4.0, "y": 0.0}, {"x": 0.0, "y": 4.0}]])],
                                  "poly_id int, rings array<array<struct<x:double,y:double>>>")
    pts = spark.createDataFrame([(1.0, 1.0), (5.0, 5.0)], "x double, y double")
    text = plan_text(clip_points(pts, polys))
    assert not [word for word in FORBIDDEN if word in text]
    assert "HashJoin" in text or "SortMergeJoin" in text


def test_both_uses_of_polygon_edges_read_the_same(spark, tables_tiny):
    """Edges are made for the cells they pass and for their crossings; only equal scans let Spark shuffle the vertices once for both."""
    vertices = Tables(spark, tables_tiny).area_boundary.withColumnRenamed("area_id", "poly_id")
    plan = re.sub(r"#\d+L?", "", plan_text(cell_index(ring_edges(vertices))))
    scans = Counter(re.findall(r"FileScan parquet.*", plan))
    assert scans and all(n % 2 == 0 for n in scans.values())
