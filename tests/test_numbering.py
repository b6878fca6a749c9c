"""Row numbers of exports."""

from __future__ import annotations

from pyspark.sql import functions as F

from plotspark.operators.ordering import add_row_index


def test_each_number_once_over_many_partitions(spark):
    n = 1_000_000
    rows = spark.range(n, numPartitions=8).select((F.xxhash64("id") % 1000).alias("k"), "id")
    numbered = add_row_index(rows, ["k"], "n")
    found = numbered.agg(F.count_distinct("n"), F.min("n"), F.max("n")).first()
    assert tuple(found) == (n, 1, n)
    assert numbered.where("n <= 10").agg(F.max("k")).first()[0] == rows.agg(F.min("k")).first()[0]
