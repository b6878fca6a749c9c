"""Row numbering for exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotspark.session import shared_dir


def add_row_index(df: DataFrame, keys: list[str], name: str = "X") -> DataFrame:
    """Add a 1-based row number in the order of ``keys`` without moving all rows to one task.

    The rows are range-sorted (ties broken by every column) and saved with a
    reliable checkpoint, so that counting and numbering see the same split into
    partitions.  Each partition's count, one number per partition, goes to the
    Spark driver and turns a row's place in its partition into a global number.
    """
    shared_dir(df.sparkSession)
    order = keys + [c for c in df.columns if c not in keys]
    ranked = df.orderBy(*order).checkpoint().withColumns({
        "_part": F.spark_partition_id(), "_pos": F.monotonically_increasing_id()})
    counts = ranked.groupBy("_part").count().collect()
    if not counts:
        return df.withColumn(name, F.lit(None).cast("long"))
    offsets, total = [], 0
    for row in sorted(counts, key=lambda r: r["_part"]):
        offsets += [F.lit(row["_part"]), F.lit(total).cast("long")]
        total += row["count"]
    local = F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), 33)
    numbered = ranked.withColumn(name, F.element_at(F.create_map(*offsets), F.col("_part")) + local + 1)
    return numbered.drop("_part", "_pos")
