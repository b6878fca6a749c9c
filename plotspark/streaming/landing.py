"""Land arriving files in a Parquet table with Spark's file sink."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def land(spark: SparkSession, source: str, schema: StructType, root: str, files_per_batch: int | None = None) -> None:
    """Add every file that has arrived under ``source`` to the table at ``root`` and stop.

    The sink lists the files of each complete batch, so that a batch counts
    once, also when it is run again after a stop.
    """
    stream = spark.readStream.schema(schema)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    (stream.parquet(source).writeStream.format("parquet").option("checkpointLocation", os.path.join(root, "checkpoint"))
     .trigger(availableNow=True).start(os.path.join(root, "rows")).awaitTermination())


def landed(spark: SparkSession, schema: StructType, root: str) -> DataFrame:
    """All rows that have been landed at ``root``."""
    return spark.read.schema(schema).parquet(os.path.join(root, "rows"))
