"""Read the named input tables of a data folder with their declared schemas.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a directory of part files).  Reading with the declared
schema keeps column types stable and lets Catalyst prune columns and push
filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from plotspark.schemas import INPUT_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    schema = INPUT_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the input tables of one folder: ``Tables(spark, d).taxon``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in INPUT_SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
