"""Folders that are written once and become visible only when complete.

Each write goes to a new folder ``edition=<n>`` under a root.  Spark puts a
``_SUCCESS`` file there as its last step, so a write that was stopped halfway
is never read, and nothing that readers may be using is changed or deleted.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def _glob(spark: SparkSession, pattern: str) -> list[str]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def _number(path: str) -> int:
    return int(path.rstrip("/").rsplit("edition=", 1)[1].split("/")[0])


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the complete versions under ``root``, oldest first."""
    return sorted(_number(p) for p in _glob(spark, os.path.join(root, "edition=*", "_SUCCESS")))


def next_version(spark: SparkSession, root: str) -> int:
    """A number above every version under ``root``, complete or not."""
    return max((_number(p) for p in _glob(spark, os.path.join(root, "edition=*"))), default=0) + 1


def version_path(root: str, version: int) -> str:
    return os.path.join(root, f"edition={version}")


def partition_folders(spark: SparkSession, root: str, version: int, names: list[str]) -> list[str]:
    """Partition folders of one version, such as ``cell_size=2/tile=B04``."""
    base = version_path(root, version)
    found = _glob(spark, os.path.join(base, *[f"{name}=*" for name in names]))
    return sorted("/".join(path.split("/")[-len(names):]) for path in found)
