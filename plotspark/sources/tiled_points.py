"""Sampling points stored as one folder per lattice size and map tile.

Layout: ``<root>/points/edition=<n>/cell_size=<s>/tile=<T>/part-*.parquet``.
An empty tile gets no folder.  A full export writes a new version, which takes
the place of all earlier ones once it is complete.  A resumed export adds a
version that holds only the tiles still missing; the marker file
``<root>/full/edition=<n>`` tells the two apart.  The untiled points of an
export are kept under ``<root>/untiled`` for a run that resumes it.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotspark.schemas import SAMPLING_POINTS
from plotspark.session import fresh_dir
from plotspark.sources.versions import complete_versions, next_version, partition_folders, version_path

POINT_COLUMNS = SAMPLING_POINTS.fieldNames()
PARTITIONS = ["cell_size", "tile"]
# Height in metres of the strips that a tile is written in, each by its own task.
STRIP = 20_000


def _current(spark: SparkSession, root: str) -> list[int]:
    """Versions that make up the export: the last full one and the additions after it."""
    points = complete_versions(spark, os.path.join(root, "points"))
    full = [v for v in complete_versions(spark, os.path.join(root, "full")) if v in points]
    return [v for v in points if v >= max(full, default=0)]


def read_tiled_points(spark: SparkSession, root: str) -> DataFrame:
    """Read every tile's points back; partition columns are restored from folder names."""
    versions = _current(spark, root)
    if not versions:
        return spark.createDataFrame([], SAMPLING_POINTS)
    base = os.path.join(root, "points")
    schema = "site_code string, x double, y double, cell_size int, tile string, edition int"
    return (spark.read.schema(schema).option("basePath", base)
            .parquet(*[version_path(base, v) for v in versions]).select(*POINT_COLUMNS))


def written_tiles(spark: SparkSession, root: str) -> DataFrame:
    """(cell_size, tile) pairs that already have complete output, from the folder names alone."""
    pairs = []
    for version in _current(spark, root):
        for folder in partition_folders(spark, os.path.join(root, "points"), version, PARTITIONS):
            size, tile = (part.split("=", 1)[1] for part in folder.split("/"))
            pairs.append((int(size), tile))
    return spark.createDataFrame(pairs, "cell_size int, tile string")


def write_tiled_points(spark: SparkSession, points: DataFrame, root: str,
                       mode: str = "overwrite") -> None:
    """Write ``points`` partitioned by lattice size and tile.

    ``overwrite`` replaces the whole export, so a tile without points
    disappears; ``ignore`` writes only tiles that have no output yet.
    """
    target = os.path.join(root, "points")
    if mode not in ("overwrite", "ignore"):
        raise ValueError(f"unsupported mode {mode!r}")
    if mode == "ignore":
        points = points.join(F.broadcast(written_tiles(spark, root)), PARTITIONS, "left_anti")
    version = max(next_version(spark, target), next_version(spark, os.path.join(root, "full")))
    if mode == "overwrite":
        spark.range(0).write.parquet(version_path(os.path.join(root, "full"), version))
    (points.select(*POINT_COLUMNS)
     .repartition(*PARTITIONS, F.floor(F.col("y") / STRIP))
     .sortWithinPartitions(*PARTITIONS, "y", "x")
     .write.partitionBy(*PARTITIONS).parquet(version_path(target, version)))


def untiled_points(spark: SparkSession, make_points: Callable[[], DataFrame], root: str,
                   mode: str = "overwrite") -> DataFrame:
    """The points before tiling; a resumed run (``ignore``) takes those of the run before it, if complete."""
    folder = os.path.join(root, "untiled")
    done = complete_versions(spark, folder) if mode == "ignore" else []
    version = done[-1] if done else next_version(spark, folder)
    if not done:
        make_points().select(*POINT_COLUMNS).write.parquet(version_path(folder, version))
    return spark.read.schema(SAMPLING_POINTS).parquet(version_path(folder, version))


def export_points(spark: SparkSession, make_points: Callable[[], DataFrame],
                  root: str | None = None, mode: str = "overwrite") -> DataFrame:
    """Export sampling points tile by tile and return the rows read back from the export."""
    root = root or fresh_dir(spark, "tiled-points")
    points = untiled_points(spark, make_points, root, mode)
    write_tiled_points(spark, points, root, mode)
    return read_tiled_points(spark, root)
