"""Partitioned scan of tables in SQLite database files.

The inventory is distributed as one SQLite file, or as one for each state.
``SQLiteDataSource`` is a Python data source: the driver only reads the table's
rowid range in every file and cuts it into ``partitions`` slices; each task opens
a file read-only and streams its slice, so the rows never pass through the
driver.  The files must be readable from every executor (a shared folder).
"""

from __future__ import annotations

import json
import sqlite3
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from plotspark import schemas as S
from plotspark.session import ensure_importable

# Database column of each output column, for the five inventory tables.
INVENTORY_TABLES: dict[str, tuple[str, dict[str, str], StructType]] = {
    "inventory_plot": ("PLOT", {
        "plot": "PLOT", "day": "MEASDAY", "month": "MEASMON", "year": "MEASYEAR",
        "topographic_position": "TOPO_POSITION_PNW", "elevation_fuzzed": "ELEV",
    }, S.INVENTORY_PLOT),
    "inventory_subplot": ("SUBPLOT", {
        "plot": "PLOT", "subplot": "SUBP", "slope_percent": "SLOPE", "aspect": "ASPECT",
    }, S.INVENTORY_SUBPLOT),
    "inventory_condition": ("COND", {
        "plot": "PLOT", "condition": "CONDID", "physiographic_class": "PHYSCLCD",
    }, S.INVENTORY_CONDITION),
    "inventory_soil_sample": ("SOILS_SAMPLE_LOC_PNWRS", {
        "plot": "PLOT", "subplot": "SUBP",
        "frost_depth_n": "UNFROZEN_DEPTH_N", "frost_depth_e": "UNFROZEN_DEPTH_E",
        "frost_depth_s": "UNFROZEN_DEPTH_S", "frost_depth_w": "UNFROZEN_DEPTH_W",
        "litter_moss_n": "LITTER_MOSS_THICKNESS_N", "litter_moss_e": "LITTER_MOSS_THICKNESS_E",
        "litter_moss_s": "LITTER_MOSS_THICKNESS_S", "litter_moss_w": "LITTER_MOSS_THICKNESS_W",
        "dead_moss_depth": "DEAD_MOSS_THICKNESS", "moss_depth": "GREEN_MOSS_LICHEN_THICKNESS",
        "litter_n": "LITTER_THICKNESS_N", "litter_e": "LITTER_THICKNESS_E",
        "litter_s": "LITTER_THICKNESS_S", "litter_w": "LITTER_THICKNESS_W",
        "duff_thickness": "LOWER_HUM_DUFF_THICKNESS", "duff_depth": "IDENTIFIABLE_ORG_THICKNESS",
    }, S.INVENTORY_SOIL_SAMPLE),
    "inventory_soil_lab": ("SOILS_LAB_PNWRS", {
        "plot": "PLOT", "subplot": "SOILS_SUBP", "soil_ph": "PH_H2O",
    }, S.INVENTORY_SOIL_LAB),
}


def _local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


class RowidRange(InputPartition):
    def __init__(self, path: str, lo: int, hi: int):
        self.path, self.lo, self.hi = path, lo, hi


class SQLiteReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.paths = [_local_path(path) for path in json.loads(options["files"])]
        self.table = options["table"]
        self.columns = options["columns"].split(",")
        self.names = schema.fieldNames()
        self.parts = int(options.get("partitions", "8"))

    @staticmethod
    def _connect(path: str) -> sqlite3.Connection:
        return sqlite3.connect(f"file:{path}?mode=ro", uri=True)

    def partitions(self):
        found = []
        for path in self.paths:
            with closing(self._connect(path)) as con:
                if not con.execute("SELECT 1 FROM sqlite_master WHERE name = ?", (self.table,)).fetchone():
                    continue
                lo, hi = con.execute(f'SELECT min(rowid), max(rowid) FROM "{self.table}"').fetchone()
            if lo is not None:
                step = max(1, -(-(hi - lo + 1) // self.parts))
                found += [RowidRange(path, a, min(a + step - 1, hi)) for a in range(lo, hi + 1, step)]
        return found or [RowidRange("", 0, -1)]

    def read(self, partition: RowidRange) -> Iterator[tuple]:
        select = ", ".join(f'"{c}"' for c in self.columns)
        sql = f'SELECT {select} FROM "{self.table}" WHERE rowid BETWEEN ? AND ? ORDER BY rowid'
        if partition.path:
            with closing(self._connect(partition.path)) as con:
                yield from con.execute(sql, (partition.lo, partition.hi))


class SQLiteDataSource(DataSource):
    """``spark.read.format("sqlite")`` with options files (JSON list), table, columns (comma list) and partitions.

    The schema must be given with ``.schema(...)``; its fields receive the
    listed database columns in order.
    """

    @classmethod
    def name(cls) -> str:
        return "sqlite"

    def schema(self):
        raise ValueError("the sqlite source needs a declared schema")

    def reader(self, schema: StructType) -> DataSourceReader:
        return SQLiteReader(self.options, schema)


def register(spark: SparkSession) -> None:
    ensure_importable(spark)
    spark.dataSource.register(SQLiteDataSource)


def scan_sqlite(spark: SparkSession, paths: str | list[str], table: str, columns: dict[str, str],
                schema: StructType, partitions: int = 8) -> DataFrame:
    """Read ``table`` of one or more SQLite files; ``columns`` maps output name to database column.

    Files without the table are passed over.  Each file is read in at most
    ``partitions`` slices.
    """
    register(spark)
    fields = [schema[name] for name in columns]
    return (spark.read.format("sqlite").schema(StructType(fields))
            .option("files", json.dumps([paths] if isinstance(paths, str) else paths)).option("table", table)
            .option("columns", ",".join(columns.values()))
            .option("partitions", str(partitions))
            .load())


def scan_inventory(spark: SparkSession, paths: str | list[str], partitions: int = 8) -> dict[str, DataFrame]:
    """The five inventory tables of one or more database files, with product column names."""
    return {name: scan_sqlite(spark, paths, table, columns, schema, partitions)
            for name, (table, columns, schema) in INVENTORY_TABLES.items()}
