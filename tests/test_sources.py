"""Readers and writers on small inputs built by the tests."""

from __future__ import annotations

import os
import sqlite3

import numpy as np
import pytest

from plotspark import vocabularies as V
from plotspark.operators.raster import BLOCK_CELLS
from plotspark.schemas import OBSERVED
from plotspark.sources import rasters, tiled_points
from plotspark.sources.csv import read_csv, write_csv
from plotspark.sources.sqlite import scan_sqlite
from plotspark.schemas import INVENTORY_CONDITION, SAMPLING_POINTS


def test_csv_round_trip_keeps_odd_values(spark, tmp_path):
    rows = [
        ("a,b", "x\"y", 2020, 1, 1.5, -2.0, None, " 10×10", "flat", "-999", -999.0, 3.0,
         "line\nbreak", 5.0, None, 7.0, 1),
        (None, "", None, None, None, None, "NAD83", "", None, None, None, None, None, None,
         None, None, None),
    ]
    df = spark.createDataFrame(rows, OBSERVED)
    write_csv(df, str(tmp_path / "out"))
    back = read_csv(spark, str(tmp_path / "out"), OBSERVED)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_sqlite_scan_reads_every_row_in_slices(spark, tmp_path):
    path = str(tmp_path / "inv.sqlite")
    con = sqlite3.connect(path)
    con.execute("CREATE TABLE COND (PLOT, CONDID, PHYSCLCD)")
    con.executemany("INSERT INTO COND VALUES (?, ?, ?)",
                    [(p, c, 11 + p % 3) for p in range(50) for c in range(3)] + [(7, None, None)])
    con.commit()
    con.close()
    df = scan_sqlite(spark, path, "COND",
                     {"plot": "PLOT", "condition": "CONDID", "physiographic_class": "PHYSCLCD"},
                     INVENTORY_CONDITION, partitions=7)
    assert df.rdd.getNumPartitions() == 7
    assert df.count() == 151
    assert df.where("condition IS NULL").count() == 1


def _write_tile(root, tile, bands, value_of):
    for band in bands:
        layer = {v: k for k, v in V.layer_band_names().items() if "08-09" not in k}[band]
        data = np.full((1, BLOCK_CELLS, BLOCK_CELLS), -9999.0, dtype="float32")
        data[0, 0, 0] = value_of(band)
        data[0, 1, 2] = value_of(band) + 1
        path = os.path.join(root, "theme", f"Grid_{tile}", f"{layer}{V.LAYER_SUFFIX}{tile}.blocks")
        stored = data != -9999.0
        stored[0, 5, 5] = True
        rasters.write_block_file(path, np.array([[3, 4]]), data, -9999.0, stored)


def test_raster_catalog_and_ingest(spark, tmp_path):
    root = str(tmp_path / "bands")
    _write_tile(root, "B04", V.ALL_BANDS, lambda b: float(V.ALL_BANDS.index(b)))
    catalog = rasters.require_all_layers(rasters.raster_catalog(spark, root))
    assert catalog.count() == 65
    blocks = spark.createDataFrame([("B04", 3, 4), ("B04", 9, 9)], "tile string, bcol long, brow long")
    cells = rasters.ingest_rasters(catalog, blocks).orderBy("row", "col").collect()
    assert [(c["col"], c["row"]) for c in cells] == [(3 * BLOCK_CELLS, 4 * BLOCK_CELLS),
                                                    (3 * BLOCK_CELLS + 2, 4 * BLOCK_CELLS + 1),
                                                    (3 * BLOCK_CELLS + 5, 4 * BLOCK_CELLS + 5)]
    # The last cell is stored without data in any band.
    assert set(cells[2][3:]) == {None}
    assert cells[0]["aspect"] == 0.0 and cells[1]["fireYear"] == 65


def test_single_blocks_are_read_by_offset(tmp_path):
    rng = np.random.default_rng(1)
    keys = np.array([(c, r) for c in range(6) for r in range(5)])
    data = rng.random((30, 8, 8)).astype("float32")
    data[rng.random(data.shape) < 0.3] = -1
    stored = rng.random(data.shape) < 0.8
    path = str(tmp_path / "deep" / "layer.blocks")
    rasters.write_block_file(path, keys, data, -1, stored)
    reader, read = rasters.BlockFileReader(8), []

    class Counted:
        def __init__(self, source):
            self.seek, self.source = source.seek, source

        def read(self, size):
            read.append(size)
            return self.source.read(size)

    assert reader([path], 9, 9) is None
    file = reader._open[path]
    file.source = Counted(file.source)
    for place in (0, 17, 29):
        values, marks = reader([path], *keys[place].tolist())
        assert (marks == stored[place]).all()
        assert np.array_equal(values, np.where(data[place] == -1, np.nan, data[place]), equal_nan=True)
    assert sum(read) == 3 * (8 + 64 * 4)


def test_missing_layer_fails(spark, tmp_path):
    root = str(tmp_path / "bands")
    _write_tile(root, "C01", V.ALL_BANDS[:-1], lambda b: 1.0)
    with pytest.raises(ValueError, match="C01:fireYear"):
        rasters.require_all_layers(rasters.raster_catalog(spark, root))


def test_raster_prefilter_keeps_only_touched_blocks(spark, tmp_path):
    from pyspark.sql import functions as F
    from plotspark.operators.raster import cells_near, write_raster_table
    from plotspark.schemas import RASTER_CELLS
    rows = [("B04", c, r) + (None,) * 64 + (1990,) for c in (0, 70, 200) for r in (0, 130)]
    cells = spark.createDataFrame(rows, RASTER_CELLS)
    write_raster_table(cells, str(tmp_path / "raster"))
    stored = spark.read.schema(RASTER_CELLS).parquet(str(tmp_path / "raster"))
    blocks = spark.createDataFrame([("B04", 1, 0), ("C00", 0, 0)], "tile string, bcol long, brow long")
    kept = {(r.col, r.row) for r in cells_near(stored, blocks).collect()}
    assert kept == {(70, 0)}
    assert stored.where(F.col("tile") == "B04").count() == 6


def _points(spark, tiles):
    return spark.createDataFrame([(f"{tile}{i}", float(i), -30_000.0 * i, size, tile)
                                  for size, tile in tiles for i in range(3)], SAMPLING_POINTS)


def test_tiled_export_resumes_and_replaces(spark, tmp_path):
    root = str(tmp_path / "export")
    every = [(2, "A01"), (2, "A02"), (20, "A01")]
    points = _points(spark, every)
    # A run that wrote one tile, and a later one that was stopped before its end.
    tiled_points.write_tiled_points(spark, _points(spark, every[:1]), root)
    spark.createDataFrame([("half", 0.0, 0.0)], "site_code string, x double, y double").write.parquet(
        os.path.join(root, "points", "edition=2", "cell_size=2", "tile=A02"))
    assert [tuple(r) for r in tiled_points.written_tiles(spark, root).collect()] == every[:1]
    back = tiled_points.export_points(spark, lambda: points, root, mode="ignore")
    assert sorted(back.collect()) == sorted(points.collect())
    assert tiled_points.partition_folders(spark, os.path.join(root, "points"), 3, tiled_points.PARTITIONS) == [
        "cell_size=2/tile=A02", "cell_size=20/tile=A01"]
    # A full run over fewer tiles leaves none of the old ones behind.
    fewer = _points(spark, every[1:])
    assert sorted(tiled_points.export_points(spark, lambda: fewer, root).collect()) == sorted(fewer.collect())


def test_text_that_reads_back_as_missing_is_refused(spark, tmp_path):
    with pytest.raises(Exception, match="cannot hold the text NA"):
        write_csv(spark.createDataFrame([("NA",)], "label string"), str(tmp_path / "out"))


def test_packed_band_files_take_no_space_for_cells_that_are_not_there(tmp_path):
    rng = np.random.default_rng(2)
    path = str(tmp_path / "layer.blocks")
    out = rasters.BlockFileWriter(path, -1, 64)
    blocks = {}
    for place in ((0, 5), (7, 5), (3, 9)):
        values = np.where(rng.random(4096) < 0.3, -1, rng.integers(0, 50, 4096)).astype("float64")
        stored = rng.random(4096) < 0.05
        out.add(*place, values, stored)
        blocks[place] = np.where(stored & (values != -1), values, np.nan), stored
    out.close()
    # A block with all its cells would take 16 KB.
    assert os.path.getsize(path) < 3 * 2000
    reader = rasters.BlockFileReader(64)
    assert reader([path], 1, 1) is None
    for place, (values, stored) in blocks.items():
        found, marks = reader([path], *place)
        assert np.array_equal(found.reshape(-1), values, equal_nan=True) and (marks.reshape(-1) == stored).all()


def test_missing_blocks_do_not_reopen_files(tmp_path):
    paths = [str(tmp_path / f"layer.p{i}.blocks") for i in range(4)]
    for i, path in enumerate(paths):
        rasters.write_block_file(path, np.array([[i, 0]]), np.ones((1, 8, 8), "float32"), -1)
    reader = rasters.BlockFileReader(8)
    reader.OPEN_FILES = 2
    assert reader(paths, 9, 9) is None
    still_open = list(reader._open)
    assert reader(paths, 9, 8) is None and list(reader._open) == still_open
    assert reader(paths, 0, 0) is not None


def test_values_with_few_decimals_take_little_space_and_return_exactly(tmp_path):
    rng = np.random.default_rng(4)
    short = (rng.integers(-500, 500, (64, 64)) / 1000).astype("float32")
    short[0, :3] = -0.0, 0.0, -9999
    long = rng.random((64, 64)).astype("float32")
    path, stored = str(tmp_path / "evi.blocks"), np.ones((64, 64), bool)
    writer = rasters.BlockFileWriter(path, -9999.0)
    writer.add(0, 0, short, stored)
    size = writer.at
    writer.add(1, 0, long, stored)
    writer.close()
    assert size < 1.5 * short.size
    reader = rasters.BlockFileReader()
    for bcol, values in enumerate((short, long)):
        found, marks = reader([path], bcol, 0)
        expected = np.where(values == -9999, np.nan, values).astype("float32")
        assert marks.all() and found.astype("float32").tobytes() == expected.tobytes()
