"""Mapped covariates of hand-placed sites on a small raster, with values worked out by hand."""

from __future__ import annotations

import pytest

from plotspark import vocabularies as V
from plotspark.functions.geometry import RASTER_GRID
from plotspark.operators import raster as rs
from plotspark.operators import spatial as sp
from plotspark.schemas import RASTER_CELLS, REGISTER_COLUMNS

BORDER = -2_000_000.0  # x between the first and the second tile column
TOP = 2_800_000.0
OTHERS = [b for b in V.ALL_BANDS if b not in ("aspect", V.FIRE_BAND)]


def cell(col, row, aspect, fire=0, gap=None):
    values = {b: 7.0 for b in OTHERS} | {"aspect": aspect, V.FIRE_BAND: fire}
    if gap:
        values[gap] = None
    tile = f"A{col // 40_000:02d}"
    return (tile, col, row, *[values[b] for b in RASTER_CELLS.fieldNames()[3:]])


def register(spark, rows):
    return spark.createDataFrame(
        [{"site_code": c, "project": p, "longitude": x, "latitude": y, "datum": d, "plot_dimensions": size}
         for c, p, x, y, d, size in rows],
        "site_code string, project string, latitude double, longitude double, datum string, plot_dimensions string"
    ).select(*REGISTER_COLUMNS)


def test_sites_in_every_tile_and_on_the_edge(spark):
    """Footprints in all 80 tiles and one over the grid's corner keep exactly the cells near them."""
    half = RASTER_GRID.tile_size / 2
    centres = [(RASTER_GRID.x0 + half + c * 2 * half, RASTER_GRID.y0 - half - r * 2 * half)
               for c in range(RASTER_GRID.tile_cols) for r in range(RASTER_GRID.tile_rows)]
    centres += [(RASTER_GRID.xmax, RASTER_GRID.ymin), (RASTER_GRID.x0, RASTER_GRID.y0)]
    discs = spark.createDataFrame([(x, y, 29.0) for x, y in centres], "x double, y double, radius double")
    blocks = rs.footprint_blocks(discs)
    assert {r.tile for r in blocks.select("tile").distinct().collect()} == set(RASTER_GRID.tile_names())
    wanted = {(r.tile, r.bcol, r.brow) for r in blocks.collect()}
    tried = {(t, c + dc, r + dr) for t, c, r in wanted
             for dc in (-1, 0, 1) for dr in (-1, 0, 1) if c + dc >= 0 and r + dr >= 0}
    cells = spark.createDataFrame([(t, c * rs.BLOCK_CELLS + 3, r * rs.BLOCK_CELLS) for t, c, r in tried],
                                  "tile string, col long, row long")
    kept = {(r.tile, r.col // rs.BLOCK_CELLS, r.row // rs.BLOCK_CELLS) for r in rs.cells_near(cells, blocks).collect()}
    assert kept == wanted


def test_only_cells_that_can_hold_points_reach_the_join(spark):
    """Around each site the cells with lattice points are kept, and of the others only corners of its bounding box."""
    x0, y0, xmax, ymin = RASTER_GRID.x0, RASTER_GRID.y0, RASTER_GRID.xmax, RASTER_GRID.ymin
    discs = spark.createDataFrame([
        ("fine", x0 + 5003.7, y0 - 4001.2, 29.0, 2), ("touching", x0 + 7001.0, y0 - 7001.0, 10.0, 2),
        ("coarse", x0 + 9010.0, y0 - 9010.0, 100.0, 20), ("small", x0 + 12_004.0, y0 - 304.0, 3.0, 20),
        ("corner", x0, y0, 14.0, 2), ("far corner", xmax, ymin, 14.0, 20)],
        "site_code string, x double, y double, radius double, cell_size int")
    points = sp.assign_tiles(sp.cell_owners(sp.held_cells(discs)))
    wanted = {(r.col, r.row) for r in points.select("col", "row").distinct().collect()}
    around = {(int((d.x - x0) // 10) + i, int((y0 - d.y) // 10) + j)
              for d in discs.collect() for i in range(-15, 16) for j in range(-15, 16)}
    cells = spark.createDataFrame([c for c in around if min(c) >= 0], "col long, row long")
    kept = {(r.col, r.row) for r in rs.cells_sampled(cells, discs).collect()}
    assert wanted <= kept
    assert len(kept) < 1.5 * len(wanted) < len(around) / 10
