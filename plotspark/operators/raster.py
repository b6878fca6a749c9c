"""Raster sampling and zonal statistics over the 65-band cell table.

The raster stack is a wide table ``(tile, col, row, <65 bands>)`` on the
10 m grid.  Sampling reads each band at the cell holding a point (no
interpolation); a point off the raster reads NULL in every band.  Zonal
statistics round half to even and treat one missing value as a missing
result, the rules the mapped-environment product has always used.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotspark import vocabularies as V
from plotspark.functions.geometry import RASTER_GRID, Grid
from plotspark.operators.aggregates import strict_max_sql, strict_mean_sql
from plotspark.operators.blocks import cell_rows, cell_schema, pack_values, unpack_blocks
from plotspark.operators.sqltext import agg_sql, quote, select_sql

# Raster cells are pre-filtered by square blocks of this many cells per side
# before they are joined to the points.
BLOCK_CELLS = 64
# Neighbouring blocks of a block row whose marks share one BIGINT.
MASK_BLOCKS = 64
# Single cells are marked on a square of this many cells per side, onto which the whole grid is folded.
FOLDED_CELLS = 8192


def footprint_blocks(discs: DataFrame, grid: Grid = RASTER_GRID,
                     block_cells: int = BLOCK_CELLS) -> DataFrame:
    """Distinct (tile, bcol, brow) raster blocks of the grid that any disc's bounding box touches."""
    size = grid.cell * block_cells
    last_col = math.ceil(grid.tile_cols * grid.tile_cells / block_cells) - 1
    last_row = math.ceil(grid.tile_rows * grid.tile_cells / block_cells) - 1

    def block(offset: Column, last: int) -> Column:
        return F.greatest(F.lit(0).cast("long"), F.least(F.lit(last).cast("long"), F.floor(offset / size)))

    x, y, radius = F.col("x") - F.lit(grid.x0), F.lit(grid.y0) - F.col("y"), F.col("radius")
    spans = discs.select(block(x - radius, last_col).alias("c0"), block(x + radius, last_col).alias("c1"),
                         block(y - radius, last_row).alias("r0"), block(y + radius, last_row).alias("r1"))
    blocks = (spans.select(F.explode(F.sequence("c0", "c1")).alias("bcol"), "r0", "r1")
                   .select("bcol", F.explode(F.sequence("r0", "r1")).alias("brow"))
                   .distinct())
    col0 = F.col("bcol") * block_cells
    row0 = F.col("brow") * block_cells
    return blocks.select(grid.tile_name(col0, row0).alias("tile"), "bcol", "brow")


def cells_near(cells: DataFrame, blocks: DataFrame, block_cells: int = BLOCK_CELLS) -> DataFrame:
    """Raster cells inside the given blocks.

    The blocks become marks in bit masks of 64 neighbours.  However many sites
    there are, the grid has at most 5,000 block rows of 108 masks (98, and one
    more for each tile border that cuts through a mask), so the list is always
    broadcast and cells far from every site are dropped in the scan stage.
    """
    masks = blocks.groupBy("tile", "brow", F.expr(f"bcol div {MASK_BLOCKS}").alias("mcol")).agg(
        F.expr(f"bit_or(shiftleft(1L, CAST(bcol % {MASK_BLOCKS} AS INT)))").alias("mask"))
    bcol = f"(col div {block_cells})"
    near = cells.alias("cell").join(
        F.broadcast(masks.alias("near")),
        F.expr(f"cell.tile = near.tile AND cell.row div {block_cells} = near.brow "
               f"AND {bcol} div {MASK_BLOCKS} = near.mcol "
               f"AND shiftrightunsigned(near.mask, CAST({bcol} % {MASK_BLOCKS} AS INT)) & 1L = 1L"),
        "left_semi")
    return near


def cells_sampled(cells: DataFrame, discs: DataFrame, grid: Grid = RASTER_GRID) -> DataFrame:
    """Raster cells that may hold a lattice point of some disc (``x, y, radius, cell_size``).

    A disc marks the cells of its bounding box where its lattice has centres: all
    of them for a lattice finer than the raster, every second one each way for a
    lattice twice as coarse.  The grid's marks are folded onto one square, so
    there are at most a million masks of 64 cells however many sites there are.
    A cell that shares the mark of a sampled one is kept too, which only costs
    its way to the join with the points.
    """
    size, slack = grid.cell, 0.001  # a little wider for rounding

    def index(offset: str) -> str:
        return f"greatest(0L, floor(({offset}) / {size!r}))"

    boxes = discs.selectExpr(
        f"CASE WHEN cell_size % {size!r} = 0 THEN CAST(cell_size / {size!r} AS BIGINT) ELSE 1L END AS step",
        f"{index(f'x - radius - {slack} - ({grid.x0!r})')} AS col0", f"{index(f'x + radius + {slack} - ({grid.x0!r})')} AS col1",
        f"{index(f'{grid.y0!r} - y - radius - {slack}')} AS row0", f"{index(f'{grid.y0!r} - y + radius + {slack}')} AS row1")
    rows = boxes.selectExpr("step", "col0", "col1", "explode(sequence(row0, row1)) AS row").where("row % step = step div 2")
    marked = rows.selectExpr("step", "row", "explode(sequence(col0, col1)) AS col").where("col % step = step div 2")

    place = f"row % {FOLDED_CELLS} * {FOLDED_CELLS} + col % {FOLDED_CELLS}"
    masks = marked.groupBy(F.expr(f"({place}) div 64").alias("place")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(col % 64 AS INT)))").alias("mask"))
    return cells.alias("cell").join(
        F.broadcast(masks.alias("marked")),
        F.expr(f"({place}) div 64 = marked.place AND shiftrightunsigned(marked.mask, CAST(col % 64 AS INT)) & 1L = 1L"),
        "left_semi")


def _cell_keys(points: DataFrame, grid: Grid) -> DataFrame:
    """Points with the ``col, row, _tile`` of the raster cell holding them."""
    col, row = f"CAST({grid.col_sql('x')} AS BIGINT)", f"CAST({grid.row_sql('y')} AS BIGINT)"
    return points.selectExpr("*", f"{col} AS col", f"{row} AS row", f"{grid.tile_sql(col, row)} AS _tile")


def sample_raster(points: DataFrame, cells: DataFrame, bands: list[str] = V.ALL_BANDS,
                  grid: Grid = RASTER_GRID) -> DataFrame:
    """Every point with the band values of the raster cell holding it.

    ``points`` needs ``x, y`` (and usually ``site_code, cell_size``); the cell
    is ``floor`` of the offset from the grid origin.  ``on_raster`` tells
    whether a cell row exists.  A left equi-join on (tile, col, row): both
    sides hash-partition on the cell, which spreads even a hot tile evenly.
    """
    keyed = _cell_keys(points, grid)
    raster = select_sql(cells, [("_tile", "tile"), ("col", "col"), ("row", "row"),
                                ("on_raster", "true")] + [(b, quote(b)) for b in bands])
    joined = keyed.join(raster, ["_tile", "col", "row"], "left")
    return joined.withColumn("on_raster", F.coalesce("on_raster", F.lit(False))).drop("_tile")


def strict_summary(sampled: DataFrame, keys: list[str], bands: list[str] = V.ALL_BANDS) -> DataFrame:
    """Per group: rounded mean of each band (rounded max for the fire year) and the point count.

    ``sampled`` has one row per site and raster cell, which counts ``n_points``
    times.  One missing value makes that band's summary missing.  Each band
    keeps a single aggregation buffer, so the partial aggregate stays in
    generated code and is combined map-side before the shuffle on the keys.
    """
    aggs = []
    for band in bands:
        text = strict_max_sql(band) if band == V.FIRE_BAND else strict_mean_sql(band, "n_points")
        aggs.append((band, f"CAST(bround({text}, 0) AS BIGINT)"))
    return agg_sql(sampled, keys, aggs + [("num_points", "sum(n_points)")])


def stack_bands(values: DataFrame, bands: list[str] = V.ALL_BANDS) -> DataFrame:
    """Long band values ``(tile, col, row, band, value)`` stacked into one wide row per cell.

    The values travel packed by block, and a task stacks one block at a time; a
    cell given two different values for one band is rejected as misaligned.
    """
    packed = pack_values(values, bands, BLOCK_CELLS)
    met = packed.repartition("tile", "brow", "bcol").sortWithinPartitions("tile", "brow", "bcol")

    def stack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in unpack_blocks(batches, len(bands), BLOCK_CELLS):
            yield cell_rows(block, bands, BLOCK_CELLS)

    return met.mapInArrow(stack, cell_schema(bands))


def align_layer(layer: DataFrame, grid: Grid = RASTER_GRID) -> DataFrame:
    """``tile, col, row, band, value`` of a long layer table ``x, y, layer, value``, with cell centres in map units.

    Layers are told by their band's layer name; others are dropped.  A centre
    that isn't one of the grid's fails: such a layer has another resolution or
    origin and would have to be resampled first.
    """
    names = F.create_map(*[F.lit(x) for pair in V.layer_band_names().items() for x in pair])
    col, row = ((F.col("x") - grid.x0) / grid.cell - 0.5), ((F.lit(grid.y0) - F.col("y")) / grid.cell - 0.5)

    def whole(place: Column) -> Column:
        return F.when(F.abs(place - F.round(place)) < 1e-6, F.round(place).cast("long")).otherwise(
            F.raise_error(F.lit("misaligned band layers")).cast("long"))

    placed = layer.select(whole(col).alias("col"), whole(row).alias("row"), F.try_element_at(names, F.col("layer")).alias("band"),
                          F.col("value").cast("double").alias("value")).where("band IS NOT NULL")
    return placed.select(grid.tile_name(F.col("col"), F.col("row")).alias("tile"), "col", "row", "band", "value")


def stack_layers(layers: list[DataFrame], bands: list[str] = V.ALL_BANDS, grid: Grid = RASTER_GRID) -> DataFrame:
    """One wide row per cell from layers that come as separate long tables (see ``align_layer``).

    A cell that some layer has gets a row, with NULL for bands without a value.
    """
    aligned = [align_layer(layer, grid) for layer in layers]
    return stack_bands(reduce(DataFrame.unionByName, aligned), bands)


def write_raster_table(cells: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store raster cells partitioned by tile and sorted by (row, col) within files.

    Tile partitions let scans prune whole tiles; the sort keeps a block's
    cells in few row groups so min/max statistics skip the rest.  A tile is
    written as one file per band of 1,024 rows, by as many tasks.
    """
    (cells.repartition("tile", F.expr("row div 1024")).sortWithinPartitions("tile", "row", "col")
     .write.mode(mode).partitionBy("tile").parquet(path))
