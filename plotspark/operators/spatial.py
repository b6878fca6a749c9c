"""Site geometry: projection, footprints, lattice rasterisation and tiles.

Footprints are planar discs kept as (x, y, radius); no polygon is ever
materialised.  Rasterising a disc onto a lattice is two generators - one
over the lattice rows the disc spans, then one over the exact column span
of each row - followed by an exact distance test, so every task streams its
cells and nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotspark import vocabularies as V
from plotspark.functions import footprint_radius
from plotspark.functions.geometry import ALASKA_ALBERS, RASTER_GRID, AlbersConic, Grid, HelmertShift


def lattice_centre_x(c: Column, size: Column, grid: Grid = RASTER_GRID) -> Column:
    """x of the centre of lattice column ``c``; lattices are anchored at the grid origin."""
    return F.lit(grid.x0) + (c.cast("double") + F.lit(0.5)) * size.cast("double")


def lattice_centre_y(r: Column, size: Column, grid: Grid = RASTER_GRID) -> Column:
    """y of the centre of lattice row ``r``."""
    return F.lit(grid.y0) - (r.cast("double") + F.lit(0.5)) * size.cast("double")


# Inventory plots are sampled on a 20 m lattice, survey plots on a 2 m lattice.
INVENTORY_LATTICE = 20
SURVEY_LATTICE = 2


def project_sites(sites: DataFrame, projection: AlbersConic = ALASKA_ALBERS,
                  grid: Grid = RASTER_GRID, shift: HelmertShift | None = None,
                  area: DataFrame | None = None) -> DataFrame:
    """Register rows with projected (x, y), kept when inside the grid's extent.

    Rows without both coordinates are dropped; repeated rows stay.  An
    optional datum ``shift`` is applied to the coordinates before projecting
    (none by default), and an optional study ``area`` (polygons with holes)
    clips the result, boundary included.
    """
    lat, lon = "latitude", "longitude"
    located = sites
    if shift is not None:
        shifted_lat, shifted_lon = shift.apply_sql("latitude", "longitude")
        located = sites.selectExpr("*", f"{shifted_lat} AS _lat", f"{shifted_lon} AS _lon")
        lat, lon = "_lat", "_lon"
    x, y = projection.project_sql(lat, lon)
    projected = located.selectExpr("*", f"{x} AS x", f"{y} AS y").where(
        "latitude IS NOT NULL AND longitude IS NOT NULL")
    if shift is not None:
        projected = projected.drop("_lat", "_lon")
    projected = projected.where(
        f"x >= {grid.x0!r} AND x <= {grid.xmax!r} AND y >= {grid.ymin!r} AND y <= {grid.y0!r}")
    if area is not None:
        from plotspark.operators.polygons import clip_points
        projected = clip_points(projected, area)
    return projected


def lattice_size(project: Column | str = "project") -> Column:
    """Lattice cell size of a site: 20 m for inventory plots, 2 m for the rest."""
    p = F.col(project) if isinstance(project, str) else project
    return (F.when(p == F.lit(V.INVENTORY_PROJECT), F.lit(INVENTORY_LATTICE))
            .otherwise(F.lit(SURVEY_LATTICE)))


def buffer_sites(projected: DataFrame) -> DataFrame:
    """Planar disc footprint with bounding box for every projected row with a positive radius.

    Repeated register rows give repeated discs; discs are never dissolved.
    """
    radius = footprint_radius("plot_dimensions")
    with_r = projected.withColumn("radius", radius).where(F.col("radius") > 0)
    r = F.col("radius").cast("double")
    return with_r.withColumns({
        "xmin": F.col("x") - r, "xmax": F.col("x") + r,
        "ymin": F.col("y") - r, "ymax": F.col("y") + r,
    })


def distinct_discs(discs: DataFrame) -> DataFrame:
    """Each disc of a site code once; discs without a code hold nothing and are left out."""
    return discs.where(F.col("site_code").isNotNull()).selectExpr(
        "site_code", "x", "y", "CAST(radius AS DOUBLE) AS radius", "CAST(cell_size AS INT) AS cell_size").dropDuplicates()


def held_cells(discs: DataFrame, grid: Grid = RASTER_GRID, for_owners: bool = False) -> DataFrame:
    """Lattice cells whose centre lies within each disc, the circle included.

    ``discs`` needs ``site_code, x, y, radius, cell_size``.  A lattice of
    size s has cells (c, r), c, r >= 0, centred at (x0 + (c + 0.5)s,
    y0 - (r + 0.5)s); only centres inside the grid's extent count.  A site
    code with several identical discs is expanded once.  Returns one row per
    (site_code, cell_size, c, r) held.

    The first generator emits the lattice rows a disc spans (at most
    2R/s + 3 per disc); those rows are hash-spread before the second generator
    emits each row's column span, so one task never expands a whole input
    split of large discs.  Spans are widened by one cell and the exact
    squared-distance test decides.

    With ``for_owners``, only what ``cell_owners`` needs is returned: of several
    codes with the same disc the lowest, and each lattice row in one task, so
    that the cells' owners are found without another shuffle.
    """
    x0, y0, xmax, ymin = (repr(float(v)) for v in (grid.x0, grid.y0, grid.xmax, grid.ymin))
    d = distinct_discs(discs)
    if for_owners:
        d = d.groupBy("x", "y", "radius", "cell_size").agg(F.min("site_code").alias("site_code"))
    rows = d.selectExpr(
        "*",
        f"explode(sequence("
        f"CAST(greatest(0, ceil(({y0} - y - radius) / cell_size - 0.5) - 1) AS BIGINT), "
        f"CAST(least(floor(({y0} - ({ymin})) / cell_size - 0.5), "
        f"floor(({y0} - y + radius) / cell_size - 0.5) + 1) AS BIGINT))) AS r")
    rows = rows.repartition("cell_size" if for_owners else "site_code", "r")
    cy = f"({y0} - (CAST(r AS DOUBLE) + 0.5) * cell_size)"
    rows = (rows.selectExpr("*", f"radius * radius - ({cy} - y) * ({cy} - y) AS half2")
            .where("half2 >= 0"))
    cells = rows.selectExpr(
        "site_code", "x", "y", "radius", "cell_size", "r",
        f"explode(sequence("
        f"CAST(greatest(0, ceil((x - sqrt(half2) - ({x0})) / cell_size - 0.5) - 1) AS BIGINT), "
        f"CAST(least(floor(({xmax} - ({x0})) / cell_size - 0.5), "
        f"floor((x + sqrt(half2) - ({x0})) / cell_size - 0.5) + 1) AS BIGINT))) AS c")
    cx = f"(({x0}) + (CAST(c AS DOUBLE) + 0.5) * cell_size)"
    inside = (f"({cx} - x) * ({cx} - x) + ({cy} - y) * ({cy} - y) <= radius * radius "
              f"AND {cx} <= {xmax} AND {cy} >= ({ymin})")
    return cells.where(inside).select("site_code", "cell_size", "c", "r")


def _centre_sql(grid: Grid) -> tuple[str, str]:
    return (f"({grid.x0!r} + (CAST(c AS DOUBLE) + 0.5) * cell_size)",
            f"({grid.y0!r} - (CAST(r AS DOUBLE) + 0.5) * cell_size)")


def _with_centre(cells: DataFrame, grid: Grid) -> DataFrame:
    x, y = _centre_sql(grid)
    return cells.selectExpr("*", f"{x} AS x", f"{y} AS y")


def cell_owners(held: DataFrame, grid: Grid = RASTER_GRID) -> DataFrame:
    """Per lattice cell: its centre and the owning site code, the lowest in binary order.

    One aggregate on the cell.  It needs no shuffle for cells that were held
    ``for_owners``; for others, repeated holders of a cell are collapsed within
    each task first.
    """
    owned = held.groupBy("cell_size", "c", "r").agg(F.min("site_code").alias("owner"))
    return _with_centre(owned, grid)


def cell_holders(held: DataFrame, grid: Grid = RASTER_GRID) -> DataFrame:
    """Per lattice cell: centre, owner and the number of distinct codes holding it."""
    holders = held.select("cell_size", "c", "r", "site_code").distinct()
    counted = (holders.groupBy("cell_size", "c", "r")
               .agg(F.min("site_code").alias("owner"), F.count(F.lit(1)).alias("n_sites")))
    return _with_centre(counted, grid)


def assign_tiles(points: DataFrame, grid: Grid = RASTER_GRID) -> DataFrame:
    """Add the raster cell (``col``, ``row``) and ``tile`` holding each point.

    The grid's tiles are regular, so the tile is arithmetic on the cell; no
    join against a tile index is needed.
    """
    col, row = f"CAST({grid.col_sql('x')} AS BIGINT)", f"CAST({grid.row_sql('y')} AS BIGINT)"
    return points.selectExpr("*", f"{col} AS col", f"{row} AS row",
                             f"{grid.tile_sql(col, row)} AS tile")


def count_owned_points(held: DataFrame, grid: Grid = RASTER_GRID) -> DataFrame:
    """How many points each site owns in each raster cell: ``(tile, col, row, site_code, cell_size, n_points)``.

    The lattice cells that sites hold are spread by raster cell once.  That serves
    to find their owners and to count them, and a join with the raster afterwards.
    """
    keys = ["tile", "col", "row"]
    placed = assign_tiles(_with_centre(held, grid), grid).select(*keys, "cell_size", "c", "r", "site_code")
    owned = placed.repartition(*keys).groupBy(*keys, "cell_size", "c", "r").agg(F.min("site_code").alias("site_code"))
    return owned.groupBy(*keys, "site_code", "cell_size").agg(F.count(F.lit(1)).alias("n_points"))


def sites_to_discs(sites: DataFrame) -> DataFrame:
    """Projected footprints with the lattice each site is sampled on."""
    return buffer_sites(project_sites(sites)).withColumn("cell_size", lattice_size("project"))


def discs_to_points(discs: DataFrame) -> DataFrame:
    """Owned lattice points of the discs, with their tile."""
    owned = cell_owners(held_cells(discs, for_owners=True))
    points = owned.selectExpr("owner AS site_code", "x", "y", "CAST(cell_size AS INT) AS cell_size")
    return assign_tiles(points).select("site_code", "x", "y", "cell_size", "tile")


def sampling_points(sites: DataFrame) -> DataFrame:
    """Lattice sampling points of the register: one row per owned cell, with its tile.

    Each lattice is rasterised on its own; a cell held by several site codes
    goes to the lowest code.
    """
    return discs_to_points(sites_to_discs(sites))


def tile_grid(spark, grid: Grid = RASTER_GRID,
              sizes: tuple[int, ...] = (SURVEY_LATTICE, INVENTORY_LATTICE)) -> DataFrame:
    """Every (tile, cell_size) pair of the grid, a small fixed dimension."""
    rows = [(t, s) for t in grid.tile_names() for s in sizes]
    return spark.createDataFrame(rows, "tile string, cell_size int")


def add_xy(points: DataFrame) -> DataFrame:
    """Projected coordinates exported as ``POINT_X`` and ``POINT_Y``."""
    return points.withColumns({"POINT_X": F.col("x"), "POINT_Y": F.col("y")})


def merge_site_sets(frames: list[DataFrame], fields: list[str]) -> DataFrame:
    """Bag union of site sets by column name (missing columns NULL), keeping ``fields`` in order."""
    merged = frames[0]
    for frame in frames[1:]:
        merged = merged.unionByName(frame, allowMissingColumns=True)
    return merged.select(*fields)
