"""Hand-worked geometry cases and brute-force comparisons on small inputs built here."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from plotspark.functions.geometry import ALASKA_ALBERS, RASTER_GRID, AlbersConic
from plotspark.operators import spatial as sp
from plotspark.operators.ordering import add_row_index
from plotspark.operators.polygons import clip_points


def test_albers_published_example(spark):
    # Clarke 1866, parallels 29.5 and 45.5, origin 23 N 96 W; point 35 N 75 W.
    usa = AlbersConic(a=6378206.4, inv_f=294.9786982, lat1=29.5, lat2=45.5, lat0=23.0, lon0=-96.0)
    x, y = usa.project(F.lit(35.0), F.lit(-75.0))
    row = spark.range(1).select(x.alias("x"), y.alias("y")).first()
    assert abs(row.x - 1885472.7) < 0.5 and abs(row.y - 1535925.0) < 0.5


def test_alaska_albers_check_points(spark):
    pts = spark.createDataFrame([(50.0, -154.0), (65.0, -147.0), (53.0, 173.0)], "lat double, lon double")
    x, y = ALASKA_ALBERS.project("lat", "lon")
    got = [(round(r.x, 2), round(r.y, 2)) for r in pts.select(x.alias("x"), y.alias("y")).collect()]
    assert got == [(0.0, 0.0), (329617.58, 1688442.21), (-2131932.52, 872686.23)]


def test_cell_and_tile_of_point(spark):
    row = spark.range(1).select(
        RASTER_GRID.col_of(F.lit(-2400000.0 + 10.0)).alias("c"),
        RASTER_GRID.row_of(F.lit(2800000.0 - 10.0)).alias("r"),
        RASTER_GRID.tile_name(F.lit(200611), F.lit(120097)).alias("t")).first()
    assert (row.c, row.r, row.t) == (1, 1, "D05")


def _held_brute(x, y, radius, size):
    x0, y0 = RASTER_GRID.x0, RASTER_GRID.y0
    out = set()
    c_lo, c_hi = int((x - radius - x0) // size) - 1, int((x + radius - x0) // size) + 1
    r_lo, r_hi = int((y0 - y - radius) // size) - 1, int((y0 - y + radius) // size) + 1
    for c in range(max(0, c_lo), c_hi + 1):
        for r in range(max(0, r_lo), r_hi + 1):
            cx, cy = x0 + (c + 0.5) * size, y0 - (r + 0.5) * size
            if (cx - x) * (cx - x) + (cy - y) * (cy - y) <= radius * radius:
                out.add((c, r))
    return out


def test_rasterise_corner_and_centre_cases(spark):
    x0, y0 = RASTER_GRID.x0, RASTER_GRID.y0
    discs = spark.createDataFrame([
        ("corner", x0 + 1000.0, y0 - 1000.0, 2, 2),     # on a cell corner: 4 cells
        ("centre", x0 + 1001.0 + 10.0, y0 - 1001.0, 2, 2),  # on a cell centre: 5 cells
    ], "site_code string, x double, y double, radius int, cell_size int")
    held = sp.held_cells(discs).groupBy("site_code").count()
    assert {r.site_code: r["count"] for r in held.collect()} == {"corner": 4, "centre": 5}


def test_rasterise_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for i in range(40):
        size = rng.choice([2, 20])
        radius = rng.choice([2, 5, 14, 29, 34]) if size == 2 else rng.choice([34, 100])
        rows.append((f"S{i:03d}", -2400000.0 + rng.uniform(0, 3000), 2800000.0 - rng.uniform(0, 3000),
                     radius, size))
    discs = spark.createDataFrame(rows, "site_code string, x double, y double, radius int, cell_size int")
    got = {(r.site_code, r.c, r.r) for r in sp.held_cells(discs).collect()}
    want = {(code, c, r) for code, x, y, radius, size in rows for c, r in _held_brute(x, y, radius, size)}
    assert got == want


def test_lowest_code_owns_shared_cells(spark):
    x, y = -2400000.0 + 500.25, 2800000.0 - 500.25
    discs = spark.createDataFrame([("B", x, y, 5, 2), ("A", x, y, 5, 2), ("A", x, y, 5, 2)],
                                  "site_code string, x double, y double, radius int, cell_size int")
    owners = sp.cell_owners(sp.held_cells(discs)).select("owner").distinct().collect()
    assert [r.owner for r in owners] == ["A"]


def test_owners_are_the_same_from_fewer_cells(spark):
    """Repeated discs, codes that share one, a missing code, and neighbours on both lattices."""
    x, y = -2400000.0 + 500.25, 2800000.0 - 500.25
    discs = spark.createDataFrame(
        [("B", x, y, 5, 2), ("A", x, y, 5, 2), ("A", x, y, 5, 2), (None, x, y, 5, 2), ("C", x, y, 7, 2), ("0", x + 6, y, 5, 2),
         ("D", x, y, 50, 20), ("C", x + 30, y - 30, 50, 20), (None, x + 90, y, 50, 20)],
        "site_code string, x double, y double, radius int, cell_size int")
    few, all_held = (sorted(map(tuple, sp.cell_owners(sp.held_cells(discs, for_owners=only)).collect())) for only in (True, False))
    assert few == all_held and {r[3] for r in few} == {"0", "A", "C", "D"}


def test_clip_square_with_hole(spark):
    square = [[(0.0, 0.0), (10.0, 0.0), (10.0, 10.0), (0.0, 10.0)],
              [(4.0, 4.0), (6.0, 4.0), (6.0, 6.0), (4.0, 6.0)]]
    polys = spark.createDataFrame([(1, [[{"x": a, "y": b} for a, b in ring] for ring in square])],
                                  "poly_id int, rings array<array<struct<x:double,y:double>>>")
    pts = spark.createDataFrame([(2.0, 2.0, "in"), (5.0, 5.0, "hole"), (10.0, 5.0, "edge"),
                                 (11.0, 5.0, "out"), (4.0, 5.0, "hole edge"), (0.0, 0.0, "corner")],
                                "x double, y double, label string")
    kept = {r.label for r in clip_points(pts, polys, cell=3).collect()}
    assert kept == {"in", "edge", "hole edge", "corner"}


def _inside_brute(px, py, rings):
    inside = False
    for ring in rings:
        n = len(ring)
        for i in range(n):
            (x1, y1), (x2, y2) = ring[i], ring[(i + 1) % n]
            cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
            if cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
                return True
            if (y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1):
                inside = not inside
    return inside


def test_clip_matches_brute_force(spark):
    rng = random.Random(3)
    star = [(50 + (40 if k % 2 == 0 else 15) * math.cos(k * math.pi / 6),
             50 + (40 if k % 2 == 0 else 15) * math.sin(k * math.pi / 6)) for k in range(12)]
    hole = [(45.0, 45.0), (55.0, 45.0), (55.0, 55.0), (45.0, 55.0)]
    polys = spark.createDataFrame([(1, [[{"x": a, "y": b} for a, b in ring] for ring in (star, hole)])],
                                  "poly_id int, rings array<array<struct<x:double,y:double>>>")
    pts = [(float(rng.randint(0, 100)), float(rng.randint(0, 100))) for _ in range(400)]
    df = spark.createDataFrame(pts, "x double, y double")
    got = {(r.x, r.y) for r in clip_points(df, polys, cell=7).collect()}
    want = {p for p in pts if _inside_brute(p[0], p[1], [star, hole])}
    assert got == want


def test_row_index_is_dense_and_ordered(spark):
    df = spark.createDataFrame([(k % 17, k) for k in range(500)], "a int, b int").repartition(5)
    rows = add_row_index(df, ["a", "b"]).orderBy("X").collect()
    assert [r.X for r in rows] == list(range(1, 501))
    assert [(r.a, r.b) for r in rows] == sorted((r.a, r.b) for r in rows)


def test_helmert_zero_shift_is_identity(spark):
    from plotspark.functions.geometry import HelmertShift
    same = HelmertShift(0.0, 0.0, 0.0)
    lat, lon = same.apply_sql("lat", "lon")
    df = spark.createDataFrame([(64.5, -150.25), (53.0, 173.0)], "lat double, lon double")
    got = df.selectExpr(f"{lat} AS a", f"{lon} AS b").collect()
    assert all(abs(r.a - e[0]) < 1e-9 and abs(r.b - e[1]) < 1e-9 for r, e in zip(got, [(64.5, -150.25), (53.0, 173.0)]))


def test_nad27_shift_moves_points_about_100_m(spark):
    from plotspark.functions.geometry import NAD27_TO_WGS84_ALASKA
    sites = spark.createDataFrame([("A", "P", 64.5, -150.25, "NAD27", "5×5")],
                                  "site_code string, project string, latitude double, longitude double, "
                                  "datum string, plot_dimensions string")
    plain = sp.project_sites(sites).first()
    moved = sp.project_sites(sites, shift=NAD27_TO_WGS84_ALASKA).first()
    d = math.hypot(plain.x - moved.x, plain.y - moved.y)
    assert 20 < d < 300


def test_polygon_tiles_assign_every_covering_tile(spark):
    from plotspark.operators.polygons import assign_polygon_tiles
    tiles = spark.createDataFrame([
        ("W", [[{"x": 0.0, "y": 0.0}, {"x": 5.0, "y": 0.0}, {"x": 5.0, "y": 5.0}, {"x": 0.0, "y": 5.0}]]),
        ("E", [[{"x": 5.0, "y": 0.0}, {"x": 9.0, "y": 0.0}, {"x": 9.0, "y": 5.0}, {"x": 5.0, "y": 5.0}]]),
    ], "tile string, rings array<array<struct<x:double,y:double>>>")
    pts = spark.createDataFrame([(1.0, 1.0), (5.0, 2.0), (8.0, 4.0), (20.0, 1.0)], "x double, y double")
    got = sorted((r.x, r.tile) for r in assign_polygon_tiles(pts, tiles, cell=2).collect())
    assert got == [(1.0, "W"), (5.0, "E"), (5.0, "W"), (8.0, "E")]


def test_stack_bands_pivots_and_rejects_clashes(spark):
    import pytest
    from plotspark.operators.raster import stack_bands
    vals = spark.createDataFrame([("A01", 1, 2, "aspect", 10.0), ("A01", 1, 2, "slope", 3.0),
                                  ("A01", 1, 3, "aspect", 11.0)],
                                 "tile string, col long, row long, band string, value double")
    rows = {(r.row, r.aspect, r.slope) for r in stack_bands(vals, ["aspect", "slope"]).collect()}
    assert rows == {(2, 10.0, 3.0), (3, 11.0, None)}
    clash = vals.unionByName(spark.createDataFrame([("A01", 1, 2, "aspect", 99.0)], vals.schema))
    with pytest.raises(Exception, match="misaligned"):
        stack_bands(clash, ["aspect", "slope"]).collect()


def test_separate_layers_are_aligned_and_stacked(spark):
    import pytest
    from plotspark.functions.geometry import RASTER_GRID
    from plotspark.operators.raster import stack_layers
    from plotspark.vocabularies import layer_band_names
    layers = {band: layer for layer, band in layer_band_names().items()}

    def table(band, cells):
        rows = [(RASTER_GRID.x0 + 10 * (c + 0.5), RASTER_GRID.y0 - 10 * (r + 0.5), layers[band], v) for c, r, v in cells]
        return spark.createDataFrame(rows, "x double, y double, layer string, value double")

    aspect, slope = table("aspect", [(40001, 2, 7.0), (3, 4, None)]), table("slope", [(40001, 2, 1.5), (9, 9, 2.0)])
    found = {tuple(r) for r in stack_layers([aspect, slope], ["aspect", "slope"]).collect()}
    assert found == {("A01", 40001, 2, 7.0, 1.5), ("A00", 3, 4, None, None), ("A00", 9, 9, None, 2.0)}
    for other in (table("slope", [(0.3, 1, 1.0)]), table("aspect", [(40001, 2, 8.0)])):
        with pytest.raises(Exception, match="misaligned"):
            stack_layers([aspect, other], ["aspect", "slope"]).collect()


@pytest.mark.parametrize("parts", [None, {0: 4, 2: 20}], ids=["few parts", "many parts"])
def test_points_in_random_polygons_equal_brute_force(spark, monkeypatch, parts):
    """Whole coordinates on a small map, so that points often lie on edges, at vertices and level with them."""
    import random
    from plotspark.operators import polygons
    from plotspark.operators.polygons import points_in_polygons, ring_edges
    monkeypatch.setattr(polygons, "PARTS", parts or polygons.PARTS)
    rng = random.Random(8)
    rings, vertices = {}, []
    for area in range(12):
        for ring in range(1, rng.randint(2, 4)):
            corners = [(rng.randint(0, 40), rng.randint(0, 40)) for _ in range(rng.randint(3, 9))]
            rings[area, ring] = corners
            vertices += [(area, ring, i, x, y) for i, (x, y) in enumerate(corners, 1)]
    points = [(float(x), float(y)) for x in range(-1, 42) for y in range(-1, 42)]

    def held(area, px, py):
        inside = False
        for (owner, _), corners in rings.items():
            for (x1, y1), (x2, y2) in zip(corners, corners[1:] + corners[:1]):
                if owner != area:
                    continue
                side = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
                if side == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
                    return True
                inside ^= (y1 > py) != (y2 > py) and (side > 0) == (y2 > y1)
        return inside

    expected = {(x, y, area) for x, y in points for area in range(12) if held(area, x, y)}
    edges = ring_edges(spark.createDataFrame(vertices, "poly_id long, ring int, position int, x long, y long"))
    for cell in (5, 16, 40):
        found = [tuple(r) for r in points_in_polygons(spark.createDataFrame(points, "x double, y double"), edges, cell).collect()]
        assert len(found) == len(set(found)) and set(found) == expected


def test_points_made_from_few_rows_are_not_broadcast(spark):
    """A few rows can stand for millions of points, which no single machine may have to hold."""
    from plotspark.operators.polygons import points_in_polygons, ring_edges
    square = [(1, 1, 1, 0, 0), (1, 1, 2, 9, 0), (1, 1, 3, 9, 9), (1, 1, 4, 0, 9)]
    edges = ring_edges(spark.createDataFrame(square, "poly_id long, ring int, position int, x long, y long"))
    points = spark.range(3).selectExpr("CAST(id AS DOUBLE) AS x", "explode(sequence(1, 20)) AS y")
    found = points_in_polygons(points, edges)
    joins = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line]
    assert "SortMergeJoin [cx#" in joins[0] and found.count() == 27


def test_long_coastline_equals_brute_force(spark):
    """100,000 edges around a ragged island, points near its shore and far inside."""
    import numpy as np
    from plotspark.operators.polygons import points_in_polygons, ring_edges
    rng = np.random.default_rng(9)
    angle = np.linspace(0, 2 * np.pi, 100_000, endpoint=False)
    radius = 200_000 + 20_000 * np.sin(9 * angle) + rng.uniform(-300, 300, len(angle))
    shore = np.stack([radius * np.cos(angle), radius * np.sin(angle)], axis=1).round()
    points = np.concatenate([shore[::2500] + rng.integers(-400, 400, (40, 2)), rng.integers(-230_000, 230_000, (160, 2)), shore[:20]])
    x1, y1 = shore.T
    x2, y2 = np.roll(shore, -1, axis=0).T
    expected = set()
    for px, py in points.tolist():
        side = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
        on = (side == 0) & (np.minimum(x1, x2) <= px) & (px <= np.maximum(x1, x2)) & (np.minimum(y1, y2) <= py) & (py <= np.maximum(y1, y2))
        if on.any() or np.count_nonzero(((y1 > py) != (y2 > py)) & ((side > 0) == (y2 > y1))) % 2:
            expected.add((px, py))
    import pandas as pd
    vertices = spark.createDataFrame(pd.DataFrame({"poly_id": 1, "ring": 1, "position": np.arange(1, len(shore) + 1), "x": x1, "y": y1}))
    found = points_in_polygons(spark.createDataFrame(pd.DataFrame(points, columns=["x", "y"])), ring_edges(vertices)).collect()
    assert {(r.x, r.y) for r in found} == expected


def test_layer_values_travel_packed(spark):
    """A block's values come as one row of few bytes, NULL and NaN told apart."""
    from plotspark.operators.blocks import pack_values
    from plotspark.operators.raster import stack_bands
    rows = spark.range(0, 64 * 64, 1, 1).selectExpr("'A00' AS tile", "id % 64 AS col", "id div 64 AS row")
    values = rows.selectExpr("*", "explode(array('aspect', 'slope', 'other')) AS band").selectExpr(
        "*", "CASE WHEN col = 1 THEN NULL WHEN col = 2 THEN CAST('NaN' AS DOUBLE) ELSE CAST(row AS DOUBLE) END AS value")
    packed = pack_values(values, ["aspect", "slope"], 64).collect()
    assert [(r.tile, r.brow, r.bcol, r.n) for r in packed] == [("A00", 0, 0, 2 * 64 * 64)]
    assert len(packed[0].packed) < 2 * 64 * 64
    wide = values.where("band != 'other'").groupBy("tile", "col", "row").pivot("band", ["aspect", "slope"]).agg({"value": "min"})
    stacked = stack_bands(values, ["aspect", "slope"])
    expected = wide.selectExpr("tile", "col", "row", "CAST(aspect AS FLOAT)", "CAST(slope AS FLOAT)")
    assert stacked.count() == 64 * 64 and stacked.exceptAll(expected).count() == 0


def test_values_with_few_decimals_travel_in_little_space(spark):
    """A value takes about as many bytes as its digits need, and returns exactly."""
    from plotspark.operators.blocks import pack_values
    from plotspark.operators.raster import stack_bands
    cells = spark.range(0, 64 * 64, 1, 1).selectExpr("'A00' AS tile", "id % 64 AS col", "id div 64 AS row", "'evi2_06' AS band",
                                                     "CAST(CAST((pmod(xxhash64(id), 1001) - 500) / 1000.0D AS FLOAT) AS DOUBLE) AS value")
    packed = pack_values(cells, ["evi2_06"], 64).collect()
    assert len(packed) == 1 and len(packed[0].packed) < 2 * 64 * 64
    expected = {(r.col, r.row, r.value) for r in cells.collect()}
    assert {(r.col, r.row, r.evi2_06) for r in stack_bands(cells, ["evi2_06"]).collect()} == expected
