"""Hand-worked cases for the missing-value, rounding and precedence rules."""

from __future__ import annotations

from pyspark.sql import functions as F

from plotspark import vocabularies as V
from plotspark.functions import date_from_parts, footprint_radius, plot_site_code
from plotspark.operators import plot_summaries as ps
from plotspark.operators.classify import classify_taxa
from plotspark.operators.joins import missing_keys
from plotspark.operators.raster import strict_summary
from plotspark.schemas import INVENTORY_SOIL_SAMPLE


def test_plot_site_codes(spark):
    df = spark.createDataFrame([(7,), (42,), (12345,), (123456,), (None,)], "plot long")
    got = [r.c for r in df.select(plot_site_code("plot").alias("c")).collect()]
    assert got == ["none", "FIAINT_00042", "FIAINT_12345", "none", "none"]


def test_dates_and_day_of_year(spark):
    df = spark.createDataFrame([(2020, 12, 31), (2021, 2, 30), (2021, 13, 1), (None, 1, 1)],
                               "y int, m int, d int")
    got = [r.doy for r in df.select(F.dayofyear(date_from_parts("y", "m", "d")).alias("doy")).collect()]
    assert got == [366, None, None, None]


def test_footprint_labels(spark):
    df = spark.createDataFrame([("10×10",), ("10x10",), ("30 radius",), ("804 radius",), (None,),
                                (" 10×10",), ("5X5",)], "p string")
    assert [r.r for r in df.select(footprint_radius("p").alias("r")).collect()] == [5, 0, 29, 804, 0, 0, 0]


def test_terrain_means_complete_subplots_only(spark):
    df = spark.createDataFrame([(1, 1, 100.0, 350.0), (1, 2, 0.0, 10.0), (1, 3, 50.0, None)],
                               "plot long, subplot int, slope_percent double, aspect double")
    row = ps.summarize_terrain(df).first()
    assert (round(row.slope_obs, 9), row.aspect_obs, row.n_subplots) == (22.5, 180.0, 2)


def test_moisture_classes(spark):
    df = spark.createDataFrame([(1, 1, 11), (1, 2, 21), (2, 1, 21), (2, 2, 31), (3, 1, 11), (3, 2, 99),
                                (4, 1, 99), (5, None, 11)],
                               "plot long, condition int, physiographic_class int")
    got = {r.plot: r.moisture_simple for r in ps.summarize_moisture(df).collect()}
    assert got == {1: "mesic", 2: "hydric", 3: "xeric"}


def test_ph_ignores_rows_without_subplot(spark):
    df = spark.createDataFrame([(1, 1, 5.0), (1, 2, 6.0), (1, None, 9.0)], "plot long, subplot int, soil_ph double")
    assert ps.summarize_ph(df).first().soil_ph_10 == 5.5


def _sample(plot, frost, litter_moss, litter, moss, dead, duff_depth, duff_thickness):
    return (plot, 1, *frost, *litter_moss, dead, moss, *litter, duff_thickness, duff_depth)


def test_organic_depth_and_strict_frost(spark):
    rows = [_sample(1, (10.0, 10.0, 10.0, 10.0), (1.0, 2.0, 3.0, None), (2.0, 2.0, 2.0, 2.0), 1.0, None, None, 4.0),
            _sample(2, (10.0, 10.0, 10.0, 10.0), (0.0,) * 4, (0.0,) * 4, 0.0, 0.0, 0.0, 0.0),
            _sample(2, (10.0, None, 10.0, 10.0), (0.0,) * 4, (0.0,) * 4, 0.0, 0.0, 0.0, 0.0)]
    df = spark.createDataFrame(rows, INVENTORY_SOIL_SAMPLE)
    assert ps.soil_layers(df).where("plot = 1").first().organic == 7.0
    got = {r.plot: (r.depth_moss_duff, r.depth_restrictive_layer) for r in ps.summarize_soils(df).collect()}
    assert got == {1: (7.0, 10.0)}


def test_strict_summaries_weigh_cells_and_round_halves_to_even(spark):
    rows = [("a", 2.0, 1990, 1), ("a", 3.0, 2001, 1), ("b", 3.5, 0, 2), ("c", -0.5, 0, 1),
            ("d", 1.0, 1990, 3), ("d", None, 2001, 1), ("e", 1.0, 0, 3), ("e", 5.0, None, 1)]
    cells = spark.createDataFrame(rows, "site_code string, aspect float, fireYear int, n_points long")
    got = {r.site_code: tuple(r)[1:] for r in strict_summary(cells, ["site_code"], ["aspect", "fireYear"]).collect()}
    assert got == {"a": (2, 2001, 2), "b": (4, 0, 2), "c": (0, 0, 1), "d": (None, 2001, 4), "e": (2, None, 4)}


def test_classifier_precedence_and_nulls(spark):
    rows = [("P", "Pann", "Pannariaceae"), ("M", "Mnium", "Mniaceae"), ("U", "Unlisted", "Unlistedaceae"),
            ("Cladonia stellaris", "Cladonia", "Cladoniaceae"), ("Cladonia other", "Cladonia", "Cladoniaceae"),
            ("B", "Bryoria", None), ("Pa", None, "Parmeliaceae"), ("S", None, "Sphagnaceae")]
    df = spark.createDataFrame(rows, "name_accepted string, genus_accepted string, family string")
    got = {r.name_accepted: r.functional_group for r in classify_taxa(df).collect()}
    assert got == {"P": "Foliose Lichen", "M": "Other Moss", "U": V.DEFAULT_FUNCTIONAL_GROUP,
                   "Cladonia stellaris": "Forage Lichen", "Cladonia other": "Fruticose Lichen",
                   "B": None, "Pa": None, "S": "Sphagnum"}


def test_missing_keys_null_safe(spark):
    register = spark.createDataFrame([("a",), ("b",), (None,), ("b",)], "site_code string")
    product = spark.createDataFrame([("a",), ("c",), (None,)], "site_code string")
    assert [r.site_code for r in missing_keys(register, product).collect()] == ["b"]
    product2 = spark.createDataFrame([("a",)], "site_code string")
    assert sorted(missing_keys(register, product2).collect(), key=str) == sorted(
        [register.schema.fromInternal(("b",)), register.schema.fromInternal((None,))], key=str)


def test_tile_path_helpers(spark):
    from plotspark.functions.scalar import tile_folder, tile_of_path
    df = spark.createDataFrame([("/data/tiles/D05.shp",), ("file:/x/B04.tif",), ("A00",)], "p string")
    got = [(r.t, r.f) for r in df.select(tile_of_path("p").alias("t"),
                                           tile_folder(tile_of_path("p")).alias("f")).collect()]
    assert got == [("D05", "Grid_D05"), ("B04", "Grid_B04"), ("A00", "Grid_A00")]
