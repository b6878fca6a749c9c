"""Whole jobs over small tables whose results were worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from plotspark.plans import observed, recovery, taxonomy
from plotspark.schemas import INPUT_SCHEMAS


def sample(plot, frost, litter_moss, dead_moss, moss, litter, duff_thickness, duff_depth):
    """A soil sample whose four cardinal readings are equal, or given one by one."""
    four = [list(v) if isinstance(v, tuple) else [v] * 4 for v in (frost, litter_moss, litter)]
    return (plot, 1, *four[0], *four[1], dead_moss, moss, *four[2], duff_thickness, duff_depth)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("worked")
    rows = {
        "site_register": [
            ("FIAINT_00012", "INVT", 60.5, -150.25, "NAD83", "804 radius"), ("FIAINT_00345", "INVT", 61.0, -151.0, None, None),
            ("WET_1", "REG", 62.0, -152.0, "WGS84", "10×10"), ("TWICE_1", "REG", 63.0, -153.0, "NAD83", "5×5"),
            ("TWICE_1", "REG", 63.0, -153.0, "NAD83", "8×8"), (None, "REG", 1.0, 1.0, "NAD83", "5×5")],
        "inventory_plot": [(12, 1, 3, 2020, 2, 100.0), (12, 31, 12, 2021, 4, 100.0), (345, 30, 2, 2019, 0, None),
                           (7, 1, 1, 2020, 1, 1.0), (4567, 1, 1, 2020, 1, 1.0)],
        "inventory_subplot": [(12, 1, 100.0, 350.0), (12, 2, 0.0, 10.0), (12, 3, None, 90.0)],
        "inventory_condition": [(12, 1, 11), (12, 2, 31), (12, 3, 99), (345, None, 11)],
        "inventory_soil_sample": [sample(12, (10.0, 20.0, 30.0, 40.0), 1.0, 4.0, 3.0, 2.0, 5.0, None),
                                  sample(345, (10.0, None, 10.0, 10.0), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)],
        "inventory_soil_lab": [(12, 1, 5.0), (12, 2, 6.0), (12, None, 9.0), (12, 3, None)],
        "env_observation": [
            (1, "WET_1", 1, date(2018, 12, 31), True, 1, 1, None, None, None, None, None, 40.0, 6.5, None, -999.0),
            (2, "TWICE_1", 9, None, None, 2, 2, 1, None, None, None, 12.5, None, None, 7.0, 8.0),
            (3, "UNKNOWN", 1, date(2018, 1, 1), True, 1, 1, None, None, None, None, None, None, None, None, None),
            (4, None, 1, date(2018, 1, 1), True, 1, 1, None, None, None, None, None, None, None, None, None)],
        "env_lookup": [("project", 1, "KOYU"), ("macrotopography", 1, "pingo"), ("macrotopography", 2, "Plane"),
                       ("moisture", 1, "hygric"), ("moisture", 2, "xeric-mesic"), ("restrictive_type", 1, "bedrock")],
        "taxon": [("Cladonia stellaris", 1, 7), ("Cladonia", 1, 6), ("Sphagnum fuscum", 2, 7), ("Salix alba", 3, 7),
                  ("Lost taxon", 99, 7), ("Unranked", 1, None), ("Oddity minor", 4, 8)],
        "taxon_hierarchy": [(1, "Cladonia", 1, "Cladoniaceae", 6), (2, "Sphagnum", 2, "Sphagnaceae", 7),
                            (3, "Salix", 3, "Salicaceae", 1), (4, "Oddity", None, None, 10)],
        "cover_observation": [("WET_1", "Cladonia stellaris", 5.0), ("TWICE_1", "Lost taxon", None)],
    }
    for name, found in rows.items():
        schema = INPUT_SCHEMAS[name]
        full = [(*row, datetime(2020, 1, 1), None) if name == "site_register" else row for row in found]
        spark.createDataFrame(full, schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


PLOT_12 = ("FIAINT_00012", "INVT", 60.5, -150.25, "NAD83", "804 radius")
# Depths: litter-moss 1 + litter 2 + moss 3 + dead moss 4 + lower humus 5, as the other duff depth is missing.
PLOT_12_SOIL = ("mesic", 15.0, 25.0, "frost", 5.5, -999.0, -999.0, 1)


def test_observed_inventory(spark, tables):
    def visit(year, day, shape):
        code, project, *place = PLOT_12
        return (code, project, year, day, *place, shape, *PLOT_12_SOIL)

    assert sorted((tuple(r) for r in observed.observed_inventory(spark, tables).collect()), key=str) == sorted([
        visit(2020, 61, "convex"), visit(2021, 365, "no rounding"),
        # 30 February has no day, position 0 no shape, and one incomplete frost reading removes the soil summary.
        ("FIAINT_00345", "INVT", 2019, None, 61.0, -151.0, None, None, "-999", None, -999.0, -999.0, "-999",
         -999.0, -999.0, -999.0, 1)], key=str)


def test_observed_survey(spark, tables):
    twice = [("TWICE_1", None, None, None, 63.0, -153.0, "NAD83", size, "-999", "mesic", 12.5, -999.0, "bedrock",
              -999.0, 7.0, 8.0, None) for size in ("5×5", "8×8")]
    assert sorted((tuple(r) for r in observed.observed_survey(spark, tables).collect()), key=str) == sorted([
        ("WET_1", "KOYU", 2018, 365, 62.0, -152.0, "WGS84", "10×10", "convex", "hydric", -999.0, 40.0, "-999",
         6.5, -999.0, -999.0, 1), *twice], key=str)
    both = observed.observed_environment(spark, tables)
    assert both.count() == 6 and both.columns == observed.observed_survey(spark, tables).columns


def test_child_summaries_of_each_visit(spark, tables):
    found = {(r.plot, r.year): tuple(r)[2:] for r in observed.plot_child_rollup(spark, tables).collect()}
    slope, *rest = found[12, 2020]
    assert slope == pytest.approx(22.5) and rest == [180.0, "mesic", 15.0, 25.0, 5.5]
    assert found[12, 2021] == found[12, 2020]
    assert found[345, 2019] == found[7, 2020] == (None,) * 6


def test_recodes(spark, tables):
    shapes = {r.label: r.slope_shape for r in observed.slope_shape_from_landform(spark, tables).collect()}
    assert shapes == {"pingo": "convex", "Plane": "-999"}
    moisture = {r.label: r.moisture_simple for r in observed.moisture_simplified(spark, tables).collect()}
    assert moisture == {"hygric": "hydric", "xeric-mesic": "mesic"}
    positions = {r.topographic_position: (r.slope_shape, r.n_rows)
                 for r in observed.slope_shape_from_position(spark, tables).collect()}
    assert positions == {2: ("convex", 1), 4: ("no rounding", 1), 0: ("-999", 1), 1: ("flat", 2)}


def test_labels_of_every_record(spark, tables):
    found = {r.environment_id: (r.project, r.macrotopography, r.moisture, r.restrictive_type, r.drainage)
             for r in observed.survey_environment_denormalize(spark, tables).collect()}
    assert found == {1: ("KOYU", "pingo", "hygric", None, None), 2: (None, "Plane", "xeric-mesic", "bedrock", None),
                     3: ("KOYU", "pingo", "hygric", None, None), 4: ("KOYU", "pingo", "hygric", None, None)}


def test_functional_groups(spark, tables):
    """A genus, a vascular plant, a taxon without rank and one without an entry are left out; no family gives no group."""
    found = {tuple(r) for r in taxonomy.functional_groups(spark, tables).collect()}
    assert found == {("Cladonia stellaris", "Cladonia", "Cladoniaceae", "Forage Lichen"),
                     ("Sphagnum fuscum", "Sphagnum", "Sphagnaceae", "Sphagnum"), ("Oddity minor", "Oddity", None, None)}


def test_cover_by_years_since_fire(spark):
    fires = spark.createDataFrame([("A", 1990), ("B", 1985), ("C", 0), ("D", 2010), ("E", 2000), ("F", 0)], "site_code string, fire int")
    visits = spark.createDataFrame([("A", 2009), ("B", 2004), ("D", 2005), ("F", 2020)], "site_code string, visit int")
    sites = recovery.years_since_fire(fires, visits)
    # D was visited before its fire and E never.
    assert {tuple(r) for r in sites.collect()} == {("A", 10), ("B", 10), ("C", None), ("F", None)}
    cover = spark.createDataFrame([("A", "Sphagnum", 6.0), ("B", None, 2.0), ("C", "Sphagnum", 5.0), ("D", "Feathermoss", 9.0)],
                                  "site_code string, functional_group string, cover double")
    assert {tuple(r) for r in recovery.cover_by_age(sites, cover).collect()} == {
        ("Sphagnum", 10, 2, 1, 3.0), ("Sphagnum", None, 2, 1, 2.5), (None, 10, 2, 1, 1.0), (None, None, 2, 0, 0.0)}
