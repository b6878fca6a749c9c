"""Written products read back complete, and the community jobs on hand-worked rows."""

from __future__ import annotations

import datetime
import os

import pytest

from plotspark.plans import community, exports, observed
from plotspark.schemas import SITE_REGISTER


def same(a, b):
    return sorted(map(str, a.collect())) == sorted(map(str, b.select(*a.columns).collect()))


def test_ordered_lines(spark, tables_odd):
    rows = exports.observed_ordered(spark, tables_odd).orderBy("line").collect()
    assert [r.line for r in rows] == list(range(1, len(rows) + 1))
    plots = [(r.site_code, r.year) for r in rows if r.site_code.startswith("FIAINT_")]
    assert plots == sorted(plots) and plots == [(r.site_code, r.year) for r in rows[:len(plots)]]
    lines = exports.observed_ordered(spark, tables_odd).drop("line")
    assert same(lines, observed.observed_environment(spark, tables_odd))


def test_old_datum_is_moved_before_projecting(spark, tmp_path):
    rows = [{"site_code": d, "project": "P", "latitude": lat, "longitude": -147.0, "datum": d}
            for d, lat in (("NAD83", 65.0), ("NAD27", 65.0), (None, 65.0), ("bad", 95.0))]
    spark.createDataFrame(rows, SITE_REGISTER).write.parquet(str(tmp_path / "site_register.parquet"))
    found = exports.projected_site_table(spark, str(tmp_path)).collect()
    got = {r.datum: (round(r.POINT_X, 2), round(r.POINT_Y, 2)) for r in found}
    assert got == {"NAD83": (329617.58, 1688442.21), None: (329617.58, 1688442.21), "NAD27": (329507.24, 1688383.15)}


def test_text_dates(spark, tmp_path):
    day = datetime.date(2019, 6, 5)
    texts = {"2019-06-05": day, "2019/6/5": day, "20190605": day, " 2019-06-05 ": day, "2019-02-30": None,
             "unknown": None, "": None, "19-06-05": None, "2019-6/5": None, None: None}
    records = spark.createDataFrame([(i, "s", t) for i, t in enumerate(texts)],
                                    "environment_id long, site_code string, date_text string")
    got = {r.date_text: (r.env_observe_date, r.year, r.day)
           for r in exports.load_dated_records(records, str(tmp_path / "aside")).collect()}
    assert got == {t: (d, d and 2019, d and 156) for t, d in texts.items()}
    aside = {r.date_text for r in spark.read.parquet(str(tmp_path / "aside")).collect()}
    assert aside == {t for t, d in texts.items() if t is not None and d is None}


def test_taxon_names_match_their_accepted_form(spark):
    taxa = spark.createDataFrame([("Cladonia stellaris",), ("Bryum",), ("BRYUM",)], "name_accepted string")
    cover = spark.createDataFrame([
        ("s", "cladonia stellaris ", 2.0), ("s", "Cladonia stellaris", 3.0), ("s", "Cladonia stellaris", None),
        ("s", "Cladonia  stellaris", 9.0), ("s", "Bryum", float("nan")), ("s", "bryum", 1.0)],
        "site_code string, name_accepted string, cover_percent double")
    matched = community.match_taxa(cover, taxa)
    assert matched.count() == 6
    got = {r.name_accepted: (r.cover_percent, r.n_records) for r in community.taxon_cover(matched).collect()}
    assert got == {"Cladonia stellaris": (5.0, 3), "Bryum": (None, 1)}


def test_indicator_values(spark):
    cover = spark.createDataFrame([("m1", "A", 10.0), ("m2", "A", 30.0), ("x1", "B", 5.0), ("m1", "B", 5.0),
                                   ("both", "A", 99.0), ("m2", "C", -1.0)],
                                  "site_code string, name_accepted string, cover_percent double")
    classes = spark.createDataFrame([("m1", "mesic"), ("m1", "-999"), ("m2", "mesic"), ("x1", "xeric"),
                                     ("both", "mesic"), ("both", "xeric"), ("bare", "xeric")],
                                    "site_code string, moisture_simple string")
    got = {(r.name_accepted, r.moisture_simple): (r.n_sites, round(r.specificity, 6), r.fidelity, round(r.indicator_value, 4))
           for r in community.indicator_taxa(cover, classes).collect()}
    assert got == {("A", "mesic"): (2, 1.0, 1.0, 100.0), ("B", "mesic"): (1, 0.333333, 0.5, 16.6667),
                   ("B", "xeric"): (1, 0.666667, 1.0, 66.6667)}
