"""Ordination and plant communities: NumPy decompositions, planted groups, hand-made odd cases."""

from __future__ import annotations

import random

import numpy as np
import pytest

from plotspark.operators import ordination
from plotspark.operators.communities import SiteClasses, classify_by_environment, cluster_sites
from plotspark.plans import community

COVER = "site_code string, name_accepted string, cover_percent double, n_records long"


def planted_cover(rng, groups=3, per_group=40):
    """Sites of several communities, each with its own common taxa and a few shared ones."""
    rows = []
    for site in range(groups * per_group):
        group = site % groups
        for taxon in range(6):
            rows.append((f"S{site:04}", f"own {group} {taxon}", rng.uniform(10, 40), 1))
        for taxon in rng.sample(range(20), 4):
            rows.append((f"S{site:04}", f"shared {taxon}", rng.uniform(0.1, 6), 1))
    return rows


def test_axes_equal_a_full_decomposition(spark, tmp_path):
    rows = planted_cover(random.Random(1)) + [("EMPTY", "own 0 0", 0.0, 1), ("GAP", "own 0 0", None, 1)]
    community.write_ordination(spark, spark.createDataFrame(rows, COVER).repartition(7), str(tmp_path), 4)
    found = {r.site_code: list(r)[2:] for r in spark.read.parquet(str(tmp_path / "sites")).collect()}

    sites, taxa = sorted({r[0] for r in rows if r[2]}), sorted({r[1] for r in rows})
    table = np.zeros((len(sites), len(taxa)))
    for site, taxon, cover, _ in rows:
        if cover:
            table[sites.index(site), taxa.index(taxon)] = cover
    table = np.sqrt(table / table.sum(1, keepdims=True))
    left, values, _ = np.linalg.svd(table - table.mean(0), full_matrices=False)
    expected = left * values
    assert sorted(found) == sites
    mine = np.array([found[s] for s in sites])
    for axis in range(4):
        sign = np.sign(mine[:, axis] @ expected[:, axis])
        assert np.allclose(mine[:, axis], sign * expected[:, axis], atol=1e-8)
    shares = {r.axis: r.share for r in spark.read.parquet(str(tmp_path / "taxa")).collect()}
    assert np.allclose([shares[a] for a in range(1, 5)], (values ** 2 / (values ** 2).sum())[:4])


@pytest.mark.parametrize("rows", [[], [("A", "x", 1.0, 1)], [("A", "x", 1.0, 1), ("B", "x", 9.0, 1)]])
def test_nothing_to_tell_apart(spark, tmp_path, rows):
    community.write_ordination(spark, spark.createDataFrame(rows, COVER), str(tmp_path), 3)
    found = spark.read.parquet(str(tmp_path / "sites")).collect()
    assert [list(r)[2:] for r in found] == [[0.0, 0.0, 0.0]] * len(rows)


def test_fit_of_a_variable(spark):
    rng = np.random.default_rng(2)
    a, b = rng.standard_normal((2, 50))
    b += a / 2
    measured = {"plane": 3 + 2 * a - b + rng.standard_normal(50), "exact": 1 - a + 4 * b, "constant": np.full(50, 5.1),
                "few": a[:3]}
    rows = [(name, float(v), float(x), float(y)) for name, values in measured.items() for v, x, y in zip(values, a, b)]
    rows += [("still axis", float(v), float(v + 1), 7.0) for v in range(5)]
    found = {r.variable: r for r in ordination.axis_fit(
        spark.createDataFrame(rows, "variable string, value double, axis_1 double, axis_2 double"), "variable").collect()}
    for name in ("plane", "exact"):
        y = measured[name]
        design = np.column_stack([np.ones(50), a, b])
        rest = y - design @ np.linalg.lstsq(design, y, rcond=None)[0]
        assert found[name].r_squared == pytest.approx(1 - rest.var() / y.var(), abs=1e-9)
        assert found[name].axis_1_r == pytest.approx(np.corrcoef(y, a)[0, 1])
        assert found[name].axis_2_r == pytest.approx(np.corrcoef(y, b)[0, 1])
    for name, n in (("constant", 50), ("few", 3)):
        assert tuple(found[name]) == (name, n, None, None, None)
    assert found["still axis"].axis_2_r is None and found["still axis"].r_squared == pytest.approx(1)


def test_environment_fit_has_every_variable(spark, tables_small):
    rows = community.ordination_environment_fit(spark, tables_small).collect()
    assert len(rows) == 5
    for r in rows:
        if r.r_squared is not None:
            assert max(r.axis_1_r ** 2, r.axis_2_r ** 2) - 1e-12 <= r.r_squared <= 1


def test_planted_communities_are_found(spark, tmp_path):
    cover = spark.createDataFrame(planted_cover(random.Random(3)), COVER)
    sites, found = community._ordinated(spark, cover, str(tmp_path), 8)
    classes = cluster_sites(ordination.site_scores(sites, found), [f"axis_{i}" for i in range(1, 9)]).collect()
    groups = {(int(r.site_code[1:]) % 3, r.community) for r in classes}
    assert len(classes) == 120 and len(groups) == 3 and {c for _, c in groups} == {1, 2, 3}


def test_sites_without_cover(spark):
    """Wet sites belong to one community and dry ones to the other; both have sites without cover."""
    sites = [(f"S{i}",) for i in range(66)]
    known = [(f"S{i}", 1 + i % 2) for i in range(60)]
    environment = [(f"S{i}", None, None, 4.0 + i % 2, None, None, "xeric" if i % 2 else "hydric", None) for i in range(62)]
    environment += [("S62", *[None] * 7)]
    columns = ("site_code string, depth_moss_duff double, depth_restrictive_layer double, soil_ph_10 double, "
               "soil_ph_30 double, water_ph double, moisture_simple string, slope_shape string")
    found = {r.site_code: (r.community, r.basis) for r in classify_by_environment(SiteClasses(
        spark.createDataFrame(sites, "site_code string"), spark.createDataFrame(known, "site_code string, community int"),
        spark.createDataFrame(environment, columns))).collect()}
    assert found["S60"] == (1, "environment") and found["S61"] == (2, "environment")
    assert found["S5"] == (2, "composition")
    assert found["S62"] == found["S65"] == (None, "none: neither cover nor environment recorded")


def test_every_site_has_a_community_or_a_reason(spark, tables_small):
    rows = community.plant_community_classification(spark, tables_small).collect()
    assert len({r.site_code for r in rows}) == len(rows)
    assert all((r.community is None) == r.basis.startswith("none") == (r.community_name is None) for r in rows)
