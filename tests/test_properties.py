"""Property tests: the classifier against a sequential model, partition independence, counts."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from plotspark import vocabularies as V
from plotspark.operators import spatial as sp
from plotspark.operators.classify import classify_taxa

FAMILIES = sorted({f for r in V.FUNCTIONAL_GROUP_RULES for f in r["family"]})
GENERA = sorted({g for r in V.FUNCTIONAL_GROUP_RULES for g in r["genus"]})
NAMES = sorted({n for r in V.FUNCTIONAL_GROUP_RULES for n in r["name"]})


def sequential_model(name, genus, family):
    """Apply the rules one after another; an unknown test makes the result unknown."""
    result = V.DEFAULT_FUNCTIONAL_GROUP
    for rule in V.FUNCTIONAL_GROUP_RULES:
        tests = []
        for key, value in (("family", family), ("genus", genus), ("name", name)):
            if rule[key]:
                tests.append(None if value is None else value in rule[key])
        if any(t is True for t in tests):
            test = True
        elif any(t is None for t in tests):
            test = None
        else:
            test = False
        if test is None:
            result = None
        elif test:
            result = rule["group"]
    return result


taxa = st.lists(st.tuples(
    st.one_of(st.none(), st.sampled_from(NAMES), st.just("Unlisted name")),
    st.one_of(st.none(), st.sampled_from(GENERA), st.just("Unlistedgenus")),
    st.one_of(st.none(), st.sampled_from(FAMILIES), st.just("Unlistedaceae")),
), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(taxa)
def test_classifier_equals_sequential_overwrite(spark, rows):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                               "id int, name_accepted string, genus_accepted string, family string")
    got = {r.id: r.functional_group for r in classify_taxa(df).collect()}
    assert got == {i: sequential_model(*r) for i, r in enumerate(rows)}


def _random_discs(spark, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(60):
        size = rng.choice([2, 20])
        radius = rng.choice([2, 7, 14, 34]) if size == 2 else 100
        x = -2400000.0 + rng.choice([0.0, 0.25, 1.0]) + rng.randint(0, 400)
        y = 2800000.0 - rng.choice([0.0, 0.25, 1.0]) - rng.randint(0, 400)
        rows.append((f"S{rng.randint(0, 30):02d}", x, y, radius, size))
    return spark.createDataFrame(rows, "site_code string, x double, y double, radius int, cell_size int")


def test_points_do_not_depend_on_partitioning(spark):
    discs = _random_discs(spark, 11)
    a = sp.discs_to_points(discs.coalesce(1)).collect()
    b = sp.discs_to_points(discs.repartition(7)).collect()
    assert sorted(a) == sorted(b)
    keys = [(r.x, r.y) for r in a]
    assert len(keys) == len(set(keys))


def test_tile_counts_sum_to_points(spark):
    from pyspark.sql import functions as F
    points = sp.discs_to_points(_random_discs(spark, 5))
    counts = points.groupBy("tile", "cell_size").count()
    grid = sp.tile_grid(spark)
    full = grid.join(counts, ["tile", "cell_size"], "left").fillna(0, ["count"])
    assert full.count() == 160
    assert full.agg(F.sum("count")).first()[0] == points.count()
