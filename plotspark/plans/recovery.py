"""Recovery after fire: how the cover of lichens and bryophytes comes back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotspark import vocabularies as V
from plotspark.operators.joins import dimension_join
from plotspark.plans.community import accepted_cover
from plotspark.plans.mapped import mapped_environment
from plotspark.plans.observed import observed_environment
from plotspark.plans.taxonomy import functional_groups

GROUPS = [*dict.fromkeys(rule["group"] for rule in V.FUNCTIONAL_GROUP_RULES), V.DEFAULT_FUNCTIONAL_GROUP]


def years_since_fire(fires: DataFrame, visits: DataFrame) -> DataFrame:
    """``site_code`` and ``years_since``, full decades between a site's fire and its last visit; NULL if it never burned.

    ``fires`` has ``site_code, fire`` (0: none) and ``visits`` ``site_code,
    visit``, one row per site.  Burned sites without a visit, or last visited
    before the fire, are left out.
    """
    known = fires.join(visits, "site_code", "left").where("fire = 0 OR visit >= fire")
    return known.select("site_code", F.expr("CASE WHEN fire <> 0 THEN CAST((visit - fire) DIV 10 * 10 AS INT) END").alias("years_since"))


def cover_by_age(sites: DataFrame, cover: DataFrame) -> DataFrame:
    """Mean cover of every group that grows on any site, for each ``years_since`` that any site has.

    ``cover`` has ``site_code``, ``functional_group`` and ``cover``, one row per
    site and group above 0.  Sites without a group count as 0.
    """
    present = (cover.join(sites, "site_code").groupBy("functional_group", "years_since")
               .agg(F.count(F.lit(1)).alias("n_present"), F.sum("cover").alias("total")))
    # As many rows as there are decades, each with the few groups there are.
    ages = sites.groupBy("years_since").agg(F.count(F.lit(1)).alias("n_sites"))
    groups = F.array(*[F.lit(g).cast("string") for g in [*GROUPS, None]])
    every = ages.select("years_since", "n_sites", F.explode(groups).alias("functional_group"))
    found = present.select(F.col("functional_group").alias("_group")).distinct()
    every = every.join(found, F.col("functional_group").eqNullSafe(F.col("_group")), "left_semi")
    counted = every.alias("e").join(present.alias("p"), F.expr(
        "e.functional_group <=> p.functional_group AND e.years_since <=> p.years_since"), "left")
    return counted.select("e.functional_group", "e.years_since", "n_sites", F.coalesce("n_present", F.lit(0).cast("long")).alias("n_present"),
                          (F.coalesce("total", F.lit(0.0)) / F.col("n_sites")).alias("mean_cover"))


def post_fire_cover(spark: SparkSession, tables: str) -> DataFrame:
    """Cover of each lichen and bryophyte group by the time since the last fire."""
    cover = accepted_cover(spark, tables)
    fires = mapped_environment(spark, tables).groupBy("site_code").agg(F.max(V.FIRE_BAND).alias("fire"))
    fires = fires.join(cover.select("site_code").distinct(), "site_code", "left_semi")
    visits = observed_environment(spark, tables).groupBy("site_code").agg(F.max("year").alias("visit"))
    groups = functional_groups(spark, tables).select("name_accepted", "functional_group")
    of_site = (dimension_join(cover.where("cover_percent > 0"), groups, "name_accepted", "inner")
               .groupBy("site_code", "functional_group").agg(F.sum("cover_percent").alias("cover")))
    return cover_by_age(years_since_fire(fires, visits), of_site)
