"""Community jobs: which taxa grow where, what they say about a site, and which sites are alike."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plotspark.operators import ordination
from plotspark.operators.communities import MEASUREMENTS, SiteClasses, classify_by_environment, cluster_sites, site_environment
from plotspark.operators.joins import dimension_join
from plotspark.plans.observed import observed_environment
from plotspark.session import fresh_dir
from plotspark.sources.tables import Tables

MOISTURE_CLASSES = ["aquatic", "hydric", "mesic", "xeric"]
AXES = 4
# Communities are told apart on more axes than one would plot.
CLUSTER_AXES = 8


def match_taxa(cover: DataFrame, taxa: DataFrame) -> DataFrame:
    """Cover rows with the ``accepted`` name that their own name stands for, or NULL.

    An equal name wins; failing that, the only one that differs just in case
    and outer spaces.
    """
    def folded(name: Column) -> Column:
        return F.lower(F.trim(name))

    same = taxa.select("name_accepted", F.col("name_accepted").alias("_same")).distinct()
    alike = (same.groupBy(folded(F.col("name_accepted")).alias("_folded"))
             .agg(F.min("name_accepted").alias("_alike"), F.count(F.lit(1)).alias("_n")).where("_n = 1"))
    keyed = dimension_join(cover, same, "name_accepted").withColumn("_folded", folded(F.col("name_accepted")))
    return (dimension_join(keyed, alike, "_folded")
            .withColumn("accepted", F.coalesce("_same", "_alike")).drop("_same", "_folded", "_alike", "_n"))


def taxon_cover(matched: DataFrame) -> DataFrame:
    """Records and total finite cover of each site and accepted taxon."""
    finite = F.when(F.abs("cover_percent") < float("inf"), F.col("cover_percent"))
    return (matched.where("accepted IS NOT NULL").groupBy("site_code", F.col("accepted").alias("name_accepted"))
            .agg(F.sum(finite).alias("cover_percent"), F.count(F.lit(1)).alias("n_records")))


def site_taxon_cover(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write the site-by-taxon cover table and the unmatched cover rows; return the table as read back."""
    out = out or fresh_dir(spark, "site-taxon-cover")
    t = Tables(spark, tables)
    matched = match_taxa(t.cover_observation, t.taxon)
    table = os.path.join(out, "cover")
    taxon_cover(matched).write.parquet(table)
    matched.where("accepted IS NULL").drop("accepted").write.parquet(os.path.join(out, "quarantine"))
    return spark.read.parquet(table)


def class_indicators(cover: DataFrame, classes: DataFrame, name: str) -> DataFrame:
    """How well each taxon indicates each class of sites: fidelity times specificity, as a percentage.

    ``classes`` has the class ``name`` of every ``site_code`` that counts, one row each.
    """
    sites = cover.select("site_code").distinct().join(classes, "site_code")
    sizes = sites.groupBy(name).agg(F.count(F.lit(1)).alias("n_class"))
    present = (cover.where("cover_percent > 0").join(classes, "site_code")
               .groupBy("name_accepted", name)
               .agg(F.count(F.lit(1)).alias("n_sites"), F.sum("cover_percent").alias("total")))
    mean = F.col("total") / F.col("n_class")
    # A taxon has at most one row for each of the few classes here.
    of_taxon = Window.partitionBy("name_accepted")
    return (dimension_join(present, sizes, name, "inner")
            .withColumns({"specificity": mean / F.sum(mean).over(of_taxon),
                          "fidelity": F.col("n_sites") / F.col("n_class")})
            .select("name_accepted", name, "n_sites", "specificity", "fidelity",
                    (100 * F.col("specificity") * F.col("fidelity")).alias("indicator_value")))


def indicator_taxa(cover: DataFrame, observed: DataFrame) -> DataFrame:
    """How well each taxon indicates each moisture class.

    A site counts for the one class that its records name; sites with several
    classes or none are left out.
    """
    named = (observed.where(F.col("moisture_simple").isin(MOISTURE_CLASSES))
             .groupBy("site_code").agg(F.min("moisture_simple").alias("moisture_simple"),
                                       F.max("moisture_simple").alias("_other"))
             .where("moisture_simple = _other").drop("_other"))
    return class_indicators(cover, named, "moisture_simple")


def moisture_indicator_taxa(spark: SparkSession, tables: str) -> DataFrame:
    """Taxa that indicate aquatic, hydric, mesic or xeric sites."""
    t = Tables(spark, tables)
    cover = taxon_cover(match_taxa(t.cover_observation, t.taxon))
    return indicator_taxa(cover, observed_environment(spark, tables))


def accepted_cover(spark: SparkSession, tables: str) -> DataFrame:
    """Cover of each accepted taxon at each site."""
    t = Tables(spark, tables)
    return taxon_cover(match_taxa(t.cover_observation, t.taxon))


def _ordinated(spark: SparkSession, cover: DataFrame, out: str, count: int) -> tuple[DataFrame, ordination.Ordination]:
    """Write and read back the compositions of ``cover``, and find their axes."""
    names = [r.name_accepted for r in cover.where("cover_percent > 0").select("name_accepted").distinct().collect()]
    names.sort()
    numbered = spark.createDataFrame([(name, i) for i, name in enumerate(names)], "name_accepted string, taxon int")
    path = os.path.join(out, "compositions")
    ordination.compositions(cover, numbered).write.parquet(path)
    sites = spark.read.parquet(path)
    return sites, ordination.ordinate(sites, names, count)


def write_ordination(spark: SparkSession, cover: DataFrame, out: str, count: int = AXES) -> None:
    """Ordinate the sites of a site-by-taxon cover table and write two tables.

    ``sites`` has each site's place on the axes, ``taxa`` the weight of every
    taxon on each axis with the axis' share of the variance.  Sites without any
    cover above 0 have no composition and no row.
    """
    sites, found = _ordinated(spark, cover, out, count)
    ordination.site_scores(sites, found).write.parquet(os.path.join(out, "sites"))
    rows = [(axis + 1, float(found.shares[axis]), name, float(weight))
            for axis in range(count) for name, weight in zip(found.taxa, found.axes[:, axis])]
    spark.createDataFrame(rows, "axis int, share double, name_accepted string, weight double").write.parquet(
        os.path.join(out, "taxa"))


def community_ordination(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Place every site along the four main gradients of species composition."""
    out = out or fresh_dir(spark, "ordination")
    write_ordination(spark, accepted_cover(spark, tables), out)
    return spark.read.parquet(os.path.join(out, "sites"))


def ordination_taxa(spark: SparkSession, tables: str) -> DataFrame:
    """How strongly each taxon pulls a site along each gradient."""
    out = fresh_dir(spark, "ordination")
    write_ordination(spark, accepted_cover(spark, tables), out)
    return spark.read.parquet(os.path.join(out, "taxa"))


def ordination_environment_fit(spark: SparkSession, tables: str) -> DataFrame:
    """How strongly each measured soil and water variable follows the two main axes of species composition."""
    scores = community_ordination(spark, tables)
    values = site_environment(observed_environment(spark, tables)).join(scores, "site_code")
    long = values.select("axis_1", "axis_2", F.explode(F.array(*[
        F.struct(F.lit(name).alias("variable"), F.col(name).alias("value")) for name in MEASUREMENTS])).alias("v")).select(
        "v.variable", "v.value", "axis_1", "axis_2").where("value IS NOT NULL")
    fits = ordination.axis_fit(long, "variable")
    every = spark.createDataFrame([(name,) for name in MEASUREMENTS], "variable string")
    return every.join(fits, "variable", "left").withColumn("n_sites", F.coalesce("n_sites", F.lit(0).cast("long")))


def plant_community_classification(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Give every registered or recorded site a plant community.

    Sites with cover are grouped by their composition.  A site without cover gets
    the community that sites with its soil, water and terrain mostly have, if
    those clearly point to one.  ``basis`` says which of the two
    it was, or why there is no community.  A community is named after the two
    taxa that indicate it best.
    """
    out = out or fresh_dir(spark, "communities")
    t = Tables(spark, tables)
    cover = accepted_cover(spark, tables)
    sites, found = _ordinated(spark, cover, out, CLUSTER_AXES)
    placed = ordination.site_scores(sites, found)
    grouped = os.path.join(out, "grouped")
    cluster_sites(placed, [f"axis_{i + 1}" for i in range(CLUSTER_AXES)]).write.parquet(grouped)
    classes = spark.read.parquet(grouped)
    best = Window.partitionBy("community").orderBy(F.desc("indicator_value"), "name_accepted")
    names = (class_indicators(cover, classes, "community").withColumn("_place", F.row_number().over(best)).where("_place <= 2")
             .groupBy("community").agg(F.array_join(F.sort_array(F.collect_list(F.struct("_place", "name_accepted")))
                                                    ["name_accepted"], " - ").alias("community_name")))
    every = t.site_register.select("site_code").union(t.cover_observation.select("site_code")).where(
        "site_code IS NOT NULL").distinct()
    environment = site_environment(observed_environment(spark, tables))
    assigned = classify_by_environment(SiteClasses(every, classes, environment))
    return dimension_join(assigned, names, "community").select("site_code", "community", "community_name", "basis")
