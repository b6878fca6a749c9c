"""Groups of sites with a similar composition, and the group that a site's environment suggests."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Numbers of groups to choose from.
GROUPS = (2, 3, 4, 5, 6, 8, 10, 12)
MEASUREMENTS = ["depth_moss_duff", "depth_restrictive_layer", "soil_ph_10", "soil_ph_30", "water_ph"]
# Site labels in an order that lets a tree split them with one threshold.
MOISTURE = ["aquatic", "hydric", "mesic", "xeric"]
SLOPE_SHAPES = ["concave", "flat", "convex"]
ABSENT = -1.0
# Share of a forest's vote that settles a site's community.
AGREEMENT = 0.7


def cluster_sites(scores: DataFrame, axes: list[str], groups: tuple[int, ...] = GROUPS, seed: int = 1) -> DataFrame:
    """``site_code`` and ``community``, numbered from 1 by falling size.

    Sites are grouped by k-means on ``axes``.  The number of groups is the one
    whose groups lie furthest apart for their width (the silhouette).  Fewer
    than three different places make one group.
    """
    points = VectorAssembler(inputCols=axes, outputCol="place").transform(scores).select("site_code", "place").cache()
    different = points.select("place").distinct().limit(groups[-1] + 1).count()
    best, grouped = None, points.select("site_code", F.lit(0).alias("_group"))
    for k in groups:
        if k >= different:
            break
        found = KMeans(featuresCol="place", predictionCol="_group", k=k, seed=seed).fit(points).transform(points)
        width = ClusteringEvaluator(featuresCol="place", predictionCol="_group").evaluate(found)
        if best is None or width > best:
            best, grouped = width, found
    sizes = grouped.groupBy("_group").agg(F.count(F.lit(1)).alias("_n"), F.min("site_code").alias("_first"))
    # At most as many rows as there are groups.
    numbered = sizes.select("_group", F.row_number().over(Window.orderBy(F.desc("_n"), "_first")).alias("community"))
    return grouped.join(numbered, "_group").select("site_code", "community")


def site_environment(observed: DataFrame) -> DataFrame:
    """Mean of every measurement per site, without NULL, -999 and non-finite values, and the site's moisture and slope shape."""
    known = [F.avg(F.when((F.col(c) != -999) & (F.abs(c) < float("inf")), F.col(c))).alias(c) for c in MEASUREMENTS]
    return observed.where("site_code IS NOT NULL").groupBy("site_code").agg(
        *known, F.min("moisture_simple").alias("moisture_simple"), F.min("slope_shape").alias("slope_shape"))


@dataclass
class SiteClasses:
    """All sites, the communities known from cover, and the sites' environment."""

    sites: DataFrame
    known: DataFrame
    environment: DataFrame


def classify_by_environment(data: SiteClasses, seed: int = 1) -> DataFrame:
    """``site_code``, ``community`` and ``basis`` of every site.

    A forest of decision trees learns from the sites with a known community
    which environment each of them prefers, and decides for the others where
    its vote is clear.  Missing measurements are a value of their own.
    """
    def placed(column: str, labels: list[str]) -> F.Column:
        return F.coalesce(F.array_position(F.array(*map(F.lit, labels)), F.col(column)), F.lit(0)).cast("double")

    features = {**{c: F.coalesce(c, F.lit(ABSENT)) for c in MEASUREMENTS},
                "moisture": placed("moisture_simple", MOISTURE), "slope": placed("slope_shape", SLOPE_SHAPES)}
    measured = F.coalesce(*MEASUREMENTS).isNotNull() | (placed("moisture_simple", MOISTURE) + placed("slope_shape", SLOPE_SHAPES) > 0)
    described = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        data.environment.where(measured).select("site_code", *[v.alias(n) for n, v in features.items()])).select(
        "site_code", "features")
    examples = described.join(data.known, "site_code").cache()
    sites = data.sites.join(data.known, "site_code", "left")
    if examples.select("community").distinct().count() < 2:
        guessed = described.select("site_code", F.lit(None).cast("int").alias("_guess"))
    else:
        forest = RandomForestClassifier(labelCol="community", numTrees=50, seed=seed).fit(examples)
        share = F.array_max(vector_to_array("probability"))
        guessed = forest.transform(described).select("site_code", F.when(share >= AGREEMENT, F.col("prediction")).cast("int").alias("_guess"))
    guessed = guessed.withColumn("_described", F.lit(True))
    basis = (F.when(F.col("community").isNotNull(), "composition").when(F.col("_guess").isNotNull(), "environment")
             .when(F.col("_described"), "none: environment fits several communities")
             .otherwise("none: neither cover nor environment recorded"))
    return sites.join(guessed, "site_code", "left").select(
        "site_code", F.coalesce("community", "_guess").alias("community"), basis.alias("basis"))
