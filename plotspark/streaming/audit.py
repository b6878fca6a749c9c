"""Maintain the missing-site lists while register, survey, cover and raster rows keep arriving.

Every input table has a folder of arriving files: rows of the table with
``delta``, 1 for a row that appears and -1 for a row withdrawn.  All are landed
as they are.  A code is missing from a product while the register holds it and
the product has no row for it, so it leaves a list as soon as such a row arrives
and returns if the row is withdrawn.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plotspark.functions import plot_site_code
from plotspark.plans.mapped import mapped_site_codes
from plotspark.plans.quality import missing_from_products
from plotspark.schemas import INPUT_SCHEMAS, REGISTER_COLUMNS
from plotspark.streaming.landing import land, landed

# Child tables of a plot and the vocabulary don't decide whether a site has a row.
INPUTS = ["site_register", "inventory_plot", "env_observation", "cover_observation", "raster_cells"]


def _schema(table: str) -> T.StructType:
    return T.StructType(INPUT_SCHEMAS[table].fields + [T.StructField("delta", T.IntegerType())])


def run_coverage_stream(spark: SparkSession, sources: dict[str, str], root: str) -> None:
    """Take in every file that has arrived in the source folders, one per input table, and stop (restartable)."""
    for table, source in sources.items():
        land(spark, source, _schema(table), os.path.join(root, table))


def current_rows(spark: SparkSession, table: str, root: str) -> DataFrame:
    """Rows of an input table that have arrived and not been withdrawn."""
    rows = landed(spark, _schema(table), os.path.join(root, table))
    if rows.where("delta < 0").isEmpty():
        return rows.where("delta > 0").drop("delta")
    # Equal rows are counted in one read; each withdrawal takes back one of them.
    columns = rows.drop("delta").columns
    left = rows.where("delta <> 0").groupBy(*columns).agg(F.sum(F.signum("delta")).cast("int").alias("_left")).where("_left > 0")
    return left.withColumn("_left", F.explode(F.sequence(F.lit(1), "_left"))).drop("_left")


def missing_lists(spark: SparkSession, root: str) -> DataFrame:
    """(product, site_code) for every registered code that a product currently lacks."""
    register, plots, records, cover, raster = (current_rows(spark, table, root) for table in INPUTS)
    observed = plots.select(plot_site_code("plot").alias("site_code")).union(records.select("site_code"))
    # A product's rows carry a registered site, and a missing code names none.
    return missing_from_products(register, {
        "observed": observed.where(F.col("site_code").isNotNull()),
        "cover": cover.select("site_code"),
        "mapped": mapped_site_codes(register.select(*REGISTER_COLUMNS), raster)})
