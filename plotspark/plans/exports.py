"""Jobs that write a product and return its rows as read back from the files.

Each takes an output folder, or makes a new one in the shared work folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotspark.functions.geometry import CLARKE_1866_TO_GRS80
from plotspark.functions.scalar import parse_date
from plotspark.operators import environment as env
from plotspark.operators import spatial as sp
from plotspark.operators.ordering import add_row_index
from plotspark.plans import observed, quality, sites, taxonomy
from plotspark.schemas import OBSERVED, OBSERVED_COLUMNS, REGISTER_COLUMNS, SITE_REGISTER
from plotspark.session import fresh_dir
from plotspark.sources.csv import read_csv, write_csv
from plotspark.sources.tables import Tables


def observed_inventory(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write the harmonised inventory plots as CSV."""
    out = out or fresh_dir(spark, "observed-inventory")
    observed.write_observed_inventory(spark, tables, out)
    return read_csv(spark, out, OBSERVED)


def observed_survey(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write the harmonised survey records as CSV."""
    out = out or fresh_dir(spark, "observed-survey")
    observed.write_observed_survey(spark, tables, out)
    return read_csv(spark, out, OBSERVED)


def observed_ordered(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write the observed-environment table as CSV in a fixed order, each row with its line number.

    Inventory rows come first, by plot and year, then survey rows by record;
    rows of repeated register codes follow the order of the register's columns.
    """
    out = out or fresh_dir(spark, "observed-ordered")
    t = Tables(spark, tables)
    plots = env.harmonise_inventory(t.inventory_plot, t.inventory_condition, t.inventory_soil_sample,
                                    t.inventory_soil_lab, t.site_register, keep=("plot",))
    records = env.harmonise_survey(t.env_observation, t.env_lookup, t.site_register, keep=("environment_id",))
    both = (plots.withColumnRenamed("plot", "number").withColumn("survey", F.lit(0))
            .unionByName(records.withColumnRenamed("environment_id", "number").withColumn("survey", F.lit(1))))
    order = ["survey", "number", "year", "project", "latitude", "longitude", "datum", "plot_dimensions"]
    lines = add_row_index(both, order, "line").select("line", *OBSERVED_COLUMNS)
    write_csv(lines, out)
    return read_csv(spark, out, lines.schema)


def site_register(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write usable register rows and, with their issue, the rows set aside."""
    out = out or fresh_dir(spark, "site-register")
    usable, aside = os.path.join(out, "register"), os.path.join(out, "quarantine")
    sites.write_site_register(spark, tables, usable, aside)
    flagged = spark.read.parquet(aside)
    return spark.read.schema(SITE_REGISTER).parquet(usable).unionByName(flagged, allowMissingColumns=True)


def project_sites(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write the register rows with their projected coordinates."""
    out = out or fresh_dir(spark, "projected-sites")
    sites.write_project_sites(spark, tables, out)
    return spark.read.parquet(out)


def projected_site_table(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write the register with ``POINT_X`` and ``POINT_Y``, old-datum coordinates moved to NAD83 first."""
    out = out or fresh_dir(spark, "site-points")
    register = Tables(spark, tables).site_register.select(*REGISTER_COLUMNS).where(
        "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
    lat, lon = CLARKE_1866_TO_GRS80.apply_sql("latitude", "longitude")
    moved = register.withColumns({
        "latitude": F.expr(f"CASE WHEN datum = 'NAD27' THEN {lat} ELSE latitude END"),
        "longitude": F.expr(f"CASE WHEN datum = 'NAD27' THEN {lon} ELSE longitude END")})
    # Stored in between: merged into one, the two steps' formulas are too long for generated code.
    shifted = fresh_dir(spark, "shifted-sites")
    moved.write.parquet(shifted)
    sp.add_xy(sp.project_sites(spark.read.parquet(shifted))).select(
        "site_code", "project", "datum", "plot_dimensions", "POINT_X", "POINT_Y").write.parquet(out)
    return spark.read.parquet(out)


def functional_groups(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write the functional-group reference as CSV."""
    out = out or fresh_dir(spark, "functional-groups")
    taxonomy.write_functional_groups(spark, tables, out)
    return read_csv(spark, out, taxonomy.functional_groups(spark, tables).schema)


def coverage_audit(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write the list of missing sites of each product."""
    out = out or fresh_dir(spark, "coverage-audit")
    quality.write_coverage_audit(spark, tables, out)
    return spark.read.schema("site_code string, product string").parquet(out).select("product", "site_code")


def load_dated_records(records: DataFrame, out: str | None = None) -> DataFrame:
    """Survey records whose ``date_text`` is read as a date; unreadable ones also go to a quarantine table."""
    spark = records.sparkSession
    out = out or fresh_dir(spark, "unreadable-dates")
    dated = records.select("environment_id", "site_code", "date_text",
                           parse_date("date_text").alias("env_observe_date"))
    dated.where("date_text IS NOT NULL AND env_observe_date IS NULL").write.parquet(out)
    return dated.withColumns({"year": F.year("env_observe_date"), "day": F.dayofyear("env_observe_date")})
