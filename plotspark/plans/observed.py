"""Observed-environment jobs: inventory plot summaries, recodes and the harmonised table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotspark import vocabularies as V
from plotspark.functions import (
    feet_to_metres,
    plot_site_code as site_code_of_plot,
    shape_from_landform,
    shape_from_position,
    simplify_moisture,
)
from plotspark.operators import environment as env
from plotspark.operators import plot_summaries as ps
from plotspark.schemas import OBSERVED, OBSERVED_COLUMNS
from plotspark.sources.csv import read_csv, write_csv
from plotspark.sources.tables import Tables
from plotspark.session import fresh_dir


def plot_site_code(spark: SparkSession, tables: str) -> DataFrame:
    """Register site code of every distinct inventory plot number."""
    plots = Tables(spark, tables).inventory_plot.select("plot").distinct()
    return plots.select("plot", site_code_of_plot("plot").alias("site_code"))


def visit_day_of_year(spark: SparkSession, tables: str) -> DataFrame:
    """Each inventory visit's calendar date and day of year; NULL for impossible dates."""
    visits = env.visit_dates(Tables(spark, tables).inventory_plot)
    return visits.select("plot", "year", "visit_date", F.col("day_of_year").alias("day"))


def plot_elevation_metres(spark: SparkSession, tables: str) -> DataFrame:
    """Each inventory visit's recorded elevation in metres."""
    plots = Tables(spark, tables).inventory_plot
    return plots.select("plot", "year", feet_to_metres("elevation_fuzzed").alias("elevation_m"))


def terrain_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per inventory plot: mean slope in degrees and mean aspect of complete subplots."""
    return ps.summarize_terrain(Tables(spark, tables).inventory_subplot)


def moisture_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per inventory plot: mean moisture score of its conditions and the moisture class."""
    return ps.summarize_moisture(Tables(spark, tables).inventory_condition)


def soil_ph_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per inventory plot: mean laboratory soil pH."""
    return ps.summarize_ph(Tables(spark, tables).inventory_soil_lab)


def soil_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per inventory plot: mean organic-layer depth and mean frost depth."""
    return ps.summarize_soils(Tables(spark, tables).inventory_soil_sample)


def slope_shape_from_position(spark: SparkSession, tables: str) -> DataFrame:
    """Slope shape of each distinct topographic position code, with its row count."""
    plots = Tables(spark, tables).inventory_plot
    counts = plots.groupBy("topographic_position").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("topographic_position",
                         shape_from_position("topographic_position").alias("slope_shape"),
                         "n_rows")


def _vocabulary_rows(spark: SparkSession, tables: str, kind: str) -> DataFrame:
    lookup = Tables(spark, tables).env_lookup
    return lookup.where(F.col("lookup") == F.lit(kind)).select("lookup_id", "label")


def slope_shape_from_landform(spark: SparkSession, tables: str) -> DataFrame:
    """Slope shape of each survey macrotopography label."""
    rows = _vocabulary_rows(spark, tables, "macrotopography")
    return rows.withColumn("slope_shape", shape_from_landform("label"))


def moisture_simplified(spark: SparkSession, tables: str) -> DataFrame:
    """Simplified moisture class of each survey moisture regime label."""
    rows = _vocabulary_rows(spark, tables, "moisture")
    return rows.withColumn("moisture_simple", simplify_moisture("label"))


def plot_child_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Every inventory visit with its four plot-level child summaries; no sentinel filled."""
    t = Tables(spark, tables)
    joined = ps.attach_plot_summaries(
        t.inventory_plot.select("plot", "year"), t.inventory_subplot, t.inventory_condition,
        t.inventory_soil_sample, t.inventory_soil_lab)
    return joined.select("plot", "year", "slope_obs", "aspect_obs", "moisture_simple",
                         "depth_moss_duff", "depth_restrictive_layer", "soil_ph_10")


def observed_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Inventory plots harmonised into the 17-column observed-environment table."""
    t = Tables(spark, tables)
    return env.harmonise_inventory(t.inventory_plot, t.inventory_condition,
                                   t.inventory_soil_sample, t.inventory_soil_lab,
                                   t.site_register)


def observed_survey(spark: SparkSession, tables: str) -> DataFrame:
    """Survey environment records harmonised into the 17-column observed-environment table."""
    t = Tables(spark, tables)
    return env.harmonise_survey(t.env_observation, t.env_lookup, t.site_register)


def observed_environment(spark: SparkSession, tables: str) -> DataFrame:
    """Both surveys in one observed-environment table (bag union by column name)."""
    return observed_inventory(spark, tables).unionByName(observed_survey(spark, tables))


def write_observed_environment(spark: SparkSession, tables: str, out: str,
                               mode: str = "overwrite") -> None:
    """Write the observed-environment table as one UTF-8 CSV table with a header, NULL as NA."""
    write_csv(observed_environment(spark, tables), out, mode=mode)


def survey_environment_denormalize(spark: SparkSession, tables: str) -> DataFrame:
    """Every survey environment record with the vocabulary label of each lookup id."""
    t = Tables(spark, tables)
    labelled = env.denormalize_environment(t.env_observation, t.env_lookup)
    return labelled.select("environment_id", "site_code", "env_observe_date",
                           "project", "macrotopography", "moisture", "restrictive_type",
                           "physiography", "drainage", "disturbance")


def observed_missing_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per project and observed column: rows, NULL values and -999 sentinels.

    One aggregation pass computes every count; the result is then unpivoted
    to one row per (project, column).
    """
    observed = observed_environment(spark, tables)
    profiled = [f for f in OBSERVED.fields if f.name not in ("site_code", "project")]
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for f in profiled:
        c = F.col(f.name)
        sentinel = F.lit(V.MISSING_TEXT) if f.dataType.typeName() == "string" else F.lit(V.MISSING)
        aggs.append(F.count_if(c.isNull()).alias(f"null__{f.name}"))
        aggs.append(F.count_if(F.coalesce(c == sentinel, F.lit(False))).alias(f"sent__{f.name}"))
    wide = observed.groupBy("project").agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"),
                 F.col(f"null__{f.name}").alias("n_null"),
                 F.col(f"sent__{f.name}").alias("n_sentinel"))
        for f in profiled])
    long = wide.select("project", "n_rows", F.inline(entries))
    return long.select("project", "column_name", "n_rows", "n_null", "n_sentinel")


def export_roundtrip(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write the observed-environment table as CSV and read it back with its declared types.

    The files go to ``out``, or to a fresh folder under the shared work
    folder; the returned rows are those read back from the files.
    """
    target = out or fresh_dir(spark, "observed-environment-csv")
    write_observed_environment(spark, tables, target)
    return read_csv(spark, target, OBSERVED).select(*OBSERVED_COLUMNS)


def write_observed_inventory(spark: SparkSession, tables: str, out: str,
                             mode: str = "overwrite") -> None:
    """Write the harmonised inventory rows as UTF-8 CSV with a header, NULL as NA."""
    write_csv(observed_inventory(spark, tables), out, mode=mode)


def write_observed_survey(spark: SparkSession, tables: str, out: str,
                          mode: str = "overwrite") -> None:
    """Write the harmonised survey rows as UTF-8 CSV with a header, NULL as NA."""
    write_csv(observed_survey(spark, tables), out, mode=mode)
