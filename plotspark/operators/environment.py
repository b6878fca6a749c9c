"""Harmonise the inventory and survey environment records into one table layout.

Both surveys end in the same 17 columns (``schemas.OBSERVED``).  Missing
values follow each survey's long-standing rules: numeric sentinels of -999
and the string '-999' where the product has always carried them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotspark import vocabularies as V
from plotspark.functions import (
    date_from_parts,
    plot_site_code,
    shape_from_position,
)
from plotspark.operators.joins import attach_sites, dimension_join
from plotspark.operators.plot_summaries import summarize_moisture, summarize_ph, summarize_soils
from plotspark.functions.recode import recode_sql
from plotspark.operators.sqltext import literal, quote, select_sql
from plotspark.schemas import ENV_LOOKUP_KINDS, OBSERVED

REGISTER_FIELDS = ["project", "latitude", "longitude", "datum", "plot_dimensions"]


def conform(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Select and cast the 17 observed columns in the layout order, after the columns to ``keep``."""
    return select_sql(df, [(c, quote(c)) for c in keep] + [(f.name, f"CAST({quote(f.name)} AS {f.dataType.simpleString()})")
                           for f in OBSERVED.fields])


def visit_dates(plots: DataFrame) -> DataFrame:
    """Inventory visits with their calendar date and 1-based day of year."""
    visit = date_from_parts("year", "month", "day")
    return plots.withColumn("visit_date", visit).withColumn("day_of_year", F.dayofyear("visit_date"))


def harmonise_inventory(plots: DataFrame, conditions: DataFrame, samples: DataFrame,
                        lab: DataFrame, sites: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Inventory plot visits in the observed layout, one row per visit and register row.

    Child tables are summarised per plot first; the summaries pool all visits
    of a plot.  Plots without a valid or registered code drop out.  ``keep``
    names plot columns to put before the layout's own.
    """
    moisture = summarize_moisture(conditions).select("plot", "moisture_simple")
    soils = summarize_soils(samples).withColumn("restrictive_type", F.lit("frost"))
    ph = summarize_ph(lab)
    visits = (visit_dates(plots)
              .select("plot", "year", F.col("day_of_year").alias("day"),
                      shape_from_position("topographic_position").alias("slope_shape"),
                      plot_site_code("plot").alias("site_code"))
              .where(F.col("site_code") != F.lit("none")))
    joined = attach_sites(visits, sites, REGISTER_FIELDS)
    for summary in (moisture, soils, ph):
        joined = joined.join(summary, "plot", "left")
    missing = repr(float(V.MISSING))
    text = literal(V.MISSING_TEXT)
    out = select_sql(joined, [
        *[(c, quote(c)) for c in keep],
        ("site_code", "site_code"), ("project", "project"), ("year", "year"), ("day", "day"),
        *[(c, c) for c in REGISTER_FIELDS[1:]],
        ("slope_shape", "slope_shape"), ("moisture_simple", "moisture_simple"),
        ("depth_moss_duff", f"coalesce(depth_moss_duff, {missing})"),
        ("depth_restrictive_layer", f"coalesce(depth_restrictive_layer, {missing})"),
        ("restrictive_type", f"coalesce(restrictive_type, {text})"),
        ("soil_ph_10", f"coalesce(soil_ph_10, {missing})"),
        ("soil_ph_30", missing), ("water_ph", missing), ("homogenous", "1"),
    ])
    return conform(out, keep)


def vocabulary(lookup: DataFrame, kind: str, name: str | None = None) -> DataFrame:
    """The (id, label) pairs of one vocabulary kind, one row per id."""
    name = name or kind
    id_col = f"{name}_id" if kind != "project" else "project_id"
    return (lookup.where(f"lookup = {literal(kind)}")
            .selectExpr(f"lookup_id AS {id_col}", f"label AS {name}")
            .dropDuplicates([id_col]))


def denormalize_environment(records: DataFrame, lookup: DataFrame,
                            kinds: list[str] = ENV_LOOKUP_KINDS) -> DataFrame:
    """Survey environment records with the vocabulary label of each lookup id.

    Every record is kept; a NULL or dangling id gives a NULL label.  The
    vocabulary is small and fixed, so each lookup is a size-checked
    broadcast join and the records are never shuffled for it.
    """
    out = records
    for kind in kinds:
        id_col = "project_id" if kind == "project" else f"{kind}_id"
        out = dimension_join(out, vocabulary(lookup, kind), id_col, "left")
    return out


def harmonise_survey(records: DataFrame, lookup: DataFrame, sites: DataFrame,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Survey environment records in the observed layout, one row per record and register row.

    ``project`` comes from the survey's own vocabulary, not the register.
    ``keep`` names record columns to put before the layout's own.
    """
    labelled = denormalize_environment(
        records, lookup, ["project", "macrotopography", "moisture", "restrictive_type"])
    joined = attach_sites(labelled.drop("project_id"), sites, REGISTER_FIELDS[1:])
    missing = repr(float(V.MISSING))

    def filled(c: str) -> tuple[str, str]:
        return (c, f"coalesce({c}, {missing})")

    out = select_sql(joined, [
        *[(c, quote(c)) for c in keep],
        ("site_code", "site_code"), ("project", "project"),
        ("year", "year(env_observe_date)"), ("day", "dayofyear(env_observe_date)"),
        *[(c, c) for c in REGISTER_FIELDS[1:]],
        ("slope_shape", recode_sql("macrotopography", V.MACROTOPOGRAPHY_SHAPE, V.MISSING_TEXT)),
        ("moisture_simple", recode_sql("moisture", V.MOISTURE_REGIME_CLASS, V.MISSING_TEXT)),
        filled("depth_moss_duff"), filled("depth_restrictive_layer"),
        ("restrictive_type", f"coalesce(restrictive_type, {literal(V.MISSING_TEXT)})"),
        filled("soil_ph_10"), filled("soil_ph_30"), filled("water_ph"),
        ("homogenous", "CAST(homogenous AS INT)"),
    ])
    return conform(out, keep)
