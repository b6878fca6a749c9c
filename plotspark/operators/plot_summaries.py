"""Per-plot summaries of the inventory child tables.

Each summary reduces one child table to one row per plot before anything is
joined, so the join that follows is one-to-one on ``plot`` and the child
tables are shuffled once, already partially aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotspark.functions import moisture_class, moisture_score, slope_degrees
from plotspark.operators.aggregates import strict_avg


def summarize_terrain(subplots: DataFrame) -> DataFrame:
    """Per plot: mean slope angle in degrees and arithmetic mean aspect of complete subplots.

    Aspect is averaged as a plain number (350 and 10 give 180), as the
    observed product has always done.
    """
    return (subplots
            .where(F.col("slope_percent").isNotNull() & F.col("aspect").isNotNull())
            .groupBy("plot")
            .agg(F.avg(slope_degrees("slope_percent")).alias("slope_obs"),
                 F.avg("aspect").alias("aspect_obs"),
                 F.count(F.lit(1)).alias("n_subplots")))


def summarize_moisture(conditions: DataFrame) -> DataFrame:
    """Per plot: mean moisture score of scored conditions and its moisture class."""
    scored = (conditions
              .where(F.col("condition").isNotNull() & F.col("physiographic_class").isNotNull())
              .select("plot", moisture_score("physiographic_class").alias("score"))
              .where(F.col("score").isNotNull()))
    return (scored.groupBy("plot")
            .agg(F.avg("score").alias("moisture_score"))
            .withColumn("moisture_simple", moisture_class("moisture_score")))


def summarize_ph(lab: DataFrame) -> DataFrame:
    """Per plot: mean laboratory pH of complete lab rows, reported as the 10 cm pH."""
    return (lab.where(F.col("subplot").isNotNull() & F.col("soil_ph").isNotNull())
            .groupBy("plot")
            .agg(F.avg("soil_ph").alias("soil_ph_10")))


def soil_layers(samples: DataFrame) -> DataFrame:
    """Per sample: frost depth and total organic depth.

    Frost, litter-moss and litter are four-way cardinal means (NULL if any
    reading is); duff is the identifiable organic thickness, else the lower
    humus thickness; organic depth sums the five layers, a missing layer
    counting zero.
    """
    def mean4(prefix: str) -> str:
        return "(" + " + ".join(f"{prefix}_{d}" for d in "nesw") + ") / 4.0"

    layers = [mean4("litter_moss"), mean4("litter"), "moss_depth", "dead_moss_depth",
              "coalesce(duff_depth, duff_thickness)"]
    organic = " + ".join(f"coalesce({layer}, 0.0)" for layer in layers)
    return samples.selectExpr("plot", f"{mean4('frost_depth')} AS frost", f"{organic} AS organic")


def summarize_soils(samples: DataFrame) -> DataFrame:
    """Per plot: mean organic depth and mean frost depth.

    One sample without a complete frost reading removes the plot's whole
    soil summary.
    """
    return (soil_layers(samples)
            .groupBy("plot")
            .agg(F.avg("organic").alias("depth_moss_duff"),
                 strict_avg("frost").alias("depth_restrictive_layer"))
            .where(F.col("depth_restrictive_layer").isNotNull()))


def attach_plot_summaries(plots: DataFrame, subplots: DataFrame, conditions: DataFrame,
                          samples: DataFrame, lab: DataFrame) -> DataFrame:
    """Every plot visit with the four plot-level summaries left-attached on ``plot``.

    Summaries pool all visits of a plot, so repeat visits get the same values.
    """
    terrain = summarize_terrain(subplots).select("plot", "slope_obs", "aspect_obs")
    moisture = summarize_moisture(conditions).select("plot", "moisture_simple")
    soils = summarize_soils(samples)
    ph = summarize_ph(lab)
    out = plots
    for summary in (terrain, moisture, soils, ph):
        out = out.join(summary, "plot", "left")
    return out
