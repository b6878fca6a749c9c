"""Keep the survey part of the observed-environment table current as records arrive.

Environment records arrive as Parquet files in ``batch=<n>`` folders; a later
batch may repeat an ``environment_id`` with corrected values.  All versions are
kept, and the latest of each record is picked when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plotspark.operators.environment import harmonise_survey
from plotspark.schemas import ENV_OBSERVATION
from plotspark.streaming.landing import land, landed

RECORD_SCHEMA = T.StructType(ENV_OBSERVATION.fields + [T.StructField("batch", T.IntegerType())])


def run_survey_upserts(spark: SparkSession, source: str, root: str, files_per_batch: int = 1) -> None:
    """Take in every record file that has arrived under ``source`` and stop (restartable)."""
    land(spark, source, RECORD_SCHEMA, root, files_per_batch)


def current_records(spark: SparkSession, root: str) -> DataFrame:
    """The version of each record that came with the latest batch."""
    rows = landed(spark, RECORD_SCHEMA, root)
    latest = F.max_by(F.struct(*[c for c in ENV_OBSERVATION.fieldNames() if c != "environment_id"]), "batch")
    return rows.groupBy("environment_id").agg(latest.alias("record")).select("environment_id", "record.*")


def stored_observed_survey(spark: SparkSession, root: str, lookup: DataFrame,
                           sites: DataFrame) -> DataFrame:
    """The harmonised survey rows of the latest version of every record."""
    return harmonise_survey(current_records(spark, root), lookup, sites)
