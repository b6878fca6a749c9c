"""Survey tables from the survey's relational database over JDBC.

Reads are split by a numeric key into ``partitions`` ranges so executors
fetch in parallel; filters and column lists are pushed to the database by
Spark's JDBC source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc(spark: SparkSession, url: str, table_or_query: str, options: dict | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int = 8) -> DataFrame:
    """Read a table (or a parenthesised query with an alias) through Spark's JDBC source."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table_or_query)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(partitions)))
    return reader.load()


# Survey tables read for the environment and taxonomy jobs, with their keys.
SURVEY_TABLES = {
    "env_observation": "environment_id",
    "env_lookup": "lookup_id",
    "site_register": None,
    "taxon": "hierarchy_id",
    "taxon_hierarchy": "hierarchy_id",
    "cover_observation": None,
}
