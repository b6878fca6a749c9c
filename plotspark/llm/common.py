"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plotspark.session import fresh_dir
from plotspark.sources.tables import table_path

# The white space that separates words: space, tab, line feed, vertical tab, form feed, return.
BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = "[ \\t-\\r]+"


def read_corpus_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Table ``name`` of a tables folder as stored."""
    return spark.read.parquet(table_path(tables, name))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the cluster's shared work folder and read it back.

    Cuts the lineage, so a lost executor only repeats the work after this
    point, and lets several later steps share one computation.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    # Spark deletes shuffle files once the plan that made them is collected; don't wait for a full heap.
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, also when lambdas use it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text, split at runs of white space; none for NULL or blank texts."""
    return let(F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS)), lambda t: F.when(
        t == "", F.array().cast("array<string>")).otherwise(F.split(t, BLANK_RUN, -1)))


def with_text(docs: DataFrame, new: Column) -> DataFrame:
    """``docs`` with ``text`` replaced; ``n_chars``, where present, follows texts that change."""
    if "n_chars" not in docs.columns:
        return docs.withColumn("text", new)
    both = docs.withColumn("text", F.struct(F.col("text").alias("old"), new.alias("new")))
    changed = ~F.col("text.old").eqNullSafe(F.col("text.new"))
    n_chars = F.when(changed, F.length("text.new")).otherwise(F.col("n_chars"))
    return (both.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
            .withColumn("text", F.col("text.new")))
