"""Turn the ``documents`` table into packed training sequences.

Each stage takes the Spark session, the documents that the stage before it kept
and the tables folder.  ``run`` writes every stage's result to the shared work
folder and hands it to the next, so that a lost executor never costs more than
the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plotspark.llm import packing, personal_data, quality_rules, simhash, site_lines
from plotspark.llm.common import read_corpus_table, stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Reject documents that fail the quality rules."""
    return quality_rules.keep_good_documents(docs, read_corpus_table(spark, tables, "labels"))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take lines that spread over many sites out of the texts."""
    return site_lines.remove_boilerplate_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def redact(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal_data.redact_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tokenise the texts and place them in sequences of fixed length."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("boilerplate lines", drop_boilerplate_lines),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages in order over the whole ``documents`` table."""
    docs = read_corpus_table(spark, tables, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables)
