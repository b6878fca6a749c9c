"""Remove boilerplate lines: those that appear on many different sites.

How far a line spreads is estimated with one HyperLogLog sketch of its sites,
merged over all documents by aggregation.  Lines whose estimate lies within
three standard errors of the threshold are counted exactly.  A line that one site
repeats a million times is not boilerplate by this measure.

Neither is a line of an article that many sites have copied.  Near copies of a
text count as one document on one site.  So do documents that consist of
widespread lines for the most part, such as an article reprinted under a new
introduction everywhere: they count as one site for each line that they share.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plotspark.llm.common import BLANKS, let, read_corpus_table, stored
from plotspark.llm.simhash import fingerprints, link_prints

MIN_SITES = 10
SKETCH_BITS = 8


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _line_key(line: Column) -> Column:
    """A hash of the line without surrounding white space; NULL for blank lines."""
    return let(F.btrim(line, F.lit(BLANKS)), lambda trimmed: F.when(trimmed != "", F.xxhash64(trimmed)))


def _placed_lines(docs: DataFrame, site: str) -> DataFrame:
    """``document``, ``site`` (hashes), ``line``, its ``chars`` and those of all lines (``total``) for every document's lines.

    Near copies of a text share one of their sites.  A hash picks that site, so that a site which copies from all others doesn't
    stand for all of them.
    """
    found = stored(fingerprints(docs.where(F.col(site).isNotNull()).select(
        _document_key(), F.xxhash64(F.col(site).cast("string")).alias("site"),
        F.array_distinct(F.transform(_lines(F.col("text")), lambda line: F.struct(
            _line_key(line).alias("line"), F.length(F.btrim(line, F.lit(BLANKS))).alias("chars")))).alias("lines"),
        "text")), "document-lines")
    groups = stored(link_prints(found.select("print").distinct()), "copied-texts")
    sites = (found.select("print", "site").distinct().join(groups, "print")
             .groupBy("root").agg(F.min_by("site", F.xxhash64("root", "site")).alias("site")))
    total = F.aggregate("lines.chars", F.lit(0).cast("long"), lambda a, b: a + b).alias("total")
    return (found.select("document", "print", "lines").join(groups.join(sites, "root").select("print", "site"), "print")
            .select("document", "site", total, F.explode("lines").alias("line"))
            .select("document", "site", "line.*", "total").where(F.col("line").isNotNull()))


def _spread_beyond_reprints(placed: DataFrame, wide: DataFrame, min_sites: int) -> DataFrame:
    """The lines of ``wide`` that still reach ``min_sites`` if documents made up of such lines count as one site."""
    found = stored(placed.join(wide, "line", "left_semi").distinct(), "widespread-lines")
    reprints = (found.groupBy("document").agg(F.sum("chars").alias("chars"), F.first("total").alias("total"))
                .where(2 * F.col("chars") > F.col("total")).select("document", F.lit(0).cast("long").alias("one")))
    return (found.join(reprints, "document", "left").select("line", F.coalesce("one", "site").alias("site")).distinct()
            .groupBy("line").count().where(F.col("count") >= min_sites).select("line"))


def boilerplate_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``line``, the keys of lines found on at least ``min_sites`` different values of ``site``.

    Copies and reprints of a text count once.
    """
    placed = _placed_lines(docs, site)
    # Three standard errors of a sketch with 2^SKETCH_BITS registers.
    margin = 3 * 1.04 / math.sqrt(1 << SKETCH_BITS)
    low, high = min_sites * (1 - margin), min_sites * (1 + margin)
    spread = stored(placed.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg(
        "site", F.lit(SKETCH_BITS))).alias("sites")).where(F.col("sites") >= math.floor(low)), "line-spread")
    near = spread.where(F.col("sites") <= math.ceil(high)).select("line")
    exact = (placed.join(near, "line", "left_semi").select("line", "site").distinct().groupBy("line").count()
             .where(F.col("count") >= min_sites).select("line"))
    wide = stored(spread.where(F.col("sites") > math.ceil(high)).select("line").unionByName(exact), "candidate-lines")
    return stored(_spread_beyond_reprints(placed, wide, min_sites), "boilerplate")


def _removals(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """``document`` (a hash of id and text) and the ascending places of its boilerplate lines."""
    each = docs.select(_document_key(), F.posexplode(F.transform(_lines(F.col("text")), _line_key)).alias("at", "line"))
    return (each.where(F.col("line").isNotNull()).join(lines, "line", "left_semi")
            .groupBy("document").agg(F.collect_set("at").alias("removed")))


def _document_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("document")


def _with_removed(docs: DataFrame, site: str, min_sites: int) -> DataFrame:
    """``document`` (the input row as a struct) and ``removed``, the places of its boilerplate lines or NULL."""
    gone = _removals(docs, boilerplate_lines(docs, site, min_sites)).withColumnRenamed("document", "key")
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document"),
                       _document_key().alias("key"))
    return rows.join(gone, "key", "left").select("document", "removed")


def _without(text: Column, removed: Column) -> Column:
    """The text without the lines at the given places."""
    return F.when(removed.isNull(), text).otherwise(let(_lines(text), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed), lambda i: lines[i]), "\n")))


def remove_boilerplate_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``.

    All rows and columns stay; a text may become empty.  Lines are compared
    without surrounding white space, and blank lines always stay.  Documents
    without a site don't count towards a line's spread, but are cleaned too;
    NULL texts stay NULL.
    """
    found = _with_removed(docs, site, min_sites)
    text = _without(F.col("document.text"), F.col("removed"))
    changed = found.withColumn("document", F.col("document").withField("text", text))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("document", F.when(F.col("removed").isNull(), F.col("document")).otherwise(
            F.col("document").withField("n_chars", F.length("document.text").cast(docs.schema["n_chars"].dataType))))
    return changed.select("document.*")


def documents_without_boilerplate(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's text without boilerplate lines, and how many lines went."""
    found = _with_removed(read_corpus_table(spark, tables, "documents"), "source", MIN_SITES)
    return found.select("document.doc_id", F.coalesce(_without(F.col("document.text"), F.col("removed")), F.lit("")).alias("text"),
                        F.size(_lines(F.col("document.text"))).alias("n_lines"),
                        F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"))
