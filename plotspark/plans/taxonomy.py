"""Taxonomy jobs: resolve lichen and bryophyte taxa and assign functional groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotspark import vocabularies as V
from plotspark.operators.classify import classify_taxa
from plotspark.operators.joins import dimension_join
from plotspark.sources.csv import write_csv
from plotspark.sources.tables import Tables


def resolve_taxonomy(taxa: DataFrame, hierarchy: DataFrame,
                     categories: list[int] = V.NONVASCULAR_CATEGORIES,
                     genus_level: int = V.GENUS_LEVEL) -> DataFrame:
    """Accepted taxa below genus rank in the given categories, with genus and family.

    A taxon without a hierarchy entry is dropped; family may stay NULL.
    """
    entries = hierarchy.select("hierarchy_id", "genus_accepted", "family", "category_id")
    joined = dimension_join(taxa, entries, "hierarchy_id", "inner")
    kept = joined.where(F.col("category_id").isin(categories)
                        & F.col("level_id").isNotNull()
                        & (F.col("level_id") != F.lit(genus_level)))
    return kept.select("name_accepted", "genus_accepted", "family", "category_id", "level_id")


def taxonomy_resolve(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted lichen, moss and liverwort taxa below genus rank with their genus and family."""
    t = Tables(spark, tables)
    return resolve_taxonomy(t.taxon, t.taxon_hierarchy)


def functional_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The functional-group reference table: each resolved taxon and its group."""
    classified = classify_taxa(taxonomy_resolve(spark, tables))
    return classified.select("name_accepted", "genus_accepted", "family", "functional_group")


def write_functional_groups(spark: SparkSession, tables: str, out: str,
                            mode: str = "overwrite") -> None:
    """Write the group reference as UTF-8 CSV with a header."""
    write_csv(functional_groups(spark, tables), out, mode=mode)


def functional_group_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Classified taxa and distinct families per functional group."""
    groups = functional_groups(spark, tables)
    return (groups.groupBy("functional_group")
            .agg(F.count(F.lit(1)).alias("n_taxa"),
                 F.count_distinct("family").alias("n_families")))


def functional_group_cover(spark: SparkSession, tables: str) -> DataFrame:
    """Per site: total recorded cover and record count of each functional group.

    The group reference is bounded by the taxonomy, so it is joined as a
    size-checked broadcast and the cover records are shuffled only once, by
    the aggregation, after map-side partial sums.
    """
    cover = Tables(spark, tables).cover_observation
    groups = functional_groups(spark, tables).select("name_accepted", "functional_group")
    joined = dimension_join(cover, groups, "name_accepted", "inner")
    return (joined.groupBy("site_code", "functional_group")
            .agg(F.sum("cover_percent").alias("total_cover"),
                 F.count(F.lit(1)).alias("n_records")))
