"""Vocabulary recodes as map lookups.

A recode is a literal ``MAP`` built once per query; ``try_element_at`` looks
the value up in generated code and yields NULL for an unlisted or NULL key,
which ``coalesce`` turns into the recode's default.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from plotspark import vocabularies as V
from plotspark.operators.sqltext import literal, map_literal, quote


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recode_sql(value_sql: str, mapping: Mapping, default=None) -> str:
    """SQL text of ``recode`` for a SQL value expression."""
    found = f"try_element_at({map_literal(dict(mapping))}, {value_sql})"
    return found if default is None else f"coalesce({found}, {literal(default)})"


def recode(value: Column | str, mapping: Mapping, default=None) -> Column:
    """Look ``value`` up in ``mapping``; unlisted or NULL values give ``default``.

    The map is one SQL literal, so building the expression is a single call
    whatever the vocabulary size.
    """
    if isinstance(value, str):
        return F.expr(recode_sql(quote(value), mapping, default))
    found = F.try_element_at(F.expr(map_literal(dict(mapping))), value)
    return found if default is None else F.coalesce(found, F.lit(default))


def moisture_score(physiographic_class: Column | str,
                   mapping: Mapping[int, int] = V.PHYSIOGRAPHIC_MOISTURE_SCORE) -> Column:
    """Moisture score (10 dry, 20 intermediate, 30 wet) of a physiographic class; NULL if unscored."""
    return recode(physiographic_class, mapping)


def moisture_class(score: Column | str) -> Column:
    """Moisture class of a mean score: below 15 xeric, below 25 mesic, else hydric; '-999' if missing."""
    s = _col(score)
    return (F.when(s < 15, "xeric").when(s < 25, "mesic").when(s >= 25, "hydric")
            .otherwise(F.lit(V.MISSING_TEXT)))


def shape_from_position(code: Column | str,
                        mapping: Mapping[int, str] = V.TOPOGRAPHIC_POSITION_SHAPE) -> Column:
    """Slope shape of an inventory topographic position code; '-999' otherwise."""
    return recode(code, mapping, V.MISSING_TEXT)


def shape_from_landform(label: Column | str,
                        mapping: Mapping[str, str] = V.MACROTOPOGRAPHY_SHAPE) -> Column:
    """Slope shape of a survey macrotopography label, matched exactly; '-999' otherwise."""
    return recode(label, mapping, V.MISSING_TEXT)


def simplify_moisture(label: Column | str,
                      mapping: Mapping[str, str] = V.MOISTURE_REGIME_CLASS) -> Column:
    """Simplified moisture class of a survey moisture regime, matched exactly; '-999' otherwise."""
    return recode(label, mapping, V.MISSING_TEXT)


def footprint_radius(plot_dimensions: Column | str,
                     mapping: Mapping[str, int] = V.FOOTPRINT_RADIUS_M) -> Column:
    """Footprint radius in metres of a plot size label; 0 for any other label."""
    return recode(plot_dimensions, mapping, 0).cast("int")
