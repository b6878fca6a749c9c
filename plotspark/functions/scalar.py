"""Scalar conversions used by the observed-environment and raster jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plotspark import vocabularies as V


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def slope_degrees(percent: Column | str) -> Column:
    """Slope angle in degrees of a percent grade."""
    return F.degrees(F.atan(_col(percent) / F.lit(100.0)))


def feet_to_metres(feet: Column | str) -> Column:
    return _col(feet) * F.lit(0.3048)


def date_from_parts(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """Calendar date of the parts; NULL if a part is NULL or the date does not exist."""
    ts = F.try_make_timestamp_ntz(years=_col(year), months=_col(month), days=_col(day),
                                  hours=F.lit(0), mins=F.lit(0), secs=F.lit(0))
    return ts.cast("date")


def parse_date(text: Column | str) -> Column:
    """The date that a text names as year, month and day; NULL when it names none that exists.

    Years have four digits.  The parts are split by ``-`` or ``/``, or run
    together as eight digits; spaces around the date are ignored.
    """
    plain = F.trim(_col(text).cast("string"))
    dashed = F.regexp_replace(plain, "^([0-9]{4})([0-9]{2})([0-9]{2})$", "$1-$2-$3")
    pattern = "^([0-9]{4})([-/])([0-9]{1,2})\\2([0-9]{1,2})$"
    return date_from_parts(*[F.nullif(F.regexp_extract(dashed, pattern, part), F.lit("")).cast("int")
                             for part in (1, 3, 4)])


def plot_site_code(plot: Column | str, prefix: str = V.INVENTORY_SITE_PREFIX) -> Column:
    """Register site code of an inventory plot number.

    Plot numbers of 2 to 5 digits give the prefix plus the number padded to 5
    digits; any other number, and NULL, give 'none'.
    """
    p = _col(plot)
    valid = (p >= 10) & (p <= 99999)
    return (F.when(valid, F.concat(F.lit(prefix), F.lpad(p.cast("string"), 5, "0")))
            .otherwise(F.lit("none")))


def tile_of_path(path: Column | str) -> Column:
    """Tile name of a tile file path: the file name without its extension."""
    return F.regexp_extract(_col(path), r"([^/]+?)(\.[^./]*)?$", 1)


def tile_folder(tile: Column | str) -> Column:
    """Folder name that holds a tile's band files: ``Grid_<tile>``."""
    return F.concat(F.lit("Grid_"), _col(tile))
