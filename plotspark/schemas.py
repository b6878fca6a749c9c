"""Declared schemas of the input tables and of the observed-environment product.

Every reader applies these schemas instead of inferring types, so a
mis-typed file fails loudly rather than changing results downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

from plotspark import vocabularies as V

_S, _D, _L, _I, _F = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.FloatType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SITE_REGISTER = _struct(
    ("site_code", _S), ("project", _S), ("latitude", _D), ("longitude", _D),
    ("datum", _S), ("plot_dimensions", _S), ("registered_at", T.TimestampType()),
    ("site_note", _S),
)

# The register columns that downstream products carry.
REGISTER_COLUMNS = ["site_code", "project", "latitude", "longitude", "datum", "plot_dimensions"]

INVENTORY_PLOT = _struct(
    ("plot", _L), ("day", _I), ("month", _I), ("year", _I),
    ("topographic_position", _I), ("elevation_fuzzed", _D),
)
INVENTORY_SUBPLOT = _struct(("plot", _L), ("subplot", _I), ("slope_percent", _D), ("aspect", _D))
INVENTORY_CONDITION = _struct(("plot", _L), ("condition", _I), ("physiographic_class", _I))
_CARDINAL = [f"{m}_{d}" for m in ("frost_depth", "litter_moss") for d in "nesw"]
INVENTORY_SOIL_SAMPLE = _struct(
    ("plot", _L), ("subplot", _I),
    *[(c, _D) for c in _CARDINAL],
    ("dead_moss_depth", _D), ("moss_depth", _D),
    *[(f"litter_{d}", _D) for d in "nesw"],
    ("duff_thickness", _D), ("duff_depth", _D),
)
INVENTORY_SOIL_LAB = _struct(("plot", _L), ("subplot", _I), ("soil_ph", _D))

ENV_LOOKUP_KINDS = ["project", "macrotopography", "moisture", "restrictive_type",
                    "physiography", "drainage", "disturbance"]
ENV_OBSERVATION = _struct(
    ("environment_id", _L), ("site_code", _S), ("project_id", _L),
    ("env_observe_date", T.DateType()), ("homogenous", T.BooleanType()),
    *[(f"{k}_id", _L) for k in ENV_LOOKUP_KINDS[1:]],
    ("depth_moss_duff", _D), ("depth_restrictive_layer", _D),
    ("soil_ph_10", _D), ("soil_ph_30", _D), ("water_ph", _D),
)
ENV_LOOKUP = _struct(("lookup", _S), ("lookup_id", _L), ("label", _S))

TAXON = _struct(("name_accepted", _S), ("hierarchy_id", _L), ("level_id", _I))
TAXON_HIERARCHY = _struct(
    ("hierarchy_id", _L), ("genus_accepted", _S), ("family_id", _L), ("family", _S),
    ("category_id", _I),
)
COVER_OBSERVATION = _struct(("site_code", _S), ("name_accepted", _S), ("cover_percent", _D))

RASTER_CELLS = _struct(
    ("tile", _S), ("col", _L), ("row", _L),
    *[(b, _F) for b in V.MEAN_BANDS],
    (V.FIRE_BAND, _I),
)

AREA_BOUNDARY = _struct(("area_id", _L), ("ring", _I), ("position", _I), ("x", _L), ("y", _L))

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "site_register": SITE_REGISTER,
    "inventory_plot": INVENTORY_PLOT,
    "inventory_subplot": INVENTORY_SUBPLOT,
    "inventory_condition": INVENTORY_CONDITION,
    "inventory_soil_sample": INVENTORY_SOIL_SAMPLE,
    "inventory_soil_lab": INVENTORY_SOIL_LAB,
    "env_observation": ENV_OBSERVATION,
    "env_lookup": ENV_LOOKUP,
    "taxon": TAXON,
    "taxon_hierarchy": TAXON_HIERARCHY,
    "cover_observation": COVER_OBSERVATION,
    "raster_cells": RASTER_CELLS,
    "area_boundary": AREA_BOUNDARY,
}

# The harmonised observed-environment table, in output order.
OBSERVED = _struct(
    ("site_code", _S), ("project", _S), ("year", _I), ("day", _I),
    ("latitude", _D), ("longitude", _D), ("datum", _S), ("plot_dimensions", _S),
    ("slope_shape", _S), ("moisture_simple", _S),
    ("depth_moss_duff", _D), ("depth_restrictive_layer", _D), ("restrictive_type", _S),
    ("soil_ph_10", _D), ("soil_ph_30", _D), ("water_ph", _D), ("homogenous", _I),
)
OBSERVED_COLUMNS = OBSERVED.fieldNames()

# Sampling points: one row per owned lattice cell.
SAMPLING_POINTS = _struct(
    ("site_code", _S), ("x", _D), ("y", _D), ("cell_size", _I), ("tile", _S),
)
