"""``Column`` expressions: recodes, unit conversions, dates, grid and projection math.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation with no Python on the executors.
"""

from plotspark.functions.recode import (
    footprint_radius,
    moisture_class,
    moisture_score,
    recode,
    shape_from_landform,
    shape_from_position,
    simplify_moisture,
)
from plotspark.functions.scalar import (
    date_from_parts,
    feet_to_metres,
    parse_date,
    plot_site_code,
    slope_degrees,
)
