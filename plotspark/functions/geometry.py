"""Grid arithmetic and the ellipsoidal Albers equal-area conic projection.

Sites arrive as latitude and longitude; every spatial job works in the
projected metres of one equal-area grid.  The projection follows Snyder,
*Map Projections: A Working Manual* (USGS Professional Paper 1395, 1987),
chapter 14; the per-row part is plain column arithmetic, so it stays in
generated code.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass(frozen=True)
class AlbersConic:
    """Parameters of an ellipsoidal Albers equal-area conic projection (degrees, metres)."""

    a: float
    inv_f: float
    lat1: float
    lat2: float
    lat0: float
    lon0: float
    false_easting: float = 0.0
    false_northing: float = 0.0

    @property
    def e2(self) -> float:
        f = 1.0 / self.inv_f
        return 2 * f - f * f

    def _q(self, lat_deg: float) -> float:
        e2, e = self.e2, math.sqrt(self.e2)
        s = math.sin(math.radians(lat_deg))
        return (1 - e2) * (s / (1 - e2 * s * s) - math.log((1 - e * s) / (1 + e * s)) / (2 * e))

    def _m(self, lat_deg: float) -> float:
        s = math.sin(math.radians(lat_deg))
        return math.cos(math.radians(lat_deg)) / math.sqrt(1 - self.e2 * s * s)

    def constants(self) -> tuple[float, float, float]:
        """(n, C, rho0) of the cone."""
        m1, m2 = self._m(self.lat1), self._m(self.lat2)
        q1, q2, q0 = self._q(self.lat1), self._q(self.lat2), self._q(self.lat0)
        n = (m1 * m1 - m2 * m2) / (q2 - q1)
        c = m1 * m1 + n * q1
        rho0 = self.a * math.sqrt(c - n * q0) / n
        return n, c, rho0

    def project_sql(self, latitude: str, longitude: str) -> tuple[str, str]:
        """SQL text of the projected x and y of two column names holding degrees.

        The longitude difference from the central meridian wraps to
        [-180, 180), so points across the antimeridian project continuously.
        """
        n, c, rho0 = self.constants()
        e2, e = self.e2, math.sqrt(self.e2)
        s = f"sin(radians(`{latitude}`))"
        q = (f"({1 - e2!r} * ({s} / (1.0 - {e2!r} * {s} * {s})"
             f" - ln((1.0 - {e!r} * {s}) / (1.0 + {e!r} * {s})) / {2 * e!r}))")
        rho = f"({self.a!r} * sqrt({c!r} - {n!r} * {q}) / {n!r})"
        dlon = f"(pmod(`{longitude}` - ({self.lon0!r}) + 180.0, 360.0) - 180.0)"
        theta = f"({n!r} * radians({dlon}))"
        x = f"{rho} * sin({theta}) + {self.false_easting!r}"
        y = f"{rho0!r} - {rho} * cos({theta}) + {self.false_northing!r}"
        return x, y

    def project(self, latitude: Column | str, longitude: Column | str) -> tuple[Column, Column]:
        """Projected (x, y) columns of latitude and longitude in degrees (names or columns)."""
        if isinstance(latitude, str) and isinstance(longitude, str):
            x, y = self.project_sql(latitude, longitude)
            return F.expr(x), F.expr(y)
        n, c, rho0 = self.constants()
        e2, e = self.e2, math.sqrt(self.e2)
        s = F.sin(F.radians(_col(latitude)))
        q = F.lit(1 - e2) * (
            s / (F.lit(1.0) - F.lit(e2) * s * s)
            - F.log((F.lit(1.0) - F.lit(e) * s) / (F.lit(1.0) + F.lit(e) * s)) / F.lit(2 * e)
        )
        rho = F.lit(self.a) * F.sqrt(F.lit(c) - F.lit(n) * q) / F.lit(n)
        dlon = F.pmod(_col(longitude) - F.lit(self.lon0) + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)
        theta = F.lit(n) * F.radians(dlon)
        x = rho * F.sin(theta) + F.lit(self.false_easting)
        y = F.lit(rho0) - rho * F.cos(theta) + F.lit(self.false_northing)
        return x, y


# Alaska Albers equal-area (EPSG:3338): GRS80, standard parallels 55 and 65 N,
# origin 50 N 154 W, no false origin.
ALASKA_ALBERS = AlbersConic(a=6378137.0, inv_f=298.257222101, lat1=55.0, lat2=65.0,
                            lat0=50.0, lon0=-154.0)


@dataclass(frozen=True)
class Grid:
    """A north-up raster grid: top-left origin (x0, y0), square cells, square tiles.

    Cell (col, row) spans x0 + cell*col .. x0 + cell*(col+1) and
    y0 - cell*row down to y0 - cell*(row+1).  Tiles group ``tile_cells`` by
    ``tile_cells`` cells and are named by a letter for the tile row (A first)
    and two digits for the tile column.
    """

    x0: float = -2_400_000.0
    y0: float = 2_800_000.0
    cell: float = 10.0
    tile_cells: int = 40_000
    tile_cols: int = 10
    tile_rows: int = 8

    @property
    def tile_size(self) -> float:
        return self.cell * self.tile_cells

    @property
    def xmax(self) -> float:
        return self.x0 + self.tile_size * self.tile_cols

    @property
    def ymin(self) -> float:
        return self.y0 - self.tile_size * self.tile_rows

    def col_sql(self, x: str) -> str:
        return f"floor(({x} - ({self.x0!r})) / {self.cell!r})"

    def row_sql(self, y: str) -> str:
        return f"floor(({self.y0!r} - {y}) / {self.cell!r})"

    def tile_sql(self, col: str, row: str) -> str:
        """SQL text of the tile name of cell (col, row)."""
        return (f"concat(substring('ABCDEFGHIJKLMNOPQRSTUVWXYZ', "
                f"CAST(floor({row} / {self.tile_cells}) + 1 AS INT), 1), "
                f"lpad(CAST(floor({col} / {self.tile_cells}) AS STRING), 2, '0'))")

    def col_of(self, x: Column | str) -> Column:
        """Cell column holding x; a point on a cell edge goes east."""
        return F.floor((_col(x) - F.lit(self.x0)) / F.lit(self.cell))

    def row_of(self, y: Column | str) -> Column:
        """Cell row holding y; a point on a cell edge goes south."""
        return F.floor((F.lit(self.y0) - _col(y)) / F.lit(self.cell))

    def tile_name(self, col: Column | str, row: Column | str) -> Column:
        """Tile name of a cell, for example 'D05'."""
        tile_row = F.floor(_col(row) / F.lit(self.tile_cells))
        tile_col = F.floor(_col(col) / F.lit(self.tile_cells))
        letter = F.substring(F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), (tile_row + 1).cast("int"), 1)
        return F.concat(letter, F.lpad(tile_col.cast("string"), 2, "0"))

    def tile_of_point(self, x: Column | str, y: Column | str) -> Column:
        return self.tile_name(self.col_of(x), self.row_of(y))

    def tile_names(self) -> list[str]:
        """All tile names of the grid, row by row."""
        letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
        return [f"{letters[r]}{c:02d}" for r in range(self.tile_rows) for c in range(self.tile_cols)]

    def contains(self, x: Column | str, y: Column | str) -> Column:
        """Whether (x, y) lies in the grid's extent, boundary included."""
        return ((_col(x) >= F.lit(self.x0)) & (_col(x) <= F.lit(self.xmax))
                & (_col(y) >= F.lit(self.ymin)) & (_col(y) <= F.lit(self.y0)))


# The 10 m raster grid the band stack is stored on, with 400 km tiles.
RASTER_GRID = Grid()


@dataclass(frozen=True)
class HelmertShift:
    """A seven-parameter datum shift between two ellipsoids (position-vector convention).

    Translations in metres, rotations in arc-seconds, scale in parts per
    million.  ``source`` and ``target`` are (a, inverse flattening).
    """

    tx: float
    ty: float
    tz: float
    rx: float = 0.0
    ry: float = 0.0
    rz: float = 0.0
    scale_ppm: float = 0.0
    source: tuple[float, float] = (6378137.0, 298.257222101)
    target: tuple[float, float] = (6378137.0, 298.257222101)

    def apply_sql(self, latitude: str, longitude: str) -> tuple[str, str]:
        """SQL text of the shifted (latitude, longitude) in degrees, heights taken as zero.

        Geodetic to geocentric on the source ellipsoid, the similarity
        transform, then back to geodetic on the target with Bowring's formula.
        """
        a1, f1 = self.source[0], 1.0 / self.source[1]
        a2, f2 = self.target[0], 1.0 / self.target[1]
        e1 = 2 * f1 - f1 * f1
        e2 = 2 * f2 - f2 * f2
        b2 = a2 * (1 - f2)
        ep2 = (a2 * a2 - b2 * b2) / (b2 * b2)
        sec = math.pi / (180.0 * 3600.0)
        rx, ry, rz = self.rx * sec, self.ry * sec, self.rz * sec
        m = 1.0 + self.scale_ppm * 1e-6
        phi, lam = f"radians(`{latitude}`)", f"radians(`{longitude}`)"
        n = f"({a1!r} / sqrt(1.0 - {e1!r} * sin({phi}) * sin({phi})))"
        x = f"({n} * cos({phi}) * cos({lam}))"
        y = f"({n} * cos({phi}) * sin({lam}))"
        z = f"({n} * {1 - e1!r} * sin({phi}))"
        x2 = f"({self.tx!r} + {m!r} * ({x} - {rz!r} * {y} + {ry!r} * {z}))"
        y2 = f"({self.ty!r} + {m!r} * ({rz!r} * {x} + {y} - {rx!r} * {z}))"
        z2 = f"({self.tz!r} + {m!r} * (-{ry!r} * {x} + {rx!r} * {y} + {z}))"
        p = f"sqrt({x2} * {x2} + {y2} * {y2})"
        theta = f"atan2({z2} * {a2!r}, {p} * {b2!r})"
        lat = (f"degrees(atan2({z2} + {ep2 * b2!r} * pow(sin({theta}), 3), "
               f"{p} - {e2 * a2!r} * pow(cos({theta}), 3)))")
        lon = f"degrees(atan2({y2}, {x2}))"
        return lat, lon


# NAD27 (Clarke 1866) to WGS84 shift for Alaska as a three-parameter
# translation: dX -5 m, dY 135 m, dZ 172 m.
NAD27_TO_WGS84_ALASKA = HelmertShift(tx=-5.0, ty=135.0, tz=172.0,
                                     source=(6378206.4, 294.9786982),
                                     target=(6378137.0, 298.257223563))

# NAD27 to NAD83 for Alaska: the same translation, from Clarke 1866 with its axes in metres to GRS80.
CLARKE_1866_TO_GRS80 = HelmertShift(tx=-5.0, ty=135.0, tz=172.0,
                                    source=(6378206.4, 6378206.4 / (6378206.4 - 6356583.8)))
