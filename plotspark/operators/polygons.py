"""Which polygons hold a point, for polygons of any size with holes, boundaries included.

Polygons are looked up in square cells.  A cell that no edge passes is held
whole or not at all, and its points need no test.  In the other cells a point is
compared with the edges of that cell only: the path from the point to the cell's
centre crosses an odd number of them exactly if one of the two is inside.  For
the centres this is known, since the polygon covers every other stretch between
its crossings with a vertical line.  A cell that many edges pass is cut into parts,
each with the edges that meet it.

Both steps are equi-joins on the cell, so a coastline of many edges costs no
more per point than a square.  Whole coordinates up to some millions are
compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Cell width in map units, a whole number.
CELL = 2000
# A cell that more edges pass than the first number is cut into as many parts each way as the second one.
PARTS = {4: 4, 64: 10, 512: 20}
# Crossings this close to a centre count as level with it, which rounding could hide.
LEVEL = 2e-8


def polygon_edges(polygons: DataFrame) -> DataFrame:
    """``poly_id, x1, y1, x2, y2`` for every edge of ``poly_id, rings``; rings close by themselves."""
    rings = polygons.select("poly_id", F.explode("rings").alias("ring"))
    n = F.size("ring")
    edges = rings.where(n > 0).select("poly_id", "ring", F.explode(F.sequence(F.lit(0), n - 1)).alias("i"))
    a = F.element_at("ring", F.col("i") + 1)
    b = F.element_at("ring", F.pmod(F.col("i") + 1, n) + 1)
    return edges.select("poly_id", a.x.alias("x1"), a.y.alias("y1"), b.x.alias("x2"), b.y.alias("y2"))


def ring_edges(vertices: DataFrame) -> DataFrame:
    """The same from one row per vertex: ``poly_id, ring, position, x, y``, positions counted from 1.

    Every vertex is joined to the one after it, so no task holds a whole ring.
    """
    x, y = F.col("x").cast("double"), F.col("y").cast("double")
    sizes = vertices.groupBy("poly_id", "ring").agg(F.max("position").alias("_last"))
    starts = (vertices.join(sizes, ["poly_id", "ring"])
              .select("poly_id", "ring", (F.col("position") % F.col("_last") + 1).alias("position"), x.alias("x1"), y.alias("y1")))
    ends = vertices.select("poly_id", "ring", F.col("position").cast("int"), x.alias("x2"), y.alias("y2"))
    return starts.join(ends, ["poly_id", "ring", "position"]).select("poly_id", "x1", "y1", "x2", "y2")


def _centre(index: Column, cell: int) -> Column:
    """Middle of a cell, half a unit off whole coordinates so that no vertex is level with it."""
    return index * cell + (cell // 2 + 0.5)


def cell_index(edges: DataFrame, cell: int = CELL) -> DataFrame:
    """``poly_id, cx, cy, inside, edges`` for each cell that a polygon touches.

    ``inside`` tells whether the cell's centre is in the polygon.
    """
    edges = edges.where("x1 <> x2 OR y1 <> y2")
    low, high = F.least("x1", "x2"), F.greatest("x1", "x2")
    columns = edges.withColumn("cx", F.explode(F.sequence(F.floor(low / cell), F.floor(high / cell))))

    def level(x: Column) -> Column:
        return F.col("y1") + (x - F.col("x1")) * (F.col("y2") - F.col("y1")) / F.nullif(F.col("x2") - F.col("x1"), F.lit(0.0))

    # The part of the edge within the column, a little longer for rounding.
    ends = [F.coalesce(level(F.greatest(low, F.col("cx") * cell)), "y1"),
            F.coalesce(level(F.least(high, (F.col("cx") + 1) * cell)), "y2")]
    bottom = F.greatest(F.least("y1", "y2"), F.least(*ends) - 0.001)
    top = F.least(F.greatest("y1", "y2"), F.greatest(*ends) + 0.001)
    passed = (columns.withColumn("cy", F.explode(F.sequence(F.floor(bottom / cell), F.floor(top / cell))))
              .groupBy("poly_id", "cx", "cy").agg(F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges")))

    middle = _centre(F.col("cx"), cell)
    # False for an edge without x.  Left NULL, Spark would drop such edges in the scan here but not above, and shuffle all vertices twice.
    crossed = F.coalesce((F.col("x1") > middle) != (F.col("x2") > middle), F.lit(False))
    crossings = columns.where(crossed).select("poly_id", "cx", level(middle).alias("y"))
    upwards = Window.partitionBy("poly_id", "cx").orderBy("y")
    stretches = crossings.select("poly_id", "cx", "y", F.lead("y").over(upwards).alias("end"), F.row_number().over(upwards).alias("n"))

    def first_above(y: str) -> Column:
        return F.ceil((F.col(y) - LEVEL - (cell // 2 + 0.5)) / cell)

    covered = (stretches.where("n % 2 = 1").select("poly_id", "cx", first_above("y").alias("first"), (first_above("end") - 1).alias("last"))
               .where("last >= first").select("poly_id", "cx", F.explode(F.sequence("first", "last")).alias("cy"),
                                              F.lit(True).alias("inside")))
    return (passed.join(covered, ["poly_id", "cx", "cy"], "full")
            .withColumns({"inside": F.coalesce("inside", F.lit(False)), "edges": F.coalesce("edges", F.array())}))


def _side(e: Column, x: Column, y: Column) -> Column:
    return (e.x2 - e.x1) * (y - e.y1) - (e.y2 - e.y1) * (x - e.x1)


def _sideways(e: Column, y: Column, x: Column, to: Column) -> Column:
    """Whether the level path from ``x`` to ``to`` crosses an edge, just above its height, so that an edge ending at it counts once."""

    def right_of(x: Column) -> Column:
        s = _side(e, x, y)
        return ((s > 0) | ((s == 0) & (e.x2 > e.x1))) == (e.y2 > e.y1)

    return ((e.y1 > y) != (e.y2 > y)) & (right_of(x) != right_of(to))


def _upright(e: Column, x: Column, y: Column, to: Column) -> Column:
    """Whether the path straight up or down from ``y`` to ``to`` crosses an edge."""

    def above(y: Column) -> Column:
        return F.when(e.x2 > e.x1, _side(e, x, y) < 0).otherwise(_side(e, x, y) > 0)

    return ((e.x1 > x) != (e.x2 > x)) & (above(y) != above(to))


def _odd(edges: Column, crossed: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(edges, crossed)) % 2 == 1


def _in_parts(index: DataFrame, cell: int) -> DataFrame:
    """``cx, cy, poly_id, width, parts`` of the index, where ``parts`` has the centre, ``inside`` and ``edges`` of each part of a cell.

    The more edges a cell has, the more equal squares it is cut into, column by
    column, so that a point is compared with few edges however dense they are.
    """
    n = F.lit(1)
    for edges, parts in PARTS.items():
        n = F.when(F.size("edges") > edges, math.gcd(cell, parts)).otherwise(n)
    index = index.withColumn("n", n).withColumn("width", (F.lit(cell) / F.col("n")).cast("long"))
    width, half = F.col("width"), F.floor(F.col("width") / 2) + 0.5
    left, low = F.col("cx") * cell, F.col("cy") * cell
    mx, my = _centre(F.col("cx"), cell), _centre(F.col("cy"), cell)
    places = F.sequence(F.lit(0), F.col("n") - 1)

    def meets(a: Column, b: Column, start: Column) -> Column:
        return (F.greatest(a, b) >= start) & (F.least(a, b) <= start + width)

    def column(i: Column) -> Column:
        start = left + i * width
        return F.struct((start + half).alias("x"),
                        (F.col("inside") != _odd(F.col("edges"), lambda e: _sideways(e, my, mx, start + half))).alias("inside"),
                        F.filter("edges", lambda e: meets(e.x1, e.x2, start)).alias("edges"))

    def part(c: Column, j: Column) -> Column:
        start = low + j * width
        return F.struct(c.x.alias("x"), (start + half).alias("y"),
                        (c.inside != _odd(c.edges, lambda e: _upright(e, c.x, my, start + half))).alias("inside"),
                        F.filter(c.edges, lambda e: meets(e.y1, e.y2, start)).alias("edges"))

    parts = F.flatten(F.transform(F.transform(places, column), lambda c: F.transform(places, lambda j: part(c, j))))
    return index.select("cx", "cy", "poly_id", "width", parts.alias("parts"))


def _holds(cell: int) -> Column:
    """Whether the polygon of an index row in parts holds the point ``x, y`` of its cell."""
    px, py = F.col("x"), F.col("y")
    i, j = (F.floor((p - F.col(c) * cell) / F.col("width")) for p, c in ((px, "cx"), (py, "cy")))

    def on(e: Column) -> Column:
        return ((_side(e, px, py) == 0) & px.between(F.least(e.x1, e.x2), F.greatest(e.x1, e.x2))
                & py.between(F.least(e.y1, e.y2), F.greatest(e.y1, e.y2)))

    def held(part: Column) -> Column:
        # Sideways to the middle of the part, then up or down to its centre.
        crossed = _odd(part.edges, lambda e: _sideways(e, py, px, part.x) != _upright(e, part.x, py, part.y))
        return F.exists(part.edges, on) | (part.inside != crossed)

    return F.exists(F.array(F.get("parts", (i * (F.lit(cell) / F.col("width")) + j).cast("int"))), held)


def points_in_polygons(points: DataFrame, edges: DataFrame, cell: int = CELL) -> DataFrame:
    """``points`` with the ``poly_id`` of every polygon that holds them, one row each; points in none are dropped."""
    keyed = points.withColumns({"cx": F.floor(F.col("x") / cell), "cy": F.floor(F.col("y") / cell)})
    # Points made from a small table count as small, whatever their number, so the choice of join isn't left to that estimate.
    return keyed.join(_in_parts(cell_index(edges, cell), cell).hint("merge"), ["cx", "cy"]).where(_holds(cell)).select(*points.columns, "poly_id")


def assign_polygon_tiles(points: DataFrame, tiles: DataFrame, cell: int = CELL) -> DataFrame:
    """Points with the name of every tile polygon holding them (``tiles``: tile, rings).

    For irregular tile layouts; a point on a shared edge gets each adjacent
    tile, and a point in no tile is dropped.
    """
    edges = polygon_edges(tiles.select(F.col("tile").alias("poly_id"), "rings"))
    return points_in_polygons(points.drop("tile"), edges, cell).withColumnRenamed("poly_id", "tile")


def clip_points(points: DataFrame, polygons: DataFrame, cell: int = CELL) -> DataFrame:
    """Rows of ``points`` inside any of the polygons (boundary included); columns unchanged."""
    places = points.select("x", "y").distinct()
    kept = points_in_polygons(places, polygon_edges(polygons), cell).select("x", "y").distinct()
    return points.join(kept, ["x", "y"], "left_semi").select(*points.columns)
