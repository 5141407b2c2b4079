"""Which polygons contain which points: an equi-join on grid cells, then an exact test.

Each polygon is filed in a grid whose cells are at least as large as its bounding box, so it touches four
cells at most, whatever its size. A point looks in its cell of every grid in use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _edges(ring: Column) -> Column:
    following = F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1))
    return F.arrays_zip(ring.alias("a"), following.alias("b"))


def _place(ring: Column, x: Column, y: Column) -> tuple[Column, Column]:
    """Whether (x, y) is on the ring, and whether a ray from it crosses the ring an odd number of times."""
    edges = _edges(ring)

    def side(e):
        a, b = e["a"], e["b"]
        return (b["x"] - a["x"]) * (y - a["y"]) - (b["y"] - a["y"]) * (x - a["x"])

    def touches(e):
        a, b = e["a"], e["b"]
        return (side(e) == 0) & x.between(F.least(a["x"], b["x"]), F.greatest(a["x"], b["x"])) \
            & y.between(F.least(a["y"], b["y"]), F.greatest(a["y"], b["y"]))

    def crosses(e):
        a, b = e["a"], e["b"]
        return ((a["y"] > y) != (b["y"] > y)) & ((side(e) > 0) == (b["y"] > a["y"]))

    return F.exists(edges, touches), F.size(F.filter(edges, crosses)) % 2 == 1


def polygon_contains(polygon: Column, x: Column, y: Column) -> Column:
    """Inside or on the outer ring, and not strictly inside a hole. Rings may turn either way."""
    on, inside = _place(polygon[0], x, y)

    def in_hole(ring):
        on_hole, inside_hole = _place(ring, x, y)
        return inside_hole & ~on_hole

    return (on | inside) & ~F.exists(F.slice(polygon, 2, F.size(polygon)), in_hole)


def containing_areas(points: DataFrame, areas: DataFrame, id_column: str) -> DataFrame:
    """(x, y, areas): for each distinct point of ``points`` (x, y), the sorted ids of the areas that hold it.

    ``areas`` has the id and a ``geometry`` of polygons. Points in no area, with a null coordinate or
    without a finite one are left out, as are empty polygons and null ids.
    """
    polygons = areas.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), F.explode("geometry").alias("polygon"))
    xs, ys = (F.transform(F.col("polygon")[0], lambda v: v[axis]) for axis in "xy")
    boxes = polygons.where(F.size(F.get("polygon", F.lit(0))) > 0).select(
        "id", "polygon", F.array_min(xs).alias("x0"), F.array_max(xs).alias("x1"),
        F.array_min(ys).alias("y0"), F.array_max(ys).alias("y1"))
    extent = F.greatest(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0"), F.lit(1e-6))
    filed = boxes.withColumn("level", F.ceil(F.log2(extent)).cast("int"))

    def cell(value, level="level"):
        return F.floor(value / F.pow(F.lit(2.0), F.col(level)))

    levels = [row[0] for row in filed.select("level").distinct().collect()]  # powers of two: some dozens at most
    cells = filed.withColumn("cx", F.explode(F.sequence(cell(F.col("x0")), cell(F.col("x1"))))) \
        .withColumn("cy", F.explode(F.sequence(cell(F.col("y0")), cell(F.col("y1")))))
    x, y = F.col("x"), F.col("y")
    finite = (F.abs(x) < float("inf")) & (F.abs(y) < float("inf"))
    looked_up = points.select("x", "y").where(finite).distinct() \
        .withColumn("level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>"))) \
        .withColumn("cx", cell(x)).withColumn("cy", cell(y))
    boxed = x.between(F.col("x0"), F.col("x1")) & y.between(F.col("y0"), F.col("y1"))
    return looked_up.join(cells, ["level", "cx", "cy"]).where(boxed).where(polygon_contains(F.col("polygon"), x, y)) \
        .groupBy("x", "y").agg(F.sort_array(F.collect_set("id")).alias("areas"))
