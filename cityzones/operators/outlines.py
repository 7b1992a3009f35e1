"""Outlines of districts: the boxes of their squares dissolved into rings.

Every box contributes its four sides, each directed so that the box lies on its
left.  Where two squares of a district meet, their sides run against each other and
cancel, in whole or in part.  This happens on Spark, line by line; what is left is a
district's border, cut only where it turns.  One value then has to hold the whole
outline, so only that border is gathered, never the squares.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cityzones.schemas import POLYGON


def district_borders(districts: DataFrame, cells: DataFrame) -> DataFrame:
    """The straight pieces of each district's border, from (x1, y1) to (x2, y2), the district on the left.

    ``districts`` is ``zone_districts``; its other columns about a district are kept.
    """
    d = ["month", "district_id", "zone", "district_size"]
    boxes = districts.join(cells.withColumnRenamed("cell_id", "square_id"), "square_id")

    def side(upright: bool, line: str, start: str, end: str, heading: int) -> list:
        ends = ((start, heading), (end, -heading))
        return [F.struct(F.lit(upright).alias("upright"), F.col(line).alias("line"), F.col(at).alias("at"), F.lit(turn).alias("turn")) for at, turn in ends]

    sides = side(True, "east", "south", "north", 1) + side(True, "west", "south", "north", -1)
    sides += side(False, "south", "west", "east", 1) + side(False, "north", "west", "east", -1)
    ends = boxes.select(*d, F.inline(F.array(*sides))).groupBy(*d, "upright", "line", "at").agg(F.sum("turn").alias("turn"))
    along = Window.partitionBy(*d, "upright", "line").orderBy("at")
    pieces = ends.filter("turn != 0").select(*d, "upright", "line", "at", F.sum("turn").over(along).alias("heading"), F.lead("at").over(along).alias("until"))
    # Boxes that overlap can share a side in one direction; it then counts more than once.
    pieces = pieces.filter("heading != 0").withColumn("_", F.explode(F.sequence(F.lit(1), F.abs("heading").cast("int"))))
    first, last = F.when(F.col("heading") > 0, F.col("at")).otherwise(F.col("until")), F.when(F.col("heading") > 0, F.col("until")).otherwise(F.col("at"))
    line, upright = F.col("line"), F.col("upright")
    return pieces.select(
        *d,
        F.when(upright, line).otherwise(first).alias("x1"), F.when(upright, first).otherwise(line).alias("y1"),
        F.when(upright, line).otherwise(last).alias("x2"), F.when(upright, last).otherwise(line).alias("y2"),
    )


def rings(border: list) -> list[list[tuple[float, float]]]:
    """The closed rings of one district's border, each from its least vertex, in the order of these.

    The first ring is the outer one, as it holds the least vertex of all.  Where two
    squares meet in a corner only, the border turns right: it stays with the area
    outside that it has followed so far, so areas that meet in a corner stay apart.
    """
    ahead = defaultdict(list)
    for x1, y1, x2, y2 in border:
        ahead[x1, y1].append((x2, y2))
    found = []
    for start in sorted(ahead):
        while ahead[start]:
            ring, here, dx, dy = [start], start, 0.0, 0.0
            while len(ring) == 1 or here != start:
                x, y = here
                following = min(ahead[here], key=lambda to: dx * (to[1] - y) - dy * (to[0] - x))
                ahead[here].remove(following)
                ring.append(following)
                here, dx, dy = following, following[0] - x, following[1] - y
            found.append(ring)
    return found


def district_outlines(borders: DataFrame) -> DataFrame:
    """Per (month, district): zone, squares, number of holes and the outline as a GeoJSON Polygon.

    The outer ring runs counterclockwise, holes run clockwise, and vertices stand only
    where the border turns.  The area of the outline less its holes is that of the
    squares.  A district whose squares have no extent has no outline and no row.
    """
    to_rings = F.udf(lambda border: [[list(v) for v in ring] for ring in rings(border)], POLYGON)
    gathered = borders.groupBy("month", "district_id", "zone", "district_size").agg(F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("border"))
    shapes = gathered.withColumn("coordinates", to_rings("border"))
    return shapes.select(
        "month", "district_id", "zone", F.col("district_size").alias("squares"), (F.size("coordinates") - 1).alias("holes"),
        F.to_json(F.struct(F.lit("Polygon").alias("type"), "coordinates")).alias("outline"),
    )


def outline_features(outlines: DataFrame) -> DataFrame:
    """Each outline as the JSON text of one GeoJSON feature."""
    properties = F.to_json(F.struct("month", F.col("district_id").alias("districtId"), "zone", "squares", "holes"))
    return outlines.select(F.concat(F.lit('{"type":"Feature","properties":'), properties, F.lit(',"geometry":'), "outline", F.lit("}")).alias("feature"))
