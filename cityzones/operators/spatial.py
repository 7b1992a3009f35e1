"""Spatial joins between points (sensor positions) and axis-aligned cell boxes.

Spark has no range join, so every spatial test here is an equi-join on tile
keys followed by the exact box predicate:

* Tiles are squares of side ``2**level`` degrees.  Each cell gets the level of
  its own size (the smallest power of two at least as large as its width and
  height), so its closed box touches at most 2 x 2 tiles of that level,
  whatever the cell size.  No cell is ever exploded into many tiles.
* A point gets one key per level that some cell uses (a handful), found by a
  semi-join with the distinct levels; that table has at most
  ``MAX_LEVEL - MIN_LEVEL + 1`` rows, so broadcasting it is always safe.
* Joining on ``(level, tx, ty)`` pairs each point only with the cells whose
  tiles it falls in; a pair can meet in one tile only, so nothing repeats.

The result equals testing every point against every cell, without emitting
all pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tile sides run from 2**-30 degrees (about 0.1 mm) to 2**10 degrees.
MIN_LEVEL = -30
MAX_LEVEL = 10


def _level_of_extent(extent: Column) -> Column:
    lvl = F.ceil(F.log2(extent))
    return F.least(F.greatest(F.coalesce(lvl, F.lit(MIN_LEVEL)), F.lit(MIN_LEVEL)), F.lit(MAX_LEVEL)).cast("int")


def _tile_side(level: Column) -> Column:
    return F.pow(F.lit(2.0), level)


def contains(lon: Column, lat: Column) -> Column:
    """Half-open containment: west <= lon < east and south <= lat < north."""
    return (
        (F.col("west") <= lon) & (lon < F.col("east")) & (F.col("south") <= lat) & (lat < F.col("north"))
    )


def cell_levels(cells: DataFrame) -> DataFrame:
    """Cells with their own tile level."""
    extent = F.greatest(F.col("east") - F.col("west"), F.col("north") - F.col("south"))
    return cells.withColumn("level", _level_of_extent(extent))


def _tiles_at(level: Column) -> list[Column]:
    side = _tile_side(level)
    tx = F.explode(F.sequence(F.floor(F.col("west") / side), F.floor(F.col("east") / side)))
    ty = F.explode(F.sequence(F.floor(F.col("south") / side), F.floor(F.col("north") / side)))
    return [tx, ty]


def cell_tiles(cells: DataFrame) -> DataFrame:
    """One row per (cell, tile of its own level) that its closed box touches."""
    lv = cell_levels(cells)
    tx, ty = _tiles_at(F.col("level"))
    return lv.withColumn("tx", tx).withColumn("ty", ty)


def present_levels(cells_with_level: DataFrame) -> DataFrame:
    """The distinct tile levels used by cells; at most MAX_LEVEL - MIN_LEVEL + 1 rows."""
    return cells_with_level.select("level").distinct()


def point_keys(points: DataFrame, levels: DataFrame, lon: str, lat: str) -> DataFrame:
    """One row per point and present level, with the point's tile at that level."""
    all_levels = points.withColumn("level", F.explode(F.sequence(F.lit(MIN_LEVEL), F.lit(MAX_LEVEL))))
    keyed = all_levels.join(F.broadcast(levels), "level", "left_semi")
    side = _tile_side(F.col("level"))
    return keyed.withColumn("tx", F.floor(F.col(lon) / side)).withColumn("ty", F.floor(F.col(lat) / side))


def locate_points(points: DataFrame, cells: DataFrame, lon: str, lat: str, cell_cols: list[str]) -> DataFrame:
    """Pairs of a point and a cell box containing it (half-open), via the tile join.

    ``points`` must have non-null ``lon``/``lat``; ``cells`` has cell_id and
    west, east, south, north.  Output: the point's columns plus ``cell_cols``.
    """
    tiles = cell_tiles(cells)
    keys = point_keys(points, present_levels(tiles), lon, lat)
    joined = keys.join(tiles, ["level", "tx", "ty"], "inner")
    hit = joined.filter(contains(F.col(lon), F.col(lat)))
    return hit.select(*[c for c in points.columns], *cell_cols)


def sensor_positions(legend: DataFrame) -> DataFrame:
    """Distinct (sensor_id, sensor_lat, sensor_long) with both coordinates present."""
    return (
        legend.filter(F.col("sensor_lat").isNotNull() & F.col("sensor_long").isNotNull())
        .select("sensor_id", "sensor_lat", "sensor_long")
        .distinct()
    )


def sensors_in_cells(legend: DataFrame, cells: DataFrame) -> DataFrame:
    """Each sensor position with the cell that contains it: sensor_id, sensor_lat, sensor_long, cell_id."""
    return locate_points(sensor_positions(legend), cells, "sensor_long", "sensor_lat", ["cell_id"])


def inside_rings(rings: Column, x: Column, y: Column) -> Column:
    """Whether a point lies within a polygon of any form, outside its holes.

    A line from the point eastwards crosses the polygon's edges an odd number of times.
    Neighbours share the ends of an edge and find the same crossing on it, so a point
    on a common border lies in one of them only; for boxes the test equals ``contains``.
    """

    def crossed(a: Column, b: Column) -> Column:
        ax, ay, bx, by = F.get(a, 0), F.get(a, 1), F.get(b, 0), F.get(b, 1)
        low_x, high_x = F.when(ay < by, ax).otherwise(bx), F.when(ay < by, bx).otherwise(ax)
        along = F.try_divide(y - F.least(ay, by), F.abs(by - ay))
        return ((ay > y) != (by > y)) & (x < low_x + along * (high_x - low_x))

    def crossings(ring: Column) -> Column:
        following = lambda i: F.get(ring, F.pmod(i + 1, F.size(ring)))
        hits = F.transform(ring, lambda v, i: F.coalesce(crossed(v, following(i)), F.lit(False)).cast("int"))
        return F.aggregate(hits, F.lit(0), lambda n, hit: n + hit)

    return F.aggregate(F.transform(rings, crossings), F.lit(0), lambda n, more: n + more) % 2 == 1


def sensors_in_shapes(legend: DataFrame, shapes: DataFrame) -> DataFrame:
    """Each sensor position with the cells whose polygon contains it.

    ``shapes`` has cell_id, the box around the cell and its polygon ``coordinates``.
    The tile join finds the boxes around a position; only their polygons are tested.
    """
    near = sensors_in_cells(legend, shapes.select("cell_id", "west", "east", "south", "north"))
    found = near.join(shapes.select("cell_id", "coordinates"), "cell_id")
    found = found.filter(inside_rings(F.col("coordinates"), F.col("sensor_long"), F.col("sensor_lat")))
    return found.select("sensor_id", "sensor_lat", "sensor_long", "cell_id")


def cells_without_sensor(legend: DataFrame, cells: DataFrame) -> DataFrame:
    """Cells (with their boxes) that contain no sensor position."""
    occupied = sensors_in_cells(legend, cells).select("cell_id")
    return cells.join(occupied, "cell_id", "left_anti").select("cell_id", "west", "east", "south", "north")


def sensor_cell_theta(legend: DataFrame, kept: DataFrame) -> DataFrame:
    """The literal sensor-to-cell test: any of six corner comparisons, against every cell.

    This is a theta join whose output can hold a large share of all pairs, so
    it is evaluated as a nested-loop join, for comparison on small grids.
    """
    pos = legend.select("sensor_id", "sensor_lat", "sensor_long").distinct()
    y, x = F.col("sensor_lat"), F.col("sensor_long")
    a = {i: F.col(f"lon{i}") for i in range(1, 6)}  # position 0 of vertex i
    b = {i: F.col(f"lat{i}") for i in range(1, 6)}  # position 1 of vertex i
    terms = [
        (a[2] <= y) & (y <= a[1]),
        (b[1] <= x) & (x <= b[2]),
        (y <= a[2]) & (b[3] <= x),
        (x <= b[2]) & (x <= a[3]),
        (b[3] <= y) & (y <= a[1]) & (b[4] <= x),
        (a[4] <= x) & (x <= a[3]) & (b[1] <= x),
    ]
    cond = None
    for t in terms:
        t = F.coalesce(t, F.lit(False))
        cond = t if cond is None else (cond | t)
    cells = kept.select("cell_id", *[f"lon{i}" for i in range(1, 6)], *[f"lat{i}" for i in range(1, 6)])
    return cells.join(pos, cond, "inner").select("sensor_id", "sensor_lat", "sensor_long", "cell_id")


def touching_cell_pairs(cells: DataFrame) -> DataFrame:
    """Ordered pairs (cell_id, other_id) of distinct cells whose closed boxes touch.

    Each cell is keyed at its own level (left side) and at every present level
    at or above its own (right side), so a pair meets at the coarser of the
    two levels.  Output carries both boxes plus the overlap lengths ``ix`` and
    ``iy`` of the two boxes along each axis (0 for an edge or corner contact).
    """
    lv = cell_levels(cells)
    levels = present_levels(lv)
    left = lv.withColumn("tx", _tiles_at(F.col("level"))[0]).withColumn("ty", _tiles_at(F.col("level"))[1])
    up = lv.withColumnRenamed("level", "own_level").withColumn(
        "level", F.explode(F.sequence(F.col("own_level"), F.lit(MAX_LEVEL)))
    )
    up = up.join(F.broadcast(levels), "level", "left_semi")
    tx, ty = _tiles_at(F.col("level"))
    right = up.withColumn("tx", tx).withColumn("ty", ty).select(
        "level",
        "tx",
        "ty",
        F.col("cell_id").alias("other_id"),
        F.col("west").alias("o_west"),
        F.col("east").alias("o_east"),
        F.col("south").alias("o_south"),
        F.col("north").alias("o_north"),
    )
    j = left.join(right, ["level", "tx", "ty"], "inner").filter(F.col("cell_id") != F.col("other_id"))
    ix = F.least("east", "o_east") - F.greatest("west", "o_west")
    iy = F.least("north", "o_north") - F.greatest("south", "o_south")
    found = j.select("cell_id", "other_id", ix.alias("ix"), iy.alias("iy")).filter(
        (F.col("ix") >= 0) & (F.col("iy") >= 0)
    )
    # Both directions come from one pass over the join.
    swapped = F.struct(F.col("other_id").alias("cell_id"), F.col("cell_id").alias("other_id"))
    ways = F.explode(F.array(F.struct("cell_id", "other_id"), swapped)).alias("way")
    return found.select(ways, "ix", "iy").select("way.*", "ix", "iy").distinct()


def _box_distance(x: Column, y: Column, w: Column, e: Column, s: Column, n: Column) -> Column:
    dx = F.greatest(w - x, F.lit(0.0), x - e)
    dy = F.greatest(s - y, F.lit(0.0), y - n)
    return F.sqrt(dx * dx + dy * dy)


def _tile_min_max(x: Column, y: Column, level: int) -> tuple[Column, Column]:
    side = float(2.0**level)
    w, s = F.col("tx") * side, F.col("ty") * side
    e, n = w + side, s + side
    mind = _box_distance(x, y, w, e, s, n)
    fx = F.greatest(F.abs(x - w), F.abs(x - e))
    fy = F.greatest(F.abs(y - s), F.abs(y - n))
    return mind, F.sqrt(fx * fx + fy * fy)


def nearest_cells(points: DataFrame, cells: DataFrame, lon: str, lat: str, key_cols: list[str]) -> DataFrame:
    """For every point, the nearest cell box and the distance to it (0 inside or on an edge).

    Ties go to the cell containing the point (half-open test), then to the
    smallest cell_id.  Exact for any point, however far from the grid:

    * Every cell is indexed by the tiles its box touches at its own level and
      at every coarser level (a pyramid of distinct tiles).
    * Each point descends the pyramid from a top level where the whole data
      fits in 2 x 2 tiles.  At each level it keeps only the tiles whose
      nearest point is no farther than the farthest point of its closest
      occupied tile (an upper bound on the answer: every occupied tile holds
      a point of some cell), then moves to their occupied children.  The
      cells living at a level are measured in the tiles kept there.

    The work per point follows the tiles near its answer, never all cells.
    The bound is a window over one point's candidate tiles, so the whole
    descent is a single linear plan.
    """
    from pyspark.sql import Window

    lv = cell_levels(cells)
    pts = points.select(*key_cols, F.col(lon).alias("_x"), F.col(lat).alias("_y")).distinct()
    # One small job: per side (cells, points) the level range, the distinct
    # levels (at most MAX_LEVEL - MIN_LEVEL + 1 values) and the bounding box.
    sides = lv.select(
        F.lit("c").alias("side"), "level", "west", "east", "south", "north"
    ).unionByName(
        pts.select(
            F.lit("p").alias("side"),
            F.lit(None).cast("int").alias("level"),
            F.col("_x").alias("west"),
            F.col("_x").alias("east"),
            F.col("_y").alias("south"),
            F.col("_y").alias("north"),
        )
    )
    summary = {
        r["side"]: r
        for r in sides.groupBy("side")
        .agg(
            F.min("level").alias("lmin"),
            F.max("level").alias("lmax"),
            F.min("west").alias("w"),
            F.max("east").alias("e"),
            F.min("south").alias("s"),
            F.max("north").alias("n"),
            F.collect_set("level").alias("levels"),
        )
        .collect()
    }
    cs, ps = summary.get("c"), summary.get("p")
    stats = None if cs is None else (cs["lmin"], cs["lmax"], cs["w"], cs["e"], cs["s"], cs["n"], cs["levels"])
    pstats = None if ps is None else (ps["w"], ps["e"], ps["s"], ps["n"])
    out_cols = [*key_cols, F.col("cell_id").cast("long").alias("cell_id"), F.col("d").alias("distance_deg")]
    if stats is None or pstats is None or stats[0] is None:
        empty = pts.select(*key_cols, F.lit(None).cast("long").alias("cell_id"), F.lit(None).cast("double").alias("d"))
        return empty.limit(0).select(*out_cols)
    lmin, lmax_cell = int(stats[0]), int(stats[1])
    extent = max(max(stats[3], pstats[1]) - min(stats[2], pstats[0]), max(stats[5], pstats[3]) - min(stats[4], pstats[2]))
    top = max(lmax_cell, math.ceil(math.log2(extent)) + 1 if extent > 0 else lmin)
    present = set(stats[6])
    own = cell_tiles(cells).select("cell_id", "west", "east", "south", "north", "level", "tx", "ty")
    pyramid = own.select(
        F.explode(F.sequence(F.col("level"), F.lit(top))).alias("L"), "level", "tx", "ty"
    ).select(
        "L",
        F.floor(F.col("tx") / F.pow(F.lit(2.0), F.col("L") - F.col("level"))).alias("tx"),
        F.floor(F.col("ty") / F.pow(F.lit(2.0), F.col("L") - F.col("level"))).alias("ty"),
    ).distinct()
    x, y = F.col("_x"), F.col("_y")
    per_point = Window.partitionBy(*key_cols)
    # At the top level the data's bounding box spans less than half a tile,
    # so every occupied top tile is within one tile of each point's own.
    side = float(2.0**top)
    near = F.explode(F.array(*[F.lit(v) for v in (-1, 0, 1)]))
    seeds = pts.withColumn("dx", near).withColumn("dy", near).select(
        *key_cols,
        "_x",
        "_y",
        (F.floor(F.col("_x") / side) + F.col("dx")).alias("tx"),
        (F.floor(F.col("_y") / side) + F.col("dy")).alias("ty"),
    )
    cand = seeds.join(pyramid.filter(F.col("L") == top).select("tx", "ty"), ["tx", "ty"], "inner")
    measured = None
    for level in range(top, lmin - 1, -1):
        mind, maxd = _tile_min_max(x, y, level)
        cand = cand.withColumn("mind", mind).withColumn("maxd", maxd)
        if level in present:
            here = own.filter(F.col("level") == level).select("tx", "ty", "cell_id", "west", "east", "south", "north")
            m = cand.join(here, ["tx", "ty"], "inner").select(
                *key_cols,
                "cell_id",
                _box_distance(x, y, F.col("west"), F.col("east"), F.col("south"), F.col("north")).alias("d"),
                contains(x, y).alias("inside"),
            )
            measured = m if measured is None else measured.unionByName(m)
        if level == lmin:
            break
        kept = cand.withColumn("u", F.min("maxd").over(per_point)).filter(F.col("mind") <= F.col("u"))
        children = pyramid.filter(F.col("L") == level - 1).select(
            "tx", "ty", F.floor(F.col("tx") / 2).alias("px"), F.floor(F.col("ty") / 2).alias("py")
        )
        cand = kept.select(*key_cols, "_x", "_y", F.col("tx").alias("px"), F.col("ty").alias("py")).join(
            children, ["px", "py"], "inner"
        ).select(*key_cols, "_x", "_y", "tx", "ty")
    order = F.struct(F.col("d"), (~F.col("inside")).alias("outside"), F.col("cell_id"))
    best = measured.groupBy(*key_cols).agg(F.min(order).alias("b"))
    return best.select(*key_cols, F.col("b.cell_id").alias("cell_id"), F.col("b.d").alias("distance_deg"))


def nearest_cell_for_sensors(legend: DataFrame, cells: DataFrame) -> DataFrame:
    """Per sensor position: the nearest cell and the distance to it in degrees."""
    pos = sensor_positions(legend)
    keys = ["sensor_id", "sensor_lat", "sensor_long"]
    return nearest_cells(pos, cells, "sensor_long", "sensor_lat", keys)
