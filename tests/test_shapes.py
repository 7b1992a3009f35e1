"""Sensors in cells of any form, against a test by angles on made-up polygons."""

from __future__ import annotations

import math
import random

import pytest

from cityzones.operators.spatial import sensors_in_shapes
from cityzones.plans import sensors
from tests.compare import assert_same_rows

SHAPES = "cell_id bigint, west double, east double, south double, north double, coordinates array<array<array<double>>>"
POSITIONS = "sensor_id bigint, sensor_lat double, sensor_long double"


def _turned(ring, angle):
    c, s = math.cos(angle), math.sin(angle)
    return [[9 + c * x - s * y, 45 + s * x + c * y] for x, y in ring]


def _square(x, y, side):
    return [(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]


def _around(ring, x, y) -> bool:
    """The ring goes once around a point inside it, and the angles cancel for one outside."""
    turn = 0.0
    for (ax, ay), (bx, by) in zip(ring, ring[1:]):
        turn += math.remainder(math.atan2(by - y, bx - x) - math.atan2(ay - y, ax - x), math.tau)
    return abs(turn) > 3


def test_rotated_cells_and_holes(spark):
    # A made-up grid turned by half a radian; every third cell has a hole.
    shapes = []
    for i in range(5):
        for j in range(5):
            rings = [_turned(_square(i, j, 1), 0.5)] + ([_turned(_square(i + 0.3, j + 0.3, 0.4), 0.5)[::-1]] if (i + j) % 3 == 0 else [])
            lon, lat = zip(*rings[0])
            shapes.append((i * 5 + j, min(lon), max(lon), min(lat), max(lat), rings))
    rnd = random.Random(2)
    points = [(k, 45 + rnd.uniform(-3, 8), 9 + rnd.uniform(-4, 7)) for k in range(1500)]
    expected = [(k, lat, lon, s[0]) for k, lat, lon in points for s in shapes if sum(_around(r, lon, lat) for r in s[5]) == 1]
    got = sensors_in_shapes(spark.createDataFrame(points, POSITIONS), spark.createDataFrame(shapes, SHAPES)).collect()
    assert len(expected) > 200
    assert_same_rows([tuple(r) for r in got], expected, "rotated cells")


def test_a_point_on_a_common_border_has_one_cell(spark):
    # Two made-up triangles that share a slanted edge; the points lie on it, as well as floats can.
    a, b, c, d = [0.0, 0.0], [3.0, 0.0], [3.0, 1.0], [0.0, 1.0]
    shapes = [(1, 0.0, 3.0, 0.0, 1.0, [[a, b, c, a]]), (2, 0.0, 3.0, 0.0, 1.0, [[a, c, d]])]
    points = [(k, k / 97 / 3, k / 97) for k in range(1, 291)]
    got = sensors_in_shapes(spark.createDataFrame(points, POSITIONS), spark.createDataFrame(shapes, SHAPES)).collect()
    assert sorted(r["sensor_id"] for r in got) == [p[0] for p in points]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_boxes_give_the_same_cells_as_the_box_test(spark, data_root, dataset):
    data_dir = str(data_root / dataset)
    boxes = [tuple(r) for r in sensors.sensors_in_cells(spark, data_dir).collect()]
    assert boxes
    assert_same_rows([tuple(r) for r in sensors.sensors_in_shapes(spark, data_dir).collect()], boxes, dataset)
