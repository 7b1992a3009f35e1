"""Spatial joins against brute force on made-up boxes of mixed sizes,
including points on edges and corners and points far from every box."""

from __future__ import annotations

import math
import random

import pytest

from cityzones.operators.spatial import locate_points, nearest_cells, touching_cell_pairs
from tests.compare import assert_same_rows


def _boxes(seed: int):
    # Made-up grid cells for the test: a regular block, some big and tiny boxes,
    # a zero-width box and an overlapping pair.
    rnd = random.Random(seed)
    boxes = []
    cid = 1
    for i in range(6):
        for j in range(5):
            w, s = 9 + i / 256, 45 + j / 512
            boxes.append((cid, w, w + 1 / 256, s, s + 1 / 512))
            cid += 1
    for _ in range(8):
        w = rnd.uniform(8.5, 9.5)
        s = rnd.uniform(44.5, 45.5)
        size = 10 ** rnd.uniform(-5, 0)
        boxes.append((cid, w, w + size, s, s + size * rnd.uniform(0.2, 3)))
        cid += 1
    boxes.append((cid, 9.1, 9.1, 45.1, 45.2))
    boxes.append((cid + 1, 9.0, 9.01, 45.0, 45.005))
    return boxes


def _points(boxes, seed: int):
    rnd = random.Random(seed)
    pts = []
    pid = 0
    for b in boxes[:12]:
        # corners and edge midpoints
        for x in (b[1], (b[1] + b[2]) / 2, b[2]):
            for y in (b[3], (b[3] + b[4]) / 2, b[4]):
                pts.append((pid, x, y))
                pid += 1
    for _ in range(40):
        pts.append((pid, rnd.uniform(7, 11), rnd.uniform(43, 47)))
        pid += 1
    pts.append((pid, -120.0, 30.0))
    return pts


def _inside(p, b):
    return b[1] <= p[1] < b[2] and b[3] <= p[2] < b[4]


def _dist(p, b):
    dx = max(b[1] - p[1], 0.0, p[1] - b[2])
    dy = max(b[3] - p[2], 0.0, p[2] - b[4])
    return math.sqrt(dx * dx + dy * dy)


@pytest.mark.parametrize("seed", [1, 2])
def test_locate_points_equals_all_pairs_test(spark, seed):
    boxes = _boxes(seed)
    pts = _points(boxes, seed)
    cells = spark.createDataFrame(boxes, "cell_id long, west double, east double, south double, north double")
    points = spark.createDataFrame(pts, "pid long, x double, y double")
    got = locate_points(points, cells, "x", "y", ["cell_id"]).select("pid", "cell_id").collect()
    expected = [(p[0], b[0]) for p in pts for b in boxes if _inside(p, b)]
    assert_same_rows([tuple(r) for r in got], expected, "locate")


@pytest.mark.parametrize("seed", [3])
def test_touching_pairs_equal_all_pairs_test(spark, seed):
    boxes = _boxes(seed)
    cells = spark.createDataFrame(boxes, "cell_id long, west double, east double, south double, north double")
    got = touching_cell_pairs(cells).select("cell_id", "other_id").collect()
    expected = [
        (a[0], b[0])
        for a in boxes
        for b in boxes
        if a[0] != b[0] and max(a[1], b[1]) <= min(a[2], b[2]) and max(a[3], b[3]) <= min(a[4], b[4])
    ]
    assert_same_rows([tuple(r) for r in got], expected, "touching")


@pytest.mark.parametrize("seed", [4, 5])
def test_nearest_cells_equals_brute_force(spark, scratch_dir, seed):
    boxes = _boxes(seed)
    pts = _points(boxes, seed)
    cells = spark.createDataFrame(boxes, "cell_id long, west double, east double, south double, north double")
    points = spark.createDataFrame(pts, "pid long, x double, y double")
    got = nearest_cells(points, cells, "x", "y", ["pid"]).collect()
    expected = []
    for p in pts:
        best = min(boxes, key=lambda b: (_dist(p, b), not _inside(p, b), b[0]))
        expected.append((p[0], best[0], _dist(p, best)))
    assert_same_rows([tuple(r) for r in got], expected, "nearest")


def test_nearest_cells_plan_has_no_cartesian_product(spark, scratch_dir):
    boxes = _boxes(6)
    cells = spark.createDataFrame(boxes, "cell_id long, west double, east double, south double, north double")
    points = spark.createDataFrame(_points(boxes, 6), "pid long, x double, y double")
    df = nearest_cells(points, cells, "x", "y", ["pid"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    loc = locate_points(points, cells, "x", "y", ["cell_id"])
    plan = loc._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
