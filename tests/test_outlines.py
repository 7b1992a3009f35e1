"""District outlines against a plain search on made-up city maps, drawn square by square."""

from __future__ import annotations

import json
import random
from pathlib import Path

import pytest

from cityzones.operators.outlines import district_borders, district_outlines
from cityzones.plans import reports, zoning

BOXES = "cell_id bigint, west double, east double, south double, north double"
DISTRICTS = "month string, square_id bigint, zone string, district_id bigint, district_size bigint"


def _areas(squares: set) -> list[set]:
    """Groups of squares that share an edge."""
    left, found = set(squares), []
    while left:
        group, todo = set(), [left.pop()]
        while todo:
            x, y = todo.pop()
            group.add((x, y))
            near = {(x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)} & left
            left -= near
            todo += near
        found.append(group)
    return found


def _signed_area(ring) -> float:
    return sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in zip(ring, ring[1:])) / 2


def _inside(ring, x: float, y: float) -> bool:
    crossed = [(x1, y1, x2, y2) for (x1, y1), (x2, y2) in zip(ring, ring[1:]) if x1 == x2 and x1 > x and min(y1, y2) < y < max(y1, y2)]
    return len(crossed) % 2 == 1


def _outlines(spark, maps: list[set], size: int):
    boxes = [(x * size + y, float(x), x + 1.0, y / 2, (y + 1) / 2) for x in range(size) for y in range(size)]
    rows, districts = [], {}
    for month, squares in enumerate(maps):
        for group in _areas(squares):
            first = min(x * size + y for x, y in group)
            districts[str(month), first] = group
            rows += [(str(month), x * size + y, "business", first, len(group)) for x, y in group]
    found = district_outlines(district_borders(spark.createDataFrame(rows, DISTRICTS), spark.createDataFrame(boxes, BOXES)))
    return districts, found


def test_outlines_cover_exactly_their_squares(spark):
    rnd, size = random.Random(5), 9
    maps = [{(x, y) for x in range(size) for y in range(size) if rnd.random() < share} for share in (0.5, 0.6, 0.7, 0.8, 0.9, 1.0) for _ in range(4)]
    districts, found = _outlines(spark, maps, size)
    found = found.collect()
    assert {(r["month"], r["district_id"]) for r in found} == set(districts)
    for r in found:
        group = districts[r["month"], r["district_id"]]
        shape = json.loads(r["outline"])
        rings = shape["coordinates"]
        outside = {(x, y) for x in range(-1, size + 1) for y in range(-1, size + 1)} - group
        assert shape["type"] == "Polygon" and r["squares"] == len(group)
        assert r["holes"] == len(rings) - 1 == len(_areas(outside)) - 1
        assert _signed_area(rings[0]) > 0 and all(_signed_area(hole) < 0 for hole in rings[1:])
        assert sum(map(_signed_area, rings)) == len(group) / 2
        assert [ring[0] for ring in rings] == sorted(min(ring) for ring in rings)
        for ring in rings:
            assert ring[0] == ring[-1]
            assert all((a[0] == b[0]) != (b[0] == c[0]) for a, b, c in zip(ring, ring[1:], ring[2:] + ring[1:2]))
        for x in range(size):
            for y in range(size):
                assert (sum(_inside(ring, x + 0.5, (y + 0.5) / 2) for ring in rings) % 2 == 1) == ((x, y) in group)


def test_squares_of_different_sizes_leave_no_seam(spark):
    # A large made-up square beside two small ones that together are as high.
    boxes = [(1, 0.0, 2.0, 0.0, 2.0), (2, 2.0, 3.0, 0.0, 1.0), (3, 2.0, 3.0, 1.0, 2.0)]
    rows = [("2013-11", i, "tourist", 1, 3) for i in (1, 2, 3)]
    found = district_outlines(district_borders(spark.createDataFrame(rows, DISTRICTS), spark.createDataFrame(boxes, BOXES))).collect()
    assert json.loads(found[0]["outline"])["coordinates"] == [[[0, 0], [3, 0], [3, 2], [0, 2], [0, 0]]]


def test_overlapping_and_flat_boxes_do_not_fail(spark):
    # Made-up faults: two cells with one box, one that overlaps them, and one without width.
    boxes = [(1, 0.0, 2.0, 0.0, 2.0), (2, 0.0, 2.0, 0.0, 2.0), (3, 1.0, 3.0, 1.0, 3.0), (4, 5.0, 5.0, 0.0, 1.0)]
    rows = [("2013-11", i, "tourist", 1, 3) for i in (1, 2, 3)] + [("2013-11", 4, "tourist", 4, 1)]
    found = district_outlines(district_borders(spark.createDataFrame(rows, DISTRICTS), spark.createDataFrame(boxes, BOXES))).collect()
    assert [r["district_id"] for r in found] == [1]
    assert sum(map(_signed_area, json.loads(found[0]["outline"])["coordinates"])) == 12


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_written_features_hold_every_district(spark, data_root, scratch_dir, dataset):
    data_dir = str(data_root / dataset)
    for _ in range(2):  # a second run replaces the first one's files
        rows = reports.district_outlines(spark, data_dir, output_dir=scratch_dir).collect()
    lines = [line for part in Path(scratch_dir, "district_outlines").glob("part-*") for line in part.read_text().splitlines()]
    written = {(f["properties"]["month"], f["properties"]["districtId"]): f["geometry"] for f in map(json.loads, lines)}
    assert rows and len(lines) == len(rows)
    assert written == {(r["month"], r["district_id"]): json.loads(r["outline"]) for r in rows}
    districts = zoning.zone_districts(spark, data_dir).select("month", "district_id", "zone", "district_size").distinct()
    assert {tuple(r) for r in districts.collect()} == {(r["month"], r["district_id"], r["zone"], r["squares"]) for r in rows}
