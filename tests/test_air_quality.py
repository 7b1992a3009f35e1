"""Levels between stations: estimates by tile equal a plain calculation for every cell, hour and station."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cityzones.operators.air_quality import cells_in_reach, estimated_levels

# Made up for the test: cells three to six kilometres apart, and (position, hour, type, value of each sensor there).
CELLS = [(10 * i + j, 9.0 + 0.06 * i, 9.01 + 0.06 * i, 45.0 + 0.04 * j, 45.01 + 0.04 * j) for i in range(4) for j in range(5)]
CENTRE = ((45.0 + 45.01) / 2, (9.0 + 9.01) / 2)
FIRST, NEXT = dt.datetime(2026, 10, 31, 23), dt.datetime(2026, 11, 1, 4)
READ = [
    (CENTRE, FIRST, "NO2", [10.0]),
    ((45.06, 9.05), FIRST, "NO2", [30.0, 50.0]),
    ((45.06, 9.05), NEXT, "NO2", [20.0]),
    ((45.11, 9.13), FIRST, "NO2", [0.1]),
    ((45.11, 9.13), NEXT, "NO2", [0.1]),
    ((45.11, 9.13), NEXT, None, [math.nan]),
    ((45.15, 9.20), NEXT, "O3", [7.0]),
    ((47.0, 9.05), NEXT, "O3", [1000.0]),
]


def _expected() -> dict[tuple, tuple[int, float, float]]:
    near = defaultdict(list)
    for cell, west, east, south, north in CELLS:
        lat, lon = (south + north) / 2, (west + east) / 2
        for (y, x), hour, kind, values in READ:
            km = math.hypot(111.2 * (y - lat), 111.2 * math.cos(math.radians(lat)) * (x - lon))
            if km <= 10:
                near[hour, cell, kind] += [(km, v) for v in values]
    out = {}
    for key, found in near.items():
        used = [(1.0, v) for km, v in found if km == 0] or [(1 / km**2, v) for km, v in found]
        out[key] = len(found), min(found)[0], sum(w * v for w, v in used) / sum(w for w, _ in used)
    return out


@pytest.fixture(scope="module")
def inputs(spark):
    cells = spark.createDataFrame(CELLS, "cell_id long, west double, east double, south double, north double")
    rows = [(y, x, hour, kind, len(v), sum(v), min(v), max(v)) for (y, x), hour, kind, v in READ]
    levels = spark.createDataFrame(rows, "sensor_lat double, sensor_long double, hour timestamp_ntz, sensor_type string, n long, total double, least double, most double")
    return levels, cells_in_reach(cells, levels.select("sensor_lat", "sensor_long").distinct())


def test_estimates_by_time(inputs):
    found = {(r.hour, r.cell_id, r.sensor_type): (r.stations, r.nearest_km, r.estimate) for r in estimated_levels(*inputs, "hour").collect()}
    expected = _expected()
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert found[key] == pytest.approx(values, rel=1e-12, nan_ok=True), key


def test_a_days_hours_share_one_row(inputs):
    levels, pairs = inputs
    rows = estimated_levels(levels.withColumn("date", F.to_date("hour")), pairs, "date", F.hour("hour"), 24, ["estimate"]).collect()
    assert len({(r.date, r.cell_id, r.sensor_type) for r in rows}) == len(rows)
    at = lambda r, h: (dt.datetime.combine(r.date, dt.time(h)), r.cell_id, r.sensor_type)
    found = {at(r, h): level for r in rows for h, level in enumerate(r.estimate) if level is not None}
    assert found == pytest.approx({key: values[2] for key, values in _expected().items()}, rel=1e-12, nan_ok=True)
