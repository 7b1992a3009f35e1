"""Sites for new stations against a plain greedy search on made-up cells."""

from __future__ import annotations

import math
import random

import pytest

from cityzones.operators.stations import new_station_sites

CELLS = "cell_id bigint, west double, east double, south double, north double"
POSITIONS = "sensor_id bigint, sensor_lat double, sensor_long double"


def _greedy(cells, weights, stations, sites):
    centre = {c: ((s + n) / 2, (w + e) / 2) for c, w, e, s, n in cells}
    weight = {c: weights.get(c, 0.0) for c in centre}

    def near(cell, place):
        lat, lon = centre[cell]
        return math.hypot(111.2 * (place[0] - lat), 111.2 * math.cos(math.radians(lat)) * (place[1] - lon)) <= 1.0

    covered = {c for c in centre if any(near(c, p[1:]) for p in stations)}
    out = []
    while len(out) < sites:
        gains = {c: math.fsum(weight[d] for d in centre if d not in covered and near(d, centre[c])) for c in centre}
        best = min(gains, key=lambda c: (-round(gains[c], 6), c))
        if round(gains[best], 6) <= 0:
            break
        covered |= {d for d in centre if near(d, centre[best])}
        out.append((len(out) + 1, best, gains[best], math.fsum(weight[c] for c in covered) / math.fsum(weight.values())))
    return out


@pytest.mark.parametrize("sites", [4, 60])
def test_sites_equal_a_plain_greedy_search(spark, sites):
    rnd = random.Random(11)
    cells = [(x * 12 + y, 9 + x / 128, 9 + (x + 1) / 128, 45 + y / 256, 45 + (y + 1) / 256) for x in range(12) for y in range(12)]
    cells.append((999, *cells[40][1:]))  # a made-up second cell in the same place
    # Few different weights, so that many gains are equal; some cells have none.
    weights = {c[0]: float(rnd.choice([0, 1, 1, 2])) for c in cells if rnd.random() < 0.8}
    stations = [(1, 45.01, 9.02), (1, 45.01, 9.02), (2, 10.0, 10.0)]
    got = new_station_sites(
        spark.createDataFrame(cells, CELLS), spark.createDataFrame(list(weights.items()), "cell_id bigint, weight double"),
        spark.createDataFrame(stations, POSITIONS), sites,
    ).collect()
    expected = _greedy(cells, weights, stations, sites)
    assert [tuple(r)[:2] for r in got] == [e[:2] for e in expected]
    assert [tuple(r)[2:] for r in got] == [pytest.approx(e[2:]) for e in expected]


def test_no_site_where_nothing_is_active(spark):
    cells = spark.createDataFrame([(1, 9.0, 9.1, 45.0, 45.1)], CELLS)
    none = spark.createDataFrame([], "cell_id bigint, weight double")
    assert new_station_sites(cells, none, spark.createDataFrame([], POSITIONS)).collect() == []
