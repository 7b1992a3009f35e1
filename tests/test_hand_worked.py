"""Hand-worked cases: a tiny made-up city whose expected zones, slot
histograms and sensor report were computed by hand."""

from __future__ import annotations

import json

import pytest

from cityzones.plans import reports, sensors, zoning
from cityzones.schemas import ACTIVITY_SCHEMA, GRID_FILES_SCHEMA, SENSOR_LEGEND_SCHEMA
from tests.compare import assert_same_rows

N = None
# Made-up activity rows (square, epoch ms, country, five channels); local times
# in the comments are Europe/Rome.
ACTIVITY = [
    (1, 1383555600000, 39, 10.0, 10.0, 20.0, 20.0, 40.0),  # 2013-11-04 10:00, all channels
    (1, 1383591600000, 39, N, N, N, N, 20.0),  # 20:00, null channels
    (2, 1383570000000, 39, 10.0, N, N, N, N),  # 14:00 work
    (2, 1383598800000, 39, N, N, N, N, 90.0),  # 22:00 off
    (2, 1383678000000, 39, N, 17.0, N, N, N),  # next day 20:00
    (3, 1383551400000, 44, N, N, N, N, N),  # 08:50, all null still counts
    (3, 1383552000000, 33, 4.0, N, N, N, N),  # 09:00, start included
    (3, 1383580800000, N, N, N, 4.0, N, N),  # 17:00, end included, null code is foreign
    (3, 1383581400000, 39, N, N, N, 4.0, N),  # 17:10, just past the end
    (4, 1383523800000, 39, 6.0, N, N, N, N),  # 01:10
    (4, 1383567000000, 33, 2.0, N, N, N, N),  # 13:10, tied origin counts
]


def _feature(cell_id, w, e, s, n, key="cellId"):
    ring = [[w, n], [e, n], [e, s], [w, s], [w, n]]  # NW, NE, SE, SW, NW
    return {"type": "Feature", "properties": {key: cell_id}, "geometry": {"type": "Polygon", "coordinates": [ring]}}


GRID = {
    "type": "FeatureCollection",
    "features": [
        _feature(1, 9.0, 9.25, 45.0, 45.25),
        _feature(2, 9.25, 9.5, 45.0, 45.25, key="cellID"),
        _feature(3, 9.0, 9.25, 45.25, 45.5),
        _feature(4, 9.25, 9.5, 45.25, 45.5),
    ],
}

# Made-up sensor legend and readings.
LEGEND = [
    (101, "Via Esempio Uno", 45.125, 9.125, "NO2", "ug/m3"),
    (102, "Via Due", 45.125, 9.25, "PM10", "ug/m3"),  # on the shared edge of cells 1 and 2
    (103, "Via Tre", 45.25, 9.25, "O3", "ug/m3"),  # on the corner shared by all four cells
    (104, "Via Quattro", 45.125, 8.5, "NO2", "ug/m3"),  # west of the grid
    (105, "Via Cinque", 45.375, 9.125, "NO2", "ug/m3"),  # no readings
]
READINGS = [
    (101, "2013-11-04 10:00:00", 10.0),
    (101, "2013-11-04 11:00:00", 20.5),
    (101, "2013-11-04 12:00:00", N),
    (102, "2013-11-04 10:00:00", 7.0),
    (103, "2013-11-04 10:00:00", N),
    (104, "2013-11-04 10:00:00", 3.0),
    (999, "2013-11-04 10:00:00", 5.0),  # not in the legend
]


@pytest.fixture(scope="module")
def city(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("city"))
    spark.createDataFrame(ACTIVITY, ACTIVITY_SCHEMA).write.parquet(f"{d}/cell_activity.parquet")
    grid_rows = [("grid/a.geojson", json.dumps(GRID))]
    spark.createDataFrame(grid_rows, GRID_FILES_SCHEMA).write.parquet(f"{d}/grid_geojson.parquet")
    spark.createDataFrame(LEGEND, SENSOR_LEGEND_SCHEMA).write.parquet(f"{d}/sensor_legend.parquet")
    rd = spark.createDataFrame(READINGS, "sensor_id long, t string, measurement double")
    rd.selectExpr("sensor_id", "cast(t as timestamp_ntz) as time_instant", "measurement").write.parquet(
        f"{d}/sensor_readings.parquet"
    )
    return d


def test_monthly_zones_hand_worked(spark, city, scratch_dir):
    got = zoning.monthly_zones(spark, city, output_dir=scratch_dir).collect()
    expected = [
        (1, "2013-11", 40.0, "business"),
        (2, "2013-11", 28.5, "residential"),
        (3, "2013-11", 1.0, "tourist"),
        (4, "2013-11", 2.0, "business"),
    ]
    assert_same_rows([tuple(r) for r in got], expected, "monthly_zones")
    threshold = zoning.global_threshold(spark, city).first()[0]
    assert threshold == pytest.approx(20.0)


@pytest.mark.parametrize("single_file", [True, False])
def test_monthly_zones_files_are_ordered_tsv(spark, city, scratch_dir, single_file):
    zoning.monthly_zones(spark, city, output_dir=scratch_dir, single_file=single_file)
    import glob

    parts = sorted(glob.glob(f"{scratch_dir}/zones/part-*"))
    if single_file:
        assert len(parts) == 1
    lines = [ln for p in parts for ln in open(p, encoding="utf-8").read().splitlines()]
    assert [ln.split("\t")[0] for ln in lines] == ["1", "2", "3", "4"]
    assert lines[2] == "3\t2013-11\t1.0\ttourist"


def test_slot_zones_hand_worked(spark, city):
    got = zoning.slot_zones(spark, city).collect()
    expected = [
        (1, "2013-11", 60.0, "business", 2),
        (2, "2013-11", 17.0, "business", 1),
        (2, "2013-11", 50.0, "business", 1),
        (2, "2013-11", 50.0, "residential", 1),
        (3, "2013-11", 3.0, "business", 1),
        (3, "2013-11", 3.0, "residential", 1),
        (3, "2013-11", 3.0, "tourist", 1),
        (4, "2013-11", 4.0, "residential", 1),
        (4, "2013-11", 4.0, "tourist", 1),
    ]
    assert_same_rows([tuple(r) for r in got], expected, "slot_zones")


def test_slot_zones_literal_hand_worked(spark, city):
    got = zoning.slot_zones_literal(spark, city).collect()
    expected = [
        (1, "November", 60.0, "business", 2),
        (2, "November", 17.0, "business", 3),
        (2, "November", 50.0, "business", 3),
        (3, "November", 3.0, "business", 2),
        (3, "November", 3.0, "residential", 1),
        (4, "November", 4.0, "business", 1),
    ]
    assert_same_rows([tuple(r) for r in got], expected, "slot_zones_literal")


def test_sensor_zone_report_hand_worked(spark, city, scratch_dir):
    got = reports.sensor_zone_report(spark, city, output_dir=scratch_dir)
    rows = {r["sensor_id"]: r for r in got.collect()}
    assert set(rows) == {101, 102, 103}
    assert (rows[101]["square_id"], rows[101]["zone"], rows[101]["total_measurement"]) == (1, "business", 30.5)
    assert (rows[102]["square_id"], rows[102]["zone"], rows[102]["total_measurement"]) == (2, "residential", 7.0)
    assert (rows[103]["square_id"], rows[103]["zone"], rows[103]["total_measurement"]) == (4, "business", None)
    # Corners follow [lon, lat]: vertex 1 is the north-west corner of cell 1.
    assert (rows[101]["lat1"], rows[101]["lon1"], rows[101]["lat3"], rows[101]["lon3"]) == (45.25, 9.0, 45.0, 9.25)


def test_sensors_in_cells_edges_go_east_and_north(spark, city):
    got = sensors.sensors_in_cells(spark, city).select("sensor_id", "cell_id").collect()
    assert sorted(tuple(r) for r in got) == [(101, 1), (102, 2), (103, 4), (105, 3)]


def test_nearest_cell_assigns_off_grid_sensor(spark, city):
    got = {r["sensor_id"]: r for r in sensors.nearest_cell_for_sensors(spark, city).collect()}
    assert got[104]["cell_id"] == 1 and got[104]["distance_deg"] == pytest.approx(0.5)
    assert got[103]["cell_id"] == 4 and got[103]["distance_deg"] == 0.0


def test_literal_theta_matches_every_cell_east_of_the_sensor(spark, city):
    got = sensors.sensor_cell_theta(spark, city).select("sensor_id", "cell_id").collect()
    by_sensor = {}
    for s, c in got:
        by_sensor.setdefault(s, set()).add(c)
    assert by_sensor[104] == {1, 2, 3, 4}


def test_ordered_options_sort_results(spark, city):
    from cityzones.operators import profiles as P
    from cityzones.operators import zoning as Z
    from cityzones.plans import inputs

    cal = inputs.calendar(spark, city)
    daily = [(r["square_id"], r["month"], r["date_activity"]) for r in P.daily_profile(cal, ordered=True).collect()]
    assert daily == sorted(daily)
    zones = [(r["square_id"], r["month"]) for r in Z.monthly_zones(cal, ordered=True).collect()]
    assert zones == sorted(zones)
    slots = [(r["square_id"], r["datetime"]) for r in P.slot_profile(cal, ordered=True).collect()]
    assert slots == sorted(slots)


def test_labels_and_work_hours_are_parameters(spark, city):
    from cityzones.operators import profiles as P
    from cityzones.operators import zoning as Z
    from cityzones.plans import inputs

    # Russian labels, as older outputs spell the zones.
    labels = {"tourist": "туристическая зона", "business": "Рабочая зона", "residential": "Жилая зона"}
    zones = {r["square_id"]: r["zone"] for r in Z.monthly_zones(inputs.calendar(spark, city), labels).collect()}
    assert zones == {1: "Рабочая зона", 2: "Жилая зона", 3: "туристическая зона", 4: "Рабочая зона"}
    # With working hours ending at 16:59:59, the 17:00 row of square 3 becomes off-hours.
    act = inputs.activity(spark, city)
    cal = P.activity_calendar(act, work_end_seconds=17 * 3600 - 1)
    row = cal.filter("square_id = 3 AND time_interval = 1383580800000").first()
    assert row["is_work"] is False
