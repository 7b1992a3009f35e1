"""Boundary cases of the calendar and every job on empty inputs."""

from __future__ import annotations

import pytest

from cityzones.operators import profiles as P
from cityzones.plans import activity, loads
from cityzones.schemas import ACTIVITY_SCHEMA, DELIVERIES_SCHEMA, GRID_FILES_SCHEMA, SENSOR_LEGEND_SCHEMA, SENSOR_READINGS_SCHEMA
from cityzones.streaming import jobs as streaming


def test_calendar_boundaries(spark):
    # Made-up rows: 17:00:00 and 17:00:01 local on a winter day, a UTC instant on
    # 31 October that is already 1 November in Rome, and both clock changes.
    rows = [
        (1, 1383580800000, 39),  # 2013-11-04 17:00:00 local: work
        (1, 1383580801000, 39),  # 17:00:01 local: off
        (2, 1793489400000, 39),  # 2026-10-31 23:30 UTC = 2026-11-01 00:30 local
        (3, 1774744200000, 39),  # 2026-03-29 00:30 UTC = 01:30 CET, before the spring change
        (3, 1774747800000, 39),  # 01:30 UTC = 03:30 CEST, after it
    ]
    df = spark.createDataFrame([(*r, 1.0, None, None, None, None) for r in rows], ACTIVITY_SCHEMA)
    cal = {(r["square_id"], r["time_interval"]): r for r in P.activity_calendar(df).collect()}
    assert cal[(1, 1383580800000)]["is_work"] is True
    assert cal[(1, 1383580801000)]["is_work"] is False
    nov = cal[(2, 1793489400000)]
    assert (nov["month"], str(nov["date_activity"]), str(nov["datetime"])) == ("2026-11", "2026-11-01", "2026-11-01 00:30:00")
    assert str(cal[(3, 1774744200000)]["datetime"]) == "2026-03-29 01:30:00"
    assert str(cal[(3, 1774747800000)]["datetime"]) == "2026-03-29 03:30:00"


@pytest.fixture(scope="module")
def empty_city(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("empty"))
    for name, schema in [
        ("cell_activity", ACTIVITY_SCHEMA),
        ("activity_deliveries", DELIVERIES_SCHEMA),
        ("grid_geojson", GRID_FILES_SCHEMA),
        ("sensor_legend", SENSOR_LEGEND_SCHEMA),
        ("sensor_readings", SENSOR_READINGS_SCHEMA),
    ]:
        spark.createDataFrame([], schema).write.parquet(f"{d}/{name}.parquet")
    return d


def test_streaming_jobs_on_empty_feed(spark, empty_city, scratch_dir):
    got = streaming.streaming_daily_profile(spark, empty_city, output_dir=f"{scratch_dir}/o", checkpoint_location=f"{scratch_dir}/c")
    assert got.collect() == []
