"""Models against simpler guesses on held-out days, and against rhythms planted in made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from cityzones.operators import models as M
from cityzones.plans import inputs, models

HOURLY = "square_id long, date date, hour int, activity double"


def test_forecast_beats_last_week_on_the_last_day(spark, data_root):
    hourly = M.hourly_totals(inputs.calendar(spark, str(data_root / "sf0.01"))).cache()
    last = hourly.agg(F.max("date")).first()[0]
    errors = M.forecast_errors(hourly, last).first()
    assert errors.forecast < errors.last_week
    hourly.unpersist()


def test_forecast_of_a_day_by_hand(spark):
    # Made-up square: 10 at noon on Mondays, 4 on Tuesdays, nothing on the other days of two weeks.
    monday = dt.date(2026, 10, 5)
    rows = [(1, monday + dt.timedelta(days=d), 12, {0: 10.0, 1: 4.0}.get(d % 7, 0.0)) for d in range(14)]
    got = {r.hour.hour: r for r in M.forecast_day(spark.createDataFrame(rows, HOURLY), monday + dt.timedelta(days=14), prior_days=2).collect()}
    assert len(got) == 24 and got[12].last_week == 10.0 and got[3].forecast == 0.0
    assert got[12].forecast == pytest.approx((20 + 2 * 28 / 10) / 4)


def test_clusters_find_planted_rhythms_in_any_row_order(spark):
    # Made-up squares: offices, homes and weekend spots of very different size, with noise, and one without activity.
    draw = random.Random(1)
    busy = [lambda d, h: d < 5 and 9 <= h < 17, lambda d, h: h >= 18, lambda d, h: d >= 5]
    monday = dt.date(2026, 10, 5)
    rows = []
    for square in range(60):
        kind, size = (0 if square < 30 else 1 if square < 50 else 2), 10 ** draw.uniform(0, 4)
        rows += [(square, monday + dt.timedelta(days=d), h, size * (10 * busy[kind](d, h) + draw.random())) for d in range(7) for h in range(24)]
    rows.append((60, monday, 0, 0.0))
    found = []
    for _ in range(2):
        draw.shuffle(rows)
        found.append({r.square_id: (r.cluster, r.squares) for r in M.rhythm_clusters(spark.createDataFrame(rows, HOURLY).repartition(3), k=3).collect()})
    assert found[0] == found[1]
    assert found[0] == {s: (0, 30) if s < 30 else (1, 20) if s < 50 else (2, 10) for s in range(60)} | {60: (None, None)}


def test_activity_explains_pollution_better_than_the_mean(spark, data_root):
    found = models.pollution_from_activity_model(spark, str(data_root / "sf0.1")).filter("held_out and value is not null and sensor_mean is not null")
    # Pollutants differ in scale, so each error counts in units of its own pollutant's mean.
    errors = found.groupBy("sensor_type").agg(F.avg(F.abs(F.expr("value - expected"))).alias("model"), F.avg(F.abs(F.expr("value - sensor_mean"))).alias("mean"), F.count("*").alias("n")).collect()
    assert errors and sum(r.n * r.model / r["mean"] for r in errors) < sum(r.n for r in errors)


def test_pollution_model_recovers_a_planted_slope(spark):
    # Made-up sensor: 50, plus 5 in the afternoon, plus 3 for each unit of logarithmic activity.
    draw = random.Random(4)
    start = dt.datetime(2026, 10, 5)
    hourly, values = [], []
    for k in range(24 * 21):
        at, busy = start + dt.timedelta(hours=k), draw.uniform(1, 100)
        hourly.append((7, at.date(), at.hour, busy))
        values.append((1, at, 50 + 5 * (at.hour >= 12) + 3 * math.log1p(busy)))
    located = spark.createDataFrame([(1, 45.0, 9.0, 7)], "sensor_id long, sensor_lat double, sensor_long double, cell_id long")
    legend = spark.createDataFrame([(1, " no2")], "sensor_id long, sensor_type string")
    got = M.pollution_from_activity(located, legend, spark.createDataFrame(values, "sensor_id long, at timestamp_ntz, value double"), spark.createDataFrame(hourly, HOURLY))
    rows = got.filter("held_out").collect()
    assert len(rows) == 24 * 7 and all(abs(r.value - r.expected) < 0.5 for r in rows)
