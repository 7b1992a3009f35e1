"""Stored results survive new sessions, new data and stops at bad moments."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cityzones.operators.spatial import nearest_cells
from cityzones.plans import reports
from cityzones.schemas import ACTIVITY_SCHEMA
from cityzones.sources import intermediate, upsert
from cityzones.sources.files import path_exists
from cityzones.sources.sinks import read_tsv, write_tsv

HOUR, START = 3_600_000, 1_792_000_800_000

SESSION = """
import sys
from pyspark.sql import SparkSession
from cityzones.streaming import jobs
feed, home = sys.argv[1:]
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2") \\
    .config("spark.sql.warehouse.dir", home + "/warehouse").config("spark.checkpoint.dir", home + "/checkpoints").getOrCreate()
for job in (jobs.streaming_hourly_activity_watermark, jobs.streaming_hourly_activity):
    print("ROWS", *sorted((r.window_start, r.rows) for r in job(spark, feed).collect()), sep=";")
"""


def test_streams_go_on_in_a_new_process(spark, scratch_dir):
    feed, found = f"{scratch_dir}/feed", []
    for first in (0, 10):  # made-up activity: ten hours, then ten more
        rows = [(5, START + h * HOUR, 39, 1.0, None, None, None, None) for h in range(first, first + 10)]
        spark.createDataFrame(rows, ACTIVITY_SCHEMA).coalesce(1).write.mode("append").parquet(f"{feed}/cell_activity.parquet")
        env = os.environ | {"PYTHONPATH": str(Path(__file__).resolve().parents[1])}
        run = subprocess.run([sys.executable, "-c", SESSION, feed, scratch_dir], env=env, capture_output=True, text=True, timeout=300, check=True)
        found.append([x.split(";")[1:] for x in run.stdout.splitlines() if x.startswith("ROWS")])
    (closed, every), (closed_later, every_later) = found
    assert len(closed) < len(closed_later) and closed == closed_later[: len(closed)] and len(closed_later) >= 17
    assert every_later == [str((START + h * HOUR, 1)) for h in range(20)] and every == every_later[:10]


def test_an_interrupted_upsert_loses_no_rows(spark, scratch_dir, monkeypatch):
    def rows(*x):
        return spark.createDataFrame(list(x), "sensor_id long, s double")

    table, schema = f"{scratch_dir}/sums", rows((1, 1.0)).schema
    upsert.upsert(rows((1, 1.0), (2, 2.0)), table, ["sensor_id"])
    with monkeypatch.context() as stop:
        stop.setattr(upsert, "write_text", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            upsert.upsert(rows((1, 5.0)), table, ["sensor_id"])
    assert sorted(map(tuple, upsert.read_table(spark, table, schema).collect())) == [(1, 1.0), (2, 2.0)]
    for _ in range(2):  # the batch comes again, twice
        upsert.upsert(rows((1, 5.0)), table, ["sensor_id"])
        assert sorted(map(tuple, upsert.read_table(spark, table, schema).collect())) == [(1, 5.0), (2, 2.0)]


def test_exported_text_reads_back(spark, scratch_dir):
    texts = ["a\nb", "a\rb", "a\r\nb", "tab\there", 'quo"te', " blank ", "", None, '"', "\n"]
    table = spark.createDataFrame(list(enumerate(texts)), "n int, street string")
    write_tsv(table, f"{scratch_dir}/t", order_by=["n"])
    assert [r.street for r in read_tsv(spark, f"{scratch_dir}/t", table.schema).orderBy("n").collect()] == texts


def test_far_positions_have_a_nearest_cell(spark):
    cells = [(k, 9.0 + k / 256, 9.0 + (k + 1) / 256, 45.0, 45.0 + 1 / 512) for k in range(8)]
    boxes = spark.createDataFrame(cells, "cell_id long, west double, east double, south double, north double")
    points = spark.createDataFrame([(1, 9.01, 4546.4), (2, -7000.0, 45.0), (3, 9.0, 45.0)], "p int, x double, y double")
    got = {r.p: r.cell_id for r in nearest_cells(points, boxes, "x", "y", ["p"]).collect()}
    assert got == {1: 2, 2: 0, 3: 0}


def test_intermediate_tables_can_be_removed(spark):
    folder = intermediate.scratch_folder(spark, "test")
    assert intermediate.materialize(spark.range(3), folder).count() == 3
    home = folder.rsplit("/", 1)[0]
    intermediate.remove_intermediates(spark)
    assert not path_exists(spark, home)
    assert intermediate.scratch_folder(spark, "test").rsplit("/", 1)[0] != home


def test_zone_features_equal_the_zone_map(spark, data_root, scratch_dir):
    data_dir = str(data_root / "sf0.01")
    rows = reports.zone_map_features(spark, data_dir, output_dir=scratch_dir)
    read = rows.withColumn("f", F.from_json("feature", "properties struct<cellId:long,zone:string,month:string>, geometry struct<type:string,coordinates:array<array<array<double>>>>"))
    got = sorted((r.month, r.square_id, r.f.properties.zone, r.f.geometry.coordinates[0][0][0]) for r in read.collect())
    expected = reports.zone_map_export(spark, data_dir, output_dir=scratch_dir).collect()
    assert got == sorted((r.month, r.square_id, r.zone, r.lon1) for r in expected)
    assert spark.read.text(f"{scratch_dir}/zone_features").count() == len(got)
