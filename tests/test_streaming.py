"""Streaming jobs: after the whole feed, results equal the batch jobs, also
across a stop and restart with files arriving in two waves."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from cityzones.plans.sql import all_queries
from cityzones.plans import sensors as batch_sensors
from cityzones.streaming import jobs as S
from tests.compare import assert_same_rows


def _split_feed(spark, src: str, dest: str, pieces: int, order_col: str) -> list[str]:
    """Write a table as ``pieces`` files in order of ``order_col`` under ``dest``/parts-<k>."""
    df = spark.read.parquet(src)
    bounds = df.select(F.percentile_approx(order_col, [i / pieces for i in range(1, pieces)], 10000)).first()[0]
    edges = [None, *bounds, None]
    folders = []
    for k in range(pieces):
        part = df
        if edges[k] is not None:
            part = part.filter(F.col(order_col) > edges[k])
        if edges[k + 1] is not None:
            part = part.filter(F.col(order_col) <= edges[k + 1])
        folder = f"{dest}/parts-{k}"
        part.coalesce(1).write.parquet(folder)
        folders.append(folder)
    return folders


def _feed_from(spark, folders: list[str], feed_dir: str, name: str) -> None:
    """Place the part files of ``folders`` into the feed folder ``feed_dir``/``name``.parquet."""
    for k, folder in enumerate(folders):
        spark.read.parquet(folder).coalesce(1).write.mode("append").parquet(f"{feed_dir}/{name}.parquet")


def test_streaming_sensor_totals_equals_batch(spark, data_root, scratch_dir):
    data_dir = str(data_root / "odd")
    parts = _split_feed(spark, f"{data_dir}/sensor_readings.parquet", f"{scratch_dir}/split", 3, "time_instant")
    feed = f"{scratch_dir}/feed"
    _feed_from(spark, parts[:1], feed, "sensor_readings")
    spark.read.parquet(f"{data_dir}/sensor_legend.parquet").write.parquet(f"{feed}/sensor_legend.parquet")
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    S.streaming_sensor_totals(spark, feed, output_dir=out, checkpoint_location=ck)
    _feed_from(spark, parts[1:], feed, "sensor_readings")
    got = S.streaming_sensor_totals(spark, feed, output_dir=out, checkpoint_location=ck, max_files_per_trigger=1)
    expected = batch_sensors.sensor_totals(spark, data_dir)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()], "sensor totals")


def test_watermarked_windows_are_a_subset_of_all_windows(spark, data_root, scratch_dir):
    data_dir = str(data_root / "sf0.01")
    closed = S.streaming_hourly_activity_watermark(
        spark, data_dir, output_dir=f"{scratch_dir}/w", checkpoint_location=f"{scratch_dir}/wck"
    )
    full = S.streaming_hourly_activity(spark, data_dir, output_dir=f"{scratch_dir}/a", checkpoint_location=f"{scratch_dir}/ack")
    keys = ["square_id", "window_start"]
    assert closed.count() > 0
    assert closed.join(full, keys, "left_anti").count() == 0
    # With one batch nothing is late, so every emitted window is complete.
    diff = closed.join(full.select(*keys, F.col("rows").alias("r2")), keys).filter(F.col("rows") != F.col("r2"))
    assert diff.count() == 0


def test_watermark_drops_rows_later_than_the_bound(spark, scratch_dir):
    from cityzones.schemas import ACTIVITY_SCHEMA

    feed = f"{scratch_dir}/feed"
    hour = 3_600_000
    t0 = 1_792_000_800_000  # a whole UTC hour
    # Made-up activity: hours 0-9 of one square, then a late file with rows for
    # hour 1 (far behind the watermark) and hour 8 (within the two-hour bound).
    first = [(5, t0 + h * hour, 39, 1.0, None, None, None, None) for h in range(10)]
    late = [(5, t0 + 1 * hour + 600_000, 39, 100.0, None, None, None, None), (5, t0 + 8 * hour + 600_000, 39, 10.0, None, None, None, None)]
    spark.createDataFrame(first, ACTIVITY_SCHEMA).coalesce(1).write.parquet(f"{feed}/cell_activity.parquet")
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    S.streaming_hourly_activity_watermark(spark, feed, output_dir=out, checkpoint_location=ck, lateness="2 hours")
    spark.createDataFrame(late, ACTIVITY_SCHEMA).coalesce(1).write.mode("append").parquet(f"{feed}/cell_activity.parquet")
    got = S.streaming_hourly_activity_watermark(spark, feed, output_dir=out, checkpoint_location=ck, lateness="2 hours")
    rows = {r["window_start"]: (r["rows"], r["activity"]) for r in got.collect()}
    # Hour 1 closed long before the late row came: it keeps its one on-time row.
    assert rows[t0 + hour] == (1, 1.0)
    # Windows still open when the stream stopped (within two hours of the last event) are not emitted.
    assert t0 + 9 * hour not in rows
    assert all(start < t0 + 8 * hour for start in rows)


@pytest.mark.parametrize("job", [S.streaming_daily_profile, S.streaming_sensor_totals, S.streaming_hourly_activity, S.streaming_hourly_activity_watermark])
def test_a_replaced_file_is_read_anew(spark, data_root, tmp_path, job):
    # Made for the test: half of each table first, then the whole of it at the same path.
    feed = tmp_path / "feed"
    feed.mkdir()
    for share in ("square_id % 2 = 0", "true"):
        for name in ("cell_activity", "sensor_readings", "sensor_legend"):
            rows = duckdb.read_parquet(str(data_root / "sf0.001" / f"{name}.parquet"))
            rows.filter(share if name == "cell_activity" else share.replace("square_id", "sensor_id") if name == "sensor_readings" else "true").write_parquet(str(feed / f"{name}.parquet"))
        got = job(spark, str(feed), output_dir=str(tmp_path / "out")).collect()
    again = job(spark, str(feed), output_dir=str(tmp_path / "out")).collect()
    fresh = job(spark, str(feed), output_dir=str(tmp_path / "fresh")).collect()
    assert fresh
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in fresh], job.__name__)
    assert_same_rows([tuple(r) for r in again], [tuple(r) for r in fresh], job.__name__)
