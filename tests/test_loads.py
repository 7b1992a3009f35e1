"""The date-partitioned activity table follows its input, and readers see whole versions."""

from __future__ import annotations

import duckdb

from cityzones.plans.loads import PARTITIONED_ACTIVITY_SCHEMA, activity_partitioned_write
from cityzones.sources.upsert import read_table, replace_table
from tests.compare import assert_same_rows


def test_table_follows_a_smaller_input(spark, data_root, tmp_path):
    # Made for the test: the whole table, then half of its squares at the same path.
    path = str(tmp_path / "cell_activity.parquet")
    for share in ("true", "square_id % 2 = 0"):
        rows = duckdb.read_parquet(str(data_root / "sf0.001" / "cell_activity.parquet")).filter(share)
        rows.write_parquet(path)
        got = activity_partitioned_write(spark, str(tmp_path), output_dir=str(tmp_path / "out"))
        assert_same_rows([tuple(r)[:-1] for r in got.collect()], rows.fetchall(), share)
    assert len(got.filter("date_activity = date'2026-10-20'").inputFiles()) <= len(got.inputFiles())


def test_readers_keep_the_old_version_until_the_new_one_is_complete(spark, tmp_path):
    table = str(tmp_path / "table")
    rows = lambda n: spark.range(n).selectExpr("id as square_id", "date'2026-10-20' as date_activity")
    schema = "square_id long, date_activity date"
    replace_table(rows(5), table, "date_activity")
    before = read_table(spark, table, schema)
    # A run that stops half-way: its files are there, but were never committed.
    rows(9).write.partitionBy("date_activity").parquet(f"{table}/version-stopped")
    assert read_table(spark, table, schema).count() == 5
    replace_table(rows(3), table, "date_activity")
    assert (before.count(), read_table(spark, table, schema).count()) == (5, 3)
    assert read_table(spark, str(tmp_path / "none"), PARTITIONED_ACTIVITY_SCHEMA).count() == 0
