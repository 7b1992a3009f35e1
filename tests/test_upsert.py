"""Incremental zoning: merging arrivals one by one equals zoning everything
at once, and replaying an arrival changes nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from cityzones.plans import zoning
from cityzones.plans.loads import file_arrivals, merge_activity_batch, merge_arrivals
from tests.compare import assert_same_rows


def test_merging_three_arrivals_equals_batch_zoning(spark, data_root, scratch_dir):
    data_dir = str(data_root / "odd")
    act = spark.read.parquet(f"{data_dir}/cell_activity.parquet")
    # Arrivals made for the test: rows split by square id into three groups,
    # so the later ones also update months already stored.
    parts = [act.filter(F.pmod(F.col("square_id"), 3) == k) for k in range(3)]
    state = f"{scratch_dir}/state"
    # An empty arrival first: nothing stored yet, nothing to merge.
    assert merge_activity_batch(spark, act.limit(0), state, "empty").collect() == []
    for k, part in enumerate(parts):
        got = merge_activity_batch(spark, part, state, f"b{k}")
    expected = zoning.monthly_zones(spark, data_dir, output_dir=f"{scratch_dir}/batch")
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()], "merged")
    replay = merge_activity_batch(spark, parts[1], state, "b1")
    assert_same_rows([tuple(r) for r in replay.collect()], [tuple(r) for r in expected.collect()], "replay")


def test_stored_zones_follow_the_files_of_the_feed(spark, data_root, scratch_dir):
    activity = spark.read.parquet(str(data_root / "sf0.001" / "cell_activity.parquet"))
    feed, state = f"{scratch_dir}/cell_activity.parquet", f"{scratch_dir}/state"

    def stored_zones() -> list[tuple]:
        return [tuple(r) for r in merge_arrivals(spark, file_arrivals(spark, spark.read.parquet(feed)), state).collect()]

    def whole_table() -> list[tuple]:
        return [tuple(r) for r in zoning.monthly_zones(spark, scratch_dir, output_dir=f"{scratch_dir}/batch").collect()]

    activity.filter("square_id % 3 = 0").coalesce(1).write.parquet(feed)
    assert_same_rows(stored_zones(), whole_table(), "one file")
    activity.filter("square_id % 3 = 1").coalesce(1).write.mode("append").parquet(feed)
    assert_same_rows(stored_zones(), whole_table(), "another file beside it")
    # Other rows in place of the merged ones: their sums must not stay.
    activity.filter("square_id % 3 = 2").coalesce(1).write.mode("overwrite").parquet(feed)
    assert_same_rows(stored_zones(), whole_table(), "replaced files")
    assert_same_rows(stored_zones(), whole_table(), "the same files again")
    assert merge_arrivals(spark, [], f"{scratch_dir}/none").count() == 0


def test_files_that_came_together_are_merged_at_once(spark, data_root, scratch_dir):
    activity = spark.read.parquet(str(data_root / "sf0.001" / "cell_activity.parquet"))
    feed, state = f"{scratch_dir}/cell_activity.parquet", f"{scratch_dir}/state"

    def merges() -> int:
        merge_arrivals(spark, file_arrivals(spark, spark.read.parquet(feed)), state)
        return spark.read.parquet(f"{state}/state-1/ledger").agg(F.max("seq")).first()[0]

    activity.repartition(6).write.parquet(feed)
    assert merges() == 1
    activity.repartition(3).write.mode("append").parquet(feed)
    assert merges() == 2
    assert merges() == 2
    found = merge_arrivals(spark, file_arrivals(spark, spark.read.parquet(feed)), state).collect()
    expected = zoning.monthly_zones(spark, scratch_dir, output_dir=f"{scratch_dir}/batch").collect()
    assert_same_rows([tuple(r) for r in found], [tuple(r) for r in expected], "nine files in two merges")
