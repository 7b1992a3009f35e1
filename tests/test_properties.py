"""Laws the jobs must keep on the real tables and on awkward made-up rows."""

from __future__ import annotations

import glob
import json
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cityzones.functions.text import double_text
from cityzones.operators import profiles as P
from cityzones.plans import activity, air_quality, loads, reports, zoning
from cityzones.schemas import ACTIVITY_SCHEMA
from cityzones.sources.sinks import read_tsv, write_tsv
from tests.compare import assert_same_rows


def test_results_do_not_depend_on_session_time_zone(spark, data_root):
    data_dir = str(data_root / "odd")
    before = [tuple(r) for r in zoning.slot_profile(spark, data_dir).collect()]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = [tuple(r) for r in zoning.slot_profile(spark, data_dir).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert_same_rows(after, before, "session time zone")


def test_repeated_autumn_hour_merges_into_one_local_slot(spark):
    # Made-up rows: 02:30 local on 2026-10-25 happens twice (00:30 and 01:30 UTC).
    rows = [(7, 1792888200000, 39, 1.0, None, None, None, None), (7, 1792891800000, 39, 2.0, None, None, None, None)]
    cal = P.activity_calendar(spark.createDataFrame(rows, ACTIVITY_SCHEMA))
    slots = P.slot_profile(cal).collect()
    assert len(slots) == 1 and slots[0]["sum_activity"] == 3.0
    assert str(slots[0]["datetime"]) == "2026-10-25 02:30:00"


def test_domestic_and_foreign_counts_add_up_to_rows(spark, data_root):
    data_dir = str(data_root / "odd")
    daily = zoning.daily_profile(spark, data_dir)
    rows = spark.read.parquet(f"{data_dir}/cell_activity.parquet").count()
    total = daily.agg(F.sum(F.col("call_code_it") + F.col("call_code_not_it"))).first()[0]
    assert total == rows


def test_monthly_zones_one_row_per_square_and_month(spark, data_root, scratch_dir):
    z = zoning.monthly_zones(spark, str(data_root / "odd"), output_dir=scratch_dir)
    assert z.count() == z.select("square_id", "month").distinct().count()


def test_tsv_round_trip_keeps_awkward_text(spark, scratch_dir):
    # Made-up values: tab, quotes, blanks at both ends, empty, null, Cyrillic.
    values = ["Via\tdei Gelsomini", 'a "quoted" name', "  padded  ", "", None, "Улица Тестовая 4", "semi;colon,comma"]
    df = spark.createDataFrame([(i, v, float(i) / 3) for i, v in enumerate(values)], "k long, s string, x double")
    write_tsv(df, f"{scratch_dir}/t", order_by=["k"])
    assert len(glob.glob(f"{scratch_dir}/t/part-*")) == 1
    back = read_tsv(spark, f"{scratch_dir}/t", df.schema).orderBy("k").collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in df.orderBy("k").collect()]


def test_partitioned_load_is_rerun_safe(spark, data_root, scratch_dir):
    data_dir = str(data_root / "odd")
    first = loads.activity_partitioned_write(spark, data_dir, output_dir=scratch_dir).count()
    second = loads.activity_partitioned_write(spark, data_dir, output_dir=scratch_dir)
    rows = spark.read.parquet(f"{data_dir}/cell_activity.parquet").count()
    assert first == rows and second.count() == rows
    versions = glob.glob(f"{scratch_dir}/cell_activity_by_date/version-*")
    assert len(versions) == 2 and all(len(glob.glob(f"{v}/date_activity=*")) >= 28 for v in versions)


def test_double_text_is_plain_and_round_trips(spark):
    xs = [9.0, 45.376953125, 0.0001, 1.23e8, -2.5e-7, 123456789012.5, 0.1, -0.0, 1e21, 5e-324]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(double_text("x")).collect()]
    for x, s in zip(xs, got):
        assert "E" not in s and "." in s, s
        assert float(s) == x
    assert got[:4] == ["9.0", "45.376953125", "0.0001", "123000000.0"]


def _exact_slot_values(spark, data_dir):
    cal = P.activity_calendar(spark.read.parquet(f"{data_dir}/cell_activity.parquet"))
    slots = cal.groupBy("square_id", "time_interval").agg(F.sum("activity").alias("a"))
    out = defaultdict(list)
    for r in slots.collect():
        out[r[0]].append(r[2])
    return out


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_error(spark, data_root, dataset):
    data_dir = str(data_root / dataset)
    exact = _exact_slot_values(spark, data_dir)
    for r in activity.approx_activity_quantiles(spark, data_dir).collect():
        vals = sorted(exact[r["square_id"]])
        n = len(vals)
        assert r["slots"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            # The same slot sums computed by another job may differ in the last bits.
            ranks = [i + 1 for i, v in enumerate(vals) if math.isclose(v, got, rel_tol=1e-9, abs_tol=1e-9)]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_distinct_countries_within_bounds(spark, data_root, dataset):
    data_dir = str(data_root / dataset)
    cal = P.activity_calendar(spark.read.parquet(f"{data_dir}/cell_activity.parquet"))
    exact = {
        (r[0], r[1]): r[2]
        for r in cal.groupBy("square_id", "month").agg(F.count_distinct("country_code")).collect()
    }
    for r in activity.approx_distinct_countries(spark, data_dir).collect():
        e = exact[(r["square_id"], r["month"])]
        assert abs(r["countries"] - e) <= 0.15 * e + 1e-9


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_heavy_hitters_report_every_square_above_one_percent(spark, data_root, dataset):
    data_dir = str(data_root / dataset)
    df = spark.read.parquet(f"{data_dir}/cell_activity.parquet")
    n = df.count()
    shares = {r[0]: r[1] / n for r in df.groupBy("square_id").count().collect()}
    got = {r[0]: r[1] for r in activity.heavy_hitter_squares(spark, data_dir).collect()}
    assert {k for k, s in shares.items() if s >= 0.01} <= set(got)
    assert all(shares[k] >= 0.009 and abs(v - shares[k]) <= 0.001 for k, v in got.items())


def test_geojson_export_parses_to_the_zone_map(spark, data_root, scratch_dir):
    data_dir = str(data_root / "sf0.01")
    docs = reports.zone_map_geojson_export(spark, data_dir, output_dir=scratch_dir).collect()
    rows = reports.zone_map_export(spark, data_dir, output_dir=scratch_dir).collect()
    by_month = defaultdict(dict)
    for r in rows:
        by_month[r["month"]][r["square_id"]] = r
    for d in docs:
        doc = json.loads(d["body"])
        assert doc["type"] == "FeatureCollection" and len(doc["features"]) == d["features"]
        assert {f["properties"]["cellId"] for f in doc["features"]} == set(by_month[d["month"]])
        for f in doc["features"]:
            r = by_month[d["month"]][f["properties"]["cellId"]]
            assert f["properties"]["zone"] == r["zone"] and f["properties"]["activity"] == r["activity"]
            assert f["geometry"]["coordinates"][0][0] == [r["lon1"], r["lat1"]]
    files = glob.glob(f"{scratch_dir}/zones_geojson/month=*/*.geojson")
    assert len(files) == len(docs)
    for f in files:
        doc = json.load(open(f, encoding="utf-8"))
        month = f.rsplit("/", 1)[1].removesuffix(".geojson")
        assert doc["type"] == "FeatureCollection" and len(doc["features"]) == len(by_month[month])


def test_sql_views_are_queryable_by_name(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    zoning.zones_sql_views(spark, data_dir)
    for view in ("depend_activities", "avg_activities", "zones"):
        assert spark.sql(f"SELECT count(*) FROM {view}").first()[0] > 0


@pytest.mark.parametrize(
    "job",
    [zoning.monthly_zones, zoning.slot_zones, zoning.slot_zones_literal, activity.neighbour_activity, reports.sensor_zone_report],
)
def test_plans_run_no_python_code(spark, data_root, job):
    df = job(spark, str(data_root / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_distributed_dense_rank_equals_window_rank(spark):
    from pyspark.sql import Window

    from cityzones.operators.ranking import dense_rank_desc

    # Made-up values with ties and several groups, spread over many partitions.
    rows = [(g, k, float((k * 7919) % 23) - 5.0) for g in range(4) for k in range(300)]
    df = spark.createDataFrame(rows, "g int, k int, v double").repartition(13)
    got = dense_rank_desc(df, "g", "v").select("g", "k", "v", "dense_rank").collect()
    w = Window.partitionBy("g").orderBy(F.desc("v"))
    expected = df.withColumn("dense_rank", F.dense_rank().over(w).cast("int")).collect()
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in expected], "dense rank")


def _formatted_plan(spark, df) -> str:
    mode = spark.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize(
    "job",
    [
        zoning.monthly_profile,
        zoning.zone_changes,
        zoning.slot_zones,
        zoning.slot_zones_literal,
        zoning.zones_sql_views,
        activity.month_over_month_activity,
        activity.neighbour_activity,
        activity.heavy_hitter_squares,
        activity.square_monthly_rank,
        activity.square_monthly_rank_top,
        activity.crowd_events,
        activity.activity_quality_report,
        reports.sensor_zone_report_monthly,
        reports.activity_pollution_correlation,
        air_quality.district_report,
        air_quality.readings_with_activity,
    ],
)
def test_activity_feed_is_scanned_at_most_once(spark, data_root, job):
    df = job(spark, str(data_root / "sf0.001"))
    plan = _formatted_plan(spark, df)
    scans = plan.count("cell_activity.parquet]")
    assert scans <= 1, f"{job.__name__} scans the activity feed {scans} times"


def test_connected_components_on_long_chains_and_isolated_nodes(spark):
    from cityzones.operators.graph import connected_components

    # Made-up graph: a 40-node path written in shuffled order, a ring, and isolated nodes, in two groups.
    path = list(range(100, 140))
    order = path[::2] + path[1::2]
    edges = []
    for a, b in zip(path, path[1:]):
        edges += [(1, a, b), (1, b, a)]
    ring = [7, 3, 9, 5]
    for a, b in zip(ring, ring[1:] + ring[:1]):
        edges += [(2, a, b), (2, b, a)]
    nodes = [(1, n) for n in order] + [(1, 500)] + [(2, n) for n in ring] + [(2, 1)]
    nd = spark.createDataFrame(nodes, "g int, node long")
    ed = spark.createDataFrame(edges, "g int, src long, dst long")
    got = connected_components(nd, ed, ["g"]).collect()
    expected = [(1, n, 100) for n in path] + [(1, 500, 500)] + [(2, n, 3) for n in ring] + [(2, 1, 1)]
    assert_same_rows([tuple(r) for r in got], expected, "components")


def test_multi_file_zone_export_is_globally_ordered(spark, data_root, scratch_dir):
    zoning.monthly_zones(spark, str(data_root / "sf0.01"), output_dir=scratch_dir)
    parts = sorted(glob.glob(f"{scratch_dir}/zones/part-*"))
    keys = [
        (int(ln.split("\t")[0]), ln.split("\t")[1])
        for p in parts
        for ln in open(p, encoding="utf-8").read().splitlines()
    ]
    assert keys == sorted(keys) and len(keys) == len(set(keys))
