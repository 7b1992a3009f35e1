"""Readers: raw GeoJSON files and catalog tables give what the Parquet tables give."""

from __future__ import annotations

import json
import os

from cityzones.operators.grid import grid_cells_load, grid_quarantine
from cityzones.sources.tables import read_activity, read_geojson_files, read_grid_files
from tests.compare import assert_same_rows


def test_raw_geojson_files_load_like_the_grid_table(spark, data_root, scratch_dir):
    data_dir = str(data_root / "odd")
    table = read_grid_files(spark, f"{data_dir}/grid_geojson.parquet")
    folder = f"{scratch_dir}/geojson"
    os.makedirs(folder)
    for name, body in table.collect():
        flat = name.replace("/", "__")
        with open(f"{folder}/{flat}", "w", encoding="utf-8") as f:
            f.write(body)
    raw = read_geojson_files(spark, folder)
    got = grid_cells_load(raw).collect()
    expected = grid_cells_load(table).collect()
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in expected], "cells from files")
    assert {r["reason"] for r in grid_quarantine(raw).collect()} == {r["reason"] for r in grid_quarantine(table).collect()}


def test_pretty_printed_and_upper_case_key_files_parse(spark, scratch_dir):
    folder = f"{scratch_dir}/pretty"
    os.makedirs(folder)
    ring = [[9.0, 45.5], [9.25, 45.5], [9.25, 45.25], [9.0, 45.25], [9.0, 45.5]]
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"cellID": 7}, "geometry": {"type": "Polygon", "coordinates": [ring]}}]}
    with open(f"{folder}/a.geojson", "w", encoding="utf-8") as f:
        json.dump(doc, f, indent=2)
    cells = grid_cells_load(read_geojson_files(spark, folder)).collect()
    assert [tuple(r) for r in cells] == [(7, 9.0, 9.25, 45.25, 45.5)]


def test_catalog_table_reader_casts_to_the_declared_schema(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    spark.read.parquet(f"{data_dir}/cell_activity.parquet").createOrReplaceTempView("activity_feed")
    from_table = read_activity(spark, "activity_feed", table=True)
    from_path = read_activity(spark, f"{data_dir}/cell_activity.parquet")
    assert from_table.schema == from_path.schema
    assert from_table.count() == from_path.count()


def test_cell_id_rule_uses_cellId_when_present(spark):
    from cityzones.operators.grid import grid_corners

    ring = [[9.0, 45.5], [9.25, 45.5], [9.25, 45.25], [9.0, 45.25], [9.0, 45.5]]

    def feature(props):
        return {"type": "Feature", "properties": props, "geometry": {"type": "Polygon", "coordinates": [ring]}}

    # Made-up features covering each spelling and type of the id key.
    doc = {"type": "FeatureCollection", "features": [
        feature({"cellId": 1}),
        feature({"cellID": 2}),
        feature({"cellId": "3", "cellID": 4}),
        feature({"cellId": None, "cellID": 5}),
        feature({"cellId": 6.5}),
        feature({"name": "no id"}),
    ]}
    files = spark.createDataFrame([("f.geojson", json.dumps(doc))], "file_name string, body string")
    ids = [r["cell_id"] for r in grid_corners(files).orderBy("feature_index").collect()]
    assert ids == [1, 2, None, None, None, None]
    reasons = [r["reason"] for r in grid_quarantine(files).orderBy("feature_index").collect()]
    assert reasons == ["missing_id"] * 4


def test_only_single_feature_collections_parse(spark):
    from cityzones.operators.grid import parse_grid_files

    ok = '{"type": "FeatureCollection", "features": []}'
    # Made-up file bodies, broken in the ways deliveries break.
    bodies = {
        "valid": ok,
        "valid_with_newline": ok + "\n  ",
        "trailing_text": ok + " trailing",
        "two_documents": ok + ok,
        "leading_text": "x" + ok,
        "truncated": ok[:-5],
        "array": "[" + ok + "]",
        "not_a_collection": '{"type": "Feature", "features": []}',
    }
    files = spark.createDataFrame(list(bodies.items()), "file_name string, body string")
    got = {r["file_name"]: r["parsed"] for r in parse_grid_files(files).collect()}
    assert got == {k: k.startswith("valid") for k in bodies}
