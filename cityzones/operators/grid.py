"""The square grid: parsing delivered GeoJSON files, validating features and
deriving per-cell corners and bounding boxes.

Input is the grid file table ``(file_name, body)``: one row per delivered
GeoJSON FeatureCollection.  Everything is parsed with a declared schema by
``from_json``, so a feature with a bad id keeps its other fields, and a file
that is not valid JSON is rejected whole.  One file is one row, so a large
grid should arrive as many files; the work is spread over them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityzones.functions.text import double_text
from cityzones.schemas import GEOJSON_COLLECTION_SCHEMA

CORNER_COLUMNS = [f"{axis}{i}" for i in range(1, 6) for axis in ("lat", "lon")]
BOX_COLUMNS = ["west", "east", "south", "north"]


# Property keys that carry the cell id: the first present one is used.
ID_KEYS = ("cellId", "cellID")


def _integer_value(v: Column) -> Column:
    """A JSON value as BIGINT when it is a JSON integer; null for text, decimals, null or absent."""
    is_int = F.schema_of_variant(v).isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    return F.when(is_int, F.try_variant_get(v, "$", "bigint"))


def _feature_id(f: Column) -> Column:
    props = f["properties"]
    primary, fallback = ID_KEYS
    return F.when(
        F.map_contains_key(props, primary), _integer_value(F.element_at(props, primary))
    ).otherwise(_integer_value(F.element_at(props, fallback)))


def parse_grid_files(grid_files: DataFrame) -> DataFrame:
    """``(file_name, body)`` -> ``(file_name, parsed, features)``.

    ``parsed`` is false when the body is not one valid JSON FeatureCollection
    (for example a truncated resend); ``features`` is then null.
    """
    doc = F.from_json(F.col("body"), GEOJSON_COLLECTION_SCHEMA)
    # One JSON value and nothing after it: the parsers stop after the first
    # value, so the body is also parsed inside brackets, where any text after
    # the value breaks the array, and it must end with the object's brace.
    single = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]"))).isNotNull() & F.regexp(
        F.col("body"), F.lit(r"\}\s*$")
    )
    parsed = (
        single
        & (doc["type"] == F.lit("FeatureCollection"))
        & doc["features"].isNotNull()
    )
    return grid_files.select(
        "file_name",
        F.coalesce(parsed, F.lit(False)).alias("parsed"),
        F.when(parsed, doc["features"]).alias("features"),
    )


def grid_features(parsed: DataFrame) -> DataFrame:
    """One row per feature of every parsed file: file, 0-based index, id, polygon.

    The outer explode with a filter on the generated index keeps every
    predicate above the parse: a filter on the parsed document itself would
    be pushed below the projection and parse each body once more.
    """
    exploded = parsed.select(
        "file_name", F.posexplode_outer("features").alias("feature_index", "f")
    ).filter(F.col("feature_index").isNotNull())
    return exploded.select(
        "file_name",
        F.col("feature_index").cast("int").alias("feature_index"),
        _feature_id(F.col("f")).alias("cell_id"),
        F.col("f")["geometry"]["coordinates"].alias("coordinates"),
    )


def _ring0(coords: Column) -> Column:
    return F.get(coords, 0)


def corners(features: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """First five vertices of ring 0 as ``lat1, lon1 … lat5, lon5`` ([lon, lat] order)."""
    ring = _ring0(F.col("coordinates"))
    cols = []
    for i in range(1, 6):
        vertex = F.get(ring, i - 1)
        cols.append(F.get(vertex, 1).alias(f"lat{i}"))
        cols.append(F.get(vertex, 0).alias(f"lon{i}"))
    keep = keep if keep is not None else ["file_name", "feature_index", "cell_id"]
    return features.select(*keep, *cols)


def grid_corners(grid_files: DataFrame) -> DataFrame:
    """One row per feature of every parsed file with its five named corners."""
    return corners(grid_features(parse_grid_files(grid_files)))


def _with_validity(features: DataFrame) -> DataFrame:
    ring = _ring0(F.col("coordinates"))
    n_vertices = F.coalesce(F.size(ring), F.lit(0))
    reason = (
        F.when(F.col("cell_id").isNull(), F.lit("missing_id"))
        .when(n_vertices < 4, F.lit("short_ring"))
    )
    return features.withColumn("reason", reason)


def _boxes(features: DataFrame) -> DataFrame:
    ring = _ring0(F.col("coordinates"))
    lons = F.transform(ring, lambda v: F.get(v, 0))
    lats = F.transform(ring, lambda v: F.get(v, 1))
    return features.select(
        "*",
        F.array_min(lons).alias("west"),
        F.array_max(lons).alias("east"),
        F.array_min(lats).alias("south"),
        F.array_max(lats).alias("north"),
    )


def kept_cells(grid_files: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct valid cell id, from the feature that wins the tie-break.

    The kept feature is the valid one in the smallest file_name, earliest in
    that file.  Columns: cell_id, file_name, feature_index, the box
    (west, east, south, north) and the ten corner columns of that feature, and the
    columns ``also`` of it, such as its whole ``coordinates``.
    A min over a struct keyed by (file_name, feature_index) picks it with a
    partial aggregate, so a cell delivered many times cannot skew a task.
    """
    feats = _with_validity(grid_features(parse_grid_files(grid_files)))
    valid = _boxes(feats.filter(F.col("reason").isNull()))
    valid = corners(valid, keep=["file_name", "feature_index", "cell_id", *BOX_COLUMNS, *also])
    payload = ["file_name", "feature_index", *BOX_COLUMNS, *CORNER_COLUMNS, *also]
    best = valid.groupBy("cell_id").agg(F.min(F.struct(*payload)).alias("k"))
    return best.select("cell_id", *[F.col("k")[c].alias(c) for c in payload])


def grid_cells_load(grid_files: DataFrame) -> DataFrame:
    """One bounding box per valid cell id: cell_id, west, east, south, north."""
    return kept_cells(grid_files).select("cell_id", *BOX_COLUMNS)


def grid_quarantine(grid_files: DataFrame) -> DataFrame:
    """Every rejected file ('unparsable') or feature ('missing_id', 'short_ring')."""
    parsed = parse_grid_files(grid_files)
    bad_files = parsed.filter(~F.col("parsed")).select(
        "file_name",
        F.lit(None).cast("int").alias("feature_index"),
        F.lit("unparsable").alias("reason"),
    )
    bad_features = (
        _with_validity(grid_features(parsed))
        .filter(F.col("reason").isNotNull())
        .select("file_name", "feature_index", "reason")
    )
    return bad_files.unionByName(bad_features)


def grid_feature_arrays(grid_files: DataFrame) -> DataFrame:
    """Per parsed file, the parallel arrays of feature ids and polygons."""
    parsed = parse_grid_files(grid_files).filter("parsed")
    return parsed.select(
        "file_name",
        F.transform("features", _feature_id).alias("cell_ids"),
        F.transform("features", lambda f: f["geometry"]["coordinates"]).alias("polygons"),
    )


def grid_cells_from_arrays(arrays: DataFrame) -> DataFrame:
    """Pair ``cell_ids`` and ``polygons`` position by position, stopping at the shorter."""
    exploded = arrays.select(
        "file_name", "polygons", F.posexplode("cell_ids").alias("feature_index", "cell_id")
    )
    return exploded.filter(F.col("feature_index") < F.size("polygons")).select(
        "file_name",
        F.col("feature_index").cast("int").alias("feature_index"),
        "cell_id",
        F.get(F.col("polygons"), F.col("feature_index")).alias("coordinates"),
    )


def grid_flat_coordinates(grid_files: DataFrame) -> DataFrame:
    """Each feature's numbers (ring, vertex, lon then lat) joined with ',' as text."""
    feats = grid_features(parse_grid_files(grid_files))
    numbers = F.flatten(F.flatten(F.col("coordinates")))
    return feats.select(
        "file_name",
        "feature_index",
        "cell_id",
        F.array_join(F.transform(numbers, double_text), ",").alias("coordinates"),
    )


def grid_from_flat_coordinates(flat: DataFrame) -> DataFrame:
    """Read the comma-separated coordinates back into ten numeric corner columns."""
    parts = F.split(F.col("coordinates"), ",")
    cols = []
    for i in range(1, 6):
        cols.append(F.get(parts, 2 * i - 1).try_cast("double").alias(f"lat{i}"))
        cols.append(F.get(parts, 2 * i - 2).try_cast("double").alias(f"lon{i}"))
    return flat.select("file_name", "feature_index", "cell_id", *cols)


def grid_corners_text(corner_rows: DataFrame) -> DataFrame:
    """Corners as cut text: longitude to 7 characters, latitude to 8; never rounded."""
    # One text conversion over an array of the ten values keeps the generated
    # code small; the cut width alternates lat (8) and lon (7).
    values = F.array(*[F.col(c) for c in CORNER_COLUMNS])
    texts = F.transform(values, double_text)
    cols = []
    for k, c in enumerate(CORNER_COLUMNS):
        width = 8 if c.startswith("lat") else 7
        cols.append(F.substring(F.get(texts, k), 1, width).alias(c))
    return corner_rows.select("file_name", "feature_index", "cell_id", *cols)
