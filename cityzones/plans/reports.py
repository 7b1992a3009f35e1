"""Report jobs joining zones, the grid and the sensors, with their exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cityzones.operators import outlines as O
from cityzones.operators import profiles as P
from cityzones.operators import reports as R
from cityzones.operators import sensors as S
from cityzones.operators import zoning as Z
from cityzones.operators.grid import CORNER_COLUMNS
from cityzones.operators.spatial import sensors_in_cells, touching_cell_pairs
from cityzones.plans import inputs
from cityzones.plans.loads import DAILY_SUMS, DAILY_SUMS_KEYS, daily_from_sums, daily_sums
from cityzones.sources.intermediate import materialize, scratch_folder
from cityzones.sources.sinks import read_tsv, write_geojson_per_group, write_tsv

_D, _S, _L = T.DoubleType(), T.StringType(), T.LongType()

ZONE_MAP_SCHEMA = T.StructType(
    [T.StructField("square_id", _L), T.StructField("month", _S), T.StructField("activity", _D)]
    + [T.StructField(c, _D) for c in CORNER_COLUMNS]
    + [T.StructField("zone", _S)]
)

SENSOR_ZONE_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", _L),
        T.StructField("sensor_lat", _D),
        T.StructField("sensor_long", _D),
        T.StructField("sensor_street_name", _S),
        T.StructField("sensor_type", _S),
        T.StructField("total_measurement", _D),
        T.StructField("square_id", _L),
        T.StructField("month", _S),
        T.StructField("activity", _D),
    ]
    + [T.StructField(c, _D) for c in CORNER_COLUMNS]
    + [T.StructField("zone", _S), T.StructField("uom", _S)]
)


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.monthly_zones(inputs.calendar(spark, data_dir))


def _located(spark: SparkSession, data_dir: str) -> DataFrame:
    boxes = inputs.cells(spark, data_dir).select("cell_id", "west", "east", "south", "north")
    return sensors_in_cells(inputs.legend(spark, data_dir), boxes)


def sensor_zone_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The flagship report: each sensor's all-time total in its cell, per month of
    that cell's zone, with the cell's corners.

    Writes exactly one headerless tab-separated part file to
    ``<output>/measurement`` (overwritten each run; text holding a tab is
    quoted, null is an empty field) and returns the rows as written.
    """
    totals = S.sensor_totals(inputs.readings(spark, data_dir), inputs.legend(spark, data_dir))
    report = R.sensor_zone_report(totals, _zones(spark, data_dir), inputs.cells(spark, data_dir))
    path = inputs.job_output(spark, data_dir, "sensor_zone_report", output_dir) + "/measurement"
    write_tsv(report, path, order_by=["sensor_id", "month"])
    return read_tsv(spark, path, SENSOR_ZONE_REPORT_SCHEMA)


def zone_map_export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Monthly zones with their cell corners, written as one TSV part file to ``<output>/zones_map``."""
    rows = R.zone_map(_zones(spark, data_dir), inputs.cells(spark, data_dir))
    path = inputs.job_output(spark, data_dir, "zone_map_export", output_dir) + "/zones_map"
    write_tsv(rows, path, order_by=["square_id", "month"])
    return read_tsv(spark, path, ZONE_MAP_SCHEMA)


def zone_map_features(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The zone map as GeoJSON features, one per line, over as many files as there are tasks.

    Files land in ``<output>/zone_features``, overwritten each run.
    """
    rows = R.zone_map_features(R.zone_map(_zones(spark, data_dir), inputs.cells(spark, data_dir)))
    path = inputs.job_output(spark, data_dir, "zone_map_features", output_dir) + "/zone_features"
    rows.select("feature").write.mode("overwrite").text(path)
    return rows


def district_outlines(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every district of each month as one outline with its holes.

    The outlines are also written as GeoJSON features, one per line, to
    ``<output>/district_outlines``, overwritten each run.
    """
    cells = inputs.cells(spark, data_dir).select("cell_id", "west", "east", "south", "north")
    districts = R.zone_districts(_zones(spark, data_dir), cells, touching_cell_pairs(cells))
    outlines = O.district_outlines(O.district_borders(districts, cells))
    outlines = materialize(outlines, scratch_folder(spark, "district-outlines") + "/outlines")
    path = inputs.job_output(spark, data_dir, "district_outlines", output_dir) + "/district_outlines"
    O.outline_features(outlines).write.mode("overwrite").text(path)
    return outlines


def zone_map_geojson_export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each month's zone map as one GeoJSON FeatureCollection, one file per month.

    Files land in ``<output>/zones_geojson/month=<yyyy-MM>/<yyyy-MM>.geojson``,
    overwritten per run.
    """
    docs = R.zone_map_geojson(R.zone_map(_zones(spark, data_dir), inputs.cells(spark, data_dir)))
    path = inputs.job_output(spark, data_dir, "zone_map_geojson_export", output_dir) + "/zones_geojson"
    write_geojson_per_group(docs, path, "month")
    return docs


def sensor_zone_report_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per located sensor position and month: its square's zone beside that month's readings."""
    monthly = S.sensor_monthly_totals(inputs.readings(spark, data_dir))
    return R.sensor_zone_report_monthly(_located(spark, data_dir), _zones(spark, data_dir), monthly)


def zone_pollution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pollution by month, zone and sensor type."""
    return R.zone_pollution_summary(
        _located(spark, data_dir), _zones(spark, data_dir), inputs.readings(spark, data_dir), inputs.legend(spark, data_dir)
    )


def activity_pollution_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per located sensor: correlation of its cell's hourly activity with its hourly readings."""
    return R.activity_pollution_correlation(
        _located(spark, data_dir), inputs.activity(spark, data_dir), inputs.readings(spark, data_dir)
    )


def squares_without_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity squares that have no grid cell, with their rows, activity and days."""
    boxes = inputs.cells(spark, data_dir).select("cell_id")
    return R.squares_without_cell(inputs.calendar(spark, data_dir), boxes)


def zone_hourly_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean activity per square-day by local hour for each zone and month."""
    hourly = daily_sums(inputs.calendar(spark, data_dir), F.hour("datetime").alias("hour"))
    # Stored, so that the zones and the rhythm come from one pass over the feed.
    hourly = materialize(hourly, scratch_folder(spark, "zone_hourly_rhythm"))
    daily = daily_from_sums(hourly.groupBy(*DAILY_SUMS_KEYS).agg(*[F.sum(c).alias(c) for c in DAILY_SUMS]))
    return R.zone_hourly_rhythm(hourly, Z.zones_from_monthly(P.monthly_profile(daily)))


def sensor_coverage_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each zone's squares that hold an air-quality sensor, per month."""
    return R.sensor_coverage_by_zone(_zones(spark, data_dir), _located(spark, data_dir))


__all__ = [
    "district_outlines",
    "sensor_coverage_by_zone",
    "squares_without_cell",
    "zone_hourly_rhythm",
    "activity_pollution_correlation",
    "sensor_zone_report",
    "sensor_zone_report_monthly",
    "zone_map_export",
    "zone_map_features",
    "zone_map_geojson_export",
    "zone_pollution_summary",
]
