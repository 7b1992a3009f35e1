"""Zoning jobs: calendar, profiles, thresholds, zones and their SQL views."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cityzones.operators import profiles as P
from cityzones.operators import zoning as Z
from cityzones.operators.reports import zone_districts as districts_of
from cityzones.operators.spatial import touching_cell_pairs
from cityzones.plans import inputs
from cityzones.sources.intermediate import materialize, scratch_folder
from cityzones.sources.sinks import read_tsv, write_tsv

ZONES_SCHEMA = T.StructType(
    [
        T.StructField("square_id", T.LongType()),
        T.StructField("month", T.StringType()),
        T.StructField("activity", T.DoubleType()),
        T.StructField("zone", T.StringType()),
    ]
)

_SQL_DIR = Path(__file__).parent


def activity_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every activity row with local calendar columns, total activity and flags."""
    return inputs.calendar(spark, data_dir)


def daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per square and local day: totals, zero-filled work/off means, origin counts."""
    return P.daily_profile(inputs.calendar(spark, data_dir))


def global_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zoning threshold: mean work/off gap over all square-days."""
    return P.global_threshold(P.daily_profile(inputs.calendar(spark, data_dir)))


def monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per square and month: means of the day measures, plus the global threshold."""
    return P.monthly_profile(P.daily_profile(inputs.calendar(spark, data_dir)))


def slot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per square and local slot: totals, work/off means, origin counts."""
    return P.slot_profile(inputs.calendar(spark, data_dir))


def daily_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per square and local day: mean slot gap, the slot chain's threshold."""
    return P.daily_threshold(P.slot_profile(inputs.calendar(spark, data_dir)))


def monthly_zones(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, single_file: bool = False
) -> DataFrame:
    """The default zoning job: zones per square and month, exported as TSV.

    Writes ``<output>/zones`` as headerless tab-separated text, overwritten
    each run, with rows ordered by square_id, month: across part files in
    file-name order (range-partitioned, sorted in parallel), or in one file
    with ``single_file=True``.  Returns the written rows.
    """
    zones = Z.monthly_zones(inputs.calendar(spark, data_dir))
    path = inputs.job_output(spark, data_dir, "monthly_zones", output_dir) + "/zones"
    write_tsv(zones, path, order_by=["square_id", "month"], single_file=single_file)
    return read_tsv(spark, path, ZONES_SCHEMA)


def zone_counts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squares per zone and month, with the share of the month's squares."""
    return Z.zone_counts_by_month(Z.monthly_zones(inputs.calendar(spark, data_dir)))


def zone_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squares whose zone changed from the previous calendar month."""
    return Z.zone_changes(Z.monthly_zones(inputs.calendar(spark, data_dir)))


def slot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corrected slot chain: zone histogram per square, month and day threshold."""
    return Z.slot_zones(inputs.calendar(spark, data_dir))


def slot_zones_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy slot chain: twelve-hour slot text, row counts as origin counts, every day's threshold."""
    return Z.slot_zones_literal(inputs.activity(spark, data_dir))


def zone_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts: connected edge-adjacent squares sharing a zone, per month."""
    zones = Z.monthly_zones(inputs.calendar(spark, data_dir))
    cells = inputs.cells(spark, data_dir).select("cell_id", "west", "east", "south", "north")
    return districts_of(zones, cells, touching_cell_pairs(cells))


def zones_sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register ``depend_activities``, ``avg_activities`` and ``zones`` as session views.

    The daily profiles come from the DataFrame operators; the monthly
    profiles and the zone rule are plain SQL over them, so analysts can read,
    change and rerun the monthly zoning in SQL.  Returns ``SELECT * FROM zones``.

    The daily profiles are stored first, so the views read them and not the
    activity feed.  They last until ``remove_intermediates`` is called.
    """
    daily = P.daily_profile(inputs.calendar(spark, data_dir))
    materialize(daily, scratch_folder(spark, "zones_sql_views")).createOrReplaceTempView("depend_activities")
    for name in ("avg_activities", "zones"):
        spark.sql((_SQL_DIR / f"view_{name}.sql").read_text()).createOrReplaceTempView(name)
    return spark.table("zones")
