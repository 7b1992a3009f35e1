"""Loading the inputs of a data folder, and where jobs put their outputs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from cityzones.functions.calendar import DEFAULT_TZ
from cityzones.operators.grid import kept_cells
from cityzones.operators.profiles import activity_calendar
from cityzones.sources.tables import (
    ACTIVITY_TABLE,
    DELIVERIES_TABLE,
    GRID_TABLE,
    LEGEND_TABLE,
    READINGS_TABLE,
    read_activity,
    read_deliveries,
    read_grid_files,
    read_sensor_legend,
    read_sensor_readings,
    table_path,
)

OUTPUT_DIR_CONF = "spark.cityzones.outputDir"


def activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_activity(spark, table_path(data_dir, ACTIVITY_TABLE))


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_deliveries(spark, table_path(data_dir, DELIVERIES_TABLE))


def calendar(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    return activity_calendar(activity(spark, data_dir), tz)


def grid_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_grid_files(spark, table_path(data_dir, GRID_TABLE))


def cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept valid cells with box and corners (see ``operators.grid.kept_cells``).

    The grid is small next to the activity feed, so jobs that use the cells
    twice re-derive them rather than paying for a stored copy.
    """
    return kept_cells(grid_files(spark, data_dir))


def legend(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sensor_legend(spark, table_path(data_dir, LEGEND_TABLE))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sensor_readings(spark, table_path(data_dir, READINGS_TABLE))


def output_root(spark: SparkSession) -> str:
    """``spark.cityzones.outputDir`` if set, else ``cityzones`` under the SQL warehouse folder."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/cityzones"
    return root.rstrip("/")


def job_output(spark: SparkSession, data_dir: str, job: str, output_dir: str | None) -> str:
    """The output folder of a job: ``output_dir`` or ``<root>/<job>/<input-hash>``."""
    if output_dir:
        return output_dir.rstrip("/")
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{job}/{tag}"
