"""Readers for the raw inputs, always with declared schemas.

Each reader takes either a path (Parquet by default, or any format Spark can
read) or, with ``table=True``, a catalog table name.  Declared schemas let
Spark prune columns at the scan and keep types stable whatever the files hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cityzones.schemas import (
    ACTIVITY_SCHEMA,
    DELIVERIES_SCHEMA,
    GRID_FILES_SCHEMA,
    SENSOR_LEGEND_SCHEMA,
    SENSOR_READINGS_SCHEMA,
)

ACTIVITY_TABLE = "cell_activity"
DELIVERIES_TABLE = "activity_deliveries"
GRID_TABLE = "grid_geojson"
LEGEND_TABLE = "sensor_legend"
READINGS_TABLE = "sensor_readings"


def table_path(data_dir: str, name: str) -> str:
    """Location of a named input table inside a data folder: ``<dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, source: str, schema: StructType, fmt: str, table: bool) -> DataFrame:
    if table:
        df = spark.table(source)
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return spark.read.schema(schema).format(fmt).load(source)


def read_activity(spark: SparkSession, source: str, fmt: str = "parquet", table: bool = False) -> DataFrame:
    """Telecom activity facts: square_id, time_interval (epoch ms), country_code, five channels."""
    return _read(spark, source, ACTIVITY_SCHEMA, fmt, table)


def read_deliveries(spark: SparkSession, source: str, fmt: str = "parquet", table: bool = False) -> DataFrame:
    """Activity facts as delivered: delivery_id, line_no, arrived_at (epoch ms) and the columns of ``read_activity``."""
    return _read(spark, source, DELIVERIES_SCHEMA, fmt, table)


def read_grid_files(spark: SparkSession, source: str, fmt: str = "parquet", table: bool = False) -> DataFrame:
    """The grid file table: one row per delivered GeoJSON file (file_name, body)."""
    return _read(spark, source, GRID_FILES_SCHEMA, fmt, table)


def read_geojson_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw ``.geojson`` files on storage as the grid file table (file_name, body).

    Each file is read whole, so pretty-printed and single-line files both
    work; the file name is the full path of the file.
    """
    raw = spark.read.text(path, wholetext=True)
    return raw.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("body"))


def read_sensor_legend(spark: SparkSession, source: str, fmt: str = "parquet", table: bool = False) -> DataFrame:
    """Sensor metadata: id, street, lat, long, type and unit."""
    return _read(spark, source, SENSOR_LEGEND_SCHEMA, fmt, table)


def read_sensor_readings(spark: SparkSession, source: str, fmt: str = "parquet", table: bool = False) -> DataFrame:
    """Hourly measurements: sensor_id, time_instant (local wall clock), measurement."""
    return _read(spark, source, SENSOR_READINGS_SCHEMA, fmt, table)
