"""Sensor jobs: enrichment, totals, positions in cells, and hourly series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cityzones.operators import quality as Q
from cityzones.operators import sensors as S
from cityzones.operators import spatial as SP
from cityzones.operators.grid import kept_cells
from cityzones.plans import inputs


def _boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.cells(spark, data_dir).select("cell_id", "west", "east", "south", "north")


def readings_with_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings enriched with their sensor's legend rows."""
    return S.readings_with_legend(inputs.readings(spark, data_dir), inputs.legend(spark, data_dir))


def sensor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time total per distinct sensor description."""
    return S.sensor_totals(inputs.readings(spark, data_dir), inputs.legend(spark, data_dir))


def sensor_totals_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time totals keyed by street and coordinates cut to eight characters of text (legacy keys)."""
    return S.sensor_totals_literal(inputs.readings(spark, data_dir), inputs.legend(spark, data_dir))


def sensors_in_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cell containing each sensor position (tile equi-join, then exact test)."""
    return SP.sensors_in_cells(inputs.legend(spark, data_dir), _boxes(spark, data_dir))


def sensors_in_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cell whose polygon contains each sensor position, for rotated cells and cells with holes too."""
    shapes = kept_cells(inputs.grid_files(spark, data_dir), also=("coordinates",))
    return SP.sensors_in_shapes(inputs.legend(spark, data_dir), shapes)


def sensor_cell_theta(spark: SparkSession, data_dir: str) -> DataFrame:
    """The literal six-comparison sensor/cell test against every kept cell."""
    return SP.sensor_cell_theta(inputs.legend(spark, data_dir), inputs.cells(spark, data_dir))


def cells_without_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells containing no sensor position."""
    return SP.cells_without_sensor(inputs.legend(spark, data_dir), _boxes(spark, data_dir))


def sensor_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and month: valid readings, total and mean."""
    return S.sensor_monthly_totals(inputs.readings(spark, data_dir))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and day: hours with and without a valid value."""
    return S.reading_gaps(inputs.readings(spark, data_dir))


def rolling_pollution_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 24-hour mean of each sensor's hourly values."""
    return S.rolling_pollution_24h(inputs.readings(spark, data_dir))


def pollution_exceedance_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, type and month: hours above the pollutant's hourly limit."""
    return S.pollution_exceedance_hours(inputs.readings(spark, data_dir), inputs.legend(spark, data_dir))


def sensor_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: least-squares trend of daily mean pollution."""
    return S.sensor_trend(inputs.readings(spark, data_dir))


def readings_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: quality counts of the readings feed."""
    return Q.readings_quality(inputs.readings(spark, data_dir), inputs.legend(spark, data_dir))


def legend_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per legend sensor: repeats, conflicts, coordinates, grid placement, readings, types."""
    legend = inputs.legend(spark, data_dir)
    located = SP.sensors_in_cells(legend, _boxes(spark, data_dir))
    return Q.legend_validation(legend, inputs.readings(spark, data_dir), located)


def nearest_cell_for_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor position: the nearest cell (containing cell first) and its distance."""
    return SP.nearest_cell_for_sensors(inputs.legend(spark, data_dir), _boxes(spark, data_dir))
