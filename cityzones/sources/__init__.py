"""Readers of the raw inputs and writers of the job outputs."""

from cityzones.sources.sinks import (
    read_tsv,
    write_geojson_per_group,
    write_tsv,
)
from cityzones.sources.tables import (
    read_activity,
    read_geojson_files,
    read_grid_files,
    read_sensor_legend,
    read_sensor_readings,
    table_path,
)

__all__ = [
    "read_activity",
    "read_geojson_files",
    "read_grid_files",
    "read_sensor_legend",
    "read_sensor_readings",
    "read_tsv",
    "table_path",
    "write_geojson_per_group",
    "write_tsv",
]
