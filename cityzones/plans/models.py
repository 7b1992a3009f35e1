"""Jobs that fit a model to the city's activity and apply it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityzones.operators import models as M
from cityzones.operators.sensors import hourly_values
from cityzones.operators.spatial import sensors_in_cells
from cityzones.plans import inputs
from cityzones.sources.intermediate import materialize, scratch_folder


def _hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored, since models go over it several times: the feed itself is read once."""
    return materialize(M.hourly_totals(inputs.calendar(spark, data_dir)), scratch_folder(spark, "hourly") + "/totals")


def activity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every square's hourly activity on the day after the feed's last one."""
    hourly = _hourly(spark, data_dir)
    last = hourly.agg(F.max("date")).first()[0] or dt.date(1970, 1, 1)
    return M.forecast_day(hourly, last + dt.timedelta(days=1))


def square_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squares grouped by the shape of their week."""
    return M.rhythm_clusters(_hourly(spark, data_dir))


def pollution_from_activity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly pollution of every located sensor as its cell's activity lets expect it, beside what was measured."""
    legend = inputs.legend(spark, data_dir)
    cells = inputs.cells(spark, data_dir).select("cell_id", "west", "east", "south", "north")
    values = hourly_values(inputs.readings(spark, data_dir)).groupBy("sensor_id", F.date_trunc("hour", "time_instant").cast("timestamp_ntz").alias("at")).agg(F.avg("value").alias("value"))
    return M.pollution_from_activity(sensors_in_cells(legend, cells), legend, values, _hourly(spark, data_dir))


__all__ = ["activity_forecast", "pollution_from_activity_model", "square_rhythm_clusters"]
