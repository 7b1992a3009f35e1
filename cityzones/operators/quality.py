"""Data-quality reports for the three feeds.

Repeats and conflicts are counted from one grouped aggregation over whole
rows (distinct rows with their multiplicity), so no row is compared with
another directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityzones.functions.calendar import DEFAULT_TZ, local_epoch_seconds, seconds_to_date
from cityzones.operators.sensors import CLOCK_RESET_BEFORE, MISSING_CODE
from cityzones.schemas import ACTIVITY_CHANNELS


def activity_quality_report(activity: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per local date: rows, repeats, all-null, negative, null-country and unknown-country
    rows, and (square, slot, country) keys that carry conflicting re-deliveries."""
    cols = ["square_id", "time_interval", "country_code", *ACTIVITY_CHANNELS]
    distinct_rows = activity.groupBy(*cols).agg(F.count("*").alias("n"))
    chans = [F.col(c) for c in ACTIVITY_CHANNELS]
    all_null = F.lit(True)
    negative = F.lit(False)
    for c in chans:
        all_null = all_null & c.isNull()
        negative = negative | F.coalesce(c < 0, F.lit(False))
    d = distinct_rows.select(
        "square_id",
        "time_interval",
        "country_code",
        "n",
        seconds_to_date(local_epoch_seconds("time_interval", tz)).alias("date_activity"),
        all_null.alias("all_null"),
        negative.alias("negative"),
    )
    # Per key: how many distinct rows it carries (null codes group together).
    per_key = d.groupBy("date_activity", "square_id", "time_interval", "country_code").agg(
        F.sum("n").alias("rows"),
        F.count("*").alias("versions"),
        F.sum(F.when(F.col("all_null"), F.col("n")).otherwise(0)).alias("all_null_rows"),
        F.sum(F.when(F.col("negative"), F.col("n")).otherwise(0)).alias("negative_rows"),
    )
    code = F.col("country_code")
    return per_key.groupBy("date_activity").agg(
        F.sum("rows").alias("rows"),
        (F.sum("rows") - F.sum("versions")).alias("repeated_rows"),
        F.sum("all_null_rows").alias("all_null_rows"),
        F.sum("negative_rows").alias("negative_rows"),
        F.sum(F.when(code.isNull(), F.col("rows")).otherwise(0)).alias("null_country_rows"),
        F.sum(F.when(code == 0, F.col("rows")).otherwise(0)).alias("unknown_country_rows"),
        F.count_if(F.col("versions") >= 2).alias("conflicting_keys"),
    )


def readings_quality(readings: DataFrame, legend: DataFrame) -> DataFrame:
    """Per sensor of the readings feed: rows, repeats, nulls, missing codes, clock resets,
    instants carried by conflicting rows, and whether the legend knows the sensor."""
    d = readings.groupBy("sensor_id", "time_instant", "measurement").agg(F.count("*").alias("n"))
    per_instant = d.groupBy("sensor_id", "time_instant").agg(
        F.sum("n").alias("rows"),
        F.count("*").alias("versions"),
        F.sum(F.when(F.col("measurement").isNull(), F.col("n")).otherwise(0)).alias("null_rows"),
        F.sum(F.when(F.col("measurement") == MISSING_CODE, F.col("n")).otherwise(0)).alias("missing_code_rows"),
    )
    reset = F.col("time_instant") < F.lit(CLOCK_RESET_BEFORE).cast("timestamp_ntz")
    agg = per_instant.groupBy("sensor_id").agg(
        F.sum("rows").alias("rows"),
        (F.sum("rows") - F.sum("versions")).alias("repeated_rows"),
        F.sum("null_rows").alias("null_rows"),
        F.sum("missing_code_rows").alias("missing_code_rows"),
        F.sum(F.when(reset, F.col("rows")).otherwise(0)).alias("reset_rows"),
        F.count_if(F.col("versions") >= 2).alias("repeated_instants"),
    )
    known = legend.select("sensor_id").distinct().withColumn("in_legend", F.lit(True))
    j = agg.join(known, "sensor_id", "left")
    return j.withColumn("in_legend", F.coalesce(F.col("in_legend"), F.lit(False)))


def legend_validation(legend: DataFrame, readings: DataFrame, located: DataFrame) -> DataFrame:
    """Per legend sensor_id: rows, distinct rows, missing coordinates, whether any of its
    positions lies on the grid, whether it has readings, and distinct normalised types.

    ``located`` is the output of ``sensors_in_cells`` (sensor_id per located position).
    """
    cols = legend.columns
    d = legend.groupBy(*cols).agg(F.count("*").alias("n"))
    agg = d.groupBy("sensor_id").agg(
        F.sum("n").alias("legend_rows"),
        F.count("*").alias("distinct_rows"),
        F.max(F.col("sensor_lat").isNull() | F.col("sensor_long").isNull()).alias("null_coordinates"),
        F.count_distinct(F.upper(F.trim("sensor_type"))).alias("types"),
    )
    on_grid = located.select("sensor_id").distinct().withColumn("on_grid", F.lit(True))
    has = readings.select("sensor_id").distinct().withColumn("has_readings", F.lit(True))
    j = agg.join(on_grid, "sensor_id", "left").join(has, "sensor_id", "left")
    return j.select(
        "sensor_id",
        "legend_rows",
        "distinct_rows",
        "null_coordinates",
        F.coalesce("on_grid", F.lit(False)).alias("on_grid"),
        F.coalesce("has_readings", F.lit(False)).alias("has_readings"),
        "types",
    )
