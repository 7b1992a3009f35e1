"""Sensor readings: enrichment with the legend, totals and hourly series.

Readings are reduced per sensor (or per sensor and hour) before they meet
the legend, so the join carries one row per sensor instead of one per
reading; the legend side stays small and AQE broadcasts it when its measured
size allows, or falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cityzones.functions.text import double_text

MISSING_CODE = -999.0
# Readings stamped before this instant come from a station clock reset.
CLOCK_RESET_BEFORE = "2000-01-01 00:00:00"
# Hourly limit values per pollutant, in the readings' unit.
HOURLY_LIMITS = {"NO2": 200.0, "SO2": 350.0, "O3": 180.0}

DESCRIPTION_COLUMNS = ["sensor_id", "sensor_lat", "sensor_long", "sensor_street_name", "sensor_type", "uom"]


LEGEND_COLUMNS = ["sensor_id", "sensor_street_name", "sensor_lat", "sensor_long", "sensor_type", "uom"]


def legend_columns(legend: DataFrame) -> DataFrame:
    """The six legend columns the reports use; joins are by name, so no key renaming is needed."""
    return legend.select(*LEGEND_COLUMNS)


def readings_with_legend(readings: DataFrame, legend: DataFrame) -> DataFrame:
    """Each reading paired with each legend row of its sensor; unknown sensors drop out."""
    return readings.join(legend_columns(legend), "sensor_id", "inner").select(
        "sensor_id",
        "time_instant",
        "measurement",
        "sensor_street_name",
        "sensor_lat",
        "sensor_long",
        "sensor_type",
        "uom",
    )


def _sensor_sums(readings: DataFrame) -> DataFrame:
    # sum() of all-null measurements is null, which the totals keep.
    return readings.groupBy("sensor_id").agg(F.sum("measurement").alias("s"))


def sensor_totals(readings: DataFrame, legend: DataFrame) -> DataFrame:
    """All-time total per distinct sensor description (repeated legend rows each count)."""
    joined = _sensor_sums(readings).join(legend_columns(legend), "sensor_id", "inner")
    return joined.groupBy(*DESCRIPTION_COLUMNS).agg(F.sum("s").alias("total_measurement"))


def sensor_totals_literal(readings: DataFrame, legend: DataFrame, width: int = 8) -> DataFrame:
    """Totals grouped by street name and coordinates cut to ``width`` characters of text."""
    cut = legend.select(
        "sensor_id",
        F.substring(double_text("sensor_lat"), 1, width).alias("sensor_lat"),
        F.substring(double_text("sensor_long"), 1, width).alias("sensor_long"),
        F.substring("sensor_street_name", 1, width).alias("sensor_street_name"),
        "sensor_type",
    )
    joined = _sensor_sums(readings).join(cut, "sensor_id", "inner")
    keys = ["sensor_id", "sensor_lat", "sensor_long", "sensor_street_name", "sensor_type"]
    return joined.groupBy(*keys).agg(F.sum("s").alias("total_measurement"))


def is_valid_measurement() -> F.Column:
    m = F.col("measurement")
    return m.isNotNull() & (m != F.lit(MISSING_CODE))


def after_clock_reset() -> F.Column:
    return F.col("time_instant") >= F.lit(CLOCK_RESET_BEFORE).cast("timestamp_ntz")


def distinct_readings(readings: DataFrame) -> DataFrame:
    """Exact repeated reading rows count once."""
    return readings.select("sensor_id", "time_instant", "measurement").distinct()


def sensor_monthly_totals(readings: DataFrame) -> DataFrame:
    """Per (sensor_id, month of time_instant): valid readings, their total and mean."""
    valid = is_valid_measurement()
    d = distinct_readings(readings).withColumn("month", F.date_format("time_instant", "yyyy-MM"))
    agg = d.groupBy("sensor_id", "month").agg(
        F.count_if(valid).alias("readings"),
        F.sum(F.when(valid, F.col("measurement"))).alias("total"),
    )
    return agg.withColumn("mean", F.try_divide(F.col("total"), F.col("readings")))


def hourly_values(readings: DataFrame) -> DataFrame:
    """Per (sensor_id, time_instant): mean of the valid, distinct readings there.

    Valid means a non-null value other than the missing code, stamped after
    the clock-reset cutoff.  The repeated autumn 02:00 gives one value.
    """
    d = distinct_readings(readings).filter(is_valid_measurement() & after_clock_reset())
    return d.groupBy("sensor_id", "time_instant").agg(F.avg("measurement").alias("value"))


def reading_gaps(readings: DataFrame) -> DataFrame:
    """Per (sensor_id, date): hours with a valid value and hours missing out of 24."""
    d = distinct_readings(readings).filter(after_clock_reset())
    ok = is_valid_measurement()
    agg = d.groupBy("sensor_id", F.to_date("time_instant").alias("date")).agg(
        F.count_distinct(F.when(ok, F.hour("time_instant"))).cast("int").alias("hours_present")
    )
    return agg.withColumn("missing_hours", (F.lit(24) - F.col("hours_present")).cast("int"))


def _micros(ts: str) -> F.Column:
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, F.col(ts))


def rolling_pollution_24h(readings: DataFrame) -> DataFrame:
    """Trailing 24-hour (wall clock) mean of each sensor's hourly values.

    The window spans one sensor's hourly values, bounded by the calendar
    span rather than the number of raw readings.
    """
    hv = hourly_values(readings).withColumn("t_us", _micros("time_instant"))
    day_us = 24 * 3600 * 1_000_000
    w = Window.partitionBy("sensor_id").orderBy("t_us").rangeBetween(-(day_us - 1), 0)
    return hv.select(
        "sensor_id",
        "time_instant",
        "value",
        F.avg("value").over(w).alias("rolling_mean_24h"),
        F.count("value").over(w).cast("int").alias("hours_in_window"),
    )


def sensor_types(legend: DataFrame) -> DataFrame:
    """Distinct (sensor_id, sensor_type) with the type trimmed and upper-cased."""
    return legend.select("sensor_id", F.upper(F.trim("sensor_type")).alias("sensor_type")).distinct()


def pollution_exceedance_hours(readings: DataFrame, legend: DataFrame, limits: dict[str, float] | None = None) -> DataFrame:
    """Per (sensor_id, sensor_type, month): hourly values, values above the limit, maximum."""
    lim = limits or HOURLY_LIMITS
    limit_col = None
    for name, value in lim.items():
        limit_col = (F.when(F.col("sensor_type") == name, F.lit(float(value))) if limit_col is None
                     else limit_col.when(F.col("sensor_type") == name, F.lit(float(value))))
    types = sensor_types(legend).withColumn("limit", limit_col).filter(F.col("limit").isNotNull())
    hv = hourly_values(readings).withColumn("month", F.date_format("time_instant", "yyyy-MM"))
    j = hv.join(types, "sensor_id", "inner")
    return j.groupBy("sensor_id", "sensor_type", "month").agg(
        F.count("value").alias("hours"),
        F.count_if(F.col("value") > F.col("limit")).alias("exceedances"),
        F.max("value").alias("max_value"),
    )


def sensor_trend(readings: DataFrame) -> DataFrame:
    """Per sensor: number of daily means, their mean and the least-squares slope per day."""
    hv = hourly_values(readings)
    daily = hv.groupBy("sensor_id", F.to_date("time_instant").alias("date")).agg(F.avg("value").alias("y"))
    daily = daily.withColumn("x", F.datediff("date", F.lit("1970-01-01")).cast("double"))
    agg = daily.groupBy("sensor_id").agg(
        F.count("*").alias("days"),
        F.avg("y").alias("mean_level"),
        F.regr_slope("y", "x").alias("slope"),
    )
    return agg.select(
        "sensor_id", "days", "mean_level", F.when(F.col("days") >= 2, F.col("slope")).alias("slope_per_day")
    )
