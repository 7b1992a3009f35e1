"""Air-quality jobs that reach beyond the stations: estimates for every cell, districts, and activity beside readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityzones.functions.calendar import row_activity
from cityzones.operators import air_quality as A
from cityzones.operators import profiles as P
from cityzones.operators import reports as R
from cityzones.operators import sensors as S
from cityzones.operators.spatial import sensor_positions, sensors_in_cells, touching_cell_pairs
from cityzones.operators.stations import new_station_sites as choose_sites
from cityzones.operators.zoning import zones_from_monthly
from cityzones.plans import inputs
from cityzones.sources.intermediate import materialize, scratch_folder


def _boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.cells(spark, data_dir).select("cell_id", "west", "east", "south", "north")


def air_quality_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pollutant's monthly level in every cell with a station within ten kilometres."""
    legend = inputs.legend(spark, data_dir)
    monthly = S.sensor_monthly_totals(inputs.readings(spark, data_dir).filter(S.after_clock_reset()))
    levels = A.station_levels(legend, monthly.withColumnRenamed("mean", "value"), "month")
    return A.estimated_levels(levels, A.cells_in_reach(_boxes(spark, data_dir), sensor_positions(legend)), "month")


def pollution_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """What air people are exposed to, by month, zone and pollutant."""
    # Stored, since the zones and the hourly totals both need it: the feed is read once.
    daily = materialize(P.daily_profile(inputs.calendar(spark, data_dir), also=[A.activity_by_hour()]), scratch_folder(spark, "exposure") + "/daily")
    legend = inputs.legend(spark, data_dir)
    stations = A.station_levels(legend, A.hourly_station_values(inputs.readings(spark, data_dir)), "hour").withColumn("date_activity", F.to_date("hour"))
    cells = _boxes(spark, data_dir).join(daily.select(F.col("square_id").alias("cell_id")).distinct(), "cell_id", "left_semi")
    pairs = A.cells_in_reach(cells, sensor_positions(legend))
    levels = A.estimated_levels(stations, pairs, "date_activity", F.hour("hour"), 24, ["estimate"])
    return A.pollution_exposure(daily, zones_from_monthly(P.monthly_profile(daily)), levels)


def new_station_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten sites for new stations that bring the most activity within a kilometre of one."""
    weights = inputs.activity(spark, data_dir).groupBy(F.col("square_id").alias("cell_id")).agg(F.sum(row_activity()).alias("weight"))
    return choose_sites(_boxes(spark, data_dir), weights, sensor_positions(inputs.legend(spark, data_dir)))


def readings_with_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every located pollution reading with how busy its cell was just before."""
    located = sensors_in_cells(inputs.legend(spark, data_dir), _boxes(spark, data_dir))
    return A.readings_with_activity(located, inputs.activity(spark, data_dir), inputs.readings(spark, data_dir))


def district_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every district of each month: zone, size, activity, foreign share and the pollution measured inside."""
    foreign = F.sum(F.when(~F.col("is_domestic"), F.col("activity")).otherwise(0.0)).alias("foreign_activity")
    # Stored, since the zones and the activity totals both need it: the feed is read once.
    daily = materialize(P.daily_profile(inputs.calendar(spark, data_dir), also=[foreign]), scratch_folder(spark, "district-report") + "/daily")
    cells, legend = _boxes(spark, data_dir), inputs.legend(spark, data_dir)
    districts = R.zone_districts(zones_from_monthly(P.monthly_profile(daily)), cells, touching_cell_pairs(cells))
    return R.district_report(districts, daily, sensors_in_cells(legend, cells), inputs.readings(spark, data_dir), legend)


__all__ = ["air_quality_map", "district_report", "new_station_sites", "pollution_exposure", "readings_with_activity"]
