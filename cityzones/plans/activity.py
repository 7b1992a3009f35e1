"""Activity analytics jobs over the telecom feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cityzones.functions.calendar import DEFAULT_TZ, local_epoch_seconds, seconds_to_date
from cityzones.operators import activity as A
from cityzones.operators import deliveries as D
from cityzones.operators import quality as Q
from cityzones.operators import sketches as K
from cityzones.operators.spatial import touching_cell_pairs
from cityzones.plans import inputs


def hourly_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per square and local hour of day: activity averaged over days with data."""
    return A.hourly_activity_profile(inputs.calendar(spark, data_dir))


def weekday_weekend_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per square and month: weekday against weekend activity."""
    return A.weekday_weekend_split(inputs.calendar(spark, data_dir))


def foreign_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per square and day: foreign rows, foreign activity share and foreign countries."""
    return A.foreign_share(inputs.calendar(spark, data_dir))


def top_countries_per_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three foreign countries by activity per square and month."""
    return A.top_countries_per_square(inputs.calendar(spark, data_dir))


def top_squares_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest squares of every local day."""
    return A.top_squares_per_day(inputs.calendar(spark, data_dir))


def square_monthly_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of squares by activity within each month."""
    return A.square_monthly_rank(inputs.calendar(spark, data_dir))


def square_monthly_rank_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every square ranked within each month, with the running share of the month's activity."""
    return A.square_monthly_shares(inputs.calendar(spark, data_dir))


def month_over_month_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per square: each month's activity beside the previous calendar month's."""
    return A.month_over_month_activity(inputs.calendar(spark, data_dir))


def daily_peak_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per square and local day: the busiest ten-minute slot."""
    return A.daily_peak_slot(inputs.calendar(spark, data_dir))


def activity_rolling_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing one-hour activity per square at every slot with data."""
    return A.activity_rolling_hour(inputs.calendar(spark, data_dir))


def anomalous_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slots far above the square's usual level for that weekday and hour."""
    return A.anomalous_slots(inputs.calendar(spark, data_dir))


def crowd_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbouring squares with unusually high activity at the same time, as one event each."""
    cells = inputs.cells(spark, data_dir).select("cell_id", "west", "east", "south", "north")
    return A.crowd_events(anomalous_slots(spark, data_dir), touching_cell_pairs(cells))


def activity_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries, corrections and resends merged into one clean activity table."""
    return D.activity_current(inputs.deliveries(spark, data_dir))


def channel_daily_totals(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per square and local day: totals of each traffic channel."""
    act = inputs.activity(spark, data_dir)
    with_date = act.withColumn("date_activity", seconds_to_date(local_epoch_seconds("time_interval", tz)))
    return A.channel_daily_totals(with_date)


def country_month_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per caller country and month: rows, activity, squares reached and share."""
    return A.country_month_activity(inputs.calendar(spark, data_dir))


def neighbour_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each square's day total beside the mean of the cells touching it."""
    cells = inputs.cells(spark, data_dir).select("cell_id", "west", "east", "south", "north")
    return A.neighbour_activity(inputs.calendar(spark, data_dir), touching_cell_pairs(cells), cells)


def activity_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily quality counts of the activity feed."""
    return Q.activity_quality_report(inputs.activity(spark, data_dir))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of slot activity per square."""
    return K.approx_activity_quantiles(inputs.calendar(spark, data_dir))


def approx_distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct origin countries per square and month."""
    return K.approx_distinct_countries(inputs.calendar(spark, data_dir))


def heavy_hitter_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squares carrying at least one percent of all activity rows."""
    return K.heavy_hitter_squares(inputs.activity(spark, data_dir))
