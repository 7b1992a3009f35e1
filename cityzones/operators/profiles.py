"""Calendar columns and activity profiles of the telecom feed.

All profiles are grouped aggregations, so Spark combines rows map-side before
the shuffle; a square holding a large share of all rows costs one partial
row per task, not one hot task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityzones.functions.calendar import (
    DEFAULT_TZ,
    HOME_COUNTRY_CODE,
    WORK_END_SECONDS,
    WORK_START_SECONDS,
    is_domestic,
    local_epoch_seconds,
    row_activity,
    seconds_in_day,
    seconds_to_date,
    seconds_to_timestamp,
)

DAILY_PROFILE_COLUMNS = [
    "square_id",
    "month",
    "date_activity",
    "sum_activity",
    "work_time_activity",
    "not_work_time_activity",
    "call_code_it",
    "call_code_not_it",
]


def activity_calendar(
    activity: DataFrame,
    tz: str = DEFAULT_TZ,
    work_start_seconds: int = WORK_START_SECONDS,
    work_end_seconds: int = WORK_END_SECONDS,
    home_code: int = HOME_COUNTRY_CODE,
) -> DataFrame:
    """Every activity row with local calendar columns, total activity and flags.

    Columns: square_id, time_interval, country_code, datetime (local
    TIMESTAMP_NTZ, whole seconds), date_activity, month ('yyyy-MM'),
    month_name (English), activity, is_work, is_domestic.  Working hours
    are [work_start_seconds, work_end_seconds] of the local day, both ends
    included; ``home_code`` is the domestic dialling code.
    """
    with_local = activity.select(
        "square_id",
        "time_interval",
        "country_code",
        local_epoch_seconds("time_interval", tz).alias("_local_s"),
        row_activity().alias("activity"),
    )
    # Date, time of day and timestamp all derive from the local epoch seconds
    # by arithmetic, which is several times cheaper per row than extracting
    # fields from a timestamp.
    local_s = F.col("_local_s")
    return with_local.select(
        "square_id",
        "time_interval",
        "country_code",
        seconds_to_timestamp(local_s).alias("datetime"),
        seconds_to_date(local_s).alias("date_activity"),
        F.date_format(seconds_to_timestamp(local_s), "yyyy-MM").alias("month"),
        F.date_format(seconds_to_timestamp(local_s), "MMMM").alias("month_name"),
        "activity",
        seconds_in_day(local_s).between(work_start_seconds, work_end_seconds).alias("is_work"),
        is_domestic("country_code", home_code).alias("is_domestic"),
    )


def _profile_measures():
    work = F.when(F.col("is_work"), F.col("activity")).otherwise(F.lit(0.0))
    off = F.when(~F.col("is_work"), F.col("activity")).otherwise(F.lit(0.0))
    return [
        F.sum("activity").alias("sum_activity"),
        # Zero-filled means: both divide by all of the group's rows.
        F.avg(work).alias("work_time_activity"),
        F.avg(off).alias("not_work_time_activity"),
        F.count_if(F.col("is_domestic")).alias("call_code_it"),
        F.count_if(~F.col("is_domestic")).alias("call_code_not_it"),
    ]


def _ordered(df: DataFrame, ordered: bool, keys: list[str]) -> DataFrame:
    # Sorting is only for presentation: downstream operators never rely on it.
    return df.orderBy(*keys) if ordered else df


def daily_profile(calendar: DataFrame, ordered: bool = False, also: Sequence[Column] = ()) -> DataFrame:
    """Per (square_id, local day): activity total, zero-filled work/off means, origin row counts.

    ``ordered=True`` sorts by square_id, month, date_activity.  ``also`` are further
    named aggregates of the day's rows, added as columns.
    """
    agg = calendar.groupBy("square_id", "date_activity").agg(*_profile_measures(), *also)
    more = [c for c in agg.columns if c not in DAILY_PROFILE_COLUMNS]
    out = agg.withColumn("month", F.date_format("date_activity", "yyyy-MM")).select(*DAILY_PROFILE_COLUMNS, *more)
    return _ordered(out, ordered, ["square_id", "month", "date_activity"])


def slot_profile(calendar: DataFrame, ordered: bool = False) -> DataFrame:
    """Per (square_id, local slot time): the same measures per slot.

    The repeated autumn hour maps two instants to one local time; they merge.
    A slot is wholly work or wholly off, so one of its two means is 0.
    ``ordered=True`` sorts by square_id, month, date_activity, datetime.
    """
    agg = calendar.groupBy("square_id", "datetime").agg(*_profile_measures())
    out = agg.select(
        "square_id",
        F.date_format("datetime", "yyyy-MM").alias("month"),
        F.to_date("datetime").alias("date_activity"),
        "datetime",
        "sum_activity",
        "work_time_activity",
        "not_work_time_activity",
        "call_code_it",
        "call_code_not_it",
    )
    return _ordered(out, ordered, ["square_id", "month", "date_activity", "datetime"])


def global_threshold(daily: DataFrame) -> DataFrame:
    """One row: avg_all = mean |work - off| over every square-day profile."""
    gap = F.abs(F.col("work_time_activity") - F.col("not_work_time_activity"))
    return daily.agg(F.avg(gap).alias("avg_all"))


def monthly_profile(daily: DataFrame) -> DataFrame:
    """Per (square_id, month): plain means of the day measures, plus the global threshold.

    The threshold (mean daily gap over all square-days) is carried through
    the monthly aggregation as a gap sum and a day count per square-month.
    That small table is written once under the checkpoint folder, and the
    threshold is a scalar subquery over it: the activity behind ``daily`` is
    scanned once, not once more for the threshold.
    """
    from cityzones.sources.intermediate import materialize, scratch_folder

    gap = F.abs(F.col("work_time_activity") - F.col("not_work_time_activity"))
    agg = daily.groupBy("square_id", "month").agg(
        F.avg("call_code_it").alias("avg_call_code_it"),
        F.avg("call_code_not_it").alias("avg_call_code_not_it"),
        F.avg("work_time_activity").alias("avg_work_time_activity"),
        F.avg("not_work_time_activity").alias("avg_not_work_time_activity"),
        F.sum(gap).alias("gap_sum"),
        F.count("*").alias("days"),
    )
    stored = materialize(agg, scratch_folder(daily.sparkSession, "monthly_profile") + "/monthly")
    threshold = stored.agg((F.sum("gap_sum") / F.sum("days")).alias("avg_all")).scalar()
    return stored.withColumn("avg_all", threshold).drop("gap_sum", "days")


def daily_threshold(slots: DataFrame, ordered: bool = False) -> DataFrame:
    """Per (square_id, local day): mean |work - off| over the day's slots.

    ``ordered=True`` sorts by square_id, month, date_activity.
    """
    gap = F.abs(F.col("work_time_activity") - F.col("not_work_time_activity"))
    agg = slots.groupBy("square_id", "date_activity").agg(F.avg(gap).alias("avg_all"))
    out = agg.select(
        "square_id", F.date_format("date_activity", "yyyy-MM").alias("month"), "date_activity", "avg_all"
    )
    return _ordered(out, ordered, ["square_id", "month", "date_activity"])
