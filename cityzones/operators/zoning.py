"""Zoning: label each square tourist, business or residential.

Two chains exist.  The default works on daily profiles averaged per month
and one global threshold (``monthly_zones``).  The slot chain compares each
ten-minute slot with its own day's mean gap and reports a histogram of
zones per square and month (``slot_zones``); ``slot_zones_literal`` keeps the
legacy behaviour of the slot chain (twelve-hour clock, row counts as origin
counts, thresholds of every day of the square), for comparison with old outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cityzones.functions.calendar import DEFAULT_TZ, local_time, row_activity
from cityzones.functions.zoning import ZONE_LABELS, classify_zone, round9
from cityzones.operators.profiles import daily_profile, monthly_profile, slot_profile


def zones_from_monthly(monthly: DataFrame, labels: dict[str, str] | None = None) -> DataFrame:
    """square_id, month, activity (the monthly gap |W - O|), zone."""
    w, o = F.col("avg_work_time_activity"), F.col("avg_not_work_time_activity")
    zone = classify_zone(w, o, F.col("avg_call_code_it"), F.col("avg_call_code_not_it"), F.col("avg_all"), labels)
    return monthly.select("square_id", "month", round9(F.abs(w - o)).alias("activity"), zone.alias("zone"))


def monthly_zones(calendar: DataFrame, labels: dict[str, str] | None = None, ordered: bool = False) -> DataFrame:
    """The default zoning: one zone per square and month from daily profiles.

    ``ordered=True`` sorts by square_id, month.
    """
    zones = zones_from_monthly(monthly_profile(daily_profile(calendar)), labels)
    return zones.orderBy("square_id", "month") if ordered else zones


def zone_counts_by_month(zones: DataFrame) -> DataFrame:
    """Per (month, zone): number of squares and their share of the month's squares."""
    counts = zones.groupBy("month", "zone").agg(F.count("*").alias("squares"))
    # At most three rows per month, so the per-month window is tiny.
    total = F.sum("squares").over(Window.partitionBy("month"))
    return counts.withColumn("share", F.col("squares") / total)


def zone_changes(zones: DataFrame) -> DataFrame:
    """Squares whose zone differs from their zone in the previous calendar month."""
    prev = zones.select(
        "square_id",
        F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1), "yyyy-MM").alias("month"),
        F.col("zone").alias("previous_zone"),
    )
    return (
        zones.join(prev, ["square_id", "month"], "inner")
        .filter(F.col("zone") != F.col("previous_zone"))
        .select("square_id", "month", "previous_zone", "zone")
    )


def slot_zones(calendar: DataFrame, labels: dict[str, str] | None = None, ordered: bool = False) -> DataFrame:
    """Zone histogram per (square_id, month, avg_all) from slot profiles.

    Each slot gets its day's mean gap as threshold (a window over the slots of
    one square-day, at most a day's worth of slots).  Distinct rounded profiles
    are classified and counted.

    The slot rows (already combined map-side, so a busy square has no more of
    them than a quiet one) are hash-partitioned by square once; the window,
    the distinct and the histogram all cluster on keys that start with the
    square, so none of them shuffles again.
    """
    slots = slot_profile(calendar).repartition("square_id")
    gap = F.abs(F.col("work_time_activity") - F.col("not_work_time_activity"))
    day = Window.partitionBy("square_id", "date_activity")
    with_t = slots.select(
        "square_id",
        "month",
        round9(F.col("work_time_activity")).alias("work"),
        round9(F.col("not_work_time_activity")).alias("off"),
        round9(F.avg(gap).over(day)).alias("avg_all"),
        F.col("call_code_it").alias("dom"),
        F.col("call_code_not_it").alias("for"),
    ).distinct()
    zone = classify_zone(F.col("work"), F.col("off"), F.col("dom"), F.col("for"), F.col("avg_all"), labels)
    hist = (
        with_t.withColumn("zone", zone)
        .groupBy("square_id", "month", "avg_all", "zone")
        .agg(F.count("*").alias("count"))
    )
    return hist.orderBy("square_id", "month") if ordered else hist


def slot_zones_literal(activity: DataFrame, tz: str = DEFAULT_TZ, labels: dict[str, str] | None = None) -> DataFrame:
    """The legacy slot chain, kept so old outputs can be reproduced and compared.

    * Slots are keyed by the text 'yyyy-MM-dd hh:mm:ss' on a twelve-hour clock
      without AM/PM, so 01:10 and 13:10 of a day share a slot.
    * A slot is work when its 'hh:mm' text lies between '09:00' and '17:00'
      as text: 09:00-12:59 and 21:00-00:59.
    * Both origin counts equal the slot's row count, so no slot is tourist.
    * month is the English month name; every slot of a square is compared with
      every daily threshold of that square, of any day or month.

    Pairing every slot with every day would grow quadratically in the period,
    so the histogram is counted instead: per (square, month) the distinct
    profiles are ranked by gap together with the square's thresholds, and a
    running count gives, for each threshold, how many off-hours profiles lie
    strictly above it (residential); every other profile is business.
    """
    lab = {**ZONE_LABELS, **(labels or {})}
    local = local_time("time_interval", tz)
    slot_text = F.date_format(local, "yyyy-MM-dd hh:mm:ss")
    rows = activity.select(
        "square_id",
        slot_text.alias("slot_text"),
        F.to_date(local).alias("date_activity"),
        row_activity().alias("activity"),
    ).withColumn("is_work", F.substring("slot_text", 12, 5).between("09:00", "17:00"))
    # The month name follows from the date, so it is formatted once per slot.
    slots = rows.groupBy("square_id", "date_activity", "slot_text").agg(
        round9(F.avg(F.when(F.col("is_work"), F.col("activity")).otherwise(F.lit(0.0)))).alias("work"),
        round9(F.avg(F.when(~F.col("is_work"), F.col("activity")).otherwise(F.lit(0.0)))).alias("off"),
        F.count("*").alias("cnt"),
    ).withColumn("month", F.date_format("date_activity", "MMMM"))
    # Slots feed both the thresholds and the profiles: store them once so the
    # feed is read once.
    from cityzones.sources.intermediate import materialize, scratch_folder

    slots = materialize(slots, scratch_folder(activity.sparkSession, "slot_zones_literal") + "/slots")
    # Every later step groups, joins or windows on keys that start with the
    # square: partition the stored slots by square once.
    slots = slots.repartition("square_id")
    gap = round9(F.abs(F.col("work") - F.col("off")))
    thresholds = (
        slots.groupBy("square_id", "date_activity")
        .agg(round9(F.avg(F.abs(F.col("work") - F.col("off")))).alias("avg_all"))
        .select("square_id", "avg_all")
        .distinct()
    )
    profiles = slots.select("square_id", "month", "work", "off", "cnt").distinct()
    totals = profiles.groupBy("square_id", "month").agg(F.count("*").alias("n_profiles"))
    # Months of a square times that square's distinct thresholds: bounded by
    # the calendar span, not by the number of rows.
    per_month_t = totals.join(thresholds, "square_id", "inner")
    candidates = profiles.filter(~(F.col("work") > F.col("off"))).select(
        "square_id", "month", gap.alias("value"), F.lit(0).alias("kind")
    )
    marks = per_month_t.select("square_id", "month", F.col("avg_all").alias("value"), F.lit(1).alias("kind"))
    w = (
        Window.partitionBy("square_id", "month")
        .orderBy(F.desc("value"), F.desc("kind"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    above = candidates.unionByName(marks).withColumn(
        "above", F.sum(F.when(F.col("kind") == 0, 1).otherwise(0)).over(w)
    )
    res = above.filter(F.col("kind") == 1).select(
        "square_id", "month", F.col("value").alias("avg_all"), F.col("above").cast("long").alias("residential")
    ).distinct()
    res = res.join(totals, ["square_id", "month"], "inner")
    hist = res.select(
        "square_id",
        "month",
        "avg_all",
        F.explode(
            F.array(
                F.struct(F.lit(lab["business"]).alias("zone"), (F.col("n_profiles") - F.col("residential")).alias("count")),
                F.struct(F.lit(lab["residential"]).alias("zone"), F.col("residential").alias("count")),
            )
        ).alias("z"),
    )
    return hist.select("square_id", "month", "avg_all", F.col("z.zone").alias("zone"), F.col("z.count").alias("count")).filter(
        F.col("count") > 0
    )
