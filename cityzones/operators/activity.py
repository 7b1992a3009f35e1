"""Analytics over the calendar-enriched activity feed.

Every operator starts from ``activity_calendar`` rows and reduces them with a
grouped aggregation first (map-side combined, so a hot square or country
cannot overload one task).  Windows only ever run over such aggregates, and
their partitions are bounded by the calendar span (slots or months of one
square), not by the number of raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cityzones.operators.graph import connected_components
from cityzones.operators.ranking import dense_rank_desc, running_totals_desc
from cityzones.schemas import ACTIVITY_CHANNELS
from cityzones.sources.intermediate import materialize, scratch_folder

HOME = 39
UNKNOWN = 0


def month_key() -> F.Column:
    """The local month as its first day: a cheap grouping key (no text formatting per row)."""
    return F.trunc("date_activity", "month").alias("month_start")


def month_label(col: str = "month_start") -> F.Column:
    """The 'yyyy-MM' label of a month key, formatted after aggregation."""
    return F.date_format(col, "yyyy-MM").alias("month")


def _foreign_country(code: F.Column) -> F.Column:
    return code.isNotNull() & ~code.isin(HOME, UNKNOWN)


def hourly_activity_profile(cal: DataFrame) -> DataFrame:
    """Per (square_id, local hour): rows, total, days with data at that hour, mean per day."""
    agg = cal.groupBy("square_id", F.hour("datetime").alias("hour")).agg(
        F.count("*").alias("rows"),
        F.sum("activity").alias("total_activity"),
        F.count_distinct("date_activity").alias("days"),
    )
    return agg.withColumn("mean_daily_activity", F.col("total_activity") / F.col("days"))


def weekday_weekend_split(cal: DataFrame) -> DataFrame:
    """Per (square_id, month): weekday and weekend activity and the weekend share."""
    dow = F.dayofweek("date_activity")  # 1 = Sunday ... 7 = Saturday
    weekend = dow.isin(1, 7)
    agg = cal.groupBy("square_id", month_key()).agg(
        F.sum(F.when(~weekend, F.col("activity")).otherwise(F.lit(0.0))).alias("weekday_activity"),
        F.sum(F.when(weekend, F.col("activity")).otherwise(F.lit(0.0))).alias("weekend_activity"),
    )
    total = F.col("weekday_activity") + F.col("weekend_activity")
    share = F.when(total != 0, F.col("weekend_activity") / total).alias("weekend_share")
    return agg.select("square_id", month_label(), "weekday_activity", "weekend_activity", share)


def foreign_share(cal: DataFrame) -> DataFrame:
    """Per (square_id, local day): rows, foreign rows, foreign activity share, foreign countries."""
    code = F.col("country_code")
    agg = cal.groupBy("square_id", "date_activity").agg(
        F.count("*").alias("rows"),
        F.count_if(~F.col("is_domestic")).alias("foreign_rows"),
        F.sum(F.when(~F.col("is_domestic"), F.col("activity")).otherwise(F.lit(0.0))).alias("fa"),
        F.sum("activity").alias("ta"),
        F.count_distinct(F.when(_foreign_country(code), code)).alias("countries"),
    )
    return agg.select(
        "square_id",
        "date_activity",
        "rows",
        "foreign_rows",
        F.when(F.col("ta") != 0, F.col("fa") / F.col("ta")).alias("foreign_activity_share"),
        "countries",
    )


def top_countries_per_square(cal: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` foreign countries with most activity per (square_id, month)."""
    code = F.col("country_code")
    agg = cal.filter(_foreign_country(code)).groupBy("square_id", month_key(), "country_code").agg(
        F.sum("activity").alias("activity")
    )
    w = Window.partitionBy("square_id", "month_start").orderBy(F.desc("activity"), F.asc("country_code"))
    ranked = agg.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("square_id", month_label(), F.col("rank").cast("int"), "country_code", "activity")


def top_squares_per_day(cal: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest squares of each local day.

    ``row_number() <= k`` lets Spark insert a partial per-day limit before the
    shuffle, so each task ships at most ``k`` rows per day.
    """
    agg = cal.groupBy("date_activity", "square_id").agg(F.sum("activity").alias("activity"))
    w = Window.partitionBy("date_activity").orderBy(F.desc("activity"), F.asc("square_id"))
    ranked = agg.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("date_activity", F.col("rank").cast("int"), "square_id", "activity")


def square_monthly_rank(cal: DataFrame) -> DataFrame:
    """Dense rank of squares by total activity within each month.

    A month holds every square of the grid, so the rank is computed without
    gathering a month in one task (see ``operators.ranking``).
    """
    agg = cal.groupBy(month_key(), "square_id").agg(
        F.sum("activity").alias("activity"), F.count("*").alias("rows")
    )
    ranked = dense_rank_desc(agg, "month_start", "activity")
    return ranked.select(month_label(), "square_id", "activity", "rows", "dense_rank")


def square_monthly_shares(cal: DataFrame) -> DataFrame:
    """Every square's rank, share and running share of each month's activity.

    The running share covers all squares of the same or a better rank, so the
    squares up to any rank can be read off.  Activities that agree to six
    decimals share a rank.  Shares are null in a month without activity.
    """
    agg = cal.groupBy(month_key(), "square_id").agg(F.sum("activity").alias("activity"))
    ranked = running_totals_desc(agg.withColumn("level", F.round("activity", 6)), "month_start", "level", "activity")
    some = F.round("group_total", 6) != 0
    return ranked.select(
        month_label(),
        "square_id",
        "activity",
        "dense_rank",
        F.when(some, F.col("activity") / F.col("group_total")).alias("share"),
        F.when(some, F.col("running_total") / F.col("group_total")).alias("running_share"),
    )


def month_over_month_activity(cal: DataFrame) -> DataFrame:
    """Per (square_id, month): activity, the previous calendar month's, relative change.

    Each monthly total is emitted twice, as its own month's value and as the
    next month's previous value, and one aggregation pairs them: the feed is
    read once and no self-join is needed.
    """
    agg = cal.groupBy("square_id", month_key()).agg(F.sum("activity").alias("activity"))
    nxt = F.add_months(F.col("month_start"), 1)
    both = agg.select(
        "square_id",
        F.explode(
            F.array(
                F.struct(F.col("month_start").alias("m"), F.col("activity").alias("cur"), F.lit(None).cast("double").alias("prev")),
                F.struct(nxt.alias("m"), F.lit(None).cast("double").alias("cur"), F.col("activity").alias("prev")),
            )
        ).alias("e"),
    )
    paired = both.groupBy("square_id", F.col("e.m").alias("month_start")).agg(
        F.max(F.col("e.cur").isNotNull()).alias("has"),
        F.sum("e.cur").alias("activity"),
        F.sum("e.prev").alias("prev_activity"),
    )
    ratio = F.when(F.col("prev_activity") != 0, F.col("activity") / F.col("prev_activity") - 1)
    return paired.filter("has").select("square_id", month_label(), "activity", "prev_activity", ratio.alias("change_ratio"))


def slot_activity(cal: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per (square_id, time_interval): activity of the slot, plus any functionally dependent keys."""
    return cal.groupBy("square_id", "time_interval", *keys).agg(F.sum("activity").alias("slot_activity"))


def daily_peak_slot(cal: DataFrame) -> DataFrame:
    """Per (square_id, local day): the busiest ten-minute slot (earliest on ties) and slot count.

    The maximum of (activity, -time_interval) picks the peak with a combinable
    aggregate, so no slot list is gathered per day.
    """
    slots = slot_activity(cal, ("date_activity", "datetime"))
    best = F.max(F.struct(F.col("slot_activity"), (-F.col("time_interval")).alias("neg_t"), F.col("datetime").alias("lt")))
    agg = slots.groupBy("square_id", "date_activity").agg(best.alias("b"), F.count("*").alias("slots"))
    return agg.select(
        "square_id",
        "date_activity",
        (-F.col("b.neg_t")).alias("peak_time_interval"),
        F.col("b.lt").alias("peak_local_time"),
        F.col("b.slot_activity").alias("peak_activity"),
        "slots",
    )


def activity_rolling_hour(cal: DataFrame) -> DataFrame:
    """Trailing one-hour activity per square at every slot with data: (t - 1h, t]."""
    slots = slot_activity(cal)
    w = Window.partitionBy("square_id").orderBy("time_interval").rangeBetween(-3_599_999, 0)
    return slots.select(
        "square_id",
        "time_interval",
        "slot_activity",
        F.sum("slot_activity").over(w).alias("rolling_hour_activity"),
        F.count("*").over(w).cast("int").alias("slots_present"),
    )


def anomalous_slots(cal: DataFrame, z_limit: float = 3.0) -> DataFrame:
    """Slots whose activity lies more than ``z_limit`` standard deviations above
    the square's mean for that local weekday and hour."""
    slots = slot_activity(cal, ("datetime",)).select(
        "square_id",
        "time_interval",
        "slot_activity",
        F.dayofweek("datetime").alias("dow"),
        F.hour("datetime").alias("hour"),
    )
    # Both instants of the repeated autumn hour are separate slots of one group.
    w = Window.partitionBy("square_id", "dow", "hour")
    s = slots.select(
        "*",
        F.avg("slot_activity").over(w).alias("baseline_mean"),
        F.stddev_pop("slot_activity").over(w).alias("baseline_std"),
    )
    z = (F.col("slot_activity") - F.col("baseline_mean")) / F.col("baseline_std")
    out = s.filter(F.col("baseline_std") > 0).withColumn("z", z).filter(F.col("z") > z_limit)
    return out.select("square_id", "time_interval", "slot_activity", "baseline_mean", "baseline_std", "z")


def crowd_events(anomalies: DataFrame, touching: DataFrame, slot_ms: int = 600_000) -> DataFrame:
    """Connected groups of anomalous slots: when and where unusual crowds gathered.

    ``anomalies`` is the result of ``anomalous_slots`` and ``touching`` that of
    ``touching_cell_pairs``.  Two slots link when they are at most one slot apart
    in time and their squares are the same or touch.  An event is known by its
    first slot: the earliest, of those the one with the smallest square.
    """
    run = scratch_folder(anomalies.sparkSession, "crowd-events")
    slots = anomalies.select(F.struct("time_interval", "square_id").alias("node"), "slot_activity", "z")
    slots = materialize(slots, f"{run}/slots")
    at, square = F.col("node.time_interval"), F.col("node.square_id")
    here = slots.select("node", square.alias("near"))
    around = here.join(touching.select(F.col("cell_id").alias("near"), "other_id"), "near").select("node", F.col("other_id").alias("near"))
    # Of two linked slots, the later one is in the same step of the clock or the next.
    step = F.floor(at / slot_ms)
    early = here.unionByName(around).select(F.col("node").alias("src"), "near", F.explode(F.array(step, step + 1)).alias("step"))
    late = slots.select(F.col("node").alias("dst"), square.alias("near"), step.alias("step"))
    apart = F.col("dst.time_interval") - F.col("src.time_interval")
    edges = early.join(late, ["near", "step"]).filter(apart.between(0, slot_ms)).select("src", "dst")
    events = slots.join(connected_components(slots.select("node"), edges, []), "node")
    return events.groupBy("label").agg(
        (F.max(at) + slot_ms).alias("event_end"),
        F.count_distinct(square).alias("squares"),
        F.count("*").alias("slots"),
        F.sum("slot_activity").alias("activity"),
        F.max("z").alias("peak_z"),
    ).select(
        F.col("label.time_interval").alias("event_start"), F.col("label.square_id").alias("first_square"), "event_end", "squares", "slots", "activity", "peak_z"
    )


def channel_daily_totals(cal_with_channels: DataFrame) -> DataFrame:
    """Per (square_id, local day): each channel's total (nulls skipped, 0 if none) and rows."""
    names = ["sms_in", "sms_out", "call_in", "call_out", "internet"]
    aggs = [F.coalesce(F.sum(c), F.lit(0.0)).alias(n) for c, n in zip(ACTIVITY_CHANNELS, names)]
    return cal_with_channels.groupBy("square_id", "date_activity").agg(*aggs, F.count("*").alias("rows"))


def country_month_activity(cal: DataFrame) -> DataFrame:
    """Per (country_code, month): rows, activity, distinct squares and share of the month."""
    agg = cal.groupBy("country_code", month_key()).agg(
        F.count("*").alias("rows"),
        F.sum("activity").alias("activity"),
        F.count_distinct("square_id").alias("squares"),
    )
    # One row per country and month: the per-month window stays small.
    month_total = F.sum("activity").over(Window.partitionBy("month_start"))
    share = F.when(month_total != 0, F.col("activity") / month_total).alias("share")
    return agg.select("country_code", month_label(), "rows", "activity", "squares", share)


def day_totals(cal: DataFrame) -> DataFrame:
    return cal.groupBy("square_id", "date_activity").agg(F.sum("activity").alias("activity"))


def neighbour_activity(cal: DataFrame, touching_pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """Each square's day total beside the mean day total of the cells touching its cell.

    A neighbour without rows that day counts as 0, so the mean is the sum of
    the neighbours' totals divided by the neighbour count.
    """
    days = day_totals(cal)
    pairs = touching_pairs.select(F.col("cell_id").alias("target"), F.col("other_id").alias("square_id")).distinct()
    n_nb = pairs.groupBy(F.col("target").alias("square_id")).agg(F.count("*").alias("neighbours"))
    # Each day total goes to its own square (flag set) and to every square it
    # neighbours; one aggregation then gives the own total and the neighbour
    # sum, so the feed is read once.
    targets = cells.select(F.col("cell_id").alias("square_id"), F.col("cell_id").alias("target"), F.lit(True).alias("own"))
    targets = targets.unionByName(pairs.withColumn("own", F.lit(False)))
    routed = days.join(targets, "square_id", "inner")
    per_target = routed.groupBy(F.col("target").alias("square_id"), "date_activity").agg(
        F.max("own").alias("has"),
        F.sum(F.when(F.col("own"), F.col("activity"))).alias("activity"),
        F.sum(F.when(~F.col("own"), F.col("activity"))).alias("nb_sum"),
    )
    j = per_target.filter("has").join(n_nb, "square_id", "left")
    n = F.coalesce(F.col("neighbours"), F.lit(0))
    mean = F.when(n > 0, F.coalesce(F.col("nb_sum"), F.lit(0.0)) / n)
    return j.select("square_id", "date_activity", "activity", n.cast("int").alias("neighbours"), mean.alias("neighbour_mean"))
