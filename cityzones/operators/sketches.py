"""Approximate and bounded-error summaries.

All three use mergeable aggregate states (quantile sketches, HyperLogLog++
registers, counters), so they combine map-side and never gather a group's
raw rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityzones.operators.activity import month_key, month_label, slot_activity


def approx_activity_quantiles(cal: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per square: exact slot count and approximate p50, p90, p99 of slot activity.

    ``percentile_approx`` returns values that occur in the data, with a rank
    error of at most ``slots / accuracy``.
    """
    slots = slot_activity(cal)
    q = F.percentile_approx("slot_activity", [0.5, 0.9, 0.99], accuracy)
    agg = slots.groupBy("square_id").agg(F.count("*").alias("slots"), q.alias("q"))
    return agg.select("square_id", "slots", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_distinct_countries(cal: DataFrame) -> DataFrame:
    """Per (square_id, month): row count and number of distinct countries.

    There are a few hundred country codes, so the exact set is smaller than a
    sketch with an error of one percent.
    """
    agg = cal.groupBy("square_id", month_key()).agg(
        F.count("*").alias("rows"),
        F.size(F.collect_set("country_code")).cast("long").alias("countries"),
    )
    return agg.select("square_id", month_label(), "rows", "countries")


def heavy_hitter_squares(activity: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Squares carrying at least ``min_share`` of all activity rows, with their share.

    Counts per square are exact (a combinable count), so the reported shares
    carry no estimation error.  The per-square counts are written once under
    the checkpoint folder and the total is a scalar subquery over them, so
    the feed is read once.
    """
    from cityzones.sources.intermediate import materialize, scratch_folder

    counts = activity.groupBy("square_id").agg(F.count("*").alias("n"))
    counts = materialize(counts, scratch_folder(activity.sparkSession, "heavy_hitters") + "/counts")
    total = counts.agg(F.sum("n")).scalar()
    share = F.col("n") / total
    return counts.select("square_id", share.alias("share")).filter(F.col("share") >= min_share)
