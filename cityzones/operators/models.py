"""Models of the city's rhythms: forecasts, groups of similar squares, and pollution from activity.

All are fitted from sums that Spark adds up on the executors, so a square with many
rows costs no more than its hours, and the driver sees numbers whose count depends on
the model alone.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityzones.operators.sensors import sensor_types
from cityzones.sources.intermediate import materialize, scratch_folder

HOURS = 24 * 7
#: Squares that the first groups are drawn from; all squares then take part.
SAMPLE_SQUARES = 1000


def hourly_totals(cal: DataFrame) -> DataFrame:
    """Activity per square, local ``date`` and ``hour`` of the day."""
    return cal.groupBy("square_id", F.col("date_activity").alias("date"), F.hour("datetime").alias("hour")).agg(F.sum("activity").alias("activity"))


def _weekend(day: Column) -> Column:
    return F.weekday(day) >= 5


def forecast_day(hourly: DataFrame, day: dt.date, prior_days: float = 2.0) -> DataFrame:
    """Each square's expected activity in every hour of ``day``, from the days before it.

    The mean of the same weekday, drawn towards the mean of all weekdays or of all
    weekend days as if that had been seen on ``prior_days`` more days.  Hours without
    rows count as zero.  ``last_week`` is the activity a week earlier, to compare with.
    """
    target = F.lit(day)
    same, kind = F.weekday("date") == F.weekday(target), _weekend(F.col("date")) == _weekend(target)
    past = hourly.filter(F.col("date") < target)
    seen = past.select("date").distinct().agg(F.count_if(same).alias("same"), F.count_if(kind).alias("kind")).first()
    total = lambda when: F.coalesce(F.sum(F.when(when, F.col("activity"))), F.lit(0.0))
    week_ago = F.date_sub(target, 7)
    sums = past.groupBy("square_id", "hour").agg(total(same).alias("same"), total(kind).alias("kind"), total(F.col("date") == week_ago).alias("last_week"))
    prior = F.col("kind") / max(seen.kind, 1) * prior_days
    sums = sums.withColumn("forecast", (F.col("same") + prior) / (seen.same + prior_days))
    hours = past.select("square_id").distinct().withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    at = F.timestamp_add("HOUR", F.col("hour"), target.cast("timestamp_ntz"))
    none = F.lit(0.0)
    return hours.join(sums, ["square_id", "hour"], "left").select(
        "square_id", at.alias("hour"), F.coalesce("forecast", none).alias("forecast"), F.coalesce("last_week", none).alias("last_week")
    )


def forecast_errors(hourly: DataFrame, day: dt.date) -> DataFrame:
    """One row: the mean absolute errors of ``forecast`` and ``last_week`` on a day that the table holds."""
    actual = hourly.filter(F.col("date") == F.lit(day)).select("square_id", F.timestamp_add("HOUR", F.col("hour"), F.col("date").cast("timestamp_ntz")).alias("hour"), "activity")
    both = forecast_day(hourly, day).join(actual, ["square_id", "hour"], "left")
    error = lambda guess: F.avg(F.abs(F.col(guess) - F.coalesce("activity", F.lit(0.0))))
    return both.agg(error("forecast").alias("forecast"), error("last_week").alias("last_week"))


def weekly_shapes(hourly: DataFrame) -> DataFrame:
    """Each square's ``shape``: the share of its activity in each hour of the week, in millionths.

    Whole numbers add up to the same sums in any order.  Squares without activity
    have no shape.
    """
    slot = F.weekday("date") * 24 + F.col("hour")
    sums = hourly.groupBy("square_id", slot.alias("slot")).agg(F.sum("activity").alias("activity"))
    held = sums.groupBy("square_id").agg(F.sum("activity").alias("total"), F.map_from_entries(F.collect_list(F.struct("slot", "activity"))).alias("held"))
    share = F.transform(F.sequence(F.lit(0), F.lit(HOURS - 1)), lambda k: F.round(F.coalesce(F.element_at("held", k), F.lit(0.0)) / F.col("total") * 1_000_000).cast("long"))
    return held.select("square_id", F.when(F.col("total") > 0, share).alias("shape"))


def _first_centres(shapes: np.ndarray, k: int) -> np.ndarray:
    """The best of several groupings of a sample, each from centres drawn far apart."""
    draw, best = np.random.default_rng(1), (np.inf, shapes[:1])
    for _ in range(20):
        centres = shapes[[draw.integers(len(shapes))]]
        while len(centres) < k:
            gap = ((shapes[:, None] - centres[None]) ** 2).sum(axis=2).min(axis=1)
            if not gap.any():
                break
            centres = np.vstack([centres, shapes[draw.choice(len(shapes), p=gap / gap.sum())]])
        for _ in range(20):
            near = ((shapes[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([shapes[near == j].mean(axis=0) if (near == j).any() else centres[j] for j in range(len(centres))])
        cost = ((shapes[:, None] - centres[None]) ** 2).sum(axis=2).min(axis=1).sum()
        best = min(best, (cost, centres), key=lambda x: x[0])
    return best[1]


def rhythm_clusters(hourly: DataFrame, k: int = 4, rounds: int = 20) -> DataFrame:
    """Squares in at most ``k`` groups of similar weekly rhythm.

    Returns ``square_id``, ``cluster`` (0 is the largest group), ``squares``, the
    group's size, and ``distance`` from the group's mean shape.  The first means come
    from a bounded sample of squares; every round then assigns all squares and adds
    up their groups' new means.  The groups don't depend on the order of the rows.
    Squares without activity have a null cluster.
    """
    shapes = materialize(weekly_shapes(hourly), scratch_folder(hourly.sparkSession, "rhythms") + "/shapes")
    known = shapes.filter("shape is not null")
    sample = known.orderBy(F.xxhash64("square_id"), "square_id").limit(SAMPLE_SQUARES).collect()
    centres = _first_centres(np.array([r["shape"] for r in sample], float), k) if sample else np.zeros((1, HOURS))

    def assigned(centres: np.ndarray) -> DataFrame:
        gap = lambda c: F.aggregate(F.zip_with("shape", F.lit(c.tolist()), lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda a, b: a + b)
        nearest = F.array_min(F.array(*[F.struct(gap(c).alias("gap"), F.lit(j).alias("cluster")) for j, c in enumerate(centres)]))
        return known.withColumn("nearest", nearest).select("square_id", "shape", "nearest.*")

    size = np.zeros(len(centres), int)
    for _ in range(rounds):
        sums = assigned(centres).select("cluster", F.posexplode("shape").alias("slot", "share")).groupBy("cluster", "slot").agg(F.sum("share").alias("total"), F.count("*").alias("n"))
        means, size = centres.copy(), np.zeros(len(centres), int)
        for r in sums.collect():  # one row for each group and hour of the week
            means[r.cluster, r.slot], size[r.cluster] = r.total / r.n, r.n
        if (means == centres).all():
            break
        centres = means
    order = sorted(range(len(centres)), key=lambda j: (-size[j], centres[j].tolist()))
    found = assigned(centres[order]).select("square_id", "cluster", (F.sqrt("gap") / 1_000_000).alias("distance"))
    sizes = found.groupBy("cluster").agg(F.count("*").alias("squares"))
    return shapes.select("square_id").join(found.join(sizes, "cluster"), "square_id", "left").select("square_id", "cluster", "squares", "distance")


def pollution_from_activity(located: DataFrame, legend: DataFrame, values: DataFrame, hourly: DataFrame, test_days: int = 7) -> DataFrame:
    """Hourly pollution expected from a cell's activity and the hour of the day, for every located sensor.

    ``values`` has ``sensor_id``, ``at`` (the hour) and ``value``.  The estimate is the
    sensor's mean, plus what its pollutant adds at that hour of the day, plus a slope
    times the part of the (logarithmic) activity that cell and hour don't explain; the
    slope solves the normal equations that Spark sums up for each pollutant.  The last
    ``test_days`` days are held out from the fit, and ``held_out`` marks them.

    One row per sensor, cell, pollutant and hour with activity; ``value`` is null where
    nothing was measured.  Sensors without a reading before the held-out days have no
    estimate.  ``sensor_mean`` is there to compare with.
    """
    at = F.timestamp_add("HOUR", F.col("hour"), F.col("date").cast("timestamp_ntz"))
    busy = hourly.select(F.col("square_id").alias("cell_id"), at.alias("at"), F.log1p(F.greatest("activity", F.lit(0.0))).alias("busy"))
    rows = busy.join(located.select("sensor_id", "cell_id").distinct(), "cell_id").join(sensor_types(legend), "sensor_id").join(values, ["sensor_id", "at"], "left")
    rows = materialize(rows.withColumn("hour", F.hour("at")), scratch_folder(located.sparkSession, "pollution-model") + "/rows")
    last = rows.filter("value is not null").agg(F.max("at")).first()[0] or dt.datetime(1970, 1, 1)
    held_out = F.col("at") > F.lit(last - dt.timedelta(days=test_days)).cast("timestamp_ntz")
    rows = rows.withColumn("held_out", held_out)
    known = rows.filter(~held_out & F.col("value").isNotNull())
    keys = ["sensor_id", "cell_id", "sensor_type"]
    means = known.groupBy(*keys).agg(F.avg("value").alias("sensor_mean"), F.avg("busy").alias("cell_busy"))
    known = known.join(means, keys)
    daily = known.groupBy("sensor_type", "hour").agg(F.avg(F.col("value") - F.col("sensor_mean")).alias("hour_value"), F.avg(F.col("busy") - F.col("cell_busy")).alias("hour_busy"))
    rest = F.col("busy") - F.col("cell_busy") - F.col("hour_busy")
    slopes = known.join(daily, ["sensor_type", "hour"]).groupBy("sensor_type")
    slopes = slopes.agg(F.regr_slope(F.col("value") - F.col("sensor_mean") - F.col("hour_value"), rest).alias("slope"))
    found = rows.join(means, keys, "left").join(daily, ["sensor_type", "hour"], "left").join(slopes, "sensor_type", "left")
    expected = F.col("sensor_mean") + F.coalesce(F.col("hour_value") + F.coalesce("slope", F.lit(0.0)) * rest, F.lit(0.0))
    return found.select(*keys, "at", "value", expected.alias("expected"), "sensor_mean", "held_out")
