"""Pollution where people are: levels between stations, and readings beside activity."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityzones.functions.calendar import DEFAULT_TZ, local_epoch_seconds, row_activity, seconds_to_timestamp
from cityzones.operators.sensors import after_clock_reset, distinct_readings, is_valid_measurement, sensor_types
from cityzones.operators.spatial import sensor_positions
from cityzones.sources.intermediate import materialize, scratch_folder

KM_PER_DEGREE = 111.2
RADIUS_KM = 10.0
ESTIMATES = {"stations": "bigint", "nearest_km": "double", "estimate": "double"}


def cells_in_reach(cells: DataFrame, positions: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """Pairs of a cell and a station position at most ``radius_km`` from its centre, with their distance ``km`` and the cell's ``band`` and ``tile``.

    The map is cut into bands as high as the radius, and each band into tiles that
    are at least as wide as the radius anywhere in it.  A cell has one tile, and a
    position goes to that tile and the eight around it, so an equi-join finds all pairs.
    """
    height = radius_km / KM_PER_DEGREE * (1 + 1e-9)

    def width(band: Column) -> Column:
        edge = F.least(F.greatest(F.abs(band * height), F.abs((band + 1) * height)), F.lit(90.0))
        return F.least(height / F.greatest(F.cos(F.radians(edge)), F.lit(1e-9)), F.lit(360.0))

    centres = cells.select("cell_id", ((F.col("south") + F.col("north")) / 2).alias("lat"), ((F.col("west") + F.col("east")) / 2).alias("lon"))
    centres = centres.withColumn("band", F.floor(F.col("lat") / height)).withColumn("tile", F.floor(F.col("lon") / width(F.col("band"))))
    own = F.floor(F.col("sensor_lat") / height)
    around = positions.select("sensor_lat", "sensor_long").distinct().withColumn("band", F.explode(F.sequence(own - 1, own + 1)))
    own = F.floor(F.col("sensor_long") / width(F.col("band")))
    around = around.withColumn("tile", F.explode(F.sequence(own - 1, own + 1)))
    north = KM_PER_DEGREE * (F.col("sensor_lat") - F.col("lat"))
    east = KM_PER_DEGREE * F.cos(F.radians("lat")) * (F.col("sensor_long") - F.col("lon"))
    pairs = centres.join(around, ["band", "tile"]).withColumn("km", F.sqrt(north * north + east * east))
    return pairs.filter(F.col("km") <= radius_km).select("cell_id", "sensor_lat", "sensor_long", "km", "band", "tile")


def station_levels(legend: DataFrame, values: DataFrame, time: str) -> DataFrame:
    """``values`` (sensor_id, ``time``, value) summed up per position, ``time`` and sensor type.

    Sensors at one address are equally far from any cell, so they are added up
    before they meet the cells.
    """
    placed = values.filter(F.col("value").isNotNull()).join(sensor_types(legend), "sensor_id").join(sensor_positions(legend), "sensor_id")
    return placed.groupBy("sensor_lat", "sensor_long", time, "sensor_type").agg(
        F.count("*").alias("n"), F.sum("value").alias("total"), F.min("value").alias("least"), F.max("value").alias("most")
    )


def _column(table: pa.Table, name: str) -> pa.Array:
    found = table[name].combine_chunks()
    return found if isinstance(found, pa.Array) else found.chunk(0)


def _estimates(time: str, slots: int, columns: Sequence[str]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function that estimates the levels of a tile's cells from its ``pairs`` and the ``levels`` around it.

    The levels become tables of stations by slot.  A cell picks its stations' rows there
    and adds them up for all slots at once, so no row is made for a cell, station and slot.
    """

    def of_cell(km: np.ndarray, n: np.ndarray, total: np.ndarray, least: np.ndarray, most: np.ndarray) -> dict[str, np.ndarray]:
        """From the stations in reach, nearest first."""
        found = {"stations": n.sum(0)}
        if "nearest_km" in columns:
            found["nearest_km"] = km[(n > 0).argmax(0)]
        here = int(np.searchsorted(km, 0, "right"))
        weight = 1 / (km[here:] * km[here:])
        mean = (weight @ total[here:]) / (weight @ n[here:])
        if here:
            mean = np.where(n[:here].any(0), total[:here].sum(0) / n[:here].sum(0), mean)
        found["estimate"] = np.fmin(np.maximum(mean, np.fmin.reduce(least)), np.maximum.reduce(most))
        return found

    def of_tile(pairs: pa.Table, levels: pa.Table) -> pa.Table:
        kind_type, time_type = levels.schema.field("sensor_type").type, levels.schema.field(time).type
        schema = pa.schema([(time, time_type), ("cell_id", pa.int64()), ("sensor_type", kind_type)] + [(c, pa.list_(pa.int64() if c == "stations" else pa.float64())) for c in columns])
        if not len(pairs) or not len(levels):
            return schema.empty_table()
        pairs = pairs.sort_by([("cell_id", "ascending"), ("km", "ascending")])
        cells, starts = np.unique(_column(pairs, "cell_id").to_numpy(), return_index=True)
        km = _column(pairs, "km").to_numpy()
        # A position as one number, which numpy can sort and find.
        position = lambda t: _column(t, "sensor_lat").to_numpy() + 1j * _column(t, "sensor_long").to_numpy()
        places, place = np.unique(position(levels), return_inverse=True)
        asked = position(pairs)
        near = np.minimum(np.searchsorted(places, asked), len(places) - 1)
        near[places[near] != asked] = len(places)
        times, kinds = (_column(levels, c).dictionary_encode(null_encoding="encode") for c in (time, "sensor_type"))
        time_of, kind_of = times.indices.to_numpy(), kinds.indices.to_numpy()
        width = len(times.dictionary) * slots
        out = []
        for kind in range(len(kinds.dictionary)):
            own = levels.filter(pa.array(kind_of == kind))
            stations, row = np.unique(place[kind_of == kind], return_inverse=True)
            entry = np.repeat(np.arange(len(own)), np.diff(_column(own, "slot").offsets.to_numpy()))
            at = row[entry], time_of[kind_of == kind][entry] * slots + _column(own, "slot").flatten().to_numpy()
            tables = []
            for name, without in (("n", 0.0), ("total", 0.0), ("least", np.inf), ("most", -np.inf)):
                tables.append(np.full((len(stations), width), without))
                tables[-1][at] = _column(own, name).flatten().to_numpy()
            row_of = np.full(len(places) + 1, -1)
            row_of[stations] = np.arange(len(stations))
            found = {c: np.zeros((len(cells), width)) for c in {"stations", *columns}}
            for k, (first, end) in enumerate(zip(starts, [*starts[1:], len(near)], strict=True)):
                rows = row_of[near[first:end]]
                if (there := rows >= 0).any():
                    with np.errstate(all="ignore"):
                        for c, values in of_cell(km[first:end][there], *(t[rows[there]] for t in tables)).items():
                            if c in found:
                                found[c][k] = values
            parts = {c: values.reshape(len(cells), -1, slots) for c, values in found.items()}
            cell, when = np.nonzero(parts["stations"].any(2))
            none = parts["stations"][cell, when].ravel() == 0
            offsets = pa.array(np.arange(len(cell) + 1, dtype=np.int32) * slots)
            lists = [pa.ListArray.from_arrays(offsets, pa.array(parts[c][cell, when].ravel(), mask=none).cast(schema.field(c).type.value_type)) for c in columns]
            out.append(pa.table([times.dictionary.take(pa.array(when)), pa.array(cells[cell]), kinds.dictionary.take(pa.array(np.full(len(cell), kind))), *lists], schema=schema))
        return pa.concat_tables(out)

    return of_tile


def estimated_levels(levels: DataFrame, pairs: DataFrame, time: str, slot: Column | None = None, slots: int = 1, columns: Sequence[str] = tuple(ESTIMATES)) -> DataFrame:
    """Per (``time``, cell, sensor type): stations in reach, the nearest one's distance, and the estimate.

    Stations weigh by the inverse square of their distance; those at the centre
    itself, if any, count alone.  The estimate never leaves the range of the levels.

    ``slot`` numbers the parts of a ``time``, such as the hours of a date, from 0.  With
    it the ``columns`` are arrays of ``slots`` values, null where no station has a level.

    Cells of one tile share most of their stations, so pairs and levels meet by tile
    and month.  A group is bounded by what lies in and around ten kilometres of the map.
    """
    numbers = ["n", "total", "least", "most"]
    entry = F.struct((F.lit(0) if slot is None else slot).cast("int").alias("slot"), *numbers)
    series = levels.groupBy("sensor_lat", "sensor_long", time, "sensor_type").agg(F.collect_list(entry).alias("of"))
    series = series.select("sensor_lat", "sensor_long", time, "sensor_type", F.substring(F.col(time).cast("string"), 1, 7).alias("span"), *[F.col("of")[c].alias(c) for c in ("slot", *numbers)])
    # Stored, since the pairs need its months first.
    series = materialize(series, scratch_folder(levels.sparkSession, "station-levels") + "/series")
    around = series.join(pairs.select("sensor_lat", "sensor_long", F.col("band").alias("to_band"), F.col("tile").alias("to_tile")).distinct(), ["sensor_lat", "sensor_long"])
    asked = pairs.crossJoin(F.broadcast(series.select(F.col("span").alias("month_of")).distinct()))
    kind = ", ".join([f"{time} {series.schema[time].dataType.simpleString()}", "cell_id bigint", "sensor_type string", *[f"{c} array<{ESTIMATES[c]}>" for c in columns]])
    found = asked.groupBy("band", "tile", "month_of").cogroup(around.groupBy("to_band", "to_tile", "span")).applyInArrow(_estimates(time, slots, columns), kind)
    return found if slot is not None else found.select(time, "cell_id", "sensor_type", *[F.get(c, F.lit(0)).alias(c) for c in columns])


def hour_of(date: Column, hour: Column) -> Column:
    """The start of an hour of a local day."""
    return F.timestamp_add("HOUR", hour, date.cast("timestamp_ntz"))


def activity_by_hour() -> Column:
    """An aggregate of calendar rows of one day: 24 totals, null for hours without rows."""
    hour = F.hour("datetime")
    return F.array(*[F.sum(F.when(hour == h, F.col("activity"))) for h in range(24)]).alias("by_hour")


def hourly_station_values(readings: DataFrame) -> DataFrame:
    """Per sensor and local hour: the mean of its valid readings."""
    valid = distinct_readings(readings).filter(is_valid_measurement() & after_clock_reset())
    hour = hour_of(F.to_date("time_instant"), F.hour("time_instant"))
    return valid.groupBy("sensor_id", hour.alias("hour")).agg(F.avg("measurement").alias("value"))


def pollution_exposure(daily: DataFrame, zones: DataFrame, levels: DataFrame) -> DataFrame:
    """Per (month, zone, sensor type): the level of pollution where and when people are active.

    ``daily`` has ``activity_by_hour`` per square and day, ``levels`` the ``estimate`` of
    each hour per day, cell and sensor type.  Hours without activity rows or without a
    station in reach take no part.  ``exposure`` weighs each square's hour by its activity,
    and is null where there is none; ``mean_level`` counts all of them alike.
    """
    days = daily.select(F.col("square_id").alias("cell_id"), "month", "date_activity", "by_hour")
    met = days.join(levels.select("date_activity", "cell_id", "sensor_type", "estimate"), ["date_activity", "cell_id"])
    met = met.select("cell_id", "month", "sensor_type", "by_hour", F.posexplode("estimate").alias("h", "estimate"))
    met = met.withColumn("activity", F.get("by_hour", F.col("h"))).filter("activity is not null and estimate is not null")
    squares = met.groupBy("cell_id", "month", "sensor_type").agg(
        F.count("*").alias("n"), F.sum("activity").alias("activity"), F.sum("estimate").alias("level"), F.sum(F.col("estimate") * F.col("activity")).alias("weighted")
    )
    zoned = squares.join(zones.select(F.col("square_id").alias("cell_id"), "month", "zone"), ["cell_id", "month"])
    found = zoned.groupBy("month", "zone", "sensor_type").agg(
        F.count("*").alias("squares"), F.sum("activity").alias("activity"), (F.sum("level") / F.sum("n")).alias("mean_level"), F.sum("weighted").alias("weighted")
    )
    return found.withColumn("exposure", F.when(F.col("activity") > 0, F.col("weighted") / F.col("activity"))).drop("weighted")


def readings_with_activity(located: DataFrame, activity: DataFrame, readings: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Each valid reading of a located sensor beside its cell's latest earlier activity slot.

    Slots are added up per square first, and readings and slots then go in time order
    through one window per square.  Both are bounded by the calendar there, however
    many activity rows a square has.  A slot at the reading's own time comes too late
    for it.  Readings before any slot stay, with nulls.
    """
    places = located.select("sensor_id", "sensor_lat", "sensor_long", "cell_id").distinct()
    slot = seconds_to_timestamp(local_epoch_seconds("time_interval", tz))
    slots = activity.groupBy(F.col("square_id").alias("cell_id"), slot.alias("at")).agg(F.sum(row_activity()).alias("slot_activity"))
    slots = slots.join(places.select("cell_id").distinct(), "cell_id", "left_semi")
    valid = distinct_readings(readings).filter(is_valid_measurement() & after_clock_reset())
    asked = valid.join(places, "sensor_id").withColumnRenamed("time_instant", "at").withColumn("is_slot", F.lit(False))
    slots = slots.withColumn("is_slot", F.lit(True))
    both = asked.unionByName(slots, allowMissingColumns=True)
    before = Window.partitionBy("cell_id").orderBy("at", "is_slot").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.last(F.when(F.col("is_slot"), F.struct("at", "slot_activity")), ignorenulls=True).over(before)
    found = both.withColumn("last", last).filter(~F.col("is_slot"))
    age = F.timestamp_diff("MICROSECOND", F.col("last.at"), F.col("at")) / 60_000_000
    return found.select(
        "sensor_id", "sensor_lat", "sensor_long", "cell_id", F.col("at").alias("time_instant"), "measurement",
        F.col("last.at").alias("slot_time"), F.col("last.slot_activity").alias("slot_activity"), age.alias("age_minutes"),
    )
