"""Crowd alerts while activity streams in.

One stream adds activity up in hours and appends each hour to a table when it closes.
A second one reads that table and keeps, for each square, its last seven days of hours
and its open alert, so the state stays small however long it runs.  An alert closes by
the square's next hour, or by a timer if the square stays silent.  Both tables are
written by a sink that commits files together with the stream's progress: a restart
loses and repeats nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cityzones.plans import inputs
from cityzones.schemas import DELIVERIES_SCHEMA
from cityzones.sources.tables import DELIVERIES_TABLE, table_path
from cityzones.streaming.jobs import closed_hours, feed_stream, progress, read_or_empty, run

HOUR = 3_600_000
DAY = 24 * HOUR
DAYS_BACK = 7
LEAST_DAYS = 4
TIMES_USUAL = 3

HOURS = "square_id bigint, window_start bigint, activity double"
CHANGES = "square_id bigint, opened_at bigint, change string, at bigint, activity double"
STATE = "starts array<bigint>, levels array<double>, opened_at bigint, last_busy bigint"


def is_busy(start: int, activity: float, recent: dict[int, float]) -> bool:
    """Whether an hour has over three times the mean of the same hour on the seven days before.

    At least four of these hours must have been seen.
    """
    before = [recent[start - k * DAY] for k in range(1, DAYS_BACK + 1) if start - k * DAY in recent]
    return len(before) >= LEAST_DAYS and round(activity, 6) > round(TIMES_USUAL * sum(before) / len(before), 6)


def _square_changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of one square's alert from the hours that have just closed, or from its timer."""
    starts, levels, opened, last = state.get if state.exists else ([], [], None, None)
    recent = dict(zip(starts, levels))
    changes = []
    hours = sorted((int(s), float(a)) for rows in batches for s, a in zip(rows["window_start"], rows["activity"]))
    for start, activity in hours:
        busy = is_busy(start, activity, recent)
        if opened is not None and not (busy and start == last + HOUR):
            changes.append((key[0], opened, "closed", last + HOUR, None))
            opened = None
        if busy:
            changes.append((key[0], start if opened is None else opened, "opened" if opened is None else "continued", start, activity))
            opened, last = start if opened is None else opened, start
        recent[start] = activity
    if state.hasTimedOut:
        changes.append((key[0], opened, "closed", last + HOUR, None))
        opened = None
    newest = max(recent)
    kept = {s: a for s, a in recent.items() if s > newest - DAYS_BACK * DAY}
    state.update((list(kept), list(kept.values()), opened, last))
    if opened is not None:
        # Reached when any later hour has closed.
        state.setTimeoutTimestamp(last + HOUR)
    yield pd.DataFrame(changes, columns=["square_id", "opened_at", "change", "at", "activity"]).astype({"activity": "float64"})


def alert_changes(hours: DataFrame) -> DataFrame:
    """A stream of alerts that open, continue for an hour, and close, from a stream of closed hours.

    Hours close in order, so none comes late and the watermark needs no slack.
    """
    closed = hours.withColumn("closes", F.timestamp_millis(F.col("window_start") + HOUR)).withWatermark("closes", "0 seconds")
    return closed.groupBy("square_id").applyInPandasWithState(_square_changes, CHANGES, STATE, "append", GroupStateTimeout.EventTimeTimeout)


def alerts(changes: DataFrame) -> DataFrame:
    """One row per alert; ``closed_at`` is null while it is open."""
    busy = F.col("change") != "closed"
    return changes.groupBy("square_id", "opened_at").agg(
        F.max(F.when(~busy, F.col("at"))).alias("closed_at"), F.count_if(busy).alias("hours"), F.max("activity").alias("peak_activity")
    ).select("square_id", "opened_at", "closed_at", "hours", "peak_activity")


def _append(rows: DataFrame, table: str, checkpoint: str, trigger_once: bool) -> None:
    run(rows.writeStream.outputMode("append").format("parquet").option("path", table).option("checkpointLocation", checkpoint), trigger_once)


def live_crowd_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_location: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger_once: bool = True,
    lateness: str = "2 hours",
) -> DataFrame:
    """One alert per crowd: a square's consecutive hours that are far busier than usual.

    Reads deliveries as they arrive.  Every change of an alert is appended once to
    ``<output>/alert_changes``, for whoever sends the notices; the result has the
    alerts so far.
    """
    path = table_path(data_dir, DELIVERIES_TABLE)
    out = inputs.job_output(spark, data_dir, "live_crowd_alerts", output_dir)
    hours, checkpoint = progress(spark, path, f"{out}/closed_hours", checkpoint_location or f"{out}/checkpoint")
    changes = f"{out}/alert_changes" + hours.removeprefix(f"{out}/closed_hours")
    closed = closed_hours(feed_stream(spark, path, DELIVERIES_SCHEMA, max_files_per_trigger), lateness)
    _append(closed.select("square_id", "window_start", "activity"), hours, checkpoint, trigger_once)
    # The first stream has made its table's folder by now, and commits all files of a step at once.
    _append(alert_changes(spark.readStream.schema(HOURS).parquet(hours)), changes, f"{checkpoint}_alerts", trigger_once)
    template = spark.createDataFrame([], CHANGES)
    return alerts(read_or_empty(spark, changes, template.columns, template))


__all__ = ["live_crowd_alerts"]
