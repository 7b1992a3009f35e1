"""Streaming jobs over the activity and readings feeds.

Each job reads its feed as a file stream (new files in the feed's folder are
new data), keeps running aggregates in Spark's state store, and records its
progress in a checkpoint folder.  After each micro-batch the changed result
rows are upserted by key into a Parquet table, so a restart after a stop
resumes from the last committed batch and a replayed batch rewrites the same
rows: nothing is counted twice or lost.

A file that is replaced at its old path makes the job start anew, in a fresh table.

Results go under the job output folder (see ``cityzones.plans.inputs.output_root``)
and each job's checkpoint lies beside them, so a new session goes on where the
last one stopped.
Each run with ``trigger_once=True`` processes everything available and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cityzones.functions.calendar import DEFAULT_TZ, local_time
from cityzones.operators.profiles import DAILY_PROFILE_COLUMNS, activity_calendar
from cityzones.operators.sensors import DESCRIPTION_COLUMNS
from cityzones.plans import inputs
from cityzones.schemas import ACTIVITY_SCHEMA, SENSOR_READINGS_SCHEMA
from cityzones.sources.files import is_directory, path_exists
from cityzones.sources.tables import ACTIVITY_TABLE, READINGS_TABLE, table_path
from cityzones.sources.upsert import read_table, upsert


def feed_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a table: its folder, or its single file within the parent folder."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def replaced_files(spark: SparkSession, path: str, checkpoint: str) -> DataFrame:
    """Files under ``path`` that a stream has read and that have changed since, by the stream's own log."""
    log = spark.read.text(f"{checkpoint}/sources/0").select(F.from_json("value", "path string, timestamp long").alias("seen"))
    plain = lambda c: F.regexp_replace(c, "^file:/+", "file:/")
    seen = log.select(plain(F.url_decode(F.replace("seen.path", F.lit("+"), F.lit("%2B")))).alias("path"), "seen.timestamp")
    # Lists the files only; their content is not read.
    now = spark.read.format("binaryFile").load(path).select(plain(F.col("path")).alias("path"), F.unix_millis("modificationTime").alias("changed"))
    return now.join(seen.groupBy("path").agg(F.max("timestamp").alias("timestamp")), "path").filter("changed != timestamp").select("path")


def progress(spark: SparkSession, path: str, table: str, checkpoint: str) -> tuple[str, str]:
    """Folders of a job's table and checkpoint.

    A stream reads each file once, and what it has added up can't be taken back.
    When a file that it has read was replaced, the job starts anew in fresh folders
    beside the old ones.
    """
    number = 1
    while path_exists(spark, f"{checkpoint}-{number + 1}"):
        number += 1
    latest = checkpoint if number == 1 else f"{checkpoint}-{number}"
    if path_exists(spark, f"{latest}/sources/0") and not replaced_files(spark, path, latest).isEmpty():
        number += 1
    return (table, checkpoint) if number == 1 else (f"{table}-{number}", f"{checkpoint}-{number}")


def run(query_writer, trigger_once: bool):
    if trigger_once:
        q = query_writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return None
    return query_writer.start()


def read_or_empty(spark: SparkSession, path: str, columns: list[str], schema_df: DataFrame) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.parquet(path).select(*columns)
    return schema_df.limit(0).select(*columns)


def streaming_daily_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_location: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger_once: bool = True,
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """Daily profiles per (square_id, local day), maintained as activity arrives.

    The state holds additive sums per square-day, so late rows update their
    own day whenever they come; no row is dropped.  The result table
    ``<output>/daily_profile`` is partitioned by date_activity and upserted by
    (square_id, date_activity) after each micro-batch.
    """
    src = feed_stream(spark, table_path(data_dir, ACTIVITY_TABLE), ACTIVITY_SCHEMA, max_files_per_trigger)
    cal = activity_calendar(src, tz)
    sums = cal.groupBy("square_id", "date_activity").agg(
        F.sum("activity").alias("sum_activity"),
        F.sum(F.when(F.col("is_work"), F.col("activity")).otherwise(F.lit(0.0))).alias("work_sum"),
        F.sum(F.when(~F.col("is_work"), F.col("activity")).otherwise(F.lit(0.0))).alias("off_sum"),
        F.count("*").alias("rows"),
        F.count_if(F.col("is_domestic")).alias("call_code_it"),
        F.count_if(~F.col("is_domestic")).alias("call_code_not_it"),
    )
    out = inputs.job_output(spark, data_dir, "streaming_daily_profile", output_dir)
    table, checkpoint = progress(spark, table_path(data_dir, ACTIVITY_TABLE), f"{out}/daily_profile", checkpoint_location or f"{out}/checkpoint")

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "square_id",
            F.date_format("date_activity", "yyyy-MM").alias("month"),
            "date_activity",
            "sum_activity",
            (F.col("work_sum") / F.col("rows")).alias("work_time_activity"),
            (F.col("off_sum") / F.col("rows")).alias("not_work_time_activity"),
            "call_code_it",
            "call_code_not_it",
        )
        upsert(rows, table, ["square_id", "date_activity"], "date_activity")

    writer = (
        sums.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
    )
    run(writer, trigger_once)
    template = spark.createDataFrame([], "square_id bigint, month string, date_activity date, sum_activity double, "
                                     "work_time_activity double, not_work_time_activity double, call_code_it bigint, "
                                     "call_code_not_it bigint")
    return read_table(spark, table, template.schema).select(*DAILY_PROFILE_COLUMNS)


def streaming_sensor_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_location: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger_once: bool = True,
) -> DataFrame:
    """All-time sensor totals kept current as readings arrive.

    The stream keeps one running sum per sensor_id (null while all of its
    readings are null), upserted into ``<output>/sensor_sums``.  The result
    joins those sums with the legend, read whole, and totals them per sensor
    description, so a repeated legend row counts twice, as in the batch job.
    """
    src = feed_stream(spark, table_path(data_dir, READINGS_TABLE), SENSOR_READINGS_SCHEMA, max_files_per_trigger)
    sums = src.groupBy("sensor_id").agg(F.sum("measurement").alias("s"))
    out = inputs.job_output(spark, data_dir, "streaming_sensor_totals", output_dir)
    table, checkpoint = progress(spark, table_path(data_dir, READINGS_TABLE), f"{out}/sensor_sums", checkpoint_location or f"{out}/checkpoint")

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, table, ["sensor_id"])

    writer = (
        sums.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
    )
    run(writer, trigger_once)
    legend = inputs.legend(spark, data_dir)
    template = spark.createDataFrame([], "sensor_id bigint, s double")
    current = read_table(spark, table, template.schema)
    joined = current.join(legend, "sensor_id", "inner")
    return joined.groupBy(*DESCRIPTION_COLUMNS).agg(F.sum("s").alias("total_measurement"))


def hourly_windows(src: DataFrame) -> DataFrame:
    from cityzones.functions.calendar import row_activity

    return src.select(
        "square_id",
        F.timestamp_millis(F.col("time_interval")).alias("event_time"),
        row_activity().alias("activity"),
    )


def window_rows(df: DataFrame, tz: str) -> DataFrame:
    start_ms = F.unix_millis(F.col("window.start"))
    return df.select(
        "square_id",
        start_ms.alias("window_start"),
        local_time(start_ms, tz).alias("window_local"),
        "rows",
        "activity",
    )


def closed_hours(src: DataFrame, lateness: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Hourly activity per square, each hour once, when the watermark passes its end."""
    events = hourly_windows(src).withWatermark("event_time", lateness)
    agg = events.groupBy(F.window("event_time", "1 hour"), "square_id").agg(F.count("*").alias("rows"), F.sum("activity").alias("activity"))
    return window_rows(agg, tz)


def streaming_hourly_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_location: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger_once: bool = True,
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """Hourly activity per square in tumbling one-hour event-time windows.

    Windows are aligned to whole UTC hours of time_interval.  Without a
    watermark no row is ever late: every window stays updatable and each
    micro-batch upserts the windows it changed into ``<output>/hourly``.
    """
    src = feed_stream(spark, table_path(data_dir, ACTIVITY_TABLE), ACTIVITY_SCHEMA, max_files_per_trigger)
    agg = hourly_windows(src).groupBy(F.window("event_time", "1 hour"), "square_id").agg(
        F.count("*").alias("rows"), F.sum("activity").alias("activity")
    )
    out = inputs.job_output(spark, data_dir, "streaming_hourly_activity", output_dir)
    table, checkpoint = progress(spark, table_path(data_dir, ACTIVITY_TABLE), f"{out}/hourly", checkpoint_location or f"{out}/checkpoint")

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = window_rows(batch, tz).withColumn("window_date", F.to_date("window_local"))
        upsert(rows, table, ["square_id", "window_start"], "window_date")

    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
    )
    run(writer, trigger_once)
    cols = ["square_id", "window_start", "window_local", "rows", "activity"]
    template = spark.createDataFrame([], "square_id bigint, window_start bigint, window_local timestamp_ntz, rows bigint, activity double")
    return read_table(spark, table, template.schema).select(*cols)


def streaming_hourly_activity_watermark(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_location: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger_once: bool = True,
    lateness: str = "2 hours",
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """Hourly activity per square with an event-time watermark.

    Rows arriving more than ``lateness`` behind the latest event time seen
    are dropped, a window is emitted once when the watermark passes its end,
    and its state is then released, so the state stays bounded.  Emitted
    windows are appended to ``<output>/hourly_closed`` by the exactly-once
    file sink; windows still open when the run stops are not in the result.
    """
    src = feed_stream(spark, table_path(data_dir, ACTIVITY_TABLE), ACTIVITY_SCHEMA, max_files_per_trigger)
    out = inputs.job_output(spark, data_dir, "streaming_hourly_activity_watermark", output_dir)
    table, checkpoint = progress(spark, table_path(data_dir, ACTIVITY_TABLE), f"{out}/hourly_closed", checkpoint_location or f"{out}/checkpoint")
    writer = (
        closed_hours(src, lateness, tz)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
    )
    run(writer, trigger_once)
    cols = ["square_id", "window_start", "window_local", "rows", "activity"]
    template = spark.createDataFrame([], "square_id bigint, window_start bigint, window_local timestamp_ntz, rows bigint, activity double")
    return read_or_empty(spark, table, cols, template)
