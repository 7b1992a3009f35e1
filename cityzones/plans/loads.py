"""Loading jobs: the activity feed as a date-partitioned table, and zones that follow its arrivals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cityzones.functions.calendar import DEFAULT_TZ, local_epoch_seconds, seconds_to_date
from cityzones.plans import inputs
from cityzones.schemas import ACTIVITY_SCHEMA
from cityzones.sources.files import list_names, path_exists
from cityzones.sources.intermediate import materialize, scratch_folder
from cityzones.sources.upsert import read_table, replace_table

PARTITIONED_ACTIVITY_SCHEMA = T.StructType(ACTIVITY_SCHEMA.fields + [T.StructField("date_activity", T.DateType())])


def activity_partitioned_write(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Load the activity feed into a Parquet table partitioned by local date.

    Every input row is kept as given, plus ``date_activity``.  Each run writes a new
    version of the table and then commits it, so the table follows its input, a rerun
    or a restart after a stop neither repeats nor loses rows, and readers see the old
    table or the new one.  Returns the table read back from
    ``<output>/cell_activity_by_date`` (see ``cityzones.sources.upsert.read_table``).
    """
    act = inputs.activity(spark, data_dir)
    dated = act.withColumn("date_activity", seconds_to_date(local_epoch_seconds("time_interval", tz)))
    path = inputs.job_output(spark, data_dir, "activity_partitioned_write", output_dir) + "/cell_activity_by_date"
    replace_table(dated, path, "date_activity")
    return read_table(spark, path, PARTITIONED_ACTIVITY_SCHEMA)


DAILY_SUMS_KEYS = ["square_id", "date_activity"]
DAILY_SUMS = ["sum_activity", "work_sum", "off_sum", "rows", "call_code_it", "call_code_not_it"]
# Stored monthly measures of one month (the month is the partition folder).
MONTHLY_SUMS_SCHEMA = (
    "square_id bigint, avg_call_code_it double, avg_call_code_not_it double, "
    "avg_work_time_activity double, avg_not_work_time_activity double, gap_sum double, days bigint"
)


def daily_sums(calendar: DataFrame, *within: Column) -> DataFrame:
    """Additive per-(square, local day) sums: merging two batches is adding their sums.

    ``within`` are further keys that divide a day, such as the hour.
    """
    return calendar.groupBy(*DAILY_SUMS_KEYS, *within).agg(
        F.sum("activity").alias("sum_activity"),
        F.sum(F.when(F.col("is_work"), F.col("activity")).otherwise(F.lit(0.0))).alias("work_sum"),
        F.sum(F.when(~F.col("is_work"), F.col("activity")).otherwise(F.lit(0.0))).alias("off_sum"),
        F.count("*").alias("rows"),
        F.count_if(F.col("is_domestic")).alias("call_code_it"),
        F.count_if(~F.col("is_domestic")).alias("call_code_not_it"),
    )


def daily_from_sums(sums: DataFrame) -> DataFrame:
    """Daily profiles from the sums of whole days."""
    return sums.select(
        "square_id",
        F.date_format("date_activity", "yyyy-MM").alias("month"),
        "date_activity",
        "sum_activity",
        (F.col("work_sum") / F.col("rows")).alias("work_time_activity"),
        (F.col("off_sum") / F.col("rows")).alias("not_work_time_activity"),
        "call_code_it",
        "call_code_not_it",
    )


def _monthly_sums(daily: DataFrame) -> DataFrame:
    """Per (square, month): the monthly profile measures plus the gap sum and day count."""
    gap = F.abs(F.col("work_time_activity") - F.col("not_work_time_activity"))
    return daily.groupBy("square_id", "month").agg(
        F.avg("call_code_it").alias("avg_call_code_it"),
        F.avg("call_code_not_it").alias("avg_call_code_not_it"),
        F.avg("work_time_activity").alias("avg_work_time_activity"),
        F.avg("not_work_time_activity").alias("avg_not_work_time_activity"),
        F.sum(gap).alias("gap_sum"),
        F.count("*").alias("days"),
    )


ZONE_COLUMNS = ["square_id", "month", "activity", "zone"]


def stored_zones(spark: SparkSession, state_dir: str) -> DataFrame:
    """The zones that ``merge_activity_batch`` has stored under ``state_dir``."""
    schema = T.StructType.fromDDL("square_id bigint, month string, activity double, zone string")
    return read_table(spark, f"{state_dir}/zones", schema).select(*ZONE_COLUMNS)


def merge_activity_batch(
    spark: SparkSession, batch: DataFrame, state_dir: str, batch_id: str | Sequence[str], tz: str = DEFAULT_TZ
) -> DataFrame:
    """Merge one batch of newly arrived activity into the stored zones table.

    State under ``state_dir``, all Parquet:

    * ``daily/seq=<n>/month=<m>``: additive daily sums of month m as of batch n;
    * ``monthly/seq=<n>/month=<m>``: the monthly measures of month m as of batch n;
    * ``zones``: zones keyed by (square_id, month), partitioned by month;
    * ``ledger``: (batch_id, month, seq) rows; a month's current state is its
      highest seq.

    A batch rewrites only the months it touches: their daily sums are the old
    ones plus the batch's (repeated rows count each time), and their monthly
    measures are rebuilt from those.  The threshold spans all square-days, so
    zones are recomputed from the (small) monthly tables of every month, and
    only new or changed zone rows are upserted.  The ledger rows are written
    last and are the commit point: a batch id already in the ledger is
    skipped, and a run stopped earlier is redone from the committed versions,
    so no activity is counted twice.  A batch of several arrivals has the ids of
    all of them, and none or all may be in the ledger.  Returns the stored zones table.
    """
    from cityzones.operators.profiles import activity_calendar
    from cityzones.operators.zoning import zones_from_monthly
    from cityzones.sources.upsert import upsert

    ledger_path = f"{state_dir}/ledger"
    zones_path = f"{state_dir}/zones"
    ledger_schema = "batch_id string, month string, seq int"

    ledger = spark.read.schema(ledger_schema).parquet(ledger_path) if path_exists(spark, ledger_path) else None
    ids = [batch_id] if isinstance(batch_id, str) else sorted(set(batch_id))
    known = 0 if ledger is None else ledger.filter(F.col("batch_id").isin(ids)).select("batch_id").distinct().count()
    if known == len(ids):
        return stored_zones(spark, state_dir)
    if known:
        raise ValueError(f"{known} of the {len(ids)} arrivals of this batch have been merged before")
    seq = 1 if ledger is None else int(ledger.agg(F.max("seq")).first()[0]) + 1
    current = {} if ledger is None else {
        r[0]: r[1] for r in ledger.filter(F.col("month").isNotNull()).groupBy("month").agg(F.max("seq")).collect()
    }
    sums = daily_sums(activity_calendar(batch, tz)).withColumn("month", F.date_format("date_activity", "yyyy-MM"))
    # Stored, since the months are needed first: the batch is read once.
    sums = materialize(sums, scratch_folder(spark, "activity-batch") + "/sums")
    # The months this batch touches: bounded by the batch's time span.
    touched = sorted(r[0] for r in sums.select("month").distinct().collect())
    if touched:
        old = [f"{state_dir}/daily/seq={current[m]}/month={m}" for m in touched if m in current]
        merged = sums
        if old:
            previous = spark.read.schema(sums.drop("month").schema).parquet(*old)
            previous = previous.withColumn("month", F.date_format("date_activity", "yyyy-MM"))
            merged = previous.unionByName(sums)
        merged = merged.groupBy(*DAILY_SUMS_KEYS, "month").agg(*[F.sum(c).alias(c) for c in DAILY_SUMS])
        merged.write.mode("overwrite").partitionBy("month").parquet(f"{state_dir}/daily/seq={seq}")
        daily = daily_from_sums(spark.read.schema(merged.drop("month").schema).parquet(
            *[f"{state_dir}/daily/seq={seq}/month={m}" for m in touched]
        ))
        monthly_new = _monthly_sums(daily)
        monthly_new.write.mode("overwrite").partitionBy("month").parquet(f"{state_dir}/monthly/seq={seq}")
    after = {**current, **{m: seq for m in touched}}
    if after:
        parts = [
            spark.read.schema(MONTHLY_SUMS_SCHEMA).parquet(f"{state_dir}/monthly/seq={s}/month={m}").withColumn("month", F.lit(m))
            for m, s in sorted(after.items())
        ]
        monthly = parts[0]
        for p in parts[1:]:
            monthly = monthly.unionByName(p)
        threshold = monthly.agg((F.sum("gap_sum") / F.sum("days")).alias("avg_all")).scalar()
        zones = zones_from_monthly(monthly.withColumn("avg_all", threshold))
        changed = zones.select(*ZONE_COLUMNS).join(stored_zones(spark, state_dir), ZONE_COLUMNS, "left_anti")
        upsert(changed, zones_path, ["square_id", "month"], "month")
    rows = [(ids[0], m, seq) for m in touched] + [(x, None, seq) for x in ids]
    spark.createDataFrame(rows, ledger_schema).coalesce(1).write.mode("append").parquet(ledger_path)
    return stored_zones(spark, state_dir)


def file_arrivals(spark: SparkSession, activity: DataFrame) -> list[tuple[list[str], DataFrame]]:
    """The files behind ``activity`` as one batch: their names as arrivals, and their rows with the name as ``arrival``.

    A name holds the file's path, length and time of change, so a file that was
    replaced is another arrival.  Without files there is no batch.
    """
    files = activity.inputFiles()
    if not files:
        return []
    changed = F.unix_millis("_metadata.file_modification_time").cast("string")
    name = F.concat_ws(" ", "_metadata.file_path", F.col("_metadata.file_size").cast("string"), changed).alias("arrival")
    # Lists the files only; their content is not read.
    names = [r[0] for r in spark.read.format("binaryFile").load(files).select(name).collect()]
    return [(names, spark.read.schema(activity.schema).parquet(*files).select("*", name))]


def merge_arrivals(spark: SparkSession, batches: list[tuple[list[str], DataFrame]], root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Merge those arrivals that the state under ``root`` lacks; returns the stored zones.

    Each of the ``batches`` has the names of its arrivals, and rows with the name of
    theirs as ``arrival``.  Batches are merged in order, and all new arrivals of a batch
    at once, so the work follows the rows and not the number of files.

    Sums can't be taken back.  When an arrival that was merged is no longer among
    those given, because its file has changed or is gone, all are merged into a
    new state folder.
    """
    number = max([int(x.removeprefix("state-")) for x in list_names(spark, root) if x.startswith("state-")], default=1)
    ledger = f"{root}/state-{number}/ledger"
    merged = {r[0] for r in spark.read.schema("batch_id string").parquet(ledger).distinct().collect()} if path_exists(spark, ledger) else set()
    if merged - {name for names, _ in batches for name in names}:
        number, merged = number + 1, set()
    state = f"{root}/state-{number}"
    for names, rows in batches:
        if new := sorted(set(names) - merged):
            rows = rows if merged.isdisjoint(names) else rows.filter(F.col("arrival").isin(new))
            merge_activity_batch(spark, rows, state, new, tz)
    return stored_zones(spark, state)
