"""Keyed upserts into a Parquet table that survive a stop at any moment.

A table is a folder of versions.  An upsert writes the parts that it changes
(one for each value of the partition column) into a new folder and then commits
a small manifest, which names the folder of every part.  Readers follow the
latest manifest, so they see all of an upsert or nothing of it, and the only copy
of a row is never deleted before its successor is committed.  Repeating the same
updates gives the same table.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cityzones.sources.files import list_names, read_text, write_text

_PART = "_part"


def _manifest(spark: SparkSession, table_path: str) -> tuple[int, dict[str, str]]:
    """Number of the latest commit, and the version folder of each part."""
    commits = [int(x.removesuffix(".json")) for x in list_names(spark, f"{table_path}/_commits") if x.endswith(".json")]
    if not commits:
        return 0, {}
    return max(commits), json.loads(read_text(spark, f"{table_path}/_commits/{max(commits):010d}.json"))


def _read(spark: SparkSession, table_path: str, parts: dict[str, str], schema: StructType) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{table_path}/{version}/{part}" for part, version in sorted(parts.items())])


def read_table(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    """The table as of its latest commit; empty if nothing was committed yet."""
    return _read(spark, table_path, _manifest(spark, table_path)[1], schema)


def _commit(spark: SparkSession, table_path: str, number: int, parts: dict[str, str]) -> None:
    write_text(spark, f"{table_path}/_commits/{number:010d}.json", json.dumps(parts))


def replace_table(rows: DataFrame, table_path: str, partition_col: str) -> None:
    """Make ``rows`` the table's whole content, partitioned by ``partition_col``.

    Until the new version is complete, readers get the one before.  Older versions
    stay, for readers that have begun with them.  Rows are first brought together by
    partition, large partitions in several tasks, so that each gets few files.
    """
    spark = rows.sparkSession
    version = f"version-{uuid.uuid4().hex}"
    rows.hint("rebalance", partition_col).write.partitionBy(partition_col).parquet(f"{table_path}/{version}")
    _commit(spark, table_path, _manifest(spark, table_path)[0] + 1, {"": version})


def upsert(updates: DataFrame, table_path: str, keys: list[str], partition_col: str | None = None) -> None:
    """Replace the rows whose keys ``updates`` holds and keep all others.

    With a partition column only the parts that the updates touch are read and
    rewritten, so the cost follows the size of the change.  ``updates`` is
    computed once.
    """
    spark = updates.sparkSession
    part = F.coalesce(F.col(partition_col).cast("string"), F.lit("none")) if partition_col else F.lit("all")
    updates = updates.persist()
    try:
        # The parts of one batch: few dates or months.
        touched = {f"{_PART}={r[0]}" for r in updates.select(part).distinct().collect()}
        if not touched:
            return
        number, parts = _manifest(spark, table_path)
        current = _read(spark, table_path, {k: v for k, v in parts.items() if k in touched}, updates.schema)
        merged = current.join(updates.select(*keys), keys, "left_anti").select(*updates.columns).unionByName(updates)
        version = f"version-{uuid.uuid4().hex}"
        merged.withColumn(_PART, part).write.partitionBy(_PART).parquet(f"{table_path}/{version}")
        _commit(spark, table_path, number + 1, {**parts, **dict.fromkeys(touched, version)})
    finally:
        updates.unpersist()
