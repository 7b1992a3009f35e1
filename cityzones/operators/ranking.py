"""Dense ranks over groups too large for one task.

``dense_rank() OVER (PARTITION BY g ORDER BY v DESC)`` puts every row of a
group in one task.  Here the distinct (group, value) pairs are
range-partitioned by (group, value descending) and sorted within each
partition, so consecutive partitions hold consecutive runs of the order.
Each pair is numbered by its position inside its partition
(``monotonically_increasing_id`` is consecutive within a partition), and a
tiny table of per-(partition, group) counts gives each run's offset.  The
ranks are joined back on the exact stored values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cityzones.sources.intermediate import materialize, scratch_folder


def dense_rank_desc(df: DataFrame, group_col: str, value_col: str, rank_col: str = "dense_rank") -> DataFrame:
    """``df`` with ``rank_col`` = dense rank of ``value_col`` (largest first) within ``group_col``.

    ``df`` is written once under the checkpoint folder first, so the values
    ranked and the values joined back are the same stored doubles.
    """
    spark = df.sparkSession
    run = scratch_folder(spark, "dense_rank")
    base = materialize(df, f"{run}/input")
    values = base.select(group_col, value_col).distinct()
    ordered = values.repartitionByRange(F.col(group_col), F.col(value_col).desc()).sortWithinPartitions(
        F.col(group_col), F.col(value_col).desc()
    )
    numbered = ordered.select(
        group_col,
        value_col,
        F.spark_partition_id().alias("pid"),
        F.monotonically_increasing_id().alias("pos"),
    )
    numbered = materialize(numbered, f"{run}/numbered")
    runs = numbered.groupBy("pid", group_col).agg(F.count("*").alias("n"), F.min("pos").alias("first"))
    # One row per (partition, group): the window below stays tiny.
    before = Window.partitionBy(group_col).orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    ranks = numbered.join(F.broadcast(runs), ["pid", group_col], "inner").select(
        group_col, value_col, (F.col("offset") + F.col("pos") - F.col("first") + 1).cast("int").alias(rank_col)
    )
    return base.join(ranks, [group_col, value_col], "inner")


def running_totals_desc(df: DataFrame, group_col: str, value_col: str, amount_col: str) -> DataFrame:
    """``df`` with ``dense_rank``, ``running_total`` and ``group_total``, largest ``value_col`` first within ``group_col``.

    ``running_total`` sums ``amount_col`` over all rows of the same or a better
    rank.  Windows run inside the parts of a range partitioning and over one row
    for each part, never over a whole group.
    """
    run = scratch_folder(df.sparkSession, "running_totals")
    base = materialize(df, f"{run}/input")
    values = base.groupBy(group_col, value_col).agg(F.sum(amount_col).alias("amount"))
    # Stored, so that a repeated task finds each value in the part it had before.
    dealt = values.repartitionByRange(F.col(group_col), F.col(value_col).desc()).withColumn("part", F.spark_partition_id())
    dealt = materialize(dealt, f"{run}/dealt")
    inside = Window.partitionBy("part", group_col).orderBy(F.col(value_col).desc())
    numbered = dealt.select(
        group_col, value_col, "part", F.row_number().over(inside).alias("place"), F.sum("amount").over(inside).alias("reached")
    )
    parts = dealt.groupBy("part", group_col).agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))
    before = Window.partitionBy(group_col).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "part",
        group_col,
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum("amount").over(before), F.lit(0.0)).alias("amount_before"),
        F.sum("amount").over(Window.partitionBy(group_col)).alias("group_total"),
    )
    ranks = numbered.join(parts, ["part", group_col]).select(
        group_col,
        value_col,
        (F.col("n_before") + F.col("place")).cast("int").alias("dense_rank"),
        (F.col("amount_before") + F.col("reached")).alias("running_total"),
        "group_total",
    )
    return base.join(ranks, [group_col, value_col])
