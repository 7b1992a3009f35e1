"""Drop the lines that a site repeats on many of its pages.

A line is boilerplate where the share of the site's pages that hold it exceeds a
ratio: a cookie notice goes, while a sentence that many sites quote once stays.

Copies of a page repeat its ordinary lines too, so near duplicates count as one page:
which of them stays is for the search for near duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityzones.llm.ngram_join import near_duplicates
from cityzones.sources.intermediate import materialize, scratch_folder


def boilerplate_lines(docs: DataFrame, folder: str, host: str = "source", ratio: float = 0.02, least_pages: int = 5) -> DataFrame:
    """Each ``host`` with the hashes of its boilerplate ``lines``: those on over ``ratio`` of its pages.

    They are on ``least_pages`` at least.  On a host with too few pages for that, a
    line must be on over half of them, and on two at least.  A page holds few lines,
    so a host has at most lines per page / ratio of them.
    """
    page = F.xxhash64(F.col("text").cast("string"))
    groups = near_duplicates(docs.select(page.alias("doc_id"), "text")).select(F.col("doc_id").alias("page"), F.col("component_id").alias("group")).distinct()
    lines = F.array_distinct(F.transform(F.filter(F.split("text", "\n"), lambda x: F.trim(x) != ""), lambda x: F.xxhash64(x)))
    # A line of its own, null, stands for the page, so that one pass counts both.
    pages = docs.select(F.col(host).alias("host"), page.alias("page"), F.concat(F.array(F.lit(None).cast("long")), F.coalesce(lines, F.array())).alias("lines"))
    held = pages.join(groups, "page").select("host", "group", F.explode("lines").alias("line")).distinct()
    counts = held.groupBy("host", "line").agg(F.count("*").alias("pages"))
    counts = materialize(counts.filter((F.col("pages") >= min(least_pages, 2)) | F.col("line").isNull()), f"{folder}/counts")
    totals = counts.filter("line is null").select(F.col("host").alias("of"), F.col("pages").alias("total"))
    over = counts.filter("line is not null").join(totals, F.col("host").eqNullSafe(F.col("of")))
    often = (F.col("pages") >= least_pages) & (F.col("pages") > F.col("total") * ratio)
    over = over.filter(often | (F.col("pages") >= 2) & (F.col("pages") * 2 > F.col("total")))
    return over.groupBy("host").agg(F.collect_list("line").alias("lines"))


def drop_boilerplate(docs: DataFrame, host: str = "source", ratio: float = 0.02, least_pages: int = 5) -> DataFrame:
    """``docs`` with the boilerplate lines taken out of ``text``; all rows stay.

    ``n_chars``, if there is one, counts the text that is left.  Blank lines stay,
    a null text stays null, and a text of boilerplate alone becomes empty.  Rows
    without a host form one host.
    """
    run = scratch_folder(docs.sparkSession, "line-dedup")
    # Stored, so that Spark knows its size and sends it to all tasks only if it is small.
    found = materialize(boilerplate_lines(docs, run, host, ratio, least_pages), f"{run}/lines")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    rows = rows.join(found, F.col(f"row.{host}").eqNullSafe(found["host"]), "left")
    kept = F.filter(F.split("row.text", "\n"), lambda x: ~F.array_contains("lines", F.xxhash64(x)))
    rows = rows.select("row", F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n")).alias("left"))
    changed = {"text": F.col("left"), "n_chars": F.length("left").cast("long")}
    return rows.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that their source repeats."""
    return drop_boilerplate(spark.read.parquet(f"{data_dir}/documents.parquet"))
