"""Bounded samples of labelled documents for fitting models on the driver."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sampled_ids(ids: DataFrame, size: int, seed: int) -> DataFrame:
    """At most ``size`` rows of a table of ``doc_id``, picked by a hash of the id."""
    return ids.filter("doc_id is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(size)


def texts_of(docs: DataFrame, picked: DataFrame, most_chars: int) -> pa.Table:
    """The picked documents' ``doc_id``, ``text`` and other columns of ``picked``, without texts over ``most_chars``.

    ``picked`` is a bounded sample of ids, so all tasks can hold it, and with the
    bound on a text's length so can the driver.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.filter(F.length("text") <= most_chars)
    return texts.join(F.broadcast(picked), "doc_id").orderBy("doc_id").toArrow()
