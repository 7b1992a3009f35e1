"""Turn raw documents into training tokens, one stage after another.

Each stage takes the session, the documents that the stage before kept, and the
folder with the other tables.  Its result is stored as Parquet and read again, so
a lost executor costs no more than a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cityzones.llm.line_dedup import drop_boilerplate
from cityzones.llm.mixing import mix_sources
from cityzones.llm.ngram_join import one_of_each
from cityzones.llm.pieces import default_model, encode_texts
from cityzones.llm.quality import good_documents
from cityzones.sources.intermediate import materialize, scratch_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out the lines that a source repeats on many pages."""
    return drop_boilerplate(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as piece ids."""
    return encode_texts(docs, default_model())


STAGES = [
    ("quality", keep_good),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
