"""Mix sources to target weights by Poisson replication.

Each source has a target share of the mixed text and so a mean number of times
that its documents should appear.  A document's own number follows a Poisson
distribution with that mean, read off at a number between 0 and 1 that a seeded
hash gives the document: the same input always gives the same mix, whatever its
partitioning.  The copies then go to random places of a global shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityzones.sources.intermediate import materialize, scratch_folder


#: A source that would need more copies of each document has too little text for its weight.
MOST_COPIES = 1_000_000


def _uniform(*keys: Column) -> Column:
    """A number from 0 up to 1 that the keys' hash draws."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) * F.lit(2.0**-53)


def repetition_rates(sizes: DataFrame, weights: dict[str, float] | None = None, exponent: float = 0.5) -> DataFrame:
    """Each ``source`` with ``rate``, the mean number of copies of its documents.

    ``sizes`` has each source's ``size`` in characters.  The mix is as long as
    the input.  A source's share of it is its weight over the sum of the
    weights; a source without a weight has none.  Without ``weights``, shares
    follow the sizes to the power of ``exponent``, which lifts small sources.
    """
    if weights is None:
        share = F.pow("size", F.lit(exponent))
    else:
        share = F.lit(0.0)
        for name, weight in weights.items():
            share = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(weight))).otherwise(share)
    shared = sizes.filter("size > 0").withColumn("share", share)
    length, shares = shared.agg(F.sum("size"), F.sum("share")).first()
    return shared.select("source", (F.col("share") / F.lit(shares or 1.0) * F.lit(length or 0.0) / F.col("size")).alias("rate"))


def poisson_steps(rates: DataFrame) -> DataFrame:
    """Each ``source`` with ``steps``: the chances of at most 0, 1, 2, ... copies.

    The steps end where more copies have a chance below 1e-15.  A rate above
    ``MOST_COPIES`` is an error.
    """
    too_many = F.concat(F.lit("source "), F.coalesce("source", F.lit("null")), F.lit(f" needs over {MOST_COPIES} copies of each document: lower its weight"))
    last = F.when(F.col("rate") > MOST_COPIES, F.raise_error(too_many)).otherwise(F.col("rate") + 12 * F.sqrt("rate") + 20).cast("int")
    counts = rates.select("source", "rate", F.explode(F.sequence(F.lit(0), last)).alias("k"))
    up_to = Window.partitionBy("source").orderBy("k")
    log_factorial = F.sum(F.log(F.greatest("k", F.lit(1)))).over(up_to)
    power = F.when(F.col("k") > 0, F.col("k") * F.log("rate")).otherwise(0.0)
    chance = counts.withColumn("chance", F.exp(power - F.col("rate") - log_factorial))
    below = chance.select("source", "k", F.sum("chance").over(up_to).alias("below"))
    return below.groupBy("source").agg(F.sort_array(F.collect_list("below")).alias("steps"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, exponent: float = 0.5, seed: int = 17) -> DataFrame:
    """The rows of ``docs``, each as often as its number says, in random order.

    Columns stay as they are.  Rows without a source form one source of their
    own.  Sources that hold no text have no share.  Repeated rows draw the same
    number; rows without an id draw theirs by their text.
    """
    spark = docs.sparkSession
    run = scratch_folder(spark, "mixing")
    sizes = docs.groupBy("source").agg(F.coalesce(F.sum(F.length("text")), F.lit(0)).cast("double").alias("size"))
    rates = repetition_rates(materialize(sizes, f"{run}/sizes"), weights, exponent)
    # Stored, so that Spark knows its size and sends it to all tasks only if it is small.
    steps = materialize(poisson_steps(rates), f"{run}/steps")

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    drawn = _uniform(F.lit(seed), F.col("row.doc_id"), F.when(F.col("row.doc_id").isNull(), F.col("row.text")))
    rows = rows.join(steps, F.col("row.source").eqNullSafe(steps["source"])).withColumn("drawn", drawn)
    copies = F.size(F.filter("steps", lambda below: below <= F.col("drawn")))
    rows = rows.select("row", "drawn", F.posexplode(F.array_repeat(F.lit(True), copies)).alias("copy", "_"))
    rows = rows.select("row", F.xxhash64(F.lit(seed + 1), "drawn", "copy", "row.doc_id").alias("place"))
    return rows.repartition("place").sortWithinPartitions("place").select("row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, mixed so that small sources count for more."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
