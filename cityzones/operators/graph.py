"""Connected components on Spark by alternating stars.

Every edge points from a node to a smaller one.  A large-star step ties a node's
larger neighbours to its smallest neighbour, a small-star step its smaller ones.
Each step keeps the components and never adds edges; after a few, every component
is a star around its smallest node.

Both steps need only each node's smallest neighbour, a minimum that Spark combines
before the shuffle.  A join brings it to the edges, so a node that a third of all
edges meet in is split like any skewed join key.  Each pair of steps is stored: the
plan stays short, and a lost executor costs a part of one pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityzones.sources.intermediate import materialize, scratch_folder


def _smallest_neighbours(edges: DataFrame, g: list[str]) -> DataFrame:
    """``node`` with the ``least`` of its smaller neighbours; nodes without one are missing."""
    return edges.groupBy(*g, F.col("high").alias("node")).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame, g: list[str]) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node around it."""
    least = _smallest_neighbours(edges, g).withColumnRenamed("node", "low")
    return edges.join(least, [*g, "low"], "left").select(*g, "high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame, g: list[str]) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    tied = edges.join(_smallest_neighbours(edges, g).withColumnRenamed("node", "high"), [*g, "high"])
    # The edge to the smallest one stays; any other now starts at the neighbour itself.
    return tied.select(*g, F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low")).alias("high"), F.col("least").alias("low"))


def _all_stars(edges: DataFrame, g: list[str]) -> bool:
    """Whether each node has one smaller neighbour at most, which has none itself."""
    ends = F.array(F.struct(F.col("high").alias("node"), F.col("low").alias("to")), F.struct(F.col("low").alias("node"), F.lit(None).alias("to")))
    nodes = edges.select(*g, F.explode(ends).alias("e")).groupBy(*g, "e.node")
    seen = nodes.agg(F.min("e.to").alias("a"), F.max("e.to").alias("b"), F.count_if(F.col("e.to").isNull()).alias("centre"))
    return seen.filter("a < b or (a is not null and centre > 0)").isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame, group_cols: list[str]) -> DataFrame:
    """Label every node with the smallest node id of its component, per group.

    ``nodes``: group columns + ``node``.  ``edges``: group columns + ``src``,
    ``dst``, in either or both directions.  Returns group columns, ``node``,
    ``label``.  Pairs of star steps go on until the stored edges are proved to be
    stars.
    """
    g = list(group_cols)
    run = scratch_folder(edges.sparkSession, "components")
    cur = edges.filter("src != dst").select(*g, F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")).distinct()
    rounds = 0
    while True:
        cur = materialize(_small_star(_large_star(cur, g), g).distinct(), f"{run}/edges-{rounds}")
        rounds += 1
        if _all_stars(cur, g):
            break
    labels = cur.select(*g, F.col("high").alias("node"), F.col("low").alias("label"))
    return nodes.select(*g, "node").distinct().join(labels, [*g, "node"], "left").withColumn("label", F.coalesce("label", "node"))
