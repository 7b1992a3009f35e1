"""Exact top-k inner products over an impact-ordered index, score at a time.

Components become integers.  An index files them as postings: for each impact level,
highest first, and each dimension the vectors that have a component there.  Queries
add up one level after another, so a level costs as much as it has postings.

What the levels still to come can add to a score is bounded by the lengths of the
query and of the vector's remaining part.  A vector whose bound stays below the
query's k-th best score so far is out.  The work stops once it is cheaper to score
the possible members exactly than to go on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityzones.llm.vectors import integer_parts, is_sound, matrix, over_tiles
from cityzones.sources.intermediate import materialize, scratch_folder

SCALE = 256
#: Impact levels of an index; each holds about as many postings as another.
LEVELS = 8
#: Vectors of an index and queries that are searched side by side.
BLOCK_VECTORS, BLOCK_QUERIES = 4096, 512
#: The first index of a tile is small: its exact scores give the others something to beat.
FIRST_VECTORS = 256
#: What a component costs when a vector is scored exactly, in postings.
EXACT_COST = 2
_ROUNDING = 1e-5  # of the product of both lengths, for sums of single-precision numbers


class ImpactIndex:
    """Integer vectors as posting segments by descending impact."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        impact = np.abs(vectors)
        held = impact[impact > 0]
        floors = np.unique(np.quantile(held, np.arange(LEVELS) / LEVELS, method="lower"))[::-1] if len(held) else []
        #: For each level its segments (dimension, vectors, components), the length of what is left after it, and how many postings that has.
        self.levels: list[tuple[list[tuple[int, np.ndarray, np.ndarray]], np.ndarray, int]] = []
        above = np.inf
        for floor in floors:
            dimension, at = np.nonzero(((impact >= floor) & (impact < above)).T)
            cuts = np.searchsorted(dimension, np.arange(vectors.shape[1] + 1))
            segments = [(d, at[a:b], vectors[at[a:b], d].astype(np.float32)) for d, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if a < b]
            rest = np.where(impact < floor, vectors, 0).astype(float)
            self.levels.append((segments, np.sqrt((rest**2).sum(axis=1)), np.count_nonzero(rest)))
            above = floor
        self.length = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))

    def possible(self, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, int]:
        """Which vectors (rows) may score ``least`` or more with each query (column), and the levels that it took to tell."""
        lengths = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
        weights = np.ascontiguousarray(queries.T, np.float32)
        score = np.zeros((len(self.vectors), len(queries)), np.float32)
        rest, left = self.length, np.count_nonzero(self.vectors)
        for done in range(len(self.levels) + 1):
            slack = (rest + self.length * _ROUNDING)[:, None] * lengths + 1
            members = score + slack >= least
            if done == len(self.levels) or EXACT_COST * np.count_nonzero(members) * queries.shape[1] <= left * len(queries):
                break
            segments, rest, left = self.levels[done]
            for dimension, at, component in segments:
                score[at] += component[:, None] * weights[dimension]
        return members, done


def search(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's number with the ids and exact scores of its ``k`` best vectors, its ``own`` id left out; ties go to small ids."""
    cuts = [0, *range(FIRST_VECTORS, len(ids), BLOCK_VECTORS), len(ids)]
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
    least = np.full(len(queries), -np.inf)
    for a, b in zip(cuts, cuts[1:], strict=False):
        index = ImpactIndex(vectors[a:b])
        for start in range(0, len(queries), BLOCK_QUERIES):
            part = slice(start, start + BLOCK_QUERIES)
            members, _ = index.possible(queries[part], least[part])
            for q, column in enumerate(members.T, start):
                at = np.flatnonzero(column & (ids[a:b] != own[q]))
                found = np.r_[best[q][0], ids[a:b][at]], np.r_[best[q][1], index.vectors[at] @ queries[q]]
                order = np.lexsort((found[0], -found[1]))[:k]
                best[q] = found[0][order], found[1][order]
                if len(order) == k:
                    least[q] = best[q][1][-1]
    for q, (found, score) in enumerate(best):
        yield q, found, score


def _search_tile(k: int):
    def tile(left: pa.Table, right: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64),) * 3]
        if len(left) and len(right):
            width = max(pc.max(pc.list_value_length(t["parts"])).as_py() for t in (left, right))
            own = left["vec_id"].to_numpy()
            for q, ids, score in search(matrix(right["parts"], width), right["vec_id"].to_numpy(), matrix(left["parts"], width), own, k):
                out.append((np.full(len(ids), own[q]), ids, score))
        return pa.table({name: np.concatenate(x) for name, x in zip(("query_id", "vec_id", "score"), zip(*out, strict=True), strict=True)})

    return tile


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For every query row, the ``k`` other vectors with the highest integer inner product.

    Takes ``vec_id`` and ``embedding``; returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, ties to the smaller id.  Rows without an id, and
    vectors that are null or hold a null or non-finite component, take no part.
    A vector shorter than another counts as ending in zeros.  Rows that repeat
    an id count once, with the smallest of their vectors.  Other columns are ignored.
    """
    run = scratch_folder(vectors.sparkSession, "nearest-vectors")
    sound = vectors.filter(F.col("vec_id").isNotNull() & is_sound("embedding"))
    rows = sound.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(integer_parts("embedding", SCALE)).alias("parts"))
    rows = materialize(rows, f"{run}/vectors")
    found = over_tiles(rows.filter(is_query), rows, _search_tile(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return nearest_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
