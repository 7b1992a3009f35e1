"""Integer vectors, and the tiles in which a set of query rows meets all rows."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A tile holds at most so many candidates and queries: 64 components take 32 MB and 8 MB.
MOST_CANDIDATES, MOST_QUERIES = 1 << 16, 1 << 14
#: Smaller tables are still dealt to many tasks, in tiles of at least so many candidates.
LEAST_CANDIDATES, TASKS = 2048, 64


def integer_parts(column: str, scale: int) -> Column:
    """Each component x of a vector as floor(scale * x)."""
    return F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def is_sound(column: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows of integers, short ones filled up with zeros."""
    column = column.combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    length = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.repeat(np.arange(len(length)), length), np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)] = column.flatten().to_numpy()
    return out


def over_tiles(queries: DataFrame, rows: DataFrame, tile: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``tile`` for every part of ``queries`` with every part of ``rows``; both are stored tables with ``vec_id``.

    Parts are as large as a task can hold, so that few copies of each row are sent.
    """
    n = rows.count()
    blocks = max(1, math.ceil(n / min(max(n / TASKS, LEAST_CANDIDATES), MOST_CANDIDATES)))
    groups = max(1, math.ceil(queries.count() / MOST_QUERIES))

    def dealt(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

    left = dealt(queries, "group", groups, "block", blocks).groupBy("block", "group")
    right = dealt(rows, "block", blocks, "group", groups).groupBy("block", "group")
    return left.cogroup(right).applyInArrow(tile, schema)
