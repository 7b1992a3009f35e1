"""Hard negatives: for an anchor and each of its positives, similar vectors with another label.

Scores are integer inner products, computed tile by tile with Strassen's recursion:
seven products of half the size in place of eight, with tiles filled up with zeros
and all additions exact.

A positive's score sets the window that its negatives must lie in, so the tiles are
gone over twice.  Each tile keeps a heap of the best few rows, first for every anchor,
then for every window; heaps of all tiles are merged by keeping the best few again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityzones.llm.vectors import integer_parts, is_sound, matrix, over_tiles
from cityzones.sources.intermediate import materialize, scratch_folder

SCALE = 256
#: Tiles with a side up to this are multiplied directly.
SMALL = 32
#: Scores held at once.
_CELLS = 1 << 21
_NONE = np.iinfo(np.int64).min


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices."""
    (m, d), n = a.shape, b.shape[1]
    if min(m, d, n) <= SMALL:
        # Doubles hold integers up to 2**53 exactly and multiply much faster.
        if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * d < 1 << 53:
            return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
        return a @ b
    a, b = np.pad(a, ((0, m % 2), (0, d % 2))), np.pad(b, ((0, d % 2), (0, n % 2)))
    i, k, j = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :k], a[:i, k:], a[i:, :k], a[i:, k:]
    b11, b12, b21, b22 = b[:k, :j], b[:k, j:], b[k:, :j], b[k:, j:]
    p1, p2, p3 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11), strassen(a11, b12 - b22)
    p4, p5 = strassen(a22, b21 - b11), strassen(a11 + a12, b22)
    p6, p7 = strassen(a21 - a11, b11 + b12), strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


def heaps(score: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``k`` highest allowed scores; ties go to the first columns."""
    if score.shape[1] > k:
        held = np.where(allowed, score, _NONE)
        allowed = allowed & (held >= np.partition(held, -k, axis=1)[:, -k, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -score[row, column], row))
    row, column = row[order], column[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[best], column[best]


def _tiles(left: pa.Table, right: pa.Table):
    """Parts of the anchors, with their scores against all candidates; candidates are in order of their ids."""
    right = right.sort_by("vec_id")
    width = max(pc.max(pc.list_value_length(t["parts"])).as_py() for t in (left, right))
    candidates = matrix(right["parts"], width).T
    ids, labels = right["vec_id"].to_numpy(), right["label"].to_numpy()
    step = max(1, _CELLS // len(right))
    for at in range(0, len(left), step):
        part = left.slice(at, step)
        same = part["label"].to_numpy()[:, None] == labels[None, :]
        yield part, ids, strassen(matrix(part["parts"], width), candidates), same


def _table(columns: list[str], found: list[tuple[np.ndarray, ...]]) -> pa.Table:
    rows = zip(*found, strict=True) if found else [[np.zeros(0, np.int64)]] * len(columns)
    return pa.table({name: np.concatenate(x).astype(np.int64) for name, x in zip(columns, rows, strict=True)})


def _positives(k: int):
    def tile(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        for part, ids, score, same in _tiles(left, right) if len(left) and len(right) else ():
            own = part["vec_id"].to_numpy()
            row, column = heaps(score, same & (own[:, None] != ids[None, :]), k)
            found.append((own[row], ids[column], score[row, column]))
        return _table(["anchor_id", "positive_id", "positive_score"], found)

    return tile


def _negatives(k: int, low: int, high: int):
    def tile(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        for part, ids, score, same in _tiles(left, right) if len(left) and len(right) else ():
            own, wanted = part["vec_id"].to_numpy(), part["positives"].to_pylist()
            for n in range(max(map(len, wanted))):
                has = np.array([len(x) > n for x in wanted])
                positive = np.array([x[n]["positive_id"] for x in wanted if len(x) > n], np.int64)
                top = np.array([x[n]["positive_score"] for x in wanted if len(x) > n], np.int64)
                here = score[has]
                inside = ~same[has] & (100 * here >= low * top[:, None]) & (100 * here <= high * top[:, None])
                row, column = heaps(here, inside, k)
                found.append((own[has][row], positive[row], top[row], ids[column], here[row, column]))
        return _table(["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"], found)

    return tile


def _merged(found: DataFrame, of: list[str], name: str, k: int) -> DataFrame:
    """The ``k`` best rows of all tiles' heaps, with their ``rank``."""
    order = Window.partitionBy(*of).orderBy(F.desc(f"{name}_score"), f"{name}_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` in the positive's window.

    Takes ``vec_id``, ``label`` (an integer) and ``embedding``.  Positives are the
    other rows of the anchor's label with the highest scores; a negative has another
    label and a score of ``low`` to ``high`` percent of the positive's.  Ties go to
    the smaller id.  Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows without an id or label, and vectors that are null or hold a null or
    non-finite component, take no part.  A vector shorter than another counts as
    ending in zeros.  Rows that repeat an id count once, with the smallest of their
    vectors.  Other columns are ignored.
    """
    run = scratch_folder(vectors.sparkSession, "hard-negatives")
    sound = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_sound("embedding"))
    one = F.min(F.struct(integer_parts("embedding", SCALE).alias("parts"), F.col("label").cast("long").alias("label")))
    rows = materialize(sound.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(one.alias("row")).select("vec_id", "row.*"), f"{run}/vectors")
    anchors = rows.filter(is_anchor)
    near = over_tiles(anchors, rows, _positives(positives), "anchor_id long, positive_id long, positive_score long")
    near = _merged(near, ["anchor_id"], "positive", positives).groupBy(F.col("anchor_id").alias("vec_id"))
    wanted = near.agg(F.sort_array(F.collect_list(F.struct("positive_id", "positive_score"))).alias("positives"))
    anchors = materialize(anchors.join(wanted, "vec_id"), f"{run}/anchors")
    found = over_tiles(anchors, rows, _negatives(negatives, low, high), "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _merged(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; every seventh row's label moves on by one first."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, F.pmod(F.col("label") + 1, F.lit(10))).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)
