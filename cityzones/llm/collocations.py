"""Phrases whose words belong together, mined from counts of the longest windows.

Every word of a text starts one window: itself and the words after it in the same
piece, at most three, the places after the piece's end left empty.  Each occurrence
of a shorter phrase then is the beginning of exactly one window.  So only windows
are counted, and ROLLUP adds their counts up to those of all shorter beginnings.

Windows repeat each word of the text three times, so tasks count them first and send
those that begin with one word together.  Windows too rare for a phrase then become
shorter, which leaves all sums of beginnings as they are.

A phrase scores by the square of its count over the product of its parts' counts,
at the cut that explains it best.  Phrases that mostly occur inside a longer one
are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityzones.llm.text import SPACE, mix, slices, words
from cityzones.sources.intermediate import materialize, scratch_folder

LEAST_COUNT = 10
#: A phrase goes if a longer one around it has at least this share of its occurrences, in percent.
INSIDE_PERCENT = 50
TOP = 2000
#: Windows that begin with one word are dealt into so many parts, so that no task gets all of a frequent word.
PARTS = 8
#: Bytes of text whose windows are counted at once.
SLICE = 1 << 22

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?\n\v\f\r"]] = True


def _slice_counts(part: pa.RecordBatch) -> pa.RecordBatch | None:
    """For each ``lang``, first word and part: the two words ``after`` it, one window a line, and how often each occurs."""
    w = words(part["text"], lower=True, separators=SPACE | _BREAKS)
    if not len(w.hash):
        return None
    code, first, word = np.unique(w.hash, return_index=True, return_inverse=True)
    data = w.data.tobytes()
    known = pa.array([*(data[a:b].lower() for a, b in zip(w.start[first].tolist(), w.end[first].tolist(), strict=True)), b""], pa.binary()).cast(pa.string())
    # Grows with every mark and every text, so it is equal for the words of one piece alone.
    piece = np.cumsum(_BREAKS[w.data])[w.start] + w.text_of
    size = len(code) + 1
    second, third = (np.r_[np.where(piece[k:] == piece[:-k], word[k:], len(code)), np.full(min(k, len(word)), len(code))] for k in (1, 2))
    langs = part["lang"].dictionary_encode()
    lang = langs.indices.to_numpy(zero_copy_only=False)[w.text_of]
    dealt = (mix(np.r_[code, np.uint64(0)]) % np.uint64(PARTS)).astype(np.int64)[second]
    row, after = (lang.astype(np.int64) * size + word) * PARTS + dealt, second * size + third
    order = np.lexsort((after, row))
    row, after = row[order], after[order]
    new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (after[1:] != after[:-1])])
    count = np.diff(np.r_[new, len(row)])
    row, after = row[new], after[new]
    cut = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
    offsets, row = pa.array(np.r_[cut, len(row)].astype(np.int32)), row[cut]
    pairs = pc.binary_join_element_wise(known.take(pa.array(after // size)), known.take(pa.array(after % size)), " ")
    return pa.RecordBatch.from_arrays(
        [
            langs.dictionary.take(pa.array(row // PARTS // size)),
            known.take(pa.array(row // PARTS % size)),
            pa.array((row % PARTS).astype(np.int32)),
            pc.binary_join(pa.ListArray.from_arrays(offsets, pairs), "\n"),
            pa.ListArray.from_arrays(offsets, pa.array(count)),
        ],
        ["lang", "w1", "part", "after", "n"],
    )


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", SLICE):
            found = _slice_counts(part)  # on its own, so that one slice's arrays are gone before the next one's come
            if found is not None:
                yield found


def window_counts(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """``lang``, the words ``w1``, ``w2``, ``w3`` of a window, and ``n``, how often it occurs.

    A window that occurs fewer than ``least`` times counts for its first two words,
    or for the first alone if these are as rare; the other words are null.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    sent = texts.mapInArrow(_counted, "lang string, w1 string, part int, after string, n array<long>").repartition("lang", "w1", "part")
    found = sent.select("lang", "w1", "part", F.inline(F.arrays_zip(F.split("after", "\n").alias("after"), "n")))
    # Neither step needs another shuffle.
    found = found.groupBy("lang", "w1", "part", "after").agg(F.sum("n").alias("n")).withColumn("w2", F.substring_index("after", " ", 1))
    found = found.withColumn("pair_n", F.sum("n").over(Window.partitionBy("lang", "w1", "part", "w2")))
    w2 = F.when((F.col("pair_n") >= least) & (F.col("w2") != ""), F.col("w2"))
    w3 = F.when(F.col("n") >= least, F.nullif(F.substring_index("after", " ", -1), F.lit("")))
    return found.groupBy("lang", "w1", w2.alias("w2"), w3.alias("w3")).agg(F.sum("n").alias("n"))


def _exact(count: str) -> Column:
    """A count as a decimal, whose squares and products stay exact."""
    return F.col(count).cast("decimal(15,0)")


def _cut(phrases: DataFrame, counts: DataFrame, k: int, left: Column, right: Column) -> DataFrame:
    """``phrases`` with ``cut<k>``: the score and part counts of the cut after ``k`` words."""
    part = counts.select(F.col("lang"), F.col("phrase").alias("part"), F.col("n").alias("part_n"))
    for side, phrase in (("l", left), ("r", right)):
        phrases = phrases.withColumn("part", phrase).join(part, ["lang", "part"]).drop("part").withColumnRenamed("part_n", side)
    phrases = phrases.withColumns({"top": _exact("a") * _exact("a") * F.lit(1_000_000).cast("decimal(7,0)"), "under": _exact("l") * _exact("r")})
    return phrases.withColumn(f"cut{k}", F.struct(F.expr("top div under").alias("score"), F.lit(k).alias("k"), "l", "r")).drop("l", "r", "top", "under")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, inside_percent: int = INSIDE_PERCENT, top: int = TOP) -> DataFrame:
    """Each language's ``top`` phrases of two and three words by ``score``.

    Returns ``lang``, ``rank`` from 1, ``phrase``, its count ``a``, the counts ``l``
    and ``r`` of its parts, ``n``, all words of the language, and ``score``, a
    million for parts that never occur apart.  Ties go to the more frequent phrase,
    then to the first in byte order.  Rows without a language are taken as ``und``;
    null and blank texts have no words; repeated rows count each time.  Only A to Z
    are lower-cased.  Other columns are ignored.
    """
    run = scratch_folder(docs.sparkSession, "collocations")
    windows = materialize(window_counts(docs, least), f"{run}/windows")
    level = F.grouping_id().alias("level")  # one bit for each word that was summed over, and one for the language
    shorter = windows.rollup("lang", "w1", "w2").agg(F.sum("n").alias("n"), level)
    shorter = shorter.filter((F.col("level") == 1) & (F.col("n") >= least) | (F.col("level") == 0) & F.col("w2").isNotNull() & (F.col("n") >= least) | (F.col("level") == 3))
    shorter = materialize(shorter, f"{run}/shorter")
    totals = shorter.filter("level = 3").select("lang", F.col("n").alias("total"))
    longest = windows.filter((F.col("n") >= least) & F.col("w3").isNotNull())
    # Whatever is part of a frequent phrase is frequent itself, so these hold every count that a cut needs.
    counts = shorter.filter("level < 3").select("lang", F.concat_ws(" ", "w1", "w2").alias("phrase"), "n")

    pairs = shorter.filter("level = 0").select("lang", "w1", "w2", F.col("n").alias("a"))
    pairs = _cut(pairs, counts, 1, F.col("w1"), F.col("w2")).withColumn("best", F.col("cut1"))
    triples = longest.select("lang", "w1", "w2", "w3", F.col("n").alias("a"))
    triples = _cut(triples, counts, 1, F.col("w1"), F.concat_ws(" ", "w2", "w3"))
    triples = _cut(triples, counts, 2, F.concat_ws(" ", "w1", "w2"), F.col("w3")).withColumn("best", F.least("cut1", "cut2"))

    around = longest.select("lang", F.explode(F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2")))).alias("p"), "n")
    around = around.groupBy("lang", "p.w1", "p.w2").agg(F.max("n").alias("longer"))
    pairs = pairs.join(around, ["lang", "w1", "w2"], "left").filter(F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a")))

    found = pairs.select("lang", F.concat_ws(" ", "w1", "w2").alias("phrase"), "a", "best.*")
    found = found.unionByName(triples.select("lang", F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"), "a", "best.*"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).join(totals, "lang")
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of all documents, by language."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
