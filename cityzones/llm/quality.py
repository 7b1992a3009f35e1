"""Text quality learned from trusted good texts and unlabelled web text.

Positive-unlabelled learning needs no labelled bad texts.  The unlabelled sample
mixes good and bad; with the share of good texts in it, the class prior, the risk
on bad texts follows from the other two samples.  That estimate can turn negative
when the model overfits, so it counts as zero at least (the non-negative risk).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cityzones.llm.samples import sampled_ids, texts_of
from cityzones.llm.text import slices, words

#: Documents in each of the two samples, and their longest text.
SAMPLE_DOCS, SAMPLE_CHARS = 4000, 20_000
ROUNDS = 400


def features(texts: pa.Array) -> np.ndarray:
    """How each text is written: its characters, words and lines, a row for each text.

    Shares of printable ASCII characters and of the rest, then shares of words
    that repeat the word before or an earlier one, and of words by their ends.
    """
    w = words(texts)
    n = len(texts)
    size = np.maximum(1, np.diff(w.offsets))
    kind = np.where((w.data >= 32) & (w.data < 128), w.data - 31, np.where(w.data == 10, 0, 97)).astype(np.int64)
    kind += np.repeat(np.arange(n) * 98, np.diff(w.offsets))
    shares = np.bincount(kind, minlength=98 * n).reshape(n, 98) / size[:, None]
    many = np.maximum(1, w.count)
    text = w.text_of
    same = np.zeros(len(text), bool)
    same[1:] = (w.hash[1:] == w.hash[:-1]) & (text[1:] == text[:-1])
    order = np.lexsort((w.hash, text))
    again = np.zeros(len(text), bool)
    again[1:] = (w.hash[order][1:] == w.hash[order][:-1]) & (text[1:] == text[:-1])
    last = w.data[w.end - 1] if len(text) else w.data
    marked = (last < 128) & ~np.isin(last, np.frombuffer(b".,;:?0123456789", np.uint8)) & ~((last | 32 >= 97) & (last | 32 <= 122))
    words_ = [np.bincount(text, x, n) / many for x in (same, again, marked, (w.end - w.start) / 20.0)]
    return np.column_stack([np.sqrt(shares), *words_, np.log1p(w.count) / 10])


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -8, 8) @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def _descend(slope, size: int) -> np.ndarray:
    theta, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    for k in range(1, ROUNDS + 1):  # Adam on the whole sample
        g = slope(theta) + 1e-4 * theta
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g**2
        theta -= 0.05 * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    return theta


def class_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """The share of good texts among the mixed ones.

    A classifier learns to tell halves of the two samples apart and ranks the
    other halves; then the halves change places.  Above a mark that no bad text
    reaches, the mixed texts are good ones, so there are as many as their share
    says; bad texts above the mark raise that figure.  A high mark lets few bad
    texts through but leaves few texts to count.  The estimate is taken at the mark
    where the figure with three standard errors on top is least.
    """
    above = np.r_[np.arange(0.5, 0.91, 0.1), 0.95, 0.98]  # shares of the good texts over each mark
    shares, errors = [], []
    for k in (0, 1):
        a, b = good[k::2], mixed[k::2]
        x = np.vstack([a, b])
        y = np.r_[np.ones(len(a)), np.zeros(len(b))]
        weight = np.where(y == 1, 0.5 / len(a), 0.5 / len(b))
        theta = _descend(lambda t, x=x, y=y, weight=weight: -((weight * (y - _sigmoid(x @ t))) @ x), x.shape[1])
        ranks, others = good[1 - k :: 2] @ theta, np.sort(mixed[1 - k :: 2] @ theta)
        reached = 1 - np.searchsorted(others, np.quantile(ranks, 1 - above)) / len(others)
        error = np.sqrt(reached * (1 - reached) / len(others) + reached**2 * (1 - above) / above / len(ranks))
        shares.append(reached / above)
        errors.append(error / above)
    share, error = np.mean(shares, axis=0), np.sqrt(np.mean(np.square(errors), axis=0) / 2)
    return float(np.clip(share[np.argmin(share + 3 * error)], 0.05, 0.98))


def fit(good: np.ndarray, mixed: np.ndarray) -> QualityModel:
    """Minimise the non-negative risk for a logistic score."""
    mean, scale = mixed.mean(axis=0), mixed.std(axis=0) + 1e-3
    a, b = (np.column_stack([np.clip((x - mean) / scale, -8, 8), np.ones(len(x))]) for x in (good, mixed))
    prior = class_prior(a, b)

    def slope(theta: np.ndarray) -> np.ndarray:
        # The loss is the logistic one: log(1 + exp(-z)) for good, log(1 + exp(z)) for bad.
        za, zb = a @ theta, b @ theta
        bad = np.logaddexp(0, zb).mean() - prior * np.logaddexp(0, za).mean()
        as_bad = _sigmoid(zb) @ b / len(b) - prior * (_sigmoid(za) @ a) / len(a)
        if bad < 0:
            return -as_bad
        return as_bad - prior * (_sigmoid(-za) @ a) / len(a)

    return QualityModel(mean, scale, _descend(slope, a.shape[1]), prior)


def fit_quality(docs: DataFrame, labels: DataFrame, unlabelled: DataFrame | None = None, sample: int = SAMPLE_DOCS, most_chars: int = SAMPLE_CHARS) -> QualityModel:
    """Fit on at most ``sample`` documents labelled good and as many of ``unlabelled`` (all documents if not given).

    Texts over ``most_chars`` are left out of the samples.  Without any good
    text, all texts score 0.5.
    """
    trusted = sampled_ids(labels.filter("quality = 1"), sample, seed=1).withColumn("good", F.lit(True))
    web = sampled_ids(docs if unlabelled is None else unlabelled, sample, seed=2).withColumn("good", F.lit(False))
    rows = texts_of(docs, trusted.unionByName(web), most_chars)
    good = rows["good"].to_numpy().astype(bool)
    if good.sum() < 2 or (~good).sum() < 2:
        width = features(pa.array([""])).shape[1]
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width + 1), 0.5)
    x = np.vstack([features(part["text"]) for batch in rows.combine_chunks().to_batches() for part in slices(batch, "text")])
    return fit(x[good], x[~good])


def score_quality(docs: DataFrame, model: QualityModel, column: str = "quality_score") -> DataFrame:
    """``docs`` with a score from 0 to 1 in ``column``, which replaces one of that name; all rows stay.

    A null text scores as an empty one.
    """

    def scored(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts:
            for part in slices(batch, "text"):
                columns = [*part.columns, pa.array(model.scores(features(part["text"])))]
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, column])

    rows = docs.drop(column).withColumn("text", F.col("text").cast("string"))
    return rows.mapInArrow(scored, StructType([*rows.schema, StructField(column, DoubleType())]))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents; a third of the ids, by checksum, is held out from fitting."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))

    def held_out(doc_id: str) -> Column:
        return F.crc32(F.col(doc_id).cast("string")) % 3 == 1

    kept = ~held_out("doc_id")
    model = fit_quality(docs, labels.filter(kept), docs.filter(kept))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score 0.5 or more."""
    column = "_".join(["quality_score", *docs.columns])  # a name that no column has
    return score_quality(docs, fit_quality(docs, labels), column).filter(F.col(column) >= 0.5).drop(column)
