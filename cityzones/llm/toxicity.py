"""Toxic words and documents, tagged by a linear-chain conditional random field.

The labels are of whole documents, so the words are labelled first: a word of a
toxic document is toxic if its beginning is common in toxic documents and all but
absent from clean ones.  The field learns from these words and their neighbours.
Its chains are sentences.  The forward-backward marginals, each word's chance of
being toxic, give the offending offsets and add up to the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityzones.llm.samples import sampled_ids, texts_of
from cityzones.llm.text import SPACE, Words, mix, runs_of, slices, words

#: Documents of either label, and their longest text, that the model is fitted on.
SAMPLE_DOCS, SAMPLE_CHARS = 3000, 20_000
BUCKETS = 1 << 20
PREFIXES = (4, 5, 6, 8)  # bytes
ROUNDS = 40
OTHERS = 16  # one in so many sentences without a toxic word is learned from

# Words are runs of letters and digits; bytes from 128 up belong to letters of other scripts.
BREAKS = SPACE.copy()
BREAKS[[b for b in range(128) if not chr(b).isalnum()]] = True
_ENDS = np.zeros(256, bool)
_ENDS[[ord(c) for c in ".!?\n"]] = True


def _features(w: Words) -> np.ndarray:
    """Buckets of the word and of its beginnings, a row for each word."""
    lower = np.append(np.where((w.data >= 65) & (w.data <= 90), w.data + np.uint8(32), w.data), np.zeros(8, np.uint8))
    eight = np.ndarray(len(lower) - 7, "<u8", lower, strides=(1,))[w.start]  # the eight bytes from each word's start
    out = np.empty((len(w.start), 1 + len(PREFIXES)), np.int32)
    out[:, 0] = w.hash % np.uint64(BUCKETS)
    for k, size in enumerate(PREFIXES, 1):
        unused = (64 - 8 * np.minimum(w.end - w.start, size)).astype(np.uint64)
        head = (eight << unused) >> unused
        out[:, k] = (((head + np.uint64(k)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)) % np.uint64(BUCKETS)
    return out


def _chains(w: Words) -> np.ndarray:
    """Where the sentences begin: at a text's first word and after . ! ? or a line's end."""
    marks = np.concatenate([[0], np.cumsum(_ENDS[w.data])])
    new = np.ones(len(w.start), bool)
    new[1:] = marks[w.start[1:]] > marks[w.end[:-1]]
    new[w.first[:-1][w.count > 0]] = True
    return np.flatnonzero(new)


def marginals(unary: np.ndarray, starts: np.ndarray, step: np.ndarray, weight: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each word's chance of being toxic, and the expected moves between the two states.

    ``unary`` is how much a word speaks for toxic; ``step[i, j]`` for state j after i.
    ``weight`` is how much a word's move counts.
    Forward and backward messages are kept as odds.  All chains advance together:
    words are laid out by their place in the chain, the longest chain first.
    """
    n = len(unary)
    length = np.diff(np.r_[starts, n])
    order = np.argsort(-length, kind="stable")
    place = np.arange(n) - np.repeat(starts, length)
    active = np.cumsum(np.bincount(length, minlength=1)[::-1])[::-1][1:]  # chains with a word at each place
    begin = np.r_[0, np.cumsum(active)]
    rank = np.empty(len(starts), np.int64)
    rank[order] = np.arange(len(starts))
    at = begin[place] + np.repeat(rank, length)
    odds = np.empty(n)
    odds[at] = np.exp(np.clip(unary, -50, 50))
    (m00, m01), (m10, m11) = np.exp(step)
    ahead, behind = odds.copy(), np.ones(n)
    for t in range(1, len(active)):
        last = ahead[begin[t - 1] : begin[t - 1] + active[t]]
        ahead[begin[t] : begin[t + 1]] *= (m01 + m11 * last) / (m00 + m10 * last)
    for t in range(len(active) - 1, 0, -1):
        here = slice(begin[t], begin[t + 1])
        coming = odds[here] * behind[here]
        behind[begin[t - 1] : begin[t - 1] + active[t]] = (m10 + m11 * coming) / (m00 + m01 * coming)
    both = ahead * behind
    chance = (both / (1 + both))[at]
    later = np.flatnonzero(place)
    before, after = ahead[at[later - 1]], (odds * behind)[at[later]]
    pairs = np.array([np.full(len(later), m00), m01 * after, m10 * before, m11 * before * after])
    moves = pairs / pairs.sum(axis=0) * (1.0 if weight is None else weight[later])
    return chance, moves.sum(axis=1).reshape(2, 2)


def _toxic_mass(w: Words, chance: np.ndarray) -> np.ndarray:
    """How much is toxic in each text: the summed chances of words that are rather toxic than not, on a log scale."""
    return np.log1p(np.bincount(w.text_of, np.where(chance >= 0.5, chance, 0), len(w.count)))


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float
    step: np.ndarray
    slope: float
    offset: float

    def word_chances(self, w: Words) -> np.ndarray:
        if not len(w.start):
            return np.zeros(0)
        return marginals(self.weights[_features(w)].sum(axis=1) + self.bias, _chains(w), self.step)[0]

    def document_scores(self, w: Words, chance: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * _toxic_mass(w, chance) + self.offset, -500, 500)))


def _toxic_words(features: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Words of toxic texts with a feature that many toxic and hardly any clean texts have."""
    bad, good = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for column in features.T:
        pairs = np.unique(text * BUCKETS + column)
        of, bucket = pairs // BUCKETS, pairs % BUCKETS
        bad += np.bincount(bucket[toxic[of]], minlength=BUCKETS)
        good += np.bincount(bucket[~toxic[of]], minlength=BUCKETS)
    few, many = toxic.sum(), (~toxic).sum()
    telling = (bad >= min(15, 0.05 * few + 2)) & (bad * many > 20 * good * few)
    return telling[features].any(axis=1) & toxic[text]


def _parts(texts: pa.Array) -> Iterator[tuple[int, Words]]:
    """The words of the texts slice by slice, with the number of the slice's first text."""
    at = 0
    for part in slices(pa.record_batch([texts], ["text"]), "text"):
        yield at, words(part["text"], lower=True, separators=BREAKS)
        at += len(part)


def _without_copies(texts: pa.Array) -> np.ndarray:
    """Texts to learn from: of texts that share the least of their word runs, as copies do, only the first.

    All words of a text copied often enough would else look toxic.
    """
    none = np.iinfo(np.uint64).max
    least, kept = np.full((3, len(texts)), none, np.uint64), np.ones(len(texts), bool)
    for begin, w in _parts(texts):
        code, at = runs_of(w, 4)
        for k in range(3):
            np.minimum.at(least[k], begin + w.text_of[at], mix(code + np.uint64(k)))
    for row in least:
        repeated = np.ones(len(kept), bool)
        repeated[np.unique(row, return_index=True)[1]] = False
        kept &= ~repeated | (row == none)
    return np.flatnonzero(kept)


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through labels, both labels weighing the same."""
    a = b = 0.0
    weight = np.where(y, 0.5 / max(1, y.sum()), 0.5 / max(1, (~y).sum()))
    for _ in range(50):  # Newton steps with a small ridge
        p = 1 / (1 + np.exp(-np.clip(a * x + b, -30, 30)))
        g, h = weight * (y - p), weight * p * (1 - p)
        hess = np.array([[(h * x * x).sum() + 1e-3, (h * x).sum()], [(h * x).sum(), h.sum() + 1e-3]])
        da, db = np.linalg.solve(hess, [(g * x).sum() - 1e-3 * a, (g.sum() - 1e-3 * b)])
        a, b = a + np.clip(da, -2, 2), b + np.clip(db, -2, 2)
    return float(a), float(b)


def fit(texts: pa.Array, toxic: np.ndarray) -> ToxicityModel:
    """Fit the field and the document curve to texts with labels."""
    kept = _without_copies(texts)
    texts, toxic = texts.take(pa.array(kept)), toxic[kept]
    features, starts, text, seen_words = [np.zeros((0, 1 + len(PREFIXES)), np.int32)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    for begin, w in _parts(texts):
        features.append(_features(w))
        starts.append(_chains(w) + seen_words)
        text.append(w.text_of + begin)
        seen_words += len(w.start)
    features, starts, text = np.concatenate(features), np.concatenate(starts), np.concatenate(text)
    labels = _toxic_words(features, text, toxic)
    if not toxic.any() or toxic.all() or not labels.any():
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -20.0, np.zeros((2, 2)), 1.0, -1.0)
    # All sentences with a toxic word, and a few of the others, which then weigh more.
    chain = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(text)]))
    hit = np.bincount(chain, labels, len(starts)) > 0
    use = (hit | (mix(np.arange(len(starts), dtype=np.uint64)) % np.uint64(OTHERS) == 0))[chain]
    x, y, chain = features[use], labels[use].astype(float), chain[use]
    weight = np.where(hit[chain], 1.0, OTHERS)
    begin = np.flatnonzero(np.r_[True, chain[1:] != chain[:-1]])
    inner = np.flatnonzero(np.r_[False, chain[1:] == chain[:-1]])
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[inner - 1].astype(int), y[inner].astype(int)), weight[inner])
    used, x = np.unique(x, return_inverse=True)  # only buckets that occur have a weight
    size = len(used)
    theta = np.zeros(size + 5)
    theta[size] = -6.0
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for k in range(1, ROUNDS + 1):  # Adam on the whole sample
        p, moves = marginals(theta[:size][x].sum(axis=1) + theta[size], begin, theta[size + 1 :].reshape(2, 2), weight)
        error = weight * (y - p)
        slope = np.r_[np.bincount(x.ravel(), np.repeat(error, x.shape[1]), size), error.sum(), (seen - moves).ravel()] - 0.05 * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta += 0.3 * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    weights = np.zeros(BUCKETS)
    weights[used] = theta[:size]
    bias, step = theta[size], theta[size + 1 :].reshape(2, 2)
    model = ToxicityModel(weights.astype(np.float32), float(bias), step, 1.0, 0.0)
    model.slope, model.offset = _fit_curve(np.concatenate([_toxic_mass(w, model.word_chances(w)) for _, w in _parts(texts)]), toxic)
    return model


def _spans(w: Words, chance: np.ndarray) -> pa.Array:
    """Each text's toxic words as (start, end) offsets in characters."""
    bad = np.flatnonzero(chance >= 0.5)
    text = w.text_of[bad]
    letters = np.concatenate([[0], np.cumsum((w.data & 0xC0) != 0x80)])
    base = letters[w.offsets[text]]
    spans = pa.StructArray.from_arrays([pa.array((letters[at[bad]] - base).astype(np.int32)) for at in (w.start, w.end)], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(w.count) + 1)).astype(np.int32)), spans)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Each row's ``doc_id``, ``score`` from 0 to 1 and ``spans``, the offsets of its toxic words.

    A null text scores as an empty one, the lowest score there is.  Rows that
    repeat stay, and rows without an id keep their null.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                w = words(part["text"], lower=True, separators=BREAKS)
                chance = model.word_chances(w)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(model.document_scores(w, chance)), _spans(w, chance)], ["doc_id", "score", "spans"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(scored, "doc_id long, score double, spans array<struct<start:int,end:int>>")


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCS, most_chars: int = SAMPLE_CHARS) -> ToxicityModel:
    """Fit on at most ``sample`` labelled documents of either kind, none over ``most_chars``."""
    kinds = [sampled_ids(labels.filter(F.col("toxic") == k), sample, seed=k).withColumn("toxic", F.lit(k == 1)) for k in (0, 1)]
    rows = texts_of(docs, kinds[0].unionByName(kinds[1]), most_chars).combine_chunks()
    texts = rows["text"].combine_chunks() if rows.num_rows else pa.array([], pa.string())
    return fit(texts, rows["toxic"].to_numpy().astype(bool))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents; a fifth of the ids, by checksum, is held out from fitting."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))

    def held_out(doc_id: str) -> Column:
        return F.crc32(F.col(doc_id).cast("string")) % 5 == 0

    model = fit_toxicity(docs, labels.filter(~held_out("doc_id")))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
