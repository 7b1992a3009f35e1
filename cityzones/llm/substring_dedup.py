"""Remove passages that an earlier document already holds, found by recompression.

A passage is a window of 13 consecutive words.  A word goes if a window that
covers it also starts in a document with a smaller id.

Recompression parses every text in rounds: first runs of one repeated word, then
pairs of neighbouring symbols get one new name each.  A name is a hash of what
it stands for and a coin drawn from the name decides who pairs up, so all tasks
name equal passages alike without sharing a dictionary.  Each symbol knows the
words on which its parse depends.  If they all lie inside a window, every copy of
that window holds the same symbol.

1. Every window names the highest such symbol it holds, its anchor.  Neighbouring
   windows share anchors, so these are far fewer than the windows.
2. Anchors that only one document holds are done with.  Around the others the
   windows themselves are compared.
3. Words under windows that a smaller id also holds are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityzones.llm.text import Words, mix, range_hashes, runs_of, slices, words

WINDOW_WORDS = 13
ROUNDS = 4


def _parse(w: Words, rounds: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """After each round, the ranges of words that the symbols' parse depends on.

    A symbol at the edge of a text depends on a word that isn't there, as
    another copy of the passage may go on.
    """
    n, text = len(w.hash), w.text_of
    new = np.ones(n, bool)
    new[1:] = (w.hash[1:] != w.hash[:-1]) | (text[1:] != text[:-1])
    start = np.flatnonzero(new)
    length = np.diff(np.r_[start, n])
    name = np.where(length > 1, mix(w.hash[start] + length.astype(np.uint64)), w.hash[start])
    low, high, text = start - 1, start + length + 1, text[start]
    edge = np.ones(len(start) + 1, bool)  # whether a text begins at this symbol
    edge[1:-1] = text[1:] != text[:-1]
    for k in range(rounds):
        yield low, high
        left = ((mix(name + np.uint64(k + 1)) >> np.uint64(32)) & np.uint64(1)).astype(bool)
        paired = np.zeros(len(name), bool)
        paired[:-1] = left[:-1] & ~left[1:] & ~edge[1:-1]
        second = np.r_[False, paired[:-1]]
        # A left symbol needs to know the one after it, a right symbol the one before.
        high, low = np.where(left & ~edge[1:], np.r_[high[1:], 0], high), np.where(left | edge[:-1], low, np.r_[0, low[:-1]])
        name = np.where(paired, mix(name * np.uint64(3) + np.r_[name[1:], np.uint64(0)]), name)
        keep = ~second
        name, low, high = name[keep], low[keep], high[keep]
        edge = np.r_[edge[:-1][keep], True]
    yield low, high


def anchors(w: Words, size: int = WINDOW_WORDS, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Each window's first word and the name of its anchor; windows without a symbol of their own name themselves."""
    _, at = runs_of(w, size)
    low, high = at.copy(), at + size
    open_ = np.arange(len(at))
    for lo, hi in reversed(list(_parse(w, rounds))):
        if not len(open_):
            break
        first = np.searchsorted(lo, at[open_])
        inside = first < len(lo)
        inside[inside] = hi[first[inside]] <= at[open_[inside]] + size
        low[open_[inside]], high[open_[inside]] = lo[first[inside]], hi[first[inside]]
        open_ = open_[~inside]
    # A shorter name takes less room; where two meet by chance, the windows tell them apart.
    return at, range_hashes(w, low, high) >> np.uint64(16)


def _first_and_later(codes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of distinct (code, id) pairs, those with each code's smallest id, and the others."""
    order = np.lexsort((ids, codes))
    codes, ids = codes[order], ids[order]
    new = np.ones(len(codes), bool)
    new[1:] = codes[1:] != codes[:-1]
    distinct = new.copy()
    distinct[1:] |= ids[1:] != ids[:-1]
    return order[new], order[distinct & ~new]


def _rows(codes: np.ndarray, ids: np.ndarray, both_known: bool) -> pa.RecordBatch:
    """One row (key, doc_id, code) for each code and text.

    Rows that share a code inside one batch are settled there: only the smallest
    id goes on under the code as its key.  The others are already known to
    repeat, so they have their code beside a key of their own.  A passage
    in a third of all texts thus sends one row from each batch.
    """
    first, later = _first_and_later(codes, ids)
    known = np.zeros(len(first), bool)
    if both_known and len(later):
        known = np.isin(codes[first], codes[later])
    settled = np.concatenate([first[known], later])
    row = np.concatenate([first, settled])
    open_ = np.arange(len(row)) < len(first)
    # Settled rows have their document as key, so no code's group grows with them.
    key = np.where(open_, codes[row], mix(ids[row].view(np.uint64)))
    order = np.argsort(ids[row], kind="stable")  # rows of a document side by side take less room
    row, key, open_ = row[order], key[order], open_[order]
    code = pa.array(np.where(open_, np.uint64(0), codes[row]).view(np.int64), mask=open_)
    return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(ids[row]), code], ["key", "doc_id", "code"])


def _batch_rows(parts: list[tuple[np.ndarray, np.ndarray]], both_known: bool) -> pa.RecordBatch:
    return _rows(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]), both_known)


def _chosen(w: Words, codes: np.ndarray, at: np.ndarray, marks: pa.Array) -> np.ndarray:
    """Which of the codes at words ``at`` are among the marks of their own text."""
    count = pc.fill_null(pc.list_value_length(marks), 0).to_numpy(zero_copy_only=False)
    own = mix(np.arange(1, len(marks) + 1, dtype=np.uint64))
    marked = marks.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    return np.isin(mix(codes ^ own[w.text_of[at]]), mix(marked ^ np.repeat(own, count)))


def _anchor_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
            for part in slices(batch, "text"):
                w = words(part["text"])
                at, name = anchors(w, size)
                new = np.ones(len(name), bool)
                new[1:] = (name[1:] != name[:-1]) | (w.text_of[at[1:]] != w.text_of[at[:-1]])
                parts.append((name[new], part["doc_id"].to_numpy()[w.text_of[at[new]]]))
            yield _batch_rows(parts, both_known=True)

    return rows


def _window_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
            for part in slices(batch, "text"):
                w = words(part["text"])
                at, name = anchors(w, size)
                code, _ = runs_of(w, size)
                near = _chosen(w, name, at, part["codes"])
                parts.append((code[near], part["doc_id"].to_numpy()[w.text_of[at[near]]]))
            yield _batch_rows(parts, both_known=False)

    return rows


def _without_passages(size: int):
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                w = words(part["text"])
                code, at = runs_of(w, size)
                gone = at[_chosen(w, code, at, part["codes"])]
                depth = np.zeros(len(w.hash) + 1, np.int64)
                depth[gone] += 1
                np.subtract.at(depth, gone + size, 1)
                stays = np.cumsum(depth[:-1]) == 0
                removed = np.add.reduceat(np.r_[~stays, False].astype(np.int64), w.first[:-1]) * (w.count > 0)
                texts = [x.encode().split() for x in pc.fill_null(part["text"], "").to_pylist()]
                for k in np.flatnonzero(removed):
                    texts[k] = [x for x, s in zip(texts[k], stays[w.first[k] : w.first[k + 1]], strict=True) if s]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(w.count.astype(np.int64)), pa.array(removed), pa.array([b" ".join(x) for x in texts], pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "text"],
                )

    return kept


def drop_repeated_passages(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Each row's ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words left, joined by one space.

    A null text has no words.  Rows without an id keep all words and count as
    no document's predecessor.  Rows that repeat an id are versions of one
    document: none of them counts as earlier than another.  Other columns are ignored.
    """
    # Columns of the right type stay as they are: the two joins below then share one shuffle of the texts.
    kinds = {"doc_id": "bigint", "text": "string"}
    docs = docs.select(*[c if dict(docs.dtypes)[c] == kind else F.col(c).cast(kind).alias(c) for c, kind in kinds.items()])
    known = docs.filter("doc_id is not null")
    row = "key long, doc_id long, code long"
    by_key = Window.partitionBy("key")
    span = {"least": F.min("doc_id").over(by_key), "most": F.max("doc_id").over(by_key)}

    def by_document(rows: DataFrame, repeats: str) -> DataFrame:
        found = rows.withColumns(span).filter(f"code is not null or {repeats}")
        return found.select("doc_id", F.coalesce("code", "key").alias("code")).groupBy("doc_id").agg(F.collect_set("code").alias("codes"))

    shared = by_document(known.mapInArrow(_anchor_rows(size), row), "least < most")
    windows = known.join(shared, "doc_id").mapInArrow(_window_rows(size), row)
    earlier = by_document(windows, "least < doc_id")
    marked = known.join(earlier, "doc_id", "left").unionByName(docs.filter("doc_id is null").withColumn("codes", F.lit(None).cast("array<long>")))
    return marked.mapInArrow(_without_passages(size), "doc_id long, n_words long, n_removed long, text string")


def passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many words repeat earlier passages, and a digest of the words kept."""
    kept = drop_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
