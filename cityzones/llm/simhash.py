"""Near-duplicate documents by SimHash, with pigeonring filtering.

A document's fingerprint has 64 bits; a bit is set where over half of the hashes of
its four-word shingles have it.  Fingerprints that differ in at most four bits link,
and a component is what links reach.

The fingerprint is a ring of five segments.  Walk around it and add up the differing
bits of two linked fingerprints: from at least one segment on, every chain of
1, 2, ... 5 segments stays within its share of the four bits (0, 1, 2, 3 and 4).

1. Equal fingerprints are one class.
2. A key for each segment and each third of the segment after it, which the key leaves
   out, brings together all fingerprints whose chains of one and two segments are
   within their budgets: one differing bit lies in one third.
3. Pairs that share a key go through the longer chains, and only those that pass
   through the full comparison.  Among many fingerprints with one key, those that
   are already linked aren't compared again.

Keys that over ``CROWD`` fingerprints share are left out.  Their fingerprints take
narrower keys instead, which leave out one bit and not a third of the segment.  Where
even those are crowded, the keys are all numbers within two bits: two fingerprints share
such a number exactly if they differ in four bits at most, and no number has over 2,081
of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityzones.operators.graph import connected_components
from cityzones.sources.intermediate import materialize, scratch_folder

SHINGLE_WORDS = 4
SEED = 42
MOST_BITS = 4
CROWD = 8192
#: Runs of up to this many fingerprints are compared all at once.
SHORT_RUN = 16
_CHUNK = 1 << 16  # shingles hashed at a time

_PLAIN = bytes(32 if k in range(9, 14) else k + 32 if 65 <= k <= 90 else k for k in range(256))
_BITS = np.uint64(1) << np.arange(64, dtype=np.uint64)
_CUTS = (0, 13, 26, 39, 52, 64)
_SEGMENTS = [np.bitwise_or.reduce(_BITS[a:b]) for a, b in zip(_CUTS, _CUTS[1:], strict=False)]
#: The parts of a segment of which a key leaves one out: thirds, and single bits for crowds.
_PARTS = (3, 13)
#: Chains of three and four segments from each segment on; that of all five is the full comparison.
_CHAINS = {n: np.array([np.bitwise_or.reduce([_SEGMENTS[(k + j) % 5] for j in range(n)]) for k in range(5)]) for n in (3, 4)}
_NEARBY = np.array([0, *_BITS, *(a | b for a, b in combinations(_BITS, 2))], np.uint64)


def fingerprint(text: str | None) -> int:
    """The SimHash of a text's word shingles; 0 without words."""
    data = (text or "").encode("utf-8", "replace").translate(_PLAIN)
    while b"  " in data:
        data = data.replace(b"  ", b" ")
    data = data.strip(b" ")
    if not data:
        return 0
    gaps = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
    start, end = np.r_[0, gaps + 1], np.r_[gaps, len(data)]
    size = min(SHINGLE_WORDS, len(start))
    start, end = start[: len(start) - size + 1], end[size - 1 :]
    held = np.zeros(64, np.int64)
    for at in range(0, len(start), _CHUNK):
        ranges = zip(start[at : at + _CHUNK].tolist(), end[at : at + _CHUNK].tolist(), strict=True)
        codes = np.array([xxhash.xxh64_intdigest(data[a:b], SEED) for a, b in ranges], "<u8")
        held += np.unpackbits(codes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.bitwise_or.reduce(_BITS[2 * held > len(start)], initial=np.uint64(0)))


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = np.array([fingerprint(x.as_py()) for x in batch["text"]], np.uint64)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(codes.view(np.int64))], ["doc_id", "fingerprint"])


def keyed(codes: DataFrame, parts: int) -> DataFrame:
    """Rows of ``fingerprint`` under each of their keys: the segment that the chain starts with, and the bits ``covered``.

    A key covers one segment and the next one but for one of its ``parts``.
    """
    keys = []
    for first, own in enumerate(_SEGMENTS):
        after = _SEGMENTS[(first + 1) % 5]
        for part in np.array_split(_BITS[_BITS & after > 0], parts):
            if len(part):
                covered = int((own | after & ~np.bitwise_or.reduce(part)).view(np.int64))
                keys.append(F.struct(F.lit(first).cast("byte").alias("first"), F.lit(covered).cast("long").alias("covered")))
    return codes.select("fingerprint", F.inline(F.array(*keys)))


def _key() -> Column:
    """The key of a row of ``keyed``; computed where it is needed, as it would double what a shuffle moves."""
    return F.xxhash64("covered", F.col("fingerprint").bitwiseAND(F.col("covered")))


def crowded_keys(codes: DataFrame, parts: int, crowd: int) -> DataFrame:
    """Each ``key`` that over ``crowd`` fingerprints share.

    They all share its first segment too.  A segment has 8,192 values at most, so tasks
    send few counts of those, and only fingerprints with a common one have their keys counted.
    """

    def shared(rows: DataFrame) -> DataFrame:
        return rows.groupBy(_key().alias("key")).agg(F.count("*").alias("n")).filter(F.col("n") > crowd).select("key")

    segments = keyed(codes, 1)  # without any bit of the next one
    common = segments.join(F.broadcast(shared(segments)), _key() == F.col("key"), "left_semi").select("fingerprint").distinct()
    return shared(keyed(common, parts))


def _nearby(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``fingerprint`` under every number that differs from it in two bits at most."""
    for batch in batches:
        code = batch["fingerprint"].to_numpy().view(np.uint64)
        for part in np.array_split(code, len(code) // 64 + 1):
            key, own = (part[:, None] ^ _NEARBY).ravel(), np.repeat(part, len(_NEARBY))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (key.view(np.int64), np.zeros(len(key), np.int8), own.view(np.int64))], ["key", "first", "fingerprint"])


def near(a: np.ndarray, b: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Positions of the pairs that link: chains from segment ``first`` on are checked before all bits are."""
    differ = a ^ b
    at = np.arange(len(differ))
    for n, chains in _CHAINS.items():
        at = at[np.bitwise_count(differ[at] & chains[first[at]]) <= n * MOST_BITS // 5]
    return at[np.bitwise_count(differ[at]) <= MOST_BITS]


def _tree(code: np.ndarray, chain: bool, first: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join whatever is linked among many fingerprints, each reached once."""
    rest = code
    while len(rest):
        reached, rest = [rest[:1]], rest[1:]
        while reached and len(rest):
            group = reached.pop()
            for x in group:
                one = np.full(len(rest), x)
                at = near(one, rest, np.full(len(rest), first)) if chain else np.flatnonzero(np.bitwise_count(one ^ rest) <= MOST_BITS)
                if len(at):
                    yield one[at], rest[at]
                    reached.append(rest[at])
                    rest = np.delete(rest, at)
                if not len(rest):
                    break


def _links(chain: bool):
    """Links among the fingerprints that share a key; rows come sorted by key."""

    def of(key: np.ndarray, first: np.ndarray, code: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        cut = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        size = np.diff(np.r_[cut, len(key)])
        for k in np.flatnonzero(size > SHORT_RUN):
            yield from _tree(code[cut[k] : cut[k] + size[k]], chain, int(first[cut[k]]))
        left = np.repeat(np.where(size > SHORT_RUN, 0, cut + size), size) - np.arange(len(key))  # rows of the run from here on
        for step in range(1, SHORT_RUN):
            a = np.flatnonzero(left > step)
            if not len(a):
                break
            at = near(code[a], code[a + step], first[a]) if chain else np.flatnonzero(np.bitwise_count(code[a] ^ code[a + step]) <= MOST_BITS)
            yield code[a[at]], code[a[at] + step]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64), np.zeros(0, np.int8), np.zeros(0, np.uint64)]

        def found(columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            pairs = list(of(*columns)) if len(columns[0]) else []
            if pairs:
                src, dst = (np.concatenate(x).view(np.int64) for x in zip(*pairs, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], ["src", "dst"])

        for batch in batches:
            new = [batch["key"].to_numpy(), batch["first"].to_numpy(), batch["fingerprint"].to_numpy().view(np.uint64)]
            held = [np.concatenate(x) for x in zip(held, new, strict=True)]
            if len(held[0]):  # the last key may go on in the next batch
                end = int(np.searchsorted(held[0], held[0][-1]))
                yield from found([x[:end] for x in held])
                held = [x[end:] for x in held]
        yield from found(held)

    return rows


def fingerprint_links(codes: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links ``src``, ``dst`` that join all distinct ``fingerprint`` rows which chains of near ones connect."""
    run = scratch_folder(codes.sparkSession, "simhash-links")
    row, pair = "key long, first byte, fingerprint long", "src long, dst long"
    found: list[DataFrame] = []
    tasks: list[int] = []
    for parts in _PARTS:
        rows = keyed(codes, parts)
        # Stored, so that Spark knows its size: it holds one row for each ``crowd`` rows at most.
        crowded = materialize(crowded_keys(codes, parts, crowd), f"{run}/crowded-{parts}")
        sorted_ = rows.join(crowded, _key() == F.col("key"), "left_anti").repartition(*tasks, _key()).sortWithinPartitions(_key())
        found.append(sorted_.select(_key().alias("key"), "first", "fingerprint").mapInArrow(_links(True), pair))
        if crowded.isEmpty():
            break
        # A crowd takes long to compare for its bytes; with a number given, Spark doesn't gather it in a few tasks.
        tasks = [int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions"))]
        codes = materialize(rows.join(crowded, _key() == F.col("key"), "left_semi").select("fingerprint").distinct(), f"{run}/inside-{parts}")
    else:
        found.append(codes.repartition(*tasks, "fingerprint").mapInArrow(_nearby, row).repartition(*tasks, "key").sortWithinPartitions("key").mapInArrow(_links(False), pair))
    return reduce(DataFrame.unionByName, found).distinct()


def simhash_components(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Each row's ``doc_id``, ``fingerprint`` in hexadecimal digits and ``component_id``, the smallest id that links reach.

    Null and blank texts have the fingerprint zero and link like any other.  A row
    without an id takes the component of its links, or null if no row there has an
    id.  Rows that repeat an id each count with their own text.  Other columns are
    ignored.
    """
    run = scratch_folder(docs.sparkSession, "simhash")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    prints = materialize(texts.mapInArrow(_fingerprints, "doc_id long, fingerprint long"), f"{run}/fingerprints")
    classes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), f"{run}/classes")
    links = materialize(fingerprint_links(classes.select("fingerprint"), crowd), f"{run}/links")
    ends = links.select(F.explode(F.array("src", "dst")).alias("node"))
    joined = connected_components(ends, links, []).withColumnRenamed("node", "fingerprint")
    groups = materialize(classes.join(joined, "fingerprint", "left").withColumn("label", F.coalesce("label", "fingerprint")), f"{run}/groups")
    first = groups.groupBy("label").agg(F.min("least").alias("component_id"))
    found = groups.join(first, "label").select("fingerprint", "component_id")
    return prints.join(found, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_simhashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints and near-duplicate components of all documents."""
    return simhash_components(spark.read.parquet(f"{data_dir}/documents.parquet"))
