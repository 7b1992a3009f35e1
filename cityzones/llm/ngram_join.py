"""Near-duplicate documents: a Jaccard join on word shingles with signature trees.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least 0.75; a component is what links reach.

1. Documents with equal sets are one class, kept by its smallest id.
2. Fifty keys, each of three minimum hashes, deal the classes into neighbourhoods:
   all documents of a key belong to that of its smallest id.  A copy's keys mostly
   name the same few documents, so its set is sent a few times only.  A pair at the
   threshold misses all fifty with a probability of 1e-12, and more similar pairs
   miss them less often.
3. In each neighbourhood a signature tree finds the links: its nodes hold the
   OR of their documents' shingle bitmaps and the range of set sizes, and two
   subtrees are compared further only while they could still hold a pair with
   enough common shingles.  Surviving pairs are compared on their whole sets.
   Pairs that other links already join need no comparison, so a group of
   copies costs little more than one link for each copy.

Large neighbourhoods are cut into blocks, and pairs of blocks are joined in tasks of
their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityzones.llm.text import mix, runs_of, slices, words
from cityzones.operators.graph import connected_components
from cityzones.sources.intermediate import materialize, scratch_folder

SHINGLE_WORDS = 5
KEYS, HASHES_PER_KEY = 50, 3
#: A task compares at most so many documents, and so many shingles, with as many others.
BLOCK, BLOCK_SHINGLES = 2048, 1 << 22
BITMAP_WORDS = 64  # of 64 bits
LEAF = 16

_numbers = mix(np.arange(1, 2 * KEYS * HASHES_PER_KEY + 1, dtype=np.uint64)).astype(np.uint32)
_FLIPS, _FACTORS = _numbers[: KEYS * HASHES_PER_KEY], _numbers[KEYS * HASHES_PER_KEY :] | np.uint32(1)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, and where each text's set begins and the last ends.

    A text of fewer than ``size`` words has its whole word sequence as its one shingle.
    """
    w = words(texts, lower=True)
    code, at = runs_of(w, size)
    text = w.text_of[at]
    for n in range(1, size):
        short = np.flatnonzero(w.count == n)
        whole = np.full(len(short), n, np.uint64)
        for k in range(n):
            whole = mix(whole + w.hash[w.first[short] + k])
        code, text = np.concatenate([code, whole]), np.concatenate([text, short])
    order = np.lexsort((code, text))
    code, text = code[order], text[order]
    new = np.ones(len(code), bool)
    new[1:] = (code[1:] != code[:-1]) | (text[1:] != text[:-1])
    return code[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            code, at = shingle_sets(part["text"])
            size = np.diff(at)
            full = np.flatnonzero(size)
            digests = np.zeros((2, len(size)), np.uint64)
            keys = np.zeros((len(full), KEYS), np.uint64)
            if len(full):
                starts = at[full]
                for k in (0, 1):
                    digests[k, full] = np.add.reduceat(mix(code + np.uint64(k + 1)), starts)
                short = (code >> np.uint64(32)).astype(np.uint32)
                for k in range(KEYS * HASHES_PER_KEY):
                    least = np.minimum.reduceat((short ^ _FLIPS[k]) * _FACTORS[k], starts).astype(np.uint64)
                    keys[:, k // HASHES_PER_KEY] = mix(keys[:, k // HASHES_PER_KEY] + least + np.uint64(k))
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"],
                    pa.array(size.astype(np.int64)),
                    pa.array(digests[0].view(np.int64)),
                    pa.array(digests[1].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(size > 0)].astype(np.int32) * KEYS), pa.array(keys.view(np.int64).ravel())),
                ],
                ["doc_id", "n_shingles", "digest_a", "digest_b", "keys"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            code, at = shingle_sets(part["text"])
            packed = pa.Array.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer((at * 8).astype(np.int64)), pa.py_buffer(code)])
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["places"], packed.cast(pa.binary())], ["doc_id", "places", "codes"])


class SignatureTree:
    """Bitmaps and size ranges of documents, leaves of ``LEAF`` documents upwards."""

    def __init__(self, sets: list[np.ndarray]):
        self.size = np.array([len(s) for s in sets], np.int64)
        self.bits = np.zeros((len(sets), BITMAP_WORDS), np.uint64)
        for row, s in zip(self.bits, sets, strict=True):
            spot = s % np.uint64(BITMAP_WORDS * 64)
            np.bitwise_or.at(row, (spot >> np.uint64(6)).astype(np.int64), np.uint64(1) << (spot & np.uint64(63)))
        # Shingles of one document that fall on the same bit; an overlap counts them too.
        self.extra = self.size - np.bitwise_count(self.bits).sum(axis=1, dtype=np.int64)
        self.levels = [(self.bits, self.size, self.size, self.extra)]
        while len(self.levels[-1][0]) > 1:
            bits, least, most, extra = self.levels[-1]
            cut = np.arange(0, len(bits), LEAF if len(self.levels) == 1 else 4)
            self.levels.append((np.bitwise_or.reduceat(bits, cut), np.minimum.reduceat(least, cut), np.maximum.reduceat(most, cut), np.maximum.reduceat(extra, cut)))

    def may_link(self, level: int, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """For pairs of nodes, whether the largest possible overlap allows a link."""
        bits, least, most, extra = self.levels[level]
        common = np.bitwise_count(bits[a] & bits[b]).sum(axis=1, dtype=np.int64) + np.minimum(extra[a], extra[b])
        common = np.minimum(common, np.minimum(most[a], most[b]))
        # i / (x + y - i) >= p / 100, with the smallest sets of both nodes
        return (100 + percent) * common >= percent * (least[a] + least[b])

    def leaf_pairs(self, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of leaves that may hold a link, each leaf with itself first."""
        top = len(self.levels) - 1
        a = b = np.zeros(1, np.int64)
        for level in range(top, 0, -1):
            keep = np.concatenate([self.may_link(level, a[k : k + 4096], b[k : k + 4096], percent) for k in range(0, len(a), 4096)] or [np.zeros(0, bool)])
            a, b = a[keep], b[keep]
            if level > 1:
                step = np.arange(4)
                a, b = (x.ravel() for x in np.broadcast_arrays((a[:, None] * 4 + step)[:, :, None], (b[:, None] * 4 + step)[:, None, :]))
                inside = (a <= b) & (b < len(self.levels[level - 1][0]))
                a, b = a[inside], b[inside]
        order = np.argsort(a != b, kind="stable")
        return a[order], b[order]


def links(ids: np.ndarray, sets: list[np.ndarray], percent: int = 75) -> list[tuple[int, int]]:
    """Links that join all documents which similar pairs connect: one fewer than the documents of each component."""
    order = sorted(range(len(sets)), key=lambda i: (sets[i][0], len(sets[i])))
    ids, sets = ids[order], [sets[i] for i in order]
    found, root = [], np.arange(len(sets))
    if len(sets) < 2:
        return found
    tree = SignatureTree(sets)
    for p, q in zip(*tree.leaf_pairs(percent), strict=True):
        left, right = np.arange(p * LEAF, min((p + 1) * LEAF, len(sets))), np.arange(q * LEAF, min((q + 1) * LEAF, len(sets)))
        apart = root[left][:, None] != root[right][None, :]
        if not apart.any():
            continue
        a, b = (x.ravel()[apart.ravel()] for x in np.broadcast_arrays(left[:, None], right[None, :]))
        a, b = a[a < b], b[a < b]
        near = tree.may_link(0, a, b, percent)
        for x, y in zip(a[near], b[near], strict=True):
            if root[x] != root[y]:
                common = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                if 100 * common >= percent * (len(sets[x]) + len(sets[y]) - common):
                    found.append((int(ids[x]), int(ids[y])))
                    root[root == root[y]] = root[x]
    return found


def _link_area(percent: int):
    def link(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x, np.uint64) for x in table["codes"].to_pylist()]
        found = links(table["doc_id"].to_numpy(), sets, percent)
        return pa.table({"src": pa.array([a for a, _ in found], pa.int64()), "dst": pa.array([b for _, b in found], pa.int64())})

    return link


def _components(edges: DataFrame) -> DataFrame:
    """``node`` and its ``label``, the smallest node that edges join to it."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("node"))
    return connected_components(ends, edges, [])


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links reach.

    A null or blank text has no shingles and links with nothing.  A row without
    an id takes the component of an equal text, or null.  Rows that repeat an id
    each get the component of their own text.  Other columns are ignored.
    """
    spark = docs.sparkSession
    run = scratch_folder(spark, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    profiles = materialize(
        docs.mapInArrow(_profiles, "doc_id long, n_shingles long, digest_a long, digest_b long, keys array<long>"), f"{run}/profiles"
    )
    equal = ["n_shingles", "digest_a", "digest_b"]
    classes = profiles.filter("n_shingles > 0").groupBy(*equal).agg(F.min("doc_id").alias("kept_id"))
    members = materialize(profiles.drop("keys").join(classes, equal, "left").select("doc_id", "n_shingles", "kept_id"), f"{run}/members")

    kept = members.filter("doc_id = kept_id").select("doc_id").distinct()
    keyed = profiles.join(kept, "doc_id").select("doc_id", "n_shingles", F.explode("keys").alias("key"))
    first = keyed.groupBy("key").agg(F.min("doc_id").alias("area"), F.max("doc_id").alias("other")).filter("area < other")
    met = materialize(keyed.join(first.drop("other"), "key").select("area", "doc_id", "n_shingles").distinct(), f"{run}/met")
    # Stored, so that Spark knows its size: it holds large neighbourhoods alone, one for each block at most.
    parts = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    blocks = materialize(met.groupBy("area").agg(parts.alias("blocks")).filter("blocks > 1"), f"{run}/blocks")
    pairs = (
        met.join(blocks, "area", "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("doc_id", F.struct("area", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).alias("place"))
    )
    places = pairs.groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    sets = docs.join(places, "doc_id").mapInArrow(_sets, "doc_id long, places array<struct<area: long, low: int, high: int>>, codes binary")
    dealt = sets.filter("length(codes) > 0").select("doc_id", "codes", F.inline("places"))
    found = dealt.groupBy("area", "low", "high").applyInArrow(_link_area(percent), "src long, dst long")
    joined = _components(materialize(found, f"{run}/links")).select(F.col("node").alias("kept_id"), F.col("label"))
    return members.join(joined, "kept_id", "left").select("doc_id", "n_shingles", F.coalesce("label", "kept_id", "doc_id").alias("component_id"))


def ngram_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


def one_of_each(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The documents without near duplicates: of each component one row stays, the one with the smallest id.

    Rows are told apart by id and text, so rows that repeat an id or have none are
    compared like any others.  One without an id stays only where no other has one.
    """
    run = scratch_folder(docs.sparkSession, "one-of-each")
    row_id = F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ids = docs.select(row_id.alias("row_id"), F.col("doc_id").cast("long").alias("id")).groupBy("row_id").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    found = near_duplicates(docs.select(row_id.alias("doc_id"), "text"), percent).select(F.col("doc_id").alias("row_id"), "component_id").distinct()
    first = F.min(F.struct(F.col("id").isNull().alias("without"), "id", "row_id", "n")).alias("kept")
    kept = materialize(found.join(ids, "row_id").groupBy("component_id").agg(first).select("kept.row_id", "kept.n"), f"{run}/kept")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), row_id.alias("row_id"))
    once = rows.join(kept.filter("n = 1"), "row_id", "left_semi")
    repeated = rows.join(kept.filter("n > 1"), "row_id", "left_semi").dropDuplicates(["row_id"])
    return once.unionByName(repeated).select(*[F.col("row")[c].alias(c) for c in docs.columns])
