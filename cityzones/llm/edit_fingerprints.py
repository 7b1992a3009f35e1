"""Document fingerprints that stay alike under small edits.

A randomised embedding turns edit distance into Hamming distance.  A walk reads
the text and at each tick writes down the character it stands on; a coin drawn
from the tick and the character decides whether it moves on.  All texts share
the coins, so after an insertion or a deletion two walks soon fall into step again.
The fingerprint samples what was written at 128 ticks.  The share of equal samples
is the likeness of two texts; bands of samples find candidates to compare.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityzones.llm.samples import sampled_ids
from cityzones.llm.text import mix
from cityzones.operators.graph import connected_components
from cityzones.sources.intermediate import materialize, scratch_folder

SAMPLES = 128
SPELL = 8  # characters that a sample covers
BAND = 4  # samples in a band
BLOCK = 2048  # fingerprints of a band that are compared with as many others in one go
CHARS_AT_ONCE = 4 << 20
_KINDS, _TICKS = 64, 4096
_FEW = 40


def _ticks_spent() -> np.ndarray:
    """For each kind of character and tick of arrival, the ticks until the coin says to move on; the coins repeat."""
    coins = mix(np.arange(_KINDS * _TICKS, dtype=np.uint64)).reshape(_KINDS, _TICKS) & np.uint64(1)
    spent, wait = np.empty((_KINDS, _TICKS), np.uint8), np.zeros(_KINDS, np.int64)
    for tick in range(2 * _TICKS - 1, -1, -1):
        wait = np.where(coins[:, tick % _TICKS] == 1, 1, wait + 1)
        spent[:, tick % _TICKS] = wait
    return spent.ravel()


def _sample_ticks() -> np.ndarray:
    """For each sample, rising ticks of which a text uses the last that its walk reaches.

    A walk of any length so has each of its ticks sampled with the same chance,
    and walks of similar length mostly sample the same ticks.
    """
    ticks = np.zeros((SAMPLES, 64), np.int64)
    for k in range(1, 64):
        draw = (mix(np.arange(SAMPLES, dtype=np.uint64) * np.uint64(64) + np.uint64(k)) >> np.uint64(11)) * 2.0**-53
        ticks[:, k] = np.minimum((ticks[:, k - 1] + 1) / np.maximum(draw, 1e-6), 1 << 39).astype(np.int64)
    return ticks


_SPENT, _SAMPLED = _ticks_spent(), _sample_ticks()
_SPENT_BYTES = _SPENT.tobytes()


def _walk(kind: np.ndarray, first: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The tick at which each character is left.  Texts walk side by side, the longest in front."""
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    base, now, length = first[:-1][order], start[order].copy(), length[order]
    left = np.empty(len(kind), np.int64)
    step = 0
    enough = int(length[_FEW]) if len(length) > _FEW else 0
    active = np.searchsorted(-length, -np.arange(1, enough + 1), "right")
    for step, m in enumerate(active):
        at = base[:m] + step
        now[:m] += _SPENT[kind[at] * _TICKS + (now[:m] & (_TICKS - 1))]
        left[at] = now[:m]
    for k in range(min(_FEW, len(length))):  # few texts are this long: one by one is quicker
        tick, path = int(now[k]), []
        for c in (kind[base[k] + enough : base[k] + length[k]] * _TICKS).tolist():
            tick += _SPENT_BYTES[c + (tick & (_TICKS - 1))]
            path.append(tick)
        left[base[k] + enough : base[k] + length[k]] = path
    return left


def _samples(codes: np.ndarray, left: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row of samples for each text, from its characters and the ticks at which they are left."""
    n = len(first) - 1
    origin = np.arange(n) << 40
    full = np.diff(first) > 0
    ticks = np.zeros(n, np.int64)
    ticks[full] = left[first[1:][full] - 1] - origin[full]
    out = np.zeros((n, SAMPLES), np.uint8)
    padded = np.append(codes, np.zeros(SPELL, codes.dtype)).astype(np.uint64)
    for k in range(SAMPLES):
        tick = _SAMPLED[k][np.maximum(np.searchsorted(_SAMPLED[k], ticks[full]) - 1, 0)]
        at = np.searchsorted(left, origin[full] + tick, "right")
        spell = np.zeros(len(at), np.uint64)
        for j in range(SPELL):
            spell = spell * np.uint64(0x100000001B3) + np.where(at + j < first[1:][full], padded[at + j] + np.uint64(1), np.uint64(0))
        out[full, k] = mix(spell) & np.uint64(255)
    return out


def _codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32), np.r_[0, np.cumsum([len(x) for x in texts])].astype(np.int64)


def _kinds(codes: np.ndarray) -> np.ndarray:
    return (((codes * np.uint32(2654435761)) >> np.uint32(20)) % np.uint32(_KINDS)).astype(np.int64)


def fingerprints(texts: list[str]) -> np.ndarray:
    """The samples of each text, a row each."""
    codes, first = _codes(texts)
    return _samples(codes, _walk(_kinds(codes), first, np.arange(len(texts)) << 40), first)


def fingerprints_with_edits(texts: list[str], following: list[str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Samples of the texts and of their edited forms, and those forms.

    The last quarter of a text gives way to as much of the following text's
    beginning.  The walk over the part that stays is done only once.
    """
    codes, first = _codes(texts)
    left = _walk(_kinds(codes), first, np.arange(len(texts)) << 40)
    kept = [len(x) - len(x) // 4 for x in texts]
    added = [y[: len(x) // 4] for x, y in zip(texts, following, strict=True)]
    edited = [x[:k] + y for x, k, y in zip(texts, kept, added, strict=True)]
    new_codes, new_first = _codes(added)
    start = np.arange(len(texts)) << 40
    stays = np.array(kept, np.int64)
    start[stays > 0] = left[(first[:-1] + stays - 1)[stays > 0]]
    new_left = _walk(_kinds(new_codes), new_first, start)
    edited_codes, edited_first = _codes(edited)
    old = np.arange(len(edited_codes)) - np.repeat(edited_first[:-1], np.diff(edited_first)) < np.repeat(stays, np.diff(edited_first))
    edited_left = np.empty(len(edited_codes), np.int64)
    edited_left[old] = left[np.arange(len(codes)) - np.repeat(first[:-1], np.diff(first)) < np.repeat(stays, np.diff(first))]
    edited_left[~old] = new_left
    return _samples(codes, left, first), _samples(edited_codes, edited_left, edited_first), edited


def _hex(samples: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes().hex() for row in samples], pa.string())


def alike(ids: np.ndarray, samples: np.ndarray, least: float) -> Iterator[tuple[int, int, float]]:
    """Pairs of at least ``least`` equal samples that join all fingerprints which such pairs connect."""
    left = np.arange(len(ids))
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            k = reached.pop()
            share = (samples[left] == samples[k]).mean(axis=1)
            near = share >= least
            for j, s in zip(left[near], share[near], strict=True):
                yield max(int(ids[j]), int(ids[k])), min(int(ids[j]), int(ids[k])), float(s)
            reached += left[near].tolist()
            left = left[~near]


def _link_groups(least: float):
    """For rows sorted by group: the links within each group."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "like_id", "likeness"]

        def links(rows: pa.Table, cuts: np.ndarray) -> pa.RecordBatch:
            ids = rows["kept_id"].to_numpy()
            samples = np.frombuffer(b"".join(rows["samples"].to_pylist()), np.uint8).reshape(-1, SAMPLES)
            found = {x for a, b in zip(cuts[:-1], cuts[1:], strict=True) for x in alike(ids[a:b], samples[a:b], least)}
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.float64()))], names)

        held: pa.Table | None = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([held, rows]) if held is not None else rows
            keys = np.column_stack([rows[c].to_numpy() for c in ("band", "low", "high")])
            cuts = np.r_[0, np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1]
            if cuts[-1]:
                yield links(rows.slice(0, cuts[-1]), cuts)
            held = rows.slice(cuts[-1])  # its group may go on
        if held is not None:
            yield links(held, np.array([0, held.num_rows]))

    return linked


def linked_fingerprints(prints: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs (``doc_id``, ``like_id``, ``likeness``) of documents that share a band of samples and are ``least`` alike.

    All different fingerprints of a band are compared, except those that other
    pairs of the band already join, so a group of copies gives about a pair for
    each copy, not for each two.  Equal fingerprints are compared once, as the
    smallest id.  Bands over ``BLOCK`` fingerprints are compared in pairs of blocks.
    """
    run = scratch_folder(prints.sparkSession, "alike")
    prints = prints.select("doc_id", F.unhex("fingerprint").alias("samples"))
    kept = materialize(prints.groupBy("samples").agg(F.min("doc_id").alias("kept_id")), f"{run}/kept")
    bands = F.transform(F.sequence(F.lit(0), F.lit(SAMPLES // BAND - 1)), lambda k: F.xxhash64(k, F.substring("samples", k * BAND + 1, F.lit(BAND))))
    banded = kept.select("kept_id", F.xxhash64("samples").alias("print"), F.explode(bands).alias("band"))
    # Copies share many bands; of bands with the same members one is enough.
    members = banded.groupBy("band").agg(F.count("*").alias("n"), F.bit_xor("print").alias("mark")).filter("n > 1")
    shared = materialize(members.groupBy("n", "mark").agg(F.min("band").alias("band")), f"{run}/bands")
    met = (
        banded.join(shared.select("band", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")), "band")
        .withColumn("own", F.pmod("print", "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("print", "band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    groups = met.join(kept.withColumn("print", F.xxhash64("samples")), "print").select("band", "low", "high", "kept_id", "samples")
    groups = groups.repartition("band", "low", "high").sortWithinPartitions("band", "low", "high", "kept_id")
    found = groups.mapInArrow(_link_groups(least), "doc_id long, like_id long, likeness double").distinct()
    copies = prints.join(kept, "samples").filter("doc_id != kept_id").select("doc_id", F.col("kept_id").alias("like_id"), F.lit(1.0).alias("likeness"))
    return found.unionByName(copies)


def with_alike(report: DataFrame) -> DataFrame:
    """``report`` and ``alike_id``, the smallest id that links between alike fingerprints reach."""
    run = scratch_folder(report.sparkSession, "fingerprints")
    report = materialize(report, f"{run}/report")
    links = materialize(linked_fingerprints(report).select(F.col("doc_id").alias("src"), F.col("like_id").alias("dst")), f"{run}/links")
    groups = connected_components(links.select(F.explode(F.array("src", "dst")).alias("node")), links, [])
    groups = materialize(groups.select(F.col("node").alias("doc_id"), F.col("label")), f"{run}/groups")
    return report.join(groups, "doc_id", "left").withColumn("alike_id", F.coalesce("label", "doc_id")).drop("label")


def _with_following(docs: DataFrame) -> DataFrame:
    """``docs`` dealt so that each partition holds runs of the id order, each closed by the row after it.

    The runs begin at ids drawn from the data, one for each shuffle partition.
    The row that begins a run also goes to the end of the run before; the first
    row of all closes the last run.  Columns ``run`` and ``closes`` tell them apart.
    """
    spark = docs.sparkSession
    runs = int(spark.conf.get("spark.sql.shuffle.partitions"))
    drawn = sorted(r[0] for r in sampled_ids(docs, 16 * runs, seed=5).collect())
    first = docs.agg(F.min("doc_id")).first()[0]
    cuts = sorted({first, *drawn[8::16]}) if first is not None else [0]
    run = F.size(F.filter(F.lit(cuts), lambda cut: cut <= F.col("doc_id"))) - 1
    own = F.struct(run.alias("run"), F.lit(False).alias("closes"))
    before = F.struct(F.pmod(run - 1, F.lit(len(cuts))).alias("run"), F.lit(True).alias("closes"))
    places = F.when(F.array_contains(F.lit(cuts), F.col("doc_id")), F.array(own, before)).otherwise(F.array(own))
    rows = docs.filter("doc_id is not null").withColumn("place", F.explode(places)).select("place.run", "place.closes", "doc_id", "text")
    return rows.repartition(runs, "run").sortWithinPartitions("run", "closes", "doc_id", "text")


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: pa.Table | None = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]) if held is not None else rows
        ids, closes, texts = rows["doc_id"].to_pylist(), rows["closes"].to_pylist(), [x or "" for x in rows["text"].to_pylist()]
        at = 0
        while at < len(texts) - 1:
            end, size = at, 0
            while end < len(texts) - 1 and (end == at or size + len(texts[end]) <= CHARS_AT_ONCE):
                size += len(texts[end])
                end += 1
            # One row more than is reported: the last one's successor.
            own, edited, forms = fingerprints_with_edits(texts[at : end + 1], texts[at + 1 : end + 1] + [""])
            use = [k for k in range(end - at) if not closes[at + k]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([ids[at + k] for k in use], pa.int64()),
                    pa.array([len(texts[at + k]) for k in use], pa.int64()),
                    pa.array([hashlib.sha256(forms[k].encode()).hexdigest() for k in use], pa.string()),
                    _hex(own[use]),
                    _hex(edited[use]),
                    pa.array((own[use] == edited[use]).mean(axis=1)),
                    pa.array((own[use] == own[np.array(use, int) + 1]).mean(axis=1)),
                ],
                ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )
            at = end
        held = rows.slice(rows.num_rows - 1)


def edit_report(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint beside that of an edited text and of the next document.

    The edited text ends in the beginning of the next document by id; after the
    last comes the first.  A null text counts as empty.  Rows that repeat an id
    follow each other by text.  Rows without an id have no place in the order
    and are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    row = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return _with_following(docs).mapInArrow(_report, row)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, and which documents are alike."""
    return with_alike(edit_report(spark.read.parquet(f"{data_dir}/documents.parquet")))
