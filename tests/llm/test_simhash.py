"""SimHash components against a comparison of all pairs, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from cityzones.llm.simhash import crowded_keys, document_simhashes, fingerprint, fingerprint_links, keyed, simhash_components


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 4]) for k in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    codes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(c >> b & 1 for c in codes) > len(codes))


def components(codes: list[int]) -> dict[int, int]:
    """Each fingerprint's smallest linked position, by all pairs."""
    label = list(range(len(codes)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(codes):
            for j, b in enumerate(codes):
                if label[j] > label[i] and (a ^ b).bit_count() <= 4:
                    label[j], changed = label[i], True
    return dict(enumerate(label))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts: long ones with one changed word, copies, and odd rows."""
    draw = random.Random(8)
    base = [[f"w{draw.randrange(500)}" for _ in range(draw.choice([2, 5, 30, 400, 900]))] for _ in range(40)]
    rows: list[tuple[int | None, str | None]] = []
    for k in range(200):
        words = list(draw.choice(base))
        if k % 3:
            words[draw.randrange(len(words))] = draw.choice(["Été", "NEW", "\x1c"])
        rows.append((900 - k, draw.choice([" ", " \n ", "\t"]).join(words)))
    return [*rows, (3, None), (2, ""), (1, " \v"), (4, "one"), (5, "ONE"), (6, "a B c"), (7, "same " * 70000)]


@pytest.mark.parametrize("crowd", [8192, 3])
def test_components_equal_all_pairs(spark, texts, crowd):
    rows = sorted(texts)
    codes = [plain_fingerprint(t) for _, t in rows]
    label = components(codes)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, fingerprint string, label int").repartition(5)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_components(docs, crowd).collect()}
    assert got == {i: (f"{codes[k]:016x}", rows[label[k]][0]) for k, (i, _) in enumerate(rows)}
    assert len(set(codes)) > len({codes[k] for k in label.values()}) > 20


@pytest.mark.parametrize("crowd", [8192, 20])
def test_links_reach_every_near_fingerprint(spark, crowd):
    # Made-up fingerprints: random ones, each with neighbours that differ in 1 to 6 bits, and a large group around one.
    draw = random.Random(3)
    codes = {draw.getrandbits(64) for _ in range(60)}
    for code in list(codes):
        for n in range(1, 7):
            codes.add(code ^ sum(1 << b for b in draw.sample(range(64), n)))
    codes |= {5 ^ sum(1 << b for b in draw.sample(range(64), draw.choice([1, 2, 3, 8]))) for _ in range(300)}
    codes = sorted(codes)
    signed = [int(x) for x in np.array(codes, np.uint64).view(np.int64)]
    links = fingerprint_links(spark.createDataFrame([(x,) for x in signed], "fingerprint long").repartition(3), crowd).collect()
    assert all(((r.src ^ r.dst) & (1 << 64) - 1).bit_count() <= 4 for r in links)
    root = {x: x for x in signed}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for r in links:
        root[find(r.src)] = find(r.dst)
    label = components(codes)
    groups: dict[int, set[int]] = {}
    for k, x in enumerate(signed):
        groups.setdefault(label[k], set()).add(find(x))
    assert all(len(g) == 1 for g in groups.values())
    assert len({next(iter(g)) for g in groups.values()}) == len(groups)


@pytest.mark.parametrize(("parts", "rows"), [(3, 15), (13, 64)])
def test_near_fingerprints_share_one_of_a_few_keys(spark, parts, rows):
    # Made-up fingerprints, each with a neighbour that differs in up to four bits.
    draw = random.Random(5)
    pairs = [(a, a ^ sum(1 << b for b in draw.sample(range(64), k % 5))) for k in range(300) for a in [draw.getrandbits(64)]]
    signed = [tuple(int(x) for x in np.array(p, np.uint64).view(np.int64)) for p in pairs]
    codes = sorted({x for p in signed for x in p})
    keys: dict[int, set[tuple[int, int]]] = {}
    found = keyed(spark.createDataFrame([(x,) for x in codes], "fingerprint long"), parts).collect()
    for r in found:
        keys.setdefault(r.fingerprint, set()).add((r.covered, r.fingerprint & r.covered))
    assert len(found) == rows * len(codes)
    assert all(keys[a] & keys[b] for a, b in signed)


@pytest.mark.parametrize("parts", [3, 13])
def test_crowded_keys_are_those_that_many_fingerprints_share(spark, parts):
    # Made-up fingerprints: random ones, and groups that share their first 26 bits or only their first 13.
    draw = random.Random(6)
    codes = {draw.getrandbits(63) for _ in range(200)}
    codes |= {draw.getrandbits(37) << 26 | 77 for _ in range(30)} | {draw.getrandbits(50) << 13 | 5 for _ in range(40)}
    rows = spark.createDataFrame([(x,) for x in codes], "fingerprint long")
    sizes = Counter((r.covered, r.fingerprint & r.covered) for r in keyed(rows, parts).collect())
    for crowd in (1, 20, 30):
        found = [r.key for r in crowded_keys(rows, parts, crowd).collect()]
        assert len(found) == len(set(found)) == sum(n > crowd for n in sizes.values())
    assert max(sizes.values()) == 30


def test_only_crowds_are_kept_spread_over_tasks(spark):
    rows = spark.createDataFrame([(1 << k,) for k in range(40)], "fingerprint long")
    plans = [fingerprint_links(rows, crowd)._jdf.queryExecution().executedPlan().toString() for crowd in (40, 3)]
    assert [plan.count("REPARTITION_BY_NUM") for plan in plans] == [0, 3]


def test_rows_without_an_id_and_empty_tables(spark):
    rows = [(None, "a b"), (9, "A b"), (9, "c"), (None, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.fingerprint, r.doc_id or 0, r.component_id or 0) for r in simhash_components(docs).collect())
    code = {t: f"{fingerprint(t):016x}" for t in "a b,c,d".split(",")}
    assert got == sorted([(code["a b"], 0, 9), (code["a b"], 9, 9), (code["c"], 9, 9), (code["d"], 0, 0)])
    assert simhash_components(docs.filter("doc_id = 0")).count() == 0


def test_report_holds_every_document(spark, data_root):
    found = document_simhashes(spark, str(data_root / "sf0.001"))
    assert found.columns == ["doc_id", "fingerprint", "component_id"]
    texts = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet")).collect()
    assert {r.doc_id: r.fingerprint for r in found.collect()} == {r.doc_id: f"{plain_fingerprint(r.text):016x}" for r in texts}
