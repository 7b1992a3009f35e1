"""Hard negatives against a plain search over all rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cityzones.llm import vectors
from cityzones.llm.hard_negatives import embedding_hard_negatives, hard_negatives, strassen


def plain_negatives(rows, is_anchor, k=5) -> list[tuple]:
    """Scans all rows for each anchor, and again for each of its positives."""
    sound = {}
    for i, vector, label in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            sound[i] = ([math.floor(256 * x) for x in vector], label)
    found = []
    for anchor, (a, label) in sound.items():
        if is_anchor(anchor):
            scores = sorted((-sum(x * y for x, y in zip(a, b, strict=False)), i) for i, (b, _) in sound.items() if i != anchor)
            for p, positive in [x for x in scores if sound[x[1]][1] == label][:k]:
                inside = [(n, i) for n, i in scores if sound[i][1] != label and 80 * -p <= 100 * -n <= 100 * -p][:k]
                found += [(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(inside, 1)]
    return sorted(found)


@pytest.mark.parametrize("shape", [(1, 1, 1), (70, 64, 131), (33, 200, 40), (65, 65, 65)])
@pytest.mark.parametrize("size", [200, 1 << 29])
def test_strassen_is_exact(shape, size):
    draw = np.random.default_rng(1)
    m, d, n = shape
    a, b = draw.integers(-size, size, (m, d)), draw.integers(-size, size, (d, n))
    assert (strassen(a, b) == a @ b).all()


def test_equals_a_scan_of_all_rows(spark, monkeypatch):
    # Made-up vectors: many equal ones, a hot label, short ones, and rows that take no part.
    monkeypatch.setattr(vectors, "LEAST_CANDIDATES", 40)
    monkeypatch.setattr(vectors, "MOST_QUERIES", 7)
    draw = random.Random(2)
    few = [[draw.uniform(-1, 1) for _ in range(draw.choice([3, 5]))] for _ in range(12)]
    rows = [(k, draw.choice(few) if k % 3 else [draw.uniform(0, 1) for _ in range(5)], draw.choice([1, 1, 1, 2, 3])) for k in range(300)]
    rows += [(300, None, 1), (301, [1.0, None], 1), (302, [float("nan")], 1), (303, [float("inf")], 1), (304, [1.0], None), (305, [], 9), (306, [0.5], 8)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, parts string").repartition(4)
    got = hard_negatives(table, F.col("vec_id") % 9 == 0)
    expected = plain_negatives(rows, lambda i: i % 9 == 0)
    assert len(expected) > 300
    assert sorted(tuple(r) for r in got.collect()) == expected
    assert hard_negatives(table.filter("vec_id < 0"), F.col("vec_id") % 9 == 0).count() == 0
    assert sorted(tuple(r) for r in hard_negatives(table.union(table), F.col("vec_id") % 9 == 0).collect()) == expected


def test_report_equals_a_scan_of_all_embeddings(spark, data_root):
    rows = spark.read.parquet(str(data_root / "sf0.01" / "embeddings.parquet")).collect()
    rows = [(r.vec_id, r.embedding, (r.label + 1) % 10 if r.label is not None and r.vec_id % 7 == 0 else r.label) for r in rows]
    got = embedding_hard_negatives(spark, str(data_root / "sf0.01"))
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    expected = plain_negatives(rows, lambda i: i % 100 == 0)
    assert expected and sorted(tuple(r) for r in got.collect()) == expected
