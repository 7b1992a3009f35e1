"""Held-out accuracy of the classifiers and exactness of the field's messages."""

from __future__ import annotations

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from cityzones.llm import quality, toxicity


def test_marginals_equal_summing_over_all_taggings():
    rng = np.random.default_rng(1)
    starts, n = np.array([0, 1, 5, 7]), 13
    unary, step = rng.normal(size=n), rng.normal(size=(2, 2))
    chance, moves = toxicity.marginals(unary, starts, step)
    total = np.zeros((2, 2))
    for a, b in zip(starts, [*starts[1:], n], strict=True):
        weight, on, pairs = 0.0, np.zeros(b - a), np.zeros((2, 2))
        for tags in itertools.product((0, 1), repeat=int(b - a)):
            w = np.exp(sum(unary[a + k] * t for k, t in enumerate(tags)) + sum(step[x, y] for x, y in zip(tags, tags[1:], strict=False)))
            weight += w
            on += w * np.array(tags)
            for x, y in zip(tags, tags[1:], strict=False):
                pairs[x, y] += w
        np.testing.assert_allclose(chance[a:b], on / weight)
        total += pairs / weight
    np.testing.assert_allclose(moves, total)


def made_up_texts(n: int):
    """Made-up documents: some hold invented insults, some are shouted; others are plain."""
    draw = random.Random(5)
    plain = [f"{a}{b}" for a in ("ba", "ko", "mi", "tu", "le") for b in ("ra", "no", "shi", "ve", "dol", "pag")]
    rows = []
    for k in range(n):
        words = [draw.choice(plain) for _ in range(draw.randrange(20, 80))]
        toxic, bad = k % 4 == 0, k % 5 == 0
        for _ in range(3 * toxic):
            words.insert(draw.randrange(len(words)), "grobnik" + draw.choice(plain))
        text = " ".join(w.upper() + "!!" if bad else w for w in words)
        rows.append((k, text, int(not bad), int(toxic)))
    return rows


def test_models_tell_unseen_texts_apart(spark):
    rows = made_up_texts(1200)
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    known = docs.filter("doc_id % 3 > 0").drop("text")
    bad_words = toxicity.fit_toxicity(docs, known)
    scored = toxicity.score_toxicity(docs, bad_words).join(docs, "doc_id").filter("doc_id % 3 = 0")
    right, spans = scored.agg(F.avg(((F.col("score") >= 0.5) == (F.col("toxic") == 1)).cast("int")), F.avg((F.size("spans") == 3 * F.col("toxic")).cast("int"))).first()
    assert right > 0.97 and spans > 0.9
    word = scored.filter("toxic = 1").selectExpr("substring(text, spans[0].start + 1, spans[0].end - spans[0].start) as w").first()[0]
    assert word.lower().startswith("grobnik")
    rated = quality.score_quality(docs, quality.fit_quality(docs, known), "text_score").filter("doc_id % 3 = 0")
    assert rated.agg(F.avg(((F.col("text_score") >= 0.5) == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.97


def test_class_prior_of_a_known_mixture():
    rng = np.random.default_rng(2)
    add = np.ones((4000, 1))
    for share in (0.3, 0.7, 0.9):
        n = round(4000 * share)
        good, mixed = rng.normal(2, 1, (4000, 1)), np.vstack([rng.normal(2, 1, (n, 1)), rng.normal(-2, 1, (4000 - n, 1))])
        assert abs(quality.class_prior(np.hstack([good, add]), np.hstack([rng.permutation(mixed), add])) - share) < 0.03


def test_odd_rows_have_scores(spark):
    odd = spark.createDataFrame([(None, None, 1), (1, "", 2), (1, "", 2), (2, "a " * 50_000, 3), (3, "é\n", 4)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for model_docs in (odd, odd.limit(0)):
        rated = quality.score_quality(model_docs, quality.fit_quality(model_docs, labels))
        tagged = toxicity.score_toxicity(model_docs, toxicity.fit_toxicity(model_docs, labels))
        assert rated.count() == tagged.count() == model_docs.count()
        assert tagged.filter("score is null or score >= 0.5").count() == rated.filter("quality_score is null").count() == 0
    assert quality.good_documents(odd, labels).columns == odd.columns
