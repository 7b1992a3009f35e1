"""Collocations against a plain count of all phrases, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from cityzones.llm.collocations import collocations, document_collocations


def plain_collocations(rows, least=10, top=2000) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            found.update(tuple(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        total = sum(n for p, n in found.items() if len(p) == 1)
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in candidates.items():
            score, _, l, r = min((1_000_000 * a * a // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
            if not any(100 * n >= 50 * a for q, n in candidates.items() if len(q) > len(p) and p in (q[:2], q[1:])):
                kept.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, total, -score) for rank, (score, a, p, l, r) in enumerate(sorted(kept)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("top", [2000, 7])
def test_equals_a_count_of_all_phrases(spark, top):
    # Made-up texts: frequent words, runs of one word, fixed phrases, marks and white space of all kinds.
    draw = random.Random(6)
    vocabulary = [*"abcdefgh", "new york", "New York City", "x x x x", "Été", "été", " ", "word\x1c"]
    gaps = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", " ! "]
    rows = [(draw.choice(["en", "en", "en", "fr", None, "und"]), "".join(draw.choice(vocabulary) + draw.choice(gaps) for _ in range(draw.choice([1, 5, 300])))) for _ in range(60)]
    rows += [("en", None), ("en", ""), ("de", None), ("fr", " . ,, \n")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, w1 string, n int").repartition(4)
    got = collocations(docs, top=top)
    expected = plain_collocations(rows, top=top)
    assert len(expected) >= 20
    assert sorted(tuple(r) for r in got.collect()) == expected
    assert collocations(docs.filter("n = 0")).count() == 0


def test_counts_beyond_64_bits_stay_exact(spark):
    # Made up: one text so often that a million times its squared count needs more than 64 bits.
    docs = spark.range(4_000_000).selectExpr("'en' as lang", "'ab cd' as text")
    row = collocations(docs).collect()
    assert [tuple(r) for r in row] == [("en", 1, "ab cd", 4_000_000, 4_000_000, 4_000_000, 8_000_000, 1_000_000)]


def test_report_equals_a_count_of_all_documents(spark, data_root):
    rows = [(r.lang, r.text) for r in spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet")).collect()]
    got = document_collocations(spark, str(data_root / "sf0.01"))
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in got.collect()) == plain_collocations(rows)
