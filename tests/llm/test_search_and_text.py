"""Vector search, fingerprints, page texts, mixing and pieces on made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cityzones.llm.edit_fingerprints import edit_report, fingerprints, linked_fingerprints, with_alike
from cityzones.llm.impact_search import LEVELS, ImpactIndex, nearest_vectors, search
from cityzones.llm.main_text import extract_main_text, main_text, minimum_cut
from cityzones.llm.mixing import mix_sources, poisson_steps
from cityzones.llm.pieces import decode_texts, encode_texts


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(k, [float(x) for x in v]) for k, v in enumerate(rng.normal(size=(400, 8)).astype(np.float32))]
    vectors += [(1000 + k, vectors[k % 3][1]) for k in range(9)]  # ties
    odd = [(2000, None), (2001, [1.0, None]), (2002, [float("nan")]), (2003, [float("inf")] * 8), (None, [1.0] * 8), (2004, [2.0]), (2004, [2.0]), (2010, [])]
    table = spark.createDataFrame([(i, v, 1) for i, v in vectors + odd], "vec_id long, embedding array<float>, rank int")
    whole = {i: np.floor(256 * np.array(v + [0.0] * (8 - len(v)))).astype(int) for i, v in [*vectors, odd[5], odd[7]]}
    expected = []
    for q in (i for i in whole if i % 10 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(tuple(r) for r in nearest_vectors(table, F.col("vec_id") % 10 == 0).collect()) == sorted(expected)
    assert nearest_vectors(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert nearest_vectors(table.filter("vec_id = 0"), F.col("vec_id") == 0).count() == 0


def test_search_over_several_blocks_stops_early_and_equals_brute_force():
    rng = np.random.default_rng(4)
    vectors = np.floor(32 * rng.normal(size=(9500, 64))).astype(np.int64)
    vectors[9000:9200] = vectors[:200]  # ties across blocks
    ids = rng.permutation(20_000)[:9500]
    own = ids[:700]
    scores = vectors[:700] @ vectors.T
    found = list(search(vectors, ids, vectors[:700], own, 5))
    assert [q for q, _, _ in found] == list(range(700))
    for q, best, score in found:
        order = [j for j in np.lexsort((ids, -scores[q]))[:6] if ids[j] != own[q]][:5]
        assert (best.tolist(), score.tolist()) == (ids[order].tolist(), scores[q][order].tolist())
    least = np.array([s[-1] for _, _, s in found])
    members, levels = ImpactIndex(vectors[4000:8000]).possible(vectors[:700], least)
    assert levels < LEVELS and members.mean() < 0.2
    assert members[scores[:, 4000:8000].T >= least].all()


def test_edit_report_follows_the_id_order(spark):
    draw = random.Random(6)
    rows = [(k * k - 50, "".join(draw.choice("abcdé 🙂\n") for _ in range(draw.choice([0, 1, 5, 400, 3000])))) for k in range(150)] + [(10**12, None)]
    got = {r.doc_id: r for r in edit_report(spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, run int").repartition(6)).collect()}
    rows = sorted((i, t or "") for i, t in rows)
    assert sorted(got) == sorted({i for i, _ in rows})
    unique = [i for i, _ in rows if sum(i == j for j, _ in rows) == 1]
    for (i, text), (j, after) in zip(rows, rows[1:] + rows[:1], strict=True):
        if i in unique and j in unique:
            edited = text[: len(text) - len(text) // 4] + after[: len(text) // 4]
            assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
            assert got[i].fingerprint == fingerprints([text])[0].tobytes().hex()
            assert got[i].edited_fingerprint == fingerprints([edited])[0].tobytes().hex()
            if len(text) > 300 and len(after) > 100:
                assert got[i].near_edited > 0.5 > got[i].near_next


def test_fingerprints_link_edited_copies(spark):
    draw = random.Random(7)
    base = ["".join(draw.choice("abcdefgh ") for _ in range(2000)) for _ in range(20)]
    rows = [(k, t[:1500] + "zz" + t[1500:] if k >= 20 else t) for k, t in enumerate(base * 2)]
    pairs = linked_fingerprints(edit_report(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "fingerprint"))
    assert {(r.doc_id, r.like_id) for r in pairs.collect()} == {(k + 20, k) for k in range(20)}


def test_fingerprints_link_beside_smaller_unlike_ones(spark):
    # Made-up fingerprints: 2 and 3 are alike; each band they share also holds 0 or 1, which are unlike them.
    a = bytes(range(128))
    rows = [(0, a[:40] + bytes([200]) * 88), (1, bytes([201]) * 40 + a[40:80] + bytes([201]) * 48), (2, a[:80] + bytes([202]) * 48), (3, a[:80] + bytes([203]) * 48), (4, a[:80] + bytes([203]) * 48)]
    prints = spark.createDataFrame([(k, x.hex()) for k, x in rows], "doc_id long, fingerprint string")
    assert {(r.doc_id, r.like_id, r.likeness) for r in linked_fingerprints(prints).collect()} == {(3, 2, 0.625), (4, 3, 1.0)}
    draw = random.Random(3)
    text = "".join(draw.choice("abcdefgh ") for _ in range(2000))
    docs = [(5, text), (6, text[:1500] + "zz" + text[1500:]), (7, text[::-1]), (8, text)]
    got = with_alike(edit_report(spark.createDataFrame(docs, "doc_id long, text string")))
    assert {r.doc_id: r.alike_id for r in got.collect()} == {5: 5, 6: 5, 7: 7, 8: 5}


def test_minimum_cut_is_the_cheapest_labelling():
    draw = random.Random(8)
    for _ in range(200):
        n = draw.randrange(1, 8)
        pull = [draw.uniform(-2, 2) for _ in range(n)]
        edges = [(a, b, draw.random() * 2) for a in range(n) for b in range(a) if draw.random() < 0.5]

        def cost(sides, pull=pull, edges=edges):
            return sum(abs(p) for p, s in zip(pull, sides, strict=True) if (p > 0) != bool(s)) + sum(c for a, b, c in edges if bool(sides[a]) != bool(sides[b]))

        assert cost(minimum_cut(pull, edges)) == pytest.approx(min(cost(s) for s in itertools.product((0, 1), repeat=n)))


def test_main_text_without_surroundings(spark):
    # Made-up pages.
    page = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header><a href=/>Site</a></header>
      <div id="cookie-notice">We use cookies.</div><article><h1>Head &amp;
      line</h1><p>First <b>bo</b>ld&#33;<br>more<p>Second.<script>var a="</p>";</script><aside>See also this.</aside></article>
      <section class="comments"><article><p>Nice text, thank you!</p></article></section><form>Mail <input></form><footer>&copy; us</footer>"""
    rows = [(1, "u", page, "x"), (1, "u", page, "x"), (2, None, None, "x"), (3, "v", "", "x"), (4, "w", "<nav>Home</nav>", "x"), (None, "n", "<p", "x")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    texts = {r.page_id: r.text for r in got}
    assert len(got) == len(rows) and texts[1] == "Head & line\nFirst bold! more\nSecond." and texts[2] == texts[3] == texts[4] == ""
    assert all(r.n_chars == len(r.text) for r in got)
    assert main_text("<div class='main-col'><p>Plain words, no article element.</p></div><div class=sidebar>Links</div>", np.zeros(6)) == "Plain words, no article element."


def test_text_outweighs_misleading_class_names():
    # Made-up page: an article built from "widgets", and a real advertisement beside it.
    words = "The council met on Monday, and after a long debate it agreed to repair the old bridge before winter. "
    parts = "".join(f'<div class="elementor-widget"><p>{words * 15}Part {k}.</p></div>' for k in range(3))
    weights = np.array([0.8, -4.0, 0.0, 0.0, 0.5, -2.0])  # long unlinked text
    for element in ("article", "div"):
        page = f"<nav><p>{words}</p></nav><{element}>{parts}</{element}><div class='ad'><a href=x>Buy now</a></div><footer>{words}</footer>"
        assert main_text(page, weights).split("\n") == [f"{words * 15}Part {k}." for k in range(3)]


@pytest.mark.parametrize("size", [1, 40])
def test_adverts_within_an_article_go(size):
    # Made-up page: a short or long advertisement between two paragraphs.
    words = "The council met on Monday, and after a long debate it agreed to repair the old bridge before winter. "
    page = f"<article><p>{words * 9}</p><div class='ad-slot'><p>{'Buy now, this offer will not last. ' * size}</p></div><p>{words * 9}</p></article>"
    assert main_text(page, np.array([0.8, -4.0, 0.0, 0.0, 0.5, -2.0])) == "\n".join([(words * 9).strip()] * 2)


def test_mix_reaches_the_shares_and_keeps_columns(spark):
    # Made-up sources: one holds nine tenths of the text.
    docs = spark.range(20_000).selectExpr("id as doc_id", "repeat('x', 10) as text", "if(id % 10 = 0, 'small', 'large') as source", "id as copy", "1 as rate")
    mixed = mix_sources(docs, {"small": 1.0, "large": 1.0})
    assert mixed.schema == docs.schema
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert all(abs(n - 10_000) < 500 for n in counts.values())
    repeats = mixed.filter("source = 'small'").groupBy("doc_id").count().agg(F.var_samp("count"), F.count("*")).first()
    assert abs(repeats[1] - 2000 * (1 - np.exp(-5))) < 40 and 3.5 < repeats[0] < 6
    assert sorted(r.doc_id for r in mixed.collect()) == sorted(r.doc_id for r in mix_sources(docs.repartition(7), {"small": 1.0, "large": 1.0}).collect())
    assert mix_sources(docs, {"small": 1.0}).filter("source = 'large'").count() == 0
    assert mix_sources(docs.limit(0)).count() == 0
    with pytest.raises(Exception, match="lower its weight"):
        poisson_steps(spark.createDataFrame([("small", 5e9)], "source string, rate double")).collect()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder with the model file")
def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    draw = random.Random(9)
    texts = ["", None, " a  b ", "a\n\tb", "① é \x00 日本🙂", "\n\n  \n a", "   ", "internationalization" * 60, "<0x0A> <s> <unk>", "a" * 3000]
    texts += ["".join(draw.choice("abcdeinrst  \n.é") for _ in range(draw.randrange(80))) for _ in range(500)]
    rows = spark.createDataFrame([(k % 7, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, decoded string")
    got = decode_texts(encode_texts(rows, path), path).collect()
    assert len(got) == len(texts)
    for r in got:
        assert r.piece_ids == library.encode(r.text or "") and r.decoded == (r.text or "")
