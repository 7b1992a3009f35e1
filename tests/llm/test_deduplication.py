"""Near duplicates, repeated passages and repeated lines against brute force on made-up texts."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from cityzones.llm import ngram_join
from cityzones.llm.line_dedup import drop_boilerplate
from cityzones.llm.ngram_join import near_duplicates, one_of_each
from cityzones.llm.substring_dedup import drop_repeated_passages

ROW = "doc_id long, text string, text_ string, kept_id int, code string"


def word_list(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts: copies with edits, shared passages, runs of one word, and odd rows."""
    draw = random.Random(4)
    vocabulary = [f"w{k}" for k in range(300)] + ["Été", "x y", "THE", "the"]
    base = [[draw.choice(vocabulary) for _ in range(draw.choice([3, 6, 20, 60, 200]))] for _ in range(60)]
    rows: list[tuple[int | None, str | None]] = []
    for k in range(240):
        words = list(draw.choice(base))
        for _ in range(draw.choice([0, 0, 1, 2, 5])):
            words[draw.randrange(len(words))] = draw.choice(vocabulary)
        if k % 7 == 0:
            words += draw.choice(base)[:30] + ["again"] * 20
        rows.append((1000 - k, draw.choice([" ", "  ", "\n", "\t"]).join(words)))
    return [*rows, (1, None), (2, ""), (3, " \n "), (4, "one"), (5, "ONE"), (6, "one two"), (7, "same " * 9000), (8, "same " * 9000)]


def frame(spark, rows):
    """The rows with more columns, some named like those that the operations use."""
    return spark.createDataFrame([(*r, "x", 1, None) for r in rows], ROW).repartition(5)


@pytest.mark.parametrize("block", [2048, 5])
def test_components_equal_all_pairs(spark, texts, block, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", block)

    def shingles(text):
        words = word_list(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())

    sets = {i: shingles(t) for i, t in texts}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and 100 * len(a & b) >= 75 * len(a | b):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame(spark, texts)).collect()}
    assert got == {i: (len(sets[i]), find(i)) for i in sets}
    kept = one_of_each(frame(spark, texts))
    assert kept.columns == frame(spark, texts).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in sets if find(i) == i)


def test_repeated_passages_equal_a_scan_in_id_order(spark, texts):
    seen, expected = set(), {}
    for i, text in sorted(texts):
        words = word_list(text)
        windows = [tuple(words[k : k + 13]) for k in range(len(words) - 12)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(13)}
        seen |= set(windows)
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in drop_repeated_passages(frame(spark, texts)).collect()}
    assert got == expected
    assert sum(n for _, n, _ in expected.values()) > 1000


def test_rows_without_an_id_and_repeated_rows(spark):
    # Made-up rows: one text under no id, twice under one id, and under another.
    text = " ".join(f"a{k}" for k in range(40))
    rows = [(None, text), (7, text), (7, text), (9, text), (None, None)]
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicates(frame(spark, rows)).collect()) == [(0, 0), (0, 7), (7, 7), (7, 7), (9, 7)]
    assert sorted((r.doc_id or 0, r.n_removed) for r in drop_repeated_passages(frame(spark, rows)).collect()) == [(0, 0), (0, 0), (7, 0), (7, 0), (9, 40)]


def test_empty_tables(spark):
    none = frame(spark, [(1, "x")]).filter("doc_id = 0")
    assert near_duplicates(none).count() == drop_repeated_passages(none).count() == drop_boilerplate(none, host="code").count() == 0


def test_lines_on_many_pages_of_a_site_go(spark):
    # Made-up sites: a notice on all pages of one, a motto on a few pages of both.
    rows = [("a", k, f"notice\n{'motto' if k < 2 else k}\n\nbody {k}", 0, "z") for k in range(20)]
    rows += [("b", k, f"notice b{k}\nmotto\nbody" if k < 2 else f"own {k}", 0, "z") for k in range(20)]
    rows += [("c", 0, "notice", 0, "z"), ("c", 1, None, 0, "z"), (None, 2, "", 0, "z")]
    docs = spark.createDataFrame(rows, "source string, doc_id long, text string, n_chars long, lines string")
    got = drop_boilerplate(docs, ratio=0.2, least_pages=3)
    assert got.columns == docs.columns
    found = {(r.source, r.doc_id): (r.text, r.n_chars) for r in got.collect()}
    assert len(found) == len(rows)
    for source, k, text, _, _ in rows:
        left = text.replace("notice\n", "") if source == "a" else text
        assert found[source, k] == (left, None if left is None else len(left))


def test_line_counts_see_each_page_once(spark):
    docs = spark.createDataFrame([(k, "s", "x\nx\nx\nx" if k == 0 else f"y{k}") for k in range(10)], "doc_id long, source string, text string")
    assert drop_boilerplate(docs, ratio=0.05, least_pages=2).filter(F.col("text").contains("x")).count() == 1


def test_copies_of_a_page_keep_its_lines(spark):
    # Made-up site: a notice on all pages; one page in 30 equal and 30 edited copies.
    draw = random.Random(5)
    page = [" ".join(draw.choice("abcdefgh") + str(draw.randrange(99)) for _ in range(12)) for _ in range(10)]
    rows = [(k, "s", "\n".join(["notice", *page])) for k in range(30)]
    for k in range(30, 60):
        lines = list(page)
        lines[k % 10] += f" edit{k}"
        rows.append((k, "s", "\n".join(["notice", *lines])))
    rows += [(k, "s", "\n".join(["notice", *(f"own {k} {j} text" for j in range(5))])) for k in range(60, 200)]
    left = one_of_each(drop_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string")))
    texts = {r.doc_id: r.text for r in left.collect()}
    assert texts[0] == "\n".join(page)
    assert sorted(texts) == [0, *range(60, 200)]
    assert not any("notice" in t for t in texts.values())


def test_one_row_of_each_component_stays(spark):
    # Made-up rows: copies, one of them edited, under no id, under one id twice, and under another.
    text = " ".join(f"a{k}" for k in range(60))
    other = " ".join(f"b{k}" for k in range(60))
    rows = [(None, text), (None, text + " more"), (7, text), (7, text), (9, text), (7, other), (None, "alone here"), (None, "alone here")]
    kept = one_of_each(frame(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "alone here"), (7, text), (7, other)]


def test_small_sites_lose_their_notices(spark):
    # Made-up sites: a notice on all four pages of one; two edited copies of one page on the other.
    rows = [(k, "four", f"notice\nown text of page {k}") for k in range(4)]
    rows += [(4 + k, "two", f"first line of the page\nsecond line of the page\nthird line of the page\nedit {k}") for k in range(2)]
    got = {r.doc_id: r.text for r in drop_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert got == {k: text.removeprefix("notice\n") for k, _, text in rows}


def test_lines_over_the_ratio_go_from_every_page(spark):
    # Made-up site: a notice that is most of the text of 400 of 1,000 pages, and a group of edited copies.
    notice = "we use cookies and similar means to learn how this site is read and what else you may like to see here"
    draw = random.Random(9)
    page = [" ".join(f"{draw.choice('abcdefgh')}{draw.randrange(99)}" for _ in range(15)) for _ in range(8)]
    rows = [(k, "s", "\n".join([f"page {k} tells of {k * 7} things and {k * 3} more", *([notice] if k < 400 else [])])) for k in range(900)]
    rows += [(k, "s", "\n".join([*page[: k % 8], f"{page[k % 8]} edit{k}", *page[k % 8 + 1 :]])) for k in range(900, 1000)]
    rows += [(k, "s", notice) for k in (1000, 1001)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")

    # The same by hand: copies count as one page, and equal texts do.
    groups = {k: 900 if k >= 900 else k for k, _, _ in rows} | {1000: 1000, 1001: 1000}
    held: dict[str, set[int]] = {}
    for k, _, text in rows:
        for line in text.split("\n"):
            held.setdefault(line, set()).add(groups[k])
    gone = {line for line, on in held.items() if len(on) >= 5 and len(on) > 0.02 * len(set(groups.values()))}
    assert gone == {notice}
    got = {r.doc_id: r.text for r in drop_boilerplate(docs).collect()}
    assert got == {k: "\n".join(x for x in text.split("\n") if x not in gone) for k, _, text in rows}
