"""The text jobs as a whole, from the tables of a folder to their reports."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import duckdb
import pytest

from cityzones.llm.quality import quality_report
from cityzones.llm.substring_dedup import passage_report
from cityzones.llm.toxicity import toxicity_report


@pytest.mark.parametrize(("report", "label", "parts", "out"), [(toxicity_report, "toxic", 5, 0), (quality_report, "quality", 3, 1)])
def test_scores_never_use_held_out_labels(spark, data_root, tmp_path, report, label, parts, out):
    folder = data_root / "sf0.01"
    labels = dict(duckdb.read_parquet(str(folder / "labels.parquet")).project(f"doc_id, {label}").fetchall())
    held_out = {i: zlib.crc32(str(i).encode()) % parts == out for (i,) in duckdb.read_parquet(str(folder / "documents.parquet")).project("doc_id").fetchall()}
    got = report(spark, str(folder)).collect()
    assert {r.doc_id: r.held_out for r in got} == held_out and len(got) == len(held_out)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in got)
    unseen = [r.predicted == labels[r.doc_id] for r in got if r.held_out and labels.get(r.doc_id) is not None]
    assert sum(unseen) > 0.9 * len(unseen) > 0
    # Made wrong for the test: the labels of all held-out documents.  No score may change.
    wrong = f"CASE WHEN doc_id IN ({', '.join(str(i) for i, h in held_out.items() if h)}) THEN 1 - {label} ELSE {label} END AS {label}"
    duckdb.read_parquet(str(folder / "labels.parquet")).project(f"* REPLACE ({wrong})").write_parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(folder / "documents.parquet")
    again = {r.doc_id: r.score for r in report(spark, str(tmp_path)).collect()}
    assert again == pytest.approx({r.doc_id: r.score for r in got})


def test_passages_go_from_all_but_their_first_document(spark, data_root):
    folder = data_root / "sf0.01"
    texts = duckdb.read_parquet(str(folder / "documents.parquet")).project("doc_id, text").order("doc_id").fetchall()
    first, expected = {}, {}
    for doc_id, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        repeated = set()
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k : k + 13]), doc_id) < doc_id:
                repeated.update(range(k, k + 13))
        kept = " ".join(w for k, w in enumerate(words) if k not in repeated)
        expected[doc_id] = (len(words), len(repeated), hashlib.sha256(kept.encode()).hexdigest())
    assert any(removed for _, removed, _ in expected.values())
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in passage_report(spark, str(folder)).collect()} == expected


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder with the model file")
def test_pipeline_keeps_good_documents_once(spark, data_root):
    import corpus_pipeline

    folder = data_root / "sf0.01"
    rows = corpus_pipeline.run(spark, str(folder)).select("doc_id", "piece_ids").collect()
    kept = {r.doc_id for r in rows}
    texts = dict(duckdb.read_parquet(str(folder / "documents.parquet")).project("doc_id, text").fetchall())
    quality = dict(duckdb.read_parquet(str(folder / "labels.parquet")).project("doc_id, quality").fetchall())
    assert kept <= set(texts) and all(r.piece_ids for r in rows)
    assert len({texts[i] for i in kept}) == len(kept)
    rated = [quality[i] for i in kept if quality.get(i) is not None]
    bad_before, bad_after = (sum(q == 0 for q in qs) / len(qs) for qs in (list(quality.values()), rated))
    assert bad_after < bad_before / 2
    assert sum(rated) > 0.5 * sum(q == 1 for q in quality.values())
