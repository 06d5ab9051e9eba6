import hashlib
import re

import numpy as np
import pytest

from ledgerlens.llm import repeats, subtrees


def brute_force(rows):
    seen, want = {}, {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for k in range(len(words) - 12):
            if seen.setdefault(tuple(words[k:k + 13]), i) < i:
                gone[k:k + 13] = [True] * 13
        kept = " ".join(w for w, g in zip(words, gone, strict=True) if not g)
        want[i] = (len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest())
    return want


@pytest.mark.parametrize("subtree", [2_000_000, 20])
def test_passages_match_brute_force(spark, docs, rows, subtree, monkeypatch):
    monkeypatch.setattr(subtrees, "SUBTREE", subtree)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in subtrees.remove_repeated_words(docs).collect()}
    want = brute_force(rows)
    assert got == want
    assert sum(n for _, n, _ in want.values()) > 400


def test_prefix_groups_are_small_and_complete(monkeypatch):
    monkeypatch.setattr(subtrees, "SUBTREE", 50)
    pick = np.random.default_rng(2)
    words = np.concatenate([pick.integers(0, 3, 4000), np.zeros(200, np.int64)]).astype(np.uint64)
    starts = np.arange(len(words) - subtrees.WINDOW + 1)
    groups = list(subtrees.prefix_groups(words, starts))
    assert sorted(np.concatenate([g for g, _ in groups]).tolist()) == starts.tolist()
    for members, depth in groups:
        assert len(members) <= 50 or depth == subtrees.WINDOW
        assert len({tuple(words[s:s + depth]) for s in members.tolist()}) == 1


def test_odd_rows(spark, repeated, no_docs):
    assert subtrees.remove_repeated_words(no_docs).count() == 0
    assert subtrees.remove_repeated_words(repeated).count() == repeated.count()


def test_many_tiny_texts_in_one_batch(spark):
    # Made-up texts: far more than a 16-bit number can tell apart, 40 of which share a passage.
    passage = " ".join(f"word{k}" for k in range(20))
    docs = spark.range(70_040).selectExpr("id as doc_id", f"if(id < 70000, 'tiny', '{passage}') as text").coalesce(1)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100000")
    try:
        assert subtrees.remove_repeated_words(docs).where("n_removed = 20").count() == 39
        assert repeats.remove_repeats(docs).where("n_removed > 100").count() == 39
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
