import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import decontaminate, fixity, licenses, lmscore, neardup, packing, repeats, resample, suffixmerge, tokencount, winnow
from ledgerlens.llm.tokenfiles import tokenizer_path
from tokenizers import Tokenizer

LOWER = {i: i + 32 for i in range(65, 91)}


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = {}
    for i, text in rows:
        w = words_of(text)
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = by_id(neardup.near_duplicates(docs))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_pieces_restore_every_document(docs, rows):
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    pieces = {}
    for r in packing.pack_documents(docs).orderBy("start").collect():
        assert r.length & (r.length - 1) == 0 and r.length <= 2048 and len(r.ids) == 4 * r.length
        pieces[r.doc_id] = pieces.get(r.doc_id, b"") + bytes(r.ids)
    assert pieces == {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes() for i, t in rows}


def test_ids_of_every_letter_before_a_mark():
    definition = open(tokenizer_path("word_bpe_49k.json"), encoding="utf-8").read()
    letters = [chr(c) for c in range(0x110000) if chr(c).isalpha() and not 0x3400 <= c < 0xD7A4 and c < 0x20000]
    words = [f"{a}{mark}" for a in letters for mark in (".", ",")] + [f"ab{a}!" for a in letters] + ["BELEDİYESİ.", "İstanbul,"]
    texts = [" ".join(words[k:k + 200]) for k in range(0, len(words), 200)]
    want = Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)
    got = packing.WordEncoder(definition)(texts)
    assert all(ids == np.array(w.ids, "<u4").tobytes() for ids, w in zip(got, want, strict=True))


def test_token_counts_match_the_tokenizer(docs, rows):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    got = by_id(tokencount.count_tokens(docs, tokenizer_path("byte_bpe_50k.json")))
    assert {i: r.n_tokens for i, r in got.items()} == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in rows}


def test_repeat_removal_matches_brute_force(docs, rows):
    seen, want = {}, {}
    for i, text in sorted(rows):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for k in range(len(raw) - 49):
            if seen.setdefault(raw[k:k + 50], i) < i:
                gone[k:k + 50] = b"\1" * 50
        kept = bytes(x for x, g in zip(raw, gone, strict=True) if not g)
        want[i] = (len(raw), sum(gone), sum(map(bool, bytes(gone).split(b"\0"))), hashlib.sha256(kept).hexdigest())
    got = by_id(repeats.remove_repeats(docs))
    assert {i: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for i, r in got.items()} == want
    assert sum(w[1] for w in want.values()) > 1000


def test_merged_runs_are_sorted_with_true_prefixes():
    words = sorted(f"{x:b}".encode() for x in range(300))
    runs = [words[k::5] for k in range(5)]

    def coded(run):
        last = b""
        for w in run:
            yield next((k for k in range(min(len(w), len(last))) if w[k] != last[k]), min(len(w), len(last))), w
            last = w

    heads, merged, last = [iter(r) for r in runs], [], b""
    for run, shared in suffixmerge.merge_runs([coded(r) for r in runs]):
        word = next(heads[run])
        assert word[:shared] == last[:shared] and word[shared:shared + 1] != last[shared:shared + 1]
        merged.append(word)
        last = word
    assert merged == words


def test_fingerprints(docs, rows):
    got, texts = by_id(winnow.fingerprint_documents(docs)), sorted(rows, reverse=True)
    for (i, text), (_, following) in zip(texts, [*texts[1:], texts[0]], strict=True):
        text, following = text or "", following or ""
        third = len(text) // 3
        edited = text[:len(text) - third] + following[:third]
        assert got[i].n_chars == len(text) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[i].near_next <= 1 and (got[i].near_edited > (0.3 if len(text) >= 150 else 0) or len(text) < 5)
    assert got[70].fingerprint == got[71].fingerprint != got[72].fingerprint


def test_shared_words_share_a_mark(spark):
    common = " ".join(f"w{k}" for k in range(winnow.WINDOW + winnow.GRAM_WORDS - 1))
    df = spark.createDataFrame([(f"x y z {common} q", f"{common} r s")], "a string, b string")
    a, b = df.select(winnow.marks(F.col("a")), winnow.marks(F.col("b"))).first()
    assert {m >> winnow.POSITION_BITS for m in a} & {m >> winnow.POSITION_BITS for m in b}


def test_short_texts_and_texts_without_blanks_stay_alike_after_an_edit(spark):
    pick = np.random.default_rng(5)
    joined = "".join(map(chr, pick.integers(0x4E00, 0x5E00, 3000)))  # made-up text without blanks
    words = "one two three four five six seven eight nine ten eleven twelve".split()
    pairs = [(joined, joined[:1000] + "x" + joined[1001:2000] + joined[2005:]), *((" ".join(words), " ".join([*words[:k], "other", *words[k + 1:]])) for k in range(12))]
    likeness = winnow.likeness(winnow.marks(F.col("a")), winnow.marks(F.col("b")))
    assert all(r[0] > 0.5 for r in spark.createDataFrame(pairs, "a string, b string").select(likeness).collect())


def test_language_scores(docs, rows):
    held = lambda i: zlib.crc32(str(i).encode()) % 7 == 2
    counts = Counter(w for i, t in rows if not held(i) for w in [*words_of(t), None])
    n, v = sum(counts.values()), len(counts)
    got = by_id(lmscore.score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2))
    for i, text in rows:
        tokens = [*words_of(text), None]
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), n)
        assert math.isclose(got[i].base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in tokens), rel_tol=1e-9)
        assert got[i].score < 0


def test_rare_strings_count_in_scores_of_a_larger_corpus(spark, rows):
    from ledgerlens.llm import backoff

    texts = [*((i, t or "") for i, t in rows), (1000, "over and over again " * 300_000)]  # made up; six million bytes
    held = lambda i: i % 5 == 0 and i < 1000
    stream = lambda some: lmscore.byte_stream([t.encode() for _, t in some])[0]
    codes = backoff.gram_codes(stream([x for x in texts if not held(x[0])]))
    whole = backoff.Automaton({n: tuple(np.unique(codes & np.uint64((1 << 8 * n) - 1), return_counts=True)) for n in range(1, backoff.ORDER + 1)})
    df = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    got = by_id(lmscore.score_texts(df, F.expr("doc_id % 5 = 0 and doc_id < 1000")))
    for x in texts[:-1]:
        assert math.isclose(got[x[0]].score, whole.read(stream([x])).sum(dtype=float), rel_tol=1e-4)


def test_automaton_probabilities_sum_to_one():
    from ledgerlens.llm import backoff

    stream = np.frombuffer(b"the cat\nthe hat\nthat cat\n" * 3, np.uint8)
    codes = backoff.gram_codes(stream)
    grams = {n: tuple(np.unique(codes & np.uint64((1 << 8 * n) - 1), return_counts=True)) for n in range(1, backoff.ORDER + 1)}
    model = backoff.Automaton(grams)
    for start in (b"", b"th", b"the c", b"zz"):
        last = [model.read(np.frombuffer(start + bytes([b]), np.uint8))[-1] for b in range(256)]
        assert math.isclose(sum(10.0 ** x for x in last), 1, rel_tol=1e-4)


def test_frequent_contexts_back_off_exactly(rows):
    from ledgerlens.llm import backoff

    texts = [(t or "").encode() for _, t in rows] * 2 + [b"odd \0 bytes\0", b""]
    stream = lmscore.byte_stream(texts)[0]
    codes = backoff.gram_codes(stream)
    grams = {n: tuple(np.unique(codes & np.uint64((1 << 8 * n) - 1), return_counts=True)) for n in range(1, backoff.ORDER + 1)}
    unseen = lmscore.byte_stream([t[::-1] for t in texts] + texts)[0]
    whole = backoff.Automaton(grams).read(unseen)
    code = backoff.gram_codes(unseen)
    assert np.allclose(whole, backoff.log_chances(code, grams[backoff.SHORT], grams[backoff.ORDER]), atol=1e-4)
    part = backoff.Automaton({n: g if n == 1 else backoff.whole_contexts(*g, 40) for n, g in grams.items()})
    read = part.read(unseen)
    known = ~np.isnan(read)
    assert 0.1 < known.mean() < 1 and np.allclose(read[known], whole[known], atol=1e-4)
    part.weight -= 1
    assert (part.read(unseen)[known] < read[known] - 0.5).sum() > 100


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(neardup, "CLUSTER_TEXTS", 7)
    words = [f"w{k}" for k in range(60)]
    texts = [(i, " ".join([*words[:50], *(f"{i}x{k}" for k in range(3))])) for i in range(40)]  # made-up near copies
    got = by_id(neardup.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")))
    assert {r.component_id for r in got.values()} == {0} and len(got) == 40


def test_license_scan(spark):
    texts = ["Licensed under the Apache License, Version 2.0.", "CC-BY, cc by; all rights reserved", "gpl", "", None,
             "GNU General Public License version 3 or any later version"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {i: [(d.label, d.first_word, d.base) for d in r.detections] for i, r in by_id(licenses.scan_licenses(df)).items()}
    assert found[0][0][0] == "apache-2.0" and found[3] == found[4] == []
    assert [x for x in found[1] if x[2]] == [("cc-by", 0, True), ("cc-by", 2, True), ("reserved", 4, True)]
    assert ("gpl-3-or-later", 0, False) in found[5] and ("gpl", 1, True) in found[5]


def test_gnu_notices_keep_their_kind_and_version(spark):
    notice = ("you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by "
              "the Free Software Foundation; {}version {} of the License{}.")
    later = ", or (at your option) any later version"
    texts = {"lgpl-2.1-or-later": notice.format("Lesser ", "either ", "2.1", later), "agpl-3-or-later": notice.format("Affero ", "either ", "3", later),
             "gpl-2-or-later": notice.format("", "either ", "2", later), "gpl-2": notice.format("", "", "2", ""),
             "lgpl": "under the GNU Lesser General Public License", "agpl": "released as AGPL"}
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts.values())], "doc_id long, text string")
    found = by_id(licenses.scan_licenses(df))
    for k, label in enumerate(texts):
        assert label in [d.label for d in found[k].detections if not d.base], (label, found[k].detections)


def test_leaks_are_found_and_clean_documents_left(spark, docs, rows):
    text = dict(rows)
    item = " ".join(text[74].split()[4000:4040])
    scattered = " ".join(w for k, w in enumerate(text[70].split()[40:80]) if k % 6)  # most of the words, in order
    items = spark.createDataFrame([(1, item), (2, scattered), (3, "nothing like this is anywhere here"), (4, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, items).collect()}
    # 73 is 70 in capitals; its accented letters differ, so either answer is right for it.
    assert got - {(73, 2)} == {(74, 1), (70, 2), (71, 2), (72, 2)}


def test_widely_copied_items_and_items_of_frequent_words_are_found(spark):
    # Made-up documents: a third hold the first item, a tenth the second, whose words stand in every document.
    pick = np.random.default_rng(3)
    item, frequent = " ".join(f"q{chr(97 + k)}" for k in range(20)), "to be or not to be that is it"
    rare = [f"z{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(600)]
    text = lambda k: " ".join([*pick.choice(rare, 30), *([item] if k % 3 == 0 else []), *([frequent] if k % 10 == 0 else []),
                               *pick.choice(rare, 30), *sorted(set(frequent.split()))])
    copied = spark.createDataFrame([(k, text(k)) for k in range(1200)], "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, frequent), *((3 + k, " ".join(rare[20 * k:20 * k + 20])) for k in range(30))], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(copied, items).where("share = 1").collect()}
    assert got == {(k, 1) for k in range(0, 1200, 3)} | {(k, 2) for k in range(0, 1200, 10)}


def test_latent_space_is_fitted_on_every_passage(spark):
    # Made-up documents of one word each, so that the exact sums over all passages are known.
    words = ["aa", "bb", "cc"]
    many = spark.range(1_200_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "aa").when(F.col("id") % 4 == 1, "bb").otherwise("cc").alias("text"))
    hashes, first = decontaminate._hashes(pa.array(words))
    terms = decontaminate.Terms(hashes)
    got = decontaminate.latent_basis(many, terms, (hashes, first))[1]
    held = {r.text: r["count"] + 1 for r in many.groupBy("text").count().collect()}
    sums = np.zeros((3, 1))
    sums[np.searchsorted(terms.words, hashes), 0] = [held[w] for w in words]
    want = np.linalg.svd(sums * np.random.default_rng(1).standard_normal((3, 3)))[0]
    assert np.allclose(np.abs(got.T @ want), np.eye(3), atol=2e-4)


def test_common_subsequence():
    assert decontaminate.common_subsequence([1, 2, 3, 4, 2], [2, 9, 3, 2, 1]) == 3
    assert decontaminate.common_subsequence([], [1]) == 0


def test_quality_filter_on_held_out_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    kept = resample.resample(docs, labels.where("doc_id % 2 = 0"), resample.label_kind()).select("doc_id", F.lit(1).alias("kept"))
    rates = {r.good: r.rate for r in labels.where("doc_id % 2 = 1").join(kept, "doc_id", "left").groupBy(
        F.expr("quality = 1 and toxic = 0").alias("good")).agg(F.avg(F.coalesce("kept", F.lit(0))).alias("rate")).collect()}
    assert rates[True] > 0.97 and rates[False] < 0.6


def test_kth_largest(spark):
    df = spark.createDataFrame([(x,) for x in [5, 5, -70_000_000_000, 3, 90_000_000_000, 4]], "x long")
    assert [resample.kth_largest(df, "x", k) for k in range(1, 7)] == [90_000_000_000, 5, 5, 4, 3, -70_000_000_000]


def test_audit_descends_to_the_damage(spark):
    pages = spark.range(3000).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.concat(F.lit("page "), F.lpad("id", 5, "0")).alias("html"))
    damaged = pages.withColumn("html", F.when(F.col("page_id").isin(7, 2999), F.lit("page xxxxx")).otherwise(F.col("html"))).where("page_id <> 1999")
    got = fixity.audit(fixity.record_hashes(pages), fixity.record_hashes(damaged)).orderBy("page_id").collect()
    assert [(r.page_id, r.status) for r in got] == [(7, "changed"), (1999, "missing"), (2999, "changed")]
    assert fixity.audit(fixity.record_hashes(pages), fixity.record_hashes(pages)).count() == 0


def test_audit_reports_only_damaged_records(spark):
    # Made-up damage that moves all records behind it: a page that grew, one lost, one twice, and pages without an id.
    pages = spark.range(3000).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.concat(F.lit("page "), "id").alias("html"))
    odd = spark.createDataFrame([(None, "a", "x"), (None, "b", None), (5, None, "again")], "page_id long, url string, html string")
    first = pages.union(odd)
    grown = F.when(F.col("page_id") == 100, F.lit("a much longer page than before")).otherwise(F.col("html"))
    second = pages.withColumn("html", grown).where("page_id <> 1500").union(odd.where("url is null or url = 'a'")).union(pages.where("page_id = 2000"))
    got = fixity.audit(fixity.record_hashes(first), fixity.record_hashes(second)).collect()
    assert {(r.page_id, r.replica_page_id, r.status) for r in got} == {
        (100, 100, "changed"), (1500, None, "missing"), (None, None, "missing"), (None, 2000, "added")} and len(got) == 4
    assert fixity.audit(fixity.record_hashes(first.limit(0)), fixity.record_hashes(first.limit(0))).count() == 0


ODD = {
    "near duplicates": neardup.keep_one_of_each_group,
    "packing": packing.pack_documents,
    "leaks": lambda d: decontaminate.drop_leaks(d, d.select(F.col("doc_id").alias("item_id"), "text").limit(0)),
    "fingerprints": winnow.fingerprint_documents,
    "repeats": repeats.cut_repeats,
    "quality": lambda d: resample.keep_good_documents(d, d.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))),
    "licenses": licenses.scan_licenses,
    "token counts": lambda d: tokencount.count_tokens(d, tokenizer_path("byte_bpe_50k.json")),
    "scores": lambda d: lmscore.score_texts(d, F.lit(False)),
}


@pytest.mark.parametrize("name", ODD)
def test_repeated_rows_missing_ids_and_empty_tables(repeated, no_docs, name):
    assert ODD[name](no_docs).count() == 0
    result = ODD[name](repeated)
    if name == "near duplicates":
        assert result.select("doc_id").distinct().count() < repeated.select("doc_id").distinct().count()
    elif name == "packing":
        assert result.where("start = 0").count() == repeated.count()
    else:
        assert result.count() == repeated.count()
