import re
from itertools import permutations

from ledgerlens.llm import filteraudit

DOCS = "doc_id long, text string, source string, part string, mask int"


def failures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = "A" if len(words) < 50 else ""
    found += "B" if 100 * len(set(words)) < 65 * len(words) else ""
    found += "C" if 100 * len(re.findall("[A-Z]", text)) > 5 * len(text) else ""
    return found + ("D" if re.search(r"[#$%&*|]", text) else "")


def brute_force(rows, labels):
    want = {}
    judged = [(s or "", failures(t or "") + ("E" if any((t or "") == (u or "") and (j if j is not None else -1) < (i if i is not None else -1) for j, u, _ in rows) else ""),
               labels.get(i, (0, 0))) for i, t, s in rows]
    for part in {p for p, _, _ in judged}:
        mine = [(f, q) for p, f, q in judged if p == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone, left = [x for x in left if name in x[0]], [x for x in left if name not in x[0]]
                removed_by[name] += len(gone)
                want[part, "".join(order), step] = [len(left), len(gone), sum(name in f for f, _ in mine) - len(gone), sum(f == name for f, _ in mine),
                                                    sum(q[0] for _, q in gone), sum(q[1] for _, q in gone), name]
        for key, row in want.items():
            if key[0] == part:
                row[-1] = removed_by[row[-1]]
    return want


def test_every_order_matches_a_replay(spark, rows):
    texts = [(i, t, ("web", "books", None, "")[i % 4]) for i, t in rows]
    texts += [(200 + k, "Same TEXT # again " * 20, "web") for k in range(30)] + [(None, "one", "web"), (12, "twice the id", "books"), (12, "twice the id", "books")]
    labels = {i: (i % 3 == 0, i % 5 == 0) for i, _, _ in texts if i is not None and i % 2}
    docs = spark.createDataFrame([(*r, "x", 3) for r in texts], DOCS)
    known = spark.createDataFrame([(i, int(q), int(t)) for i, (q, t) in labels.items()] + [(None, 1, 1), (13, None, None)], "doc_id long, quality int, toxic int")
    got = filteraudit.audit_filters(docs, known).collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in got} == brute_force(texts, labels)
    assert len(got) == 3 * 600
    assert filteraudit.audit_filters(docs.limit(0), known).count() == 0


def test_fields_do_not_run_over():
    many = (1 << 62) * filteraudit.packed_outcomes(31)
    fields = filteraudit.unpack(many)
    assert set(fields[:, 1].tolist()) == {0, 1 << 62} and fields[:, 1].sum(dtype=object) == 120 << 62
