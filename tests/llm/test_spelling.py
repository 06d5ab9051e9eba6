import random
import re
from collections import Counter

import pytest

from ledgerlens.llm import spelling


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else len(b) == len(a) + 1 and a[same:] == b[same + 1:])


def brute_force(texts):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    counts = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 5 * counts[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), counts[w], len(near[w]), counts[form[w]] if form[w] else None) for w in counts}


@pytest.fixture(scope="module")
def misspelt():
    """Made-up words over few letters, so that many are one letter apart, with chains of forms."""
    pick = random.Random(11)
    words = ["".join(pick.choices("abé", k=pick.randint(5, 8))) for _ in range(300)]
    texts = [" ".join(w for w in pick.choices(words, weights=[1 / (k + 1) for k in range(300)], k=400)) for _ in range(40)]
    chain = ["zzzzzza " * 5, "zzzzzzb " * 30, "zzzzzzzb " * 160, "ZZZZZZzbx " * 900, "aaaaaaaa aaaaaaa aaaaaa " * 7]
    return [*texts, *chain, None, "", "x×y÷abcdefg 1abcdef2 " * 6]


@pytest.mark.parametrize("block", [4096, 7])
def test_variants_match_all_pairs(spark, misspelt, block, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK", block)
    docs = spark.createDataFrame([(t, "x", 1) for t in misspelt], "text string, word string, n int").repartition(5)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(docs).collect()}
    want = brute_force(misspelt)
    assert got == want
    assert got["zzzzzza"][1] == "zzzzzzzbx" and len(want) > 100
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
