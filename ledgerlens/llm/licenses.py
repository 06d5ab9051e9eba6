"""License scan: ordered signature rules behind a keyword filter.

A text is reduced to its lower-case words.  One pass of a keyword automaton says
which rules could match; only their patterns run.  Where detections overlap, one
that lies inside another of the same or a higher priority is dropped.  The plain
phrases (``cc by`` and so on) are reported at every place.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .license_rules import Rule, all_rules
from .tables import read_table, texts_by_id

#: Letters, digits and all bytes of non-ASCII characters stay; A-Z become a-z; the rest separates words.
_WORD_BYTES = bytes(b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))
SURE_WORDS = 8  # a detection of so many words counts as certain


class Detection(NamedTuple):
    """A rule's match, from word ``start`` up to word ``end``."""

    label: str
    start: int
    end: int
    priority: int
    base: bool


def uncovered(found: list[Detection]) -> list[Detection]:
    """Drop detections inside another one of the same or a higher priority; plain phrases always stay."""
    reach: dict[int, int] = defaultdict(int)
    kept = []
    for d in sorted(found, key=lambda d: (d.start, -d.end, -d.priority, d.label)):
        if d.base or all(end < d.end for priority, end in reach.items() if priority >= d.priority):
            kept.append(d)
        reach[d.priority] = max(reach[d.priority], d.end)
    return kept


class Scanner:
    """Applies rules to texts."""

    def __init__(self, rules: list[Rule]) -> None:
        self.rules = [(r, re.compile(f"(?<= )(?:{r.pattern})(?= )")) for r in rules]
        gated: dict[str, list[int]] = defaultdict(list)
        for k, rule in enumerate(rules):
            gated[rule.keyword].append(k)
        self.keywords = ahocorasick.Automaton()
        for keyword, own in gated.items():
            self.keywords.add_word(keyword, own)
        self.keywords.make_automaton()

    def __call__(self, text: str) -> tuple[int, list[Detection]]:
        """The number of words and the detections, in order."""
        words = text.encode().translate(_WORD_BYTES).split()
        plain = f" {b' '.join(words).decode()} "
        able = {k for _, own in self.keywords.iter(plain) for k in own}
        if not able:
            return len(words), []
        blanks = np.flatnonzero(np.frombuffer(plain.encode("utf-32-le"), np.uint32) == 32)
        found = []
        for k in sorted(able):
            rule, pattern = self.rules[k]
            spans = [m.span() for m in pattern.finditer(plain)]
            if spans:
                starts, ends = np.searchsorted(blanks, np.array(spans).T).tolist()
                found += [Detection(rule.label, a - 1, b, rule.priority, rule.base) for a, b in zip(starts, ends, strict=True)]
        return len(words), uncovered(found)


@lru_cache(maxsize=1)
def default_scanner() -> Scanner:
    """The worker's scanner for the rules of this package."""
    return Scanner(all_rules())


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find license signatures in every row of ``docs``.

    Returns ``doc_id, n_words`` and ``detections``, an array of ``label,
    first_word, end_word, priority, base`` in order of place.  Null and empty
    texts have no words and an empty array.  Repeated rows are scanned each and a
    null id is kept.  Other columns of ``docs`` are not read.
    """
    item = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("priority", pa.int32()), ("base", pa.bool_())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, names = default_scanner(), [f.name for f in item]
        for batch in batches:
            found = [scanner(text.as_py()) for text in batch.column("text")]
            rows = [[dict(zip(names, d, strict=True)) for d in detections] for _, detections in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([n for n, _ in found], pa.int64()), pa.array(rows, pa.list_(item))], ["doc_id", "n_words", "detections"])

    return texts_by_id(docs, id_col, text_col).mapInArrow(
        scan, "doc_id long, n_words long, detections array<struct<label: string, first_word: long, end_word: long, priority: int, base: boolean>>")


def run_license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document, with the places of the plain phrases and how sure the best detection is."""
    base = F.filter("detections", lambda d: d["base"])
    names = lambda c: F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(c, lambda d: d["label"]))))
    sure = F.transform("detections", lambda d: F.least(F.lit(1.0), (d["end_word"] - d["first_word"]) * d["priority"] / (2.0 * SURE_WORDS)))
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda d: d["first_word"])).alias("first_word"),
        F.array_max(F.transform(base, lambda d: d["first_word"])).alias("last_word"),
        names(base).alias("base_labels"), names(F.col("detections")).alias("labels"),
        F.coalesce(F.array_max(sure), F.lit(0.0)).alias("score"))
