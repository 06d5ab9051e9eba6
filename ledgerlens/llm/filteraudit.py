"""How text filters overlap: what each of five filters removes in every order they could run in.

A document's failures are a five-bit mask.  What a mask leads to in all 120 orders
of five steps is worked out once, as one large integer: its 64-bit fields say, for
each of the 600 steps, whether such a document is kept, removed, redundant or
failed by that filter alone.  Adding the integers of a part's documents adds up
every field at once, and no field overflows below 2**64 documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read_table

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
ORDERS = ["".join(p) for p in permutations(FILTERS)]
FIELDS = ["kept", "removed", "redundant", "unique_fails"]
_CAPITALS, _SIGNS = bytes(range(65, 91)), b"#$%&*|"


def own_failures(text: str) -> int:
    """The failures that a text shows by itself, as bits in the order of ``FILTERS``.

    A: under 50 words.  B: distinct words are less than 65% of the words.  C: capitals
    A-Z are more than 5% of the characters.  D: holds any of ``#$%&*|``.
    """
    raw = text.encode()
    words = raw.split()  # splits bytes at blanks and the controls from tab to carriage return
    capitals = len(raw) - len(raw.translate(None, _CAPITALS))
    return ((len(words) < 50) | (100 * len(set(words)) < 65 * len(words)) << 1 | (100 * capitals > 5 * len(text)) << 2
            | (len(raw.translate(None, _SIGNS)) < len(raw)) << 3)


@cache
def packed_outcomes(mask: int) -> int:
    """All step outcomes of one failure mask as the 64-bit fields of one integer."""
    fields = []
    for order in ORDERS:
        gone = False
        for name in order:
            fails = bool(mask >> FILTERS.index(name) & 1)
            fields += [not gone and not fails, not gone and fails, gone and fails, mask == 1 << FILTERS.index(name)]
            gone |= fails
    return int.from_bytes(np.array(fields, "<u8").tobytes(), "little")


def unpack(total: int) -> np.ndarray:
    """The fields of a sum of packed outcomes: one row per order and step, one column per name in ``FIELDS``."""
    return np.frombuffer(total.to_bytes(8 * len(FIELDS) * len(ORDERS) * len(FILTERS), "little"), "<u8").astype(np.int64).reshape(-1, len(FIELDS))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part``, failure ``mask``, ``good`` and ``toxic`` label, as ``n``.

    A text fails filter E if a smaller id has the same text anywhere in the table.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), pa.array(map(own_failures, texts), pa.int32()),
                 pa.array([hashlib.sha256(t.encode()).digest() for t in texts], pa.binary())], ["doc_id", "part", "mask", "digest"])

    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id"),
                        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.expr("coalesce(quality = 1, false)")).alias("good"), F.max(F.expr("coalesce(toxic = 1, false)")).alias("toxic"))
    kind = ["part", "mask", "good", "toxic"]
    rows = (texts.mapInArrow(measure, "doc_id long, part string, mask int, digest binary").join(known, "doc_id", "left")
            .fillna(False, ["good", "toxic"]).groupBy("digest", "doc_id", *kind).agg(F.count("*").alias("n")))
    # Copies of one text are added up per part and label before they meet, so a huge group stays small.
    alike = rows.groupBy("digest", *kind).agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first"))
    smallest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    alike = alike.withColumn("firsts", F.when(F.col("first.doc_id") == smallest, F.col("first.n")).otherwise(0))
    split = F.explode(F.array(F.struct("mask", F.col("firsts").alias("n")),
                              F.struct((F.col("mask") + COPY).alias("mask"), (F.col("n") - F.col("firsts")).alias("n"))))
    return (alike.select("part", "good", "toxic", split.alias("x")).select("part", "x.mask", "good", "toxic", "x.n")
            .where("n > 0").groupBy(*kind).agg(F.sum("n").alias("n")))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, per source.

    ``docs`` has ``doc_id, text, source``; ``labels`` has ``doc_id, quality, toxic``.
    One row per ``part``, ``filter_order`` and ``step``, zeros included: documents
    ``kept`` after the step, ``removed`` by it, ``redundant`` (failing the filter but
    gone before), ``unique_fails`` (failing this filter only), ``good_lost`` and
    ``toxic_lost`` among the removed, and ``shapley``, what the filter removes summed
    over all orders.  A null source is the part ``''``, a null text is empty.  A row
    without an id counts as smaller than all others and has no label; rows that
    repeat an id are judged one by one and don't make each other copies.  An id
    labelled more than once is good or toxic if any of its labels says so.  No
    documents, no rows.
    """

    def add_up(table: pa.Table) -> pa.Table:
        sums = [0, 0, 0]
        for mask, good, toxic, n in zip(*(table[c].to_pylist() for c in ("mask", "good", "toxic", "n")), strict=True):
            outcome = n * packed_outcomes(mask)
            sums = [s + outcome * wanted for s, wanted in zip(sums, (True, good, toxic), strict=True)]
        every, good, toxic = map(unpack, sums)
        names = np.array([list(order) for order in ORDERS]).reshape(-1)
        total = {name: int(every[names == name, 1].sum()) for name in FILTERS}
        steps = len(names)
        return pa.table({
            "part": pa.array([table["part"][0].as_py()] * steps, pa.string()),
            "filter_order": pa.array(np.repeat(ORDERS, len(FILTERS)).tolist(), pa.string()),
            "step": pa.array(np.tile(np.arange(1, len(FILTERS) + 1), len(ORDERS)), pa.int32()),
            **{field: every[:, k] for k, field in enumerate(FIELDS)},
            "good_lost": good[:, 1], "toxic_lost": toxic[:, 1], "shapley": pa.array([total[name] for name in names], pa.int64())})

    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in (*FIELDS, "good_lost", "toxic_lost", "shapley"))
    return failure_counts(docs, labels).groupBy("part").applyInArrow(add_up, schema)


def run_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How the five filters overlap on every source of the documents."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
