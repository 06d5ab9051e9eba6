"""Quality filter by importance resampling.

Two generative models over hashed n-grams, one of the labelled texts to aim for
and one of the other labelled texts, give every document a log ratio of being
target text to being raw text.  Gumbel noise on the log ratios and a cut at the
k-th largest sum then draw k documents without replacement, in proportion to a
power of their ratios.

N-grams are words, marks between words, and pairs of neighbouring words.  A pair
is hashed by the difference of its words, so any word repeated at once is the
same pair.  Each n-gram counts once per document, and a second time if it makes
up a tenth of the document.  N-grams that are more usual in target text weigh
nothing: plenty of ordinary words must not make up for a few that mark raw text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table, settle, texts_by_id
from .textscan import byte_class, byte_runs, mix64, shingle_hashes, word_hashes

FEATURE_BITS = 22
LABELLED_TEXTS = 20_000  # the models are fitted on so many labelled documents at most
PRIOR = 2.0  # documents of evidence that each n-gram starts with, in the overall proportion
LEAST_EVIDENCE = 30.0  # log-likelihood statistic below which an n-gram's proportion may be chance and says nothing
DOMINANT = 0.1
LEAST_TEXTS = 5  # raw texts that an n-gram must be in to weigh anything
ACCEPTED = -5.0  # log ratio that decides how many documents are drawn
SHARPNESS = 4.0  # power of the ratio that documents are drawn in proportion to

_LETTERS = byte_class((0, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
_MARKS = ~_LETTERS & byte_class((0, 0x20), (0x7F, 0x7F))


def ngram_features(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``(text, feature)`` pairs of a run of texts, as two arrays."""
    words, first = word_hashes(raw, offsets, _LETTERS)
    marks, first_mark = word_hashes(raw, offsets, _MARKS)
    texts = np.arange(len(offsets) - 1)
    owner, mark_owner = np.repeat(texts, np.diff(first)), np.repeat(texts, np.diff(first_mark))
    pairs = mix64(words[1:] - words[:-1] + np.uint64(1))
    together = owner[1:] == owner[:-1]
    keys = np.concatenate([words, pairs[together], mix64(marks + np.uint64(2))])
    own = np.concatenate([owner, owner[1:][together], mark_owner]).astype(np.uint64)
    bits = np.uint64(FEATURE_BITS)
    found, times = np.unique(own << bits | keys >> np.uint64(64 - FEATURE_BITS), return_counts=True)
    text, feature = (found >> bits).astype(np.int64), (found & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64)
    strong = times >= DOMINANT * np.maximum(10, np.diff(first))[text]
    return np.concatenate([text, text[strong]]), np.concatenate([feature, feature[strong] + (1 << FEATURE_BITS)])


def fit_weights(docs: DataFrame, labels: DataFrame, kind: Column, most: int = LABELLED_TEXTS) -> np.ndarray:
    """Log ratio of the target model to each raw model, for every feature; one row per kind of raw text.

    ``kind`` is an expression over ``labels`` that gives 0 for target texts and
    1, 2 ... for kinds of raw text; rows where it or ``doc_id`` is null are not
    used.  At most ``most`` labelled documents, spread over all ids by a hash,
    are fitted on.  A feature that deviates no more than by chance has weight 0,
    so without target texts, or without raw ones, nothing has weight.
    """
    chosen = labels.select("doc_id", kind.cast("int").alias("kind")).dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "kind").limit(most)
    texts = texts_by_id(docs).join(F.broadcast(chosen), "doc_id").select("text", "kind")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches, features = [], []
            for low, high, raw, offsets in byte_runs(batch.column("text")):
                words, first = word_hashes(raw, offsets)
                phrases = np.append(shingle_hashes(words, 5), np.zeros(5, np.uint64))
                sketches += [int(phrases[a:max(a + 1, b - 4)].min()) >> 1 for a, b in zip(first[:-1], first[1:], strict=True)]
                text, feature = ngram_features(raw, offsets)
                order = np.argsort(text, kind="stable")
                parts = np.split(feature[order].astype(np.int32), np.cumsum(np.bincount(text, minlength=high - low))[:-1])
                features += [x.tobytes() for x in parts]
            yield pa.RecordBatch.from_arrays([batch.column("kind"), pa.array(sketches, pa.int64()), pa.array(features, pa.binary())], ["kind", "sketch", "features"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [np.zeros(0, np.int64)]
            for kind, features in zip(batch.column("kind").to_pylist(), batch.column("features").to_pylist(), strict=True):
                keys.append(kind << 32 | np.append(np.frombuffer(features, np.int32), 2 << FEATURE_BITS).astype(np.int64))
            found, times = np.unique(np.concatenate(keys), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(times)], ["key", "n"])

    # Copies of one text would pass for independent evidence, so one text counts for each smallest phrase hash.
    described = texts.mapInArrow(describe, "kind int, sketch long, features binary").dropDuplicates(["kind", "sketch"])
    kinds = [r[0] for r in chosen.select("kind").distinct().collect()]
    per_kind = [F.sum(F.when(F.shiftright("key", 32) == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in range(max([1, *kinds]) + 1)]
    seen = described.mapInArrow(count, "key long, n long").groupBy((F.col("key") % (1 << 32)).alias("feature")).agg(*per_kind)
    enough = " or ".join(f"n{k} >= {LEAST_TEXTS}" for k in range(1, len(per_kind)))
    feature, target, *raws = (c.to_numpy().astype(float) for c in seen.where(f"{enough} or feature = {2 << FEATURE_BITS}").toArrow().columns)
    size = feature == 2 << FEATURE_BITS  # this row counts texts
    weights = np.zeros((len(raws), 2 << FEATURE_BITS), np.float32)
    for row, raw in zip(weights, raws, strict=True):
        share = target[size].sum() / max(1, target[size].sum() + raw[size].sum())
        if 0 < share < 1:
            both = target + raw
            evidence = 2 * sum(np.where(x > 0, x * np.log(np.maximum(x, 1) / np.maximum(both * part, 1e-9)), 0) for x, part in ((target, share), (raw, 1 - share)))
            ratio = np.log((target / share + PRIOR) / (raw / (1 - share) + PRIOR))
            used = (evidence >= LEAST_EVIDENCE) & (ratio < 0) & ~size
            row[feature[used].astype(int)] = ratio[used]
    return weights


def log_ratios(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``log_ratio`` to the likeliest raw model, for every row; a text without words has 0."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [np.zeros(0)]
            for low, high, raw, offsets in byte_runs(batch.column("text")):
                text, feature = ngram_features(raw, offsets)
                out.append(np.min([np.bincount(text, w[feature], high - low) for w in shared.value], axis=0))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(out))], ["doc_id", "log_ratio"])

    return texts_by_id(docs).mapInArrow(score, "doc_id long, log_ratio double")


def kth_largest(df: DataFrame, column: str, k: int) -> int:
    """The exact k-th largest value of a column of whole numbers.

    Counts rows in 4,096 equal ranges, then in 4,096 parts of the range that
    holds the answer, and so on; no sort, and never more than 4,096 counts here.
    """
    low, high = df.agg(F.min(column), F.max(column)).first()
    while low < high:
        step = (high - low) // 4096 + 1
        part = F.expr(f"({column} - {low}) div {step}")
        inside = df.where(F.col(column).between(low, high)).groupBy(part.alias("part")).count().collect()
        for at, count in sorted(((r[0], r[1]) for r in inside), reverse=True):
            if count >= k:
                low, high = low + at * step, min(high, low + (at + 1) * step - 1)
                break
            k -= count
    return low


def resample(docs: DataFrame, labels: DataFrame, kind: Column, cut: float = ACCEPTED, seed: int = 0) -> DataFrame:
    """The documents drawn, with ``log_ratio`` and ``draw``, the noisy value that decided.

    As many are drawn as have a log ratio of at least ``cut``; equal draws at the
    end are all taken.  The noise depends on ``seed`` and the id alone, so a run
    can be repeated and rows that repeat an id and a text go together.  Empty
    and null texts have log ratio 0 and are treated like any other.  Only
    ``doc_id`` and ``text`` of ``docs`` are read.
    """
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) + 0.5) / (1 << 40)
    noisy = SHARPNESS * F.col("log_ratio") - F.log(-F.log(uniform))
    scored = settle(log_ratios(docs, fit_weights(docs, labels, kind)).withColumn("draw", (noisy * 1_000_000).cast("long")))
    k = scored.where(F.col("log_ratio") >= cut).count()
    drawn = scored.where(F.col("draw") >= kth_largest(scored, "draw", k)) if k else scored.limit(0)
    return drawn.withColumn("draw", F.col("draw") / 1_000_000)


def label_kind() -> Column:
    """Good and harmless texts are the target; poor ones, and good but toxic ones, are two kinds of raw text."""
    return F.when(F.col("quality") == 0, 1).when(F.col("toxic") == 1, 2).when(F.col("quality") == 1, 0)


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the filter rejects; rows without an id are judged by their text too."""
    kept = resample(docs, labels, label_kind()).select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


def run_quality_filter(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that the filter keeps, aiming at texts labelled good and harmless."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), label_kind())
