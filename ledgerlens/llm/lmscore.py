"""Language-model scores of texts: an add-one word model and a backoff automaton.

Three passes, each over all documents:

1.  Words and six-byte strings of the training documents are counted exactly.
2.  Each text is read once by the automaton.  Words that make up at least one in
    ten thousand tokens, so ten thousand of them at most, are looked up there
    and then; all others go to the task that holds their counts.
3.  The parts of each text's scores are added up.

The automaton holds the contexts that make up at least ``CONTEXT_SHARE`` of the
training bytes, each with all bytes seen after it, so its size is bounded however
large the corpus is.  It backs off by failure arcs where a byte was never seen in
a context.  Bytes after rarer contexts are sent to the task that holds the counts
of such strings, as rare words are; every string counts in the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .backoff import ORDER, SHORT, Automaton, gram_codes, log_chances, whole_contexts
from .keycounts import BLOCK_SCHEMA, Tally, add_up, bucket_bounds, joined, total_counts
from .tables import read_table, settle, texts_by_id
from .textscan import byte_runs, word_hashes

WORDS, GRAMS = 0, 1
COMMON_SHARE = 1e-4
CONTEXT_SHARE = 2e-6
BLOCK_TOKENS = 4_000_000
_ODD = np.uint64(0x9E3779B1)
_CODE = np.uint64((1 << 8 * ORDER) - 1)
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def byte_stream(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased words joined by single blanks, a line end after each text; and where each text ends."""
    lines = [b" ".join(t.translate(_LOWER).split()) + b"\n" for t in texts]
    return np.frombuffer(b"".join(lines), np.uint8), np.cumsum([len(x) for x in lines])


def _as_texts(raw: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    data = raw.tobytes()
    return [data[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]


def count_training(texts: DataFrame, buckets: int) -> DataFrame:
    """Blocks with the count of every word and every six-byte string."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, grams = Tally(WORDS, buckets), Tally(GRAMS, buckets)
        for batch in batches:
            for _, _, raw, offsets in byte_runs(batch.column("text")):
                yield from words.add(word_hashes(raw, offsets)[0])
                codes = gram_codes(byte_stream(_as_texts(raw, offsets))[0])
                yield from grams.add(gram_keys(codes))
        yield from words.blocks()
        yield from grams.blocks()

    return total_counts(texts.select("text").mapInArrow(tally, BLOCK_SCHEMA))


def _above(counts: DataFrame, least: float) -> dict[int, int]:
    """Words counted at least ``least`` times."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, seen in zip(batch.column("keys"), batch.column("counts"), strict=True):
                keys, seen = np.frombuffer(keys.as_buffer(), np.int64), np.frombuffer(seen.as_buffer(), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys[seen >= least]), pa.array(seen[seen >= least])], ["key", "n"])

    return {r.key: r.n for r in counts.where(F.col("kind") == WORDS).select("keys", "counts").mapInArrow(pick, "key long, n long").collect()}


def gram_keys(codes: np.ndarray) -> np.ndarray:
    """Keys of six-byte strings; those with the same three bytes before the last share the upper 16 bits, and so a bucket."""
    shared = codes >> np.uint64(8) & np.uint64(0xFFFFFF)
    return (shared * _ODD & np.uint64(0xFFFFFFFF)) >> np.uint64(16) << np.uint64(48) | codes


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Codes and counts of each block of strings."""
    for batch in batches:
        for keys, seen in zip(batch.column("keys"), batch.column("counts"), strict=True):
            yield np.frombuffer(keys.as_buffer(), np.uint64) & _CODE, np.frombuffer(seen.as_buffer(), np.int64)


def short_strings(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of all strings of ``SHORT`` bytes."""

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, seen in _blocks(batches):
            short, total = add_up(codes & np.uint64((1 << 8 * SHORT) - 1), seen)
            yield pa.RecordBatch.from_arrays([pa.array(short.astype(np.int64)), pa.array(total)], ["code", "n"])

    found = counts.where(F.col("kind") == GRAMS).select("keys", "counts").mapInArrow(shorten, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    return add_up(found["code"].to_numpy().astype(np.uint64), found["n"].to_numpy())


def build_automaton(counts: DataFrame, short: tuple[np.ndarray, np.ndarray], share: float = CONTEXT_SHARE) -> Automaton:
    """The automaton over the contexts that make up ``share`` of all."""
    least = share * short[1].sum()
    part = lambda codes, seen, n: whole_contexts(*add_up(codes & np.uint64((1 << 8 * n) - 1), seen), least)

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, seen in _blocks(batches):  # a block holds all strings of a context of ``SHORT`` bytes or more
            for n in range(SHORT + 1, ORDER + 1):
                found, total = part(codes, seen, n)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), n, np.int32)), pa.array(found.astype(np.int64)), pa.array(total)], ["size", "code", "n"])

    kept = counts.where(F.col("kind") == GRAMS).select("keys", "counts").mapInArrow(frequent, "size int, code long, n long").toArrow()
    kept = kept.sort_by([("size", "ascending"), ("code", "ascending")])
    size, code, n = (kept[c].to_numpy() for c in ("size", "code", "n"))
    grams = {1: add_up(short[0] & np.uint64(255), short[1])} | {k: part(*short, k) for k in range(2, SHORT + 1)}
    grams |= {k: (code[size == k].astype(np.uint64), n[size == k]) for k in range(SHORT + 1, ORDER + 1)}
    return Automaton({k: (codes, seen.astype(float)) for k, (codes, seen) in grams.items() if len(codes)})


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text with models learnt from the rows where ``held_out`` is not true.

    ``held_out`` is an expression over the columns ``doc_id`` and ``text``.
    Returns one row per row of ``docs``: ``doc_id, held_out, n_tokens``
    (words and one end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (add-one word model) and ``score`` (the automaton), both log10
    probabilities.  Null and empty texts consist of the end alone.  Repeated
    rows are learnt and scored each; a row whose ``held_out`` is null is learnt
    from.  Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = texts_by_id(docs, id_col, text_col).withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    training = texts.where("not held_out")
    counts = settle(count_training(training, buckets))
    ends = training.count()
    distinct = counts.where(F.col("kind") == WORDS).agg(F.sum(F.expr("octet_length(keys) div 8"))).first()[0] or 0
    n, v = _word_total(counts) + ends, distinct + (ends > 0)
    common = sorted(_above(counts, max(1, COMMON_SHARE * n)).items(), key=lambda x: x[0] % (1 << 64))
    short = short_strings(counts)
    shared = spark.sparkContext.broadcast(short)
    model = spark.sparkContext.broadcast((
        build_automaton(counts, short), np.array([k for k, _ in common], np.int64).view(np.uint64), np.array([c for _, c in common], np.int64)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, known, seen = model.value
        gains = np.log10(seen + 1.0)
        row = TaskContext.get().partitionId() << 40
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {WORDS: [], GRAMS: []}

        def requests(kind: int) -> pa.RecordBatch:
            keys, rows = map(np.concatenate, zip(*held[kind], strict=True))
            held[kind].clear()
            order = np.argsort(keys)
            keys, rows = keys[order], rows[order]
            at = bucket_bounds(keys, buckets)
            start = rows.min() if len(rows) else 0
            parts = []
            for b, (x, y) in enumerate(zip(at[:-1], at[1:], strict=True)):
                if y > x:
                    own, times = np.unique(keys[x:y], return_counts=True)
                    parts.append((b, start, own.tobytes(), times.astype(np.int32).tobytes(), (rows[x:y] - start).astype(np.int32).tobytes()))
            return _rows(len(parts), kind=[kind] * len(parts), bucket=[p[0] for p in parts], row=[p[1] for p in parts], keys=[p[2] for p in parts],
                         counts=[p[3] for p in parts], rows=[p[4] for p in parts])

        for batch in batches:
            ids, flags = batch.column("doc_id"), batch.column("held_out")
            for low, high, raw, offsets in byte_runs(batch.column("text")):
                hashes, first = word_hashes(raw, offsets)
                owner = np.repeat(np.arange(high - low), np.diff(first))
                at = np.minimum(np.searchsorted(known, hashes), max(0, len(known) - 1))
                hit = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
                stream, ends_at = byte_stream(_as_texts(raw, offsets))
                logs = automaton.read(stream)
                rare = np.flatnonzero(np.isnan(logs))
                held[GRAMS].append((gram_keys(gram_codes(stream)[rare]), row + np.searchsorted(ends_at, rare, "right")))
                logs = np.concatenate([[0], np.cumsum(np.nan_to_num(logs), dtype=float)])[np.concatenate([[0], ends_at])]
                yield _rows(high - low, row=row + np.arange(high - low), doc_id=ids.slice(low, high - low),
                            held_out=flags.slice(low, high - low), n_tokens=np.diff(first) + 1, score=np.diff(logs),
                            gain=np.bincount(owner[hit], gains[at[hit]], high - low), n_known=np.bincount(owner[hit], minlength=high - low))
                held[WORDS].append((hashes[~hit], row + owner[~hit]))
                row += high - low
                for kind, parts in held.items():
                    if sum(len(k) for k, _ in parts) > BLOCK_TOKENS:
                        yield requests(kind)
        for kind, parts in held.items():
            if parts:
                yield requests(kind)

    passed = settle(texts.mapInArrow(read, ", ".join(f"{k} {t}" for k, t in _COLUMNS.items())))
    asked = passed.where("bucket is not null").select("kind", "bucket", "row", "keys", "counts", "rows")
    stored = counts.select("kind", "bucket", F.lit(-1).cast("long").alias("row"), "keys", "counts", F.lit(None).cast("binary").alias("rows"))

    def look_up(table: pa.Table) -> pa.Table:
        parts = table.to_pylist()
        keys, seen = next(((np.frombuffer(p["keys"], np.uint64), np.frombuffer(p["counts"], np.int64)) for p in parts if p["row"] < 0),
                          (np.zeros(0, np.uint64), np.zeros(0, np.int64)))
        out = []
        for p in parts:
            if p["row"] >= 0:
                own, rows = np.frombuffer(p["keys"], np.uint64), np.frombuffer(p["rows"], np.int32)
                if p["kind"] == GRAMS:
                    logs = np.repeat(log_chances(own & _CODE, shared.value, (keys & _CODE, seen)), np.frombuffer(p["counts"], np.int32))
                    touched, at = np.unique(rows, return_inverse=True)
                    out.append((GRAMS, p["row"], touched.tobytes(), np.bincount(at, logs).tobytes(), np.zeros(len(touched), np.int32).tobytes()))
                    continue
                at = np.minimum(np.searchsorted(keys, own), max(0, len(keys) - 1))
                times = np.where(keys[at] == own, seen[at], 0) if len(keys) else np.zeros(len(own), np.int64)
                times = np.repeat(times, np.frombuffer(p["counts"], np.int32))
                gain, known = np.bincount(rows, np.log10(times + 1.0)), np.bincount(rows, times > 0)
                touched = np.flatnonzero(known).astype(np.int32)
                out.append((WORDS, p["row"], touched.tobytes(), gain[touched].tobytes(), known[touched].astype(np.int32).tobytes()))
        kind, block, *data = zip(*out, strict=True) if out else [()] * 5
        return pa.table({"kind": pa.array(kind, pa.int32()), "block": pa.array(block, pa.int64())} | {c: pa.array(x, pa.binary()) for c, x in zip(("rows", "gain", "n_known"), data, strict=True)})

    def sum_block(table: pa.Table) -> pa.Table:
        rows, gain, known = joined(table["rows"], np.int32), joined(table["gain"], np.float64), joined(table["n_known"], np.int32)
        touched, at = np.unique(rows, return_inverse=True)
        total, none = np.bincount(at, gain, len(touched)), np.zeros(len(touched))
        words = table["kind"][0].as_py() == WORDS
        return pa.table({"row": table["block"][0].as_py() + touched.astype(np.int64), "gain": total if words else none,
                         "n_known": np.bincount(at, known, len(touched)).astype(np.int64), "score": none if words else total})

    answers = asked.unionByName(stored).groupBy("kind", "bucket").applyInArrow(look_up, "kind int, block long, rows binary, gain binary, n_known binary")
    found = answers.groupBy("kind", "block").applyInArrow(sum_block, "row long, gain double, n_known long, score double")
    parts = passed.where("bucket is null").select("row", "doc_id", "held_out", "n_tokens", "score", "gain", "n_known")
    whole = parts.unionByName(found, allowMissingColumns=True).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.max("n_tokens").alias("n_tokens"),
        F.sum("score").alias("score"), F.sum("gain").alias("gain"), F.sum("n_known").alias("n_known"))
    end_gain, scale = float(np.log10(ends + 1.0)), float(np.log10(n + v + 1.0))
    return whole.select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + int(ends > 0)).alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        (F.col("gain") + end_gain - F.col("n_tokens") * scale).alias("base_score"), "score")


_COLUMNS = {"kind": "int", "bucket": "int", "row": "long", "keys": "binary", "counts": "binary", "rows": "binary", "doc_id": "long",
            "held_out": "boolean", "n_tokens": "long", "score": "double", "gain": "double", "n_known": "long"}
_KINDS = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "double": pa.float64()}


def _rows(count: int, **columns: object) -> pa.RecordBatch:
    """A batch of ``count`` rows with the given columns; the others are null."""
    arrays = [pa.nulls(count, _KINDS[t]) if k not in columns else
              columns[k].cast(_KINDS[t]) if isinstance(columns[k], pa.Array) else pa.array(columns[k], _KINDS[t]) for k, t in _COLUMNS.items()]
    return pa.RecordBatch.from_arrays(arrays, list(_COLUMNS))


def _word_total(counts: DataFrame) -> int:
    """Number of words counted."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([int(np.frombuffer(c.as_buffer(), np.int64).sum()) for c in batch.column("counts")], pa.int64())], ["n"])

    return counts.where(F.col("kind") == WORDS).select("counts").mapInArrow(add, "n long").agg(F.sum("n")).first()[0] or 0


def run_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; one in seven is held out by a checksum of its id."""
    return score_texts(read_table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
