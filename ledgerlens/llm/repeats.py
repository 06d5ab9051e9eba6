"""Removal of repeated passages with a distributed sparse suffix array.

A byte goes if a string of ``LENGTH`` bytes over it also starts in a document with a
smaller id.  Sorting the suffixes of every byte would move many times the input.
Each string of ``LENGTH`` bytes instead has an anchor, the run of ``GRAM`` bytes in it
with the smallest hash, and equal strings have it at the same place.  So:

1.  Anchors that are in one document only are ruled out by their hashes.
2.  Every task sorts the suffixes that start at its remaining anchors, settles the
    repeats among its own documents, and sends the rest as front-coded runs.
3.  Runs with the same anchors are merged.  The prefix lengths from the merge, and
    the bytes before each anchor, say which strings are equal.
4.  The smallest document keeps a string; the others lose its bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from .keycounts import bucket_bounds, joined
from .suffixmerge import decode, front_code, merge_runs
from .tables import read_table
from .textscan import byte_runs, found_in, least_places, mix64, powers

LENGTH, GRAM = 50, 20
REACH = LENGTH - GRAM  # bytes that a string may have before its anchor
CHUNK_BYTES = 8 << 20
_BYTE_CODES = np.random.default_rng(50).integers(1, 1 << 63, 256, dtype=np.uint64)


def run_hashes(raw: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each position on."""
    if len(raw) < size:
        return np.zeros(0, np.uint64)
    up, down = powers(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[raw] * up[:-1], out=sums[1:])
    return mix64((sums[size:] - sums[:-size]) * down[:len(raw) - size + 1])


def anchored(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all strings of ``LENGTH`` bytes inside one text, the place of each one's anchor, and all gram hashes."""
    grams = run_hashes(raw, GRAM)
    if len(raw) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), grams
    least = least_places(grams, REACH + 1)
    inside = np.ones(len(raw), bool)
    inside[np.maximum(offsets[1:, None] - np.arange(1, LENGTH), 0)[offsets[1:] > 0]] = False
    starts = np.flatnonzero(inside[:len(least)])
    return starts, least[starts], grams


def byte_anchors(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the text and hash of each anchor in a run of texts."""
    _, place, grams = anchored(raw, offsets)
    place = place[np.flatnonzero(np.diff(place, prepend=-1))]
    return np.searchsorted(offsets, place, "right") - 1, grams[place]


def _spans(keys: np.ndarray, row: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges ``(first, last)`` of consecutive string starts as pairs of 32-bit numbers, each with its text's key."""
    if not len(row):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    places = np.unique(row.astype(np.int64) << 32 | start)
    opens = np.flatnonzero(np.diff(places, prepend=-2) != 1)
    first, last = places[opens], places[np.append(opens[1:], len(places)) - 1]
    ranges = (np.stack([first, last], axis=1) & 0x7FFFFFFF).astype(np.int32)
    return keys[first >> 32], ranges.view(np.uint64).reshape(-1)


def _beaten(group: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which members of each group of equal strings have a document with a smaller id in it."""
    order = np.lexsort((doc, group))
    group, doc = group[order], doc[order]
    first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])[:len(group)])
    out = np.empty(len(group), bool)
    out[order] = doc > np.repeat(doc[first], np.diff(np.append(first, len(group))))
    return out


def _batch(schema: dict[str, pa.DataType], rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.values(), strict=True)], list(schema))


def parcels(keys: np.ndarray, values: np.ndarray, buckets: int) -> pa.Table:
    """64-bit values for texts, as one row for each task that will hand them on; a row per text and sender would be far more rows."""
    part = keys % buckets
    order = np.lexsort((keys, part))
    cuts = np.searchsorted(part[order], np.arange(buckets + 1))
    rows = [(p, keys[order[x:y]].tobytes(), values[order[x:y]].tobytes()) for p, (x, y) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if y > x]
    return pa.Table.from_batches([_batch({"part": _INT, "keys": _BYTES, "data": _BYTES}, rows)])


def by_text(sent: DataFrame, name: str) -> DataFrame:
    """Open parcels: ``key`` and all its values, as the binary column ``name``."""

    def gather(table: pa.Table) -> pa.Table:
        keys, data = (joined(table[c], t) for c, t in (("keys", np.int64), ("data", np.uint64)))
        order = np.argsort(keys, kind="stable")
        keys, data = keys[order], data[order].tobytes()
        cuts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
        ends = np.append(cuts[1:], len(keys))
        return pa.table({"key": keys[cuts], name: pa.array([data[8 * x:8 * y] for x, y in zip(cuts.tolist(), ends.tolist(), strict=True)], _BYTES)})

    return sent.groupBy("part").applyInArrow(gather, f"key long, {name} binary")


_PARCELS = "part int, keys binary, data binary"
_LONG, _INT, _BYTES = pa.int64(), pa.int32(), pa.binary()
_ANCHORS = {"bucket": _INT, "settled": _INT, "texts": _BYTES, "anchors": _BYTES}
_RUNS = {"bucket": _INT, "keys": _BYTES, "ranges": _BYTES, "shared": _BYTES, "lengths": _BYTES, "rests": _BYTES, "before": _BYTES, "entries": _BYTES}
_ENTRY = np.dtype([("doc", "<i8"), ("key", "<i8"), ("place", "<i4"), ("low", "u1"), ("high", "u1")])


def shared_anchors(texts: DataFrame, buckets: int, anchors_of: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]] = byte_anchors) -> DataFrame:
    """``key`` and ``anchors``: for each text, 48-bit hashes of its anchors that other texts have too."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, found, size, turn = [], [], 0, 0

        def send() -> pa.RecordBatch:
            nonlocal turn
            anchors = np.unique(np.concatenate(found))
            names = np.concatenate(keys)
            group = anchors >> np.uint64(16)
            first = np.concatenate([[True], group[1:] != group[:-1]])[:len(group)]
            again = ~first | np.append(~first[1:], False)[:len(group)]
            rows = []
            one = anchors[first]
            at = bucket_bounds(one, buckets)
            rows += [(b, 0, names.tobytes(), one[x:y].tobytes()) for b, (x, y) in enumerate(zip(at[:-1], at[1:], strict=True)) if y > x]
            if again.any():  # shared within this task: settled, and dealt out evenly
                turn += 1
                rows.append((int(names[0] + turn) % buckets, 1, names.tobytes(), anchors[again].tobytes()))
            keys.clear()
            found.clear()
            return _batch(_ANCHORS, rows)

        for batch in batches:
            names = batch.column("key").to_numpy()
            for low, high, raw, offsets in byte_runs(batch.column("text")):
                text, anchors = anchors_of(raw, offsets)
                found.append(anchors & ~np.uint64(0xFFFF) | (text + sum(map(len, keys))).astype(np.uint64))
                keys.append(names[low:high])
                size += len(raw)
                if size > 4 * CHUNK_BYTES or sum(map(len, keys)) > 50_000:
                    yield send()
                    size = 0
        if keys:
            yield send()

    def match(table: pa.Table) -> pa.Table:
        parts = [(s, np.frombuffer(k, np.int64), np.frombuffer(a, np.uint64)) for s, k, a in
                 zip(*(table[c].to_pylist() for c in ("settled", "texts", "anchors")), strict=True)]
        own = [a >> np.uint64(16) for s, _, a in parts if not s]
        known, times = np.unique(np.concatenate(own or [np.zeros(0, np.uint64)]), return_counts=True)
        known = known[times > 1]
        out = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
        for settled, keys, anchors in parts:
            if not settled:
                anchors = anchors[found_in(anchors >> np.uint64(16), known)]
            out.append((keys[(anchors & np.uint64(0xFFFF)).astype(np.int64)], anchors >> np.uint64(16)))
        return parcels(*map(np.concatenate, zip(*out, strict=True)), buckets)

    sent = texts.select("key", "text").mapInArrow(collect, "bucket int, settled int, texts binary, anchors binary")
    return by_text(sent.groupBy("bucket").applyInArrow(match, _PARCELS), "anchors")


def at_shared_anchors(grams: np.ndarray, place: np.ndarray, text: np.ndarray, known: list[bytes]) -> np.ndarray:
    """Which strings have an anchor that is ``known`` to be shared; ``place`` and ``text`` are each string's anchor and text."""
    wanted = np.sort(np.concatenate([np.frombuffer(a, np.uint64) | np.uint64(k << 48) for k, a in enumerate(known)]))
    first = np.flatnonzero(np.diff(place, prepend=-1))  # neighbours with one anchor are looked up once
    hit = found_in(grams[place[first]] >> np.uint64(16) | text[first].astype(np.uint64) << np.uint64(48), wanted)
    return np.repeat(hit, np.diff(np.append(first, len(place))))


def repeated_strings(texts: DataFrame, buckets: int) -> DataFrame:
    """``key`` and ``ranges``: starts of the strings in each text that a document with a smaller id has too."""

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            names, ids = batch.column("key").to_numpy(), batch.column("doc_id").to_numpy()
            known = batch.column("anchors").to_pylist()
            for low, high, raw, offsets in byte_runs(batch.column("text")):
                start, place, grams = anchored(raw, offsets)
                text = np.searchsorted(offsets, start, "right") - 1
                hit = at_shared_anchors(grams, place, text, known[low:high])
                start, place, text = start[hit], place[hit], text[hit]
                parts.append((names[low:high], ids[low:high], raw, offsets, start, place, text, run_hashes(raw, LENGTH)[start], grams[place]))
                size += len(raw)
                if size > CHUNK_BYTES:
                    yield _settle_chunk(parts, buckets)
                    parts, size = [], 0
        if parts:
            yield _settle_chunk(parts, buckets)

    schema = "bucket int, keys binary, ranges binary, shared binary, lengths binary, rests binary, before binary, entries binary"
    merged = texts.mapInArrow(sort_runs, schema).groupBy("bucket").applyInArrow(lambda table: parcels(*_merge_bucket(table), buckets), _PARCELS)
    return by_text(merged, "ranges")


def _settle_chunk(parts: list[tuple], buckets: int) -> pa.RecordBatch:
    """Repeats among the texts of a chunk, and front-coded runs of the anchors with a string that is first here."""
    doc = np.concatenate([ids[text] for _, ids, _, _, _, _, text, _, _ in parts])
    beaten = _beaten(np.concatenate([p[7] for p in parts]), doc)
    rows, spans, suffixes, lengths, before, entries, grams = [], [], [], [], [], [], []
    done = 0
    for names, ids, raw, offsets, start, place, text, _, gram in parts:
        lost = beaten[done:done + len(start)]
        done += len(start)
        spans.append(_spans(names, text[lost], start[lost] - offsets[text[lost]]))
        first = np.flatnonzero(np.diff(place, prepend=-1))
        if not len(first):
            continue
        last = np.append(first[1:], len(place)) - 1
        needed = np.add.reduceat(~lost, first) > 0
        first, last = first[needed], last[needed]
        at, own = place[first], text[first]
        padded = np.concatenate([np.zeros(REACH, np.uint8), raw, np.zeros(LENGTH, np.uint8)])
        low, high = at - start[last], at - start[first]  # the strings start so many bytes before the anchor
        suffixes.append(padded[at[:, None] + REACH + np.arange(LENGTH)])
        before.append(np.where(np.arange(REACH) >= REACH - high[:, None], padded[at[:, None] + np.arange(REACH)], 0).astype(np.uint8))
        lengths.append((LENGTH - low).astype(np.uint8))
        entry = np.zeros(len(at), _ENTRY)
        entry["doc"], entry["key"], entry["place"] = ids[own], names[own], at - offsets[own]
        entry["low"], entry["high"] = low, high
        entries.append(entry)
        grams.append(gram[first])
    keys, ranges = map(np.concatenate, zip(*spans, strict=True))
    if len(keys):
        rows.append((int(keys[0]) % buckets, keys.tobytes(), ranges.tobytes(), *[None] * 5))
    if suffixes:
        suffixes, lengths, before, entries, grams = map(np.concatenate, (suffixes, lengths, before, entries, grams))
        suffixes[np.arange(LENGTH) >= lengths[:, None]] = 0
        bucket = (grams % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((suffixes.reshape(-1).view(f"S{LENGTH}"), bucket))
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        for b, (x, y) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            if y > x:
                run = order[x:y]
                shared, rests = front_code(suffixes[run], lengths[run])
                by_column = b"".join(entries[name][run].tobytes() for name in _ENTRY.names)
                parts_of_run = (shared.tobytes(), lengths[run].tobytes(), rests.tobytes(), before[run].tobytes(), by_column)
                rows.append((b, None, None, *map(zstandard.compress, parts_of_run)))
    return _batch(_RUNS, rows)


def _entries(data: bytes, count: int) -> np.ndarray:
    """Entries that were stored column by column."""
    out, at = np.empty(count, _ENTRY), 0
    for name in _ENTRY.names:
        out[name] = np.frombuffer(data, _ENTRY[name], count, at)
        at += count * _ENTRY[name].itemsize
    return out


def _merge_bucket(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Merge the runs of one bucket and find the strings that a smaller document has."""
    parts = table.to_pylist()
    out = [(np.frombuffer(p["keys"] or b"", np.int64), np.frombuffer(p["ranges"] or b"", np.uint64)) for p in parts]
    runs = [{c: zstandard.decompress(p[c]) for c in ("shared", "lengths", "rests", "before", "entries")} for p in parts if p["ranges"] is None]
    if runs:
        merged = np.fromiter((x for pair in merge_runs([decode(p["shared"], p["lengths"], p["rests"]) for p in runs]) for x in pair), np.int64).reshape(-1, 2)
        begin = np.cumsum([0, *(len(p["shared"]) for p in runs)])
        order = np.empty(len(merged), np.int64)
        order[np.argsort(merged[:, 0], kind="stable")] = np.arange(begin[-1])  # a run's strings leave it in their order
        entries = np.concatenate([_entries(p["entries"], len(p["shared"])) for p in runs])[order]
        before = np.frombuffer(b"".join(p["before"] for p in runs), np.uint8).reshape(-1, REACH)[order]
        keys, row = np.unique(entries["key"], return_inverse=True)
        tail = np.zeros(len(entries), np.uint64)
        rows, starts = [], []
        for back in range(REACH + 1):  # strings that start so many bytes before their anchor
            if back:
                tail = mix64(tail + _BYTE_CODES[before[:, REACH - back]])
            has = np.flatnonzero((entries["low"] <= back) & (back <= entries["high"]))
            alike = np.cumsum(merged[:, 1] < LENGTH - back).astype(np.uint64)
            lost = has[_beaten(mix64(tail[has] + mix64(alike[has])), entries["doc"][has])]
            rows.append(row[lost])
            starts.append(entries["place"][lost] - back)
        out.append(_spans(keys, np.concatenate(rows), np.concatenate(starts)))
    keys, ranges = zip(*out, strict=True)
    return np.concatenate(keys), np.concatenate(ranges)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every passage of ``LENGTH`` bytes or more that a document with a smaller id has too.

    Returns one row per row of ``docs``: ``doc_id, n_bytes, n_removed, n_spans``,
    ``kept_text``, ``kept_sha256`` of the bytes that are left, and ``row``, the
    other columns of ``docs``.  A cut may fall inside a character; the rest of that
    character is not in ``kept_text``.  Null texts are read as empty and lose nothing.  A null id counts as smaller than all
    others.  Rows that repeat an id are one document and never cut each other.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    number = F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63)))
    texts = docs.select(F.xxhash64(number, text).alias("key"), number.alias("doc_id"), text.alias("text"), F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("row"))
    marked = texts.join(shared_anchors(texts, buckets).hint("merge"), "key", "left").where("anchors is not null")
    found = repeated_strings(marked, buckets)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist(), strict=True):
                kept = raw = text.encode()
                removed = spans = 0
                if ranges:
                    first, last = np.frombuffer(ranges, np.int32).reshape(-1, 2).T
                    depth = np.bincount(first, minlength=len(raw) + 1) - np.bincount(last + LENGTH, minlength=len(raw) + 1)
                    gone = np.cumsum(depth)[:-1] > 0
                    removed, spans = int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                    kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
                rows.append((len(raw), removed, spans, kept.decode(errors="ignore"), hashlib.sha256(kept).hexdigest()))
            done = _batch({"n_bytes": _LONG, "n_removed": _LONG, "n_spans": _LONG, "kept_text": pa.string(), "kept_sha256": pa.string()}, rows)
            yield pa.RecordBatch.from_arrays([batch.column("row"), *done.columns], ["row", *done.schema.names])

    cuttable = texts.join(found.hint("merge"), "key", "left")  # reads every column, so that the shuffle of the texts serves both joins
    schema = StructType([cuttable.schema["row"], *(StructField(n, LongType()) for n in ("n_bytes", "n_removed", "n_spans")),
                         StructField("kept_text", StringType()), StructField("kept_sha256", StringType())])
    return cuttable.mapInArrow(cut, schema).select(F.col(f"row.`{id_col}`").cast("long").alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept_text", "kept_sha256", "row")


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``n_chars`` counted anew; every row stays."""
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("int")}
    return remove_repeats(docs).select(*[(new[c] if c in new else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def run_repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What repeat removal takes from every document, with a checksum of the rest."""
    return remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text")).drop("kept_text", "row")
