"""Removal of repeated passages of words with suffix trees, one for each group of prefixes.

A window is ``WINDOW`` consecutive words of one document.  A word goes if a window over
it also starts in a document with a smaller id.

1.  Every window has an anchor, the run of ``GRAM`` words in it with the smallest hash.
    Equal windows have equal anchors, so windows whose anchor stands in one text only
    are ruled out.  Neighbouring windows with one anchor travel together as a passage.
2.  A task builds suffix trees over its windows from the root down.  Windows are split by
    prefixes of as many words as it takes for a group to fit in memory.  Below that, only
    nodes with several documents grow children.  Nodes ``WINDOW`` words deep are the repeats.
3.  The same is done first among the texts of one task.  Windows that lose there to a
    smaller document are not sent, so a passage that a third of all texts hold
    reaches the task that compares it once per sender.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from .repeats import at_shared_anchors, by_text, parcels, shared_anchors
from .tables import read_table
from .textscan import EXACT_CODES, byte_runs, found_in, joined_ranges, least_places, mix64, shingle_hashes, word_hashes

WINDOW, GRAM = 13, 5
SUBTREE = 2_000_000  # windows in a group whose tree is built at once
CHUNK_BYTES = 32 << 20  # text that a task compares before it sends passages
_PASSAGES = "bucket int, lost_keys binary, lost_ranges binary, words binary, windows binary, docs binary, keys binary, starts binary"


def anchored_windows(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, text and anchor place of each window, and the hashes of all runs of ``GRAM`` words.

    ``words`` are the word hashes of several texts, of which text k begins at ``first[k]``.
    """
    grams = shingle_hashes(words, GRAM)
    if len(words) < WINDOW:
        return *[np.zeros(0, np.int64)] * 3, grams
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    starts = np.flatnonzero(text[:len(words) - WINDOW + 1] == text[WINDOW - 1:])
    return starts, text[starts], least_places(grams, WINDOW - GRAM + 1)[starts], grams


def word_anchors(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the text and hash of each anchor in a run of texts."""
    _, text, place, grams = anchored_windows(*word_hashes(raw, offsets, codes=EXACT_CODES))
    new = np.flatnonzero(np.diff(place, prepend=-1))
    return text[new], grams[place[new]]


def prefix_groups(words: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Split windows into groups of at most ``SUBTREE``, each with the number of first words that its members share.

    A prefix that is too frequent gets another word; windows alike in all words stay together.
    """
    waiting = [(np.arange(len(starts)), 0)]
    while waiting:
        members, depth = waiting.pop()
        if len(members) <= SUBTREE or depth == WINDOW:
            yield members, depth
            continue
        following = words[starts[members] + depth]
        order = np.argsort(following)
        members, following = members[order], following[order]
        cuts = np.concatenate([[0], np.flatnonzero(following[1:] != following[:-1]) + 1, [len(members)]])
        done = 0
        while done < len(members):
            end = cuts[np.searchsorted(cuts, done + SUBTREE, "right") - 1]
            if end > done:  # prefixes that fit together
                waiting.append((members[done:end], depth))
            else:
                end = cuts[np.searchsorted(cuts, done, "right")]
                waiting.append((members[done:end], depth + 1))
            done = end


def repeated_windows(words: np.ndarray, starts: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which windows also start in a document with a smaller id."""
    lost = np.zeros(len(starts), bool)
    for members, depth in prefix_groups(words, starts):
        node = np.zeros(len(members), np.uint64)  # a node is named by a hash of the path to it
        while True:
            opens = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]])[:len(node)])
            if not len(opens):
                break
            sizes = np.diff(np.append(opens, len(node)))
            least = np.repeat(np.minimum.reduceat(docs[members], opens), sizes)
            if depth == WINDOW:
                lost[members] = docs[members] > least
                break
            shared = np.repeat(np.maximum.reduceat(docs[members], opens), sizes) > least
            members, node = members[shared], node[shared]
            node = mix64(node + words[starts[members] + depth])
            order = np.argsort(node)
            members, node, depth = members[order], node[order], depth + 1
    return lost


def _ranges(keys: np.ndarray, text: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' keys and the first and last of consecutive starts, two 32-bit numbers in one; ``keys[text]`` is a text's key."""
    places = np.unique(text.astype(np.int64) << 32 | start)
    opens = np.flatnonzero(np.diff(places, prepend=-2) != 1)
    first, last = places[opens], places[np.append(opens[1:], len(places))[:len(opens)] - 1]
    return keys[first >> 32], np.stack([first, last], axis=1).astype(np.int32).view(np.uint64).reshape(-1)


def _send_passages(chunk: list[tuple[np.ndarray, ...]], buckets: int) -> pa.RecordBatch:
    """Compare the windows of a task's texts, and make a row for each bucket of passages that lost to no text here."""
    lengths = [len(part[0]) for part in chunk]
    words = np.concatenate([part[0] for part in chunk])
    shift = np.repeat(np.cumsum([0, *lengths[:-1]]), [len(part[1]) for part in chunk])
    starts, places, anchors, docs, keys, inside = (np.concatenate([part[k] for part in chunk]) for k in range(1, 7))
    starts, places = starts + shift, places + shift
    lost = repeated_windows(words, starts, docs)
    known, text = np.unique(keys[lost], return_inverse=True)
    lost_keys, lost_ranges = _ranges(known, text, inside[lost])
    rows = [(int(starts[0]) % buckets, lost_keys.tobytes(), lost_ranges.tobytes(), *[None] * 5)] if len(lost_keys) else []

    starts, places, anchors, docs, keys, inside = (x[~lost] for x in (starts, places, anchors, docs, keys, inside))
    opens = np.flatnonzero((np.diff(starts, prepend=-2) != 1) | (np.diff(places, prepend=-1) != 0))
    windows = np.diff(np.append(opens, len(starts)))
    bucket = (anchors[opens] % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(cuts)).tolist():
        mine = order[cuts[b]:cuts[b + 1]]
        at = opens[mine]
        passage = words[joined_ranges(starts[at], windows[mine] + WINDOW - 1)]
        rows.append((b, None, None, *(x.tobytes() for x in (passage, windows[mine], docs[at], keys[at], inside[at]))))
    columns = zip(*rows, strict=True) if rows else [()] * 8
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int32(), *[pa.binary()] * 7], strict=True)],
                                      [c.split()[0] for c in _PASSAGES.split(", ")])


def repeated_passages(texts: DataFrame, buckets: int) -> DataFrame:
    """``key`` and ``ranges``: the windows of each text that a document with a smaller id has too.

    ``texts`` has ``key, doc_id, text`` and ``anchors``, the shared anchors of each text.  All
    its columns are read, so that the caller's shuffle of the texts can be used again.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, size = [], 0
        for batch in batches:
            keys, ids, known = batch.column("key").to_numpy(), batch.column("doc_id").to_numpy(), batch.column("anchors").to_pylist()
            for low, high, raw, offsets in byte_runs(batch.column("text")):
                words, first = word_hashes(raw, offsets, codes=EXACT_CODES)
                starts, text, places, grams = anchored_windows(words, first)
                hit = at_shared_anchors(grams, places, text, known[low:high])
                starts, text, places = starts[hit], text[hit], places[hit]
                if len(starts):
                    chunk.append((words, starts, places, grams[places], ids[low:high][text], keys[low:high][text], starts - first[text]))
                size += len(raw)
                if size > CHUNK_BYTES and chunk:
                    yield _send_passages(chunk, buckets)
                    chunk, size = [], 0
        if chunk:
            yield _send_passages(chunk, buckets)

    def compare(table: pa.Table) -> pa.Table:
        column = lambda name, kind: np.frombuffer(b"".join(x for x in table[name].to_pylist() if x), kind)
        windows = column("windows", np.int64)
        lengths = windows + WINDOW - 1
        starts = joined_ranges(np.cumsum(lengths) - lengths, windows)
        lost = repeated_windows(column("words", np.uint64), starts, np.repeat(column("docs", np.int64), windows))
        known, text = np.unique(column("keys", np.int64), return_inverse=True)
        keys, ranges = _ranges(known, np.repeat(text, windows)[lost], joined_ranges(column("starts", np.int64), windows)[lost])
        return parcels(np.append(column("lost_keys", np.int64), keys), np.append(column("lost_ranges", np.uint64), ranges), buckets)

    sent = texts.mapInArrow(collect, _PASSAGES)
    return by_text(sent.groupBy("bucket").applyInArrow(compare, "part int, keys binary, data binary"), "ranges")


def remove_repeated_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word of passages of ``WINDOW`` words or more that a document with a smaller id has too.

    Words are parted by blanks and the controls from tab to carriage return, and compared
    by 64-bit hashes.  Returns one row per row of ``docs``: ``doc_id, n_words, n_removed``,
    ``kept_text`` (the other words, one blank apart), ``kept_sha256`` of it, and ``row``,
    the other columns of ``docs``.  Null and empty texts have no words.  A null id counts
    as smaller than all others.  Rows that repeat an id never cut each other.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    number = F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63)))
    texts = docs.select(F.xxhash64(number, text).alias("key"), number.alias("doc_id"), text.alias("text"), F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("row"))
    marked = texts.join(shared_anchors(texts, buckets, word_anchors).hint("merge"), "key", "left").where("anchors is not null")
    found = repeated_passages(marked, buckets)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept, digests = [], [], [], []
            for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist(), strict=True):
                words = text.encode().split()
                counts.append(len(words))
                if ranges:
                    first, last = np.frombuffer(ranges, np.int32).reshape(-1, 2).T
                    depth = np.bincount(first, minlength=len(words) + 1) - np.bincount(last + WINDOW, minlength=len(words) + 1)
                    words = [w for w, over in zip(words, np.cumsum(depth).tolist(), strict=False) if not over]
                left = b" ".join(words)
                removed.append(counts[-1] - len(words))
                kept.append(left.decode())
                digests.append(hashlib.sha256(left).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string()), pa.array(digests, pa.string())],
                                             ["row", "n_words", "n_removed", "kept_text", "kept_sha256"])

    cuttable = texts.join(found.hint("merge"), "key", "left")
    schema = StructType([cuttable.schema["row"], StructField("n_words", LongType()), StructField("n_removed", LongType()),
                         StructField("kept_text", StringType()), StructField("kept_sha256", StringType())])
    return cuttable.mapInArrow(cut, schema).select(F.col(f"row.`{id_col}`").cast("long").alias("doc_id"), "n_words", "n_removed", "kept_text", "kept_sha256", "row")


def run_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many words repeated passages take from every document, with a checksum of the rest."""
    return remove_repeated_words(read_table(spark, folder, "documents").select("doc_id", "text")).drop("kept_text", "row")
