"""Near-duplicate documents: MinHash banding, exact verification, connected components.

1.  Each text becomes a set of hashed five-word shingles and the minima of
    128 universal hash functions over the set, cut into 32 bands of four.
2.  Texts with equal sets form one class; only one text of a class goes on.
3.  Texts that agree in a band are compared by their signatures.  Pairs whose
    estimated similarity is far below the threshold are dropped there, and what
    is left falls into clusters that no link leaves.
4.  Inside a cluster the full shingle sets decide.
5.  Connected components over the confirmed links name the groups.

A pair at the threshold shares a band with probability 1 - 5e-6.  Large buckets
and clusters are cut into blocks and compared block by block, so no task holds
a whole group, and each task returns a spanning forest of its links, never the
pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .tables import read_table, settle, texts_by_id
from .textscan import byte_runs, mix64, shingle_hashes, word_hashes

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 32, 4
MIN_SIMILARITY_PERCENT = 75
SIGNATURE_FLOOR = 0.55  # five standard deviations under the threshold
BUCKET_BLOCK = 512  # signatures of one side of a comparison
CLUSTER_BLOCK = 400_000  # shingles of one side of a comparison
CLUSTER_TEXTS = 1024  # and texts, since memory grows with the square of their number

_RNG = np.random.default_rng(5)
_SCALE = (_RNG.integers(0, 1 << 31, BANDS * BAND_ROWS, dtype=np.uint32) << np.uint32(1)) | np.uint32(1)
_SHIFT = _RNG.integers(0, 1 << 32, BANDS * BAND_ROWS, dtype=np.uint32)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle, an empty one has none."""
    for _, _, raw, offsets in byte_runs(texts):
        words, first = word_hashes(raw, offsets)
        shingles = shingle_hashes(words, SHINGLE_WORDS)
        for low, high in zip(first[:-1], first[1:], strict=True):
            if high - low >= SHINGLE_WORDS:
                yield np.unique(shingles[low:high - SHINGLE_WORDS + 1])
            elif high > low:
                yield shingle_hashes(words[low:high], high - low) + np.uint64(high - low)
            else:
                yield np.zeros(0, np.uint64)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function ``a * x + b mod 2**32`` over a non-empty set."""
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_SCALE), 0xFFFFFFFF, np.uint32)
    for low in range(0, len(keys), 2048):
        part = keys[low:low + 2048]
        np.minimum(least, (_SCALE[:, None] * part + _SHIFT[:, None]).min(axis=1), out=least)
    return least


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weights = mix64(np.arange(1, BAND_ROWS + 1, dtype=np.uint64))
    for batch in batches:
        sizes, digests, bands, sketches = [], [], [], []
        for found in shingle_sets(batch.column("text")):
            sizes.append(len(found))
            if not len(found):
                digests.append(None)
                bands.append([])
                sketches.append(b"")
                continue
            least = minima(found)
            rows = least.reshape(BANDS, BAND_ROWS).astype(np.uint64)
            keys = mix64((rows * weights).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
            digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
            bands.append(keys.view(np.int64))
            sketches.append((least >> np.uint32(8)).astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
            ["doc_id", "n_shingles", "digest", "bands", "sketch"])


def spanning_forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Edges ``(seed, member)`` that join what a symmetric boolean matrix links."""
    left = linked.sum(axis=1) > 1
    edges = []
    while left.any():
        seed = int(left.argmax())
        left[seed] = False
        front = np.array([seed])
        while len(front):
            front = np.flatnonzero(linked[front].any(axis=0) & left)
            left[front] = False
            edges += [(seed, int(x)) for x in front]
    return edges


def in_blocks(df: DataFrame, group: str, blocks: Column) -> DataFrame:
    """Deal a group's rows into ``blocks`` blocks and repeat each for every pair of blocks it is in.

    A group of one block stays as it is.  Adds ``p`` and ``q``, the pair, and
    ``side``, the row's own block; ``(group, p, q)`` is what one comparison sees.
    """
    return (
        df.withColumn("blocks", blocks.cast("int"))
        .withColumn("side", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("p", F.least("side", "other")).withColumn("q", F.greatest("side", "other"))
        .drop("blocks", "other")
        .repartition(group, "p", "q").sortWithinPartitions(group, "p", "q", "doc_id")
    )


def compare_groups(df: DataFrame, group: str, payload: str, link: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """Edges ``(u, v)`` that ``link`` finds among the payloads of each sorted ``(group, p, q)``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        loads: list[bytes] = []
        at, found = None, []

        def close() -> None:
            if len(ids) > 1:
                found.extend((ids[a], ids[b]) for a, b in spanning_forest(link(loads)))

        def flush() -> pa.RecordBatch:
            pairs = np.array(found, np.int64).reshape(-1, 2)
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["u", "v"])

        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in (group, "p", "q")), strict=True)
            for key, doc, load in zip(keys, batch.column("doc_id").to_pylist(), batch.column(payload).to_pylist(), strict=True):
                if key != at:
                    close()
                    at, ids, loads = key, [], []
                ids.append(doc)
                loads.append(load)
            yield flush()
        close()
        yield flush()

    return df.select(group, "p", "q", "doc_id", payload).mapInArrow(compare, "u long, v long")


def likely_links(sketches: list[bytes]) -> np.ndarray:
    """Which signatures agree often enough that their texts may be linked."""
    rows = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(sketches), -1)
    out = np.empty((len(rows), len(rows)), bool)
    for k in range(0, len(rows), 64):
        out[k:k + 64] = (rows[k:k + 64, None] == rows[None]).mean(axis=2) >= SIGNATURE_FLOOR
    return out


def true_links(sets: list[bytes]) -> np.ndarray:
    """Which shingle sets overlap enough: 100 * intersection >= 75 * union, counted on the full sets."""
    arrays = [np.frombuffer(x, np.uint64) for x in sets]
    sizes = np.array([len(x) for x in arrays], np.int64)
    if len(arrays) == 2:
        shared = np.full((2, 2), len(np.intersect1d(*arrays, assume_unique=True)), np.int64)
        np.fill_diagonal(shared, sizes)
    else:
        _, column, count = np.unique(np.concatenate(arrays), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(arrays)), sizes)
        kept = count[column] > 1
        column, row = (np.cumsum(count > 1) - 1)[column[kept]], row[kept]
        order = np.argsort(column, kind="stable")
        column, row = column[order], row[order]
        shared = np.zeros((len(arrays), len(arrays)), np.float64)
        width = 4096
        for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            a, b = np.searchsorted(column, (low, low + width))
            has = np.zeros((len(arrays), width), np.float32)
            has[row[a:b], column[a:b] - low] = 1
            shared += has @ has.T
        shared = shared.astype(np.int64)
        np.fill_diagonal(shared, sizes)
    return 100 * shared >= MIN_SIMILARITY_PERCENT * (sizes[:, None] + sizes - shared)


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([x.tobytes() for x in shingle_sets(batch.column("text"))], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sets], ["doc_id", "shingles"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group near-duplicate texts: one row per document id.

    Returns ``doc_id, n_shingles, component_id, kept``: the size of the text's
    shingle set, the smallest id of its group and whether the row is that
    id.  Texts without words (empty or null) link with nothing.  Rows that
    repeat an id count as one document with the union of their links; rows
    without an id are left out.  Other columns of ``docs`` are not read.
    """
    texts = texts_by_id(docs, id_col, text_col).where("doc_id is not null")
    signed = settle(texts.mapInArrow(
        _sign, "doc_id long, n_shingles long, digest binary, bands array<long>, sketch binary"))
    classes = signed.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("head"))
    members = settle(signed.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left")
                     .select("doc_id", "n_shingles", "head"))
    heads = members.where("doc_id = head").select("doc_id").distinct()
    heads = settle(signed.join(heads, "doc_id", "left_semi").dropDuplicates(["doc_id", "digest"]))

    in_band = heads.select("doc_id", F.explode("bands").alias("band"))
    buckets = in_band.groupBy("band").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("who"))
    buckets = buckets.where("n > 1").groupBy("n", "who").agg(F.min("band").alias("band")).select("band", "n")
    bucketed = in_band.join(buckets, "band").join(heads.select("doc_id", "sketch"), "doc_id")
    likely = compare_groups(in_blocks(bucketed, "band", F.ceil(F.col("n") / BUCKET_BLOCK)), "band", "sketch", likely_links)

    clusters = connected_components(likely).select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
    clusters = settle(clusters.unionByName(clusters.select(F.col("cluster").alias("doc_id"), "cluster").distinct()))
    sizes = clusters.join(heads.select("doc_id", "n_shingles"), "doc_id").groupBy("cluster").agg(
        F.ceil(F.greatest(F.sum("n_shingles") / CLUSTER_BLOCK, F.count("*") / CLUSTER_TEXTS)).alias("n_blocks"))
    sets = texts.join(clusters, "doc_id", "left_semi").mapInArrow(_with_sets, "doc_id long, shingles binary")
    clustered = sets.join(clusters, "doc_id").join(sizes, "cluster")
    links = compare_groups(in_blocks(clustered, "cluster", F.col("n_blocks")), "cluster", "shingles", true_links)
    same_id = members.where("head <> doc_id").select(F.col("doc_id").alias("u"), F.col("head").alias("v"))
    repeated = members.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    links = links.unionByName(same_id.join(repeated, F.col("u") == F.col("doc_id"), "left_semi"))

    groups = connected_components(links).select(F.col("node").alias("head"), "component")
    found = members.join(groups, "head", "left").withColumn("component_id", F.coalesce("component", "head", "doc_id"))
    found = found.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"), F.min("component_id").alias("component_id"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without the near duplicates of a document with a smaller id; rows without an id stay."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(read_table(spark, folder, "documents"))
