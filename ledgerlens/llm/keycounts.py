"""Exact counts of 64-bit keys, exchanged as sorted blocks.

A task adds up its own keys first and sends one block per range of keys, so a
key that fills a third of the input travels once per task and not once per row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_SCHEMA = "kind int, bucket int, keys binary, counts binary"


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sum of each one's counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


def bucket_bounds(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each of ``buckets`` ranges of the 64-bit numbers begins in sorted ``keys``, and the end; keys with the same upper 16 bits stay together."""
    edges = np.array([(k << 16) // buckets << 48 for k in range(buckets)], np.uint64)
    return np.append(np.searchsorted(keys, edges), len(keys))


class Tally:
    """Running counts of one kind of key within a task."""

    def __init__(self, kind: int, buckets: int, most: int = 4_000_000) -> None:
        self.kind, self.buckets, self.most = kind, buckets, most
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.size, self.settled = 0, 0

    def add(self, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Count ``keys``; yields blocks when too many distinct keys are held."""
        found = np.unique(keys, return_counts=True)
        self.parts.append(found)
        self.size += len(found[0])
        if self.size > max(self.most, 2 * self.settled):
            self.merge()
            if self.settled > self.most:
                yield from self.blocks()

    def merge(self) -> None:
        """Join the parts held so far into one."""
        if self.parts:
            self.parts = [add_up(*map(np.concatenate, zip(*self.parts, strict=True)))]
            self.size = self.settled = len(self.parts[0][0])

    def blocks(self) -> Iterator[pa.RecordBatch]:
        """Hand over everything held, one block per bucket."""
        self.merge()
        for keys, counts in self.parts:
            at = bucket_bounds(keys, self.buckets)
            rows = [(self.kind, b, keys[x:y].tobytes(), counts[x:y].astype(np.int64).tobytes())
                    for b, (x, y) in enumerate(zip(at[:-1], at[1:], strict=True)) if y > x]
            columns = list(zip(*rows, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.binary(), pa.binary()), strict=True)],
                ["kind", "bucket", "keys", "counts"])
        self.parts, self.size, self.settled = [], 0, 0


def joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The blocks of a binary column as one array."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def total_counts(blocks: DataFrame) -> DataFrame:
    """One block per kind and bucket with each key's count over all tasks."""

    def total(table: pa.Table) -> pa.Table:
        keys, counts = add_up(joined(table["keys"], np.uint64), joined(table["counts"], np.int64))
        return pa.table({"kind": table["kind"][:1], "bucket": table["bucket"][:1],
                         "keys": pa.array([keys.tobytes()], pa.binary()), "counts": pa.array([counts.tobytes()], pa.binary())})

    return blocks.groupBy("kind", "bucket").applyInArrow(total, BLOCK_SCHEMA)
