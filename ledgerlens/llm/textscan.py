"""Vectorised word scanning of Arrow string batches.

A batch's UTF-8 bytes are hashed as one NumPy array: a running polynomial sum
gives every word's 64-bit hash without a Python step per word.  Texts are
taken in runs of about a megabyte, so memory follows the longest text and
not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

RUN_BYTES = 1 << 20
RUN_TEXTS = 10_000

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_CODES = np.random.default_rng(71).integers(1, 1 << 63, 256, dtype=np.uint64)
EXACT_CODES = _CODES.copy()
_CODES[65:91] = _CODES[97:123]  # A-Z hash as a-z
_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is True outside the given inclusive byte ranges."""
    table = np.ones(256, bool)
    for low, high in ranges:
        table[low:high + 1] = False
    return table


#: Words are runs of bytes other than blanks and the controls from tab to carriage return.
NOT_BLANK = byte_class((0x20, 0x20), (0x09, 0x0D))


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the hash multiplier and of its inverse, modulo 2**64."""
    if len(_POWERS[0]) < n:
        size = max(n, RUN_BYTES + 1)
        for k, base in enumerate((_MULTIPLIER, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.multiply.accumulate(steps)
    return _POWERS[0][:n], _POWERS[1][:n]


def byte_runs(texts: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first, last, bytes, offsets)`` for consecutive runs of texts.

    A run has at most ``RUN_TEXTS`` texts.  ``offsets`` has one entry more than
    there are texts in the run, counted from the run's first byte.  Nulls must have been filled before.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + run_bytes, "right")) - 1)
        last = min(last, first + RUN_TEXTS)
        yield first, last, raw[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(raw: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = NOT_BLANK, codes: np.ndarray = _CODES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a run and each text's first word (one entry more than texts).

    A-Z hash as a-z, unless ``codes`` is ``EXACT_CODES``.
    """
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = in_word[raw]
    edges = offsets[:-1][offsets[:-1] < len(raw)]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[edges] = inside[edges]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    ends = offsets[1:][offsets[1:] > 0] - 1
    closes[ends] = inside[ends]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, down = powers(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(codes[raw] * up[:-1], out=sums[1:])
    return mix64((sums[end] - sums[start]) * down[start]), np.searchsorted(start, offsets)


def found_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``values`` are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def joined_ranges(begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each ``begin`` on, ``sizes`` many, joined."""
    return np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def least_places(hashes: np.ndarray, span: int) -> np.ndarray:
    """Place of the smallest of each ``span`` neighbouring hashes, judged by their upper 33 bits; the first of equal ones."""
    place = np.uint64((1 << 31) - 1)
    least = hashes & ~place | np.arange(len(hashes), dtype=np.uint64) & place
    width = 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return (np.minimum(least[:len(least) - (span - width)], least[span - width:]) & place).astype(np.int64)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` consecutive words from each position on; the last ``size - 1`` positions are left out."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(0xBF58476D1CE4E5B9) + words[k:k + n]
    return mix64(total)
