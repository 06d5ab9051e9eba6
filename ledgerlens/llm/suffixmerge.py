"""Front-coded runs of sorted suffixes and their merge.

In a front-coded run each string is stored as the length of the prefix that it
shares with the string before it, and the rest.  The loser tree below uses those
lengths: two strings that share different lengths with the last output are in
order without a look at their bytes, and equal lengths are compared only from
there on.  A known common prefix is never read again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def front_code(suffixes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shared prefix lengths and the joined rests of sorted rows of bytes, each ``lengths`` long."""
    shared = np.zeros(len(suffixes), np.uint8)
    if len(suffixes) > 1:
        apart = suffixes[1:] != suffixes[:-1]
        shared[1:] = np.minimum(np.where(apart.any(axis=1), apart.argmax(axis=1), suffixes.shape[1]), np.minimum(lengths[1:], lengths[:-1]))
    column = np.arange(suffixes.shape[1])
    return shared, suffixes[(column >= shared[:, None]) & (column < lengths[:, None])]


def decode(shared: bytes, lengths: bytes, rests: bytes) -> Iterator[tuple[int, bytes]]:
    """The strings of a front-coded run, each after the length it shares with the one before."""
    at, last = 0, b""
    for same, length in zip(shared, lengths, strict=True):
        last = last[:same] + rests[at:at + length - same]
        at += length - same
        yield same, last


def merge_runs(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int]]:
    """Merge sorted runs: for each string in order, its run and the length it shares with the string before."""
    width = 1 << max(0, len(runs) - 1).bit_length()
    heads: list[bytes | None] = [None] * width
    shared = [-1] * width
    for k, run in enumerate(runs):
        first = next(run, None)
        if first is not None:
            shared[k], heads[k] = 0, first[1]

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's length is then the one it shares with the winner."""
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        x, y, same = heads[a], heads[b], shared[a]
        if x is None or y is None:
            return a, b
        if x == y:
            shared[b] = len(y)
            return a, b
        while x[same:same + 8] == y[same:same + 8] and same < len(x):
            same += 8
        most = min(len(x), len(y))
        same = min(same, most)
        while same < most and x[same] == y[same]:
            same += 1
        a, b = (a, b) if x[same:same + 1] < y[same:same + 1] else (b, a)
        shared[b] = same
        return a, b

    losers = [0] * width
    row = list(range(width))
    while len(row) > 1:
        pairs = [play(a, b) for a, b in zip(row[::2], row[1::2], strict=True)]
        losers[len(pairs):2 * len(pairs)] = [loser for _, loser in pairs]
        row = [winner for winner, _ in pairs]
    best = row[0]
    while heads[best] is not None:
        yield best, shared[best]
        following = next(runs[best], None)
        shared[best], heads[best] = following or (-1, None)
        node = (width + best) >> 1
        while node:
            other = losers[node]
            if shared[best] == shared[other]:
                best, losers[node] = play(best, other)
            elif shared[best] < shared[other]:
                best, losers[node] = other, best
            node >>= 1
