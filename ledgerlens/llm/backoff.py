"""A weighted backoff automaton over bytes.

States are contexts of up to five bytes.  An arc carries the smoothed log10
probability of a byte after its context; a byte without an arc follows the
failure arc to the next shorter context and pays that arc's weight.  Smoothing
is of the Witten-Bell kind: a context leaves weight to shorter ones for each
distinct byte seen after it.  The probabilities of all bytes after any state sum
to one.
"""

from __future__ import annotations

import numpy as np

from .keycounts import add_up

ORDER = 6
SHORT = 3  # strings of so many bytes are few enough, 2**24 at most, to be held everywhere
LEFT_PER_BYTE = 8  # counts left to shorter contexts for each distinct byte seen
ROOT = 0
LANES = 4096
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def gram_codes(stream: np.ndarray) -> np.ndarray:
    """The ``ORDER`` bytes that end at each byte of ``stream``; what lies before a line end inside them reads as zeros."""
    padded = np.concatenate([np.zeros(ORDER - 2, np.uint8), np.full(1, 10, np.uint8), stream]).astype(np.uint64)
    n = len(stream)
    code = padded[ORDER - 1:].copy()
    ended = np.zeros(n, bool)
    for k in range(1, ORDER):
        byte = padded[ORDER - 1 - k:ORDER - 1 - k + n]
        code |= np.where(ended, np.uint64(0), byte) << np.uint64(8 * k)
        ended |= byte == 10
    return code


def log_chances(codes: np.ndarray, short: tuple[np.ndarray, np.ndarray], long: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The log10 probability of the last byte of each string of ``ORDER`` bytes, seen or not, after the others.

    ``short`` holds the codes and counts of all strings of ``SHORT`` bytes.  ``long``
    holds those of ``ORDER`` bytes; only strings with the same ``SHORT`` bytes
    before the last one bear on each other.
    """
    counts = np.bincount((short[0] & np.uint64(255)).astype(int), short[1], 256)
    kinds = max(1, np.count_nonzero(counts))
    chance = ((counts + kinds / 256) / (counts.sum() + kinds))[(codes & np.uint64(255)).astype(int)]
    for n in range(2, ORDER + 1):
        kept, times = short if n <= SHORT else long
        if not len(kept):
            continue
        mask = np.uint64((1 << 8 * n) - 1)
        grams, seen = add_up(kept & mask, times)
        contexts, own = np.unique(grams >> np.uint64(8), return_inverse=True)
        total, left = np.bincount(own, seen), LEFT_PER_BYTE * np.bincount(own)
        tail = codes & mask
        c = np.minimum(np.searchsorted(contexts, tail >> np.uint64(8)), len(contexts) - 1)
        g = np.minimum(np.searchsorted(grams, tail), len(grams) - 1)
        after = (np.where(grams[g] == tail, seen[g], 0) + left[c] * chance) / (total[c] + left[c])
        within = tail >> np.uint64(8 * (n - 1)) > 0  # zeros stand for what lies before a text
        chance = np.where(within & (contexts[c] == tail >> np.uint64(8)), after, chance)
    return np.log10(chance)


def whole_contexts(codes: np.ndarray, seen: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Of sorted strings of one length, those whose context, all bytes but the last, was seen ``least`` times."""
    _, own = np.unique(codes >> np.uint64(8), return_inverse=True)
    kept = np.bincount(own, seen)[own] >= least
    return codes[kept], seen[kept]


class Automaton:
    """``grams[n]`` holds sorted codes and counts of byte strings of length ``n``.

    Of a context that is held, every string seen is held, and so are all shorter
    endings of the context.  A byte without an arc was therefore never seen in
    that context, and the failure arc gives its exact probability.
    """

    def __init__(self, grams: dict[int, tuple[np.ndarray, np.ndarray]]) -> None:
        contexts = {n: np.unique(grams[n + 1][0] >> np.uint64(8)) for n in range(1, ORDER) if n + 1 in grams}
        base, first = {0: ROOT}, 1
        for n, codes in contexts.items():
            base[n], first = first, first + len(codes)

        def state(codes: np.ndarray, longest: int) -> np.ndarray:
            """The longest context, of ``longest`` bytes at most, that ends each code."""
            out = np.zeros(len(codes), np.int64)
            for n in range(1, longest + 1):
                if n in contexts and len(contexts[n]):
                    tail = codes & np.uint64((1 << 8 * n) - 1)
                    at = np.minimum(np.searchsorted(contexts[n], tail), len(contexts[n]) - 1)
                    out = np.where(contexts[n][at] == tail, base[n] + at, out)
            return out

        self.fail, self.weight = np.zeros(first, np.int32), np.zeros(first, np.float32)
        self.longest = np.zeros(first, bool)
        counts = np.zeros(256)
        if 1 in grams:
            counts[grams[1][0].astype(int)] = grams[1][1]
        kinds = max(1, np.count_nonzero(counts))
        lower = {0: (np.arange(256, dtype=np.uint64), (counts + kinds / 256) / (counts.sum() + kinds))}
        target = state(lower[0][0], 1)
        arcs = [(lower[0][0], lower[0][1], target, (target != ROOT) | (counts == 0))]
        for n, codes in contexts.items():
            grams_n, seen = grams[n + 1]
            own = np.searchsorted(codes, grams_n >> np.uint64(8))
            total, left = np.bincount(own, seen, len(codes)), LEFT_PER_BYTE * np.bincount(own, minlength=len(codes))
            short = grams_n & np.uint64((1 << 8 * n) - 1)
            before = lower[n - 1][1][np.searchsorted(lower[n - 1][0], short)]
            within = codes >> np.uint64(8 * (n - 1)) > 0  # zeros stand for what lies before a text and say nothing
            chance = np.where(within[own], (seen + left[own] * before) / (total + left)[own], before)
            lower[n] = (grams_n, chance)
            at, size = slice(base[n], base[n] + len(codes)), min(n + 1, ORDER - 1)
            self.weight[at] = np.where(within, np.log10(left / (total + left)), 0)
            self.fail[at] = state(codes, n - 1)
            self.longest[at] = n == ORDER - 1
            target = state(grams_n, size)
            # A line end forgets all before it; otherwise a context that was seen must not be cut short.
            sure = (target >= base.get(size, first)) | (grams_n & np.uint64(255) == 10)
            arcs.append(((base[n] + own).astype(np.uint64) << np.uint64(8) | grams_n & np.uint64(255), chance, target, sure))
        keys, chance, target, sure = map(np.concatenate, zip(*arcs, strict=True))
        self._store(keys, np.log10(chance).astype(np.float32), target.astype(np.int32), sure)

    def _store(self, keys: np.ndarray, logs: np.ndarray, target: np.ndarray, sure: np.ndarray) -> None:
        """Lay the arcs out in an open hash table that is at most a quarter full."""
        bits = max(10, int(4 * len(keys)).bit_length())
        self.shift, mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, np.uint64(0xFFFFFFFFFFFFFFFF))
        self.logs, self.target = np.zeros(1 << bits, np.float32), np.zeros(1 << bits, np.int32)
        self.sure = np.zeros(1 << bits, bool)
        left, slot = np.arange(len(keys)), (keys * _SPREAD >> self.shift).astype(np.int64)
        while len(left):
            free = self.keys[slot] == np.uint64(0xFFFFFFFFFFFFFFFF)
            self.keys[slot[free]] = keys[left[free]]
            placed = self.keys[slot] == keys[left]
            self.logs[slot[placed]], self.target[slot[placed]] = logs[left[placed]], target[left[placed]]
            self.sure[slot[placed]] = sure[left[placed]]
            left, slot = left[~placed], (slot[~placed] + 1) & mask

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each arc in the table, or -1."""
        slot = (keys * _SPREAD >> self.shift).astype(np.int64)
        found = self.keys[slot]
        wrong = np.flatnonzero(found != keys)
        while len(wrong):
            gone = self.keys[slot[wrong]] == np.uint64(0xFFFFFFFFFFFFFFFF)
            slot[wrong[gone]] = -1
            wrong = wrong[~gone]
            slot[wrong] = (slot[wrong] + 1) & (len(self.keys) - 1)
            wrong = wrong[self.keys[slot[wrong]] != keys[wrong]]
        return slot

    def read(self, stream: np.ndarray) -> np.ndarray:
        """The log10 probability of each byte, read from left to right; every text ends with a line end.

        A byte reads as NaN if it follows a context that was seen but is not held.

        The stream is cut into lanes that are read side by side.  A lane first
        reads the bytes before it, as many as a state remembers, and so
        enters its own part in the state of an unbroken reading.
        """
        if not len(stream):
            return np.zeros(0, np.float32)
        width, warm = -(-len(stream) // LANES), ORDER - 1
        padded = np.full(warm + width * LANES, 10, np.uint64)
        padded[warm:warm + len(stream)] = stream
        lanes = np.lib.stride_tricks.sliding_window_view(padded, warm + width)[::width].T.copy()
        out = np.zeros((width, LANES), np.float32)
        at, sure = np.full(LANES, ROOT, np.int64), np.ones(LANES, bool)
        for t, byte in enumerate(lanes):
            slot = self._find(at.astype(np.uint64) << np.uint64(8) | byte)
            paid = np.zeros(LANES, np.float32)
            lost = np.flatnonzero(slot < 0)
            while len(lost):
                paid[lost] += self.weight[at[lost]]
                at[lost] = self.fail[at[lost]]
                slot[lost] = self._find(at[lost].astype(np.uint64) << np.uint64(8) | byte[lost])
                lost = lost[slot[lost] < 0]
            if t >= warm:
                out[t - warm] = np.where(sure, paid + self.logs[slot], np.nan)
            at = self.target[slot].astype(np.int64)
            sure = sure & self.sure[slot] | self.longest[at]
        return out.T.reshape(-1)[:len(stream)]
