"""Canonical length-limited Huffman coding of integer ids with NumPy."""

from __future__ import annotations

import numpy as np


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Optimal code length of at most ``limit`` bits per symbol, by
    package-merge. ``counts`` are positive; a single symbol gets one bit."""
    n = len(counts)
    if n > 1 << limit:
        raise ValueError(f"{n} symbols need codes longer than {limit} bits")
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = np.asarray(counts, np.float64)[order]
    items, is_leaf = leaves, [np.ones(n, bool)]
    for _ in range(limit - 1):
        packages = items[: len(items) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([leaves, packages])
        rank = np.argsort(both, kind="stable")
        items = both[rank]
        is_leaf.append(rank < n)
    # The cheapest 2n - 2 items of the last list make the code; each package
    # among them stands for two items of the list before.
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for leaf in reversed(is_leaf):
        own = int(leaf[:take].sum())
        lengths[:own] += 1
        take = 2 * (take - own)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class Code:
    """A canonical code given by the ids in use and their code lengths."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids, self.lengths = np.asarray(ids, np.int64)[order], np.asarray(lengths, np.int64)[order]
        self.limit = int(self.lengths.max(initial=1))
        # Each code takes 2**(limit - length) entries of the decoding table.
        shares = 1 << (self.limit - self.lengths)
        self.codes = (np.cumsum(shares) - shares) >> (self.limit - self.lengths)
        size = int(self.ids.max(initial=0)) + 1
        self.code_of, self.length_of = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        self.code_of[self.ids], self.length_of[self.ids] = self.codes, self.lengths
        # Id and length of the code that each bit pattern starts with.
        self.table = np.zeros(1 << self.limit, np.int64)
        filled = np.repeat(self.ids << 5 | self.lengths, shares)
        self.table[: len(filled)] = filled

    @classmethod
    def from_counts(cls, ids: np.ndarray, counts: np.ndarray, limit: int) -> Code:
        return cls(ids, code_lengths(counts, limit))

    def encode(self, ids: np.ndarray, block: int) -> tuple[bytes, np.ndarray]:
        """The bits of ``ids`` and the bit offset at which each block of
        ``block`` ids starts."""
        lengths = self.length_of[ids]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        if not len(ids):
            return b"", starts
        # Each code lies in a 32-bit word and perhaps the next; codes don't
        # overlap, so their bits add up.
        word = starts >> 5
        wide = self.code_of[ids] << (64 - lengths - (starts & 31)).astype(np.uint64)
        size = int(word[-1]) + 2
        total = np.bincount(word, (wide >> np.uint64(32)).astype(np.float64), size)
        total += np.bincount(word + 1, (wide & np.uint64(0xFFFFFFFF)).astype(np.float64), size)
        return total.astype(">u4").tobytes()[: (int(ends[-1]) + 7) // 8], starts[::block]

    def decode(self, payload: bytes, offsets: np.ndarray, block: int, n: int) -> np.ndarray:
        """``n`` ids from ``payload``. The blocks are independent, so each
        step reads the next id of every block at once."""
        if not n:
            return np.zeros(0, np.int64)
        data = np.frombuffer(payload + b"\0" * 8, np.uint8).astype(np.uint32)
        ahead = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        at, last = np.asarray(offsets, np.int64).copy(), len(ahead) - 1
        out = np.empty((block, len(at)), np.int64)
        for step in range(min(block, n)):
            seen = ahead[np.minimum(at >> 3, last)].astype(np.int64) >> (32 - self.limit - (at & 7)) & ((1 << self.limit) - 1)
            found = self.table[seen]
            at += found & 31
            out[step] = found >> 5
        return out.T.ravel()[:n] if n > block else out[:n, 0]
