"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes.

Operators that look at every word of a large collection receive texts as
Arrow arrays. This module finds the words, hashes them and hashes runs of
consecutive words without creating a Python object per word. A word is a
maximal run of bytes other than space and the control characters tab to
carriage return.

Hashes are 64-bit polynomial sums modulo 2**64 followed by a mixing step;
jobs that need certainty combine two of them or compare the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on at once. Each takes some dozens of bytes of
#: memory meanwhile, in every Python worker.
SLICE_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C13)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C13, -1, 1 << 64))
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_IS_MARK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BYTE_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << max(12, int(n - 1).bit_length())
            up, down = np.full(size, _BASE), np.full(size, _INVERSE)
            up[0] = down[0] = 1
            self.up, self.down = np.cumprod(up), np.cumprod(down)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def _sums(values: np.ndarray) -> np.ndarray:
    out = np.empty(len(values) + 1, np.uint64)
    out[0] = 0
    np.cumsum(values, out=out[1:])
    return out


@dataclass
class Words:
    """Words of consecutive texts ``first`` to ``first + len(bounds) - 1`` of
    an array: byte positions in ``data`` and, per text, its range of words."""

    first: int
    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    def hashes(self, lower: bool = False, bare: bool = False) -> np.ndarray:
        """A 64-bit hash per word, A-Z folded to lower case if asked.
        ``bare`` also folds accented capitals and leaves out marks before and
        after the word: those of ASCII, and quotes and dashes beyond it."""
        return self.span_hashes(self.start, self.end, lower, bare)

    def span_hashes(self, start: np.ndarray, end: np.ndarray, lower: bool = False, bare: bool = False) -> np.ndarray:
        """A 64-bit hash of the bytes from each start to each end."""
        if not len(start):
            return np.zeros(0, np.uint64)
        codes, data = _BYTE_CODES[LOWER] if lower else _BYTE_CODES, self.data
        first = start
        if bare:
            mark = _IS_MARK[data]
            # U+2000 to U+203F are 0xE2, 0x80 and a third byte; the Latin-1
            # quotes and opening marks are 0xC2 and a second byte.
            wide = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
            mark[wide] = mark[wide + 1] = mark[wide + 2] = True
            short = np.flatnonzero((data[:-1] == 0xC2) & np.isin(data[1:], [0xA1, 0xAB, 0xBB, 0xBF]))
            mark[short] = mark[short + 1] = True
            letters = np.append(np.flatnonzero(~mark), len(data))
            first = np.minimum(letters[np.searchsorted(letters, start)], end)
            # In UTF-8, the capitals from U+00C0 to U+00DE are 0xC3 and a byte
            # that is 0x20 below that of their small letter.
            capital = (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97) & (data[:-1] == 0xC3)
            data = np.append(data[:1], data[1:] + capital.astype(np.uint8) * np.uint8(0x20))
        up, down = _POWERS.upto(len(self.data) + 1)
        values = codes[data] * up[:-1]
        if bare:
            values[mark] = 0
        total = _sums(values)
        return mix((total[end] - total[start]) * down[first])

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def texts_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a string array; a null has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def find_words(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Words]:
    """Words of every text of ``column``, in slices of whole texts of about
    ``slice_bytes`` (a longer text forms a slice of its own)."""
    data, offsets = texts_of(column)
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + slice_bytes, "right")) - 1)
        own = offsets[at : to + 1] - offsets[at]
        part = data[offsets[at] : offsets[to]]
        inside = ~IS_SPACE[part]
        opens, closes = inside.copy(), inside.copy()
        if len(part):
            opens[1:] &= ~inside[:-1]
            closes[:-1] &= ~inside[1:]
            edges = own[(own > 0) & (own < len(part))]
            opens[edges] = inside[edges]
            closes[edges - 1] = inside[edges - 1]
        start = np.flatnonzero(opens)
        yield Words(at, part, own, start, np.flatnonzero(closes) + 1, np.searchsorted(start, own))
        at = to


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive values; runs that cross
    the end of a text are the caller's to leave out."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = _POWERS.upto(len(words))
    total = _sums(words * up)
    return mix((total[length:] - total[:n]) * down[:n])


def run_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """True for each word at which a run of ``length`` words of one text
    starts."""
    ok = np.zeros(int(bounds[-1]) + 1, np.int64)
    last = np.maximum(bounds[1:] - length + 1, bounds[:-1])
    np.add.at(ok, bounds[:-1], 1)
    np.add.at(ok, last, -1)
    return np.cumsum(ok[:-1]) > 0
