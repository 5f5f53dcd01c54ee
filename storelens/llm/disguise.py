"""Reading disguised words: digits and marks in place of letters, letters set
apart by spaces or marks, and letters repeated.

A disguised word is a noisy message. Its characters span a lattice of letters
that each of them may stand for; the Viterbi path through it that is likeliest
under a character language model is the restored word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.common import batch_of, map_batches
from storelens.llm.words import Words

#: Letters that a digit or mark may stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "*": "aeiou", "€": "e", "£": "l",
}
#: Letters from a to z, from U+00DF to U+00FF, and one class for all others.
CLASSES = 64
_CLASS_OF = {chr(c): i + 1 for i, c in enumerate([*range(97, 123), *range(0xDF, 0x100)])}
_OTHER = len(_CLASS_OF) + 1
_TABLE = np.zeros(0x250, np.int64)
_TABLE[[ord(c) for c in _CLASS_OF]] = list(_CLASS_OF.values())
_SLICE = 1 << 20
#: Costs of counting a repeated letter once, of leaving out a mark that may
#: stand for a letter, and of keeping a gap.
_ONCE, _LEFT_OUT, _GAP = 0.5, 3.0, 1.0

_IS_LETTER = np.array([chr(b).isalpha() or b >= 128 for b in range(256)])
_IS_DISGUISE = np.array([33 <= b < 127 and not chr(b).isalpha() for b in range(256)])
_EDGES = re.compile(r"^[^\w$@!|+]+|[^\w$@|+*]+$|([$@!|+*])\1\1+$")


def count_letters(docs: DataFrame) -> np.ndarray:
    """How often each run of three letters (or word ends) occurs in all texts,
    as a cube of ``CLASSES`` to a side."""

    def each(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**3, np.int64)
        for first in range(0, batch.num_rows, 200):
            text = f" {' '.join(t.lower() for t in batch['text'].slice(first, 200).to_pylist() if t)} "
            for at in range(0, len(text) - 2, _SLICE):
                codes = np.frombuffer(text[at : at + _SLICE + 2].encode("utf-32-le"), np.uint32)
                letters = np.where(codes < len(_TABLE), _TABLE[np.minimum(codes, len(_TABLE) - 1)], _OTHER)
                total += np.bincount((letters[:-2] * CLASSES + letters[1:-1]) * CLASSES + letters[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield batch_of(run=seen, n=total[seen])

    counts = map_batches(docs.select(F.col("text").cast("string")), each, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).toPandas()
    cube = np.zeros(CLASSES**3)
    cube[counts["run"].to_numpy(np.int64)] = counts["n"]
    return cube.reshape(CLASSES, CLASSES, CLASSES)


class Restorer:
    """Restores words under the letter counts of a collection."""

    def __init__(self, counts: np.ndarray):
        pairs, single = counts.sum(0), counts.sum((0, 1))
        one = (single + 1) / (single.sum() + CLASSES)
        two = (pairs + 5 * one) / (pairs.sum(1, keepdims=True) + 5)
        three = (counts + 5 * two) / (counts.sum(2, keepdims=True) + 5)
        self._cost = (-np.log(three)).astype(np.float32)
        self._known: dict[str, str] = {}
        self._flat: list[float] | None = None

    def __getstate__(self) -> dict:
        return {"_cost": self._cost, "_known": {}, "_flat": None}

    def restore(self, word: str) -> str:
        """The likeliest reading of a disguised word, or of several."""
        word = _EDGES.sub("", word.lower())
        if word.isalpha() and not any(a == b == c for a, b, c in zip(word, word[1:], word[2:])):
            return word
        if len(word) > 40:
            return self._decode(word)
        found = self._known.get(word)
        if found is None:
            if len(self._known) > 200_000:
                self._known.clear()
            found = self._known[word] = self._decode(word)
        return found

    @staticmethod
    def lattice(word: str) -> Iterator[list[tuple[str, float]]]:
        """For each run of equal characters, its readings with their costs."""
        for char, run in groupby(word):
            n = sum(1 for _ in run)
            letters = char if char.isalpha() else STANDS_FOR.get(char, "")
            readings = [(c, _ONCE if n > 1 else 0.0) for c in letters]
            if n > 1:
                readings += [(c + c, 0.0) for c in letters]
            if not char.isalnum():
                readings += [("", _LEFT_OUT if letters else 0.0), (" ", _GAP)]
            yield readings or [(" ", 0.0)]

    def _decode(self, word: str) -> str:
        if self._flat is None:
            self._flat = self._cost.ravel().tolist()
        cost, class_of = self._flat, _CLASS_OF
        # Per last two letters: cost so far and the pieces read, newest first.
        paths: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
        for readings in [*self.lattice(word), [(" ", 0.0)]]:
            after: dict[int, tuple[float, tuple | None]] = {}
            for state, (total, pieces) in paths.items():
                for piece, own in readings:
                    to, own = state, own + total
                    for char in piece:
                        run = to * CLASSES + (0 if char == " " else class_of.get(char, _OTHER))
                        own += cost[run]
                        to = run % (CLASSES * CLASSES)
                    if to not in after or own < after[to][0]:
                        after[to] = (own, (piece, pieces))
            paths = after
        pieces = min(paths.values(), key=lambda path: path[0])[1]
        found = []
        while pieces is not None:
            found.append(pieces[0])
            pieces = pieces[1]
        return "".join(reversed(found)).strip()


def disguised(words: Words) -> Iterator[tuple[int, int, int]]:
    """Text, start and end (bytes) of each word that may be disguised: a
    letter beside a digit or mark inside it, a letter three times in a row, or
    three or more characters that stand alone."""
    data = words.data
    if not len(words.start):
        return
    letter, other = _IS_LETTER[data], _IS_DISGUISE[data]
    odd = np.zeros(len(data) + 1, np.int64)
    odd[1:-1] = (letter[:-1] & other[1:]) | (other[:-1] & letter[1:])
    odd[2:-1] |= letter[2:] & (data[2:] == data[1:-1]) & (data[1:-1] == data[:-2]) & (data[2:] < 128)
    total = np.cumsum(odd)
    inside = total[words.end - 1] - total[words.start] > 0
    # Full stops, commas and quotes around a word disguise nothing.
    inside &= ~((total[words.end - 1] - total[words.start] == 1) & np.isin(data[words.end - 1], list(b".,;:?\"')")) & letter[np.maximum(words.end - 2, 0)])
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    size = words.end - words.start
    alone = (size == 1) | ((size == 2) & (data[words.start] >= 0xC2) & (data[words.start] < 0xE0))
    for at in np.flatnonzero(inside & ~alone).tolist():
        yield int(text[at]), int(words.start[at]), int(words.end[at])
    edge = np.flatnonzero(np.diff(np.concatenate([[False], alone, [False]]).astype(np.int8)))
    for first, last in zip(edge[::2].tolist(), edge[1::2].tolist()):
        while first < last:
            to = min(last, int(words.bounds[text[first] + 1]))
            if to - first >= 3:
                yield int(text[first]), int(words.start[first]), int(words.end[to - 1])
            first = to
