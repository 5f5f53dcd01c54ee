"""Spelling variants: words one letter apart, and the common form of each.

Words are arranged in a trie by how often they hold each group of letters. One
inserted, deleted or replaced letter changes these counts by at most one surplus
and one deficit, so a search down the trie spends a budget of one each and
reaches few leaves, whose words are compared. The upper levels of the trie deal
it over tasks; a word is sent to each subtree that its budget reaches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.common import batch_of, map_batches, written

LEAST_LETTERS, LEAST_COUNT = 6, 5
#: A form is at least this many times as frequent as its variant.
FORM_RATIO = 5
#: Letter groups by trie level: frequent letters alone, rare ones together.
GROUPS = ["e", "a", "i", "n", "t", "o", "r", "s", "l", "d", "h", "cv", "uk", "my", "gwx", "pbz", "fjq"]
_SUBTREE, _LEAF = 20_000, 16

_GROUP_OF = np.arange(0x110000, dtype=np.int64) % len(GROUPS)
for _level, _letters in enumerate(GROUPS):
    _GROUP_OF[[ord(c) for c in _letters]] = _level


def count_words(docs: DataFrame, letters: int = LEAST_LETTERS, least: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n`` for each word of at least ``letters`` letters that
    occurs ``least`` times or more. Words are runs of Latin letters, A to Z in
    lower case. Null texts hold none."""
    lower = F.translate(F.col("text").cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = docs.select(F.explode(F.regexp_extract_all(lower, F.lit(f"[a-zÀ-ÿ]{{{letters},}}"), F.lit(0))).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def letter_counts(words: list[str]) -> np.ndarray:
    """Counts of each letter group, one row per word."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    word = np.repeat(np.arange(len(words)), [len(w) for w in words])
    return np.bincount(word * len(GROUPS) + _GROUP_OF[codes], minlength=len(words) * len(GROUPS)).reshape(-1, len(GROUPS)).astype(np.int32)


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes ``a`` of ``b``."""
    if len(a) < len(b):
        a, b = b, a
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return a[i + 1 :] == (b[i + 1 :] if len(a) == len(b) else b[i:])
    return len(a) == len(b) + 1


def near_words(words: list[str], indexed: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of a word and an indexed word one edit apart, as positions."""
    counts, levels = letter_counts(words), len(GROUPS)
    index = np.flatnonzero(indexed)
    index = index[np.lexsort(counts[index].T[::-1])]
    tree, all_words, none = counts[index], np.arange(len(words)), np.zeros(len(words), np.int32)
    # Node as a range of the sorted index, its level, and the words that reach
    # it with the surplus and deficit they have spent.
    stack = [(0, len(index), 0, all_words, none, none)]
    while stack:
        low, high, level, own, surplus, deficit = stack.pop()
        if high - low <= _LEAF or level == levels:
            step = max(1, (1 << 22) // ((high - low) * levels + 1))
            for at in range(0, len(own), step):
                part = slice(at, at + step)
                apart = counts[own[part], None, level:] - tree[None, low:high, level:]
                over = np.maximum(apart, 0).sum(2) + surplus[part, None]
                under = np.maximum(-apart, 0).sum(2) + deficit[part, None]
                for a, b in np.argwhere((over <= 1) & (under <= 1)).tolist():
                    a, b = int(own[at + a]), int(index[low + b])
                    if a != b and one_edit(words[a], words[b]):
                        yield a, b
            continue
        column = tree[low:high, level]
        cuts = [low, *(low + 1 + np.flatnonzero(np.diff(column))).tolist(), high]
        held = counts[own, level]
        for first, last in zip(cuts, cuts[1:]):
            apart = held - tree[first, level]
            over, under = surplus + np.maximum(apart, 0), deficit + np.maximum(-apart, 0)
            go = (over <= 1) & (under <= 1)
            if go.any():
                stack.append((first, last, level + 1, own[go], over[go], under[go]))


def _reached(depth: int) -> np.ndarray:
    """Changes to the counts of the top levels that one edit may make."""
    unit = np.eye(depth, dtype=np.int32)
    both = [up - down for i, up in enumerate(unit) for j, down in enumerate(unit) if i != j]
    return np.stack([np.zeros(depth, np.int32), *unit, *-unit, *both])


def near_counts(words: DataFrame) -> DataFrame:
    """For each row of ``word`` and ``n`` that has one: ``n_near``, the number
    of words one edit apart, and the most frequent of them as ``near`` with its
    ``near_n`` (ties: the first in code-point order)."""
    # A level about halves the largest subtree.
    depth = min(max(1, math.ceil(math.log2(max(words.count(), 1) / _SUBTREE))), len(GROUPS)) if not words.isEmpty() else 1

    def deal(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        counts = letter_counts(batch["word"].to_pylist())[:, :depth]
        for change in _reached(depth):
            to = counts + change
            go = np.flatnonzero((to >= 0).all(1))
            yield batch_of(subtree=pa.array([row.tobytes() for row in to[go]], pa.binary()), word=batch["word"].take(pa.array(go)), n=batch["n"].take(pa.array(go)), indexed=np.full(len(go), not change.any()))

    def search(part: pd.DataFrame) -> pd.DataFrame:
        names, n = part["word"].tolist(), part["n"].tolist()
        found: dict[int, tuple[int, int, str]] = {}
        for a, b in near_words(names, part["indexed"].to_numpy(bool)):
            near, least, word = found.get(a, (0, 0, ""))
            found[a] = (near + 1, *min((least, word), (-n[b], names[b])))
        return pd.DataFrame([(names[a], *rest) for a, rest in found.items()], columns=["word", "n_near", "less", "near"])

    dealt = map_batches(words, deal, "subtree binary, word string, n long, indexed boolean")
    found = dealt.groupBy("subtree").applyInPandas(search, "word string, n_near long, less long, near string")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", "near")).alias("best"))
    return best.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n"))


def _roots(links: DataFrame) -> DataFrame:
    """The last form that each word of ``links`` (word, form, form_n) leads
    to. Each form is several times as frequent as its word, so chains are
    short; every round doubles the distance gone."""
    most = links.agg(F.max("form_n")).first()[0] or 1
    roots, gone = links.select("word", F.col("form").alias("root")), 1
    while FORM_RATIO**gone < most:
        later = roots.select(F.col("word").alias("root"), F.col("root").alias("later"))
        roots = written(roots.join(later, "root", "left").select("word", F.coalesce("later", "root").alias("root")), "spelling-roots")
        gone *= 2
    return roots


def group_variants(docs: DataFrame) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each
    counted word of the texts.

    The form of a word is the most frequent word one edit away, if that is at
    least five times as frequent; the root is the last form on the way from
    form to form, or the word itself. Each repeated row counts.
    """
    words = written(count_words(docs), "spelling-words")
    near = words.join(near_counts(words), "word", "left")
    is_form = F.col("near_n") >= FORM_RATIO * F.col("n")
    near = written(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")), "spelling-forms")
    found = near.join(_roots(near.where("form is not null")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
