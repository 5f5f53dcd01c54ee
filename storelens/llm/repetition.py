"""Quality rules on repetition within a text, from suffix arrays over words.

The suffixes of each text are sorted by doubling, many texts at a time. The
common prefixes of neighbouring suffixes (the LCP intervals) give, for each
word, the longest run from there on that the text holds twice. These runs are
the maximal repeats; their union is the repeated part of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import batch_of, map_batches, read_table
from storelens.llm.words import Words, find_words

#: Shortest repeat that counts, in words. Common phrases are shorter.
LEAST_REPEAT = 8
#: Largest share of a text's words in repeats, and in the longest one.
MOST_COVERED, MOST_LONGEST = 0.3, 0.2

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def longest_repeats(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each value, the length of the longest run from it on that stands
    at another place of the same text too. ``bounds`` separates the texts."""
    n = len(values)
    out = np.zeros(n, np.int64)
    if not n:
        return out
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    ends = bounds[1:][text]
    _, key = np.unique(values, return_inverse=True)
    key = text * np.int64(key.max() + 1) + key
    # A rank is the place of a group's first suffix in sorted order, so it
    # stays when other groups are refined.
    active, rank, levels, length = np.arange(n), np.zeros(n, np.int64), [], 1
    while True:
        order = np.argsort(key, kind="stable")
        active, key = active[order], key[order]
        place = np.arange(len(active))
        old = rank[active]
        group = np.maximum.accumulate(np.where(np.diff(old, prepend=-1) != 0, place, 0))
        run = np.maximum.accumulate(np.where(np.diff(key, prepend=-1) != 0, place, 0))
        rank = rank.copy()
        rank[active] = old + run - group
        levels.append(np.append(rank, -1))
        tied = np.bincount(run, minlength=len(active))[run] > 1
        active = active[tied]
        if not len(active):
            break
        later = active + length
        second = np.where(later < ends[active], rank[np.minimum(later, n - 1)] + 1, 0)
        key = rank[active] * np.int64(n + 1) + second
        length *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    a, b = suffixes[:-1], suffixes[1:]
    alike = levels[0][a] == levels[0][b]
    a, b = a[alike], b[alike]
    common = np.zeros(len(a), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        ranks = levels[level]
        common += (ranks[np.minimum(a + common, n)] == ranks[np.minimum(b + common, n)]) * np.int64(1 << level)
    np.maximum.at(out, a, common)
    np.maximum.at(out, b, common)
    return out


def covered(runs: np.ndarray, least: int, width: int | None = None) -> np.ndarray:
    """True for each word in a run of at least ``least`` words, or in the
    first ``width`` words of one."""
    starts = np.flatnonzero(runs >= least)
    edges = np.zeros(len(runs) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + (runs[starts] if width is None else width), -1)
    return np.cumsum(edges[:-1]) > 0


def repeated_lines(words: Words) -> np.ndarray:
    """Per text, the lines with a word that are equal to an earlier line."""
    breaks = np.flatnonzero(words.data == 10)
    texts = np.flatnonzero(np.diff(words.offsets) > 0)
    start = np.concatenate([words.offsets[texts], breaks + 1])
    start = np.unique(start[start < len(words.data)])
    text = np.searchsorted(words.offsets, start, "right") - 1
    after = np.append(breaks, len(words.data))
    end = np.minimum(after[np.searchsorted(after, start)], words.offsets[text + 1])
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    text, lines = text[filled], words.span_hashes(start[filled], end[filled])
    order = np.lexsort((lines, text))
    again = (np.diff(text[order]) == 0) & (lines[order][1:] == lines[order][:-1])
    return np.bincount(text[order][1:][again], minlength=len(words.offsets) - 1)


def repetition(docs: DataFrame, least: int = LEAST_REPEAT) -> DataFrame:
    """Per document: n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words (words in groups of three that the text holds twice),
    n_covered (words in repeats of ``least`` words or more) and longest, the
    words of the longest repeat. Nulls count as empty texts."""

    def each(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for words in find_words(batch["text"]):
            n = np.diff(words.bounds)
            runs = longest_repeats(words.hashes(), words.bounds)
            total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[words.bounds])
            inside = np.zeros(len(words.data) + 1, np.int64)
            inside[words.start] += 1
            inside[words.end] -= 1
            in_words = np.cumsum(inside[:-1]) > 0
            longest = np.zeros(len(n), np.int64)
            np.maximum.at(longest, np.repeat(np.arange(len(n)), n), runs)
            yield batch_of(
                doc_id=batch["doc_id"].slice(words.first, len(n)), n_words=n, word_chars=words.per_text(in_words & (words.data & 0xC0 != 0x80)),
                n_symbols=words.per_text(_SYMBOL[words.data]), n_dup_lines=repeated_lines(words), n_repeat_words=total(covered(runs, 3, 3)),
                n_covered=total(covered(runs, least)), longest=longest,
            )

    names = "n_words word_chars n_symbols n_dup_lines n_repeat_words n_covered longest".split()
    return map_batches(docs.select("doc_id", F.col("text").cast("string")), each, "doc_id long, " + ", ".join(f"{n} long" for n in names))


def judge_repetition(docs: DataFrame, most_covered: float = MOST_COVERED, most_longest: float = MOST_LONGEST) -> DataFrame:
    """The counts of ``repetition`` with base_failed (fewer than 50 words, or
    over half of them in repeated groups of three) and kept: the text passes
    these and holds no more than the given shares of its words in repeats."""
    found = repetition(docs)
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    passes = (F.col("n_covered") <= most_covered * F.col("n_words")) & (F.col("longest") <= F.greatest(F.lit(LEAST_REPEAT), most_longest * F.col("n_words")))
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & passes)


def judge_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The repetition verdict on every document."""
    return judge_repetition(read_table(spark, tables, "documents"))
