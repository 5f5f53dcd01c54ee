"""Periodic runs: stretches in which a group of words is said again and again.

Every run holds a root, the longest Lyndon word from its first place on, in the
order of the words or in the reverse order. Lyndon words are found by grouping
places as the first phase of Baier's suffix sorter does; roots are then extended
to both sides for as long as the words one period apart are equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.common import batch_of, map_batches
from storelens.llm.words import Words, find_words, mix, run_hashes, run_starts

#: Fewest words of a run; a run also holds its period twice.
LEAST_LENGTH = 12


def lyndon_words(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place, the length of the longest Lyndon word that starts there
    and a number that equal ones of these words share.

    Places start in groups by rank. From the highest group down, each group is
    final; the nearest earlier place that isn't final yet takes the group's word
    as an addition to its own and moves to a new group just above its old one.
    """
    n = len(ranks)
    order = np.argsort(ranks, kind="stable")
    cuts = np.flatnonzero(np.diff(ranks[order], prepend=-1))
    # Place 0 stands before all others and is never final.
    members = [part.tolist() for part in np.split(order + 1, cuts[1:])] if n else []
    group = [0] * (n + 1)
    for g, places in enumerate(members):
        for i in places:
            group[i] = g
    size = [1] * len(members)
    # The group above the highest one is a last entry that is never visited.
    top = len(members)
    members.append([])
    size.append(0)
    below, above = [g - 1 for g in range(top + 1)], [g + 1 for g in range(top + 1)]
    before, final, g = list(range(-1, n)), [False] * (n + 1), top - 1
    while g >= 0:
        places = [i for i in members[g] if group[i] == g]
        for i in places:
            final[i] = True
        takers: dict[int, int] = {}
        for i in places:
            j = before[i]
            while final[j]:
                k = before[j]
                if final[k]:
                    k = before[j] = before[k]
                j = k
            before[i] = j
            if j:
                takers[j] = takers.get(j, 0) + 1
        # A word taken more often stands higher.
        added = list(takers.items())
        if len(added) > 1:
            added.sort(key=lambda taker: -taker[1])
        fresh: dict[tuple[int, int], int] = {}
        for j, times in added:
            key = (group[j], times)
            to = fresh.get(key)
            if to is None:
                old = group[j]
                to = fresh[key] = len(members)
                members.append([])
                size.append(size[old] + times * size[g])
                below.append(old)
                above.append(above[old])
                below[above[old]] = above[old] = to
            members[to].append(j)
            group[j] = to
        g = below[g]
    group = np.array(group[1:], np.int64)
    return np.array(size, np.int64)[group] if n else np.zeros(0, np.int64), group


def _equal_steps(values: np.ndarray, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many values in a row are equal from ``a`` and from ``b`` on, going
    up or down. The outermost values must occur once."""
    found, active, width, last = np.zeros(len(a), np.int64), np.arange(len(a)), 8, len(values) - 1
    while len(active):
        away = (found[active, None] + np.arange(width)) * step
        same = values[np.clip(a[active, None] + away, 0, last)] == values[np.clip(b[active, None] + away, 0, last)]
        n = np.where(same.all(1), width, same.argmin(1))
        found[active] += n
        active = active[n == width]
        width = min(2 * width, max(8, (1 << 20) // max(len(active), 1)))
    return found


def runs_of(values: np.ndarray, least: int = LEAST_LENGTH) -> np.ndarray:
    """Rows of (start, end, period) of all runs in ``values``, by start and
    period. Negative values separate sequences and must occur once each."""
    fences = np.array([np.iinfo(np.int64).min, np.iinfo(np.int64).min + 1])
    values = np.concatenate([fences[:1], values, fences[1:]])
    _, ranks = np.unique(np.maximum(values, -1), return_inverse=True)
    found = []
    for order in (ranks, np.where(ranks > 0, ranks.max() + 1 - ranks, 0)):
        period, group = lyndon_words(order)
        at = np.arange(len(values))
        # Equal roots side by side belong to one run: extend the first.
        again = (at >= period) & (group[np.maximum(at - period, 0)] == group)
        at = at[(values >= 0) & ~again]
        period = period[at]
        near = (values[at] == values[at + period]) | (values[at - 1] == values[at + period - 1])
        at, period = at[near], period[near]
        end = at + period + _equal_steps(values, at, at + period, 1)
        start = at - _equal_steps(values, at - 1, at + period - 1, -1)
        long = end - start >= np.maximum(least, 2 * period)
        found.append(np.stack([start, end, period], 1)[long])
    found = np.unique(np.concatenate(found), axis=0)
    return found[np.lexsort((found[:, 2], found[:, 0]))] - [1, 1, 0]


def _periodic_runs(words: Words, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Text of each run and rows of (start, end, period), in words of the
    slice.

    Words one period apart are equal in at least half of a run, so groups of
    half the least length that a text holds twice cover every run whole. Only
    such stretches are searched.
    """
    hashes, half = words.hashes(), least // 2
    none = np.zeros(0, np.int64), np.zeros((0, 3), np.int64)
    if len(hashes) < least:
        return none
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    starts = np.flatnonzero(run_starts(words.bounds, half)[: len(hashes) - half + 1])
    key = mix(run_hashes(hashes, half)[starts] + text[starts].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key)
    twin = key[order][1:] == key[order][:-1]
    starts = starts[order[np.append(twin, False) | np.append(False, twin)]]
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + half, -1)
    at = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
    if not len(at):
        return none
    # One value between stretches, where words or texts leave off.
    breaks = np.flatnonzero((np.diff(at) > 1) | (np.diff(text[at]) > 0)) + 1
    _, values = np.unique(hashes[at], return_inverse=True)
    found = runs_of(np.insert(values, breaks, -2 - np.arange(len(breaks))), least)
    place = np.insert(at, breaks, -1)
    start = place[found[:, 0]]
    return text[start], np.stack([start, start + found[:, 1] - found[:, 0], found[:, 2]], 1)


def collapse_runs(docs: DataFrame, least: int = LEAST_LENGTH) -> DataFrame:
    """doc_id, ``runs`` (first word, length and period in words, by start and
    period) and ``collapsed``, the text without the repeats: of each run only
    the first period stays, and one space parts the words.

    A run is a stretch of at least ``least`` words and two periods that no
    neighbouring word prolongs. Null texts count as empty ones; each row is
    judged on its own, repeated ones too.
    """

    def each(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for words in find_words(batch["text"]):
            n = len(words.bounds) - 1
            text, found = _periodic_runs(words, least)
            edges = np.zeros(int(words.bounds[-1]) + 1, np.int64)
            np.add.at(edges, found[:, 0] + found[:, 2], 1)
            np.add.at(edges, found[:, 1], -1)
            stays, cuts = np.cumsum(edges[:-1]) == 0, np.searchsorted(text, np.arange(n + 1))
            raw, kept = words.data.tobytes(), []
            for i in range(n):
                own = raw[words.offsets[i] : words.offsets[i + 1]].split()
                kept.append(b" ".join(compress(own, stays[words.bounds[i] : words.bounds[i + 1]]) if cuts[i] < cuts[i + 1] else own))
            columns = found[:, 0] - words.bounds[text], found[:, 1] - found[:, 0], found[:, 2]
            runs = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
            yield batch_of(
                doc_id=batch["doc_id"].slice(words.first, n), runs=pa.ListArray.from_arrays(cuts.astype(np.int32), runs),
                collapsed=pa.array(kept, pa.binary()).cast(pa.string()),
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_batches(texts, each, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def describe_runs(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest of them (the first of
    equally long ones) with its exponent, and digests of all runs and of the
    collapsed text."""
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    longest = F.expr("array_max(transform(runs, r -> struct(r.length, -r.start as start, -r.period as period)))")
    found = collapse_runs(docs).withColumn("longest", longest)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"), F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
