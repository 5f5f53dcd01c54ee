"""Benchmark items inside documents, found by their pieces.

An item is cut into one piece more than it may have edits. Each edit changes one
piece at most, so wherever a document holds the item, it holds some piece word
for word. Every run of words in a document is looked up among the pieces. Each
window that this leads to, as long as the item and its allowed edits, is
verified by exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import batch_of, map_batches, read_table
from storelens.llm.words import find_words, run_hashes

#: Edits allowed, as a share of the item's words.
EDITS = 0.2
#: Words from which an item may have edits. A shorter one with a word changed is
#: another text, so it counts word for word only.
EDITED_WORDS = 8
#: Most words of a piece that are looked up.
PIECE = 8
#: Bytes of item text sent to the executors at a time.
ITEM_BYTES = 16 << 20


def best_window(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Fewest word edits between ``item`` and any run of ``text``, with the
    run's start and end."""
    places = np.arange(len(text) + 1)
    cost, origin = np.zeros(len(text) + 1, np.int64), places.copy()
    for i, word in enumerate(item, 1):
        swap, drop = cost[:-1] + (text != word), cost[1:] + 1
        new = np.concatenate([[i], np.minimum(swap, drop)])
        came = np.concatenate([[0], np.where(swap <= drop, origin[:-1], origin[1:])])
        # Words of the text left out: the least of cost minus place so far.
        least = np.minimum.accumulate((new - places) * (len(text) + 1) + places)
        source = least % (len(text) + 1)
        cost, origin = new[source] + places - source, came[source]
    end = int(cost.argmin())
    return int(cost[end]), int(origin[end]), end


class ItemIndex:
    """Items by the hashes of their pieces."""

    def __init__(self, item_ids: list[int], texts: list[str | None], edits: float = EDITS):
        self.item_ids, self.items, self.allowed = [], [], []
        pieces: dict[int, list[tuple[int, int, int]]] = {}
        for words in find_words(pa.array(texts, pa.string())):
            hashes = words.hashes(lower=True, bare=True)
            for i, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
                if a == b:
                    continue
                allowed = min(int(edits * (b - a)), b - a - 1) if b - a >= EDITED_WORDS else 0
                edges = [(b - a) * n // (allowed + 1) for n in range(allowed + 2)]
                for start, end in zip(edges[:-1], edges[1:]):
                    length = min(end - start, PIECE)
                    key = int(run_hashes(hashes[a + start : a + start + length], length)[0])
                    pieces.setdefault(length, []).append((key, len(self.items), start))
                self.item_ids.append(item_ids[words.first + i])
                self.items.append(hashes[a:b])
                self.allowed.append(allowed)
        self.pieces = []
        for length, rows in pieces.items():
            keys, owner, offset = zip(*sorted(rows))
            keys = np.array(keys, np.uint64)
            maybe = np.zeros(1 << 20, bool)
            maybe[keys >> np.uint64(44)] = True
            self.pieces.append((length, maybe, keys, np.array(owner), np.array(offset)))

    def candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Rows of a word, an item with a piece that starts there, and the
        piece's place in the item, by word."""
        found = [np.zeros((0, 3), np.int64)]
        for length, maybe, keys, owner, offset in self.pieces:
            own = run_hashes(hashes, length)
            near = np.flatnonzero(maybe[own >> np.uint64(44)])
            low, high = np.searchsorted(keys, own[near]), np.searchsorted(keys, own[near], "right")
            count = high - low
            entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(int(count.sum()))
            found.append(np.stack([np.repeat(near, count), owner[entry], offset[entry]], 1))
        return np.unique(np.concatenate(found), axis=0)


def find_items(docs: DataFrame, items: DataFrame, edits: float = EDITS) -> DataFrame:
    """doc_id, item_id, the words [start, end) of the document that hold the
    item, and ``edits``, the words changed, inserted or left out. Case and
    marks before and after words don't count.

    Nulls count as empty texts. Repeated rows give repeated results. Items of
    fewer than ``EDITED_WORDS`` words are found word for word only, those
    without words never. A benchmark beyond ``ITEM_BYTES`` is worked off in
    parts, one pass over the documents each.
    """
    items = items.select(F.col("item_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // ITEM_BYTES + 1
    passes = [_find(docs, items.where(F.pmod(F.hash("item_id"), F.lit(parts)) == part), edits) for part in range(parts)]
    return reduce(DataFrame.unionByName, passes)


def _find(docs: DataFrame, items: DataFrame, edits: float) -> DataFrame:
    rows = items.orderBy("item_id", "text").collect()
    shared = docs.sparkSession.sparkContext.broadcast(([r["item_id"] for r in rows], [r["text"] for r in rows]))
    state: dict[str, ItemIndex] = {}

    def each(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        index = state.get("own") or state.setdefault("own", ItemIndex(*shared.value, edits))
        ids, found = batch["doc_id"].to_pylist(), []
        for words in find_words(batch["text"]):
            hashes = words.hashes(lower=True, bare=True)
            ends: dict[tuple[int, int], int] = {}
            for start, item, offset in index.candidates(hashes).tolist():
                text = int(np.searchsorted(words.bounds, start, "right")) - 1
                if start < ends.get((text, item), 0):
                    continue  # lies in the last window found
                wanted, low, high = index.items[item], words.bounds[text], words.bounds[text + 1]
                allowed = index.allowed[item]
                a, b = max(low, start - offset - allowed), min(high, start - offset + len(wanted) + allowed)
                if np.isin(wanted, hashes[a:b]).sum() < len(wanted) - allowed:
                    continue
                cost, begin, end = best_window(wanted, hashes[a:b])
                if cost <= allowed:
                    ends[text, item] = a + end
                    found.append((ids[words.first + text], index.item_ids[item], a + begin - low, a + end - low, cost))
        if found:
            columns = zip(("doc_id", "item_id", "start", "end", "edits"), zip(*found))
            yield batch_of(**{name: pa.array([None if v is None else int(v) for v in values], pa.int64()) for name, values in columns})

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), each, "doc_id long, item_id long, start long, end long, edits long")


def find_benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_items(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
