"""Removal of passages that repeat across documents, by anchored blocks.

A passage is a window of consecutive words. Every window has one anchor, its
smallest hashed word group, and windows with the same words have the same
anchor at the same place. The words around an anchor whose windows all share
it form a reference block. The index of blocks holds the first document of
each one.

A document's blocks are looked up in the index: one that an earlier document
holds whole becomes a duplicate span at once. What is left are the ends of
shared passages, where blocks around one anchor differ. Only their windows are compared one by one. Groups of thousands of copies so meet as one
row per block, never as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import batch_of, map_batches, read_table, written
from storelens.llm.words import Words, find_words, mix, run_hashes, run_starts

WINDOW = 50
#: Words of an anchor. Longer ones are rarer by chance but denser.
ANCHOR = 10
_PLACE = np.uint64((1 << 31) - 1)


def _anchors(words: Words, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Blocks of the texts: text number, first window, number of windows,
    anchor hash and block hash."""
    hashes = words.hashes()
    starts = np.flatnonzero(run_starts(words.bounds, window))
    if not len(starts):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    groups = run_hashes(hashes, anchor)
    # The smallest group of each window, the leftmost of equal ones: the place
    # stands in the low bits. Minima over doubled widths, then two overlapped.
    least = (groups & ~_PLACE) | np.arange(len(groups), dtype=np.uint64)
    width, wanted = 1, window - anchor + 1
    while 2 * width <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(least) - (wanted - width)], least[wanted - width :])
    place = (least[starts] & _PLACE).astype(np.int64)
    text = np.searchsorted(words.bounds, starts, "right") - 1
    new = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (text[1:] != text[:-1])]))
    count = np.diff(np.append(new, len(starts)))
    first, at = starts[new], place[new]
    return text[new], first, count, groups[at], _block_hashes(hashes, first, first + count - 1 + window) ^ mix((at - first).astype(np.uint64))


def _block_hashes(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the words from each start to each end. Each block is cut into
    two overlapping runs of a power of two."""
    size, out = end - start, np.zeros(len(start), np.uint64)
    power = np.int64(1) << np.int64(np.floor(np.log2(size)))
    for p in np.unique(power):
        own, runs = power == p, run_hashes(hashes, int(p))
        out[own] = mix(runs[start[own]] * np.uint64(3) + runs[end[own] - p] + size[own].astype(np.uint64))
    return out


def _with_key(docs: DataFrame) -> DataFrame:
    """doc_id, text, and a hash of the text that tells rows with equal ids
    apart."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).withColumn("text_key", F.hash("text"))


def index_blocks(keyed: DataFrame, window: int, anchor: int) -> DataFrame:
    """One row per block of each document."""

    def each(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, keys = batch["doc_id"].to_numpy(zero_copy_only=False), batch["text_key"].to_numpy()
        for words in find_words(batch["text"]):
            text, first, count, group, block = _anchors(words, window, anchor)
            yield batch_of(
                doc_id=ids[words.first + text], text_key=keys[words.first + text], start=(first - words.bounds[text]).astype(np.int32),
                windows=count.astype(np.int32), anchor=group.view(np.int64), block=block.view(np.int64),
            )

    return map_batches(keyed.where("doc_id is not null"), each, "doc_id long, text_key int, start int, windows int, anchor long, block long")


def repeated_spans(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """doc_id, text_key and ``spans``: the word ranges [start, end) covered by
    windows that an earlier document (one with a smaller id) holds too.

    Documents without such windows have no row. A document without an id is
    neither judged nor referred to.
    """
    return _spans(_with_key(docs), window, anchor)


def _spans(keyed: DataFrame, window: int, anchor: int) -> DataFrame:
    blocks = written(index_blocks(keyed, window, anchor), "passage-blocks")
    index = blocks.groupBy("anchor", "block").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    # Anchors with several blocks: their windows may match where blocks don't.
    several = index.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor", F.lit(True).alias("differs"))
    index = index.join(several, "anchor", "left").where("last > first or differs")
    found = blocks.join(index, ["anchor", "block"])
    whole = found.where("doc_id > first").select("doc_id", "text_key", "start", F.expr(f"start + windows - 1 + {window}").alias("end"))
    # The first document with a block stands for all later ones.
    left = found.where("doc_id = first and differs").groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("anchor", "start", "windows")).alias("open"))

    def each(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, keys = batch["doc_id"].to_numpy(), batch["text_key"].to_numpy()
        lists = batch["open"]
        offsets, flat = lists.offsets.to_numpy(), lists.values
        groups, starts, counts = (flat.field(i).to_numpy() for i in range(3))
        for words in find_words(batch["text"]):
            here = slice(offsets[words.first], offsets[words.first + len(words.bounds) - 1])
            text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(offsets[words.first : words.first + len(words.bounds)]))
            count = counts[here]
            start = np.repeat(starts[here] - np.cumsum(count) + count, count) + np.arange(int(count.sum()))
            text = np.repeat(text, count)
            yield batch_of(
                doc_id=ids[words.first + text], text_key=keys[words.first + text], start=start.astype(np.int32), anchor=np.repeat(groups[here], count),
                words=run_hashes(words.hashes(), window)[words.bounds[text] + start].view(np.int64),
            )

    texts = keyed.join(left.hint("merge"), ["doc_id", "text_key"]).select("doc_id", "text_key", "text", "open")
    windows = written(map_batches(texts, each, "doc_id long, text_key int, start int, anchor long, words long"), "passage-windows")
    first = windows.groupBy("anchor", "words").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("last > first")
    single = windows.join(first, ["anchor", "words"]).where("doc_id > first").select("doc_id", "text_key", "start", (F.col("start") + window).alias("end"))
    return whole.unionByName(single).groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def remove_repeats(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """doc_id, n_words, n_removed and ``kept``, the words left of each text
    with one space between them.

    Each word covered by a window of ``window`` words that also stands in a
    document with a smaller id goes. Nulls count as empty texts; rows that are
    equal in doc_id don't remove each other's words.
    """
    keyed = _with_key(docs)

    def each(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            total, removed, kept = [], [], []
            for text, spans in zip(part["text"], part["spans"]):
                words = text.as_py().encode().split()
                total.append(len(words))
                if spans.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, spans.values.field(0).to_numpy(), 1)
                    np.add.at(edges, spans.values.field(1).to_numpy(), -1)
                    words = list(compress(words, np.cumsum(edges[:-1]) == 0))
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words))
            yield batch_of(doc_id=part["doc_id"], n_words=pa.array(total, pa.int64()), n_removed=pa.array(removed, pa.int64()), kept=pa.array(kept, pa.binary()).cast(pa.string()))

    texts = keyed.join(_spans(keyed, window, anchor), ["doc_id", "text_key"], "left").select("doc_id", "text", "spans")
    return map_batches(texts, each, "doc_id long, n_words long, n_removed long, kept string")


def remove_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without the passages of 50 words that an earlier document
    holds: word counts and the digest of the text left."""
    kept = remove_repeats(read_table(spark, tables, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
