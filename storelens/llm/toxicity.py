"""Toxicity scores: disguised words are restored first, then the openings of
all words are weighed by how often they occur in texts marked as toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import batch_of, map_batches, read_table
from storelens.llm.disguise import Restorer, count_letters, disguised
from storelens.llm.quality_scores import held_out, isotonic
from storelens.llm.words import find_words

#: Most labelled rows of a fit, about; more are thinned by a hash of their id.
MOST_LABELLED = 200_000
#: Scores from which a text counts as toxic.
TOXIC = 0.3
_OPENINGS, _BUCKETS = (4, 6, 8), 1 << 20
#: Openings count from this likelihood ratio on: among a million of them, few
#: reach it by chance.
_LEAST_RATIO = 18.0
#: Words of a text that count.
_STRONGEST = 3
_BINS = np.linspace(0, 8 * _STRONGEST, 481)

# Letters in lower case, all else as a space.
_PLAIN = np.array([b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256)], np.uint8)


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])


def _openings(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text and opening buckets of each word of three letters or more; a
    letter that is repeated counts once."""
    data = _PLAIN[data]
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != data[:-1]) | (data[1:] >= 128)
    keep[offsets[:-1][offsets[:-1] < len(data)]] = True
    total = np.concatenate([[0], np.cumsum(keep)])
    for words in find_words(_strings(data[keep], total[offsets])):
        long = words.end - words.start >= 3
        text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))[long] + words.first
        start, end = words.start[long], words.end[long]
        buckets = [words.span_hashes(start, np.minimum(start + n, end)) + np.uint64(n) for n in _OPENINGS]
        yield text, (np.stack(buckets, 1) % np.uint64(_BUCKETS)).astype(np.int64)


def _features(column: pa.Array, restorer: Restorer) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, list[list[str]]]]:
    """For slices of the texts: first text, their number, text and openings of
    each word, restored ones included, and the restored words by text."""
    for words in find_words(column):
        n = len(words.bounds) - 1
        restored: list[list[str]] = [[] for _ in range(n)]
        raw = words.data.tobytes()
        for text, start, end in disguised(words):
            found = restorer.restore(raw[start:end].decode())
            if found:
                restored[text].append(found)
        parts = list(_openings(words.data, words.offsets))
        joined = [" ".join(r).encode() for r in restored]
        if any(joined):
            parts += _openings(np.frombuffer(b"".join(joined), np.uint8), np.concatenate([[0], np.cumsum([len(j) for j in joined])]))
        yield words.first, n, np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]), restored


@dataclass
class ToxicityModel:
    """Weights of word openings; the strongest words of a text are summed and
    the sum is mapped to a probability."""

    restorer: Restorer
    weights: np.ndarray
    calibrated: np.ndarray

    def strength(self, n: int, text: np.ndarray, openings: np.ndarray) -> np.ndarray:
        weight = self.weights[openings].max(1)
        used = weight > 0
        text, weight, key = text[used], weight[used], openings[used, -1]
        order = np.lexsort((key, text))
        text, weight, key = text[order], weight[order], key[order]
        first = np.append(True, (np.diff(text) != 0) | (np.diff(key) != 0)) if len(text) else np.zeros(0, bool)
        text, weight = text[first], weight[first]
        order = np.lexsort((-weight, text))
        text, weight = text[order], weight[order]
        rank = np.arange(len(text)) - np.searchsorted(text, text)
        strongest = rank < _STRONGEST
        return np.bincount(text[strongest], weight[strongest], n)

    def score(self, strength: np.ndarray) -> np.ndarray:
        return self.calibrated[_bin(strength)]


def _bin(strength: np.ndarray) -> np.ndarray:
    return np.clip(np.searchsorted(_BINS, strength, "right") - 1, 0, len(_BINS) - 2)


def _summed(rows: DataFrame, each) -> np.ndarray:
    """Rows of (key, toxic, all) summed by key, where ``each`` gives the keys
    of a batch (once per text) with the number of their text."""

    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        label = batch["label"].to_numpy()
        for text, key in each(batch):
            order = np.argsort(key, kind="stable")
            key, toxic = key[order], label[text[order]]
            at = np.flatnonzero(np.diff(key, prepend=-1))
            if len(at):
                yield batch_of(key=key[at], toxic=np.add.reduceat(toxic, at), n=np.diff(np.append(at, len(key))))

    found = map_batches(rows, count, "key long, toxic long, n long").groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    return found.toPandas().to_numpy(np.int64).reshape(-1, 3)


def _weights(bucket: np.ndarray, toxic: np.ndarray, n: np.ndarray, share: float) -> np.ndarray:
    """Log odds of toxic texts for each opening, against their ``share`` of all
    texts; zero for openings that chance may explain."""
    surplus = lambda seen, expected: np.where(seen > 0, seen * np.log(np.maximum(seen, 1) / expected), 0)
    ratio = 2 * (surplus(toxic, n * share) + surplus(n - toxic, n * (1 - share)))
    likely = (toxic + share) / (n + 1)
    weights = np.zeros(_BUCKETS)
    weights[bucket] = np.where((ratio >= _LEAST_RATIO) & (likely > share), np.log(likely / (1 - likely)) - np.log(share / (1 - share)), 0)
    return weights


def fit_toxicity(labelled: DataFrame, restorer: Restorer) -> ToxicityModel:
    """Fit on rows of doc_id, text and label (0 or 1): two thirds weigh the
    words, one third maps sums of weights to probabilities. Without rows, every
    text scores 0."""
    part = F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(3))

    def openings(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for first, _, text, found, _ in _features(batch["text"], restorer):
            seen = np.unique((text[:, None] * np.int64(_BUCKETS) + found).ravel())
            yield first + seen // _BUCKETS, seen % _BUCKETS

    counts = _summed(labelled.where(part > 0), openings)
    share = labelled.where(part > 0).agg(F.avg("label")).first()[0] or 0.0
    model = ToxicityModel(restorer, _weights(*counts.T, share=min(max(share, 1e-3), 1 - 1e-3)), np.zeros(len(_BINS) - 1))

    def strengths(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for first, n, text, found, _ in _features(batch["text"], restorer):
            yield first + np.arange(n), _bin(model.strength(n, text, found))

    counts = _summed(labelled.where(part == 0), strengths)
    toxic, n = np.zeros(len(_BINS) - 1), np.full(len(_BINS) - 1, 1e-6)
    toxic[counts[:, 0]] += counts[:, 1]
    n[counts[:, 0]] += counts[:, 2]
    model.calibrated = np.clip(isotonic(toxic / n, n), 0, 1)
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> DataFrame:
    """doc_id, ``score`` (0 to 1, higher: toxic label 1 is likelier) and
    ``restored``, the disguised words as they were read, for each document.

    Learnt from labels of documents that are not held out, at most about
    ``most`` of them; labels other than 0 and 1 are left out, and of several
    labels of a document the highest counts. Null texts count as empty ones.
    Repeated rows are scored one by one.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    restorer = Restorer(count_letters(docs))
    known = labels.where("toxic in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("long").alias("label")).where(~held_out())
    n = known.count()
    if n > most:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * most / n))
    # About ``most`` rows of two numbers: small enough for every executor.
    model = fit_toxicity(docs.join(F.broadcast(known), "doc_id"), restorer)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def each(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for first, n, text, found, restored in _features(batch["text"], shared.value.restorer):
            score = shared.value.score(shared.value.strength(n, text, found))
            yield batch_of(doc_id=batch["doc_id"].slice(first, n), score=score, restored=pa.array(restored, pa.list_(pa.string())))

    return map_batches(docs, each, "doc_id long, score double, restored array<string>")


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity score of every document, and whether it counts as toxic."""
    scores = score_toxicity(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
