"""Topics of texts: clusters of word-frequency profiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.common import batch_of, map_batches, written
from storelens.llm.words import find_words

PROFILE = 64
#: Profiles from which the first centres are taken, about.
FIRST = 20_000


def _kept(batch: pa.RecordBatch, keep: tuple[str, ...]) -> dict[str, pa.Array]:
    return {name: batch[name] for name in ("doc_id", *keep)}


def _schema(keep: tuple[str, ...]) -> str:
    return "doc_id long, " + "".join(f"{name} string, " for name in keep)


def word_profiles(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, the text columns ``keep``, n_words and ``profile``, the text's
    words counted in hashed buckets and brought to unit length."""

    def each(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for words in find_words(batch["text"]):
            n = np.diff(words.bounds)
            bucket = (words.hashes(lower=True) % np.uint64(PROFILE)).astype(np.int64)
            counts = np.bincount(np.repeat(np.arange(len(n)), n) * PROFILE + bucket, minlength=len(n) * PROFILE).reshape(-1, PROFILE)
            unit = np.sqrt(counts) / np.sqrt(np.maximum(n, 1))[:, None]
            lists = pa.ListArray.from_arrays(np.arange(len(n) + 1, dtype=np.int32) * PROFILE, unit.astype(np.float32).ravel())
            yield batch_of(**_kept(batch.slice(words.first, len(n)), keep), n_words=n, profile=lists)

    return map_batches(docs.select(F.col("doc_id").cast("long"), *(F.col(c).cast("string") for c in (*keep, "text"))), each, _schema(keep) + "n_words long, profile array<float>")


def _centres(profiles: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """Centres by Lloyd steps from far-apart first ones."""
    centres = profiles[:1]
    while len(centres) < min(k, len(profiles)):
        centres = np.vstack([centres, profiles[np.argmin((profiles @ centres.T).max(1))]])
    for _ in range(rounds):
        near = (profiles @ centres.T).argmax(1)
        centres = np.stack([profiles[near == i].mean(0) if (near == i).any() else c for i, c in enumerate(centres)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return centres


def _fitted(profiles: DataFrame, centres: np.ndarray, rounds: int = 30) -> np.ndarray:
    """The centres after Lloyd steps over all profiles, until they stay."""
    for _ in range(rounds):

        def sums(batch: pa.RecordBatch, centres: np.ndarray = centres) -> Iterator[pa.RecordBatch]:
            own = batch["profile"].flatten().to_numpy().reshape(-1, PROFILE)
            near = (own @ centres.T).argmax(1)
            total = (near == np.arange(len(centres))[:, None]).astype(np.float64) @ own
            yield batch_of(total=pa.array([total.ravel()], pa.list_(pa.float64())))

        rows = map_batches(profiles.select("profile"), sums, "total array<double>").toArrow()["total"]
        total = rows.combine_chunks().flatten().to_numpy().reshape(-1, *centres.shape).sum(0)
        length = np.linalg.norm(total, axis=1, keepdims=True)
        new = np.where(length > 0, total / np.maximum(length, 1e-9), centres).astype(np.float32)
        moved, centres = np.abs(new - centres).max(), new
        if moved < 1e-5:
            break
    return centres


def assign_topics(docs: DataFrame, keep: tuple[str, ...] = (), k: int = 8, first: int = FIRST) -> DataFrame:
    """doc_id, the text columns ``keep``, n_words and ``topic``: "topic0" to one less than ``k``, or null
    for texts without words. Every document counts for the centres and gets its
    nearest one; only where they start comes from a sample by id hash of about
    ``first`` documents."""
    profiles = written(word_profiles(docs, keep), "word-profiles")
    filled = profiles.where("n_words > 0")
    share = min(1.0, first / max(filled.count(), 1))
    sample = filled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share)).orderBy(F.xxhash64("doc_id")).select("profile").toArrow()["profile"]
    fitted = sample.combine_chunks().flatten().to_numpy().reshape(-1, PROFILE) if len(sample) else np.zeros((0, PROFILE), np.float32)
    centres = _fitted(filled, _centres(fitted, k)) if len(fitted) else np.zeros((1, PROFILE), np.float32)
    shared = docs.sparkSession.sparkContext.broadcast(centres)

    def each(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        near = (batch["profile"].flatten().to_numpy().reshape(-1, PROFILE) @ shared.value.T).argmax(1)
        names = pa.array([f"topic{i}" for i in range(len(shared.value))]).take(pa.array(near))
        yield batch_of(**_kept(batch, keep), n_words=batch["n_words"], topic=pa.array(np.where(batch["n_words"].to_numpy() > 0, names.to_numpy(zero_copy_only=False), None), pa.string()))

    return map_batches(profiles, each, _schema(keep) + "n_words long, topic string")
