"""Quality scores: ridge regression on random Fourier features of a text's
statistics, calibrated by isotonic regression.

Cosines of random projections stand for a Gaussian kernel, so a linear fit on
them is a kernel fit. Each partition sums its part of the normal equations; the
driver adds and solves them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import batch_of, map_batches, read_table, written
from storelens.llm.text_statistics import N_STATISTICS, matrix, text_statistics

FEATURES = 384
#: Most labelled rows of a fit, about; more are thinned by a hash of their id.
MOST_LABELLED = 200_000
#: Scores from which a text counts as good.
GOOD = 0.7
_FIT_PARTITIONS, _BINS = 16, 2000


@dataclass
class QualityModel:
    """Scores statistics; raw ridge values are mapped to probabilities."""

    centre: np.ndarray
    scale: np.ndarray
    projection: np.ndarray
    phase: np.ndarray
    weights: np.ndarray | None = None
    raw: np.ndarray | None = None
    calibrated: np.ndarray | None = None

    def features(self, statistics: np.ndarray) -> np.ndarray:
        z = np.clip((statistics - self.centre) / self.scale, -8, 8) @ self.projection + self.phase
        return np.hstack([np.cos(z) * np.sqrt(2 / len(self.phase)), np.ones((len(z), 1))])

    def value(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.value(statistics), self.raw, self.calibrated), 0, 1)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` (pooled neighbours)."""
    blocks: list[list[float]] = []
    for value, weight in zip(values.tolist(), weights.tolist()):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            last, own = blocks.pop(), blocks[-1]
            total = own[1] + last[1]
            blocks[-1] = [(own[0] * own[1] + last[0] * last[1]) / total, total, own[2] + last[2]]
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def _sums(rows: DataFrame, each, size: int) -> np.ndarray:
    """Sum over all batches of an array of ``size`` numbers, one per partition
    on its way to the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += each(matrix(batch["statistics"]), batch["label"].to_numpy().astype(float))
        yield batch_of(total=pa.array([total.tobytes()], pa.binary()))

    return sum((np.frombuffer(r["total"]) for r in rows.mapInArrow(run, "total binary").collect()), np.zeros(size))


def fit_quality(labelled: DataFrame, ridge: float = 1e-4, seed: int = 7, most: int = MOST_LABELLED) -> QualityModel:
    """Fit on rows of doc_id, statistics and label (0 or 1). Without rows,
    every text scores 0.5; with one label only, that label."""
    n = labelled.count()
    if n > most:
        labelled = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * most / n))
    rows = labelled.select("statistics", F.col("label").cast("int")).coalesce(_FIT_PARTITIONS)
    d = N_STATISTICS
    moments = _sums(rows, lambda x, _: np.concatenate([[len(x)], x.sum(0), (x**2).sum(0)]), 2 * d + 1)
    count = max(moments[0], 1)
    centre = moments[1 : d + 1] / count
    spread = np.sqrt(np.maximum(moments[d + 1 :] / count - centre**2, 0))
    rng = np.random.default_rng(seed)
    model = QualityModel(centre, np.maximum(spread, 1e-3), rng.normal(0, 1 / np.sqrt(2 * d), (d, FEATURES)), rng.uniform(0, 2 * np.pi, FEATURES))
    if not moments[0]:
        model.weights, model.raw, model.calibrated = np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5])
        return model
    m = FEATURES + 1

    def normal(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        f = model.features(x)
        return np.concatenate([(f.T @ f).ravel(), f.T @ y])

    total = _sums(rows, normal, m * m + m)
    penalty = np.eye(m) * ridge * count
    penalty[-1, -1] = 1e-9
    model.weights = np.linalg.solve(total[: m * m].reshape(m, m) + penalty, total[m * m :])
    edges = np.linspace(-0.5, 1.5, _BINS + 1)

    def histogram(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        at = np.clip(np.searchsorted(edges, model.value(x)) - 1, 0, _BINS - 1)
        return np.concatenate([np.bincount(at, minlength=_BINS), np.bincount(at, y, _BINS)])

    seen, good = _sums(rows, histogram, 2 * _BINS).reshape(2, -1)
    used = seen > 0
    model.raw = ((edges[1:] + edges[:-1]) / 2)[used]
    model.calibrated = isotonic(good[used] / seen[used], seen[used])
    return model


def held_out() -> Column:
    """True for the quarter of documents that no fit sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, ``row_key`` and ``score`` (0 to 1, higher: quality label 1 is
    likelier) for each document, fitted on labels of documents that are not held
    out.

    Null texts count as empty ones. Labels other than 0 and 1 are left out.
    """
    statistics = written(text_statistics(docs), "text-statistics")
    known = labels.where("quality in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("quality").alias("label"))
    model = fit_quality(statistics.where(~held_out()).join(known, "doc_id"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def each(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield batch_of(doc_id=batch["doc_id"], row_key=batch["row_key"], score=shared.value.score(matrix(batch["statistics"])))

    return map_batches(statistics, each, "doc_id long, row_key long, score double")


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The quality score of every document, and whether it counts as good."""
    scores = score_quality(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
