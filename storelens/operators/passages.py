"""Search in stored passages: the index is cut into cells of similar vectors,
and a question is compared with the passages of its nearest cells only."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.window import Window

from storelens.operators.retrieval import embed_texts
from storelens.session import ship_package
from storelens.sources.lasting import LastingTable
from storelens.sources.storage import has_part_files

#: Most cells of an index (their centres go to every executor) and passages that
#: one task compares at once.
MOST_CELLS, BLOCK = 1024, 4096
#: Share of excerpts whose passage a search must reach, and how many are tried.
RECALL, TRIED = 0.97, 400
_DIMENSIONS, _RUN = 2048, 4


def character_vectors(texts: np.ndarray) -> np.ndarray:
    """The built-in encoder: counts of runs of four characters, hashed. It
    matches excerpts wherever they begin, also in text without spaces."""
    out = np.zeros((len(texts), _DIMENSIONS), np.float32)
    for row, text in zip(out, texts):
        data = np.frombuffer(text.lower().encode(), np.uint8).astype(np.uint64)
        if len(data) >= _RUN:
            key = sum(data[i : len(data) - _RUN + 1 + i] << np.uint64(8 * i) for i in range(_RUN)) * np.uint64(0x9E3779B97F4A7C15)
            row += np.log1p(np.bincount((key >> np.uint64(53)).astype(np.int64), minlength=_DIMENSIONS))
    return out


def passage_index(spark: SparkSession, path: str) -> LastingTable:
    """The stored passages with their vectors, by namespace and cell."""
    return LastingTable(spark, path, F.concat_ws("-", "namespace", F.col("cell").cast("string")))


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float32)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _picked_vectors(vectors: DataFrame, n: int) -> DataFrame:
    """The vectors of ``n`` passages. Every task offers up to ``n`` candidates to
    the one that picks, so it gets ids only."""
    picked = vectors.select("chunk_id").orderBy(F.xxhash64("chunk_id"), "chunk_id").limit(n)
    return vectors.join(F.broadcast(picked), "chunk_id", "left_semi").dropDuplicates(["chunk_id"]).select("embedding")


def cell_centres(index: LastingTable, vectors: DataFrame | None = None) -> np.ndarray:
    """The centres of the index's cells. The first run picks them among its
    own ``vectors``, about as many as the root of their number."""
    path = f"{index.path}/centres"
    if not has_part_files(index.spark, path):
        n = min(MOST_CELLS, max(1, math.isqrt(vectors.count())))
        _picked_vectors(vectors, n).repartition(1).write.mode("append").parquet(path)
    rows = index.spark.read.parquet(path).collect()
    return _unit(np.array([r.embedding for r in rows])) if rows else np.zeros((1, 1), np.float32)


def nearest_cells(centres: np.ndarray, n: int) -> Callable[[str], Column]:
    """The ``n`` cells nearest to a vector, nearest first."""

    @pandas_udf("array<int>")
    def cells(vectors: pd.Series) -> pd.Series:
        found: list = []
        for at in range(0, len(vectors), 500):
            near = _unit(np.stack(vectors.iloc[at : at + 500].to_numpy())) @ centres.T
            found += np.argsort(-near, axis=1, kind="stable")[:, :n].astype(np.int32).tolist()
        return pd.Series(found)

    return cells


def cells_to_read(passages: DataFrame, centres: np.ndarray, encoder: Callable) -> int:
    """How many of its nearest cells a question must look into, so that nearly
    all excerpts of stored passages meet their passage."""
    tried = passages.select("chunk_id", F.col("cell").alias("own"), F.right("content", F.lit(200)).alias("excerpt")).orderBy(F.xxhash64("chunk_id"), "chunk_id").limit(TRIED)
    near = nearest_cells(centres, len(centres))("embedding")
    place = embed_texts(tried, "excerpt", encoder).select(F.array_position(near, F.col("own")).alias("place"))
    return int(place.agg(F.percentile_approx("place", RECALL, 10_000)).first()[0] or 1)


def _best_of_block(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def best(questions: pd.DataFrame, passages: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple] = []
        if len(questions) and len(passages):
            passages = passages.sort_values("chunk_id", ignore_index=True)
            vectors, ids = np.stack(passages["embedding"].to_numpy()).astype(np.float64), passages["chunk_id"].to_numpy()
            vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
            for question, own in zip(questions["question_id"], questions["embedding"]):
                own = np.asarray(own, np.float64)
                score = np.clip(vectors @ (own / max(np.linalg.norm(own), 1e-12)), -1, 1)
                found += [(question, ids[i], float(score[i])) for i in np.argsort(-score, kind="stable")[:k]]
        return pd.DataFrame(found, columns=["question_id", "chunk_id", "score"])

    return best


def search_passages(
    questions: DataFrame, index: LastingTable, k: int = 4, namespace: str = "", encoder: Callable = character_vectors, probes: int | None = None
) -> DataFrame:
    """The ``k`` passages most similar to each question (question_id and
    question): chunk_id, source, content, ``score`` (cosine) and ``rank`` from
    0; ties by chunk_id.

    ``encoder`` must be the one that the index was built with; it gets batches
    of texts. Each question looks into its ``probes`` nearest cells, by default
    as many as excerpts of the passages need; with all cells the search is exact.
    """
    ship_package(questions.sparkSession)
    passages = index.read().where(F.col("namespace") == namespace)
    centres = cell_centres(index)
    cells = nearest_cells(centres, probes or cells_to_read(passages, centres, encoder))
    asked = embed_texts(questions, "question", encoder).select("question_id", "embedding", F.explode(cells("embedding")).alias("cell"))
    # A crowded cell is dealt over several tasks.
    blocks = passages.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    asked = asked.join(blocks, "cell").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    held = passages.select("chunk_id", "embedding", "cell").join(blocks, "cell").withColumn("block", F.pmod(F.xxhash64("chunk_id"), "blocks").cast("int"))
    pairs = asked.select("question_id", "embedding", "cell", "block").groupBy("cell", "block").cogroup(held.select("chunk_id", "embedding", "cell", "block").groupBy("cell", "block"))
    hits = pairs.applyInPandas(_best_of_block(k), "question_id string, chunk_id string, score double")
    best = Window.partitionBy("question_id").orderBy(F.col("score").desc(), "chunk_id")
    ranked = hits.withColumn("rank", (F.row_number().over(best) - 1).cast("int")).where(F.col("rank") < k)
    named = ranked.join(passages.select("chunk_id", "source", "content"), "chunk_id").join(questions.select("question_id", "question"), "question_id")
    return named.select("question_id", "question", "rank", "chunk_id", "source", "content", "score")
