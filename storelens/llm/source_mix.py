"""Sampling a collection to target shares of sources, languages and topics.

Words are counted per combination of the three. Iterative proportional fitting
then scales the combinations' inclusion probabilities until the sample's
expected words match the target share of every source, language and topic.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import read_table
from storelens.llm.topics import assign_topics

TRAITS = ("source", "lang", "topic")
#: Stands for nulls, and for values that given targets don't name.
OTHER = "other"
#: Most combinations that are sent to every task.
SENT = 100_000


def flattened(words: np.ndarray, power: float = 0.8) -> np.ndarray:
    """Targets that raise small groups: shares to a power below 1."""
    raised = np.where(words > 0, np.maximum(words, 1e-300) ** power, 0)
    return raised / max(raised.sum(), 1e-300)


def rake(words: np.ndarray, groups: list[np.ndarray], targets: list[np.ndarray], share: float, rounds: int = 500) -> np.ndarray:
    """Inclusion probability per combination, so that ``share`` of all words is
    expected in the sample and each trait keeps its target shares. ``groups``
    has the number of each combination's value, per trait. Probabilities stop
    at 1, where the targets ask for more than there is."""
    chance = np.full(len(words), share, float)
    budget = words.sum() * share
    for _ in range(rounds):
        before = chance
        for group, target in zip(groups, targets):
            now = np.bincount(group, words * chance, len(target))
            factor = np.where(now > 0, target * budget / np.maximum(now, 1e-300), 1)
            chance = np.minimum(1, chance * factor[group])
        if np.abs(chance - before).max(initial=0) < 1e-9:
            break
    return chance


def mix_sources(docs: DataFrame, share: float = 0.5, targets: dict[str, dict[str, float]] | None = None, seed: int = 11) -> DataFrame:
    """doc_id, source, lang, topic, n_words, ``probability`` and ``sampled``
    for each document.

    ``targets`` gives shares per value of a trait; values that it doesn't name
    count together as "other". Traits without any get ``flattened`` ones, for
    each value of its own. Nulls count as "other". The combinations that occur
    are raked in the driver's memory, at some dozens of bytes each. Whether a
    document is sampled depends on its id and the seed alone.
    """
    rows = assign_topics(docs, keep=("source", "lang"))
    groups = [f"{t}_group" for t in TRAITS]
    rows = rows.select("*", *(F.coalesce(t, F.lit(OTHER)).alias(g) for t, g in zip(TRAITS, groups)))
    cells = rows.groupBy(*groups).agg(F.sum("n_words").cast("double").alias("n")).orderBy(*groups).toArrow().combine_chunks()
    words, numbers, wanted = cells["n"].to_numpy(), [], []
    for trait, group in zip(TRAITS, groups):
        own, values = (targets or {}).get(trait), cells[group]
        if own:
            values = pc.if_else(pc.is_in(values, pa.array(list(own), pa.string())), values, OTHER)
        values = pc.dictionary_encode(values).combine_chunks()
        number, names = values.indices.to_numpy(), values.dictionary.to_pylist()
        marginal = np.bincount(number, words, len(names))
        target = np.array([own.get(v, 0.0) for v in names]) * (marginal > 0) if own else flattened(marginal)
        numbers.append(number), wanted.append(target / max(target.sum(), 1e-300))
    chances = docs.sparkSession.createDataFrame(cells.select(groups).append_column("probability", pa.array(rake(words, numbers, wanted, share))))
    found = rows.join(F.broadcast(chances) if len(words) <= SENT else chances, groups)
    drawn = F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(-1)), F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    return found.select("doc_id", *TRAITS, "n_words", "probability", (drawn < F.col("probability")).alias("sampled"))


def mix_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's sampling probability and whether it is in a sample of
    half of all words with sources, languages and topics evened out."""
    return mix_sources(read_table(spark, tables, "documents"))
