"""Restoring disguised words and scoring toxicity, on made-up texts with
made-up insults."""

from __future__ import annotations

import random
import zlib
from itertools import product

import numpy as np
import pytest

from storelens.llm import disguise, toxicity

SCHEMA = "doc_id long, text string, label long, score double, restored string"
WORDS = "the river and hills near old town where people walk home after long rainy days with friends".split()
BAD = ["grumblehead", "snotling", "wortkrump"]


def _texts(n: int) -> list[tuple]:
    rng = random.Random(9)
    rows = []
    for i in range(n):
        words = [rng.choice(WORDS) for _ in range(rng.randint(5, 80))]
        if i % 3 == 0:
            words[rng.randrange(len(words))] = rng.choice(BAD)
        rows.append((i, " ".join(words), None, 0.0, "x"))
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_texts(900), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(900)] + [(1, None), (5, 7)], "doc_id long, toxic long")


def test_disguised_words_are_read(docs):
    restorer = disguise.Restorer(disguise.count_letters(docs))
    spellings = ["sn0tl1ng", "s n o t l i n g", "s.n.o.t.l.i.n.g", "snooootling", "$notl!ng", "snotling", "SN0TLING!!!", '"sn0tling",']
    assert [restorer.restore(s) for s in spellings] == ["snotling"] * len(spellings)
    assert restorer.restore("") == restorer.restore("!!!") == ""


def test_the_likeliest_path_wins_over_all_others():
    rng = np.random.default_rng(4)
    restorer = disguise.Restorer(rng.integers(0, 40, (disguise.CLASSES,) * 3).astype(float))

    def cost(text: str, own: float) -> float:
        a = b = 0
        for char in text + " ":
            c = disguise._CLASS_OF.get(char, 0)
            own, a, b = own + float(restorer._cost[a, b, c]), b, c
        return own

    for word in ["1d10t", "a!!b", "x-6-9", "ss$$1", "9a*"]:
        paths = list(product(*restorer.lattice(word)))
        best = min(paths, key=lambda path: cost("".join(p for p, _ in path), sum(c for _, c in path)))
        assert restorer._decode(word) == "".join(p for p, _ in best).strip()


def test_held_out_texts_are_told_apart_disguised_or_not(spark, docs, labels):
    hidden = [(10_000 + i, f"the old town {w} near home", None, 0.0, "x") for i, w in enumerate(["gr0mbl3h3ad", "sn0tl!ng", "w o r t k r u m p", "snotllling", "river"])]
    odd = [(20_000, None, None, None, None), (20_001, "", None, None, None), (20_002, " \n", None, None, None), (20_003, "a" * 300_000 + " 1" * 500, None, None, None), (None, "snotling", None, None, None)]
    rows = docs.unionByName(spark.createDataFrame(hidden + odd + odd[:1], SCHEMA))
    found = [(r.doc_id, r.score >= toxicity.TOXIC) for r in toxicity.score_toxicity(rows, labels).collect()]
    assert len(found) == 911
    scores = dict(found)
    unseen = [i for i in range(900) if zlib.crc32(str(i).encode()) % 4 == 2]
    assert unseen and all(scores[i] == (i % 3 == 0) for i in unseen)
    assert [scores[10_000 + i] for i in range(1, 5)] == [True, True, True, False]
    assert scores[None] and not any(scores[20_000 + i] for i in range(4))


def test_without_texts_or_labels(docs, labels):
    assert {r.score for r in toxicity.score_toxicity(docs, labels.limit(0)).collect()} == {0.0}
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0
