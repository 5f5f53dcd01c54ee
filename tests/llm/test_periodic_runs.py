"""Periodic runs against a plain search over all starts and periods, on
made-up texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from storelens.llm import periodic_runs

SCHEMA = "doc_id long, text string, runs long, start string"


def _runs(words: list, least: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of each run, by trying every period."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            to = i
            while to + q < len(words) and words[to] == words[to + q]:
                to += 1
            if to + q - i >= max(least, 2 * q):
                found.setdefault((i, to + q - i), q)
            i = to + 1
    return sorted((i, n, q) for (i, n), q in found.items())


def _texts() -> list[str | None]:
    rng = random.Random(11)
    texts: list[str | None] = [None, "", " \n\t ", "one", "a " * 11, "a " * 12, "a b " * 6 + "a", "ab\x85 " * 13 + "é\x0bé"]
    fibonacci = ["a", "a b"]
    while len(fibonacci[-1]) < 900:
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    texts += [fibonacci[-1], " ".join("ab"[bin(i).count("1") % 2] for i in range(600)), "x y z " * 4000]
    for _ in range(250):
        words = [rng.choice("abcdefgh"[: rng.randrange(1, 9)]) for _ in range(rng.randrange(120))]
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = [rng.choice("abxyz") for _ in range(rng.randrange(1, 12))] * rng.randrange(1, 6)
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    return texts


def test_lyndon_words_by_definition():
    rng = np.random.default_rng(2)
    for _ in range(150):
        values = rng.integers(0, rng.integers(1, 5), rng.integers(0, 30)).tolist()
        lengths, groups = periodic_runs.lyndon_words(np.array(values, np.int64))
        is_lyndon = lambda w: all(w < w[k:] for k in range(1, len(w)))
        words = [max((values[i:j] for j in range(i + 1, len(values) + 1) if is_lyndon(values[i:j])), key=len) for i in range(len(values))]
        assert lengths.tolist() == [len(w) for w in words]
        assert all((groups[i] == groups[j]) == (words[i] == words[j]) for i in range(len(words)) for j in range(i))


def test_runs_and_collapsed_texts(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, 3, "x") for i, t in enumerate(texts)] + [(4, "b " * 20, 3, "x"), (None, "c " * 20, 3, None)], SCHEMA).repartition(3)
    rows = periodic_runs.collapse_runs(docs).collect()
    assert len(rows) == len(texts) + 2
    assert [r.collapsed for r in rows if r.doc_id is None] == ["c"] and {r.collapsed for r in rows if r.doc_id == 4} == {"b", " ".join("a" * 11)}
    found = {r.doc_id: r for r in rows if r.doc_id != 4}
    for i, text in enumerate(texts):
        if i == 4:
            continue
        words = (text or "").encode().split()
        expected = _runs(words, 12) if i != 10 else [(0, 12000, 3)]
        gone = {k for start, length, period in expected for k in range(start + period, start + length)}
        assert [tuple(r) for r in found[i].runs] == expected, text
        assert found[i].collapsed == b" ".join(w for k, w in enumerate(words) if k not in gone).decode()


def test_description_of_runs(spark):
    docs = spark.createDataFrame([(1, "x " + "a b c " * 5, 3, "x"), (2, None, 3, "x")], SCHEMA)
    first, second = sorted(periodic_runs.describe_runs(docs).collect())
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(first) == (1, 1, 1, 15, 3, 5000, digest("1,15,3\n"), digest("x a b c"))
    assert tuple(second) == (2, 0, None, None, None, None, digest(""), digest(""))
    assert periodic_runs.describe_runs(docs.limit(0)).count() == 0
