"""Spelling variants against a comparison of all word pairs, on made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter

from storelens.llm import spelling_variants

SCHEMA = "doc_id long, text string, word string, n long"


def _near(a: str, b: str) -> bool:
    """Edit distance of exactly one, from the full table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1] == 1


def _texts() -> list[str | None]:
    rng = random.Random(12)
    words = []
    for _ in range(150):
        word = "".join(rng.choice("abcdeéÿ") for _ in range(rng.randint(6, 9)))
        for _ in range(rng.randrange(4)):
            words += [word] * rng.choice([4, 5, 6, 25, 30, 160])
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "éb"]) + word[at + rng.randrange(2) :]
        words += [word.upper()] * 5
    words += ["bananen"] * 160 + ["bananem"] * 30 + ["banamem"] * 6
    rng.shuffle(words)
    return [None, "", " 12 ", "a" * 50_000, *(" ".join(words[i : i + 40]) + "_x" for i in range(0, len(words), 40))]


def test_forms_and_roots_match_all_pairs(spark):
    texts = _texts()
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and _near(v, w)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best is not None and counts[best] >= 5 * counts[word] else None
    expected = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        expected.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    found = spelling_variants.group_variants(docs).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert sum(f is not None for f in form.values()) > 20 and any(form[f] for f in form.values() if f)
    assert spelling_variants.group_variants(docs.limit(0)).count() == 0


def test_every_near_pair_is_found_however_the_trie_is_dealt(spark, monkeypatch):
    rng = random.Random(13)
    words = sorted({"".join(rng.choice("abcde") for _ in range(rng.randint(3, 6))) for _ in range(1500)})
    counts = spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    expected = {w: sum(_near(w, v) for v in words if abs(len(v) - len(w)) < 2) for w in words}
    for subtree in (10**6, 100):
        monkeypatch.setattr(spelling_variants, "_SUBTREE", subtree)
        assert {r.word: r.n_near for r in spelling_variants.near_counts(counts).collect()} == {w: n for w, n in expected.items() if n}
