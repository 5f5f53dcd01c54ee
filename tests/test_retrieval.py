"""Chunking laws, page assembly, and search against brute force."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.operators import passages


def brute_force(vectors, k):
    out = {}
    by_ns = {}
    for ns, vid, emb in vectors:
        by_ns.setdefault(ns, []).append((vid, np.asarray(emb, dtype=np.float64)))
    for ns, items in by_ns.items():
        for qid, q in items:
            qn = np.linalg.norm(q)
            if qn == 0:
                continue
            scored = []
            for vid, v in items:
                vn = np.linalg.norm(v)
                if vid == qid or vn == 0:
                    continue
                scored.append((-(q @ v) / (qn * vn), vid))
            out[qid] = [vid for _, vid in sorted(scored)[:k]]
    return out


def test_sales_per_version_and_failing_rows_catch_planted_cases(spark):
    from storelens.operators import history, quality

    d = dt.date
    versions = spark.createDataFrame([(1, d(2019, 1, 1), d(2019, 6, 1), "A", "x"), (1, d(2019, 6, 1), None, "B", "x"), (2, d(2019, 1, 1), None, "A", "x")], "customer_id long, valid_from date, valid_to date, location string, customer_segment string")
    lines = [(1, d(2018, 12, 31), 1, 1.0), (1, d(2019, 5, 31), 2, 2.0), (1, d(2019, 5, 31), 2, None), (1, d(2019, 6, 1), 3, 4.0), (1, None, 4, 8.0), (None, d(2019, 7, 1), 5, 16.0), (9, d(2019, 7, 1), 6, 32.0)]
    found = history.sales_by_version(versions, spark.createDataFrame(lines, "customer_id long, transaction_date date, transaction_id long, net_sales_amount double"))
    assert {(r.customer_id, r.location, r.line_count, r.order_count, r.net_sales) for r in found.collect()} == {(1, "A", 2, 1, 2.0), (1, "B", 1, 1, 4.0), (2, "A", 0, 0, 0.0)}

    Q = quality.Check
    rows = spark.createDataFrame([(1, 5, "a"), (1, None, "a"), (2, -1, "z"), (None, 99, None), (3, 5, "a")], "k long, n long, s string")
    checks = [Q("unique", "t", "unique", "k"), Q("parent", "t", "relationship", "k", parent="p", parent_field="k"), Q("null", "t", "not_null", "n"), Q("range", "t", "range", "n", minimum=0),
              Q("amount", "t", "amount", "n", minimum=0, maximum=50), Q("values", "t", "accepted_values", "s", ("a",)), Q("where", "t", "where", where=F.col("n") > 90)]
    failing = quality.failing_rows({"t": rows, "p": spark.createDataFrame([(1,), (3,), (None,)], "k long")}, "t", checks)
    assert {(r.k, r.n): r.failed_tests for r in failing.collect()} == {
        (1, 5): ["unique"], (1, None): ["amount", "null", "unique"], (2, -1): ["amount", "parent", "range", "values"], (None, 99): ["amount", "where"],
    }


def test_cell_centres_are_picked_by_id(spark):
    """The one task that picks gets no vectors from the others."""
    vectors = spark.createDataFrame([(f"c{i}", [float(i), 1.0]) for i in range(60)], "chunk_id string, embedding array<float>").repartition(4)
    picked = passages._picked_vectors(vectors, 7)
    tops = [line for line in picked._jdf.queryExecution().executedPlan().toString().splitlines() if "TakeOrdered" in line]
    assert tops and not any("embedding" in line for line in tops)
    expected = vectors.orderBy(F.xxhash64("chunk_id"), "chunk_id").limit(7)
    assert sorted(r.embedding for r in picked.collect()) == sorted(r.embedding for r in expected.collect())
