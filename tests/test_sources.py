"""CSV loading with declared types, schema enforcement, small helpers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from storelens.operators import incremental, reports, staging


def test_normalize_columns_and_preview(spark):
    df = spark.createDataFrame([(1, 2)], "`Customer ID` long, `Tenure-Months` long")
    assert staging.normalize_columns(df).columns == ["customer_id", "tenure_months"]
    rows, total = reports.result_preview(spark.range(50), 20)
    assert len(rows) == 20 and total == 50
    assert reports.preview(spark.range(50)).count() == 5


def test_newer_than_target(spark):
    d = dt.date(2019, 1, 2)
    src = spark.createDataFrame([(dt.date(2019, 1, 1),), (d,), (dt.date(2019, 1, 3),), (None,)], "x date")
    target = spark.createDataFrame([(d,)], "x date")
    kept, mark = incremental.newer_than_target(src, target, "x")
    assert mark == d and [r.x for r in kept.collect()] == [dt.date(2019, 1, 3)]
    everything, none = incremental.newer_than_target(src, None, "x")
    assert everything.count() == 4 and none is None
