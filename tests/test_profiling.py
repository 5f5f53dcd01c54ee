"""Table profiles, descriptive statistics and histograms."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from storelens.operators import profiling


def test_profile_counts_types_and_samples(spark):
    df = spark.createDataFrame(
        [(10, "b", 2.5, dt.date(2020, 1, 2)), (9, "a", None, None), (10, None, 1.0, dt.date(2019, 5, 1)), (100, "ccc", 3.0, None)],
        "id long, name string, price double, day date",
    )
    rows = {r.column_name: r for r in profiling.profile_table(df, "t").collect()}
    assert rows["id"].suggested_type == "NUMBER NOT NULL" and rows["id"].distinct_count == 3
    assert rows["id"].sample_values == ["9", "10", "100"]
    assert rows["name"].suggested_type == "VARCHAR(3)" and rows["name"].null_count == 1
    assert rows["name"].null_percent == 25.0 and rows["name"].sample_values == ["a", "b", "ccc"]
    assert rows["price"].suggested_type == "FLOAT" and rows["price"].sample_values == ["1.0", "2.5", "3.0"]
    assert rows["day"].suggested_type == "TIMESTAMP" and rows["day"].sample_values == ["2019-05-01", "2020-01-02"]
    assert rows["price"].max_length is None


def test_describe_matches_numpy(spark):
    values = [1.0, 2.0, 2.0, 5.0, None, 10.0]
    df = spark.createDataFrame([(v, i % 2) for i, v in enumerate(values)], "x double, c long")
    row = profiling.describe(df, ["x"], distinct_of="c").first()
    x = np.array([v for v in values if v is not None])
    assert row.n == 5 and row.mean == pytest.approx(x.mean()) and row.std == pytest.approx(x.std(ddof=1))
    assert (row.p25, row.p50, row.p75) == tuple(np.percentile(x, [25, 50, 75]))
    assert row.distinct_customers == 2


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    table = {"even": rng.normal(0, 1, 5001), "ties": rng.integers(0, 3, 5001).astype(float), "tail": rng.lognormal(0, 3, 5001), "one": np.full(5001, 4.0)}
    df = spark.createDataFrame([tuple(map(float, r)) for r in zip(*table.values())], list(table)).repartition(5)
    shares = (0.0, 0.01, 0.25, 0.5, 0.75, 0.999, 1.0)
    for ranges in (2, 7, 200):
        found = profiling.quantiles(df, list(table), shares, ranges)
        assert all(found[c] == pytest.approx(np.quantile(x, shares)) for c, x in table.items())
    assert profiling.quantiles(df.limit(0), ["even"]) == {"even": [None] * 3}
    some = spark.createDataFrame([(None, 2.0), (None, 3.0)], "a double, b double")
    assert profiling.quantiles(some, ["a", "b"], (0.5,)) == {"a": [None], "b": [2.5]}


def test_histogram_bins_and_edges(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 1.0, 2.0, 10.0, None]], "x double")
    bins = {r.bin: r for r in profiling.histogram(df, "x", 10).collect()}
    assert len(bins) == 10 and bins[1].line_count == 1 and bins[2].line_count == 1
    assert bins[10].line_count == 1 and sum(b.line_count for b in bins.values()) == 4
    same = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    one = profiling.histogram(same, "x", 5).collect()
    assert [r.line_count for r in one] == [2, 0, 0, 0, 0]


def test_profile_sorts_no_column(spark):
    """Each column's values are made distinct alone and its smallest are picked,
    so memory doesn't grow with wide rows that wait to be sorted."""
    df = spark.createDataFrame([(i, str(i % 7)) for i in range(50)], "id long, name string")
    found = profiling.profile_table(df, "t")
    assert "Window" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert {r.column_name: (r.distinct_count, r.sample_values) for r in found.collect()} == {"id": (50, ["0", "1", "2"]), "name": (7, ["0", "1", "2"])}
    empty = profiling.profile_table(df.where("id < 0"), "t").collect()
    assert [(r.distinct_count, r.sample_values) for r in empty] == [(0, [])] * 2
