"""The bit map that keeps rows without partners out of shuffles."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from storelens.llm.marked import BITS, bits_for, is_marked, marked


def test_marked_values_are_found_and_most_others_are_not(spark):
    edge = [0, -1, 1, (1 << BITS) - 1, 1 << BITS, -(1 << 63), (1 << 63) - 1]
    rng = np.random.default_rng(1)
    own = np.array(edge + rng.integers(-(1 << 63), 1 << 63, 500, np.int64).tolist() + edge[:2], np.int64)
    others = rng.integers(-(1 << 63), 1 << 63, 5000, np.int64)
    bits = marked(spark.createDataFrame([(int(v),) for v in own], "v long"), F.col("v"))
    assert is_marked(bits, own).all()
    assert is_marked(bits, others).mean() < 0.01


def test_nothing_is_marked_by_an_empty_table(spark):
    bits = marked(spark.createDataFrame([], "v long"), F.col("v"))
    assert not is_marked(bits, np.array([0, 5, -1], np.int64)).any()


def test_a_map_grows_with_its_values(spark, monkeypatch):
    monkeypatch.setattr("storelens.llm.marked.BITS", 16)
    own = np.random.default_rng(2).integers(-(1 << 63), 1 << 63, 60_000, np.int64)
    others = np.random.default_rng(3).integers(-(1 << 63), 1 << 63, 5000, np.int64)
    bits = marked(spark.createDataFrame(pa.table({"v": own})), F.col("v"))
    assert is_marked(bits, own).all() and is_marked(bits, others).mean() < 0.25
    assert bits_for(0) == 16 and 4 * len(own) <= 8 * len(bits)
