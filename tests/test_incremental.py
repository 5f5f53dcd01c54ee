"""The replayed daily merge and the replayed history against applying the
batches and extracts one at a time."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storelens.operators import history, incremental
from storelens.plans import sales
from storelens.sources.lasting import LastingTable, part_name
from tests.conftest import assert_same_rows

COLS = "transaction_id long, customer_id long, transaction_date date, product_sku string, quantity long, " \
       "avg_price double, coupon_status string, gross_sales_amount double, net_sales_amount double, " \
       "total_amount double, sale_size_category string, ingested_at timestamp_ntz"


def line(tid, day, load_day, sku="A", qty=1):
    d = dt.date(2019, 1, day) if day else None
    return (tid, 1, d, sku, qty, 1.0, "Used", 1.0, 1.0, 1.0, "Small", dt.datetime(2019, 1, load_day, 8))


def test_replay_equals_batch_by_batch(spark, tmp_path):
    rows = [
        line(1, 1, 1), line(1, 1, 1, "B"), line(2, None, 1),       # first batch: all kept, NULL date too
        line(3, 2, 2), line(4, 1, 2),                               # 4 is late: skipped
        line(3, 3, 3, "C"), line(3, 3, 3, "D"), line(5, 3, 3),      # 3 replaced as a whole
        line(6, 3, 4), line(7, None, 4),                            # equal to the mark and NULL: skipped
        line(5, 5, 5, "E"),
    ]
    lines = spark.createDataFrame(rows, COLS)
    final, audit = incremental.replay_daily_loads(lines)
    target = incremental.sales_target(spark, str(tmp_path))
    for day in sorted({r[-1].date() for r in rows}):
        batch = lines.where(F.to_date("ingested_at") == F.lit(day))
        incremental.apply_batch(target, batch)
        again = incremental.apply_batch(target, batch)
        assert again["applied"] is False
    stepwise = target.read()
    assert_same_rows([tuple(r) for r in final.collect()], [tuple(r) for r in stepwise.select(*final.columns).collect()])
    got = {(r.transaction_id, r.product_sku) for r in final.collect()}
    assert got == {(1, "A"), (1, "B"), (2, "A"), (3, "C"), (3, "D"), (5, "E")}
    assert audit.agg(F.sum("skipped_lines")).first()[0] == 3


def extract(spark, rows):
    return spark.createDataFrame(
        rows, "extract_date date, customerid long, gender string, location string, tenure_months long"
    )


def test_history_replay_equals_extract_by_extract(spark):
    d1, d2, d3 = dt.date(2019, 7, 1), dt.date(2019, 10, 1), dt.date(2020, 1, 1)
    rows = [
        (d1, 1, "M", "Town", 5), (d1, 1, "M", "Town", 5), (d1, 2, "F", "Bay", None), (d1, 3, "F", "Hill", 20),
        (d2, 1, "M", "Town", 6), (d2, 2, "F", "Bay", None), (d2, 4, "M", "Hill", 30),   # 3 vanished
        (d3, 1, "M", "Town", 6), (d3, 2, "F", "bay", None), (d3, 3, "F", "Hill", 20),
    ]
    all_rows = extract(spark, rows)
    closed_form = history.snapshot_history(all_rows)
    hist = None
    for d in (d1, d2, d3):
        part = all_rows.where(F.col("extract_date") == F.lit(d)).drop("extract_date")
        hist = history.apply_extract(hist, part, d)
        hist = spark.createDataFrame(hist.collect(), hist.schema)
    again = history.apply_extract(hist, all_rows.where(F.col("extract_date") == F.lit(d3)).drop("extract_date"), d3)
    assert again.count() == hist.count()
    assert_same_rows([tuple(r) for r in closed_form.collect()], [tuple(r) for r in hist.collect()])
    versions = {(r.customer_id, r.valid_from): r for r in closed_form.collect()}
    assert len([k for k in versions if k[0] == 1]) == 2 and len([k for k in versions if k[0] == 2]) == 2
    assert len([k for k in versions if k[0] == 3]) == 1 and versions[(3, d1)].status == "CURRENT"
    open_per_customer = closed_form.where(F.col("valid_to").isNull()).groupBy("customer_id").count()
    assert open_per_customer.where("count != 1").count() == 0


def test_a_lasting_table_replaces_only_the_named_parts(spark, tmp_path):
    table = LastingTable(spark, str(tmp_path), part_name(F.col("k")))
    rows = lambda *r: spark.createDataFrame(list(r), "k string, n long")
    held = lambda: sorted((tuple(r) for r in table.read().collect()), key=str)
    assert table.read() is None and table.mark() is None
    table.publish(rows(("a/b", 1), ("2019-01", 2), (None, 3), ("", 4)), mark=7)
    table.publish(rows(("a/b", 5)), mark=8, replaced=["is-2019-01"])
    assert held() == [("", 4), ("a/b", 5), (None, 3)] and table.mark() == "8"
    assert table.read(["is-a/b", "is-none"]).collect() == [("a/b", 5)]
    with pytest.raises(ValueError, match="differ"):
        table.publish(rows(("x", 1)).withColumn("n", F.col("n").cast("double")))
    # A run that fails after its rows are written leaves no record.
    rows(("a/b", 9)).withColumn("_part", F.lit("is-a/b")).write.partitionBy("_part").parquet(f"{tmp_path}/rows/_folder=broken")
    assert held() == [("", 4), ("a/b", 5), (None, 3)]


def _copy(spark, source, target, name, rows=None):
    (rows if rows is not None else spark.read.parquet(f"{source}/{name}.parquet")).write.parquet(f"{target}/{name}.parquet")


def test_merge_job_applies_what_arrived_since(spark, small, tmp_path):
    """A first run on the earlier lines and a second on all of them give the
    table that one run gives, and a third run writes nothing."""
    lines = spark.read.parquet(f"{small}/order_lines.parquet")
    cut = F.lit("2020-12-28 12:00:00").cast("timestamp_ntz")
    for name, rows in (("whole", lines), ("grown", lines.where(F.col("ingested_at") <= cut))):
        _copy(spark, small, tmp_path / name, "order_lines", rows)
        for other in ("gst_rates", "coupon_offers"):
            _copy(spark, small, tmp_path / name, other)
    assert lines.where(F.col("ingested_at") > cut).count() > 0
    once = [tuple(r) for r in sales.incremental_sales_merge(spark, str(tmp_path / "whole")).collect()]
    sales.incremental_sales_merge(spark, str(tmp_path / "grown"))
    lines.where(F.col("ingested_at") > cut).write.mode("append").parquet(f"{tmp_path}/grown/order_lines.parquet")
    twice = [tuple(r) for r in sales.incremental_sales_merge(spark, str(tmp_path / "grown")).collect()]
    assert_same_rows(twice, once)
    files = sales.incremental_sales_merge(spark, str(tmp_path / "grown")).inputFiles()
    assert sorted(files) == sorted(sales.incremental_sales_merge(spark, str(tmp_path / "grown")).inputFiles())
