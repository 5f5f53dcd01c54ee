"""Each data test finds its planted fault; the report grades them."""

from __future__ import annotations

from storelens.operators import quality


def test_relationship_and_orphans_treat_null_keys_differently(spark):
    parent = spark.createDataFrame([(1,), (2,)], "customerid long")
    child = spark.createDataFrame([(1,), (None,), (9,)], "customerid long")
    assert quality.check_relationship(child, "customerid", parent, "customerid").count() == 1
    assert quality.orphan_lines(child, parent).count() == 2


def test_amount_check_counts_nulls_and_range_check_does_not(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (15000.0,), (15000.01,), (None,)], "total_amount double")
    assert quality.check_amount(df, "total_amount", 0.0, 15000.0).count() == 3
    assert quality.check_range(df, "total_amount", 0.0, 15000.0).count() == 2


def test_unique_accepted_and_not_null(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "x"), (None, None), (2, "a")], "k long, v string")
    dups = [tuple(r) for r in quality.check_unique(df, "k").collect()]
    assert dups == [(1, 2)]
    assert quality.check_accepted_values(df, "v", ["a", "b"]).count() == 1
    assert quality.check_not_null(df, "k").count() == 2


def test_business_rules(spark):
    fact = spark.createDataFrame(
        [(1, "A", 100.0, 100.0, 99.0, 0.0), (2, "B", 100.0, 90.0, 95.0, 60.0), (3, "C", 0.0, 0.0, 0.0, -1.0),
         (4, "D", None, None, None, None)],
        "transaction_id long, product_sku string, gross_sales_amount double, net_sales_amount double, "
        "total_amount double, discount_amount double",
    )
    below = [tuple(r) for r in quality.total_below_net(fact).collect()]
    assert below == [(1, "A", 100.0, 99.0, 1.0)]
    bounds = {r.transaction_id: r.actual_pct for r in quality.discount_out_of_bounds(fact).collect()}
    assert bounds == {2: 60.0, 3: None}


def test_report_grades_pass_warn_and_error(spark):
    t = spark.createDataFrame([(1, 5.0), (1, 20000.0), (2, None)], "id long, amount double")
    parent = spark.createDataFrame([(1,)], "id long")
    checks = [
        quality.Check("unique_id", "t", "unique", "id"),
        quality.Check("not_null_id", "t", "not_null", "id"),
        quality.Check("amount", "t", "amount", "amount", minimum=0.0, maximum=15000.0, severity="warn"),
        quality.Check("parent", "t", "relationship", "id", parent="p", parent_field="id"),
        quality.Check("rows", "t", "rows", rows=t.where("amount > 10")),
    ]
    report = {r.test_name: (r.failures, r.status) for r in quality.quality_report({"t": t, "p": parent}, checks).collect()}
    assert report == {
        "unique_id": (1, "error"),
        "not_null_id": (0, "pass"),
        "amount": (2, "warn"),
        "parent": (1, "error"),
        "rows": (1, "error"),
    }


def test_invalid_segment_labels(spark):
    seed = spark.createDataFrame(
        [(1, 0, "Big Spenders"), (2, 5, "x"), (3, None, "y"), (4, 1, "  "), (5, 2, None)],
        "customer_id long, segment_id long, segment_name string",
    )
    assert sorted(r.customer_id for r in quality.invalid_segment_labels(seed).collect()) == [2, 3, 4, 5]


def test_reconcile_reports_and_logs_a_mismatch(spark, caplog):
    import logging

    from storelens.operators import reports
    from tests.conftest import data_dir

    folder = data_dir("sf0.001")
    short = spark.read.parquet(f"{folder}/shoppers.parquet").limit(3)
    with caplog.at_level(logging.WARNING):
        report = reports.warn_mismatches(reports.reconcile(spark, folder, loaded={"shoppers": short}))
    rows = {r.table_name: r for r in report.collect()}
    assert rows["CUSTOMERS"].actual_rows == 3 and rows["CUSTOMERS"].match is False
    assert rows["ONLINE_SALES"].match is True
    assert any("CUSTOMERS" in m for m in caplog.messages)


def test_missing_keys_are_counted_before_the_lookup(spark):
    parent = spark.createDataFrame([(1,), (1,), (None,)], "id long")
    child = spark.createDataFrame([(1,), (9,), (9,), (8,), (None,), (None,)], "key long")
    missing = quality.missing_keys(child, "key", parent, "id")
    assert sorted(map(tuple, missing.collect())) == [(8, 1), (9, 2)]
    checks = [quality.Check("known", "child", "relationship", "key", parent="parent", parent_field="id"), quality.Check("own", "child", "relationship", "key", parent="child", parent_field="key")]
    report = quality.quality_report({"child": child, "parent": parent}, checks).collect()
    assert [(r.test_name, r.failures, r.status) for r in report] == [("known", 3, "error"), ("own", 0, "pass")]


def test_rows_of_a_frequent_key_are_not_gathered_to_look_it_up(spark):
    rows = spark.range(2000).selectExpr("id", "if(id % 10 < 9, 7, id) as key")
    parent = spark.range(0, 2000, 2).selectExpr("id as key")
    name = "spark.sql.autoBroadcastJoinThreshold"
    limit = spark.conf.get(name)
    spark.conf.set(name, "4k")
    try:
        failing = quality.failing_rows({"t": rows, "p": parent}, "t", [quality.Check("known", "t", "relationship", "key", parent="p", parent_field="key")])
        assert failing.count() == 2000
        plan = failing._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(name, limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
