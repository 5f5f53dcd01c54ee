"""Edge cases of the column rules and the semantic request layer."""

from __future__ import annotations

import datetime as dt

import pytest

from storelens.functions.dates import minute_boundaries, parse_mdy
from storelens.functions.labels import activity_status, headline_length, sale_size, source_category, tenure_segment, volatility
from storelens.functions.text import word_count
from storelens.operators import marts, semantic


def one_col(spark, values, typ):
    return spark.createDataFrame([(v,) for v in values], f"x {typ}")


def test_parse_mdy(spark):
    df = one_col(spark, ["1/1/2019", "01/02/2019", "2/30/2019", "junk", "", None, "2019-13-01", "1/1/20190"], "string")
    got = [r[0] for r in df.select(parse_mdy("x")).collect()]
    assert got == [dt.date(2019, 1, 1), dt.date(2019, 1, 2), None, None, None, None, None, None]


def test_tenure_segments(spark):
    df = one_col(spark, [5, 6, 12, 13, 24, 25, None], "long")
    got = [r[0] for r in df.select(tenure_segment("x")).collect()]
    assert got == ["New Customer", "Developing Customer", "Developing Customer", "Established Customer",
                   "Established Customer", "Loyal Customer", "Loyal Customer"]


def test_sale_size_keeps_the_gap_between_200_and_201(spark):
    df = one_col(spark, [49.99, 50.0, 200.0, 200.5, 201.0, 500.0, 500.01, None], "double")
    got = [r[0] for r in df.select(sale_size("x")).collect()]
    assert got == ["Small", "Medium", "Medium", "Extra Large", "Large", "Large", "Extra Large", "Extra Large"]


def test_activity_status(spark):
    df = one_col(spark, [30, 31, 90, 91, 180, 181, None], "int")
    got = [r[0] for r in df.select(activity_status("x")).collect()]
    assert got == ["Active", "Recent", "Recent", "Dormant", "Dormant", "Inactive", "Inactive"]


def test_volatility_headline_and_source_classes(spark):
    df = one_col(spark, [1.99, -2.0, 4.99, -5.0], "double")
    assert [r[0] for r in df.select(volatility("x")).collect()] == [
        "LOW_VOLATILITY", "MEDIUM_VOLATILITY", "MEDIUM_VOLATILITY", "HIGH_VOLATILITY"]
    wc = one_col(spark, [4, 5, 10, None], "long")
    assert [r[0] for r in wc.select(headline_length("x")).collect()] == ["BRIEF", "MODERATE", "DETAILED", "BRIEF"]
    src = one_col(spark, ["BBC News", "cnn", "Reuters Wire", "Blog", None], "string")
    assert [r[0] for r in src.select(source_category("x")).collect()] == [
        "BROADCAST", "BROADCAST", "WIRE_SERVICE", "OTHER", "OTHER"]


def test_minute_boundaries_and_word_count(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 10, 0, 59), dt.datetime(2024, 1, 1, 10, 1, 0), "a  b\tc\n d", None)],
        "p timestamp_ntz, e timestamp_ntz, t string, n string",
    )
    row = df.select(minute_boundaries("p", "e"), word_count("t"), word_count("n")).first()
    assert tuple(row) == (1, 4, 0)


def test_price_lines_used_and_not_used(spark):
    sales = spark.createDataFrame(
        [(1, "Cat", 2, 100.0, 6.5, "Used"), (2, "Cat", 2, 100.0, 6.5, "Not Used"), (3, "None", 1, 10.0, 0.0, "Used")],
        "transaction_id long, product_category string, quantity long, avg_price double, delivery_charges double, coupon_status string",
    )
    coupons = spark.createDataFrame([("Jan", "Cat", "SALE20", 20)], "month string, product_category string, coupon_code string, discount_pct long")
    tax = spark.createDataFrame([("Cat", 0.18)], "product_category string, gst double")
    rows = {r.transaction_id: r for r in marts.price_lines(sales, coupons, tax).collect()}
    used, unused, untaxed = rows[1], rows[2], rows[3]
    assert (used.gross_sales_amount, used.net_sales_amount, used.discount_amount) == (200.0, 160.0, 40.0)
    assert used.gst_amount == pytest.approx(0.288) and used.total_amount == pytest.approx(166.788)
    assert (unused.net_sales_amount, unused.discount_amount, unused.discount_percentage) == (200.0, 0.0, 0.0)
    assert unused.gst_amount == pytest.approx(0.36) and unused.total_amount == pytest.approx(206.86)
    assert untaxed.gst_amount == 0.0 and untaxed.discount_percentage == 0.0


def _sales(spark):
    return spark.createDataFrame(
        [(1, 10, dt.date(2019, 3, 1), "A", 2, 5.0, "Used"), (2, 11, dt.date(2019, 7, 1), "B", 1, 3.0, "Clicked")],
        "transaction_id long, customer_id long, transaction_date date, product_sku string, quantity long, "
        "total_amount double, coupon_status string",
    )


def test_alias_resolution_and_errors(spark):
    out = semantic.metric_query(_sales(spark), semantic.SALES_MODEL, "total_revenue", group_by="product")
    assert out.columns == ["product_sku", "total_revenue"]
    with pytest.raises(ValueError, match="Unknown metric"):
        semantic.metric_query(_sales(spark), semantic.SALES_MODEL, "nope")
    # An alias whose target is a dimension does not resolve as a metric.
    with pytest.raises(ValueError):
        semantic.metric_query(_sales(spark), semantic.SALES_MODEL, "product")
    with pytest.raises(ValueError, match="both"):
        semantic.metric_query(_sales(spark), semantic.SALES_MODEL, "total_revenue", start_date="2019-01-01")


def test_filters_and_month(spark):
    df = _sales(spark)
    none = semantic.metric_query(df, semantic.SALES_MODEL, "total_quantity", filters={"coupon_status": []})
    assert none.first()[0] is None
    march = semantic.sales_query(df, "total_quantity", month="2019-03")
    assert march.first()[0] == 2
    ranged = semantic.sales_query(
        df, "total_quantity", start_date="2019-01-01", end_date="2019-12-31", month="2019-03"
    )
    assert ranged.first()[0] == 3
    top = semantic.metric_query(df, semantic.SALES_MODEL, "total_revenue", group_by="customer_type", order_by_metric=True, limit=1)
    assert [tuple(r) for r in top.collect()] == [(10, 5.0)]


def test_new_model_aliases_resolve():
    assert semantic.CUSTOMER_MODEL.resolve("revenue", "metric") == "total_customer_revenue"
    assert semantic.PRICE_MODEL.resolve("daily_change", "metric") == "avg_change"
    assert semantic.PRICE_MODEL.resolve("time", "dimension") == "price_hour"
