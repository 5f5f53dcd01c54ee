"""Star schema: the priced sales fact, the customer, product and calendar
dimensions, per-customer sales metrics and the customer segment fact.

Lookup joins (tax rate and coupon discount per category) go against tables
keyed by category. They are left to the planner's size-based join selection:
the lookups are a few kilobytes and are broadcast, while a lookup that grew
past ``spark.sql.autoBroadcastJoinThreshold`` would fall back to a shuffle
join instead of being forced into executor memory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.dates import day_of_week0
from storelens.functions.labels import (
    activity_status,
    product_group,
    sale_size,
    tenure_segment,
    tenure_years,
)

# Columns of the published sales fact, in order.
FCT_SALES_COLUMNS = [
    "transaction_id",
    "customer_id",
    "transaction_date",
    "product_sku",
    "quantity",
    "avg_price",
    "delivery_charges",
    "coupon_status",
    "gross_sales_amount",
    "net_sales_amount",
    "gst_amount",
    "total_amount",
    "discount_percentage",
    "discount_amount",
    "sale_size_category",
    "processed_at",
]


def category_discount(coupons: DataFrame) -> DataFrame:
    """Mean ``discount_pct`` per exact category; months and codes ignored."""
    return coupons.groupBy("product_category").agg(
        F.avg(F.col("discount_pct").cast("double")).alias("avg_discount_pct")
    )


def price_lines(staged_sales: DataFrame, coupons: DataFrame, tax: DataFrame) -> DataFrame:
    """Price staged sales lines.

    With d the category's mean coupon discount (only when ``coupon_status``
    is exactly ``Used``) and g the category's GST rate (0 when missing):
    gross = quantity * avg_price; net = gross * (1 - d/100); discount =
    gross * d/100; gst = net * g/100; total = net * (1 + g/100) + delivery.
    The rate is stored as a fraction and still divided by 100, as the
    published figures are. Keeps every input row and column.
    """
    disc = category_discount(coupons).withColumnRenamed("product_category", "_disc_cat")
    gst = tax.select(F.col("product_category").alias("_tax_cat"), F.col("gst").alias("_gst"))
    lines = staged_sales.join(disc, staged_sales["product_category"] == disc["_disc_cat"], "left").join(
        gst, staged_sales["product_category"] == gst["_tax_cat"], "left"
    )
    d = F.when(F.col("coupon_status") == "Used", F.col("avg_discount_pct"))
    g = F.coalesce(F.col("_gst"), F.lit(0.0))
    gross = F.col("quantity") * F.col("avg_price")
    net = F.when(d.isNotNull(), F.col("gross_sales_amount") * (F.lit(1.0) - d / F.lit(100.0))).otherwise(
        F.col("gross_sales_amount")
    )
    return (
        lines.withColumn("gross_sales_amount", gross)
        .withColumn("_d", d)
        .withColumn("_g", g)
        .withColumn("net_sales_amount", net)
        .withColumn(
            "discount_amount",
            F.when(F.col("_d").isNotNull(), F.col("gross_sales_amount") * (F.col("_d") / F.lit(100.0))).otherwise(
                F.lit(0.0)
            ),
        )
        .withColumn("discount_percentage", F.coalesce(F.col("_d"), F.lit(0.0)))
        .withColumn("gst_amount", F.col("net_sales_amount") * (F.col("_g") / F.lit(100.0)))
        .withColumn(
            "total_amount",
            F.col("net_sales_amount") * (F.lit(1.0) + F.col("_g") / F.lit(100.0)) + F.col("delivery_charges"),
        )
        .withColumn("sale_size_category", sale_size("gross_sales_amount"))
        .drop("_disc_cat", "_tax_cat", "avg_discount_pct", "_gst", "_d", "_g")
    )


def fct_sales(priced: DataFrame) -> DataFrame:
    """The published fact: its columns in order, with the build time."""
    return priced.withColumn("processed_at", F.current_timestamp()).select(*FCT_SALES_COLUMNS)


def dim_customer(customers: DataFrame) -> DataFrame:
    """One row per customer row, with tenure segment and tenure in years."""
    return customers.select(
        F.col("customerid").cast("long").alias("customer_id"),
        "gender",
        "location",
        F.col("tenure_months").cast("long").alias("customer_tenure_months"),
        tenure_segment("tenure_months").alias("customer_segment"),
        tenure_years("tenure_months").alias("customer_tenure_years"),
    )


def dim_products(staged_sales: DataFrame, tax: DataFrame) -> DataFrame:
    """Distinct (sku, description, category) sold, with GST rate and group."""
    products = staged_sales.select("product_sku", "product_description", "product_category").distinct()
    gst = tax.select(F.col("product_category").alias("_tax_cat"), F.col("gst").alias("_gst"))
    return products.join(gst, products["product_category"] == gst["_tax_cat"], "left").select(
        "product_sku",
        "product_description",
        "product_category",
        F.coalesce(F.col("_gst"), F.lit(0.0)).alias("gst_rate"),
        product_group("product_category").alias("product_group"),
    )


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` up to, not including, ``end``."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.date_sub(F.lit(end), 1), F.expr("interval 1 day"))).alias("date_day")
    )


def dim_datetime(spine: DataFrame) -> DataFrame:
    """Calendar attributes of each day. Sunday is day 0 of the week."""
    d = F.col("date_day")
    dow = day_of_week0(d)
    return spine.select(
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"),
        F.weekofyear(d).alias("week_of_year"),
        dow.alias("day_of_week"),
        F.dayofyear(d).alias("day_of_year"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.concat_ws("-", F.year(d).cast("string"), F.quarter(d).cast("string")).alias("year_quarter"),
        F.date_format(d, "MMMM").alias("month_name_full"),
        F.date_format(d, "EEEE").alias("day_name_full"),
        dow.between(1, 5).alias("is_weekday"),
        dow.isin(0, 6).alias("is_weekend"),
        (F.dayofmonth(d) == 1).alias("is_month_start"),
        (d == F.last_day(d)).alias("is_month_end"),
        (d == F.trunc(d, "quarter")).alias("is_quarter_start"),
        (d == F.date_sub(F.add_months(F.trunc(d, "quarter"), 3), 1)).alias("is_quarter_end"),
        (F.dayofyear(d) == 1).alias("is_year_start"),
        ((F.month(d) == 12) & (F.dayofmonth(d) == 31)).alias("is_year_end"),
    )


def customer_sales_metrics(priced: DataFrame, as_of: dt.date) -> DataFrame:
    """Per non-NULL customer: orders, quantity, revenue, dates and recency.

    The hot wholesale account is handled by partial aggregation before the
    shuffle; the distinct order count is planned as a two-level aggregate
    keyed first by (customer, order), so no task receives one customer's raw
    lines.
    """
    asof = F.lit(as_of)
    return (
        priced.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_distinct("transaction_id").alias("total_orders"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("total_amount").alias("total_revenue"),
            F.avg("total_amount").alias("avg_order_value"),
            F.min("transaction_date").alias("first_purchase_date"),
            F.max("transaction_date").alias("last_purchase_date"),
        )
        .select(
            "customer_id",
            "total_orders",
            "total_quantity",
            "total_revenue",
            "avg_order_value",
            "first_purchase_date",
            "last_purchase_date",
            F.datediff(asof, F.col("last_purchase_date")).alias("days_since_last_purchase"),
            F.datediff(F.col("last_purchase_date"), F.col("first_purchase_date")).alias("customer_lifetime_days"),
        )
    )


FCT_CUSTOMER_SEGMENT_COLUMNS = [
    "customer_id",
    "location",
    "gender",
    "customer_tenure_months",
    "segment_id",
    "segment_name",
    "total_orders",
    "total_quantity",
    "total_revenue",
    "first_purchase_date",
    "last_purchase_date",
    "days_since_last_purchase",
    "customer_lifetime_days",
    "avg_order_value",
    "daily_revenue_rate",
    "activity_status",
]


def fct_customer_segments(seed: DataFrame, customers: DataFrame, metrics: DataFrame) -> DataFrame:
    """Seed assignments left-joined to customer attributes and sales metrics.

    The seed drives: customers missing from it do not appear, and repeated
    keys multiply rows as joins do.
    """
    cust = customers.select(
        F.col("customerid").alias("_cid"),
        "location",
        "gender",
        F.col("tenure_months").cast("long").alias("customer_tenure_months"),
    )
    s = seed.select("customer_id", "segment_id", "segment_name")
    joined = s.join(cust, s["customer_id"] == cust["_cid"], "left").drop("_cid").join(metrics, "customer_id", "left")
    lifetime = F.col("customer_lifetime_days")
    return joined.select(
        *[c for c in FCT_CUSTOMER_SEGMENT_COLUMNS if c not in ("daily_revenue_rate", "activity_status")],
        F.when(lifetime > 0, F.col("total_revenue") / lifetime)
        .otherwise(F.col("total_revenue"))
        .alias("daily_revenue_rate"),
        activity_status("days_since_last_purchase").alias("activity_status"),
    ).select(*FCT_CUSTOMER_SEGMENT_COLUMNS)
