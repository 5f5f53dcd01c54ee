"""Staging: typed, renamed views of the raw tables, one row per raw row.

Nothing is trimmed, case-folded or deduplicated here; dirty values travel on
so that the data tests can see them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.dates import parse_mdy


def stg_online_sales(raw: DataFrame) -> DataFrame:
    """Sales lines with ``customer_id`` and a parsed ``transaction_date``."""
    return raw.select(
        F.col("customerid").cast("long").alias("customer_id"),
        F.col("transaction_id").cast("long"),
        parse_mdy("transaction_date").alias("transaction_date"),
        F.col("product_sku").cast("string"),
        F.col("product_description").cast("string"),
        F.col("product_category").cast("string"),
        F.col("quantity").cast("long"),
        F.col("avg_price").cast("double"),
        F.col("delivery_charges").cast("double"),
        F.col("coupon_status").cast("string"),
        F.col("ingested_at").cast("timestamp_ntz"),
    )


def stg_customers(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("customerid").cast("long"),
        F.col("gender").cast("string"),
        F.col("location").cast("string"),
        F.col("tenure_months").cast("long").alias("customer_tenure_months"),
    )


def stg_marketing_spend(raw: DataFrame) -> DataFrame:
    return raw.select(
        parse_mdy("spend_date").alias("spend_date"),
        F.col("offline_spend").cast("long"),
        F.col("online_spend").cast("double"),
    )


def stg_discount_coupon(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("month").alias("coupon_month"),
        "product_category",
        "coupon_code",
        F.col("discount_pct").cast("long"),
    )


def stg_tax_amount(raw: DataFrame) -> DataFrame:
    return raw.select("product_category", F.col("gst").cast("double"))


def normalize_columns(df: DataFrame) -> DataFrame:
    """Column names with spaces and hyphens turned into ``_``, lower-cased."""
    return df.toDF(*[c.replace(" ", "_").replace("-", "_").lower() for c in df.columns])
