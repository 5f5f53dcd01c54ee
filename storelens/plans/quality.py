"""Data-quality jobs over the staged, mart, seed and stream tables."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.labels import ACTIVITY_STATUSES, SEGMENT_NAMES, TENURE_SEGMENTS
from storelens.operators import marts, quality, staging
from storelens.plans import sales
from storelens.sources.files import write_table
from storelens.sources.tables import read_table, run_dir

log = logging.getLogger(__name__)

AMOUNT_MAX = 15000.0


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that occur more than once in the customer, spend and tax tables."""
    keyed = [
        ("shoppers", read_table(spark, folder, "shoppers").select(F.col("customerid").alias("k"))),
        ("ad_spend", staging.stg_marketing_spend(read_table(spark, folder, "ad_spend")).select(F.col("spend_date").alias("k"))),
        ("gst_rates", read_table(spark, folder, "gst_rates").select(F.col("product_category").alias("k"))),
    ]
    parts = [
        quality.check_unique(df, "k").select(
            F.lit(name).alias("table_name"), F.col("key").cast("string").alias("key_value"), "occurrences"
        )
        for name, df in keyed
    ]
    return reduce(DataFrame.unionByName, parts)


def null_required(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of the columns the staged models require."""
    sales_stg = sales.staged_sales(spark, folder)
    spend = staging.stg_marketing_spend(read_table(spark, folder, "ad_spend"))
    parts = [
        sales_stg.agg(
            F.count_if(F.col("customer_id").isNull()).alias("a"), F.count_if(F.col("transaction_date").isNull()).alias("b")
        ).select(
            F.inline(
                F.array(
                    F.struct(F.lit("order_lines").alias("table_name"), F.lit("customer_id").alias("column_name"), F.col("a").alias("null_rows")),
                    F.struct(F.lit("order_lines").alias("table_name"), F.lit("transaction_date").alias("column_name"), F.col("b").alias("null_rows")),
                )
            )
        ),
        read_table(spark, folder, "shoppers").agg(F.count_if(F.col("customerid").isNull()).alias("null_rows")).select(
            F.lit("shoppers").alias("table_name"), F.lit("customerid").alias("column_name"), "null_rows"
        ),
        spend.agg(F.count_if(F.col("spend_date").isNull()).alias("null_rows")).select(
            F.lit("ad_spend").alias("table_name"), F.lit("spend_date").alias("column_name"), "null_rows"
        ),
        read_table(spark, folder, "gst_rates").agg(F.count_if(F.col("product_category").isNull()).alias("null_rows")).select(
            F.lit("gst_rates").alias("table_name"), F.lit("product_category").alias("column_name"), "null_rows"
        ),
    ]
    return reduce(DataFrame.unionByName, parts).withColumn("passed", F.col("null_rows") == 0)


def accepted_values_violations(spark: SparkSession, folder: str) -> DataFrame:
    seg = sales.customer_segments(spark, folder)
    dim = marts.dim_customer(read_table(spark, folder, "shoppers"))
    checks = [
        (seg, "segment_id", list(SEGMENT_NAMES)),
        (seg, "segment_name", list(SEGMENT_NAMES.values())),
        (seg, "activity_status", ACTIVITY_STATUSES),
        (dim, "customer_segment", TENURE_SEGMENTS),
    ]
    parts = [
        quality.check_accepted_values(df, col, values)
        .groupBy(F.col(col).cast("string").alias("bad_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select(F.lit(col).alias("column_name"), "bad_value", "occurrences")
        for df, col, values in checks
    ]
    return reduce(DataFrame.unionByName, parts)


def missing_parents(spark: SparkSession, folder: str) -> DataFrame:
    fact = sales.sales_fact(spark, folder)
    shoppers = read_table(spark, folder, "shoppers")
    prods = sales.products(spark, folder)
    seed = read_table(spark, folder, "segment_assignments")
    rels = [
        ("sales.customer_id", quality.missing_keys(fact, "customer_id", shoppers, "customerid")),
        ("sales.product_sku", quality.missing_keys(fact, "product_sku", prods, "product_sku")),
        ("seed.customer_id", quality.missing_keys(seed, "customer_id", shoppers, "customerid")),
    ]
    parts = [
        bad.select(F.lit(rel).alias("relationship"), F.col("_missing").cast("string").alias("key_value"), "occurrences")
        for rel, bad in rels
    ]
    return reduce(DataFrame.unionByName, parts)


def quantity_below_one(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_range(sales.staged_sales(spark, folder), "quantity", minimum=1).select(
        "transaction_id", "product_sku", "quantity", "ingested_at"
    )


def amount_out_of_range(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose total is missing or outside 0..15000 (a warning)."""
    bad = quality.check_amount(sales.sales_fact(spark, folder), "total_amount", 0.0, AMOUNT_MAX)
    return bad.select("transaction_id", "product_sku", "total_amount")


def orphan_sales(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "order_lines").select("customerid")
    orphans = quality.orphan_lines(lines, read_table(spark, folder, "shoppers"))
    return orphans.agg(F.count(F.lit(1)).alias("orphan_lines"))


def untaxed_categories(spark: SparkSession, folder: str) -> DataFrame:
    return quality.untaxed_categories(read_table(spark, folder, "order_lines"), read_table(spark, folder, "gst_rates"))


def total_below_net(spark: SparkSession, folder: str) -> DataFrame:
    return quality.total_below_net(sales.sales_fact(spark, folder))


def discount_out_of_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return quality.discount_out_of_bounds(sales.sales_fact(spark, folder))


def tenure_segment_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.tenure_segment_mismatch(marts.dim_customer(read_table(spark, folder, "shoppers")))


def invalid_segment_labels(spark: SparkSession, folder: str) -> DataFrame:
    return quality.invalid_segment_labels(read_table(spark, folder, "segment_assignments"))


def model_checks(
    spark: SparkSession, folder: str, published: dict[str, DataFrame] | None = None
) -> tuple[dict[str, DataFrame], list[quality.Check]]:
    """The batch tables and data tests of the star schema and the seed.

    ``published`` replaces tables by already written ones, so a build tests
    what it published.
    """
    Q = quality.Check
    stg_sales = sales.staged_sales(spark, folder)
    tables = {
        "stg_customers": staging.stg_customers(read_table(spark, folder, "shoppers")),
        "stg_marketing_spend": staging.stg_marketing_spend(read_table(spark, folder, "ad_spend")),
        "stg_tax_amount": staging.stg_tax_amount(read_table(spark, folder, "gst_rates")),
        "stg_online_sales": stg_sales,
        "dim_customer": marts.dim_customer(read_table(spark, folder, "shoppers")),
        "dim_products": sales.products(spark, folder),
        "dim_datetime": sales.calendar(spark),
        "fct_sales": sales.sales_fact(spark, folder),
        "fct_customer_segments": sales.customer_segments(spark, folder),
        "customer_segments": read_table(spark, folder, "segment_assignments"),
        "shoppers": read_table(spark, folder, "shoppers"),
    }
    tables.update(published or {})
    checks = [
        Q("unique_stg_customers_customerid", "stg_customers", "unique", "customerid"),
        Q("not_null_stg_customers_customerid", "stg_customers", "not_null", "customerid"),
        Q("unique_stg_marketing_spend_spend_date", "stg_marketing_spend", "unique", "spend_date"),
        Q("not_null_stg_marketing_spend_spend_date", "stg_marketing_spend", "not_null", "spend_date"),
        Q("unique_stg_tax_amount_product_category", "stg_tax_amount", "unique", "product_category"),
        Q("not_null_stg_tax_amount_product_category", "stg_tax_amount", "not_null", "product_category"),
        Q("not_null_stg_online_sales_customer_id", "stg_online_sales", "not_null", "customer_id"),
        Q("not_null_stg_online_sales_transaction_date", "stg_online_sales", "not_null", "transaction_date"),
        Q("range_stg_online_sales_quantity", "stg_online_sales", "range", "quantity", minimum=1),
        Q("unique_dim_customer_customer_id", "dim_customer", "unique", "customer_id"),
        Q("not_null_dim_customer_customer_id", "dim_customer", "not_null", "customer_id"),
        Q("accepted_values_dim_customer_customer_segment", "dim_customer", "accepted_values", "customer_segment", tuple(TENURE_SEGMENTS)),
        Q("customer_segment_logic", "dim_customer", "rows", rows=quality.tenure_segment_mismatch(tables["dim_customer"])),
        Q("unique_dim_products_product_sku", "dim_products", "unique", "product_sku"),
        Q("not_null_dim_products_product_sku", "dim_products", "not_null", "product_sku"),
        Q(
            "accepted_values_dim_products_product_group",
            "dim_products",
            "accepted_values",
            "product_group",
            ("Technology", "Fashion & Apparel", "Bags & Storage", "Lifestyle & Home", "Office & Stationery", "Gifts & Entertainment", "Other"),
        ),
        Q("unique_dim_datetime_date_day", "dim_datetime", "unique", "date_day"),
        Q("not_null_dim_datetime_date_day", "dim_datetime", "not_null", "date_day"),
        Q("relationships_fct_sales_customer_id", "fct_sales", "relationship", "customer_id", parent="dim_customer", parent_field="customer_id"),
        Q("relationships_fct_sales_product_sku", "fct_sales", "relationship", "product_sku", parent="dim_products", parent_field="product_sku"),
        Q("valid_transaction_amount_fct_sales_total_amount", "fct_sales", "amount", "total_amount", minimum=0.0, maximum=AMOUNT_MAX, severity="warn"),
        Q("business_logic_validation", "fct_sales", "rows", rows=quality.total_below_net(tables["fct_sales"])),
        Q("discount_calculation_validation", "fct_sales", "rows", rows=quality.discount_out_of_bounds(tables["fct_sales"])),
        Q("unique_fct_customer_segments_customer_id", "fct_customer_segments", "unique", "customer_id"),
        Q("not_null_fct_customer_segments_customer_id", "fct_customer_segments", "not_null", "customer_id"),
        Q("accepted_values_fct_customer_segments_segment_id", "fct_customer_segments", "accepted_values", "segment_id", tuple(SEGMENT_NAMES)),
        Q("accepted_values_fct_customer_segments_segment_name", "fct_customer_segments", "accepted_values", "segment_name", tuple(SEGMENT_NAMES.values())),
        Q("accepted_values_fct_customer_segments_activity_status", "fct_customer_segments", "accepted_values", "activity_status", tuple(ACTIVITY_STATUSES)),
        Q("not_null_fct_customer_segments_total_revenue", "fct_customer_segments", "not_null", "total_revenue"),
        Q("unique_customer_segments_customer_id", "customer_segments", "unique", "customer_id"),
        Q("not_null_customer_segments_customer_id", "customer_segments", "not_null", "customer_id"),
        Q("relationships_customer_segments_customer_id", "customer_segments", "relationship", "customer_id", parent="shoppers", parent_field="customerid"),
        Q("not_null_customer_segments_segment_id", "customer_segments", "not_null", "segment_id"),
        Q("not_null_customer_segments_segment_name", "customer_segments", "not_null", "segment_name"),
        Q("accepted_values_customer_segments_segment_id", "customer_segments", "accepted_values", "segment_id", tuple(SEGMENT_NAMES)),
        Q("accepted_values_customer_segments_segment_name", "customer_segments", "accepted_values", "segment_name", tuple(SEGMENT_NAMES.values())),
    ]
    return tables, checks


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every data test of the batch models, the seed and the stream models,
    with its failure count and pass / warn / error status."""
    from storelens.plans import feeds

    tables, checks = model_checks(spark, folder)
    stream_tables, stream_checks = feeds.stream_model_checks(spark, folder)
    tables.update(stream_tables)
    report = quality.quality_report(tables, checks + stream_checks)
    return report


FAILING_SALES_COLUMNS = [
    "transaction_id", "customer_id", "transaction_date", "product_sku", "quantity", "gross_sales_amount", "net_sales_amount",
    "discount_amount", "total_amount", "failed_tests",
]


def sales_line_checks() -> list[quality.Check]:
    """The tests on single lines of the sales fact."""
    Q, c = quality.Check, F.col
    return [
        Q("amount_range", "fct_sales", "amount", "total_amount", minimum=0.0, maximum=AMOUNT_MAX),
        Q("customer_missing", "fct_sales", "not_null", "customer_id"),
        Q("customer_unknown", "fct_sales", "relationship", "customer_id", parent="shoppers", parent_field="customerid"),
        Q("date_missing", "fct_sales", "not_null", "transaction_date"),
        Q("discount_bounds", "fct_sales", "where", where=(c("discount_amount") < 0) | (c("discount_amount") > 0.5 * c("gross_sales_amount"))),
        Q("quantity_low", "fct_sales", "range", "quantity", minimum=1),
        Q("total_below_net", "fct_sales", "where", where=c("total_amount") < c("net_sales_amount")),
    ]


def store_failures(tables: dict[str, DataFrame], checks: list[quality.Check], out: str) -> dict[str, DataFrame]:
    """Write the rows that fail a test, one table per tested table; a test that
    brings its own violations gets a table of its own. Returns them by name."""
    by_table: dict[str, list[quality.Check]] = {}
    for check in checks:
        if check.kind != "rows":
            by_table.setdefault(check.table, []).append(check)
    stored = {name: write_table(quality.failing_rows(tables, name, own), f"{out}/{name}") for name, own in by_table.items()}
    return stored | {check.name: write_table(check.rows, f"{out}/{check.name}") for check in checks if check.kind == "rows"}


def store_failing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Store the failing rows of every data test for inspection and return the
    failing sales lines with the tests they fail."""
    from storelens.plans import feeds

    tables, checks = model_checks(spark, folder)
    stream_tables, stream_checks = feeds.stream_model_checks(spark, folder)
    others = [check for check in checks + stream_checks if check.table != "fct_sales"]
    stored = store_failures(tables | stream_tables, others + sales_line_checks(), run_dir(spark, "failing_rows", folder))
    return stored["fct_sales"].select(*FAILING_SALES_COLUMNS)
