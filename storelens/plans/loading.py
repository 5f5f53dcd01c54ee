"""Load, profile and build jobs that publish tables to the output area."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from storelens.functions.dates import parse_mdy
from storelens.operators import marts, profiling, quality, staging
from storelens.plans import sales
from storelens.sources.files import discover_csv, export_json, write_table
from storelens.sources.tables import read_table, run_dir, table_path

log = logging.getLogger(__name__)

STAGED_SALES_COLUMNS = [
    "customer_id",
    "transaction_id",
    "transaction_date",
    "product_sku",
    "product_description",
    "product_category",
    "quantity",
    "avg_price",
    "delivery_charges",
    "coupon_status",
    "ingested_at",
]

# Raw tables profiled by the load, in load order.
PROFILED_TABLES = ["order_lines", "shoppers", "gst_rates", "coupon_offers", "ad_spend"]


def stage_and_publish_sales(spark: SparkSession, folder: str, out: str) -> tuple[DataFrame, int]:
    """Write the staged sales table (partitioned by load month) and return it
    with the number of rows whose date text did not parse.

    The count is observed while the table is written, so the raw file is
    read once.
    """
    raw = read_table(spark, folder, "order_lines")
    obs = Observation("staged_sales")
    observed = raw.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("transaction_date").isNotNull() & parse_mdy("transaction_date").isNull()).alias(
            "unparsed_dates"
        ),
    )
    written = write_table(
        staging.stg_online_sales(observed).withColumn("load_month", F.date_format("ingested_at", "yyyy-MM")),
        f"{out}/stg_online_sales",
        partition_by=["load_month"],
    )
    unparsed = int(obs.get.get("unparsed_dates", 0))
    if unparsed:
        log.warning("%d sales lines have a date that does not parse; their transaction_date is NULL", unparsed)
    return written.select(*STAGED_SALES_COLUMNS), unparsed


def load_sales_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the raw sales file with declared types and publish it."""
    written, _ = stage_and_publish_sales(spark, folder, run_dir(spark, "load_sales_files", folder))
    return written


def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the raw tables, publish the dimensions and the sales fact
    (partitioned by month) and run the model data tests.

    Returns the published fact. Test failures are logged, not raised.
    """
    out = run_dir(spark, "build_star_schema", folder)
    for name, fn in [
        ("stg_customers", lambda: staging.stg_customers(read_table(spark, folder, "shoppers"))),
        ("stg_marketing_spend", lambda: staging.stg_marketing_spend(read_table(spark, folder, "ad_spend"))),
        ("stg_discount_coupon", lambda: staging.stg_discount_coupon(read_table(spark, folder, "coupon_offers"))),
        ("stg_tax_amount", lambda: staging.stg_tax_amount(read_table(spark, folder, "gst_rates"))),
        ("stg_online_sales", lambda: sales.staged_sales(spark, folder)),
    ]:
        fn().createOrReplaceTempView(name)
    staged, _ = stage_and_publish_sales(spark, folder, out)
    dim_customer = write_table(marts.dim_customer(read_table(spark, folder, "shoppers")), f"{out}/dim_customer")
    dim_products = write_table(marts.dim_products(staged, read_table(spark, folder, "gst_rates")), f"{out}/dim_products")
    dim_datetime = write_table(sales.calendar(spark), f"{out}/dim_datetime")
    priced = marts.price_lines(staged, read_table(spark, folder, "coupon_offers"), read_table(spark, folder, "gst_rates"))
    fact = marts.fct_sales(priced).withColumn("sale_month", F.date_format("transaction_date", "yyyy-MM"))
    published = write_table(fact, f"{out}/fct_sales", partition_by=["sale_month"]).select(*marts.FCT_SALES_COLUMNS)

    from storelens.plans.quality import model_checks

    # Test what was published, not a recomputation of it.
    tables, checks = model_checks(
        spark,
        folder,
        published={
            "stg_online_sales": staged,
            "dim_customer": dim_customer,
            "dim_products": dim_products,
            "dim_datetime": dim_datetime,
            "fct_sales": published,
        },
    )
    report = quality.quality_report(tables, checks)
    write_table(report, f"{out}/test_results")
    for row in spark.read.parquet(f"{out}/test_results").where(F.col("status") != "pass").collect():
        log.warning("data test %s: %s failures (%s)", row.test_name, row.failures, row.status)
    return published


def profile_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Column profiles of the five raw tables, saved as JSON."""
    parts = [profiling.profile_table(read_table(spark, folder, t), t) for t in PROFILED_TABLES]
    profiles = reduce(DataFrame.unionByName, parts)
    out = run_dir(spark, "profile_tables", folder)
    export_json(profiles, f"{out}/profiles")
    return spark.read.schema(profiles.schema).json(f"{out}/profiles")


def describe_sales(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "order_lines")
    return profiling.describe(lines, ["quantity", "avg_price", "delivery_charges"], distinct_of="customerid")


def amount_histogram(spark: SparkSession, folder: str, bins: int = 200) -> DataFrame:
    return profiling.histogram(sales.sales_fact(spark, folder), "net_sales_amount", bins)


def load_csv_folder(spark: SparkSession, folder: str, out: str | None = None) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Write a table for each CSV file of ``folder``, named after the file.

    Returns the written tables by name and the errors of unreadable files, which
    are left out. A value that doesn't fit its declared type stops the load. The
    segment file is also published as ``segment_assignments``, the seed that the
    segment fact reads; tables lie in ``out`` (by default a new folder) as the
    jobs expect them.
    """
    out = out or run_dir(spark, "csv_folder", folder)
    found, errors = discover_csv(spark, folder)
    tables = {name: write_table(rows, table_path(out, name)) for name, rows in found.items()}
    if "customer_segments" in tables:
        tables["segment_assignments"] = write_table(tables["customer_segments"], table_path(out, "segment_assignments"))
    return tables, errors
