"""Sales jobs: staging, the star schema, semantic requests and reports."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storelens.operators import marts, semantic, staging
from storelens.sources.tables import RAW_TABLES, read_table, lasting_dir, run_dir

log = logging.getLogger(__name__)

# Recency anchor of the customer jobs.
SALES_AS_OF = dt.date(2021, 1, 1)

# Calendar of the date dimension: 2019-01-01 up to, not including, 2020-12-31.
CALENDAR_START = dt.date(2019, 1, 1)
CALENDAR_END = dt.date(2020, 12, 31)


def staged_sales(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_online_sales(read_table(spark, folder, "order_lines"))


def priced_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Staged sales lines priced with coupon discount and tax; all columns."""
    return marts.price_lines(
        staged_sales(spark, folder),
        read_table(spark, folder, "coupon_offers"),
        read_table(spark, folder, "gst_rates"),
    )


def sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    return marts.fct_sales(priced_sales(spark, folder))


def customer_metrics(spark: SparkSession, folder: str, as_of: dt.date = SALES_AS_OF) -> DataFrame:
    return marts.customer_sales_metrics(priced_sales(spark, folder), as_of)


def customer_segments(spark: SparkSession, folder: str, as_of: dt.date = SALES_AS_OF) -> DataFrame:
    return marts.fct_customer_segments(
        read_table(spark, folder, "segment_assignments"),
        read_table(spark, folder, "shoppers"),
        customer_metrics(spark, folder, as_of),
    )


def products(spark: SparkSession, folder: str) -> DataFrame:
    return marts.dim_products(staged_sales(spark, folder), read_table(spark, folder, "gst_rates"))


def calendar(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    return marts.dim_datetime(marts.date_spine(spark, start, end))


# ---------------------------------------------------------------- semantic


def net_sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Total net sales per ``yyyy-MM`` month of the sales fact."""
    return semantic.sales_query(sales_fact(spark, folder), "total_net_sales", group_by="month")


SALES_METRIC_NAMES = [
    "total_net_sales",
    "total_gross_sales",
    "total_quantity",
    "total_gst",
    "total_delivery_charges",
    "total_discount_amount",
    "total_revenue",
    "average_discount",
    "average_order_value",
    "transaction_count",
]


def sales_metrics_by_sale_size(spark: SparkSession, folder: str) -> DataFrame:
    """All ten sales metrics per sale size category."""
    return semantic.metric_query(
        sales_fact(spark, folder), semantic.SALES_MODEL, SALES_METRIC_NAMES, group_by="sale_size_category"
    )


def filtered_sales_metric(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per product for used or clicked coupons, March to June 2019."""
    return semantic.metric_query(
        sales_fact(spark, folder),
        semantic.SALES_MODEL,
        "total_revenue",
        group_by="product",
        start_date=dt.date(2019, 3, 1),
        end_date=dt.date(2019, 6, 30),
        filters={"coupon_status": ["Used", "Clicked"]},
    )


def sales_metric_for_month(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity per coupon status in November 2019."""
    return semantic.sales_query(sales_fact(spark, folder), "total_quantity", group_by="coupon_status", month="2019-11")


def top_customers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers with the highest revenue."""
    return semantic.metric_query(
        sales_fact(spark, folder),
        semantic.SALES_MODEL,
        "total_revenue",
        group_by="customer_type",
        order_by_metric=True,
        limit=10,
    )


CUSTOMER_METRIC_NAMES = [
    "total_customers",
    "avg_revenue_per_customer",
    "customer_profitability",
    "avg_order_count",
    "avg_days_since_purchase",
    "total_customer_revenue",
]


def customer_metrics_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return semantic.metric_query(
        customer_segments(spark, folder), semantic.CUSTOMER_MODEL, CUSTOMER_METRIC_NAMES, group_by="customer_segment"
    )


def product_metrics_by_group(spark: SparkSession, folder: str) -> DataFrame:
    return semantic.metric_query(
        products(spark, folder), semantic.PRODUCT_MODEL, ["product_count", "avg_gst_rate"], group_by="product_type"
    )


# ---------------------------------------------------------------- marts


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return marts.dim_customer(read_table(spark, folder, "shoppers"))


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    return products(spark, folder)


def category_discount(spark: SparkSession, folder: str) -> DataFrame:
    return marts.category_discount(read_table(spark, folder, "coupon_offers"))


def customer_sales_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return customer_metrics(spark, folder)


def customer_segments_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Write the customer segment fact and return the written table."""
    fact = customer_segments(spark, folder)
    target = run_dir(spark, "customer-segments", folder)
    fact.write.parquet(target)
    return spark.read.schema(fact.schema).parquet(target)


# ---------------------------------------------------------------- reports


def revenue_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, mean tenure and gross revenue per location.

    Sales are aggregated per customer before the join, so the join input is
    one row per customer rather than one per line.
    """
    lines = read_table(spark, folder, "order_lines")
    spend = (
        lines.where(F.col("customerid").isNotNull())
        .groupBy("customerid")
        .agg(F.sum(F.col("quantity") * F.col("avg_price")).alias("spend"))
    )
    shoppers = read_table(spark, folder, "shoppers")
    return (
        shoppers.join(spend, "customerid", "left")
        .groupBy("location")
        .agg(
            F.count_distinct("customerid").alias("customer_count"),
            F.avg("tenure_months").alias("avg_tenure_months"),
            F.sum(F.coalesce(F.col("spend"), F.lit(0.0))).alias("total_revenue"),
        )
        .orderBy(F.col("total_revenue").desc(), F.col("location").asc_nulls_first())
    )


def spend_vs_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily marketing spend beside that day's gross sales revenue."""
    sales = staged_sales(spark, folder)
    daily = (
        sales.where(F.col("transaction_date").isNotNull())
        .groupBy(F.col("transaction_date").alias("spend_date"))
        .agg(F.sum(F.col("quantity") * F.col("avg_price")).alias("revenue"))
    )
    spend = staging.stg_marketing_spend(read_table(spark, folder, "ad_spend")).where(
        F.col("spend_date").isNotNull()
    )
    return (
        spend.join(daily, "spend_date", "left")
        .select(
            "spend_date",
            "offline_spend",
            "online_spend",
            (F.col("offline_spend") + F.col("online_spend")).alias("total_spend"),
            F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"),
        )
        .orderBy("spend_date")
    )


def sales_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and amounts per segment name (lines inner-joined to the seed).

    The seed is aggregated to (customer_id, segment_name, copies) first, so
    the join input stays one row per seed key and repeated seed rows still
    multiply the lines they match.
    """
    fact = sales_fact(spark, folder)
    seed = (
        read_table(spark, folder, "segment_assignments")
        .groupBy("customer_id", "segment_name")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    per_customer = (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            F.sum("total_amount").alias("_amount"),
            F.count("total_amount").alias("_amount_n"),
        )
    )
    joined = per_customer.join(seed, "customer_id", "inner")
    return joined.groupBy("segment_name").agg(
        F.sum(F.col("_lines") * F.col("_copies")).alias("line_count"),
        F.sum(F.col("_amount") * F.col("_copies")).alias("total_amount"),
        (F.sum(F.col("_amount") * F.col("_copies")) / F.sum(F.col("_amount_n") * F.col("_copies"))).alias(
            "avg_amount"
        ),
    )


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and revenue per calendar month, years pooled, via the calendar."""
    fact = sales_fact(spark, folder)
    cal = calendar(spark).select("date_day", "month", "month_name_full")
    return (
        fact.join(F.broadcast(cal), fact["transaction_date"] == cal["date_day"], "inner")
        .groupBy("month", "month_name_full")
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum("total_amount").alias("revenue"))
        .select(F.col("month").cast("int"), "month_name_full", "line_count", "revenue")
        .orderBy("month")
    )


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "order_lines")
    return (
        lines.groupBy("product_category")
        .agg(
            F.sum(F.col("quantity") * F.col("avg_price")).alias("total_revenue"),
            F.count_distinct("transaction_id").alias("transaction_count"),
            F.count_distinct("customerid").alias("customer_count"),
            F.avg("avg_price").alias("avg_price"),
            F.sum("quantity").alias("total_quantity"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("product_category").asc_nulls_first())
    )


def segment_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Per (segment name, id): customers, revenue, orders, activity mix,
    tenure and the shares of all customers and all revenue."""
    seg = customer_segments(spark, folder)
    grouped = seg.groupBy("segment_name", "segment_id").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("total_revenue").alias("total_segment_revenue"),
        F.avg("total_revenue").alias("avg_revenue_per_customer"),
        F.sum("total_orders").alias("total_orders"),
        F.avg("total_orders").alias("avg_orders"),
        F.avg("avg_order_value").alias("avg_order_value"),
        F.count_if(F.col("activity_status") == "Active").alias("active_customers"),
        F.count_if(F.col("activity_status") == "Recent").alias("recent_customers"),
        F.count_if(F.col("activity_status") == "Dormant").alias("dormant_customers"),
        F.count_if(F.col("activity_status") == "Inactive").alias("inactive_customers"),
        F.round(F.avg("customer_tenure_months"), 1).alias("avg_tenure_months"),
    )
    # The grand totals are taken over the aggregated rows (one per segment),
    # so this window sees a handful of rows, not the fact table.
    everything = Window.partitionBy()
    all_customers = F.sum("customer_count").over(everything)
    all_revenue = F.sum("total_segment_revenue").over(everything)
    return grouped.select(
        "*",
        F.round(F.lit(100.0) * F.col("customer_count") / all_customers, 2).alias("customer_percentage"),
        F.round(F.try_divide(F.lit(100.0) * F.col("total_segment_revenue"), F.nullif(all_revenue, F.lit(0.0))), 2).alias(
            "revenue_percentage"
        ),
    ).orderBy(F.col("total_segment_revenue").desc_nulls_last(), "segment_name", "segment_id")


def segment_value(spark: SparkSession, folder: str) -> DataFrame:
    seg = customer_segments(spark, folder)
    return seg.groupBy("segment_name").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.avg("total_revenue").alias("avg_revenue"),
        F.sum("total_revenue").alias("total_revenue"),
    )


def retention_targets(
    spark: SparkSession, folder: str, min_revenue: float = 1000.0, n: int = 10
) -> DataFrame:
    """The highest-revenue lapsing customers above a revenue floor."""
    seg = customer_segments(spark, folder)
    return (
        seg.where((F.col("segment_name") == "At-Risk (Lapsing)") & (F.col("total_revenue") > min_revenue))
        .select("customer_id", "total_revenue", "days_since_last_purchase")
        .orderBy(F.col("total_revenue").desc(), F.col("customer_id").asc())
        .limit(n)
    )


def date_coverage(spark: SparkSession, folder: str) -> DataFrame:
    sales = staged_sales(spark, folder)
    return sales.agg(
        F.min("transaction_date").alias("earliest_date"),
        F.max("transaction_date").alias("latest_date"),
        F.count_distinct("transaction_date").alias("distinct_dates"),
    )


def sale_size_summary(spark: SparkSession, folder: str) -> DataFrame:
    fact = sales_fact(spark, folder)
    return (
        fact.groupBy("sale_size_category")
        .agg(F.count(F.lit(1)).alias("line_count"), F.round(F.avg("total_amount"), 2).alias("avg_total_amount"))
        .orderBy(F.col("avg_total_amount").asc_nulls_first(), "sale_size_category")
    )


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    fact = sales_fact(spark, folder)
    return fact.agg(
        F.min("processed_at").alias("first_processed"),
        F.max("processed_at").alias("last_processed"),
        F.count(F.lit(1)).alias("row_count"),
    )


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    from storelens.operators.reports import row_counts

    return row_counts(spark, folder)


def reconcile_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the five raw tables into a new folder and compare the row counts
    of what was written with the sources; each mismatch is logged as a
    warning."""
    from storelens.operators.reports import reconcile, warn_mismatches

    target = run_dir(spark, "raw-load", folder)
    loaded = {}
    for name in RAW_TABLES:
        source = read_table(spark, folder, name)
        source.write.parquet(f"{target}/{name}.parquet")
        loaded[name] = spark.read.schema(source.schema).parquet(f"{target}/{name}.parquet")
    return warn_mismatches(reconcile(spark, folder, loaded=loaded))


def ingestion_summary(spark: SparkSession, folder: str) -> DataFrame:
    from storelens.operators.reports import summary

    return summary(spark, folder)


# ---------------------------------------------------------------- history


def incremental_sales_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the merged sales fact up to date with the sales file.

    The first run replays all daily loads at once; a later one applies the
    loads that arrived since, day by day.
    """
    from storelens.operators.incremental import apply_batch, replay_daily_loads, sales_target
    from storelens.sources.files import write_table

    target = sales_target(spark, lasting_dir(spark, "merged_sales", folder, "order_lines"))
    lines, seen = priced_sales(spark, folder), target.mark()
    if seen is None:
        final, audit = replay_daily_loads(lines)
        audit = write_table(audit, f"{run_dir(spark, 'incremental_sales_merge', folder)}/batches")
        log.info("daily loads skipped %s late lines in total", audit.agg(F.sum("skipped_lines")).first()[0])
        arrived = read_table(spark, folder, "order_lines").agg(F.max("ingested_at")).first()[0]
        target.publish(final, arrived)
    else:
        new = F.col("ingested_at") > F.lit(seen).cast("timestamp_ntz")
        days = read_table(spark, folder, "order_lines").where(new).select(F.to_date("ingested_at")).distinct().collect()
        for (day,) in sorted(days):
            apply_batch(target, lines.where(F.to_date("ingested_at") == F.lit(day)))
    return target.read()


def customer_history_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the type-2 history of the customers up to date with the dated
    extracts. The first run replays all extracts at once; a later one applies
    each extract of a later date."""
    from storelens.operators.history import apply_extract, snapshot_history
    from storelens.sources.lasting import LastingTable

    target = LastingTable(spark, lasting_dir(spark, "customer_history", folder, "shopper_extracts"))
    extracts = read_table(spark, folder, "shopper_extracts")
    seen = target.mark()
    if seen is None:
        target.publish(snapshot_history(extracts), extracts.agg(F.max("extract_date")).first()[0])
    else:
        for (day,) in sorted(extracts.where(F.col("extract_date") > F.lit(seen).cast("date")).select("extract_date").distinct().collect()):
            target.publish(apply_extract(target.read(), extracts.where(F.col("extract_date") == F.lit(day)).drop("extract_date"), day), day)
    return target.read()


def sales_per_customer_version(spark: SparkSession, folder: str) -> DataFrame:
    """Sales under each version of the customer records, to show how spending
    changes after a move or with tenure."""
    from storelens.operators.history import sales_by_version

    return sales_by_version(customer_history_snapshot(spark, folder), priced_sales(spark, folder))


def version_history(spark: SparkSession, folder: str, customer_id: int = 10001) -> DataFrame:
    """One customer's versions in order, current or historical."""
    from storelens.operators.history import snapshot_history

    hist = snapshot_history(read_table(spark, folder, "shopper_extracts").where(F.col("customerid") == customer_id))
    return hist.select("customer_id", "location", "customer_segment", "valid_from", "valid_to", "status").orderBy(
        "valid_from"
    )


def revenue_by_product_group(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, lines, quantity and distinct SKUs per product group.

    The group comes from each line's own category, the rule the product
    dimension applies, so a SKU sold under several category spellings counts
    in each group its lines carry and no line is counted twice. Ordered by
    revenue descending.
    """
    from storelens.functions.labels import product_group

    priced = priced_sales(spark, folder)
    return (
        priced.groupBy(product_group("product_category").alias("product_group"))
        .agg(
            F.sum("total_amount").alias("total_revenue"),
            F.count(F.lit(1)).alias("line_count"),
            F.sum("quantity").alias("total_quantity"),
            F.count_distinct("product_sku").alias("product_count"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_last(), "product_group")
    )
