"""Load reports: row counts per raw table, load reconciliation and the
post-load summary."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.dates import parse_mdy
from storelens.sources.tables import RAW_TABLES, read_table

log = logging.getLogger(__name__)


def row_counts(spark: SparkSession, folder: str, tables: dict[str, str] = RAW_TABLES) -> DataFrame:
    """One (table_name, row_count) row per raw table, largest first."""
    parts = [
        read_table(spark, folder, src).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for src, name in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts).orderBy(F.col("row_count").desc(), "table_name")


def reconcile(
    spark: SparkSession,
    folder: str,
    loaded: dict[str, DataFrame] | None = None,
    tables: dict[str, str] = RAW_TABLES,
) -> DataFrame:
    """Compare each loaded table's row count with its source's.

    ``loaded`` maps source names to the loaded DataFrames; by default the
    load is the typed staging read of each source, which keeps every row. A
    mismatch is logged as a warning and reported, not raised.
    """
    rows = []
    for src, name in tables.items():
        source = read_table(spark, folder, src)
        target = (loaded or {}).get(src, source)
        rows.append(
            source.agg(F.count(F.lit(1)).alias("expected_rows"))
            .crossJoin(target.agg(F.count(F.lit(1)).alias("actual_rows")))
            .select(F.lit(name).alias("table_name"), "expected_rows", "actual_rows")
        )
    out = (
        reduce(DataFrame.unionByName, rows)
        .withColumn("match", F.col("expected_rows") == F.col("actual_rows"))
        .orderBy(F.col("actual_rows").desc(), "table_name")
    )
    return out


def warn_mismatches(report: DataFrame) -> DataFrame:
    """Log one warning per mismatching table of a reconciliation report."""
    for row in report.where(~F.col("match")).collect():
        log.warning(
            "Row count mismatch for %s: expected %s, loaded %s", row.table_name, row.expected_rows, row.actual_rows
        )
    return report


def _money(c):
    # Through decimal(38,2) so that large sums print without exponents.
    return F.concat(F.lit("$"), F.round(c.cast("decimal(38,6)"), 2).cast("decimal(38,2)").cast("string"))


def summary(spark: SparkSession, folder: str) -> DataFrame:
    """Seven (metric, value) text rows describing the loaded data."""
    shoppers = read_table(spark, folder, "shoppers")
    lines = read_table(spark, folder, "order_lines")
    gst = read_table(spark, folder, "gst_rates")
    spend = read_table(spark, folder, "ad_spend")
    dates = lines.select(parse_mdy("transaction_date").alias("d"))
    parts = [
        spark.range(1).select(F.lit("INGESTION SUMMARY").alias("metric"), F.lit("").alias("value"), F.lit(0).alias("o")),
        shoppers.agg(F.count(F.lit(1)).cast("string").alias("value")).select(
            F.lit("Total Customers").alias("metric"), "value", F.lit(1).alias("o")
        ),
        lines.agg(F.count(F.lit(1)).cast("string").alias("value")).select(
            F.lit("Total Transactions").alias("metric"), "value", F.lit(2).alias("o")
        ),
        dates.agg(
            F.concat_ws(" to ", F.min("d").cast("string"), F.max("d").cast("string")).alias("value")
        ).select(F.lit("Date Range").alias("metric"), "value", F.lit(3).alias("o")),
        lines.agg(_money(F.sum(F.col("quantity") * F.col("avg_price"))).alias("value")).select(
            F.lit("Total Revenue").alias("metric"), "value", F.lit(4).alias("o")
        ),
        gst.agg(F.count_distinct("product_category").cast("string").alias("value")).select(
            F.lit("Product Categories").alias("metric"), "value", F.lit(5).alias("o")
        ),
        spend.agg(_money(F.avg(F.col("offline_spend") + F.col("online_spend"))).alias("value")).select(
            F.lit("Avg Marketing Spend/Day").alias("metric"), "value", F.lit(6).alias("o")
        ),
    ]
    return reduce(DataFrame.unionByName, parts).orderBy("o").drop("o")


def preview(df: DataFrame, limit: int = 5) -> DataFrame:
    """Any ``limit`` rows of a table."""
    return df.limit(limit)


def result_preview(df: DataFrame, limit: int = 20) -> tuple[list, int]:
    """The first ``limit`` rows of a result and its full row count, for
    showing a result without moving all of it to the driver."""
    return df.limit(limit).collect(), df.count()
