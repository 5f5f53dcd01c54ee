"""Type-2 history of the customer dimension from dated customer extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storelens.functions.labels import tenure_segment, tenure_years

TRACKED = ["gender", "location", "customer_tenure_months"]
HISTORY_COLUMNS = [
    "customer_id",
    "gender",
    "location",
    "customer_tenure_months",
    "customer_segment",
    "customer_tenure_years",
    "valid_from",
    "valid_to",
    "status",
]


def shape_extract(extracts: DataFrame) -> DataFrame:
    """Extract rows shaped as the customer dimension; repeats count once."""
    return extracts.select(
        "extract_date",
        F.col("customerid").cast("long").alias("customer_id"),
        "gender",
        "location",
        F.col("tenure_months").cast("long").alias("customer_tenure_months"),
    ).distinct()


def _with_labels(df: DataFrame) -> DataFrame:
    return df.withColumn("customer_segment", tenure_segment("customer_tenure_months")).withColumn(
        "customer_tenure_years", tenure_years("customer_tenure_months")
    )


def _changed(prev_prefix: str) -> F.Column:
    return ~F.coalesce(
        F.col(f"{prev_prefix}gender").eqNullSafe(F.col("gender"))
        & F.col(f"{prev_prefix}location").eqNullSafe(F.col("location"))
        & F.col(f"{prev_prefix}customer_tenure_months").eqNullSafe(F.col("customer_tenure_months")),
        F.lit(False),
    )


def snapshot_history(extracts: DataFrame) -> DataFrame:
    """Replay every extract in date order.

    A customer's open version changes only at an extract where the customer
    appears with other tracked values (NULL equal to NULL), so the versions
    are the appearances that differ from the previous appearance. Each
    customer's appearances number at most the extracts, so the window per
    customer stays small.
    """
    rows = shape_extract(extracts)
    w = Window.partitionBy("customer_id").orderBy("extract_date", "gender", "location", "customer_tenure_months")
    prev = rows.select(
        "*", *[F.lag(c).over(w).alias(f"_p_{c}") for c in TRACKED], F.lag("extract_date").over(w).alias("_p_date")
    )
    starts = prev.where(F.col("_p_date").isNull() | _changed("_p_"))
    wv = Window.partitionBy("customer_id").orderBy("extract_date", "gender", "location", "customer_tenure_months")
    versions = starts.select(
        "customer_id", *TRACKED, F.col("extract_date").alias("valid_from"), F.lead("extract_date").over(wv).alias("valid_to")
    )
    return _finish(versions)


def _finish(versions: DataFrame) -> DataFrame:
    return _with_labels(versions).withColumn(
        "status", F.when(F.col("valid_to").isNull(), "CURRENT").otherwise("HISTORICAL")
    ).select(*HISTORY_COLUMNS)


def apply_extract(history: DataFrame | None, extract: DataFrame, extract_date: dt.date) -> DataFrame:
    """Apply one extract (customer rows of one date) to a history table.

    Changed customers get their open version closed at ``extract_date`` and
    a new one opened; new customers open a version; unchanged and vanished
    customers keep theirs. Applying the same extract again adds nothing.
    """
    rows = shape_extract(extract.withColumn("extract_date", F.lit(extract_date))).drop("extract_date")
    if history is None:
        return _finish(rows.withColumn("valid_from", F.lit(extract_date)).withColumn("valid_to", F.lit(None).cast("date")))
    opened = history.where(F.col("valid_to").isNull()).select(
        "customer_id", *[F.col(c).alias(f"_o_{c}") for c in TRACKED], F.col("valid_from").alias("_o_from")
    )
    joined = rows.join(opened, "customer_id", "left")
    changed = joined.where(F.col("_o_from").isNotNull() & _changed("_o_")).select("customer_id")
    new = joined.where(F.col("_o_from").isNull() | _changed("_o_")).select("customer_id", *TRACKED)
    closed = history.join(changed, "customer_id", "left_semi").where(F.col("valid_to").isNull()).withColumn(
        "valid_to", F.lit(extract_date)
    )
    untouched = history.join(
        closed.select("customer_id", "valid_from"), ["customer_id", "valid_from"], "left_anti"
    )
    opened_rows = new.withColumn("valid_from", F.lit(extract_date)).withColumn("valid_to", F.lit(None).cast("date"))
    return _finish(untouched.select("customer_id", *TRACKED, "valid_from", "valid_to").unionByName(
        closed.select("customer_id", *TRACKED, "valid_from", "valid_to")
    ).unionByName(opened_rows))


def sales_by_version(versions: DataFrame, lines: DataFrame) -> DataFrame:
    """Each customer version with the lines sold while it was valid.

    The version of a day is looked up once per customer and day, in the list of
    the customer's versions, so neither lines nor a customer with very many of
    them meet all versions.
    """
    key = ["customer_id", "transaction_date"]
    orders = lines.where("customer_id is not null and transaction_date is not null").groupBy(*key, "transaction_id").agg(
        F.count("*").alias("lines"), F.sum("net_sales_amount").alias("net")
    )
    starts = versions.groupBy("customer_id").agg(F.collect_set("valid_from").alias("starts"))
    start = F.array_max(F.filter("starts", lambda s: s <= F.col("transaction_date")))
    days = orders.select(*key).distinct().join(starts, "customer_id").select(*key, start.alias("valid_from")).where("valid_from is not null")
    per_order = orders.join(days, key).groupBy("customer_id", "valid_from", "transaction_id").agg(F.sum("lines").alias("lines"), F.sum("net").alias("net"))
    sold = per_order.groupBy("customer_id", "valid_from").agg(F.sum("lines").alias("line_count"), F.count("*").alias("order_count"), F.sum("net").alias("net_sales"))
    zero = lambda name, value: F.coalesce(name, F.lit(value)).alias(name)
    return versions.join(sold, ["customer_id", "valid_from"], "left").select(
        "customer_id", "valid_from", "valid_to", "location", "customer_segment", zero("line_count", 0), zero("order_count", 0), zero("net_sales", 0.0)
    )
