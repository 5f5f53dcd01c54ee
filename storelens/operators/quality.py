"""Data tests. Each check returns its violating rows (or keys), so an empty
result means the test passed; ``quality_report`` turns a battery of checks
into one pass / warn / error row per test in a single Spark job."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.labels import tenure_segment
from storelens.sources.files import write_table
from storelens.sources.tables import run_dir


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values that occur more than once, with their counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("key"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: Sequence[object]) -> DataFrame:
    """Rows whose value is outside ``values``; NULL passes."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows with a non-NULL key that has no parent row."""
    missing = missing_keys(child, column, parent, field).select("_missing")
    return child.join(missing, F.col(column) == F.col("_missing"), "left_semi")


def missing_keys(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """The distinct non-NULL keys of ``child`` that ``parent`` lacks, as
    ``_missing``, and how many rows hold each, as ``occurrences``. Keys of both
    are grouped together, each counted where it lies first, so rows of a
    frequent key don't gather in one task and no keys are sorted."""
    held = child.select(F.col(column).alias("_missing"), F.lit(False).alias("_known"))
    keys = held.unionByName(parent.select(F.col(field).alias("_missing"), F.lit(True).alias("_known"))).where(F.col("_missing").isNotNull())
    counted = keys.groupBy("_missing").agg(F.count_if(~F.col("_known")).alias("occurrences"), F.bool_or("_known").alias("_known"))
    return counted.where(~F.col("_known")).select(F.col("_missing").cast(child.select(column).schema[0].dataType), "occurrences")


def check_range(df: DataFrame, column: str, minimum: float | None = None, maximum: float | None = None) -> DataFrame:
    """Values outside the inclusive bounds; NULL passes."""
    c = F.col(column)
    bad = F.lit(False)
    if minimum is not None:
        bad = bad | (c < minimum)
    if maximum is not None:
        bad = bad | (c > maximum)
    return df.where(F.coalesce(bad, F.lit(False)))


def check_amount(df: DataFrame, column: str, minimum: float = 0.0, maximum: float = 5000.0) -> DataFrame:
    """Values outside the inclusive bounds **or NULL**."""
    c = F.col(column)
    return df.where(c.isNull() | (c < minimum) | (c > maximum))


def orphan_lines(sales: DataFrame, customers: DataFrame, sales_key: str = "customerid", key: str = "customerid") -> DataFrame:
    """Sales lines with no customer; unlike ``check_relationship``, a NULL
    key counts as an orphan."""
    keys = customers.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return sales.join(keys, F.col(sales_key) == F.col("_k"), "left_anti")


def untaxed_categories(sales: DataFrame, tax: DataFrame) -> DataFrame:
    """Distinct non-NULL sold categories with no tax row."""
    cats = sales.select("product_category").where(F.col("product_category").isNotNull()).distinct()
    taxed = tax.select(F.col("product_category").alias("_t")).distinct()
    return cats.join(taxed, F.col("product_category") == F.col("_t"), "left_anti")


def total_below_net(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("total_amount") < F.col("net_sales_amount")).select(
        "transaction_id",
        "product_sku",
        "net_sales_amount",
        "total_amount",
        (F.col("net_sales_amount") - F.col("total_amount")).alias("difference"),
    )


def discount_out_of_bounds(fact: DataFrame) -> DataFrame:
    d, g = F.col("discount_amount"), F.col("gross_sales_amount")
    return fact.where((d < 0) | (d > F.lit(0.5) * g)).select(
        "transaction_id",
        "product_sku",
        "gross_sales_amount",
        "discount_amount",
        F.try_divide(F.lit(100.0) * d, F.nullif(g, F.lit(0.0))).alias("actual_pct"),
    )


def tenure_segment_mismatch(dim: DataFrame) -> DataFrame:
    expected = tenure_segment("customer_tenure_months")
    return dim.where(F.col("customer_segment").isNotNull() & (F.col("customer_segment") != expected)).select(
        "customer_id", "customer_tenure_months", "customer_segment", expected.alias("expected_segment")
    )


def invalid_segment_labels(seed: DataFrame, ids: Sequence[int] = (0, 1, 2, 3, 4)) -> DataFrame:
    sid, name = F.col("segment_id"), F.col("segment_name")
    bad = sid.isNull() | ~sid.isin(list(ids)) | name.isNull() | (F.trim(name) == "")
    return seed.where(bad).select("customer_id", "segment_id", "segment_name")


# ----------------------------------------------------------------- report


@dataclass(frozen=True)
class Check:
    """One data test.

    ``kind`` is one of ``unique``, ``not_null``, ``accepted_values``,
    ``relationship``, ``range``, ``amount``, ``where`` (a condition that failing
    rows meet) or ``rows`` (a DataFrame of violations supplied by the caller).
    ``severity`` is ``error`` or ``warn``.
    """

    name: str
    table: str
    kind: str
    column: str | None = None
    values: tuple = ()
    minimum: float | None = None
    maximum: float | None = None
    parent: str | None = None
    parent_field: str | None = None
    severity: str = "error"
    rows: DataFrame | None = None
    where: Column | None = None


def _row_condition(check: Check) -> Column:
    if check.kind == "where":
        return F.coalesce(check.where, F.lit(False))
    c = F.col(check.column)
    if check.kind == "not_null":
        return c.isNull()
    if check.kind == "accepted_values":
        return c.isNotNull() & ~c.isin(list(check.values))
    if check.kind == "range":
        bad = F.lit(False)
        if check.minimum is not None:
            bad = bad | (c < check.minimum)
        if check.maximum is not None:
            bad = bad | (c > check.maximum)
        return F.coalesce(bad, F.lit(False))
    if check.kind == "amount":
        return c.isNull() | (c < check.minimum) | (c > check.maximum)
    raise ValueError(f"not a row check: {check.kind}")


def failing_rows(tables: dict[str, DataFrame], table: str, checks: Sequence[Check]) -> DataFrame:
    """The rows of ``table`` that fail any of its ``checks``, with the sorted
    names of all tests they fail as ``failed_tests``. The table is read once for
    all tests on single rows. Keys that occur twice or lack a parent are written
    first and then looked up: with their true size known, a few are sent to the
    rows, and for many the rows of a frequent key can be dealt to several
    tasks."""
    rows, failed = tables[table], []
    columns = rows.columns
    for i, check in enumerate(checks):
        if check.kind in ("unique", "relationship"):
            bad = check_unique(tables[table], check.column).select("key") if check.kind == "unique" else missing_keys(tables[table], check.column, tables[check.parent], check.parent_field).select("_missing")
            bad = write_table(bad.toDF(f"_key{i}"), run_dir(bad.sparkSession, "failing-keys")).withColumn(f"_bad{i}", F.lit(True))
            rows = rows.join(bad, F.col(check.column) == F.col(f"_key{i}"), "left")
            condition = F.col(f"_bad{i}")
        else:
            condition = _row_condition(check)
        failed.append(F.when(condition, F.lit(check.name)))
    found = rows.withColumn("failed_tests", F.array_sort(F.array_compact(F.array(*failed))))
    return found.where(F.size("failed_tests") > 0).select(*columns, "failed_tests")


def quality_report(tables: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Evaluate ``checks`` over ``tables``.

    Row checks on the same table share one aggregation (a ``count_if`` per
    check); unique checks and relationships are grouped counts per key. Output: one row per check with its failure count and status
    (``pass``, or the check's severity).
    """
    parts: list[DataFrame] = []
    by_table: dict[str, list[Check]] = {}
    for chk in checks:
        if chk.kind in ("not_null", "accepted_values", "range", "amount", "where"):
            by_table.setdefault(chk.table, []).append(chk)
    for table, group in by_table.items():
        aggs = [F.count_if(_row_condition(chk)).alias(f"c{i}") for i, chk in enumerate(group)]
        row = tables[table].agg(*aggs)
        stacked = F.inline(
            F.array(*[F.struct(F.lit(chk.name).alias("test_name"), F.col(f"c{i}").alias("failures")) for i, chk in enumerate(group)])
        )
        parts.append(row.select(stacked))
    for chk in checks:
        if chk.kind == "unique":
            bad = check_unique(tables[chk.table], chk.column)
            parts.append(bad.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(chk.name).alias("test_name"), "failures"))
        elif chk.kind == "relationship":
            bad = missing_keys(tables[chk.table], chk.column, tables[chk.parent], chk.parent_field)
            parts.append(bad.agg(F.coalesce(F.sum("occurrences"), F.lit(0)).alias("failures")).select(F.lit(chk.name).alias("test_name"), "failures"))
        elif chk.kind == "rows":
            parts.append(
                chk.rows.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(chk.name).alias("test_name"), "failures")
            )
    counts = reduce(DataFrame.unionByName, parts)
    meta = counts.sparkSession.createDataFrame(
        [(i, c.name, c.table, c.kind, c.column, c.severity) for i, c in enumerate(checks)],
        "ordinal int, test_name string, table_name string, test_type string, column_name string, severity string",
    )
    return (
        meta.join(counts, "test_name", "left")
        .select(
            "test_name",
            "table_name",
            "test_type",
            "column_name",
            "severity",
            F.col("failures").cast("long").alias("failures"),
            F.when(F.col("failures") == 0, "pass").otherwise(F.col("severity")).alias("status"),
            "ordinal",
        )
        .orderBy("ordinal")
        .drop("ordinal")
    )
