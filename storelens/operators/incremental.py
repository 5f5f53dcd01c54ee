"""Incremental maintenance of the sales fact: daily loads with a high-water
mark on transaction_date and replacement of whole transactions.

``replay_daily_loads`` computes, in one set of Spark jobs, the table that
applying every daily batch in order would leave; ``apply_batch`` applies one
batch to a stored table and is what a scheduler runs each day. Both follow
the same rule: the first batch loads everything; a later batch keeps only
lines dated strictly after the target's latest date (late lines are skipped
and counted); every transaction id among the kept lines has all its target
lines replaced by the kept ones.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storelens.sources.lasting import LastingTable, part_name, upsert

log = logging.getLogger(__name__)

MERGED_COLUMNS = [
    "transaction_id",
    "customer_id",
    "transaction_date",
    "product_sku",
    "quantity",
    "avg_price",
    "coupon_status",
    "gross_sales_amount",
    "net_sales_amount",
    "total_amount",
    "sale_size_category",
]


def newer_than_target(src: DataFrame, target: DataFrame | None, column: str) -> tuple[DataFrame, object]:
    """Rows of ``src`` strictly newer than the target's latest ``column``,
    and that mark. An empty or missing target is a first run: everything
    passes. A row equal to the mark, or NULL, does not pass."""
    mark = None if target is None else target.agg(F.max(column)).first()[0]
    if target is None or (mark is None and target.limit(1).count() == 0):
        return src, None
    if mark is None:
        return src.where(F.lit(False)), None
    return src.where(F.col(column) > F.lit(mark)), mark


def batch_marks(lines: DataFrame, batch: Column) -> DataFrame:
    """One row per batch: batch, batch_index, is_first and the mark (the
    target's latest date before the batch).

    The mark is the running maximum of the earlier batches' latest dates,
    since a batch raises the mark exactly when its latest date is above it.
    When the first batch has no dated line the mark stays NULL and nothing
    later passes. The window runs over the per-batch table (one row per load
    day), not over lines.
    """
    per_batch = lines.groupBy(batch.alias("batch")).agg(F.max("transaction_date").alias("_bmax"))
    w = Window.orderBy("batch")
    everything = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return per_batch.select(
        "batch",
        (F.row_number().over(w) - 1).alias("batch_index"),
        (F.row_number().over(w) == 1).alias("is_first"),
        F.when(
            F.first("_bmax").over(everything).isNotNull(),
            F.max("_bmax").over(w.rowsBetween(Window.unboundedPreceding, -1)),
        ).alias("mark"),
    )


def replay_daily_loads(priced: DataFrame, batch: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """The final target after applying every batch in order, and the
    per-batch audit (mark, kept and skipped lines).

    Batches default to the calendar day of ``ingested_at``.
    """
    batch = batch if batch is not None else F.to_date("ingested_at")
    lines = priced.withColumn("_batch", batch)
    marks = batch_marks(lines, F.col("_batch"))
    flagged = lines.join(marks, lines["_batch"] == marks["batch"], "left").withColumn(
        "_kept", F.col("is_first") | F.coalesce(F.col("transaction_date") > F.col("mark"), F.lit(False))
    )
    audit = flagged.groupBy("batch", "batch_index", "mark").agg(
        F.count_if("_kept").alias("kept_lines"), F.count_if(~F.col("_kept")).alias("skipped_lines")
    )
    kept = flagged.where("_kept")
    # Each id keeps the lines of the last batch that kept it. The grouped
    # maximum is combined map-side, and the join back can be split by
    # adaptive skew handling if one id is hot.
    last = kept.groupBy("transaction_id").agg(F.max("batch_index").alias("_last"))
    final = kept.join(last, "transaction_id").where(F.col("batch_index") == F.col("_last"))
    return final.select(*MERGED_COLUMNS), audit


def sales_target(spark: SparkSession, path: str) -> LastingTable:
    """The merged fact, by month of sale."""
    return LastingTable(spark, path, part_name(F.date_format("transaction_date", "yyyy-MM")))


def apply_batch(target: LastingTable, batch: DataFrame) -> dict:
    """Apply one batch of priced lines to the stored target.

    Lines that arrived no later than those of the last run are left out, so a
    retried batch changes nothing and a second batch of one day adds its new
    lines. Only the months that gain or lose lines are written. Returns the
    run's mark and its kept and skipped line counts.
    """
    seen = target.mark()
    if seen is not None:
        batch = batch.where(F.col("ingested_at") > F.lit(seen).cast("timestamp_ntz"))
    arrived, n = batch.agg(F.max("ingested_at"), F.count("*")).first()
    if not n:
        return {"applied": False, "mark": None, "kept": 0, "skipped": 0}
    current = target.read()
    kept, mark = newer_than_target(batch.select(*MERGED_COLUMNS), current, "transaction_date")
    kept_n = kept.count()
    if n > kept_n:
        log.info("%d lines at or before the mark %s were skipped", n - kept_n, mark)
    touched = target.parts_of(kept)
    if current is not None:
        touched = sorted({*touched, *target.parts_of(current.join(kept.select("transaction_id").distinct(), "transaction_id", "left_semi"))})
    target.publish(upsert(target.read(touched), kept, ["transaction_id"]), arrived or seen, touched)
    return {"applied": True, "mark": mark, "kept": kept_n, "skipped": n - kept_n}
