"""Order-dependent operators that stay parallel under skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def bucketed_lag(
    df: DataFrame,
    value: str,
    partition_cols: Sequence[str],
    order_cols: Sequence[Column],
    bucket: Column,
    out: str,
) -> DataFrame:
    """``lag(value)`` over ``partition_cols`` ordered by ``order_cols``,
    computed without sending one partition group to one task.

    ``order_cols`` are plain columns compared ascending as one struct (put a
    NULL flag first to sort NULLs last). ``bucket`` must be non-decreasing in
    the ordering (for example the minute
    of the ordering timestamp). The lag runs within (partition, bucket); the
    first row of each bucket takes the value of the last row of the nearest
    earlier non-empty bucket of the same partition, found on a small table of
    one row per bucket. A NULL value in that row is carried as it is, since
    the patch is chosen by position, not by ``coalesce``.
    """
    part = list(partition_cols)
    keyed = df.withColumn("_bkt", bucket).withColumn("_ord", F.struct(*order_cols))
    w = Window.partitionBy(*part, "_bkt").orderBy("_ord")
    inner = keyed.withColumn("_prev", F.lag(F.struct(F.col(value).alias("v")), 1).over(w))
    last_of_bucket = keyed.groupBy(*part, "_bkt").agg(
        F.max_by(F.struct(F.col(value).alias("v")), F.col("_ord")).alias("_last")
    )
    wb = Window.partitionBy(*part).orderBy("_bkt")
    carry = last_of_bucket.select(*part, "_bkt", F.lag("_last", 1).over(wb).alias("_carry"))
    joined = inner.join(carry, [*part, "_bkt"], "left")
    return joined.withColumn(
        out, F.when(F.col("_prev").isNotNull(), F.col("_prev.v")).otherwise(F.col("_carry.v"))
    ).drop("_bkt", "_ord", "_prev", "_carry")
