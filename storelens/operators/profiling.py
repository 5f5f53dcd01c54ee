"""Column profiles of a table and a suggested warehouse type per column,
plus descriptive statistics and equal-width histograms."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

#: Ranges of a column's values, of which a quantile sorts one or two.
RANGES = 200


def suggested_type(dtype: T.DataType, max_length: int | None) -> str:
    if isinstance(dtype, T.StringType):
        return f"VARCHAR({max_length or 0})"
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)):
        return "NUMBER"
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return "FLOAT"
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "TIMESTAMP"
    if isinstance(dtype, T.BooleanType):
        return "BOOLEAN"
    return "VARIANT"


def _type_expr(dtype: T.DataType, null_count: F.Column, max_length: F.Column) -> F.Column:
    if isinstance(dtype, T.StringType):
        base = F.concat(F.lit("VARCHAR("), F.coalesce(max_length, F.lit(0)).cast("string"), F.lit(")"))
    else:
        base = F.lit(suggested_type(dtype, None))
    return F.concat(base, F.when(null_count == 0, F.lit(" NOT NULL")).otherwise(F.lit("")))


def _typed_value(field: T.StructField) -> F.Column:
    """A column's values as they are counted and ordered: numbers, times and
    truth values by their type, anything else as text."""
    typed = (T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType, T.BooleanType)
    c = F.col(f"`{field.name}`")
    return c if isinstance(field.dataType, typed) else c.cast("string")


def _distinct_values(df: DataFrame, ordinal: int, samples: int) -> DataFrame:
    """How many distinct values a column has, and the smallest as text."""
    values = df.select(_typed_value(df.schema.fields[ordinal]).alias("v")).where("v is not null").distinct()
    smallest = values.orderBy("v").limit(samples).agg(F.array_sort(F.collect_list("v")).alias("_s"))
    counted = values.agg(F.count(F.lit(1)).alias("distinct_count")).crossJoin(smallest)
    return counted.select(F.lit(ordinal).alias("ordinal"), "distinct_count", F.transform("_s", lambda v: v.cast("string")).alias("sample_values"))


def profile_table(df: DataFrame, name: str, samples: int = 3) -> DataFrame:
    """One row per column of ``df``.

    One aggregation takes row, null and length counts. Each column's values are
    then made distinct on their own, so that a task holds bare values of one
    column; the smallest are picked without sorting the others.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count(F.col(f.name)).alias(f"n{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.max(F.char_length(F.col(f.name))).alias(f"l{i}"))
        else:
            aggs.append(F.lit(None).cast("int").alias(f"l{i}"))
    stats = df.agg(*aggs)
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("ordinal"),
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col("_rows").alias("row_count"),
                    (F.col("_rows") - F.col(f"n{i}")).alias("null_count"),
                    F.col(f"l{i}").cast("int").alias("max_length"),
                    _type_expr(f.dataType, F.col("_rows") - F.col(f"n{i}"), F.col(f"l{i}")).alias("suggested_type"),
                )
                for i, f in enumerate(fields)
            ]
        )
    )
    per_column = stats.select(rows)
    values = reduce(DataFrame.unionByName, [_distinct_values(df, i, samples) for i in range(len(fields))])
    return (
        per_column.join(values, "ordinal", "left")
        .select(
            F.lit(name).alias("table_name"),
            "column_name",
            "data_type",
            "row_count",
            "null_count",
            F.try_divide(F.lit(100.0) * F.col("null_count"), F.col("row_count")).alias("null_percent"),
            F.coalesce(F.col("distinct_count"), F.lit(0)).cast("long").alias("distinct_count"),
            "max_length",
            F.coalesce(F.col("sample_values"), F.array().cast("array<string>")).alias("sample_values"),
            "suggested_type",
            "ordinal",
        )
        .orderBy("ordinal")
        .drop("ordinal")
    )


def quantiles(df: DataFrame, columns: list[str], shares: tuple[float, ...] = (0.25, 0.5, 0.75), ranges: int = RANGES) -> dict[str, list[float | None]]:
    """Exact quantiles of each column, interpolated between neighbours; None
    for a column without values. NaN counts as the largest value.

    Approximate quantiles cut a column's values into ranges. Their running
    counts tell which ranges hold the wanted places, and only the values of
    those are sorted.
    """
    approximate = [F.percentile_approx(F.col(c).cast("double"), [i / ranges for i in range(1, ranges)], 10 * ranges) for c in columns]
    cuts = df.agg(*approximate).first()
    splits = [[-math.inf, *(sorted({x for x in own or () if math.isfinite(x)}) or [0.0]), math.inf] for own in cuts]
    ranged = Bucketizer(
        inputCols=[f"x{i}" for i in range(len(columns))], outputCols=[f"r{i}" for i in range(len(columns))], splitsArray=splits, handleInvalid="keep"
    ).transform(df.select(*[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(columns)]))
    values = ranged.select(F.inline(F.array(*[F.struct(F.lit(i).alias("i"), F.col(f"r{i}").alias("r"), F.col(f"x{i}").alias("x")) for i in range(len(columns))])))
    values = values.where("x is not null")
    places: list[list[float]] = [[] for _ in columns]
    wanted, before = [], [0] * len(columns)
    counts = values.groupBy("i", "r").agg(F.count("*").alias("n")).orderBy("i", "r").collect()
    totals = [sum(r["n"] for r in counts if r["i"] == i) for i in range(len(columns))]
    for i, n in enumerate(totals):
        places[i] = [share * (n - 1) for share in shares] if n else []
    for i, r, n in counts:
        inside = {int(p) for place in places[i] for p in (math.floor(place), math.ceil(place)) if before[i] <= p < before[i] + n}
        wanted += [(i, r, p, p - before[i]) for p in inside]
        before[i] += n
    if not wanted:
        return {c: [None] * len(shares) for c in columns}
    asked = df.sparkSession.createDataFrame(wanted, "i int, r double, place long, nth long")
    own = values.join(F.broadcast(asked.select("i", "r").distinct()), ["i", "r"]).groupBy("i", "r", "x").agg(F.count("*").alias("n"))
    own = own.withColumn("upto", F.sum("n").over(Window.partitionBy("i", "r").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)))
    found = own.join(F.broadcast(asked), ["i", "r"]).where("nth < upto and nth >= upto - n").select("i", "place", "x").collect()
    at = {(r["i"], r["place"]): r["x"] for r in found}

    def value(i: int, place: float) -> float:
        low, high = at[i, math.floor(place)], at[i, math.ceil(place)]
        return low if low == high else low + (high - low) * (place - math.floor(place))

    return {c: [value(i, p) for p in places[i]] or [None] * len(shares) for i, c in enumerate(columns)}


def describe(df: DataFrame, columns: list[str], distinct_of: str | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, exact linear-interpolated
    quartiles and max per column."""
    quartiles = quantiles(df, columns)
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"std{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    if distinct_of:
        aggs.append(F.count_distinct(distinct_of).alias("_dc"))
    else:
        aggs.append(F.lit(None).cast("long").alias("_dc"))
    row = df.agg(*aggs)
    return row.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"n{i}").alias("n"),
                        F.col(f"mean{i}").alias("mean"),
                        F.col(f"std{i}").alias("std"),
                        F.col(f"min{i}").alias("min"),
                        F.lit(quartiles[c][0]).cast("double").alias("p25"),
                        F.lit(quartiles[c][1]).cast("double").alias("p50"),
                        F.lit(quartiles[c][2]).cast("double").alias("p75"),
                        F.col(f"max{i}").alias("max"),
                        F.col("_dc").alias("distinct_customers"),
                    )
                    for i, c in enumerate(columns)
                ]
            )
        )
    )


def histogram(df: DataFrame, column: str, bins: int = 200) -> DataFrame:
    """Equal-width histogram of the non-NULL values of ``column``.

    Bin b (1..bins) covers [min + (b-1)w, min + bw) with w = (max-min)/bins;
    the last bin also holds the maximum, and every value falls in bin 1 when
    min = max. Empty bins are listed with count 0. The value range is a
    one-row aggregate joined to every row by broadcast.
    """
    values = df.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
    rng = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).withColumn(
        "w", (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    )
    binned = values.crossJoin(F.broadcast(rng)).select(
        F.when(F.col("w") > 0, F.least(F.floor((F.col("x") - F.col("lo")) / F.col("w")) + 1, F.lit(bins)))
        .otherwise(F.lit(1))
        .cast("int")
        .alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("line_count"))
    spine = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(rng))
    return (
        spine.join(counts, "bin", "left")
        .where(F.col("lo").isNotNull())
        .select(
            "bin",
            (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
            (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
            F.coalesce(F.col("line_count"), F.lit(0)).cast("long").alias("line_count"),
        )
        .orderBy("bin")
    )
