"""Tables that keep between runs of a job.

A run writes the partitions that it changes to a new folder and then adds one
record that names them. Readers take each partition from the last record that
names it, so a run that fails changes nothing, and earlier files stay as they
are.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.sources.storage import has_part_files

_RECORD = "number long, mark string, folder string, columns string, parts array<struct<part: string, rows: long>>"


def part_name(value: Column) -> Column:
    """The partition of a value; NULL has one of its own."""
    return F.coalesce(F.concat(F.lit("is-"), value.cast("string")), F.lit("null"))


class LastingTable:
    """``by`` gives each row's partition, a string without NULLs."""

    def __init__(self, spark: SparkSession, path: str, by: Column | None = None):
        self.spark, self.path, self.by = spark, path.rstrip("/"), F.lit("all") if by is None else by

    def _records(self) -> list:
        if not has_part_files(self.spark, f"{self.path}/runs"):
            return []
        # One short row per run.
        return self.spark.read.schema(_RECORD).parquet(f"{self.path}/runs").orderBy("number").collect()

    def mark(self) -> str | None:
        """How far the input was read, as the last run noted it."""
        records = self._records()
        return records[-1].mark if records else None

    def read(self, parts: Iterable[str] | None = None) -> DataFrame | None:
        """The table, or only some of its partitions; None before the first
        run."""
        records = self._records()
        if not records:
            return None
        latest = {p.part: (r.folder, p.rows) for r in records for p in r.parts}
        wanted = set(latest) if parts is None else set(latest) & set(parts)
        columns = T.StructType.fromJson(json.loads(records[-1].columns))
        chosen: dict[str, list[str]] = {}
        for part in wanted:
            folder, rows = latest[part]
            if rows:
                chosen.setdefault(folder, []).append(part)
        if not chosen:
            return self.spark.createDataFrame([], columns)
        stored = T.StructType([*columns, T.StructField("_folder", T.StringType()), T.StructField("_part", T.StringType())])
        rows = self.spark.read.schema(stored).parquet(f"{self.path}/rows")
        keep = F.lit(False)
        for folder, names in sorted(chosen.items()):
            keep |= (F.col("_folder") == folder) & F.col("_part").isin(sorted(names))
        return rows.where(keep).select(*columns.names)

    def parts_of(self, rows: DataFrame) -> list[str]:
        """The partitions that ``rows`` belong to."""
        return [r[0] for r in rows.select(self.by.alias("part")).distinct().collect()]

    def publish(self, rows: DataFrame, mark: object = None, replaced: Iterable[str] = ()) -> None:
        """Put ``rows`` in place of the partitions they belong to and of those
        ``replaced``. Refuses rows whose columns differ from the table's."""
        records = self._records()
        kinds = lambda schema: {f.name: f.dataType.simpleString() for f in schema}
        if records:
            held = kinds(T.StructType.fromJson(json.loads(records[-1].columns)))
            if held != kinds(rows.schema):
                raise ValueError(f"columns {kinds(rows.schema)} differ from the table's {held}")
        folder = uuid.uuid4().hex
        target = f"{self.path}/rows/_folder={folder}"
        rows.withColumn("_part", self.by).hint("rebalance", "_part").write.partitionBy("_part").parquet(target)
        stored = self.spark.read.schema(T.StructType([*rows.schema, T.StructField("_part", T.StringType())])).parquet(target)
        sizes = {r[0]: r[1] for r in stored.groupBy("_part").count().collect()}
        parts = [(p, sizes.get(p, 0)) for p in sorted({*sizes, *replaced})]
        record = (len(records), None if mark is None else str(mark), folder, json.dumps(rows.schema.jsonValue()), parts)
        self.spark.createDataFrame([record], _RECORD).coalesce(1).write.mode("append").parquet(f"{self.path}/runs")


def upsert(current: DataFrame | None, batch: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``current`` whose key is not in ``batch``, plus all of
    ``batch``: every key present in the batch is replaced as a whole (all its
    old rows go, all its new rows come), other keys are untouched."""
    if current is None:
        return batch
    kept = current.join(batch.select(*key).distinct(), key, "left_anti").select(*current.columns)
    return kept.unionByName(batch.select(*current.columns))
