"""What several operators of this package share: mapping Arrow batches,
written intermediate tables, and columns of an input."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from storelens.session import ship_package
from storelens.sources.tables import read_table, run_dir

__all__ = ["batch_of", "map_batches", "read_table", "written"]

#: Size of an Arrow batch, about. Spark's own limits, 10,000 rows and 64 MB, let
#: batches of texts grow large, and each is held several times: by the executor
#: as columns and as a message, and by its Python worker.
BATCH_BYTES = "4m"
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(df: DataFrame, each: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply ``each`` to every Arrow batch of ``df``. A session without a limit
    on the bytes of a batch gets ``BATCH_BYTES``."""
    ship_package(df.sparkSession)
    if df.sparkSession.conf.get(_BATCH_LIMIT, None) is None:
        df.sparkSession.conf.set(_BATCH_LIMIT, BATCH_BYTES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from each(batch)

    return df.mapInArrow(run, schema)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared output folder and read it back,
    so that later branches don't compute it again and lost executors don't
    lose it."""
    spark: SparkSession = df.sparkSession
    path = run_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def batch_of(**columns) -> pa.RecordBatch:
    """A record batch from named arrays."""
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], list(columns))
