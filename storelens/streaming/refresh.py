"""The hourly refresh of the enriched tick and news tables as a stream over
the landed table: each micro-batch of newly landed rows triggers one refresh
run per arrival day it contains, applied to the stored enriched table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storelens.operators import feeds
from storelens.sources.lasting import LastingTable


def start_refresh(
    spark: SparkSession,
    landed_path: str,
    schema,
    target: LastingTable,
    kind: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Watch the landed ``kind`` table (ticks or news) and refresh
    ``target`` for every arrival day of each new micro-batch, in day order.

    A run reads the whole landed table as of its day (the rows it may take
    are those above the target's mark), so the batch only says which runs
    are due. A retried batch holds no new arrivals and changes nothing.
    """
    stream = spark.readStream.schema(schema).parquet(landed_path)

    def run(batch: DataFrame, batch_id: int) -> None:
        # The days of one micro-batch: a handful of rows.
        days = sorted(r[0] for r in batch.select(F.to_date("broker_ts")).distinct().collect() if r[0] is not None)
        landed = spark.read.schema(schema).parquet(landed_path)
        for day in days:
            feeds.refresh_run(target, landed, day, kind)

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 hour")
    return writer.start()
