"""Landing of the broker feed: decode, route and append, exactly once.

``feed_stream`` reads broker records as a stream (from Kafka on a cluster, or
from a folder of record files offline, with the same columns). ``land_feed``
routes each micro-batch to three date-partitioned tables -- ticks, news and
rejects -- inside ``foreachBatch``. A record (topic, partition, offset) is
appended only if it is not already in its table, so replays and retried
batches add nothing; the stream's checkpoint makes a restart resume where it
stopped.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storelens.operators import feeds
from storelens.sources.storage import path_exists
from storelens.sources.tables import table_path

log = logging.getLogger(__name__)


def feed_stream(spark: SparkSession, folder: str, table: str = "feed_messages", max_files_per_trigger: int | None = None) -> DataFrame:
    """Broker records of ``table`` in ``folder`` as a streaming DataFrame.

    A table stored as one file is watched through its folder with a file name
    filter; a table stored as a folder of files is watched directly.
    """
    path = table_path(folder, table)
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = batch.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + path.rsplit("/", 1)[-1]):
        return reader.option("pathGlobFilter", path.rsplit("/", 1)[-1]).parquet(folder)
    return reader.parquet(path)


def kafka_stream(spark: SparkSession, servers: str, topics: list[str], starting_offsets: str = "latest") -> DataFrame:
    """Broker records read from Kafka with the columns of the offline feed.

    Needs the Spark Kafka connector on the classpath. Landing starts from
    ``latest``; the monitor reads from ``earliest``.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
        F.col("timestamp").cast("timestamp_ntz").alias("broker_ts"),
    )


def append_new(df: DataFrame, target: str, key: list[str]) -> None:
    """Append the rows of ``df`` whose ``key`` is not yet in ``target``.

    Only the date partitions touched by the batch are read for the check;
    the set of those dates is bounded by the days a micro-batch spans.
    """
    spark = df.sparkSession
    staged = df.withColumn("landed_date", F.to_date("broker_ts"))
    if path_exists(spark, target):
        days = [r[0] for r in staged.select("landed_date").distinct().collect()]
        # An explicit schema: a batch that had no rows of this kind leaves a
        # folder with no data files, whose schema cannot be inferred.
        existing = (
            spark.read.schema(staged.schema)
            .parquet(target)
            .where(F.col("landed_date").isin(days))
            .select(*key, "landed_date")
        )
        staged = staged.join(existing, [*key, "landed_date"], "left_anti")
    # Rebalance by the partition column: one writer per day (adaptive
    # execution splits a hot day), instead of every task writing a file for
    # every day it holds.
    staged.hint("rebalance", "landed_date").write.mode("append").partitionBy("landed_date").parquet(target)


def land_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Route one micro-batch of broker records to the three landing tables."""
    from concurrent.futures import ThreadPoolExecutor

    parsed = feeds.with_parsed_payload(feeds.distinct_records(batch)).persist()
    try:
        rejects = feeds.decode_rejects(parsed)
        targets = [
            (feeds.decode_ticks(parsed), f"{out}/ticks", ["kafka_partition", "kafka_offset"]),
            (feeds.decode_news(parsed), f"{out}/news", ["kafka_partition", "kafka_offset"]),
            (rejects, f"{out}/rejects", feeds.RECORD_KEY),
        ]
        # The three tables are independent appends of the same cached batch;
        # submitting them together lets their jobs share the cluster.
        with ThreadPoolExecutor(max_workers=len(targets)) as pool:
            for done in [pool.submit(append_new, *t) for t in targets]:
                done.result()
        # One partition at a time, so the driver never holds all rejects.
        for r in rejects.select(*feeds.RECORD_KEY, "reason").toLocalIterator():
            log.warning("rejected record %s/%s/%s: %s", r.topic, r.kafka_partition, r.kafka_offset, r.reason)
    finally:
        parsed.unpersist()


def landed_schema(records: DataFrame, kind: str):
    """Schema of landing table ``kind`` (ticks, news or rejects)."""
    decode = {"ticks": feeds.decode_ticks, "news": feeds.decode_news, "rejects": feeds.decode_rejects}[kind]
    return decode(feeds.with_parsed_payload(records.limit(0))).withColumn("landed_date", F.to_date("broker_ts")).schema


def read_landed(spark: SparkSession, records: DataFrame, tables: str, kind: str) -> DataFrame:
    return spark.read.schema(landed_schema(records, kind)).parquet(f"{tables}/{kind}")


def land_feed(records: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the landing query; tables go to ``out``/{ticks,news,rejects}."""
    writer = records.writeStream.foreachBatch(lambda df, bid: land_batch(df, bid, out)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
