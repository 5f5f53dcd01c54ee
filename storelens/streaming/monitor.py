"""Running message counts per topic, kept as checkpointed streaming state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storelens.operators import feeds


def topic_counts_stream(records: DataFrame) -> DataFrame:
    """Count of parseable messages per topic as written (case kept); every
    record read counts, replays included."""
    return feeds.with_parsed_payload(records).where("is_json_object").groupBy("topic").agg(
        F.count(F.lit(1)).alias("message_count")
    )


def start_topic_counts(records: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the counts in state and publish each batch's complete result as a
    new version folder (``out``/batch=N); a retried batch finds its file
    and writes nothing."""

    def publish(df: DataFrame, batch_id: int) -> None:
        from storelens.sources.storage import has_part_files

        target = f"{out}/batch={batch_id:010d}"
        # A few rows in one file, which appears whole or not at all. A crashed
        # write may have left the folder without it.
        if not has_part_files(df.sparkSession, target):
            df.coalesce(1).write.mode("append").parquet(target)

    writer = (
        topic_counts_stream(records)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def with_total(counts: DataFrame) -> DataFrame:
    """Add the ``ALL`` row holding the total."""
    total = counts.agg(F.coalesce(F.sum("message_count"), F.lit(0)).cast("long").alias("message_count")).select(
        F.lit("ALL").alias("topic"), "message_count"
    )
    return counts.select("topic", F.col("message_count").cast("long")).unionByName(total)
