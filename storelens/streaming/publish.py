"""From raw API responses to flat feed messages, published as JSON keyed by
source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.text import word_count

NO_DESCRIPTION = "No description available"
DESCRIPTION_CHARS = 200

MESSAGE_COLUMNS = [
    "fetched_at",
    "source",
    "price",
    "change_24h",
    "headline",
    "description",
    "category",
    "source_name",
    "url",
    "published_at",
    "word_count",
    "has_crypto_mention",
]


def normalize_responses(responses: DataFrame) -> DataFrame:
    """One tick per successful price response and one news message per
    successful news response that has an article (its first one)."""
    ok = responses.where(F.col("status_code") == 200).withColumn("_v", F.try_parse_json("body"))
    v = F.col("_v")
    ticks = ok.where(F.col("endpoint") == "price").select(
        "fetched_at",
        F.lit("bitcoin").alias("source"),
        F.try_variant_get(v, "$.bitcoin.usd", "double").alias("price"),
        F.try_variant_get(v, "$.bitcoin.usd_24h_change", "double").alias("change_24h"),
    )
    art = F.try_variant_get(v, "$.articles[0]", "variant")
    news = ok.where((F.col("endpoint") == "news") & art.isNotNull() & ~F.is_variant_null(art)).select(
        "fetched_at",
        F.try_variant_get(v, "$.articles[0].title", "string").alias("headline"),
        F.try_variant_get(v, "$.articles[0].description", "string").alias("_desc"),
        F.try_variant_get(v, "$.articles[0].source.name", "string").alias("source_name"),
        F.try_variant_get(v, "$.articles[0].url", "string").alias("url"),
        F.try_variant_get(v, "$.articles[0].publishedAt", "string").alias("published_at"),
    )
    news = news.select(
        "fetched_at",
        F.lit("news").alias("source"),
        "headline",
        F.coalesce(F.substring("_desc", 1, DESCRIPTION_CHARS), F.lit(NO_DESCRIPTION)).alias("description"),
        F.lit("business").alias("category"),
        "source_name",
        "url",
        "published_at",
        word_count("_desc").alias("word_count"),
        F.lower(F.concat(F.coalesce("headline", F.lit("")), F.lit(" "), F.coalesce("_desc", F.lit(""))))
        .contains("crypto")
        .alias("has_crypto_mention"),
    )
    return ticks.unionByName(news, allowMissingColumns=True).select(*MESSAGE_COLUMNS)


def encode_events(messages: DataFrame) -> DataFrame:
    """(topic, key, value) records: topic = key = source, value = the
    message as JSON with its kind's fields, null keys kept."""
    opts = {"ignoreNullFields": "false"}
    ts = F.date_format("fetched_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("timestamp")
    tick = F.to_json(F.struct("source", "price", "change_24h", ts), opts)
    news = F.to_json(
        F.struct(
            "source",
            "headline",
            "description",
            "category",
            "source_name",
            "url",
            "published_at",
            "word_count",
            "has_crypto_mention",
            ts,
        ),
        opts,
    )
    return messages.select(
        F.col("source").alias("topic"),
        F.col("source").alias("key"),
        F.when(F.col("source") == "bitcoin", tick).otherwise(news).alias("value"),
    )


def publish_events(events: DataFrame, path: str | None = None, kafka_servers: str | None = None) -> None:
    """Publish encoded events to Kafka, or offline to a JSON folder per topic."""
    if kafka_servers:
        events.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).save()
        return
    if path is None:
        raise ValueError("give a path or Kafka servers")
    events.write.mode("errorifexists").partitionBy("topic").json(path)
