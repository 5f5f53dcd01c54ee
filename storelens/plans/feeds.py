"""Feed jobs: landing the broker stream, the daily refresh of the enriched
tick and news tables, the topic monitor, API-event publishing and the feed
reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import feeds, quality, semantic
from storelens.functions.labels import HEADLINE_CLASSES, SOURCE_CLASSES, VOLATILITY_CLASSES
from storelens.sources.files import write_table
from storelens.sources.storage import list_dirs
from storelens.sources.tables import lasting_dir, read_table, run_dir, shared_dir
from storelens.streaming import landing, monitor, publish

REFRESHED_TICK_COLUMNS = [
    "kafka_partition",
    "kafka_offset",
    "price",
    "change_24h",
    "event_timestamp",
    "volatility_category",
    "price_date",
    "price_hour",
    "day_of_week",
    "previous_price",
    "is_valid_record",
]
REFRESHED_NEWS_COLUMNS = [
    "kafka_partition",
    "kafka_offset",
    "headline",
    "source_name",
    "category",
    "word_count",
    "published_at",
    "event_timestamp",
    "headline_length_category",
    "news_date",
    "news_hour",
    "day_of_week",
    "processing_delay_minutes",
    "explicit_crypto_mention",
    "source_category",
    "is_valid_record",
]


def run_landing(spark: SparkSession, folder: str) -> str:
    """Run the landing stream over the feed until it has caught up; returns
    the folder holding the ticks, news and rejects tables.

    The landing job is one restartable stream per application and feed: its
    checkpoint and tables live in one folder, and each call restarts it from
    the checkpoint, so only records not yet read are decoded and appended.
    """
    import hashlib

    tag = hashlib.md5(folder.encode("utf-8")).hexdigest()[:8]
    out = f"{shared_dir(spark)}/storelens/land_feed/{tag}-{spark.sparkContext.applicationId}"
    q = landing.land_feed(landing.feed_stream(spark, folder), f"{out}/tables", f"{out}/checkpoint")
    q.awaitTermination()
    return f"{out}/tables"


def _landed(spark: SparkSession, folder: str, kind: str, columns: list[str]) -> DataFrame:
    tables = run_landing(spark, folder)
    return landing.read_landed(spark, read_table(spark, folder, "feed_messages"), tables, kind).select(*columns)


def land_price_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return _landed(spark, folder, "ticks", feeds.LANDED_TICK_COLUMNS)


def land_news_articles(spark: SparkSession, folder: str) -> DataFrame:
    return _landed(spark, folder, "news", feeds.LANDED_NEWS_COLUMNS)


def feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return _landed(spark, folder, "rejects", feeds.REJECT_COLUMNS)


def landed_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """The landed tick table (landing the feed first if this application has
    not yet), already free of replays, as a Parquet scan."""
    tables = run_landing(spark, folder)
    return landing.read_landed(spark, read_table(spark, folder, "feed_messages"), tables, "ticks")


def landed_news(spark: SparkSession, folder: str) -> DataFrame:
    tables = run_landing(spark, folder)
    return landing.read_landed(spark, read_table(spark, folder, "feed_messages"), tables, "news")


def enriched_ticks(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return feeds.refresh_ticks(landed_ticks(spark, folder), F.to_date("broker_ts"))


def enriched_news(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return feeds.refresh_news(landed_news(spark, folder), F.to_date("broker_ts"))


def refresh_tick_model(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the enriched tick table up to date with the landed ticks."""
    target = feeds.refreshed_target(spark, lasting_dir(spark, "enriched_ticks", folder, "feed_messages"), "ticks")
    return feeds.refresh(target, landed_ticks(spark, folder), "ticks").select(*REFRESHED_TICK_COLUMNS)


def refresh_news_model(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the enriched news table up to date with the landed news."""
    target = feeds.refreshed_target(spark, lasting_dir(spark, "enriched_news", folder, "feed_messages"), "news")
    return feeds.refresh(target, landed_news(spark, folder), "news").select(*REFRESHED_NEWS_COLUMNS)


def topic_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Parseable messages per topic and in total, from checkpointed state."""
    out = run_dir(spark, "topic_counts", folder)
    q = monitor.start_topic_counts(landing.feed_stream(spark, folder), f"{out}/counts", f"{out}/checkpoint")
    q.awaitTermination()
    versions = list_dirs(spark, f"{out}/counts")
    counts = spark.read.parquet(f"{out}/counts/{versions[-1]}")
    return monitor.with_total(counts)


def publish_api_events(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten API responses into messages and publish them per topic."""
    messages = publish.normalize_responses(read_table(spark, folder, "api_responses"))
    out = run_dir(spark, "publish_api_events", folder)
    written = write_table(messages, f"{out}/messages")
    publish.publish_events(publish.encode_events(written), path=f"{out}/topics")
    return written


def latest_ticks(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return (
        landed_ticks(spark, folder)
        .orderBy(
            F.col("event_timestamp").desc_nulls_last(), F.col("kafka_partition").desc(), F.col("kafka_offset").desc()
        )
        .limit(n)
        .select("kafka_partition", "kafka_offset", "price", "change_24h", "event_timestamp")
    )


def latest_news(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return (
        landed_news(spark, folder)
        .orderBy(
            F.col("event_timestamp").desc_nulls_last(), F.col("kafka_partition").desc(), F.col("kafka_offset").desc()
        )
        .limit(n)
        .select("kafka_partition", "kafka_offset", "headline", "source_name", "published_at", "event_timestamp")
    )


def news_by_category(spark: SparkSession, folder: str) -> DataFrame:
    news, _ = enriched_news(spark, folder)
    return (
        news.groupBy("category")
        .agg(F.count(F.lit(1)).alias("article_count"), F.avg("word_count").alias("avg_word_count"))
        .orderBy(F.col("article_count").desc(), F.col("category").asc_nulls_first())
    )


PRICE_METRIC_NAMES = [
    "avg_price",
    "max_price",
    "min_price",
    "current_price",
    "price_records",
    "price_volatility",
    "avg_change",
    "max_change",
    "min_change",
]


def price_metrics_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    ticks, _ = enriched_ticks(spark, folder)
    return semantic.metric_query(ticks, semantic.PRICE_MODEL, PRICE_METRIC_NAMES, group_by="time")


def stream_model_checks(spark: SparkSession, folder: str) -> tuple[dict[str, DataFrame], list[quality.Check]]:
    """The enriched stream tables and their data tests."""
    Q = quality.Check
    ticks, _ = enriched_ticks(spark, folder)
    news, _ = enriched_news(spark, folder)
    tables = {"stg_bitcoin": ticks, "stg_news": news}
    checks = [
        Q("unique_stg_bitcoin_id", "stg_bitcoin", "unique", "id"),
        Q("not_null_stg_bitcoin_id", "stg_bitcoin", "not_null", "id"),
        Q("not_null_stg_bitcoin_price", "stg_bitcoin", "not_null", "price"),
        Q("not_null_stg_bitcoin_change_24h", "stg_bitcoin", "not_null", "change_24h"),
        Q("not_null_stg_bitcoin_event_timestamp", "stg_bitcoin", "not_null", "event_timestamp"),
        Q("not_null_stg_bitcoin_is_valid_record", "stg_bitcoin", "not_null", "is_valid_record"),
        Q("range_stg_bitcoin_price", "stg_bitcoin", "range", "price", minimum=0),
        Q("accepted_values_stg_bitcoin_volatility_category", "stg_bitcoin", "accepted_values", "volatility_category", tuple(VOLATILITY_CLASSES)),
        Q("unique_stg_news_id", "stg_news", "unique", "id"),
        Q("not_null_stg_news_id", "stg_news", "not_null", "id"),
        Q("not_null_stg_news_headline", "stg_news", "not_null", "headline"),
        Q("not_null_stg_news_has_crypto_mention", "stg_news", "not_null", "has_crypto_mention"),
        Q("not_null_stg_news_explicit_crypto_mention", "stg_news", "not_null", "explicit_crypto_mention"),
        Q("not_null_stg_news_event_timestamp", "stg_news", "not_null", "event_timestamp"),
        Q("not_null_stg_news_is_valid_record", "stg_news", "not_null", "is_valid_record"),
        Q("accepted_values_stg_news_source_category", "stg_news", "accepted_values", "source_category", tuple(SOURCE_CLASSES)),
        Q("accepted_values_stg_news_headline_length_category", "stg_news", "accepted_values", "headline_length_category", tuple(HEADLINE_CLASSES)),
    ]
    return tables, checks


def daily_price_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Open, high, low and close price per day of the enriched ticks.

    Open and close are the prices of the day's first and last tick in
    (event time, partition, offset) order; one grouped aggregation, combined
    map-side before the shuffle by day.
    """
    ticks, _ = enriched_ticks(spark, folder)
    key = F.struct("event_timestamp", "kafka_partition", "kafka_offset")
    return (
        ticks.groupBy("price_date")
        .agg(
            F.min_by("price", key).alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max_by("price", key).alias("close_price"),
            F.count(F.lit(1)).alias("tick_count"),
            F.avg("change_24h").alias("avg_change_24h"),
        )
        .orderBy("price_date")
    )
