"""Market feeds: decoding broker records, enriching price ticks and news,
and the daily refresh of the enriched tables.

Every function here takes a batch DataFrame; the decoders also accept a
streaming one, so the landing jobs in ``storelens.streaming`` reuse them.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storelens.functions.dates import day_of_week0, iso_ntz, iso_zulu_ntz, minute_boundaries
from storelens.functions.labels import headline_length, mentions_any, source_category, volatility
from storelens.operators.ordering import bucketed_lag
from storelens.session import cut_lineage
from storelens.sources.lasting import LastingTable, part_name, upsert

log = logging.getLogger(__name__)

TICK_TOPIC = "bitcoin"
NEWS_TOPIC = "news"
RECORD_KEY = ["topic", "kafka_partition", "kafka_offset"]

LANDED_TICK_COLUMNS = [
    "kafka_partition",
    "kafka_offset",
    "id",
    "source",
    "price",
    "change_24h",
    "event_timestamp",
    "ingestion_timestamp",
]
LANDED_NEWS_COLUMNS = [
    "kafka_partition",
    "kafka_offset",
    "id",
    "source",
    "headline",
    "description",
    "category",
    "source_name",
    "url",
    "published_at",
    "word_count",
    "has_crypto_mention",
    "event_timestamp",
    "ingestion_timestamp",
]
REJECT_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "payload", "reason"]


def _payload() -> Column:
    return F.try_parse_json(F.col("payload"))


def _get(v: Column, key: str, typ: str) -> Column:
    return F.try_variant_get(v, f"$.{key}", typ)


def _number(v: Column, key: str, typ: str) -> Column:
    """A JSON number as ``typ``; NULL when absent, null or not a number (a
    numeric-looking string included)."""
    kind = F.schema_of_variant(F.try_variant_get(v, f"$.{key}", "variant"))
    return F.when(kind.rlike("^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"), F.try_variant_get(v, f"$.{key}", typ))


def _boolean(v: Column, key: str) -> Column:
    kind = F.schema_of_variant(F.try_variant_get(v, f"$.{key}", "variant"))
    return F.when(kind == "BOOLEAN", F.try_variant_get(v, f"$.{key}", "boolean"))


def with_parsed_payload(records: DataFrame) -> DataFrame:
    """Add ``_v`` (the payload as a variant, NULL when it is not JSON) and
    ``is_json_object``."""
    return records.withColumn("_v", _payload()).withColumn(
        "is_json_object", F.coalesce(F.schema_of_variant(F.col("_v")).startswith("OBJECT"), F.lit(False))
    )


def record_id() -> Column:
    """Stable record id from (topic, partition, offset): a replay of the same
    record gets the same id."""
    return F.concat_ws("-", F.col("topic"), F.col("kafka_partition").cast("string"), F.col("kafka_offset").cast("string"))


def decode_ticks(parsed: DataFrame) -> DataFrame:
    """Tick records (topic exactly ``bitcoin``, payload a JSON object)."""
    v = F.col("_v")
    return parsed.where((F.col("topic") == TICK_TOPIC) & F.col("is_json_object")).select(
        "kafka_partition",
        "kafka_offset",
        record_id().alias("id"),
        _get(v, "source", "string").alias("source"),
        _number(v, "price", "double").alias("price"),
        _number(v, "change_24h", "double").alias("change_24h"),
        iso_ntz(_get(v, "timestamp", "string")).alias("event_timestamp"),
        F.localtimestamp().alias("ingestion_timestamp"),
        "broker_ts",
    )


def decode_news(parsed: DataFrame) -> DataFrame:
    """News records (topic exactly ``news``, payload a JSON object), basic or
    enriched; absent keys give NULL."""
    v = F.col("_v")
    return parsed.where((F.col("topic") == NEWS_TOPIC) & F.col("is_json_object")).select(
        "kafka_partition",
        "kafka_offset",
        record_id().alias("id"),
        _get(v, "source", "string").alias("source"),
        _get(v, "headline", "string").alias("headline"),
        _get(v, "description", "string").alias("description"),
        _get(v, "category", "string").alias("category"),
        _get(v, "source_name", "string").alias("source_name"),
        _get(v, "url", "string").alias("url"),
        iso_zulu_ntz(_get(v, "published_at", "string")).alias("published_at"),
        _number(v, "word_count", "long").alias("word_count"),
        _boolean(v, "has_crypto_mention").alias("has_crypto_mention"),
        iso_ntz(_get(v, "timestamp", "string")).alias("event_timestamp"),
        F.localtimestamp().alias("ingestion_timestamp"),
        "broker_ts",
    )


def decode_rejects(parsed: DataFrame) -> DataFrame:
    """Records that cannot be landed: unknown topic (case matters), or a
    payload that is not a JSON object."""
    known = F.col("topic").isin(TICK_TOPIC, NEWS_TOPIC)
    return parsed.where(~known | ~F.col("is_json_object")).select(
        "topic",
        "kafka_partition",
        "kafka_offset",
        "payload",
        F.when(~known, "unknown_topic").otherwise("bad_json").alias("reason"),
        "broker_ts",
    )


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); replays are identical copies."""
    return records.dropDuplicates(RECORD_KEY)


# ------------------------------------------------------------------ enrichment


def enrich_ticks(ticks: DataFrame) -> DataFrame:
    return ticks.select(
        "*",
        volatility("change_24h").alias("volatility_category"),
        F.to_date("event_timestamp").alias("price_date"),
        F.hour("event_timestamp").alias("price_hour"),
        day_of_week0("event_timestamp").alias("day_of_week"),
    )


def tick_is_valid() -> Column:
    return F.coalesce(F.col("price").isNotNull() & (F.col("price") > 0) & F.col("change_24h").isNotNull(), F.lit(False))


def enrich_news(news: DataFrame) -> DataFrame:
    return news.select(
        "*",
        headline_length("word_count").alias("headline_length_category"),
        F.to_date("event_timestamp").alias("news_date"),
        F.hour("event_timestamp").alias("news_hour"),
        day_of_week0("event_timestamp").alias("day_of_week"),
        minute_boundaries("published_at", "event_timestamp").alias("processing_delay_minutes"),
        mentions_any(["headline", "description"], ["BITCOIN", "CRYPTO"]).alias("explicit_crypto_mention"),
        source_category("source_name").alias("source_category"),
    )


def news_is_valid() -> Column:
    return F.coalesce(
        (F.trim(F.col("headline")) != "") & (F.trim(F.col("source_name")) != "") & F.col("published_at").isNotNull(),
        F.lit(False),
    )


# ------------------------------------------------------------------ refresh


def run_marks(landed: DataFrame, valid: Column, day: Column, ts: str = "event_timestamp") -> DataFrame:
    """Marks of a daily refresh replayed over a landed table.

    One run per day of ``day`` (the arrival day), in order. Before run r the
    target holds the valid rows taken so far, and its mark (largest ``ts``)
    equals the largest valid ``ts`` that arrived before day r, since a valid
    row above the mark is always taken when it arrives. While the target is
    still empty (no valid row arrived before r) the run takes every
    available row.

    Returns one row per run day: run_day, run_index, is_first (target empty
    before the run) and mark. The table has one row per arrival day, so its
    window runs over days, not over rows.
    """
    per_day = landed.groupBy(day.alias("run_day")).agg(
        F.max(F.when(valid, F.col(ts))).alias("_vmax"), F.count_if(valid).alias("_nvalid")
    )
    w_all = Window.orderBy("run_day")
    before = w_all.rowsBetween(Window.unboundedPreceding, -1)
    # If no row of the first filling run has an event time, the mark stays
    # NULL and nothing later passes it.
    filling = F.first(F.when(F.col("_nvalid") > 0, F.struct("_vmax")), ignorenulls=True)
    everything = w_all.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return per_day.select(
        "run_day",
        (F.row_number().over(w_all) - 1).alias("run_index"),
        F.coalesce(F.sum("_nvalid").over(before), F.lit(0)).__eq__(0).alias("is_first"),
        F.when(filling.over(everything)["_vmax"].isNotNull(), F.max("_vmax").over(before)).alias("mark"),
    )


def refresh_news(landed_news: DataFrame, day: Column) -> tuple[DataFrame, DataFrame]:
    """Replay the daily news refresh over the landed news.

    A row is taken in the run of its arrival day when the target is still
    empty then or its event time is above the mark; later runs never take it, since the
    mark only grows. Taken rows are enriched and the invalid ones dropped.
    Returns (enriched table, per-run audit of mark, taken and skipped rows).
    """
    valid = news_is_valid()
    landed = landed_news.withColumn("_day", day)
    marks = run_marks(landed, valid, F.col("_day"))
    with_mark = landed.join(marks, landed["_day"] == marks["run_day"], "left")
    taken_flag = F.col("is_first") | F.coalesce(F.col("event_timestamp") > F.col("mark"), F.lit(False))
    flagged = cut_lineage(with_mark.withColumn("_taken", taken_flag))
    audit = flagged.groupBy("run_day", "run_index", "mark").agg(
        F.count_if("_taken").alias("taken_rows"), F.count_if(~F.col("_taken")).alias("skipped_rows")
    )
    enriched = enrich_news(flagged.where("_taken")).withColumn("is_valid_record", valid).where("is_valid_record")
    return enriched.drop("_day", "run_day", "run_index", "is_first", "mark", "_taken"), audit


def refresh_ticks(landed_ticks: DataFrame, day: Column) -> tuple[DataFrame, DataFrame]:
    """Replay the daily tick refresh over the landed ticks.

    Run r takes the available rows above its mark (all of them while the
    target is empty). ``previous_price`` is the price of the preceding taken row of the
    same run in (event_timestamp, partition, offset) order, taken before the
    invalid rows are dropped. An invalid row above the mark is taken again by
    every later run until a valid row passes it, so it is listed once per
    run it belongs to; a valid row belongs to exactly one run.
    """
    valid = tick_is_valid()
    landed = landed_ticks.withColumn("_day", day).withColumn("_valid", valid)
    marks = run_marks(landed, F.col("_valid"), F.col("_day"))
    with_mark = landed.join(marks, landed["_day"] == marks["run_day"], "left")
    above = F.coalesce(F.col("event_timestamp") > F.col("mark"), F.lit(False))
    # Several branches below read the flagged rows; materialize them once.
    flagged = cut_lineage(with_mark.withColumn("_taken", F.col("is_first") | above))
    audit = flagged.groupBy("run_day", "run_index", "mark").agg(
        F.count_if("_taken").alias("taken_rows"), F.count_if(~F.col("_taken")).alias("skipped_rows")
    )
    taken = flagged.where("_taken")

    # Runs after the arrival run that still find an invalid row above their
    # mark: the runs from its arrival up to the first run whose mark reaches
    # its event time. The run table is one row per day and is gathered into
    # one array to answer that lookup per row.
    run_list = marks.agg(
        F.array_sort(F.collect_list(F.struct("run_index", "is_first", "mark"))).alias("_runs"),
        F.max("run_index").alias("_last_run"),
    )
    lingering = (
        taken.where(~F.col("_valid"))
        .crossJoin(F.broadcast(run_list))
        .withColumn(
            "_until",
            F.coalesce(
                F.try_element_at(
                    F.filter(
                        "_runs",
                        lambda r: (r["run_index"] > F.col("run_index"))
                        & ~r["is_first"]
                        & (F.col("event_timestamp").isNull() | r["mark"].isNull() | (r["mark"] >= F.col("event_timestamp"))),
                    ),
                    F.lit(1),
                )["run_index"]
                - 1,
                F.col("_last_run"),
            ),
        )
        .where(F.col("_until") > F.col("run_index"))
        .withColumn("run_index", F.explode(F.sequence(F.col("run_index") + 1, F.col("_until"))))
        .drop("_runs", "_last_run", "_until")
        .withColumn("_member", F.lit("linger"))
    )
    members = taken.withColumn("_member", F.lit("arrival")).unionByName(lingering)
    # Event time ascending with NULLs last, then partition and offset.
    order = [F.col("event_timestamp").isNull(), F.col("event_timestamp"), F.col("kafka_partition"), F.col("kafka_offset")]
    bucket = F.coalesce(F.date_trunc("minute", F.col("event_timestamp")), F.lit("9999-12-31 00:00:00").cast("timestamp_ntz"))
    lagged = bucketed_lag(members, "price", ["run_index"], order, bucket, "previous_price")
    enriched = (
        enrich_ticks(lagged.where((F.col("_member") == "arrival") & F.col("_valid")))
        .withColumn("is_valid_record", F.lit(True))
        .drop("_day", "_valid", "run_day", "run_index", "is_first", "mark", "_taken", "_member")
    )
    return enriched, audit


# ------------------------------------------------------------------ one run


def refreshed_target(spark: SparkSession, path: str, kind: str) -> LastingTable:
    """The enriched table of ``ticks`` or ``news``, by month of event."""
    return LastingTable(spark, path, part_name(F.date_format("price_date" if kind == "ticks" else "news_date", "yyyy-MM")))


def refresh_run(target: LastingTable, landed: DataFrame, run_day, kind: str) -> dict:
    """Apply one run of the refresh to the stored table of ``kind`` (``ticks``
    or ``news``).

    The run sees the landed rows that arrived on or before ``run_day``; while
    the target is empty it takes all of them, afterwards those above the
    target's latest event time. Ticks get the previous price of the run
    before invalid rows are dropped. The enriched rows are upserted by id into
    their months. A run without new arrivals changes nothing; an increment whose
    columns differ from the target's is refused. Returns the run's mark and its
    taken and skipped counts.
    """
    arrived = F.to_date("broker_ts")
    avail, seen = landed.where(arrived <= F.lit(run_day)), target.mark()
    is_new = F.lit(True) if seen is None else F.col("broker_ts") > F.lit(seen).cast("timestamp_ntz")
    latest, arrivals = avail.where(is_new).agg(F.max("broker_ts"), F.count("*")).first()
    if not arrivals:
        return {"run_day": run_day, "applied": False}
    current = target.read()
    empty = current is None or current.isEmpty()
    mark = None if empty else current.agg(F.max("event_timestamp")).first()[0]
    new = avail if empty else avail.where(F.coalesce(F.col("event_timestamp") > F.lit(mark).cast("timestamp_ntz"), F.lit(False)))
    if kind == "ticks":
        order = [F.col("event_timestamp").isNull(), F.col("event_timestamp"), F.col("kafka_partition"), F.col("kafka_offset")]
        bucket = F.coalesce(F.date_trunc("minute", F.col("event_timestamp")), F.lit("9999-12-31 00:00:00").cast("timestamp_ntz"))
        lagged = bucketed_lag(new.withColumn("_run", F.lit(0)), "price", ["_run"], order, bucket, "previous_price").drop("_run")
        enriched = enrich_ticks(lagged).withColumn("is_valid_record", tick_is_valid()).where("is_valid_record")
    else:
        enriched = enrich_news(new).withColumn("is_valid_record", news_is_valid()).where("is_valid_record")
    taken = new.where(is_new).count()
    months = target.parts_of(enriched)
    target.publish(upsert(target.read(months), enriched, ["id"]), latest, months)
    return {"run_day": run_day, "applied": True, "mark": mark, "taken": taken, "skipped": arrivals - taken}


def refresh(target: LastingTable, landed: DataFrame, kind: str) -> DataFrame:
    """Bring the stored table of ``kind`` up to date with the landed rows and
    return it. The first run replays all days at once; a later one applies each
    day with new arrivals."""
    seen, day = target.mark(), F.to_date("broker_ts")
    if seen is None:
        table, audit = (refresh_ticks if kind == "ticks" else refresh_news)(landed, day)
        skipped = audit.agg(F.sum("skipped_rows")).first()[0]
        log.info("%s rows were skipped as late", skipped)
        target.publish(table, landed.agg(F.max("broker_ts")).first()[0])
    else:
        for (due,) in sorted(landed.where(F.col("broker_ts") > F.lit(seen).cast("timestamp_ntz")).select(day).distinct().collect()):
            refresh_run(target, landed, due, kind)
    return target.read()
