"""Session store operations and the landing stream's restart law."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile


from storelens.operators import sessions as ops
from storelens.streaming import landing, monitor

T = dt.datetime(2020, 1, 1, 9, 0)


def turns(spark):
    # Made-up chat turns for the test.
    rows = [
        ("s1", 0, "system", "You are a helper.", T),
        ("s1", 1, "human", "Net sales by month?", T + dt.timedelta(minutes=1)),
        ("s1", 2, "ai", "Tool execution results: {}", T + dt.timedelta(minutes=2)),
        ("s1", 3, "ai", "Sales rose in May.", T + dt.timedelta(minutes=3)),
        ("s1", 3, "ai", "Sales rose in May.", T + dt.timedelta(minutes=3)),
        ("s1", 4, "human", "Thanks", T + dt.timedelta(minutes=4)),
        ("s2", 0, "human", "Hi", T),
        ("s2", 1, "ai", None, T + dt.timedelta(minutes=1)),
    ]
    return spark.createDataFrame(
        [(*r, "data") for r in rows], "session_id string, turn int, msg_type string, content string, sent_at timestamp_ntz, channel string"
    )


def test_sessions_pairs_and_answers(spark):
    s = ops.build_sessions(turns(spark))
    rows = {r.session_id: r for r in s.collect()}
    assert rows["s1"].message_count == 5 and rows["s1"].messages[0].type == "system"
    pairs = [tuple(r) for r in ops.pair_turns(s).orderBy("session_id", "pair_index").collect()]
    assert pairs == [("s1", 0, "Net sales by month?", "Tool execution results: {}"),
                     ("s1", 1, "Sales rose in May.", "Thanks"), ("s2", 0, "Hi", None)]
    answers = {r.session_id: r.answer for r in ops.final_answer(s).collect()}
    assert answers == {"s1": "Sales rose in May.", "s2": ops.FALLBACK_ANSWER}


def test_resave_keeps_first_created_at(spark):
    first = ops.build_sessions(turns(spark))
    later = ops.build_sessions(turns(spark).where("turn >= 3"))
    store = ops.save_sessions(first, later)
    got = {r.session_id: r for r in store.collect()}
    assert got["s1"].created_at == T and got["s1"].message_count == 2
    kept, counts = ops.expire_sessions(store, T + dt.timedelta(days=30, minutes=2), days_old=30)
    assert tuple(counts.first()) == (1, 1)


def test_landing_stream_restart_adds_no_rows(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed = os.path.join(base, "feed")
    os.makedirs(feed)
    schema = "topic string, kafka_partition int, kafka_offset long, msg_key string, payload string, broker_ts timestamp_ntz"

    def payload(i):
        return json.dumps({"source": "bitcoin", "price": 100.0 + i, "change_24h": 1.0, "timestamp": f"2024-01-0{1 + i % 3}T00:00:0{i % 10}"})

    def write(name, offsets):
        rows = [("bitcoin", 0, i, "bitcoin", payload(i), dt.datetime(2024, 1, 1 + i % 3, 0, 0, i % 60)) for i in offsets]
        rows.append(("weather", 0, 1000 + offsets[0], "weather", "{}", dt.datetime(2024, 1, 1)))
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(feed, name))

    write("batch1", list(range(0, 10)))
    def stream():
        return spark.readStream.schema(schema).parquet(os.path.join(feed, "*"))

    out, ck = os.path.join(base, "tables"), os.path.join(base, "ck")
    landing.land_feed(stream(), out, ck).awaitTermination()
    write("batch2", list(range(5, 15)))  # offsets 5-9 are replays
    landing.land_feed(stream(), out, ck).awaitTermination()
    landing.land_feed(stream(), out, ck).awaitTermination()
    ticks = landing.read_landed(spark, spark.createDataFrame([], schema), out, "ticks")
    assert ticks.count() == 15 and ticks.select("kafka_offset").distinct().count() == 15
    assert landing.read_landed(spark, spark.createDataFrame([], schema), out, "rejects").count() == 2


def test_topic_counts_keep_state_across_restarts(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed = os.path.join(base, "feed")
    schema = "topic string, kafka_partition int, kafka_offset long, msg_key string, payload string, broker_ts timestamp_ntz"
    rows = [("news", 0, 1, "news", "{}", T), ("Bitcoin", 0, 2, "bitcoin", "{}", T), ("news", 0, 3, "news", "{bad", T)]
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(feed, "a"))
    def src():
        return spark.readStream.schema(schema).parquet(os.path.join(feed, "*"))

    out, ck = os.path.join(base, "counts"), os.path.join(base, "ck")
    os.makedirs(os.path.join(out, f"batch={1:010d}", "_temporary"))  # as a crashed write leaves it
    monitor.start_topic_counts(src(), out, ck).awaitTermination()
    spark.createDataFrame(rows[:1], schema).write.parquet(os.path.join(feed, "b"))
    monitor.start_topic_counts(src(), out, ck).awaitTermination()
    latest = sorted(os.listdir(out))[-1]
    counts = {r.topic: r.message_count for r in monitor.with_total(spark.read.parquet(os.path.join(out, latest))).collect()}
    assert counts == {"news": 2, "Bitcoin": 1, "ALL": 3}
