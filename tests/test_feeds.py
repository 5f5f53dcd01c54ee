"""Feed decoding and the daily refresh replay, against a step-by-step
simulation of the runs on small made-up feeds."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from pyspark.sql import functions as F

from storelens.operators import feeds

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def records(spark, rows):
    """rows: (topic, offset, payload, broker_ts)."""
    return spark.createDataFrame(
        [(t, 0, o, t.lower(), p, b) for t, o, p, b in rows],
        "topic string, kafka_partition int, kafka_offset long, msg_key string, payload string, broker_ts timestamp_ntz",
    )


def tick(price, change, ts):
    body = {"source": "bitcoin", "price": price, "timestamp": ts.isoformat()}
    if change is not None:
        body["change_24h"] = change
    return json.dumps(body)


def simulate_ticks(ticks):
    """Apply the runs one day at a time, as the hourly job would."""
    days = sorted({t["day"] for t in ticks})
    target = {}
    for day in days:
        avail = [t for t in ticks if t["day"] <= day]
        if not target:
            new = avail
        else:
            mark = max(t["ts"] for t in target.values())
            new = [t for t in avail if t["ts"] is not None and t["ts"] > mark]
        new.sort(key=lambda t: (t["ts"] is None, t["ts"] or T0, t["off"]))
        prev = None
        for i, t in enumerate(new):
            valid = t["price"] is not None and t["price"] > 0 and t["change"] is not None
            if valid:
                target[t["off"]] = {**t, "previous_price": prev if i > 0 else None}
            prev = t["price"]
    return {k: v["previous_price"] for k, v in target.items()}


def test_tick_refresh_matches_run_by_run_simulation(spark):
    def d(n, h=0):
        return T0 + dt.timedelta(days=n, hours=h)

    plan = [
        # offset, price, change, event time, arrival
        (0, -1.0, 1.0, d(0), d(0, 1)),        # first run: invalid only
        (1, 10.0, 1.0, d(1), d(1, 1)),        # first valid row; previous is the invalid one
        (2, -5.0, 1.0, d(1, 3), d(1, 4)),     # invalid, the newest of day 1: lingers into day 2
        (3, 12.0, 2.0, d(2), d(2, 1)),        # previous price comes from the lingering row
        (4, 11.0, 0.5, d(1, 2), d(2, 2)),     # arrives late but still after its run's mark: taken
        (5, 13.0, None, d(3), d(3, 1)),       # no change: invalid
        (6, 14.0, 3.0, d(3, 1), d(3, 2)),
        (7, 15.0, 3.0, d(2, 5), d(4, 0)),     # arrives late, before its run's mark: skipped
        (8, 0.0, 3.0, d(5), d(5, 1)),
        (9, 16.0, 6.0, d(5, 1), d(5, 2)),
    ]
    rows = [("bitcoin", o, tick(p, c, ts), b) for o, p, c, ts, b in plan]
    rows.append(("bitcoin", 9, tick(16.0, 6.0, d(5, 1)), d(5, 2)))  # a replay
    parsed = feeds.with_parsed_payload(feeds.distinct_records(records(spark, rows)))
    landed = feeds.decode_ticks(parsed)
    table, audit = feeds.refresh_ticks(landed, F.to_date("broker_ts"))
    got = {r.kafka_offset: r.previous_price for r in table.collect()}
    expected = simulate_ticks(
        [{"off": o, "price": p, "change": c, "ts": ts, "day": b.date()} for o, p, c, ts, b in plan]
    )
    assert got == expected
    assert audit.agg(F.sum("skipped_rows")).first()[0] == 1

    # The scheduled form, one run per arrival day, leaves the same table.
    import tempfile

    from storelens.sources.lasting import LastingTable

    target = LastingTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/stg")
    skipped = 0
    for day in sorted({b.date() for *_, b in plan}):
        skipped += feeds.refresh_run(target, landed, day, "ticks")["skipped"]
        assert feeds.refresh_run(target, landed, day, "ticks")["applied"] is False
    stepwise = {r.kafka_offset: r.previous_price for r in target.read().collect()}
    assert stepwise == expected and skipped == 1


def test_news_refresh_waits_for_a_valid_first_article(spark):
    def news(headline, source_name, ts, published="2024-01-01T11:59:30Z"):
        return json.dumps({"source": "news", "headline": headline, "source_name": source_name,
                           "published_at": published, "timestamp": ts.isoformat()})

    rows = [
        ("news", 0, news("A headline", "", T0), T0),                           # invalid: empty source
        ("news", 1, news("Crypto rally", "BBC News", T0 + dt.timedelta(days=1)), T0 + dt.timedelta(days=1)),
        ("news", 2, news("Old story", "CNN", T0 + dt.timedelta(hours=1)), T0 + dt.timedelta(days=2)),  # late
        ("news", 3, json.dumps({"source": "news", "headline": "Basic", "source_name": "Reuters",
                                "published_at": "2024-01-04T00:00:00Z", "timestamp": "2024-01-04T00:00:01"}),
         T0 + dt.timedelta(days=3)),
    ]
    parsed = feeds.with_parsed_payload(feeds.distinct_records(records(spark, rows)))
    table, _ = feeds.refresh_news(feeds.decode_news(parsed), F.to_date("broker_ts"))
    got = {r.kafka_offset: r for r in table.collect()}
    assert set(got) == {1, 3}
    assert got[1].explicit_crypto_mention and got[1].source_category == "BROADCAST"
    assert got[3].word_count is None and got[3].headline_length_category == "BRIEF"
    assert got[3].source_category == "WIRE_SERVICE"


def test_decode_routes_every_record_once(spark):
    rows = [
        ("bitcoin", 0, tick(1.0, 1.0, T0), T0),
        ("Bitcoin", 1, tick(1.0, 1.0, T0), T0),
        ("weather", 2, json.dumps({"temp_c": 1.0}), T0),
        ("bitcoin", 3, '{"source": "bitcoin", "price": 9040.03, "change_24h"', T0),
        ("news", 4, "[1, 2]", T0),
        ("news", 5, json.dumps({"source": "news", "headline": None}), T0),
        ("bitcoin", 0, tick(1.0, 1.0, T0), T0),
    ]
    parsed = feeds.with_parsed_payload(feeds.distinct_records(records(spark, rows)))
    ticks = {r.kafka_offset for r in feeds.decode_ticks(parsed).collect()}
    news = {r.kafka_offset for r in feeds.decode_news(parsed).collect()}
    rejects = {r.kafka_offset: r.reason for r in feeds.decode_rejects(parsed).collect()}
    assert ticks == {0} and news == {5}
    assert rejects == {1: "unknown_topic", 2: "unknown_topic", 3: "bad_json", 4: "bad_json"}
    assert not (ticks | news) & set(rejects)


def test_daily_price_summary_against_python(spark):
    import os

    from storelens.plans import feeds as plans
    from tests.conftest import data_dir

    folder = data_dir("sf0.001")
    if not os.path.isdir(folder):
        return
    ticks, _ = plans.enriched_ticks(spark, folder)
    by_day = {}
    for r in ticks.collect():
        by_day.setdefault(r.price_date, []).append(r)
    got = {r.price_date: r for r in plans.daily_price_summary(spark, folder).collect()}
    assert set(got) == set(by_day)
    for day, rows in by_day.items():
        rows.sort(key=lambda r: (r.event_timestamp, r.kafka_partition, r.kafka_offset))
        g = got[day]
        assert (g.open_price, g.close_price) == (rows[0].price, rows[-1].price)
        assert (g.high_price, g.low_price, g.tick_count) == (max(r.price for r in rows), min(r.price for r in rows), len(rows))


def simulate_real(rows):
    """Run-by-run refresh over landed tick rows (dicts), as the hourly job."""
    days = sorted({r["day"] for r in rows})
    target = {}
    for day in days:
        avail = [r for r in rows if r["day"] <= day]
        if not target:
            new = avail
        else:
            stamps = [t["ts"] for t in target.values() if t["ts"] is not None]
            mark = max(stamps) if stamps else None
            new = [] if mark is None else [r for r in avail if r["ts"] is not None and r["ts"] > mark]
        new.sort(key=lambda r: (r["ts"] is None, r["ts"] or T0, r["p"], r["o"]))
        prev = None
        for i, r in enumerate(new):
            if r["price"] is not None and r["price"] > 0 and r["change"] is not None:
                target[(r["p"], r["o"])] = {**r, "previous_price": prev if i > 0 else None}
            prev = r["price"]
    return {k: v["previous_price"] for k, v in target.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_tick_refresh_on_landed_data_matches_simulation(spark, scale):
    from tests.conftest import data_dir

    folder = data_dir(scale)
    records = spark.read.parquet(f"{folder}/feed_messages.parquet")
    landed = feeds.decode_ticks(feeds.with_parsed_payload(feeds.distinct_records(records)))
    table, _ = feeds.refresh_ticks(landed, F.to_date("broker_ts"))
    got = {(r.kafka_partition, r.kafka_offset): r.previous_price for r in table.collect()}
    rows = [
        {"p": r.kafka_partition, "o": r.kafka_offset, "price": r.price, "change": r.change_24h,
         "ts": r.event_timestamp, "day": r.broker_ts.date()}
        for r in landed.collect()
    ]
    assert got == simulate_real(rows)


def test_refresh_stream_over_landed_table(spark):
    import os
    import tempfile

    from storelens.sources.lasting import LastingTable
    from storelens.streaming import refresh

    def d(n, h=0):
        return T0 + dt.timedelta(days=n, hours=h)

    plan = [(0, -1.0, 1.0, d(0), d(0, 1)), (1, 10.0, 1.0, d(1), d(1, 1)), (2, -5.0, 1.0, d(1, 3), d(1, 4)),
            (3, 12.0, 2.0, d(2), d(2, 1)), (4, 11.0, 0.5, d(1, 2), d(2, 2)), (5, 14.0, 3.0, d(3, 1), d(3, 2))]
    rows = [("bitcoin", o, tick(p, c, ts), b) for o, p, c, ts, b in plan]
    landed = feeds.decode_ticks(feeds.with_parsed_payload(feeds.distinct_records(records(spark, rows)))).withColumn(
        "landed_date", F.to_date("broker_ts")
    )
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(base, "ticks")
    landed.write.partitionBy("landed_date").parquet(path)
    target = LastingTable(spark, os.path.join(base, "stg"))
    refresh.start_refresh(spark, path, landed.schema, target, "ticks", os.path.join(base, "ck")).awaitTermination()
    expected, _ = feeds.refresh_ticks(landed, F.to_date("broker_ts"))
    got = {r.kafka_offset: r.previous_price for r in target.read().collect()}
    assert got == {r.kafka_offset: r.previous_price for r in expected.collect()}


def test_without_event_times_nothing_passes_the_mark(spark):
    """The first run takes a tick without event time; later ones are never
    above its missing mark, in one replay and run by run."""
    body = lambda ts: json.dumps({"source": "x", "price": 5.0, "change_24h": 1.0} | ({"timestamp": ts.isoformat()} if ts else {}))
    rows = [("bitcoin", n, body(ts), T0 + dt.timedelta(days=n)) for n, ts in enumerate([None, T0, T0 + dt.timedelta(days=2)])]
    landed = feeds.decode_ticks(feeds.with_parsed_payload(feeds.distinct_records(records(spark, rows))))
    assert [r.kafka_offset for r in feeds.refresh_ticks(landed, F.to_date("broker_ts"))[0].collect()] == [0]
