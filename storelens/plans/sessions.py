"""Chat session store jobs over the assistant's message log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import sessions as ops
from storelens.sources.lasting import LastingTable, part_name
from storelens.sources.tables import lasting_dir, read_table, run_dir

SESSIONS_AS_OF = dt.datetime(2021, 1, 1)


def sessions(spark: SparkSession, folder: str) -> DataFrame:
    return ops.build_sessions(read_table(spark, folder, "chat_turns"))


def session_store(spark: SparkSession, path: str) -> LastingTable:
    """The stored sessions, by month of their first message."""
    return LastingTable(spark, path, part_name(F.date_format("created_at", "yyyy-MM")))


def save(store: LastingTable, batch: DataFrame) -> None:
    """Upsert the sessions of ``batch`` that the store lacks or holds in an
    earlier state; only their months are written."""
    current = store.read()
    months: set[str] = set()
    if current is not None:
        batch = batch.join(current.select("session_id", "updated_at", "message_count"), ["session_id", "updated_at", "message_count"], "left_anti")
        if batch.isEmpty():
            return
        months = {*store.parts_of(batch), *store.parts_of(current.join(batch.select("session_id"), "session_id", "left_semi"))}
    store.publish(ops.save_sessions(store.read(months), batch), replaced=months)


def _new_store(spark: SparkSession, folder: str, job: str) -> LastingTable:
    store = session_store(spark, f"{run_dir(spark, job, folder)}/sessions")
    save(store, sessions(spark, folder))
    return store


def save_chat_sessions(spark: SparkSession, folder: str) -> DataFrame:
    store = session_store(spark, lasting_dir(spark, "chat_sessions", folder, "chat_turns"))
    save(store, sessions(spark, folder))
    return store.read()


def load_sessions(spark: SparkSession, folder: str, prefix: str = "0") -> DataFrame:
    s = sessions(spark, folder)
    return ops.load_sessions(s, s.where(F.col("session_id").startswith(prefix)).select("session_id"))


def recent_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return ops.recent_sessions(sessions(spark, folder))


def expire_sessions(spark: SparkSession, folder: str) -> DataFrame:
    store = _new_store(spark, folder, "expire_sessions")
    current = store.read()
    kept, counts = ops.expire_sessions(current, SESSIONS_AS_OF)
    # The counts read the files of the first run, which never change.
    store.publish(kept, replaced=store.parts_of(current))
    return counts


def delete_sessions(spark: SparkSession, folder: str, prefix: str = "f") -> DataFrame:
    store = _new_store(spark, folder, "delete_sessions")
    current = store.read()
    gone = current.where(F.col("session_id").startswith(prefix))
    months = store.parts_of(gone)
    store.publish(ops.delete_sessions(store.read(months), gone), replaced=months)
    return store.read().select("session_id")


def pair_turns(spark: SparkSession, folder: str) -> DataFrame:
    return ops.pair_turns(sessions(spark, folder))


def final_answer(spark: SparkSession, folder: str) -> DataFrame:
    return ops.final_answer(sessions(spark, folder))
