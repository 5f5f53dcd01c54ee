"""Conversation log: one row per chat session with its ordered messages,
and the operations of the session store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOOL_RESULT_PREFIX = "Tool execution results:"
FALLBACK_ANSWER = "I was unable to process your query. Please try rephrasing your question."

SESSION_COLUMNS = ["session_id", "messages", "message_count", "metadata", "created_at", "updated_at"]


def build_sessions(turns: DataFrame) -> DataFrame:
    """One row per session: messages ordered by turn (system messages and
    NULL contents kept), their count, the channel as metadata, and the first
    and last message times. Saved-twice messages count once. A session's
    messages are gathered into its row, which is the store's record."""
    msgs = turns.dropDuplicates(["session_id", "turn"])
    grouped = msgs.groupBy("session_id").agg(
        F.array_sort(
            F.collect_list(F.struct("turn", F.col("msg_type").alias("type"), "content", F.col("sent_at").alias("timestamp")))
        ).alias("_m"),
        F.max("channel").alias("_channel"),
        F.min("sent_at").alias("created_at"),
        F.max("sent_at").alias("updated_at"),
    )
    messages = F.transform("_m", lambda m: F.struct(m["type"].alias("type"), m["content"].alias("content"), m["timestamp"].alias("timestamp")))
    return grouped.select(
        "session_id",
        messages.alias("messages"),
        F.size("_m").alias("message_count"),
        F.create_map(F.lit("channel"), F.col("_channel")).alias("metadata"),
        "created_at",
        "updated_at",
    )


def save_sessions(store: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert sessions by id; a re-saved session keeps its first created_at."""
    if store is None:
        return batch.select(*SESSION_COLUMNS)
    old = store.select("session_id", F.col("created_at").alias("_first"))
    updated = batch.join(old, "session_id", "left").withColumn(
        "created_at", F.coalesce(F.col("_first"), F.col("created_at"))
    ).select(*SESSION_COLUMNS)
    return store.join(batch.select("session_id"), "session_id", "left_anti").select(*SESSION_COLUMNS).unionByName(updated)


def load_sessions(sessions: DataFrame, ids: DataFrame) -> DataFrame:
    """Messages of the requested sessions, one row per message with its
    position; unknown ids give nothing."""
    wanted = sessions.join(ids.select("session_id").distinct(), "session_id", "left_semi")
    return wanted.select("session_id", F.posexplode("messages").alias("position", "m")).select(
        "session_id",
        F.col("position").cast("int"),
        F.col("m.type").alias("type"),
        F.col("m.content").alias("content"),
        F.col("m.timestamp").alias("timestamp"),
    )


def recent_sessions(sessions: DataFrame, limit: int = 100) -> DataFrame:
    return (
        sessions.orderBy(F.col("updated_at").desc(), F.col("session_id").asc())
        .limit(limit)
        .select("session_id", "updated_at", "message_count")
    )


def expire_sessions(sessions: DataFrame, as_of: dt.datetime, days_old: int = 30) -> tuple[DataFrame, DataFrame]:
    """(kept sessions, one-row counts) for sessions updated strictly before
    ``as_of`` minus ``days_old`` days."""
    cutoff = F.lit(as_of - dt.timedelta(days=days_old)).cast("timestamp_ntz")
    expired = F.col("updated_at") < cutoff
    counts = sessions.agg(
        F.count_if(expired).alias("removed_sessions"), F.count_if(~expired | F.col("updated_at").isNull()).alias("remaining_sessions")
    )
    return sessions.where(~F.coalesce(expired, F.lit(False))), counts


def delete_sessions(sessions: DataFrame, ids: DataFrame) -> DataFrame:
    return sessions.join(ids.select("session_id").distinct(), "session_id", "left_anti")


def pair_turns(sessions: DataFrame) -> DataFrame:
    """Question/answer pairs by position after dropping system messages;
    an odd last message is dropped."""
    kept = F.filter("messages", lambda m: F.coalesce(m["type"] != "system", F.lit(True)))
    with_kept = sessions.select("session_id", kept.alias("_k"))
    pairs = F.transform(
        F.sequence(F.lit(0), F.floor(F.size("_k") / 2).cast("int") - 1),
        lambda i: F.struct(
            i.alias("pair_index"),
            F.element_at("_k", i * 2 + 1)["content"].alias("question"),
            F.element_at("_k", i * 2 + 2)["content"].alias("answer"),
        ),
    )
    return (
        with_kept.where(F.size("_k") >= 2)
        .select("session_id", F.explode(pairs).alias("p"))
        .select("session_id", F.col("p.pair_index").cast("int").alias("pair_index"), "p.question", "p.answer")
    )


def final_answer(sessions: DataFrame) -> DataFrame:
    """The last assistant message that is not a relayed tool result, else a
    fallback text."""
    answers = F.filter(
        "messages",
        lambda m: (m["type"] == "ai") & m["content"].isNotNull() & ~m["content"].startswith(TOOL_RESULT_PREFIX),
    )
    last = F.when(F.size(answers) > 0, F.element_at(answers, -1)["content"])
    return sessions.select("session_id", F.coalesce(last, F.lit(FALLBACK_ANSWER)).alias("answer"))
