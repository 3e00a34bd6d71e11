"""Chats of another system as threads and messages of this one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions.ids import uuid_from
from callscope.functions.redaction import preview
from callscope.operators.conversations import TITLE_LENGTH, default_model
from callscope.schemas import ROLES


def judged_rows(rows: DataFrame) -> DataFrame:
    """Distinct (conv_id, turn, role, text) rows with ``reason``: why a row cannot be a message, NULL if it can."""
    known = F.coalesce(F.col("role").isin(*ROLES), F.lit(False))
    reason = F.when(F.col("turn").isNull(), "no turn").when(F.col("text").isNull(), "no text").when(~known, "unknown role")
    return rows.select("conv_id", "turn", "role", "text").distinct().withColumn("reason", reason)


def imported_conversations(judged: DataFrame) -> DataFrame:
    """Per conv_id its title, its messages by turn, role and text, and how many rows were rejected.

    The title is the first user message's first 60 characters, as it is. Messages keep their turn beside
    role, content and redacted preview.
    """
    message = F.struct("turn", "role", F.col("text").alias("content"), preview(F.col("text")).alias("content_preview"))
    found = judged.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("reason").isNull(), message))).alias("messages"), F.count("reason").alias("rejected"))
    first = F.get(F.filter("messages", lambda m: m["role"] == "user"), F.lit(0))
    return found.select("conv_id", F.substring(first["content"], 1, TITLE_LENGTH).alias("title"), "messages", "rejected")


def thread_id() -> Column:
    """The id of the thread that an imported conversation becomes."""
    return uuid_from("imported conversation", F.col("conv_id"))


def imported_threads(conversations: DataFrame, provider: str, at: dt.datetime) -> DataFrame:
    """An ACTIVE thread per conversation with messages."""
    return conversations.where(F.size("messages") > 0).select(
        thread_id().alias("id"), "title", F.lit(provider).alias("provider"), default_model(F.lit(provider)).alias("model"),
        F.lit("ACTIVE").alias("status"), F.lit(at).alias("created_at"), F.lit(at).alias("updated_at"))


def imported_messages(conversations: DataFrame, at: dt.datetime) -> DataFrame:
    """Message rows, a millisecond apart from ``at`` on, so that they keep their order."""
    each = conversations.select("conv_id", F.posexplode("messages").alias("place", "m"))
    return each.select(
        uuid_from("imported message", F.col("conv_id"), F.col("m.turn"), F.col("m.role"), F.col("m.content")).alias("id"),
        thread_id().alias("conversation_id"), "m.role", "m.content", "m.content_preview",
        F.timestamp_micros(F.unix_micros(F.lit(at)) + F.col("place") * 1000).alias("created_at"))
