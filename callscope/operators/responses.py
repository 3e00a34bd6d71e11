"""Rebuild assistant replies from recorded chat event lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions import jsontext as J

DATA_PREFIX = "data: "


def chat_events(frames: DataFrame) -> DataFrame:
    """``frames`` with each event line parsed into type, content and assistant_message_id.

    A line counts only if it starts with exactly ``data: `` and the rest is a
    JSON object; other lines (keep-alive comments, cut-off JSON) keep their
    row with NULL event fields, so every request still yields a row.
    """
    body = F.when(F.startswith(F.col("line"), F.lit(DATA_PREFIX)), F.substring(F.col("line"), len(DATA_PREFIX) + 1, 1 << 30))
    others = [c for c in frames.columns if c != "line"]
    parsed = frames.select(*others, J.parse_strict(body).alias("v"))
    parsed = parsed.withColumn("v", F.when(J.is_object(F.col("v")), F.col("v")))
    return parsed.select(
        *others,
        J.member_string(F.col("v"), "type").alias("type"),
        J.member_string(F.col("v"), "content").alias("content"),
        J.member_string(F.col("v"), "assistantMessageId").alias("assistant_message_id"),
    )


def assemble_responses(frames: DataFrame) -> DataFrame:
    """One row per request: outcome done, error or open; the joined deltas; the done event's message id.

    In seq order the first done or error event ends the request and later
    lines are ignored.  Exact repeated lines collapse in ``collect_set``, so no
    separate de-duplication shuffle is needed, and the grouping keeps one
    response per row.
    """
    return assemble_events(chat_events(frames))


def assemble_events(ev: DataFrame) -> DataFrame:
    """``assemble_responses`` for lines that ``chat_events`` has parsed."""
    terminal = F.col("type").isin("done", "error")
    agg = ev.groupBy("request_id").agg(
        F.min(F.when(terminal, F.struct("seq", "type", "assistant_message_id"))).alias("end"),
        F.collect_set(F.when(F.col("type") == "delta", F.struct("seq", "content"))).alias("deltas"),
    )
    return finish_responses(agg)


def finish_responses(agg: DataFrame) -> DataFrame:
    """Turn (request_id, end, deltas) into the outcome columns."""
    end_seq = F.col("end.seq")
    before_end = F.filter(F.coalesce(F.col("deltas"), F.array()), lambda d: d["seq"] < end_seq)
    text = F.array_join(F.transform(F.array_sort(before_end), lambda d: d["content"]), "")
    done = F.col("end.type") == "done"
    return agg.select(
        "request_id",
        F.coalesce(F.col("end.type"), F.lit("open")).alias("outcome"),
        F.when(done, text).alias("content"),
        F.when(done, F.col("end.assistant_message_id")).alias("assistant_message_id"),
    )
