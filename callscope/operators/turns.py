"""Answering chat turns with a model function that sees the conversation so far.

A turn's history is its conversation's oldest ``CONTEXT_LIMIT`` earlier messages, the messages that
earlier turns of the same run saved among them.  Only a conversation's first ``CONTEXT_LIMIT`` turns
can add to that history: with their user messages it is full.  So these leading turns are answered
one after another in one task per conversation, a bounded group, and all later turns at once.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.operators.conversations import CONTEXT_LIMIT, oldest_messages
from callscope.session import materialize

# ``order`` sorts messages of one moment: stored ones by id, then saved ones by request id, user first.
MESSAGE = "struct<at: bigint, saved: int, order: string, reply: int, role: string, content: string>"
RECORDED = "struct<text: string, input_tokens: int, output_tokens: int, answered_us: bigint>"
ANSWER = (
    "request_id string, conversation_id string, history array<struct<role: string, content: string>>, reply string, "
    "input_tokens int, output_tokens int, failed boolean, error string, answered_us bigint"
)
TURN = ["request_id", "provider", "model", "message", "sent_us", "recorded"]

Model = Callable[[dict[str, Any]], dict[str, Any]]


def recorded_replies() -> Model:
    """A model that answers each turn with its recording (``request["recorded"]``); a turn without one fails."""
    def reply(request: dict[str, Any]) -> dict[str, Any]:
        if request["recorded"] is None:
            raise LookupError("no recorded provider response")
        return request["recorded"]

    return reply


def answer_turns(turns: DataFrame, messages: DataFrame, model: Model, limit: int = CONTEXT_LIMIT) -> DataFrame:
    """One answer per turn: the history the model received, its reply, token counts and time, or its error.

    ``turns`` holds accepted turns (request_id, conversation_id, provider, model, message, sent_at) and
    ``recorded``, a recording or NULL.  ``model`` gets a dict of one turn with ``history``, a list of
    {role, content} that ends with the new message, and returns ``text``, ``input_tokens``,
    ``output_tokens`` and, when the reply's time is not that of the call, ``answered_us``.  An exception
    makes the turn a failed one.  Answers are checkpointed, so no later step calls the model again.
    """
    turns = turns.withColumn("sent_us", F.unix_micros("sent_at")).select("conversation_id", *TURN)
    place = F.row_number().over(Window.partitionBy("conversation_id").orderBy("sent_us", "request_id"))
    leading = turns.withColumn("_place", place).where(F.col("_place") <= limit).drop("_place")
    groups = leading.groupBy("conversation_id").agg(
        F.array_sort(F.collect_list(F.struct("sent_us", *[c for c in TURN if c != "sent_us"]))).alias("turns"))
    stored = stored_messages(messages.join(groups.select("conversation_id"), "conversation_id", "left_semi"), limit)
    first = materialize(ask(groups.join(stored, "conversation_id", "left"), model, limit))

    later = turns.join(first.select("request_id"), "request_id", "left_anti")
    said = later.select("conversation_id", F.array(F.struct(*TURN)).alias("turns"))
    known = first.join(leading.select("request_id", "message", "sent_us"), "request_id")
    saved = known.select("conversation_id", F.explode(F.filter(F.array(
        F.struct(F.col("sent_us").alias("at"), F.lit(1).alias("saved"), F.col("request_id").alias("order"),
                 F.lit(0).alias("reply"), F.lit("user").alias("role"), F.col("message").alias("content")),
        F.when(~F.col("failed"), F.struct(
            F.col("answered_us").alias("at"), F.lit(1).alias("saved"), F.col("request_id").alias("order"),
            F.lit(1).alias("reply"), F.lit("assistant").alias("role"), F.col("reply").alias("content")))),
        lambda m: m.isNotNull())).alias("m"))
    both = saved.unionByName(stored.select("conversation_id", F.explode("messages").alias("m")))
    oldest = both.groupBy("conversation_id").agg(F.slice(F.array_sort(F.collect_list("m")), 1, limit).alias("messages"))
    rest = materialize(ask(said.join(oldest, "conversation_id", "left"), model, limit))
    return first.unionByName(rest)


def stored_messages(messages: DataFrame, limit: int) -> DataFrame:
    """Per conversation its oldest ``limit`` messages as an array of ``MESSAGE``."""
    return oldest_messages(messages, limit).select("conversation_id", F.transform("oldest", lambda m: F.struct(
        F.unix_micros(m["created_at"]).alias("at"), F.lit(0).alias("saved"), m["id"].alias("order"), F.lit(0).alias("reply"),
        m["role"].alias("role"), m["content"].alias("content"))).cast(f"array<{MESSAGE}>").alias("messages"))


def ask(conversations: DataFrame, model: Model, limit: int) -> DataFrame:
    """Answers to each row's ``turns`` in order, each turn seeing ``messages`` and what earlier ones saved."""
    # The task function is nested so that it ships whole to Python workers, which then need nothing from this package.
    said = pa.struct([("role", pa.string()), ("content", pa.string())])
    schema = pa.schema([
        ("request_id", pa.string()), ("conversation_id", pa.string()), ("history", pa.list_(said)), ("reply", pa.string()),
        ("input_tokens", pa.int32()), ("output_tokens", pa.int32()), ("failed", pa.bool_()), ("error", pa.string()),
        ("answered_us", pa.int64()),
    ])

    def place(message: dict) -> tuple:
        return message["at"], message["saved"], message["order"], message["reply"]

    def answer(turn: dict, history: list[dict]) -> dict:
        row = dict(request_id=turn["request_id"], history=history, reply=None, input_tokens=None, output_tokens=None, error=None)
        began = time.monotonic()
        try:
            result = model({**turn, "history": history})
            row |= dict(reply=result["text"], input_tokens=result.get("input_tokens"), output_tokens=result.get("output_tokens"))
            answered = result.get("answered_us")
        except Exception as failure:  # a failed model call is a failed turn, not a failed job
            row["error"], answered = str(failure), None
        if answered is None:
            answered = turn["sent_us"] + int((time.monotonic() - began) * 1e6)
        return row | dict(failed=row["error"] is not None, answered_us=answered)

    def converse(conversation: dict) -> Iterator[dict]:
        messages = conversation["messages"] or []
        saved: list[tuple[int, dict]] = []
        for turn in conversation["turns"]:
            sent = turn["sent_us"]
            seen = [m for m in messages if m["at"] < sent] + [m for of, m in saved if of < sent and m["at"] < sent]
            history = [{"role": m["role"], "content": m["content"]} for m in sorted(seen, key=place)[:limit]]
            row = answer(turn, [*history, {"role": "user", "content": turn["message"]}])
            message = dict(at=sent, saved=1, order=turn["request_id"], reply=0, role="user", content=turn["message"])
            saved.append((sent, message))
            if not row["failed"]:
                saved.append((sent, message | dict(at=row["answered_us"], reply=1, role="assistant", content=row["reply"])))
            yield row | dict(conversation_id=conversation["conversation_id"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # One conversation at a time: texts are long, so a whole batch is never unpacked at once.
            for i in range(batch.num_rows):
                yield pa.RecordBatch.from_pylist(list(converse(batch.slice(i, 1).to_pylist()[0])), schema=schema)

    return conversations.select("conversation_id", "turns", "messages").mapInArrow(run, ANSWER)
