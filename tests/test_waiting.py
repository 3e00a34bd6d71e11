"""Turns without a reply in time, against a plain-Python version, in any reading order."""

from __future__ import annotations

import glob
import json
import os
from datetime import timedelta

from callscope.operators.calls import reply_texts
from callscope.sources.tables import read_table
from callscope.streaming import waiting
from tests.oracle import rows_of_spark
from tests.test_streaming import link, stage

LIMIT = timedelta(seconds=300)


def is_delta(line: str) -> bool:
    try:
        event = json.loads(line.removeprefix("data: ")) if line.startswith("data: ") else None
    except ValueError:
        return False
    return isinstance(event, dict) and event.get("type") == "delta" and isinstance(event.get("content"), str) and event["content"] != ""


def piece_of(row) -> str | None:
    """The text that a provider event carries."""
    try:
        event = json.loads(row.body)
        if row.provider == "ANTHROPIC":
            return event["delta"]["text"] if event["type"] == "content_block_delta" and event["delta"]["type"] == "text_delta" else None
        if row.provider == "OPENAI":
            return event["choices"][0]["delta"]["content"]
        return event["candidates"][0]["content"]["parts"][0]["text"]
    except (ValueError, KeyError, IndexError, TypeError):
        return None


def expected(spark, root: str) -> list[tuple]:
    threads = {t.id: t for t in read_table(spark, root, "chat_threads").collect()}
    turns: dict[str, tuple] = {}
    for t in read_table(spark, root, "chat_turns").collect():
        turn = (t.sent_at, t.message, t.conversation_id)
        turns[t.request_id] = min(turn, turns.get(t.request_id, turn))
    texts = [(f.request_id, f.received_at) for f in read_table(spark, root, "timed_frames").collect() if is_delta(f.line)]
    texts += [(c.request_id, c.received_at) for c in read_table(spark, root, "timed_chunks").collect() if piece_of(c)]
    answered = {r for r, at in texts if r in turns and at <= turns[r][0] + LIMIT}
    return sorted((r, conversation, threads[conversation].provider, sent) for r, (sent, message, conversation) in turns.items()
                  if r not in answered and 1 <= len(message.encode("utf-16-be")) // 2 <= 10000
                  and conversation in threads and threads[conversation].status != "CANCELLED")


def result(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def test_every_reading_order_reports_the_same_turns(spark, sf001, scratch):
    wanted = expected(spark, sf001)
    assert wanted
    assert result(waiting.unanswered_turns(spark, sf001, out=os.path.join(scratch, "once"))) == wanted
    # Turns come oldest first, replies newest first, so that texts are read after their turn was reported.
    root, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.makedirs(root)
    link(root, sf001, "chat_threads")
    stage(spark, sf001, "chat_turns", root, 2, "sent_at,request_id")
    for table, order in (("timed_chunks", "received_at,request_id,seq"), ("timed_frames", "received_at,request_id,seq")):
        stage(spark, sf001, table, root, 3, order)
        for path in glob.glob(os.path.join(root, f"{table}.parquet", "*.parquet")):
            os.utime(path, (3_400_000_000 - os.path.getmtime(path),) * 2)
    assert result(waiting.unanswered_turns(spark, root, out=out, max_files_per_trigger=1)) == wanted
    written = waiting.written_reports(spark, out)
    assert written.where("not waiting").count() > 0
    before = rows_of_spark(written)
    # A restart without new input writes nothing.
    assert result(waiting.unanswered_turns(spark, root, out=out)) == wanted
    assert rows_of_spark(waiting.written_reports(spark, out)) == before


def test_only_the_last_whole_body_counts(spark):
    # Bodies made up for the test: a whole reply followed by an empty one.
    body = json.dumps({"candidates": [{"content": {"parts": [{"text": "hi"}]}}]})
    rows = [("a", "GEMINI", 0, body), ("a", "GEMINI", 1, "{}"), ("b", "OPENAI", 0, '{"choices": []}'), ("c", "GEMINI", 0, "no json")]
    chunks = spark.createDataFrame(rows, "request_id string, provider string, seq int, body string").selectExpr("*", "timestamp'2025-03-01' received_at")
    assert [(r.request_id, r.whole_seq, r.has_text) for r in reply_texts(chunks).orderBy("whole_seq").collect()] == [("a", 0, True), ("a", 1, False)]
