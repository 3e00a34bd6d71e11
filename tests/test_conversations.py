"""Conversation jobs against reference SQL and the sequential rules they replace."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from callscope.operators import conversations as C
from callscope.operators.ranking import global_rank
from callscope.operators.responses import assemble_responses
from callscope.plans import conversations as P
from callscope.plans import conversations_sql as SQL
from tests.oracle import assert_same

CASES = [
    ("read_table", P.read_table_by_keys, SQL.READ_TABLE_SQL),
    ("list_conversations", P.list_conversations, SQL.LIST_CONVERSATIONS_SQL),
    ("message_counts", P.message_counts, SQL.MESSAGE_COUNTS_SQL),
    ("first_messages", P.first_messages, SQL.FIRST_MESSAGES_SQL),
    ("conversation_transcripts", P.conversation_transcripts, SQL.CONVERSATION_TRANSCRIPTS_SQL),
    ("admit_chat_turns", P.admit_chat_turns, SQL.ADMIT_CHAT_TURNS_SQL),
    ("context_windows", P.context_windows, SQL.CONTEXT_WINDOWS_SQL),
    ("create_conversations", P.create_conversations, SQL.CREATE_CONVERSATIONS_SQL),
    ("cancel_conversations", P.cancel_conversations, SQL.CANCEL_CONVERSATIONS_SQL),
    ("delete_conversations", P.delete_conversations, SQL.DELETE_CONVERSATIONS_SQL),
    ("apply_thread_actions", P.apply_thread_actions, SQL.APPLY_THREAD_ACTIONS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, job, sql, root_name):
    root = request.getfixturevalue(root_name)
    assert_same(job(spark, root), root, sql)


T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def test_context_keeps_the_oldest_twenty(spark):
    msgs = spark.createDataFrame(
        [("c", f"m{i:02d}", "user" if i % 2 else "assistant", f"text {i}", T0 + dt.timedelta(minutes=i)) for i in range(25)],
        "conversation_id string, id string, role string, content string, created_at timestamp",
    )
    admitted = spark.createDataFrame(
        [("r", "c", "accepted", "new", T0 + dt.timedelta(hours=1)), ("early", "c", "accepted", "hi", T0 + dt.timedelta(minutes=2))],
        "request_id string, conversation_id string, outcome string, message string, sent_at timestamp",
    )
    got = {r.request_id: r.history for r in C.context_windows(admitted, msgs).collect()}
    assert [h.content for h in got["r"]] == [f"text {i}" for i in range(20)] + ["new"]
    assert [h.content for h in got["early"]] == ["text 0", "text 1", "hi"]


def test_turn_admission_order(spark):
    threads = spark.createDataFrame(
        [("c1", "CANCELLED"), ("c2", "COMPLETED")], "id string, status string")
    turns = spark.createDataFrame(
        [("a", "c1", "hello", T0), ("b", "c2", "hello", T0), ("c", "zz", "hello", T0), ("d", "c2", "", T0),
         ("e", "c2", " ", T0), ("f", "c2", "x" * 10001, T0), ("g", "c2", "😀" * 5000, T0), ("h", "c2", "😀" * 5001, T0)],
        "request_id string, conversation_id string, message string, sent_at timestamp",
    )
    got = {r.request_id: r.outcome for r in C.admit_chat_turns(turns, threads).collect()}
    assert got == {"a": "cancelled", "b": "accepted", "c": "not_found", "d": "invalid", "e": "accepted",
                   "f": "invalid", "g": "accepted", "h": "invalid"}


def test_title_comes_from_the_first_successful_turn(spark):
    threads = spark.createDataFrame(
        [("c", None, "OPENAI", "m", "ACTIVE", T0, T0)],
        "id string, title string, provider string, model string, status string, created_at timestamp, updated_at timestamp",
    )
    completed = spark.createDataFrame(
        [("r2", "c", "second message wins " * 5, T0 + dt.timedelta(minutes=2))],
        "request_id string, conversation_id string, message string, sent_at timestamp",
    )
    row = C.apply_completed_turns(threads, completed).collect()[0]
    assert row.title == ("second message wins " * 5)[:60]
    assert row.updated_at == T0.replace(tzinfo=None) + dt.timedelta(minutes=2)


def test_frames_assemble_and_skip_bad_lines(spark):
    frames = spark.createDataFrame(
        [("r1", 0, 'data: {"type": "start"}'), ("r1", 1, 'data: {"type": "delta", "content": "Hel"}'),
         ("r1", 2, 'data: {"type":"delta","content":"unterminated'), ("r1", 3, 'data: {"type": "delta", "content": "lo"}'),
         ("r1", 3, 'data: {"type": "delta", "content": "lo"}'),
         ("r1", 4, 'data: {"type": "done", "assistantMessageId": "m1"}'), ("r1", 5, 'data: {"type": "delta", "content": "!"}'),
         ("r2", 0, 'data: {"type": "delta", "content": "Hel"}'), ("r2", 1, 'data: {"type": "error", "error": "x"}'),
         ("r3", 0, ": keep-alive"), ("r3", 1, 'data: {"type": "delta", "content": "a"}')],
        "request_id string, seq int, line string",
    )
    got = {r.request_id: (r.outcome, r.content, r.assistant_message_id) for r in assemble_responses(frames).collect()}
    assert got == {"r1": ("done", "Hello", "m1"), "r2": ("error", None, None), "r3": ("open", None, None)}


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.range(1000).select((F.col("id") % 37).alias("k"), F.col("id").cast("string").alias("id"))
    ranked = global_rank(df, [F.col("k").desc(), F.col("id").asc()], partitions=7).collect()
    expected = sorted(((r.k, r.id) for r in ranked), key=lambda x: (-x[0], x[1]))
    assert sorted(r["rank"] for r in ranked) == list(range(1, 1001))
    by_rank = [(r.k, r.id) for r in sorted(ranked, key=lambda r: r["rank"])]
    assert by_rank == expected


def test_cascade_leaves_no_orphans(spark, sf001, scratch):
    P.delete_conversations(spark, sf001, out=scratch)
    kept = spark.read.parquet(f"{scratch}/chat_threads/version=0").select("id")
    source = spark.read.parquet(f"{sf001}/chat_threads.parquet").select("id")
    deleted = source.exceptAll(kept).withColumnRenamed("id", "conversation_id")
    assert deleted.count() > 0
    for name in ("chat_messages", "inference_logs"):
        rows = spark.read.parquet(f"{scratch}/{name}/version=0")
        assert rows.join(deleted, "conversation_id", "left_semi").count() == 0
