"""Imported chats: made-up rows with ties, repeats, nulls and unknown roles, and the whole chats table."""

from __future__ import annotations

from collections import defaultdict

import pytest

from callscope.plans import conversations
from callscope.schemas import TABLES
from callscope.sources.tables import read_table, table_path

COLUMNS = "conv_id long, turn long, role string, text string"


def given_tables(spark, root):
    for name in ("chat_threads", "chat_messages"):
        spark.createDataFrame([], TABLES[name]).write.parquet(table_path(root, name))


def test_import(spark, scratch):
    rows = [(1, 2, "assistant", "ok"), (1, 1, "user", "mail me: a@b.org " + "é" * 60), (1, 1, "user", "mail me: a@b.org " + "é" * 60), (1, 1, "assistant", ""),
            (1, None, "user", "x"), (1, 3, "User", "x"), (1, 3, None, "x"), (2, 1, "user", None), (3, 1, "system", "s")]
    given_tables(spark, scratch)
    spark.createDataFrame(rows, COLUMNS).write.parquet(table_path(scratch, "conversations"))
    first = {r.conv_id: r for r in conversations.import_conversations(spark, scratch, out=scratch, provider="GEMINI").collect()}
    assert [m.role for m in first[1].messages] == ["assistant", "user", "assistant"] and first[1].rejected == 3
    assert first[1].title == "mail me: a@b.org " + "é" * 43 and first[1].messages[1].content_preview.startswith("mail me: [EMAIL] é")
    assert (first[2].title, first[2].messages, first[2].rejected) == (None, [], 1) and (first[3].title, first[3].rejected) == (None, 0)

    threads, messages = read_table(spark, scratch, "chat_threads").collect(), read_table(spark, scratch, "chat_messages").collect()
    assert len(threads) == 2 and {(t.provider, t.model, t.status) for t in threads} == {("GEMINI", "gemini-1.5-flash", "ACTIVE")}
    thread = next(t.id for t in threads if t.title)
    assert [m.content for m in sorted(messages, key=lambda m: m.created_at) if m.conversation_id == thread] == [m.content for m in first[1].messages]
    assert {r.conv_id: r for r in conversations.import_conversations(spark, scratch, out=scratch, provider="GEMINI").collect()} == first
    assert read_table(spark, scratch, "chat_messages").count() == len(messages) == 4 and read_table(spark, scratch, "chat_threads").count() == 2
    assert spark.read.parquet(f"{scratch}/rejected_messages/version=0").count() == 4


@pytest.mark.parametrize("table_root", ["sf001", "odd"])
def test_whole_table(spark, request, table_root):
    root = request.getfixturevalue(table_root)
    want = defaultdict(list)
    for r in spark.read.parquet(table_path(root, "conversations")).distinct().collect():
        want[r.conv_id].append((r.turn, r.role, r.text))
    found = conversations.import_conversations(spark, root).collect()
    assert len(found) == len(want)
    for r in found:
        fine = sorted(m for m in want[r.conv_id] if m[0] is not None and m[2] is not None and m[1] in ("user", "assistant", "system"))
        assert [(m.role, m.content) for m in r.messages] == [m[1:] for m in fine] and r.rejected == len(want[r.conv_id]) - len(fine)
        assert r.title == next((text[:60] for _, role, text in fine if role == "user"), None)
