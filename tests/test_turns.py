"""Chat turns answered by a model, reply speed and related conversations, against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from collections import Counter, defaultdict

import pytest
import regex
from callscope.operators.turns import RECORDED, answer_turns
from callscope.plans import calls, text
from callscope.sources.tables import read_table

MILLI = dt.timedelta(milliseconds=1)


def recorded(spark, root):
    """Per request: reply, its total tokens and its last received_at."""
    events = defaultdict(dict)
    for r in read_table(spark, root, "timed_chunks").collect():
        events[r.request_id][r.seq] = r
    texts = {r.request_id: r for r in calls.K.extract_provider_responses(read_table(spark, root, "timed_chunks")).collect()}
    return {k: (texts[k].text, (texts[k].input_tokens or 0) + (texts[k].output_tokens or 0), max(e.received_at for e in v.values()))
            for k, v in events.items()}


@pytest.mark.parametrize("table_root", ["sf001", "odd"])
def test_turns_see_what_earlier_turns_saved(spark, request, table_root):
    root = request.getfixturevalue(table_root)
    got = {r.request_id: r for r in calls.process_chat_turns(spark, root).collect()}
    admitted = calls.C.admit_chat_turns(read_table(spark, root, "chat_turns"), read_table(spark, root, "chat_threads")).collect()
    replies = recorded(spark, root)
    said = defaultdict(list)
    for m in read_table(spark, root, "chat_messages").collect():
        said[m.conversation_id].append(((m.created_at, 0, m.id, 0), None, m.role, m.content))
    accepted = [a for a in admitted if a.outcome == "accepted"]
    for a in accepted:
        said[a.conversation_id].append(((a.sent_at, 1, a.request_id, 0), a.sent_at, "user", a.message))
        if a.request_id in replies:
            text_, _, at = replies[a.request_id]
            said[a.conversation_id].append(((at, 1, a.request_id, 1), a.sent_at, "assistant", text_))
    assert len(got) == len(admitted)
    for a in admitted:
        row = got[a.request_id]
        if a.outcome != "accepted":
            assert (row.outcome, row.history, row.reply, row.latency_ms, row.total_tokens) == (a.outcome, None, None, None, None)
            continue
        earlier = sorted((m for m in said[a.conversation_id] if m[0][0] < a.sent_at and (m[1] is None or m[1] < a.sent_at)), key=lambda m: m[0])
        assert [tuple(h) for h in row.history] == [(m[2], m[3]) for m in earlier[:20]] + [("user", a.message)]
        if a.request_id in replies:
            text_, tokens, at = replies[a.request_id]
            assert (row.outcome, row.reply, row.total_tokens, row.latency_ms) == ("completed", text_, tokens, (at - a.sent_at) // MILLI)
        else:
            assert (row.outcome, row.reply, row.total_tokens, row.latency_ms) == ("failed", None, None, None)


def test_a_model_gets_its_own_earlier_replies_and_may_fail(spark):
    """Made-up turns: 30 in one conversation, so the last ten are answered after the leading twenty."""
    start = dt.datetime(2025, 3, 1)
    turns = spark.createDataFrame(
        [(f"r{i:02}", "c", "OPENAI", "m", f"question {i}", start + i * dt.timedelta(seconds=9)) for i in range(30)],
        "request_id string, conversation_id string, provider string, model string, message string, sent_at timestamp",
    ).selectExpr("*", f"cast(null as {RECORDED}) as recorded")
    messages = spark.createDataFrame([("c", start - dt.timedelta(days=1), "m0", "user", "hello")],
                                     "conversation_id string, created_at timestamp, id string, role string, content string")

    def model(request):
        if request["message"] == "question 2":
            raise TimeoutError("too slow")
        return {"text": f"answer to {request['message']} after {len(request['history'])}", "answered_us": request["sent_us"] + 5}

    rows = {r.request_id: r for r in answer_turns(turns, messages, model).collect()}
    assert len(rows) == 30
    assert [h.content for h in rows["r01"].history] == ["hello", "question 0", "answer to question 0 after 2", "question 1"]
    assert rows["r02"].failed and rows["r02"].error == "too slow"
    assert [h.content for h in rows["r03"].history][-3:] == ["answer to question 1 after 4", "question 2", "question 3"]
    assert [h.content for h in rows["r29"].history][:-1] == [h.content for h in rows["r15"].history][:-1]
    assert len(rows["r29"].history) == 21


@pytest.mark.parametrize("table_root", ["sf001", "odd"])
def test_reply_speed_matches_plain_python(spark, request, table_root):
    root = request.getfixturevalue(table_root)
    sent = {}
    for t in read_table(spark, root, "chat_turns").collect():
        sent[t.request_id] = min(t.sent_at, sent.get(t.request_id, t.sent_at))
    events = defaultdict(dict)
    for r in read_table(spark, root, "timed_chunks").collect():
        events[r.request_id][r.seq] = r

    def piece(r):
        try:
            e = json.loads(r.body)
            if r.provider == "ANTHROPIC":
                return e["delta"]["text"] if e["type"] == "content_block_delta" and e["delta"]["type"] == "text_delta" else None
            return (e["choices"][0]["delta"]["content"] if r.provider == "OPENAI" else e["candidates"][0]["content"]["parts"][0]["text"])
        except (ValueError, KeyError, IndexError, TypeError):
            return None

    waits = defaultdict(list)
    for k in sent.keys() & events.keys():
        chunks = [events[k][s] for s in sorted(events[k])]
        texts = [c.received_at for c in (chunks[-1:] if chunks[0].provider == "GEMINI" else chunks) if piece(c)]
        if texts:
            waits[chunks[0].provider, sent[k].date()].append(
                ((min(texts) - sent[k]) // MILLI, (max(c.received_at for c in chunks) - sent[k]) // MILLI))

    def at(values, percent):
        return sorted(values)[-(-len(values) * percent // 100) - 1]

    want = {(*k, len(v), *[at([w[i] for w in v], p) for i in (0, 1) for p in (50, 95)]) for k, v in waits.items()}
    assert want and {tuple(r) for r in calls.reply_speed(spark, root).collect()} == want


@pytest.mark.parametrize("table_root", ["sf001", "odd"])
def test_related_chats_match_plain_python(spark, request, table_root):
    root = request.getfixturevalue(table_root)
    words = lambda t: [w.lower() for w in regex.findall(r"[\p{L}\p{Nd}]+", t or "")]
    held = defaultdict(Counter)
    for m in read_table(spark, root, "chat_messages").collect():
        held[m.conversation_id].update(words(m.content))
    held = {k: v for k, v in held.items() if v}
    length = {k: v.total() for k, v in held.items()}
    mean = sum(length.values()) / len(length)
    holding = Counter(w for v in held.values() for w in v)
    want = []
    for r in read_table(spark, root, "thread_requests").collect():
        scores = []
        for c, v in held.items():
            shared = [w for w in sorted(set(words(r.title))) if w in v]
            if shared:
                scores.append((-round(sum(
                    math.log(1 + (len(held) - holding[w] + 0.5) / (holding[w] + 0.5)) * v[w] * 2.2
                    / (v[w] + 1.2 * (0.25 + 0.75 * length[c] / mean)) for w in shared), 6), c))
        want += [(r.request_key, i + 1, c, -s) for i, (s, c) in enumerate(sorted(scores)[:5])]
    got = [tuple(r) for r in text.find_related_chats(spark, root).collect()]
    assert want and sorted(got, key=str) == sorted(want, key=str)
