"""Provider request and response shapes, calls to logs, client payloads and batch inference."""

from __future__ import annotations

import datetime as dt
import json


from pyspark.sql import functions as F

from callscope.operators import calls as K
from callscope.operators.inference import run_inference
from callscope.schemas import LLM_CALLS, PROVIDER_CHUNKS
from callscope.sources.tables import read_table

T0 = dt.datetime(2025, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def test_extract_provider_responses(spark):
    a = [
        '{"type":"message_start","message":{"usage":{"input_tokens":11,"output_tokens":1}}}',
        '{"type":"content_block_delta","delta":{"type":"text_delta","text":"Hel"}}',
        '{"type":"content_block_delta","delta":{"type":"input_json_delta","partial_json":"x"}}',
        "not json",
        '{"type":"content_block_delta","delta":{"type":"text_delta","text":"lo"}}',
        '{"type":"message_delta","usage":{"output_tokens":5}}',
        '{"type":"message_delta","usage":{"output_tokens":0}}',
    ]
    o = [
        '{"choices":[{"delta":{"role":"assistant","content":""}}]}',
        '{"choices":[{"delta":{"content":"Hi"}}]}',
        '{"choices":[{"delta":{"content":" there"}}],"usage":null}',
        '{"choices":[],"usage":{"prompt_tokens":3,"completion_tokens":2}}',
    ]
    g = ['{"candidates":[{"content":{"parts":[{"text":"old"}]}}]}',
         '{"candidates":[{"content":{"parts":[{"text":"Gem"}]}}],"usageMetadata":{"promptTokenCount":7,"candidatesTokenCount":0}}']
    rows = [("a", "ANTHROPIC", i, b) for i, b in enumerate(a)] + [("a", "ANTHROPIC", 4, a[4])]
    rows += [("o", "OPENAI", i, b) for i, b in enumerate(o)] + [("g", "GEMINI", i, b) for i, b in enumerate(g)]
    rows += [("n", "OPENAI", 0, "{}"), ("e", "GEMINI", 0, '{"candidates":[]}')]
    got = {r.request_id: (r.text, r.input_tokens, r.output_tokens)
           for r in K.extract_provider_responses(spark.createDataFrame(rows, PROVIDER_CHUNKS)).collect()}
    assert got == {"a": ("Hello", 11, 0), "o": ("Hi there", 3, 2), "g": ("Gem", 7, 0), "n": ("", None, None),
                   "e": ("", None, None)}


def _calls(spark, rows):
    full = []
    for r in rows:
        base = dict(request_id="r1", conversation_id="c", origin="chat", provider="OPENAI", model="m", requested_at=T0,
                    responded_at=T0 + dt.timedelta(milliseconds=1500), input_text="hi", output_text="yo",
                    input_tokens=3, output_tokens=None, failed=False, error=None)
        base.update(r)
        full.append(tuple(base[f.name] for f in LLM_CALLS.fields))
    return spark.createDataFrame(full, LLM_CALLS)


def test_calls_to_logs(spark):
    # Made-up calls; the address and numbers in them are invented for the test.
    calls = _calls(spark, [
        {},
        {},  # an exact repeat counts once
        {"request_id": "r2", "failed": True, "output_text": None, "error": "x" * 600, "input_text": "mail a@b.io"},
        {"request_id": None, "input_text": "", "output_text": None},
        {"request_id": "r4", "origin": "sdk"},
    ])
    got = {r.request_id: r for r in K.calls_to_logs(calls).collect()}
    assert len(got) == 3
    ok, bad = got["r1"], got["r2"]
    assert (ok.status, ok.latency_ms, ok.total_tokens, ok.output_preview, ok.error_code) == ("SUCCESS", 1500, 3, "yo", None)
    assert (bad.status, bad.input_tokens, bad.total_tokens, bad.output_preview) == ("ERROR", None, None, None)
    assert bad.error_code == "LLM_ERROR" and len(bad.error_message) == 500 and bad.input_preview == "mail [EMAIL]"
    fresh = [r for k, r in got.items() if k not in ("r1", "r2")][0]
    assert fresh.input_preview == "" and fresh.output_preview == "" and len(fresh.request_id) == 36


def test_client_payloads(spark):
    # Made-up calls; the address and numbers in them are invented for the test.
    calls = _calls(spark, [
        {"origin": "sdk", "input_text": "ip 10.0.0.1 and 123-45-6789", "output_tokens": 0},
        {"origin": "sdk", "request_id": "r2", "failed": True, "error": "boom", "output_text": "partial", "input_text": ""},
    ])
    got = {r.request_id: json.loads(r.body) for r in K.client_payloads(calls).collect()}
    ok, bad = got["r1"], got["r2"]
    assert ok["inputPreview"] == "ip 10.0.0.1 and [SSN]" and ok["outputTokens"] == 0 and ok["inputTokens"] == 3
    assert ok["requestedAt"] == "2025-03-01T12:00:00.000Z" and ok["latencyMs"] == 1500 and ok["status"] == "SUCCESS"
    assert bad["status"] == "ERROR" and bad["errorCode"] == "LLM_ERROR" and bad["errorMessage"] == "boom"
    assert "inputTokens" not in bad and "outputPreview" not in bad and "inputPreview" not in bad


def test_request_bodies(spark):
    windows = spark.createDataFrame(
        [("r1", "c1", [("user", "hi"), ("assistant", "yo"), ("user", "again")]), ("r2", "c2", [("system", "s"), ("user", "q")])],
        "request_id string, conversation_id string, history array<struct<role:string,content:string>>",
    )
    threads = spark.createDataFrame([("c1", "OPENAI", ""), ("c2", "GEMINI", "gemini-pro")], "id string, provider string, model string")
    got = {r.request_id: (r.model, json.loads(r.body)) for r in K.format_provider_requests(windows, threads).collect()}
    assert got["r1"][0] == "gpt-4o-mini"
    assert got["r1"][1] == {"model": "gpt-4o-mini", "max_tokens": 1024, "stream": True, "stream_options": {"include_usage": True},
                            "messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yo"},
                                         {"role": "user", "content": "again"}]}
    assert got["r2"] == ("gemini-pro", {"contents": [{"role": "model", "parts": [{"text": "s"}]},
                                                     {"role": "user", "parts": [{"text": "q"}]}]})


def test_run_inference_times_calls_and_catches_failures(spark):
    requests = spark.createDataFrame(
        [("r1", "c", "OPENAI", "m", "{}", "hello"), ("r2", "c", "OPENAI", "m", "{}", "fail please")],
        "request_id string, conversation_id string, provider string, model string, body string, input_text string",
    )

    def model(req):
        # A stand-in model for the test: echoes, and fails on request.
        if "fail" in req["input_text"]:
            raise RuntimeError("model unavailable")
        return {"text": req["input_text"].upper(), "usage": {"prompt_tokens": 2, "completion_tokens": 0}}

    calls = {r.request_id: r for r in run_inference(requests, model).collect()}
    assert calls["r1"].output_text == "HELLO" and (calls["r1"].input_tokens, calls["r1"].output_tokens) == (2, 0)
    assert calls["r2"].failed and calls["r2"].error == "model unavailable"
    logs = {r.request_id: r.status for r in K.calls_to_logs(spark.createDataFrame(list(calls.values()), LLM_CALLS)).collect()}
    assert logs == {"r1": "SUCCESS", "r2": "ERROR"}
    assert all(r.responded_at >= r.requested_at for r in calls.values())


def test_calls_a_microsecond_apart_and_very_long_ones(spark, sf001):
    """Calls made up for the test: two that differ by a microsecond, a repeat, and one of 30 days."""
    call = read_table(spark, sf001, "llm_calls").where("origin = 'chat' and not failed").limit(1)
    later = call.withColumn("requested_at", F.col("requested_at") - F.expr("interval 1 microsecond"))
    long = call.withColumn("requested_at", F.col("responded_at") - F.expr("interval 30 days"))
    calls = call.union(call).union(later).union(long)
    rows = K.calls_to_logs(calls).collect()
    assert len(rows) == 3 and sum(r.latency_ms is None for r in rows) == 1
    bodies = [r.body for r in K.client_payloads(calls.withColumn("origin", F.lit("sdk"))).collect()]
    assert sum('"latencyMs":2592000000' in b for b in bodies) == 1
