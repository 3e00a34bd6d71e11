"""Ingest rules on hand-built bodies: strict JSON, field validation, envelopes and first-write-wins."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from callscope.functions import jsontext as J
from callscope.plans import ingest as P
from callscope.schemas import CHAT_THREADS, INFERENCE_LOGS, LOG_PAYLOADS

T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
C = "00000000-0000-4000-8000-000000000001"
X = "00000000-0000-4000-8000-00000000dead"


def rid(n: int) -> str:
    return f"00000000-0000-4000-8003-{n:012d}"


def payload(**change) -> dict:
    # A made-up call log used as the starting point of every case.
    p = {
        "requestId": rid(1), "conversationId": C, "provider": "OPENAI", "model": "gpt-4o", "status": "SUCCESS",
        "latencyMs": 840, "inputTokens": 12, "outputTokens": 30,
        "requestedAt": "2024-01-01T10:00:00.000Z", "respondedAt": "2024-01-01T10:00:00.840Z",
        "inputPreview": "mail a.b+c@x.io now", "metadata": {"finish": "stop"},
    }
    for k, v in change.items():
        if v is ...:
            p.pop(k, None)
        else:
            p[k] = v
    return p


def bodies(spark, texts):
    rows = [(i, T0 + dt.timedelta(seconds=i), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, LOG_PAYLOADS)


CASES = [
    ({}, []),
    ({"model": "", "latencyMs": 1.0, "extra": True}, []),
    ({"outputTokens": ...}, []),
    ({"latencyMs": None}, ["latencyMs"]),
    ({"latencyMs": "7"}, ["latencyMs"]),
    ({"latencyMs": 1.5}, ["latencyMs"]),
    ({"latencyMs": -1}, ["latencyMs"]),
    ({"provider": "openai"}, ["provider"]),
    ({"model": 5}, ["model"]),
    ({"metadata": []}, ["metadata"]),
    ({"requestedAt": "2024-01-01T10:00:00+02:00"}, ["requestedAt"]),
    ({"requestedAt": "2023-02-29T10:00:00Z"}, ["requestedAt"]),
    ({"inputPreview": "a" * 251}, ["inputPreview"]),
    ({"inputPreview": "😀" * 125}, []),
    ({"inputPreview": "😀" * 126}, ["inputPreview"]),
    ({"errorCode": None}, ["errorCode"]),
    ({"requestId": rid(1) + "\n"}, ["requestId"]),
    ({"requestId": rid(1).upper()}, []),
    ({"requestId": ..., "status": "DONE"}, ["requestId", "status"]),
]


def test_a_body_is_parsed_once(spark, sf001):
    plan = P.parse_log_payloads(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1


def test_only_whole_texts_are_json(spark):
    """Made-up texts that go on after their first value, some of them closing an array around them."""
    whole = ['{"a":1}', ' [1, 2] ', "null", "\t1\n", '"x"', '{"a":1,"a":2}']
    other = ['{"a":1} x', '{"a":1}] {}', "1] x", "1,0] x", '1,"0"] x', "1,2", "1,", "1]", "1 2", "", " ", '"a', '"a","b', "{", "]", "[1]]", None]
    rows = spark.createDataFrame(list(enumerate(whole + other)), "i int, body string")
    for parsed in (J.with_parsed(rows, "body", "doc"), rows.withColumn("doc", J.parse_strict(F.col("body")))):
        docs = [r[0] for r in parsed.orderBy("i").select(F.to_json("doc")).collect()]
        assert docs == ['{"a":1}', "[1,2]", "null", "1", '"x"', '{"a":2}'] + [None] * len(other)


def _world(spark):
    threads = spark.createDataFrame(
        [(C, None, "OPENAI", "m", "ACTIVE", T0, T0)], CHAT_THREADS).select("id")
    stored = spark.createDataFrame([("L0", rid(0))], "id string, request_id string")
    return threads, stored


def _order_case_bodies():
    entries = [
        payload(requestId=rid(0), conversationId=X),
        payload(requestId=rid(1), conversationId=X),
        payload(requestId=rid(1)),
        payload(requestId=rid(1), conversationId=X),
        payload(requestId=rid(1)),
        payload(requestId=rid(2), inputTokens=2147483647, outputTokens=1),
    ]
    return entries


def test_replay_adds_nothing(spark, scratch, sf001):
    first = sorted(P.ingest_batches(spark, sf001, out=scratch, batch_id="b1").collect())
    rows_after_first = spark.read.parquet(f"{scratch}/inference_logs").count()
    second = P.ingest_batches(spark, sf001, out=scratch, batch_id="b1")
    assert spark.read.parquet(f"{scratch}/inference_logs").count() == rows_after_first
    assert first == sorted(second.collect())
    created = second.where("outcome = 'created'").select("log_id")
    stored = spark.read.parquet(f"{scratch}/inference_logs").select(F.col("id").alias("log_id"))
    assert created.exceptAll(stored).count() == 0 and stored.exceptAll(created).count() == 0


def test_request_ids_are_unique_after_append(spark, scratch, sf001):
    table = P.append_logs(spark, sf001, out=scratch)
    assert table.count() == table.select("request_id").distinct().count()
