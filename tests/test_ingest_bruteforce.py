"""Ingest parsing and validation against a plain-Python implementation over every stored body."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest

from callscope.plans import ingest as P
from callscope.sources.tables import read_table

UUID = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z")


def _reject_constant(name):
    raise ValueError(name)


def parse(text):
    """(ok, value): strict JSON, no NaN or Infinity, duplicate keys keep the last value."""
    try:
        return True, json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return False, None


def utf16(s):
    return len(s.encode("utf-16-le")) // 2


def is_time(v):
    if not isinstance(v, str) or not ISO.fullmatch(v):
        return False
    try:
        dt.datetime.strptime(v[:19], "%Y-%m-%dT%H:%M:%S")
        return True
    except ValueError:
        return False


def whole(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool) and v >= 0 and float(v).is_integer()


def errors(e):
    if not isinstance(e, dict):
        return ["entry"]
    missing = object()

    def opt(k, ok):
        v = e.get(k, missing)
        return v is missing or ok(v)

    def req(k, ok):
        v = e.get(k, missing)
        return v is not missing and ok(v)

    def text(limit=None):
        return lambda v: isinstance(v, str) and (limit is None or utf16(v) <= limit)

    checks = [
        ("requestId", req("requestId", lambda v: isinstance(v, str) and bool(UUID.fullmatch(v)))),
        ("conversationId", req("conversationId", lambda v: isinstance(v, str) and bool(UUID.fullmatch(v)))),
        ("provider", req("provider", lambda v: v in ("ANTHROPIC", "OPENAI", "GEMINI"))),
        ("status", req("status", lambda v: v in ("SUCCESS", "ERROR", "CANCELLED", "TIMEOUT"))),
        ("model", req("model", lambda v: isinstance(v, str))),
        ("latencyMs", opt("latencyMs", whole)),
        ("inputTokens", opt("inputTokens", whole)),
        ("outputTokens", opt("outputTokens", whole)),
        ("requestedAt", req("requestedAt", is_time)),
        ("respondedAt", opt("respondedAt", is_time)),
        ("inputPreview", opt("inputPreview", text(250))),
        ("outputPreview", opt("outputPreview", text(250))),
        ("errorCode", opt("errorCode", text())),
        ("errorMessage", opt("errorMessage", text(500))),
        ("metadata", opt("metadata", lambda v: isinstance(v, dict))),
    ]
    return [k for k, ok in checks if not ok]


def expected(bodies):
    kinds, entries, batches = {}, {}, {}
    for seq, body in bodies:
        ok, v = parse(body)
        if not ok:
            kinds[seq] = (False, None)
            continue
        if isinstance(v, dict) and "logs" in v:
            kinds[seq] = (True, "envelope")
            logs = v["logs"]
            if isinstance(logs, list):
                errs = [errors(e) for e in logs]
                for pos, err in enumerate(errs):
                    entries[(seq, pos)] = err
                bad = sum(1 for err in errs if err)
                batches[seq] = (len(logs), bad, len(logs) <= 100 and bad == 0)
            else:
                batches[seq] = (None, 0, False)
        elif isinstance(v, dict):
            kinds[seq] = (True, "object")
            entries[(seq, None)] = errors(v)
        else:
            kinds[seq] = (True, "other")
    return kinds, entries, batches


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_parse_and_validation_match_plain_python(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    bodies = [(r.arrival_seq, r.body) for r in read_table(spark, root, "log_payloads", ["arrival_seq", "body"]).collect()]
    kinds, entries, batches = expected(bodies)
    got_kinds = {r.arrival_seq: (r.is_json, r.kind) for r in P.parse_log_payloads(spark, root).collect()}
    assert got_kinds == kinds
    got_entries = {(r.arrival_seq, r.pos): list(r.errors) for r in P.validate_logs(spark, root).collect()}
    assert got_entries == entries
    got_batches = {r.arrival_seq: (r.entries, r.invalid_entries, r.accepted) for r in P.validate_batches(spark, root).collect()}
    assert got_batches == batches
