"""Reply assembly and provider-response extraction against plain-Python versions over the recorded tables."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

import pytest

from callscope.functions.redaction import PROFILES
from callscope.plans import calls as P
from callscope.sources.tables import read_table


def _obj(text):
    try:
        v = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def _dig(v, *path):
    for p in path:
        if isinstance(p, int):
            if not isinstance(v, list) or len(v) <= p:
                return None
            v = v[p]
        else:
            if not isinstance(v, dict) or p not in v:
                return None
            v = v[p]
    return v


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31 else None


def _str(v):
    return v if isinstance(v, str) else None


def assemble(rows):
    by = defaultdict(dict)
    for rid, seq, line in rows:
        by[rid][seq] = line
    out = {}
    for rid, lines in by.items():
        outcome, parts, mid = "open", [], None
        for seq in sorted(lines):
            line = lines[seq]
            ev = _obj(line[len("data: "):]) if line.startswith("data: ") else None
            if ev is None:
                continue
            kind = _str(ev.get("type"))
            if kind in ("done", "error"):
                outcome = kind
                mid = _str(ev.get("assistantMessageId")) if kind == "done" else None
                break
            if kind == "delta" and _str(ev.get("content")) is not None:
                parts.append(ev["content"])
        out[rid] = (outcome, "".join(parts) if outcome == "done" else None, mid)
    return out


def extract(rows):
    by = defaultdict(dict)
    provider = {}
    for rid, prov, seq, body in rows:
        by[rid][seq] = body
        provider[rid] = prov
    out = {}
    for rid, bodies in by.items():
        events = [(seq, _obj(bodies[seq])) for seq in sorted(bodies)]
        events = [(s, e) for s, e in events if e is not None]
        prov = provider[rid]
        text, tin, tout = "", None, None
        if prov == "ANTHROPIC":
            starts = [e for _, e in events if _str(e.get("type")) == "message_start"]
            deltas = [e for _, e in events if _str(e.get("type")) == "message_delta"]
            text = "".join(_str(_dig(e, "delta", "text")) or "" for _, e in events
                           if _str(e.get("type")) == "content_block_delta" and _str(_dig(e, "delta", "type")) == "text_delta")
            tin = _int(_dig(starts[0], "message", "usage", "input_tokens")) if starts else None
            tout = _int(_dig(deltas[-1], "usage", "output_tokens")) if deltas else None
        elif prov == "OPENAI":
            text = "".join(c for _, e in events if (c := _str(_dig(e, "choices", 0, "delta", "content"))))
            usage = [e["usage"] for _, e in events if isinstance(e.get("usage"), dict)]
            if usage:
                tin, tout = _int(usage[-1].get("prompt_tokens")), _int(usage[-1].get("completion_tokens"))
        elif prov == "GEMINI" and events:
            last = events[-1][1]
            text = _str(_dig(last, "candidates", 0, "content", "parts", 0, "text")) or ""
            tin = _int(_dig(last, "usageMetadata", "promptTokenCount"))
            tout = _int(_dig(last, "usageMetadata", "candidatesTokenCount"))
        out[rid] = (prov, text, tin, tout)
    return out


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_assembly_matches_plain_python(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    rows = [(r.request_id, r.seq, r.line) for r in read_table(spark, root, "chat_frames").collect()]
    got = {r.request_id: (r.outcome, r.content, r.assistant_message_id) for r in P.assemble_responses(spark, root).collect()}
    assert got == assemble(rows)


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_extraction_matches_plain_python(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    rows = [(r.request_id, r.provider, r.seq, r.body) for r in read_table(spark, root, "provider_chunks").collect()]
    got = {r.request_id: (r.provider, r.text, r.input_tokens, r.output_tokens)
           for r in P.extract_provider_responses(spark, root).collect()}
    want = extract(rows)
    assert got.keys() == want.keys()
    diffs = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert not diffs, diffs[:3]


# ------------------------------------------------------------ call logs and client payloads


def _python_pattern(java: str) -> re.Pattern:
    if "@" in java:
        # The plain form of the rule, without what spares rereading long words.
        return re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}")
    return re.compile(re.sub(r"\\x\{([0-9A-Fa-f]+)\}", lambda m: "\\u" + m.group(1).rjust(4, "0"), java))


PY_RULES = {p: [(tag, _python_pattern(pat)) for tag, pat in rules] for p, rules in PROFILES.items()}


def py_preview(text, profile="server"):
    if text is None:
        return None
    for tag, pat in PY_RULES[profile]:
        text = pat.sub(tag, text)
    return text[:200] + "…" if len(text) > 200 else text


def _ms(a, b):
    return int((b - a) / dt.timedelta(milliseconds=1))


def test_calls_to_logs_match_plain_python(spark, sf001):
    calls = {tuple(r) for r in read_table(spark, sf001, "llm_calls").collect() if r.origin == "chat"}
    want = {}
    for c in calls:
        r = dict(zip(read_table(spark, sf001, "llm_calls").columns, c))
        if r["request_id"] is None:
            continue
        failed = r["failed"]
        want[r["request_id"]] = (
            "ERROR" if failed else "SUCCESS", _ms(r["requested_at"], r["responded_at"]),
            None if failed else r["input_tokens"], None if failed else r["output_tokens"],
            None if failed else (r["input_tokens"] or 0) + (r["output_tokens"] or 0),
            py_preview(r["input_text"]) or "", None if failed else (py_preview(r["output_text"]) or ""),
            "LLM_ERROR" if failed else None, (r["error"] or "")[:500] if failed and r["error"] is not None else None,
        )
    got = {r.request_id: (r.status, r.latency_ms, r.input_tokens, r.output_tokens, r.total_tokens, r.input_preview,
                          r.output_preview, r.error_code, r.error_message)
           for r in P.calls_to_logs(spark, sf001).collect() if r.request_id in want}
    assert got == want


def test_client_payloads_match_plain_python(spark, sf001):
    cols = read_table(spark, sf001, "llm_calls").columns
    calls = {tuple(r) for r in read_table(spark, sf001, "llm_calls").collect() if r.origin == "sdk"}
    want = {}
    for c in calls:
        r = dict(zip(cols, c))
        if r["request_id"] is None:
            continue
        body = {"requestId": r["request_id"], "conversationId": r["conversation_id"], "provider": r["provider"],
                "model": r["model"], "status": "ERROR" if r["failed"] else "SUCCESS",
                "latencyMs": _ms(r["requested_at"], r["responded_at"]),
                "requestedAt": r["requested_at"].strftime("%Y-%m-%dT%H:%M:%S.") + f"{r['requested_at'].microsecond // 1000:03d}Z",
                "respondedAt": r["responded_at"].strftime("%Y-%m-%dT%H:%M:%S.") + f"{r['responded_at'].microsecond // 1000:03d}Z"}
        if r["input_text"]:
            body["inputPreview"] = py_preview(r["input_text"], "client")
        if r["failed"]:
            body["errorCode"] = "LLM_ERROR"
            if r["error"] is not None:
                body["errorMessage"] = r["error"][:500]
        else:
            for k, src in (("inputTokens", "input_tokens"), ("outputTokens", "output_tokens")):
                if r[src] is not None:
                    body[k] = r[src]
            if r["output_text"]:
                body["outputPreview"] = py_preview(r["output_text"], "client")
        want[r["request_id"]] = body
    got = {r.request_id: json.loads(r.body) for r in P.client_calls_to_payloads(spark, sf001).collect()
           if r.request_id is not None}
    assert got == want
