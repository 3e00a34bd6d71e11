"""Jobs that go on from each other's tables, and audits of raw bodies, checked by hand or in plain Python."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest
from callscope.plans import ingest
from callscope.sources.tables import read_table

START = dt.datetime(2025, 3, 1)


@pytest.mark.parametrize("table_root", ["sf001", "odd"])
def test_duplicate_requests_by_value(spark, request, table_root):
    root = request.getfixturevalue(table_root)
    stored = {r.request_id for r in read_table(spark, root, "inference_logs").collect()}
    seen = defaultdict(list)
    for r in read_table(spark, root, "log_payloads").collect():
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        entries = [body]
        if isinstance(body, dict) and "logs" in body:
            entries = body["logs"] if isinstance(body["logs"], list) else []
        for e in entries:
            if isinstance(e, dict) and isinstance(e.get("requestId"), str):
                seen[e["requestId"]].append((r.arrival_seq, json.dumps(e, sort_keys=True)))
    want = {(k, len(v), k in stored, min(v)[0], len({t for _, t in v})) for k, v in seen.items() if len(v) > 1 or k in stored}
    assert want and {tuple(r) for r in ingest.duplicate_request_audit(spark, root).collect()} == want
