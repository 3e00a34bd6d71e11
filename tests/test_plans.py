"""Physical plans keep the properties large runs rely on."""

from __future__ import annotations

import re

import pytest

from callscope.plans import analytics, calls, conversations, ingest, maintenance, text
from callscope.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans_of(plan: str, table: str) -> int:
    return len(re.findall(rf"FileScan parquet [^\n]*{table}\.parquet", plan))


def test_overview_scans_the_logs_once(spark, sf001):
    plan = plan_of(analytics.overview(spark, sf001))
    assert scans_of(plan, "inference_logs") == 1


def test_hourly_series_pushes_its_cutoff_into_the_scan(spark, sf001):
    plan = plan_of(analytics.hourly_timeseries(spark, sf001))
    scan = next(line for line in plan.splitlines() if "inference_logs.parquet" in line)
    assert "GreaterThanOrEqual(requested_at" in scan
    assert "ReadSchema: struct<status:string,latency_ms:int,requested_at:timestamp>" in scan


def test_context_windows_limit_each_conversation_before_the_shuffle(spark, sf001):
    plan = plan_of(conversations.context_windows(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_a_log_page_never_shuffles_the_thread_table(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(analytics.logs_page(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plan
    assert "LeftSemi, BuildRight" in plan


def test_stored_keys_are_filtered_by_a_broadcast_of_incoming_ids(spark, sf001):
    entries = ingest.ingest_entries(ingest._parsed(spark, sf001), envelopes=True, singles=False)
    keys = ingest.relevant_stored_keys(entries, read_table(spark, sf001, "inference_logs", ["request_id", "id"]))
    plan = plan_of(keys)
    stored_scan = [line for line in plan.splitlines() if "inference_logs.parquet" in line]
    assert len(stored_scan) == 1 and "LeftSemi, BuildRight" in plan


PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonMapInArrow")

JOBS = [
    analytics.dashboard_refresh, text.redact_pii, text.pii_leak_audit, maintenance.cost_estimates,
    conversations.list_conversations, conversations.context_windows, ingest.validate_logs, ingest.normalize_logs,
    ingest.dedup_logs, calls.extract_provider_responses, calls.assemble_responses, calls.calls_to_logs,
    calls.client_calls_to_payloads,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_the_plan(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert not any(op in plan for op in PYTHON_OPERATORS)
