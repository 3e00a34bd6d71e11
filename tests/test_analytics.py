"""Dashboard jobs against reference SQL, hand-made rows and empty tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from callscope.operators import analytics as A
from callscope.plans import analytics as P
from callscope.plans import analytics_sql as SQL
from callscope.schemas import CHAT_THREADS, INFERENCE_LOGS
from callscope.sources.tables import read_table
from tests.oracle import assert_same

CASES = [
    ("slow_call_outliers", P.slow_call_outliers, SQL.SLOW_CALL_OUTLIERS_SQL),
    ("peak_parallel_calls", P.peak_parallel_calls, SQL.PEAK_PARALLEL_CALLS_SQL),
    ("overview", P.overview, SQL.OVERVIEW_SQL),
    ("entity_counts", P.entity_counts, SQL.ENTITY_COUNTS_SQL),
    ("avg_success_latency", P.avg_success_latency, SQL.AVG_SUCCESS_LATENCY_SQL),
    ("error_rate", P.error_rate, SQL.ERROR_RATE_SQL),
    ("token_totals", P.token_totals, SQL.TOKEN_TOTALS_SQL),
    ("provider_breakdown", P.provider_breakdown, SQL.PROVIDER_BREAKDOWN_SQL),
    ("provider_share", P.provider_share, SQL.PROVIDER_SHARE_SQL),
    ("latency_histogram", P.latency_histogram, SQL.LATENCY_HISTOGRAM_SQL),
    ("hourly_timeseries", P.hourly_timeseries, SQL.HOURLY_TIMESERIES_SQL),
    ("recent_logs", P.recent_logs, SQL.RECENT_LOGS_SQL),
    ("page_info", P.page_info, SQL.PAGE_INFO_SQL),
    ("logs_page", P.logs_page, SQL.LOGS_PAGE_SQL),
    ("logs_with_conversation", P.logs_with_conversation, SQL.LOGS_WITH_CONVERSATION_SQL),
    ("conversation_latency_profile", P.conversation_latency_profile, SQL.CONVERSATION_LATENCY_PROFILE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, job, sql, root_name):
    root = request.getfixturevalue(root_name)
    assert_same(job(spark, root), root, sql)


def test_dashboard_refresh_writes_each_result(spark, sf001, scratch):
    overview = P.dashboard_refresh(spark, sf001, out=scratch)
    assert_same(overview, sf001, SQL.OVERVIEW_SQL)
    assert_same(spark.read.parquet(f"{scratch}/provider_breakdown"), sf001, SQL.PROVIDER_BREAKDOWN_SQL)
    assert_same(spark.read.parquet(f"{scratch}/latency_histogram"), sf001, SQL.LATENCY_HISTOGRAM_SQL)
    assert_same(spark.read.parquet(f"{scratch}/recent_logs"), sf001, SQL.RECENT_LOGS_SQL)
    assert_same(spark.read.parquet(f"{scratch}/hourly_timeseries"), sf001, SQL.HOURLY_TIMESERIES_SQL)


def _hand_logs(spark):
    # Five calls on one day: the worked example of the dashboard's rules.
    day = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [
        ("a", "OPENAI", "SUCCESS", 499, 10, 20, 30, day.replace(hour=10)),
        ("b", "OPENAI", "SUCCESS", 500, 5, None, None, day.replace(hour=10, minute=30)),
        ("c", "OPENAI", "ERROR", 9000, None, None, None, day.replace(hour=10, minute=59)),
        ("d", "GEMINI", "TIMEOUT", None, None, None, None, day.replace(hour=12)),
        ("e", "ANTHROPIC", "SUCCESS", 5000, 1, 2, 3, day.replace(hour=13)),
    ]
    df = spark.createDataFrame(
        rows, "id string, provider string, status string, latency_ms int, input_tokens int, output_tokens int, "
        "total_tokens int, requested_at timestamp"
    )
    return df


def test_hand_rows(spark):
    logs = _hand_logs(spark)
    threads = spark.createDataFrame([], "id string")
    ov = A.overview(threads, threads, logs).collect()[0]
    assert (ov.total_inference_calls, ov.avg_latency_ms, ov.error_count, ov.error_rate) == (5, 2000, 1, 20.0)
    assert (ov.total_tokens_used, ov.total_input_tokens, ov.total_output_tokens) == (33, 16, 22)
    pb = {r.provider: (r["count"], r.avg_latency_ms, r["rank"]) for r in A.provider_breakdown(logs).collect()}
    assert pb == {"OPENAI": (3, 3333, 1), "ANTHROPIC": (1, 5000, 2), "GEMINI": (1, 0, 3)}
    hist = {r.bucket: r["count"] for r in A.latency_histogram(logs).collect()}
    assert hist == {"<500ms": 1, "500ms-1s": 1, ">5s": 1}
    series = A.hourly_timeseries(logs, "2024-01-02T00:00:00Z", 24).orderBy("hour").collect()
    assert [(r.hour.hour, r["count"], r.avg_latency_ms, r.error_count) for r in series] == [
        (10, 3, 500, 1), (12, 1, None, 0), (13, 1, 5000, 0)
    ]


def test_rate_rounds_half_up_on_exact_quotient(spark):
    logs = spark.range(160).select(F.when(F.col("id") < 23, "ERROR").otherwise("SUCCESS").alias("status"))
    r = A.error_rate(logs).collect()[0]
    assert r.error_rate == 14.38 and r.above_threshold


def test_empty_logs(spark):
    empty = spark.createDataFrame([], INFERENCE_LOGS)
    ov = A.overview(empty.select("id"), empty.select("id"), empty).collect()
    assert len(ov) == 1 and ov[0].total_inference_calls == 0 and ov[0].error_rate == 0.0 and ov[0].avg_latency_ms == 0
    assert A.provider_breakdown(empty).count() == 0
    assert A.provider_share(empty).count() == 0
    assert A.page_info(empty).collect()[0].pages == 0
    threads = spark.createDataFrame([], CHAT_THREADS)
    assert A.logs_page(empty, threads, page=3).count() == 0


def test_paging_arguments(spark):
    empty = spark.createDataFrame([], INFERENCE_LOGS)
    with pytest.raises(ValueError):
        A.page_info(empty, page=0)
    assert A.page_info(empty, limit=500).collect()[0]["limit"] == 100


def test_deep_pages_rank_only_the_hours_they_touch(spark, sf001, monkeypatch):
    logs, threads = read_table(spark, sf001, "inference_logs"), read_table(spark, sf001, "chat_threads")
    pages = (2, 17, 23, 24, 500)
    plain = [A.logs_page(logs, threads, page=p, limit=100).orderBy("rank").collect() for p in pages]
    monkeypatch.setattr(A, "DEEP_OFFSET", 0)
    assert [A.logs_page(logs, threads, page=p, limit=100).orderBy("rank").collect() for p in pages] == plain
    assert len(plain[1]) == 100 and plain[-1] == []
