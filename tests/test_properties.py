"""Properties that must hold whatever the data: partitioning independence, coverage, sums."""

from __future__ import annotations

from pyspark.sql import functions as F

from callscope.operators import analytics as A
from callscope.plans import ingest as P
from callscope.sources.tables import read_table
from tests.oracle import rows_of_spark


def test_ingest_does_not_depend_on_partitioning(spark, sf001):
    results = []
    for parts in ("3", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            entries = P.ingest_entries(P._parsed(spark, sf001), envelopes=True, singles=True)
            classified = P.classify_once(entries, read_table(spark, sf001, "chat_threads", ["id"]),
                                         read_table(spark, sf001, "inference_logs", ["request_id", "id"]))
            results.append(rows_of_spark(classified.select(*P.RECEIPT_COLUMNS)))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_pages_cover_the_log_table_exactly_once(spark, sf001):
    logs = read_table(spark, sf001, "inference_logs")
    threads = read_table(spark, sf001, "chat_threads", ["id", "title", "status"])
    pages = A.page_info(logs, limit=100).collect()[0].pages
    seen = []
    for page in range(1, pages + 2):
        rows = A.logs_page(logs, threads, page=page, limit=100).collect()
        assert sorted(r["rank"] for r in rows) == list(range(1, len(rows) + 1))
        seen += [r.id for r in rows]
    assert len(seen) == len(set(seen)) == logs.count()


def test_histogram_counts_add_up(spark, sf001):
    logs = read_table(spark, sf001, "inference_logs")
    total = sum(r["count"] for r in A.latency_histogram(logs).collect())
    assert total == logs.where((F.col("status") == "SUCCESS") & F.col("latency_ms").isNotNull()).count()
