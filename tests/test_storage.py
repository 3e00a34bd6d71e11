"""Jobs run again and again on one table root: nothing is lost, nothing stored twice, changes take effect at once."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from callscope.plans import analytics, calls, conversations, ingest, maintenance
from callscope.schemas import TABLES
from callscope.sources import keys, sinks
from callscope.sources.tables import append_rows, read_table, table_path
from callscope.streaming import alerts, rollups
from tests.oracle import rows_of_spark


def save(spark, root, name, rows, mode="overwrite"):
    rows.write.mode(mode).parquet(table_path(root, name))


@pytest.fixture()
def copied(spark, sf001, scratch):
    """A root of its own with the tables that ingest and chats need."""
    for name in ("chat_threads", "chat_messages", "inference_logs", "log_payloads", "thread_actions", "thread_requests",
                 "chat_turns", "chat_frames", "timed_chunks", "llm_calls", "model_prices"):
        save(spark, scratch, name, read_table(spark, sf001, name))
    return scratch


def counts(spark, root):
    return {name: read_table(spark, root, name, ["id"]).count() for name in ("chat_threads", "chat_messages", "inference_logs")}


def ids(spark, root, name, key="id"):
    return sorted(r[0] for r in read_table(spark, root, name, [key]).collect())


def test_runs_on_different_bodies_keep_all_logs(spark, sf001, copied):
    bodies = read_table(spark, sf001, "log_payloads").orderBy("arrival_seq")
    whole = {r.request_id for r in ingest.append_logs(spark, copied, out=f"{copied}/once").collect()}
    middle = bodies.selectExpr("percentile_disc(0.5) within group (order by arrival_seq)").first()[0]
    for half in (bodies.where(F.col("arrival_seq") <= middle), bodies.where(F.col("arrival_seq") > middle)):
        save(spark, copied, "log_payloads", half)
        first = rows_of_spark(ingest.ingest_batches(spark, copied, out=copied))
        ingest.ingest_logs(spark, copied, out=copied)
        stored = ids(spark, copied, "inference_logs", "request_id")
        assert rows_of_spark(ingest.ingest_batches(spark, copied, out=copied)) == first
        ingest.ingest_logs(spark, copied, out=copied)
        assert ids(spark, copied, "inference_logs", "request_id") == stored
    assert len(stored) == len(set(stored)) and set(stored) >= whole - {None}


def test_runs_on_overlapping_requests_store_each_row_once(spark, sf001, copied):
    requests, turns = read_table(spark, sf001, "thread_requests"), read_table(spark, sf001, "chat_turns")
    some = F.pmod(F.xxhash64(F.col("requested_at")), F.lit(2)) == 0
    save(spark, copied, "thread_requests", requests.where(some))
    conversations.create_conversations(spark, copied, out=copied)
    save(spark, copied, "thread_requests", requests)
    created = conversations.create_conversations(spark, copied, out=copied).where("outcome = 'created'").count()
    found = ids(spark, copied, "chat_threads")
    assert len(found) == len(set(found)) == read_table(spark, sf001, "chat_threads").count() + created

    given = counts(spark, copied)["chat_messages"]
    save(spark, copied, "chat_turns", turns.where(F.pmod(F.xxhash64("request_id"), F.lit(2)) == 0))
    conversations.build_messages(spark, copied, out=copied)
    save(spark, copied, "chat_turns", turns)
    built = conversations.build_messages(spark, copied, out=copied).count()
    found = ids(spark, copied, "chat_messages")
    assert len(found) == len(set(found)) == given + built


def test_chat_turns_run_twice_see_the_same_histories(spark, copied):
    first = rows_of_spark(calls.process_chat_turns(spark, copied, out=copied))
    before = counts(spark, copied)
    assert rows_of_spark(calls.process_chat_turns(spark, copied, out=copied)) == first
    assert counts(spark, copied) == before


@pytest.mark.parametrize("writes", [1, 2, 3])
@pytest.mark.parametrize("job", [conversations.delete_conversations, conversations.apply_thread_actions])
def test_a_delete_that_crashes_changes_nothing(spark, copied, monkeypatch, writes, job):
    before, left, whole = counts(spark, copied), [writes], DataFrameWriter.parquet

    def failing(self, path, *args, **options):
        """Fails once the given number of new table versions is written."""
        whole(self, path, *args, **options)
        left[0] -= "/version=" in path
        if left[0] == 0:
            raise OSError("lost")

    monkeypatch.setattr(DataFrameWriter, "parquet", failing)
    with pytest.raises(OSError):
        job(spark, copied, out=copied)
    monkeypatch.undo()
    assert counts(spark, copied) == before
    job(spark, copied, out=copied)
    threads = set(ids(spark, copied, "chat_threads"))
    assert len(threads) < before["chat_threads"]
    for name in ("chat_messages", "inference_logs"):
        assert {r[0] for r in read_table(spark, copied, name, ["conversation_id"]).collect()} <= threads


def test_archived_request_ids_stay_taken(spark, sf001, copied):
    ingest.append_logs(spark, copied, out=copied)
    stored = read_table(spark, copied, "inference_logs").count()
    archived = maintenance.archive_old_logs(spark, copied, out=copied, as_of="2025-06-20T00:00:00Z").count()
    assert archived
    save(spark, copied, "log_payloads", read_table(spark, sf001, "log_payloads").withColumn("arrival_seq", F.col("arrival_seq") + 10**6))
    assert "created" not in {r.outcome for r in ingest.ingest_batches(spark, copied, out=copied).collect()}
    ingest.ingest_logs(spark, copied, out=copied)
    assert read_table(spark, copied, "inference_logs").count() == stored - archived


def test_streams_count_logs_that_jobs_add(spark, copied):
    def run():
        return (rows_of_spark(rollups.stream_hourly_rollups(spark, copied, out=f"{copied}/streams")),
                rows_of_spark(alerts.error_rate_alerts(spark, copied, out=f"{copied}/streams")))

    before = run()
    ingest.append_logs(spark, copied, out=copied)
    counted, alerted = run()
    assert counted == rows_of_spark(maintenance.hourly_rollups(spark, copied, out=copied)) != before[0]
    # A snapshot rewrites rows that the streams have read; they are not read again.
    sinks.write_version(read_table(spark, copied, "inference_logs"), f"{copied}/inference_logs")
    assert run() == (counted, alerted)
    assert alerted == rows_of_spark(alerts.error_rate_alerts(spark, copied, out=f"{copied}/anew"))


def bytes_of(frame):
    """Size of the files that a scan opens."""
    frame.collect()
    leaves = frame._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(leaves.apply(i).metrics().apply("filesSize").value() for i in range(leaves.size()))


def test_a_lookup_reads_as_much_from_a_long_history(spark, scratch, monkeypatch):
    """Made-up logs: only their ids matter here."""
    monkeypatch.setattr(keys, "KEYS_PER_FOLDER", 1000)
    monkeypatch.setattr(keys, "FOLD_BATCHES", 3)

    def logs(first, n):
        new = spark.range(first, first + n).select(F.md5(F.col("id").cast("string")).alias("request_id"), F.col("id").cast("string"))
        return new.select(*[F.col(f.name) if f.name in new.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in TABLES["inference_logs"].fields])

    ids = [r.request_id for r in logs(0, 3).collect()] + [str(uuid.UUID(int=1)), "it's \\ odd"]
    sizes = []
    for root, n in ((f"{scratch}/short", 8000), (f"{scratch}/long", 80_000)):
        save(spark, root, "inference_logs", logs(0, n))
        index = keys.RequestIndex(spark, root, root)
        index.refresh()
        sizes.append(sum(map(bytes_of, index.scans(ids))))
        assert {r.id for r in index.stored_among(ids).collect()} == {"0", "1", "2"}
    assert sizes[1] < 1.5 * sizes[0]

    # Appended batches are found at once, before and after they are folded in; a batch does not find its own.
    for batch in range(5):
        append_rows(logs(10**6 + 10 * batch, 10), root, "inference_logs", f"b{batch}", "request_id")
        index.refresh()
        new = [r.request_id for r in logs(10**6, 10 * batch + 10).collect()]
        assert index.stored_among(new).count() == len(new)
        assert index.stored_among(new, except_batch=f"b{batch}").count() == len(new) - 10
    assert len(index._state()[0]) == 2


def test_the_hourly_series_opens_only_recent_days(spark, copied):
    maintenance.cost_estimates(spark, copied, out=copied)
    ingest.append_logs(spark, copied, out=copied)
    cutoff = dt.datetime(2025, 3, 30)
    series = analytics.hourly_timeseries(spark, copied)
    plan = series._jdf.queryExecution().executedPlan().toString()
    assert plan.count("requested_date") >= 2 and "PartitionFilters: []" not in plan
    want = read_table(spark, copied, "inference_logs").where(F.col("requested_at") >= F.lit(cutoff)).count()
    assert series.agg(F.sum("count")).first()[0] == want
