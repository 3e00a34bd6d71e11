"""Streams against their batch counterparts, across micro-batches, restarts and repeats."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from callscope.operators.maintenance import hourly_rollups
from callscope.operators.responses import assemble_responses
from callscope.plans import calls as calls_jobs
from callscope.plans import ingest as ingest_jobs
from callscope.sources.tables import read_table
from callscope.streaming import alerts, events, ingest, responses, rollups
from tests.oracle import rows_of_spark


def stage(spark, source_root: str, table: str, root: str, pieces: int, order: str, first: int | None = None,
          start: int = 1) -> None:
    """Copy ``table`` into ``pieces`` files under ``root`` in ``order``, oldest first (pieces ``start``..``first``)."""
    df = read_table(spark, source_root, table)
    bounds = df.select(F.ntile(pieces).over(_w(order)).alias("_piece"), *df.columns)
    folder = os.path.join(root, f"{table}.parquet")
    for i in range(start, (first or pieces) + 1):
        before = set(glob.glob(os.path.join(folder, "*.parquet")))
        part = bounds.where(F.col("_piece") == i).drop("_piece").coalesce(1)
        part.write.mode("append").parquet(folder)
        # The file source takes files oldest first; stamp each piece in order.
        for path in set(glob.glob(os.path.join(folder, "*.parquet"))) - before:
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _w(order: str):
    from pyspark.sql import Window

    return Window.orderBy(*[F.col(c) for c in order.split(",")])


def link(root: str, source_root: str, *tables: str) -> None:
    for t in tables:
        os.symlink(os.path.join(source_root, f"{t}.parquet"), os.path.join(root, f"{t}.parquet"))


def test_stream_ingest_matches_one_pass_across_a_restart(spark, sf001, scratch):
    root = os.path.join(scratch, "in")
    os.makedirs(root)
    link(root, sf001, "chat_threads", "inference_logs")
    stage(spark, sf001, "log_payloads", root, 4, "arrival_seq", first=2)
    out = os.path.join(scratch, "stream")
    ckpt = os.path.join(out, "_ck")
    ingest.start_stream_ingest(spark, root, out, ckpt, max_files_per_trigger=1).awaitTermination()
    stage(spark, sf001, "log_payloads", root, 4, "arrival_seq", start=3)
    ingest.start_stream_ingest(spark, root, out, ckpt, max_files_per_trigger=1).awaitTermination()
    streamed = spark.read.parquet(f"{out}/receipts").select("arrival_seq", "pos", "request_id", "outcome")
    assert spark.read.parquet(f"{out}/receipts").select("batch_id").distinct().count() == 4

    once = os.path.join(scratch, "once")
    parsed = ingest_jobs._parsed(spark, sf001)
    entries = ingest_jobs.ingest_entries(parsed, envelopes=True, singles=True)
    ingest_jobs.run_ingest(spark, entries, sf001, once, "all")
    expected = spark.read.parquet(f"{once}/receipts").select("arrival_seq", "pos", "request_id", "outcome")
    assert rows_of_spark(streamed) == rows_of_spark(expected)
    stored = spark.read.parquet(f"{out}/inference_logs")
    assert stored.count() == stored.select("request_id").distinct().count()
    assert stored.count() == expected.where("outcome = 'created'").count()


def test_stream_assembly_over_many_files_and_a_restart(spark, sf001, scratch):
    root = os.path.join(scratch, "in")
    os.makedirs(root)
    out = os.path.join(scratch, "stream")
    stage(spark, sf001, "timed_frames", root, 13, "received_at,request_id,seq", first=7)
    responses.stream_assemble_responses(spark, root, out=out, max_files_per_trigger=1)
    stage(spark, sf001, "timed_frames", root, 13, "received_at,request_id,seq", start=8)
    streamed = responses.stream_assemble_responses(spark, root, out=out, max_files_per_trigger=3)

    # Lines up to the first pause of over 300 seconds, found one request at a time.
    lines: dict[str, list] = {}
    for row in read_table(spark, sf001, "timed_frames").distinct().collect():
        lines.setdefault(row.request_id, []).append(row)
    heeded = []
    for rows in lines.values():
        rows.sort(key=lambda r: (r.received_at, r.seq, r.line))
        for before, row in zip([rows[0], *rows], rows):
            if (row.received_at - before.received_at).total_seconds() > 300:
                break
            heeded.append((row.request_id, row.seq, row.line))
    assert len(heeded) < sum(map(len, lines.values()))
    expected = assemble_responses(spark.createDataFrame(heeded, "request_id string, seq int, line string"))
    assert rows_of_spark(streamed) == rows_of_spark(expected)


def test_stream_events_skip_repeats(spark, sf001, scratch):
    root = os.path.join(scratch, "in")
    os.makedirs(root)
    stage(spark, sf001, "llm_calls", root, 2, "requested_at,conversation_id")
    # The same calls delivered again in a later file.
    read_table(spark, sf001, "llm_calls").coalesce(1).write.mode("append").parquet(os.path.join(root, "llm_calls.parquet"))
    got = events.stream_inference_events(spark, root, out=os.path.join(scratch, "out"), max_files_per_trigger=1)
    expected = calls_jobs.inference_events(spark, sf001, out=os.path.join(scratch, "batch")).drop("log_id")
    assert rows_of_spark(got) == rows_of_spark(expected)


def test_stream_rollups_and_alerts(spark, sf001, scratch):
    root = os.path.join(scratch, "in")
    os.makedirs(root)
    stage(spark, sf001, "inference_logs", root, 3, "created_at,id")
    got = rollups.stream_hourly_rollups(spark, root, out=os.path.join(scratch, "r"), max_files_per_trigger=1)
    assert rows_of_spark(got) == rows_of_spark(hourly_rollups(read_table(spark, sf001, "inference_logs")))
    streamed = alerts.error_rate_alerts(spark, root, out=os.path.join(scratch, "a"), max_files_per_trigger=1)
    batch = alerts.counted_windows(read_table(spark, sf001, "inference_logs")).where("alert").select(*alerts.ALERT_COLUMNS)
    assert rows_of_spark(streamed) == rows_of_spark(batch)


def test_restarts_emit_nothing_twice(spark, sf001, scratch):
    root = os.path.join(scratch, "in")
    os.makedirs(root)
    stage(spark, sf001, "llm_calls", root, 2, "requested_at,conversation_id", first=1)
    stage(spark, sf001, "inference_logs", root, 2, "created_at,id", first=1)
    out_e, out_r = os.path.join(scratch, "e"), os.path.join(scratch, "r")
    ck_e, ck_r = os.path.join(out_e, "_ck"), os.path.join(out_r, "_ck")
    events.start_stream_inference_events(spark, root, out_e, ck_e).awaitTermination()
    rollups.start_stream_hourly_rollups(spark, root, out_r, ck_r).awaitTermination()
    first_events = events.read_events(spark, out_e).count()
    # Restart with no new input: nothing new is emitted.
    events.start_stream_inference_events(spark, root, out_e, ck_e).awaitTermination()
    assert events.read_events(spark, out_e).count() == first_events
    # New input after a restart is counted once, on top of what was there.
    stage(spark, sf001, "llm_calls", root, 2, "requested_at,conversation_id", start=2)
    stage(spark, sf001, "inference_logs", root, 2, "created_at,id", start=2)
    events.start_stream_inference_events(spark, root, out_e, ck_e).awaitTermination()
    rollups.start_stream_hourly_rollups(spark, root, out_r, ck_r).awaitTermination()
    expected = calls_jobs.inference_events(spark, sf001, out=os.path.join(scratch, "batch")).drop("log_id")
    assert rows_of_spark(events.read_events(spark, out_e).drop("log_id")) == rows_of_spark(expected)
    latest = rollups.read_latest(spark, f"{out_r}/{rollups.TABLE}", rollups.ROLLUP_SCHEMA)
    assert rows_of_spark(latest) == rows_of_spark(hourly_rollups(read_table(spark, sf001, "inference_logs")))


def test_alerts_in_any_file_order_are_written_once(spark, sf001, scratch):
    root = os.path.join(scratch, "in")
    os.makedirs(root)
    # The newest logs come first.
    logs = read_table(spark, sf001, "inference_logs")
    stage(spark, sf001, "inference_logs", root, 4, "created_at,id")
    for path in glob.glob(os.path.join(root, "inference_logs.parquet", "*.parquet")):
        os.utime(path, (3_400_000_000 - os.path.getmtime(path),) * 2)
    out = os.path.join(scratch, "a")
    batch = alerts.counted_windows(logs).where("alert").select(*alerts.ALERT_COLUMNS)
    assert rows_of_spark(alerts.error_rate_alerts(spark, root, out=out, max_files_per_trigger=1)) == rows_of_spark(batch)
    written = rows_of_spark(alerts.written_alerts(spark, out))
    told = alerts.written_alerts(spark, out).drop("step")
    assert told.count() == told.distinct().count()
    # A restart without new logs writes nothing new.
    alerts.error_rate_alerts(spark, root, out=out, max_files_per_trigger=1)
    assert rows_of_spark(alerts.written_alerts(spark, out)) == written


def test_logs_of_a_conversation_created_while_the_stream_runs(spark, sf001, scratch):
    """The thread table gains a row between two micro-batches; its log is then accepted."""
    root, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.makedirs(root)
    link(root, sf001, "inference_logs")
    threads = read_table(spark, sf001, "chat_threads").limit(1)
    threads.write.parquet(os.path.join(root, "chat_threads.parquet"))
    # Two bodies made up for the test, for a conversation that does not exist yet.
    body = '{"requestId":"%s","conversationId":"7d8f3c52-5a1e-4c1b-9d9a-0b1f0c2d3e4f","provider":"OPENAI","model":"m","status":"SUCCESS","latencyMs":5,"requestedAt":"2025-03-01T00:00:00.000Z","respondedAt":"2025-03-01T00:00:00.005Z","inputPreview":"a","outputPreview":"b"}'
    seen = []
    for i in (1, 2):
        row = spark.sql(f"select {i}L arrival_seq, timestamp'2025-03-01' received_at, '{body % f'0b1f0c2d-5a1e-4c1b-9d9a-7d8f3c52000{i}'}' body")
        row.coalesce(1).write.mode("append").parquet(os.path.join(root, "log_payloads.parquet"))
        receipts = ingest.stream_ingest(spark, root, out=out)
        seen.append({r.arrival_seq: r.outcome for r in receipts.collect()}[i])
        threads.withColumn("id", F.lit("7d8f3c52-5a1e-4c1b-9d9a-0b1f0c2d3e4f")).write.mode("append").parquet(os.path.join(root, "chat_threads.parquet"))
    assert seen[0] != "created" and seen[1] == "created"
