"""Maintenance jobs against reference SQL, plus their written tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from callscope.plans import maintenance as P
from callscope.plans import maintenance_sql as SQL
from callscope.plans.ingest import ingest_batches
from callscope.sources.sinks import read_latest, write_version
from callscope.sources.tables import read_table, table_path
from tests.oracle import assert_same, rows_of_spark

CASES = [
    ("cost_estimates", P.cost_estimates, SQL.COST_ESTIMATES_SQL),
    ("archive_old_logs", P.archive_old_logs, SQL.ARCHIVE_OLD_LOGS_SQL),
    ("orphan_audit", P.orphan_audit, SQL.ORPHAN_AUDIT_SQL),
    ("hourly_rollups", P.hourly_rollups, SQL.HOURLY_ROLLUPS_SQL),
    ("daily_model_usage", P.daily_model_usage, SQL.DAILY_MODEL_USAGE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, job, sql, root_name):
    root = request.getfixturevalue(root_name)
    assert_same(job(spark, root), root, sql)


def test_archive_and_live_cover_the_input(spark, sf001, scratch):
    archived = P.archive_old_logs(spark, sf001, out=scratch)
    live = spark.read.parquet(f"{scratch}/inference_logs/version=0")
    source = read_table(spark, sf001, "inference_logs", ["id"])
    assert archived.count() + live.count() == source.count()
    assert archived.select("id").intersect(live.select("id")).count() == 0
    assert archived.select("id").union(live.select("id")).exceptAll(source).count() == 0


def test_incremental_rollups_equal_a_full_rebuild(spark, sf001, scratch):
    logs = read_table(spark, sf001, "inference_logs")
    cut = "2025-03-20"
    older = logs.where(F.col("created_at") < F.lit(cut))
    newer = logs.where(F.col("created_at") >= F.lit(cut))
    table = f"{scratch}/rollups"
    P.refresh_hourly_rollups(spark, older, table)
    path = P.refresh_hourly_rollups(spark, logs, table, new_logs=newer)
    assert path.endswith("version=1")
    assert_same(spark.read.parquet(path), sf001, SQL.HOURLY_ROLLUPS_SQL)


def test_later_rollup_runs_recompute_only_touched_hours(spark, sf001, scratch, monkeypatch):
    logs = read_table(spark, sf001, "inference_logs")
    cut = logs.selectExpr("percentile_disc(0.95) within group (order by unix_micros(created_at))").first()[0]
    path, computed, whole = table_path(scratch, "inference_logs"), [], P.M.hourly_rollups
    monkeypatch.setattr(P.M, "hourly_rollups", lambda rows: computed.append(rows.count()) or whole(rows))
    logs.where(F.unix_micros("created_at") <= cut).write.parquet(path)
    P.hourly_rollups(spark, scratch, out=scratch)
    logs.where(F.unix_micros("created_at") > cut).write.mode("append").parquet(path)
    assert_same(P.hourly_rollups(spark, scratch, out=scratch), sf001, SQL.HOURLY_ROLLUPS_SQL)
    assert computed[1] < computed[0] / 2


def test_later_rollup_runs_count_logs_of_older_bodies(spark, sf001, scratch):
    """Bodies received long ago bring logs whose created_at lies before that of the newest stored log."""
    for name in ("inference_logs", "log_payloads", "chat_threads"):
        os.symlink(table_path(sf001, name), table_path(scratch, name))
    before = P.hourly_rollups(spark, scratch, out=scratch).agg(F.sum("calls")).first()[0]
    ingest_batches(spark, scratch, out=scratch).count()
    logs = read_table(spark, scratch, "inference_logs")
    found = P.hourly_rollups(spark, scratch, out=scratch)
    assert before < logs.count() == found.agg(F.sum("calls")).first()[0]
    assert rows_of_spark(found) == rows_of_spark(P.M.hourly_rollups(logs))


def test_later_rollup_runs_follow_removed_and_untimed_logs(spark, sf001, scratch):
    logs, table = read_table(spark, sf001, "inference_logs"), f"{scratch}/inference_logs"
    write_version(logs, table)
    P.hourly_rollups(spark, scratch, out=scratch)
    untimed = logs.limit(3).withColumn("requested_at", F.lit(None).cast("timestamp"))
    for changed in (logs.where("requested_at >= '2025-05-01 00:30:00'").union(untimed), logs.limit(0), logs.union(untimed.limit(1))):
        write_version(changed, table)
        want = P.M.hourly_rollups(read_table(spark, scratch, "inference_logs"))
        assert rows_of_spark(P.hourly_rollups(spark, scratch, out=scratch)) == rows_of_spark(want)


def test_archive_runs_add_up(spark, sf001, scratch):
    early = P.archive_old_logs(spark, sf001, out=scratch, as_of="2025-05-20T00:00:00Z").count()
    again = P.archive_old_logs(spark, sf001, out=scratch, as_of="2025-05-20T00:00:00Z").count()
    later = P.archive_old_logs(spark, sf001, out=scratch, as_of="2025-06-10T00:00:00Z")
    assert 0 < early == again < later.count() == later.select("id").distinct().count()


def test_an_unfinished_version_changes_nothing(spark, scratch):
    table = f"{scratch}/t"
    write_version(spark.range(3), table)
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/version=1")
    assert read_latest(spark, table).count() == 3
    assert write_version(spark.range(4), table).endswith("version=2")
    assert read_latest(spark, table).count() == 4


def test_costs_read_back_with_the_declared_schema(spark, sf001, scratch):
    P.cost_estimates(spark, sf001, out=scratch)
    schema = read_table(spark, sf001, "inference_logs").schema
    assert spark.read.schema(schema).parquet(f"{scratch}/inference_logs/version=0").where("cost_usd_micro > 0").count() > 0
