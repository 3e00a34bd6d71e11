"""Maintenance jobs: cost fill, archiving, integrity audit and hourly rollups."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions.times import utc_date, utc_hour
from callscope.operators import maintenance as M
from callscope.operators import percentiles
from callscope.operators.joins import bounded_broadcast
from callscope.session import configure, materialize, scratch_path
from callscope.sources.sinks import append_batch, plus_columns, read_latest, read_written, versions, write_version
from callscope.sources.tables import read_table

ARCHIVE_AS_OF = "2025-05-01T00:00:00Z"
ROLLUP_SCHEMA = (
    "hour timestamp, calls bigint, success_calls bigint, success_latency_sum bigint, success_latency_n bigint, "
    "error_calls bigint, input_tokens bigint, output_tokens bigint, total_tokens bigint"
)
SUMMARY_SCHEMA = "hour timestamp, provider string, latency_ms int, calls bigint"
ARCHIVE_DAYS = 90


def cost_estimates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fill every log's cost from the price list and write the new log table version."""
    configure(spark)
    out = out or scratch_path(spark, "cost_estimates")
    logs = M.with_costs(read_table(spark, root, "inference_logs"), read_table(spark, root, "model_prices"))
    dated = logs.withColumn("requested_date", utc_date(F.col("requested_at")))
    path = write_version(dated, f"{out}/inference_logs", ["requested_date"])
    return read_written(spark, path, dated).select("id", "provider", "model", F.col("cost_usd_micro").cast("long"))


def archive_old_logs(
    spark: SparkSession, root: str, out: str | None = None, as_of: str = ARCHIVE_AS_OF, days: int = ARCHIVE_DAYS
) -> DataFrame:
    """Move logs requested before ``as_of - days`` to an archive partitioned by request date.

    The archive and the new live table version are written from the same
    input snapshot, so together they hold every input row exactly once.  Each
    run adds the rows that the archive lacks; what earlier runs archived stays.
    """
    configure(spark)
    out = out or scratch_path(spark, "archive_old_logs")
    archived, live = M.split_for_archive(read_table(spark, root, "inference_logs"), as_of, days)
    archive, like = f"{out}/inference_logs_archive", plus_columns(archived, batch_id="string")
    new = archived.join(read_written(spark, archive, like).select("id"), "id", "left_anti").select(*archived.columns)
    append_batch(new, archive, uuid.uuid4().hex, ["requested_date"])
    write_version(live.withColumn("requested_date", utc_date(F.col("requested_at"))), f"{out}/inference_logs",
                  ["requested_date"])
    return read_written(spark, archive, like).select("id", "requested_date")


def orphan_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per table that names conversations: rows, rows whose conversation is missing, and distinct missing ids."""
    configure(spark)
    tables = {
        name: read_table(spark, root, name, ["conversation_id"])
        for name in ("chat_messages", "inference_logs", "chat_turns", "llm_calls")
    }
    return M.orphan_audit(read_table(spark, root, "chat_threads", ["id"]), tables)


def refresh_hourly(
    spark: SparkSession, logs: DataFrame, table: str, new_logs: DataFrame | None, summarise: Callable[[DataFrame], DataFrame], schema: str
) -> str:
    """Bring a table of hourly rows, made of logs by ``summarise``, up to date and return the new version's path.

    With no earlier version every hour is computed.  Otherwise only the hours
    that ``new_logs`` touch are recomputed from ``logs`` (the table as it
    stands now) and merged into the previous version.
    """
    if not versions(spark, table) or new_logs is None:
        return write_version(summarise(logs), table)
    existing = read_latest(spark, table, schema)
    at = F.col("requested_at")
    touched = materialize(new_logs.select(utc_hour(at).alias("hour")).distinct())
    first, last = touched.agg(F.min(F.unix_seconds("hour")), F.max(F.unix_seconds("hour"))).first()
    # Literal bounds reach the scan, so files and row groups of other times are not read.
    near = at.isNull()
    if first is not None:
        near |= (at >= F.timestamp_seconds(F.lit(first).cast("long"))) & (at < F.timestamp_seconds(F.lit(last).cast("long") + 3600))
    hours = bounded_broadcast(touched)
    scoped = logs.where(near).join(hours, utc_hour(at).eqNullSafe(F.col("hour")), "left_semi")
    return write_version(M.replace_hours(existing, summarise(scoped), hours), table)


def refresh_hourly_rollups(spark: SparkSession, logs: DataFrame, table: str, new_logs: DataFrame | None = None) -> str:
    """Bring the rollup table at ``table`` up to date with ``logs``, of which ``new_logs`` came since."""
    return refresh_hourly(spark, logs, table, new_logs, M.hourly_rollups, ROLLUP_SCHEMA)


def _keep_hourly(spark: SparkSession, root: str, table: str, columns: list[str], refresh: Callable[..., str]) -> str:
    """``refresh`` the hourly table at ``table`` with the call log table and return its new version's path.

    Each run notes which files held logs of which hours, so the next one recomputes only the hours of
    files that have come, changed or gone since, however old their logs are.
    """
    logs = read_table(spark, root, "inference_logs", [*columns, "_metadata"])
    file = [F.col(f"_metadata.{name}") for name in ("file_path", "file_size", "file_modification_time")]
    held = materialize(logs.select(*file, utc_hour(F.col("requested_at")).alias("requested_at")).distinct())
    noted = read_latest(spark, f"{table}_files")
    # What only one of the two lists holds has come or gone.
    changed = None if noted is None else held.union(noted).groupBy(*held.columns).count().where("count = 1")
    path = refresh(spark, logs, table, changed)
    write_version(held, f"{table}_files")
    return path


def hourly_rollups(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bring the hourly rollup table under ``out`` up to date with the call log table and return it."""
    configure(spark)
    table = f"{out or scratch_path(spark, 'hourly_rollups')}/hourly_rollups"
    columns = ["requested_at", "status", "latency_ms", "input_tokens", "output_tokens", "total_tokens"]
    return read_written(spark, _keep_hourly(spark, root, table, columns, refresh_hourly_rollups), ROLLUP_SCHEMA)


def latency_percentiles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Latency percentiles per provider and hour, day and month, from summaries kept under ``out``."""
    configure(spark)
    table = f"{out or scratch_path(spark, 'latency_percentiles')}/latency_summaries"

    def refresh(spark: SparkSession, logs: DataFrame, table: str, changed: DataFrame | None) -> str:
        return refresh_hourly(spark, logs, table, changed, percentiles.latency_summaries, SUMMARY_SCHEMA)

    path = _keep_hourly(spark, root, table, ["requested_at", "provider", "status", "latency_ms"], refresh)
    return percentiles.latency_percentiles(read_written(spark, path, SUMMARY_SCHEMA))


def daily_model_usage(spark: SparkSession, root: str) -> DataFrame:
    """Daily calls, errors, tokens and priced cost per provider and model."""
    configure(spark)
    logs = read_table(spark, root, "inference_logs", ["requested_at", "provider", "model", "status", "input_tokens",
                                                      "output_tokens", "total_tokens"])
    return M.daily_model_usage(logs, read_table(spark, root, "model_prices"))
