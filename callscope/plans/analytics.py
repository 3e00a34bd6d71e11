"""Dashboard jobs: KPIs, breakdowns, histogram, hourly series and log listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions.numbers import mean_half_up, percent_2dp
from callscope.functions.times import utc_hour
from callscope.operators import analytics as A
from callscope.operators import incidents
from callscope.session import configure, materialize, scratch_path
from callscope.sources.sinks import read_written, write_table
from callscope.sources.tables import read_table

# Reporting instant of the dashboard series unless a caller passes its own.
REPORT_AS_OF = "2025-03-31T00:00:00Z"
SERIES_HOURS = 24


def _logs(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    return read_table(spark, root, "inference_logs", columns)


def overview(spark: SparkSession, root: str) -> DataFrame:
    """The nine all-time dashboard KPIs in one row."""
    configure(spark)
    return A.overview(
        read_table(spark, root, "chat_threads", ["id"]),
        read_table(spark, root, "chat_messages", ["id"]),
        _logs(spark, root, ["status", "latency_ms", "total_tokens", "input_tokens", "output_tokens"]),
    )


def entity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the thread, message and call log tables."""
    configure(spark)
    return A.entity_counts(
        read_table(spark, root, "chat_threads", ["id"]),
        read_table(spark, root, "chat_messages", ["id"]),
        _logs(spark, root, ["id"]),
    )


def avg_success_latency(spark: SparkSession, root: str) -> DataFrame:
    """Rounded mean latency of SUCCESS calls over all time; 0 when there are none."""
    configure(spark)
    return A.avg_success_latency(_logs(spark, root, ["status", "latency_ms"]))


def error_rate(spark: SparkSession, root: str) -> DataFrame:
    """ERROR calls, their percentage of all calls (two decimals, half up) and whether it is above 5."""
    configure(spark)
    return A.error_rate(_logs(spark, root, ["status"]))


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """All-time sums of total, input and output tokens, each summed on its own over every status."""
    configure(spark)
    return A.token_totals(_logs(spark, root, ["total_tokens", "input_tokens", "output_tokens"]))


def provider_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Calls and rounded mean latency (every status) per provider, ranked busiest first."""
    configure(spark)
    return A.provider_breakdown(_logs(spark, root, ["provider", "latency_ms"]))


def provider_share(spark: SparkSession, root: str) -> DataFrame:
    """Each provider's whole-number percentage of all calls, as the dashboard pie shows it."""
    configure(spark)
    return A.provider_share(_logs(spark, root, ["provider"]))


def latency_histogram(spark: SparkSession, root: str) -> DataFrame:
    """SUCCESS calls with a latency counted in the five fixed latency buckets."""
    configure(spark)
    return A.latency_histogram(_logs(spark, root, ["status", "latency_ms"]))


def hourly_timeseries(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF, hours: int = SERIES_HOURS) -> DataFrame:
    """Per UTC hour since ``as_of - hours``: calls, rounded mean SUCCESS latency and errors."""
    configure(spark)
    recent = read_table(spark, root, "inference_logs", ["requested_at", "status", "latency_ms"], requested=(A.series_cutoff(as_of, hours), None))
    return A.hourly_timeseries(recent, as_of, hours)


def recent_logs(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` most recent calls with their main fields, rank 1 the newest."""
    configure(spark)
    return A.recent_logs(_logs(spark, root, A.RECENT_COLUMNS), n)


def page_info(spark: SparkSession, root: str, page: int = 1, limit: int = 50) -> DataFrame:
    """Paging figures of the log listing: total rows, page, limit (at most 100) and page count."""
    configure(spark)
    return A.page_info(_logs(spark, root, ["id"]), page, limit)


def logs_page(spark: SparkSession, root: str, page: int = 2, limit: int = 50) -> DataFrame:
    """One offset page of full logs, newest first, with their conversation's title and status."""
    configure(spark)
    return A.logs_page(
        _logs(spark, root, A.PAGE_COLUMNS),
        read_table(spark, root, "chat_threads", ["id", "title", "status"]),
        page,
        limit,
    )


def logs_with_conversation(spark: SparkSession, root: str) -> DataFrame:
    """Every log with its conversation's title and status (NULL when the conversation is missing)."""
    configure(spark)
    return A.logs_with_conversation(
        _logs(spark, root, ["id", "conversation_id", "status"]),
        read_table(spark, root, "chat_threads", ["id", "title", "status"]),
    )


def dashboard_cube(logs: DataFrame, cutoff) -> DataFrame:
    """One small pre-aggregate from which the overview, breakdown, histogram and series all derive.

    Grouped by provider, UTC hour, whether the call is inside the series
    window, status class and latency bucket, its size depends on the time span
    and the number of providers, not on the number of calls.
    """
    status_class = (
        F.when(F.col("status") == "SUCCESS", F.lit("S")).when(F.col("status") == "ERROR", F.lit("E")).otherwise(F.lit("O"))
    )
    _, place = A.latency_bucket(F.col("latency_ms"))
    ok_bucket = F.when((F.col("status") == "SUCCESS") & F.col("latency_ms").isNotNull(), place)
    return logs.groupBy(
        F.col("provider"),
        utc_hour(F.col("requested_at")).alias("hour"),
        (F.col("requested_at") >= F.lit(cutoff)).alias("in_series"),
        status_class.alias("cls"),
        ok_bucket.alias("ord"),
    ).agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum(F.col("latency_ms").cast("long")).alias("lat_sum"),
        F.count("latency_ms").alias("lat_n"),
        F.sum("total_tokens").alias("tot"),
        F.sum("input_tokens").alias("inp"),
        F.sum("output_tokens").alias("outp"),
    )


def dashboard_refresh(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    as_of: str = REPORT_AS_OF,
    hours: int = SERIES_HOURS,
    recent_n: int = 20,
) -> DataFrame:
    """Refresh every dashboard result from one read of the tables.

    The logs are scanned once into ``dashboard_cube`` (checkpointed, so the
    four derived results share it) and once more by the per-task top-k of
    the recent calls.  The provider breakdown, latency histogram, recent calls
    and hourly series are written under ``out``; the overview row is returned.
    """
    configure(spark)
    out = out or scratch_path(spark, "dashboard")
    threads = read_table(spark, root, "chat_threads", ["id"])
    messages = read_table(spark, root, "chat_messages", ["id"])
    logs = read_table(
        spark, root, "inference_logs",
        ["id", "provider", "model", "status", "latency_ms", "input_tokens", "output_tokens", "total_tokens",
         "requested_at", "error_code"],
    )
    cube = materialize(dashboard_cube(logs, A.series_cutoff(as_of, hours)))

    def sum0(c: str):
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    kpis = cube.agg(
        sum0("calls").alias("total_inference_calls"),
        F.sum(F.when(F.col("cls") == "S", F.col("lat_sum"))).alias("_s"),
        F.sum(F.when(F.col("cls") == "S", F.col("lat_n"))).alias("_n"),
        F.coalesce(F.sum(F.when(F.col("cls") == "E", F.col("calls"))), F.lit(0)).cast("long").alias("error_count"),
        sum0("tot").alias("total_tokens_used"),
        sum0("inp").alias("total_input_tokens"),
        sum0("outp").alias("total_output_tokens"),
    ).select(
        "*",
        F.coalesce(mean_half_up(F.col("_s"), F.col("_n")), F.lit(0)).alias("avg_latency_ms"),
        percent_2dp(F.col("error_count"), F.col("total_inference_calls")).alias("error_rate"),
    )
    result = (
        threads.agg(F.count(F.lit(1)).alias("total_conversations"))
        .crossJoin(messages.agg(F.count(F.lit(1)).alias("total_messages")))
        .crossJoin(kpis)
        .select(*A.OVERVIEW_COLUMNS)
    )

    breakdown = A.rank_breakdown(
        cube.groupBy("provider").agg(
            F.sum("calls").alias("count"), F.sum("lat_sum").alias("s"), F.sum("lat_n").alias("n")
        )
    )
    labels = F.create_map(*[x for i, (name, _) in enumerate(A.LATENCY_BUCKETS, start=1) for x in (F.lit(i), F.lit(name))])
    histogram = (
        cube.where(F.col("ord").isNotNull())
        .groupBy("ord")
        .agg(F.sum("calls").alias("count"))
        .select(labels[F.col("ord")].alias("bucket"), "count", F.col("ord").cast("int").alias("ord"))
    )
    series = (
        cube.where("in_series")
        .groupBy("hour")
        .agg(
            F.sum("calls").alias("count"),
            F.sum(F.when(F.col("cls") == "S", F.col("lat_sum"))).alias("s"),
            F.sum(F.when(F.col("cls") == "S", F.col("lat_n"))).alias("n"),
            F.coalesce(F.sum(F.when(F.col("cls") == "E", F.col("calls"))), F.lit(0)).cast("long").alias("error_count"),
        )
        .select("hour", "count", mean_half_up(F.col("s"), F.col("n")).alias("avg_latency_ms"), "error_count")
    )
    write_table(breakdown, f"{out}/provider_breakdown")
    write_table(histogram, f"{out}/latency_histogram")
    write_table(A.recent_logs(logs, recent_n), f"{out}/recent_logs")
    write_table(series, f"{out}/hourly_timeseries")
    write_table(result, f"{out}/overview")
    return read_written(spark, f"{out}/overview", result)


def conversation_latency_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per conversation: calls, errors, rounded mean successful latency and total tokens."""
    configure(spark)
    return A.conversation_latency_profile(
        read_table(spark, root, "chat_threads", ["id"]),
        _logs(spark, root, ["conversation_id", "status", "latency_ms", "total_tokens"]),
    )


def slow_call_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Calls slower than the 99th percentile of their provider and model over the same day."""
    configure(spark)
    return A.slow_call_outliers(read_table(spark, root, "inference_logs", ["id", "provider", "model", "requested_at", "latency_ms"]))


def peak_parallel_calls(spark: SparkSession, root: str) -> DataFrame:
    """The most calls that each provider served at one moment of each day."""
    configure(spark)
    return A.peak_parallel_calls(read_table(spark, root, "inference_logs", ["provider", "requested_at", "responded_at"]))


def provider_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Times when a provider failed more often than it usually does, with the calls and conversations hit."""
    configure(spark)
    return incidents.provider_incidents(_logs(spark, root, ["provider", "requested_at", "id", "conversation_id", "status"]))
