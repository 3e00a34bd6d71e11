"""Dashboard metrics over the call log table.

Every metric is a declarative aggregate: Spark computes partial aggregates
map-side and shuffles only one small row per group and task, so a hot
conversation or provider never lands whole in one task.  Averages and rates are
rounded half up on exact integer arithmetic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.numbers import div_half_up, mean_half_up, percent_2dp
from callscope.functions.times import utc_date, utc_hour
from callscope.session import materialize

ERROR_RATE_THRESHOLD = 5.0

# Latency buckets of the dashboard histogram: (label, lower bound inclusive), in display order.
LATENCY_BUCKETS = (("<500ms", None), ("500ms-1s", 500), ("1s-2s", 1000), ("2s-5s", 2000), (">5s", 5000))

MAX_PAGE_SIZE = 100


def _success(c: Column | None = None) -> Column:
    cond = F.col("status") == F.lit("SUCCESS")
    return cond if c is None else F.when(cond, c)


def _sum0(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def log_kpi_aggregates() -> list[Column]:
    """The log-side KPIs as one list of aggregates, so one scan computes all of them."""
    return [
        F.count(F.lit(1)).alias("total_inference_calls"),
        F.sum(_success(F.col("latency_ms").cast("long"))).alias("_lat_sum"),
        F.count(_success(F.col("latency_ms"))).alias("_lat_n"),
        F.count_if(F.col("status") == F.lit("ERROR")).alias("error_count"),
        _sum0(F.col("total_tokens")).alias("total_tokens_used"),
        _sum0(F.col("input_tokens")).alias("total_input_tokens"),
        _sum0(F.col("output_tokens")).alias("total_output_tokens"),
    ]


def _finish_kpis(agg: DataFrame) -> DataFrame:
    return agg.select(
        "*",
        F.coalesce(mean_half_up(F.col("_lat_sum"), F.col("_lat_n")), F.lit(0)).alias("avg_latency_ms"),
        percent_2dp(F.col("error_count"), F.col("total_inference_calls")).alias("error_rate"),
    )


def entity_counts(threads: DataFrame, messages: DataFrame, logs: DataFrame) -> DataFrame:
    """Row counts of the three stored tables, in one row."""
    c = threads.agg(F.count(F.lit(1)).alias("total_conversations"))
    m = messages.agg(F.count(F.lit(1)).alias("total_messages"))
    g = logs.agg(F.count(F.lit(1)).alias("total_inference_calls"))
    return c.crossJoin(m).crossJoin(g)


def avg_success_latency(logs: DataFrame) -> DataFrame:
    """Mean latency of SUCCESS calls with a latency, rounded half up; 0 when there is none."""
    agg = logs.agg(
        F.sum(_success(F.col("latency_ms").cast("long"))).alias("s"),
        F.count(_success(F.col("latency_ms"))).alias("n"),
    )
    return agg.select(F.coalesce(mean_half_up(F.col("s"), F.col("n")), F.lit(0)).alias("avg_latency_ms"))


def error_rate(logs: DataFrame, threshold: float = ERROR_RATE_THRESHOLD) -> DataFrame:
    """ERROR count, its percentage of all calls and whether it is above ``threshold``."""
    agg = logs.agg(
        F.count(F.lit(1)).alias("total_calls"),
        F.count_if(F.col("status") == F.lit("ERROR")).alias("error_count"),
    )
    rate = percent_2dp(F.col("error_count"), F.col("total_calls"))
    return agg.select(
        "total_calls", "error_count", rate.alias("error_rate"), (rate > F.lit(float(threshold))).alias("above_threshold")
    )


def token_totals(logs: DataFrame) -> DataFrame:
    """Sums of total, input and output tokens over every status, each on its own."""
    return logs.agg(
        _sum0(F.col("total_tokens")).alias("total_tokens_used"),
        _sum0(F.col("input_tokens")).alias("total_input_tokens"),
        _sum0(F.col("output_tokens")).alias("total_output_tokens"),
    )


OVERVIEW_COLUMNS = [
    "total_conversations", "total_messages", "total_inference_calls", "avg_latency_ms", "error_count",
    "error_rate", "total_tokens_used", "total_input_tokens", "total_output_tokens",
]


def overview(threads: DataFrame, messages: DataFrame, logs: DataFrame) -> DataFrame:
    """The nine all-time KPIs in one row; one scan of the logs computes all log-side values."""
    kpis = _finish_kpis(logs.agg(*log_kpi_aggregates()))
    c = threads.agg(F.count(F.lit(1)).alias("total_conversations"))
    m = messages.agg(F.count(F.lit(1)).alias("total_messages"))
    return c.crossJoin(m).crossJoin(kpis).select(*OVERVIEW_COLUMNS)


def provider_breakdown(logs: DataFrame) -> DataFrame:
    """Calls and rounded mean latency (all statuses) per provider, busiest first."""
    agg = logs.groupBy("provider").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum(F.col("latency_ms").cast("long")).alias("s"),
        F.count("latency_ms").alias("n"),
    )
    return rank_breakdown(agg)


def rank_breakdown(agg: DataFrame) -> DataFrame:
    """Finish per-provider sums into the breakdown; there is one row per provider value."""
    w = Window.orderBy(F.col("count").desc(), F.col("provider").asc())
    return agg.select(
        "provider",
        "count",
        F.coalesce(mean_half_up(F.col("s"), F.col("n")), F.lit(0)).alias("avg_latency_ms"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def provider_share(logs: DataFrame) -> DataFrame:
    """Each provider's whole-number percentage of all calls (half up); no rows for an empty table."""
    counts = logs.groupBy("provider").agg(F.count(F.lit(1)).alias("count"))
    total = logs.agg(F.count(F.lit(1)).alias("_total"))
    return counts.crossJoin(total).select(
        "provider", "count", div_half_up(F.col("count") * F.lit(100), F.col("_total")).cast("int").alias("percent")
    )


def latency_bucket(latency: Column) -> tuple[Column, Column]:
    """(label, place 1..5) of the histogram bucket holding ``latency``."""
    label = None
    place = None
    for i, (name, low) in reversed(list(enumerate(LATENCY_BUCKETS, start=1))):
        if low is None:
            label = label.otherwise(F.lit(name)) if label is not None else F.lit(name)
            place = place.otherwise(F.lit(i)) if place is not None else F.lit(i)
        elif label is None:
            label = F.when(latency >= low, F.lit(name))
            place = F.when(latency >= low, F.lit(i))
        else:
            label = label.when(latency >= low, F.lit(name))
            place = place.when(latency >= low, F.lit(i))
    return label, place


def latency_histogram(logs: DataFrame) -> DataFrame:
    """Counts of SUCCESS calls with a latency in the five fixed buckets; empty buckets left out."""
    label, place = latency_bucket(F.col("latency_ms"))
    ok = logs.where(_success() & F.col("latency_ms").isNotNull())
    return (
        ok.select(label.alias("bucket"), place.cast("int").alias("ord"))
        .groupBy("bucket", "ord")
        .agg(F.count(F.lit(1)).alias("count"))
        .select("bucket", "count", "ord")
    )


def _as_timestamp(value: str | dt.datetime) -> dt.datetime:
    if isinstance(value, dt.datetime):
        ts = value
    else:
        ts = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return ts


def series_cutoff(as_of: str | dt.datetime, hours: int) -> dt.datetime:
    if hours < 1:
        raise ValueError("hours must be at least 1")
    return _as_timestamp(as_of) - dt.timedelta(hours=hours)


def hourly_timeseries(logs: DataFrame, as_of: str | dt.datetime, hours: int = 24) -> DataFrame:
    """Per UTC hour since ``as_of - hours`` (inclusive, no upper bound): calls, mean SUCCESS latency, errors.

    The cutoff is a literal, so the filter reaches the Parquet scan.  Hours
    without calls are not filled in; an hour without SUCCESS latencies has a
    NULL mean.
    """
    cutoff = series_cutoff(as_of, hours)
    recent = logs.where(F.col("requested_at") >= F.lit(cutoff))
    agg = recent.groupBy(utc_hour(F.col("requested_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("count"),
        F.sum(_success(F.col("latency_ms").cast("long"))).alias("s"),
        F.count(_success(F.col("latency_ms"))).alias("n"),
        F.count_if(F.col("status") == F.lit("ERROR")).alias("error_count"),
    )
    return agg.select("hour", "count", mean_half_up(F.col("s"), F.col("n")).alias("avg_latency_ms"), "error_count")


RECENT_COLUMNS = [
    "id", "provider", "model", "status", "latency_ms", "input_tokens", "output_tokens", "requested_at", "error_code",
]


def _newest_first() -> list[Column]:
    return [F.col("requested_at").desc(), F.col("id").asc()]


def recent_logs(logs: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest calls (ties by id), rank 1 the newest.

    ``orderBy().limit()`` plans as a per-task top-k, so only ``n`` rows per
    task are shuffled.
    """
    top = logs.select(*RECENT_COLUMNS).orderBy(*_newest_first()).limit(n)
    w = Window.orderBy(*_newest_first())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *RECENT_COLUMNS)


def _check_paging(page: int, limit: int) -> tuple[int, int]:
    if page < 1 or limit < 1:
        raise ValueError("page and limit must be at least 1")
    return page, min(limit, MAX_PAGE_SIZE)


def page_info(logs: DataFrame, page: int = 1, limit: int = 50) -> DataFrame:
    """Total rows, page, limit (at most 100) and page count of the log listing."""
    page, limit = _check_paging(page, limit)
    total = logs.agg(F.count(F.lit(1)).alias("total"))
    return total.select(
        "total",
        F.lit(page).cast("int").alias("page"),
        F.lit(limit).cast("int").alias("limit"),
        ((F.col("total") + F.lit(limit - 1)) / F.lit(limit)).cast("long").alias("pages"),
    )


PAGE_COLUMNS = [
    "id", "conversation_id", "request_id", "provider", "model", "status", "latency_ms", "total_tokens",
    "requested_at", "error_message",
]


# Pages that begin further down are found by counts per hour first.
DEEP_OFFSET = 10_000


def _hours_of_page(logs: DataFrame, offset: int, limit: int) -> tuple[DataFrame, int]:
    """The logs of the hours that a page touches, and the page's offset among them."""
    hours = logs.groupBy(utc_hour(F.col("requested_at")).alias("hour")).agg(F.count("*").alias("n"))
    upto = hours.withColumn("upto", F.sum("n").over(Window.orderBy(F.desc("hour"))))
    touched = upto.where((F.col("upto") > offset) & (F.col("upto") - F.col("n") < offset + limit))
    begin, last, before = touched.agg(
        F.min(F.unix_seconds("hour")), F.max(F.unix_seconds("hour")), F.min(F.col("upto") - F.col("n"))).first()
    if begin is None:
        return logs.where(F.lit(False)), 0
    at = F.col("requested_at")
    return logs.where((at >= F.timestamp_seconds(F.lit(begin))) & (at < F.timestamp_seconds(F.lit(last + 3600)))), offset - before


def logs_page(logs: DataFrame, threads: DataFrame, page: int = 1, limit: int = 50) -> DataFrame:
    """One offset page of logs, newest first, with the conversation's title and status.

    Only ``page * limit`` rows survive the per-task top-k, and on a deep page
    only logs of the hours that it touches are ranked; the page is
    checkpointed once so the log table is scanned once.  The page's
    conversation ids (at most ``limit``, a bound set by the paging
    parameters) are broadcast to pick the matching threads out of the thread
    table without shuffling it; those few threads are then joined to the page.
    """
    page, limit = _check_paging(page, limit)
    offset = (page - 1) * limit
    if offset > DEEP_OFFSET:
        logs, offset = _hours_of_page(logs, offset, limit)
    top = logs.select(*PAGE_COLUMNS).orderBy(*_newest_first()).limit(offset + limit)
    ranked = materialize(
        top.select(F.row_number().over(Window.orderBy(*_newest_first())).alias("_pos"), *PAGE_COLUMNS).where(
            F.col("_pos") > offset
        )
    )
    conv = threads.select(F.col("id").alias("_tid"), F.col("title").alias("conversation_title"),
                          F.col("status").alias("conversation_status"))
    keys = F.broadcast(ranked.select(F.col("conversation_id").alias("_cid")))
    wanted = conv.join(keys, F.col("_tid") == F.col("_cid"), "left_semi")
    joined = ranked.join(F.broadcast(wanted), F.col("conversation_id") == F.col("_tid"), "left")
    return joined.select(
        (F.col("_pos") - F.lit(offset)).cast("int").alias("rank"), *PAGE_COLUMNS, "conversation_title",
        "conversation_status",
    )


def logs_with_conversation(logs: DataFrame, threads: DataFrame) -> DataFrame:
    """Every log with its conversation's title and status (NULL when the conversation is missing).

    A many-to-one left join; AQE picks broadcast or sort-merge from the
    runtime size of the thread table and splits a hot conversation's
    partition when it is skewed.
    """
    conv = threads.select(F.col("id").alias("_tid"), F.col("title").alias("conversation_title"),
                          F.col("status").alias("conversation_status"))
    return logs.select("id", "conversation_id", "status").join(
        conv, F.col("conversation_id") == F.col("_tid"), "left"
    ).select("id", "conversation_id", "status", "conversation_title", "conversation_status")


def conversation_latency_profile(threads: DataFrame, logs: DataFrame) -> DataFrame:
    """Per conversation: calls, ERROR calls, rounded mean SUCCESS latency (NULL without one) and total tokens.

    Logs are aggregated per conversation id first (partial aggregates, so a
    hot conversation is one small row per task), then joined to the thread
    table; conversations without calls keep a row of zeros.
    """
    per = logs.groupBy("conversation_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("status") == F.lit("ERROR")).alias("error_calls"),
        F.sum(_success(F.col("latency_ms").cast("long"))).alias("_s"),
        F.count(_success(F.col("latency_ms"))).alias("_n"),
        F.sum("total_tokens").alias("_tokens"),
    )
    ids = threads.select(F.col("id").alias("conversation_id"))
    return ids.join(per, "conversation_id", "left").select(
        "conversation_id",
        F.coalesce(F.col("calls"), F.lit(0)).cast("long").alias("calls"),
        F.coalesce(F.col("error_calls"), F.lit(0)).cast("long").alias("error_calls"),
        mean_half_up(F.col("_s"), F.col("_n")).alias("avg_success_latency_ms"),
        F.coalesce(F.col("_tokens"), F.lit(0)).cast("long").alias("total_tokens"),
    )


def slow_call_outliers(logs: DataFrame, percent: int = 99) -> DataFrame:
    """Calls slower than the ``percent``th percentile of their provider and model over the same UTC day.

    The percentile is the smallest latency that at least that share of the group's calls does not exceed.
    """
    group = ["provider", "model", "day"]
    timed = logs.where("latency_ms is not null").select("id", "provider", "model", utc_date(F.col("requested_at")).alias("day"), "latency_ms")
    # Equal latencies are counted first, so a crowded group is a short list of latencies.
    counts = timed.groupBy(*group, "latency_ms").agg(F.count("*").alias("n"))
    upto = Window.partitionBy(*group).orderBy("latency_ms")
    ranked = counts.select(*group, "latency_ms", F.sum("n").over(upto).alias("upto"), F.sum("n").over(Window.partitionBy(*group)).alias("all"))
    limits = ranked.where(F.col("upto") * 100 >= F.col("all") * percent).groupBy(*group).agg(F.min("latency_ms").alias(f"p{percent}_ms"))
    return timed.join(limits, group).where(F.col("latency_ms") > F.col(f"p{percent}_ms")).select("id", *group, "latency_ms", f"p{percent}_ms")


def peak_parallel_calls(logs: DataFrame) -> DataFrame:
    """Per provider and UTC day the most calls in flight at one moment, and the first such moment.

    A call is in flight from its request up to, not including, its response; one that runs past
    midnight counts on each day.
    """
    day_us = 86_400_000_000
    calls = logs.where("responded_at > requested_at").select(
        "provider", F.unix_micros("requested_at").alias("begin"), F.unix_micros("responded_at").alias("end"))
    days = calls.withColumn("day", F.explode(F.sequence(F.floor(F.col("begin") / day_us), F.floor((F.col("end") - 1) / day_us))))
    begin, end = F.greatest("begin", F.col("day") * day_us), F.least("end", (F.col("day") + 1) * day_us)
    moments = days.select("provider", "day", F.explode(F.array(
        F.struct(begin.alias("at"), F.lit(1).alias("change")), F.struct(end.alias("at"), F.lit(-1).alias("change")))).alias("m"))
    # One row per moment first: what a busy provider's day puts in order is moments, not calls.
    changes = moments.groupBy("provider", "day", "m.at").agg(F.sum("m.change").alias("change"))
    running = changes.withColumn("calls", F.sum("change").over(Window.partitionBy("provider", "day").orderBy("at")))
    peaks = running.groupBy("provider", "day").agg(F.max(F.struct("calls", (-F.col("at")).alias("before"))).alias("top"))
    return peaks.select("provider", F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
                        F.col("top.calls").alias("peak"), F.timestamp_micros(-F.col("top.before")).alias("peak_at"))
