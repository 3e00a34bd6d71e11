"""Latency percentiles of any period from small hourly summaries.

A summary lists some of an hour's latencies, each with the number of calls that it stands for: its own and
those just below it. Summaries add up: the calls of a day that a list misplaces are those that its hours'
lists misplace, so a percentile is off by the same small share of calls however long the period is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.times import utc_hour

# Parts that an hour's calls are cut into. A percentile is off by at most one part's share, a quarter percent.
SUMMARY_PARTS = 400
PERCENTILES = (50, 95, 99)
PERIODS = ("hour", "day", "month")


def latency_summaries(logs: DataFrame, parts: int = SUMMARY_PARTS) -> DataFrame:
    """Per provider and UTC hour at most ``2 * parts`` latencies of successful calls, with the calls each stands for."""
    timed = logs.where("status = 'SUCCESS' and latency_ms is not null")
    counts = timed.groupBy(utc_hour(F.col("requested_at")).alias("hour"), "provider", "latency_ms").agg(F.count("*").alias("n"))
    group = Window.partitionBy("hour", "provider")
    ranked = counts.withColumns({"upto": F.sum("n").over(group.orderBy("latency_ms")), "all": F.sum("n").over(group)})
    # A latency as common as a whole part stands for itself alone.
    common = F.when(F.col("n") * parts > F.col("all"), F.col("latency_ms"))
    part = F.floor((F.col("upto") - 1) * parts / F.col("all"))
    return ranked.groupBy("hour", "provider", part.alias("part"), common.alias("common")).agg(
        F.max("latency_ms").alias("latency_ms"), F.sum("n").alias("calls")).select("hour", "provider", "latency_ms", "calls")


def latency_percentiles(summaries: DataFrame) -> DataFrame:
    """Calls and percentiles per provider and UTC hour, day and month, from ``latency_summaries`` alone."""
    periods = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.date_trunc(p, "hour").alias("period_start")) for p in PERIODS]))
    group = ["provider", "period", "period_start"]
    counts = summaries.select("provider", periods.alias("p"), "latency_ms", "calls").groupBy(
        "provider", "p.period", "p.period_start", "latency_ms").agg(F.sum("calls").alias("n"))
    window = Window.partitionBy(*group)
    ranked = counts.withColumns({"upto": F.sum("n").over(window.orderBy("latency_ms")), "all": F.sum("n").over(window)})
    return ranked.groupBy(*group).agg(F.sum("n").alias("calls"), *[
        F.min(F.when(F.col("upto") * 100 >= F.col("all") * q, F.col("latency_ms"))).alias(f"p{q}_ms") for q in PERCENTILES])
