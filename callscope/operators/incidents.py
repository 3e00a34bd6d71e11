"""Times when a provider fails more often than it usually does, by cumulative sums.

A score rises with every failed call and falls with every other one, and never below zero. Up to a point
it is the sum of all steps less the lowest sum so far. Both are found per hour first and carried from
hour to hour as one small row each, so no task has to order all calls of a provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.times import utc_hour
from callscope.session import materialize

ALARM_SCORE = 5


def provider_incidents(logs: DataFrame, alarm: int = ALARM_SCORE) -> DataFrame:
    """One row per run of calls that each leave the score above 0, at least one of them at ``alarm`` or more.

    A failed call (ERROR) adds 1 - 1.5 r to its provider's score and any other takes 1.5 r away, r being the
    provider's share of failed calls in ``logs``. ``ended_at`` is when the score is highest; calls, errors
    and conversations are counted up to there. Scores are whole numbers here: all are multiplied by twice
    the provider's number of calls.
    """
    failed = F.col("status") == "ERROR"
    rates = logs.groupBy("provider").agg(F.count("*").alias("n"), F.count_if(failed).alias("e"))
    whole = "decimal(38, 0)"
    steps = logs.select("provider", "requested_at", "id", "conversation_id", failed.alias("failed"), utc_hour(F.col("requested_at")).alias("hour")).join(
        F.broadcast(rates), "provider")
    steps = materialize(steps.withColumn("step", (F.when(F.col("failed"), 2 * F.col("n")).otherwise(0) - 3 * F.col("e")).cast("decimal(20, 0)")))

    in_hour = Window.partitionBy("provider", "hour").orderBy("requested_at", "id")
    over_hours = Window.partitionBy("provider").orderBy("hour")
    earlier = over_hours.rowsBetween(Window.unboundedPreceding, -1)
    sums = steps.withColumn("sum", F.sum("step").over(in_hour).cast(whole))
    hours = sums.groupBy("provider", "hour").agg(F.min("sum").alias("lowest"), F.sum("step").cast(whole).alias("all"))
    zero = F.lit(0).cast(whole)
    hours = hours.withColumn("before", F.coalesce(F.sum("all").over(earlier), zero).cast(whole))
    hours = hours.withColumn("floor", F.least(zero, F.coalesce(F.min(F.col("before") + F.col("lowest")).over(earlier), zero)).cast(whole))
    total = (F.col("sum") + F.col("before")).cast(whole)
    scored = sums.join(hours.select("provider", "hour", "before", "floor"), ["provider", "hour"]).withColumn("total", total)
    scored = scored.withColumn("score", F.col("total") - F.least(F.col("floor"), F.min("total").over(in_hour)))

    # Calls above zero belong to the run since the last call that left the score at zero.
    at = F.struct("requested_at", "id")
    scored = materialize(scored.select("provider", "hour", "requested_at", "id", "conversation_id", "failed", "score", "n",
                                       F.when(F.col("score") == 0, at).alias("zero")))
    last = scored.groupBy("provider", "hour").agg(F.max("zero").alias("last")).withColumn("since", F.max("last").over(earlier))
    runs = scored.join(last.select("provider", "hour", "since"), ["provider", "hour"]).withColumn(
        "since", F.coalesce(F.max("zero").over(in_hour), "since")).where("score > 0")
    key = ["provider", "run", "run_us"]
    runs = runs.select(
        "provider", F.coalesce("since.id", F.lit("")).alias("run"), F.coalesce(F.unix_micros("since.requested_at"), F.lit(-1)).alias("run_us"),
        "requested_at", "id", "conversation_id", "failed", "score", "n")
    alarming = F.when(F.col("score") >= 2 * alarm * F.col("n"), F.col("requested_at"))
    found = runs.groupBy(*key).agg(
        F.min("requested_at").alias("started_at"), F.min(alarming).alias("detected_at"), F.min(F.struct(-F.col("score"), "requested_at", "id")).alias("peak"),
    ).where("detected_at is not null").select(*key, "started_at", "detected_at", F.struct("peak.requested_at", "peak.id").alias("end"))
    return runs.join(found, key).where(at <= F.col("end")).groupBy(*key, "started_at", "detected_at", F.col("end.requested_at").alias("ended_at")).agg(
        F.count("*").alias("calls"), F.count_if("failed").alias("errors"), F.count_distinct("conversation_id").alias("conversations"),
    ).drop("run", "run_us")
