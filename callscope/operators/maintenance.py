"""Table maintenance: cost fill, archiving, integrity audits and hourly rollups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.numbers import div_half_up
from callscope.functions.times import utc_date, utc_hour
from callscope.operators.joins import bounded_broadcast


def with_costs(logs: DataFrame, prices: DataFrame) -> DataFrame:
    """The log table with ``cost_usd_micro`` filled from a per-model price list.

    cost = (input * input_price + output * output_price) / 1000, a missing
    count taken as 0, rounded half up; NULL without a matching price row or
    without any token count.  Provider and model match exactly.  The price
    list is broadcast only after its size is checked.
    """
    p = prices.select(
        F.col("provider").alias("_pp"), F.col("model").alias("_pm"),
        F.col("input_usd_micro_per_1k").alias("_pin"), F.col("output_usd_micro_per_1k").alias("_pout"),
    ).dropDuplicates(["_pp", "_pm"])
    joined = logs.join(
        bounded_broadcast(p), (F.col("provider") == F.col("_pp")) & (F.col("model") == F.col("_pm")), "left"
    )
    micro_thousandths = (
        F.coalesce(F.col("input_tokens").cast("long"), F.lit(0)) * F.col("_pin")
        + F.coalesce(F.col("output_tokens").cast("long"), F.lit(0)) * F.col("_pout")
    )
    cost = F.when(
        F.col("_pp").isNotNull() & (F.col("input_tokens").isNotNull() | F.col("output_tokens").isNotNull()),
        div_half_up(micro_thousandths, F.lit(1000)),
    )
    return joined.withColumn("cost_usd_micro", cost.cast("long")).drop("_pp", "_pm", "_pin", "_pout")


def archive_cutoff(as_of: str | dt.datetime, days: int) -> dt.datetime:
    ts = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return ts - dt.timedelta(days=days)


def split_for_archive(logs: DataFrame, as_of: str | dt.datetime, days: int = 90) -> tuple[DataFrame, DataFrame]:
    """(archived, live): logs requested before ``as_of - days`` and the rest; together they are the input."""
    cutoff = F.lit(archive_cutoff(as_of, days))
    old = F.col("requested_at") < cutoff
    archived = logs.where(old).withColumn("requested_date", utc_date(F.col("requested_at")))
    live = logs.where(~old | F.col("requested_at").isNull())
    return archived, live


def orphan_audit(threads: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, orphan rows and distinct orphan conversation ids per table.

    Rows are first counted per (table, conversation id) with map-side
    partial aggregation, so a hot conversation shrinks to one row per task
    before the join with the thread table.
    """
    keyed = None
    for name, df in tables.items():
        part = df.select(F.lit(name).alias("table_name"), F.col("conversation_id"))
        keyed = part if keyed is None else keyed.unionByName(part)
    per_key = keyed.groupBy("table_name", "conversation_id").agg(F.count(F.lit(1)).alias("n"))
    ids = threads.select(F.col("id").alias("_tid"))
    flagged = per_key.join(ids, per_key.conversation_id == ids._tid, "left").select(
        "table_name", "conversation_id", "n", F.col("_tid").isNull().alias("orphan")
    )
    out = flagged.groupBy("table_name").agg(
        F.sum("n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("orphan"), F.col("n"))), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count(F.when(F.col("orphan"), F.col("conversation_id"))).cast("long").alias("distinct_orphan_ids"),
    )
    names = F.array(*[F.lit(n) for n in tables])
    # Tables without rows still get a row of zeros.
    every = threads.sparkSession.range(1).select(F.explode(names).alias("table_name"))
    return every.join(out, "table_name", "left").select(
        "table_name",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("orphan_rows"), F.lit(0)).cast("long").alias("orphan_rows"),
        F.coalesce(F.col("distinct_orphan_ids"), F.lit(0)).cast("long").alias("distinct_orphan_ids"),
    )


ROLLUP_COLUMNS = [
    "hour", "calls", "success_calls", "success_latency_sum", "success_latency_n", "error_calls",
    "input_tokens", "output_tokens", "total_tokens",
]


def hourly_rollups(logs: DataFrame) -> DataFrame:
    """Per UTC hour of requested_at: call counts, SUCCESS latency sum and count, errors and token sums."""
    ok = F.col("status") == F.lit("SUCCESS")
    return logs.groupBy(utc_hour(F.col("requested_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(ok).alias("success_calls"),
        F.coalesce(F.sum(F.when(ok, F.col("latency_ms").cast("long"))), F.lit(0)).cast("long").alias("success_latency_sum"),
        F.count(F.when(ok, F.col("latency_ms"))).alias("success_latency_n"),
        F.count_if(F.col("status") == F.lit("ERROR")).alias("error_calls"),
        F.coalesce(F.sum("input_tokens"), F.lit(0)).cast("long").alias("input_tokens"),
        F.coalesce(F.sum("output_tokens"), F.lit(0)).cast("long").alias("output_tokens"),
        F.coalesce(F.sum("total_tokens"), F.lit(0)).cast("long").alias("total_tokens"),
    )


def replace_hours(existing: DataFrame, recomputed: DataFrame, touched: DataFrame) -> DataFrame:
    """``existing`` with its ``touched`` hours replaced by what ``recomputed`` holds for them; one without logs goes."""
    hours = touched.select(F.col("hour").alias("_hour"))
    kept = existing.join(hours, F.col("hour").eqNullSafe(F.col("_hour")), "left_anti")
    return kept.unionByName(recomputed.select(*existing.columns))


def daily_model_usage(logs: DataFrame, prices: DataFrame) -> DataFrame:
    """Per UTC day of requested_at, provider and model: calls, errors, token sums and priced cost.

    Each call is priced as ``with_costs`` prices it (rounded per call); calls
    without a price row or token counts add nothing to the cost and are not
    counted in ``priced_calls``.  The grouping keys are few per day, so the
    partial aggregates leave almost nothing to shuffle.
    """
    costed = with_costs(logs, prices)
    return costed.groupBy(
        utc_date(F.col("requested_at")).alias("day"), "provider", "model"
    ).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("status") == F.lit("ERROR")).alias("error_calls"),
        F.coalesce(F.sum("input_tokens"), F.lit(0)).cast("long").alias("input_tokens"),
        F.coalesce(F.sum("output_tokens"), F.lit(0)).cast("long").alias("output_tokens"),
        F.coalesce(F.sum("total_tokens"), F.lit(0)).cast("long").alias("total_tokens"),
        F.count("cost_usd_micro").alias("priced_calls"),
        F.coalesce(F.sum("cost_usd_micro"), F.lit(0)).cast("long").alias("cost_usd_micro"),
    )
