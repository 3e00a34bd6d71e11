"""Alert on five-minute windows whose error share exceeds 5 percent, from call logs read as a stream.

Windows are fixed five-minute intervals of requested_at.  A log counts in its
window only if it was stored (created_at) at most ten minutes after the
window closed; that rule is a check of each row, so neither reading order nor
micro-batches change a result.  Counts of every window stay in the state, one
small row each.  An alert is written when its window closes, that is when a
row stored later than it can count has been read, or when the input ends.
If rows read after that change it, the corrected alert or its withdrawal is
written; what was written before is never repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callscope.functions.numbers import percent_2dp
from callscope.sources.sinks import overwrite_partitions, partition_values, read_written
from callscope.streaming.common import finish, prepare, source

WINDOW = "5 minutes"
GRACE_MINUTES = 10
THRESHOLD_PERCENT = 5
ALERT_COLUMNS = ["window_start", "window_end", "calls", "error_calls", "error_rate"]
COUNT_SCHEMA = (
    "window_start timestamp, window_end timestamp, calls bigint, error_calls bigint, error_rate double, "
    "alert boolean, newest timestamp, batch bigint"
)
ALERT_SCHEMA = (
    "window_start timestamp, window_end timestamp, calls bigint, error_calls bigint, error_rate double, "
    "alert boolean, step string"
)


def counted_windows(logs: DataFrame) -> DataFrame:
    """Per five-minute window of requested_at: calls and ERROR calls among logs stored in time, and the newest log."""
    w = logs.select("requested_at", "created_at", "status", F.window("requested_at", WINDOW).alias("w"))
    in_time = F.col("created_at") <= F.col("w.end") + F.expr(f"INTERVAL {GRACE_MINUTES} MINUTES")
    return w.groupBy("w").agg(
        F.count_if(in_time).alias("calls"), F.count_if(in_time & (F.col("status") == "ERROR")).alias("error_calls"),
        F.max("created_at").alias("newest"),
    ).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "calls", "error_calls",
        percent_2dp(F.col("error_calls"), F.when(F.col("calls") > 0, F.col("calls"))).alias("error_rate"),
        (F.col("error_calls") * 100 > F.col("calls") * THRESHOLD_PERCENT).alias("alert"), "newest",
    )


def _newest(rows: DataFrame, order: str) -> DataFrame:
    """The row of each window with the highest ``order``."""
    kept = [c for c in rows.columns if c != "window_start"]
    return rows.groupBy("window_start").agg(F.max_by(F.struct(*kept), order).alias("_row")).select("window_start", "_row.*")


def write_alerts(spark: SparkSession, out: str, step: str, input_ended: bool = False) -> None:
    """Write what is new about the alerts of closed windows as ``step``; a repeated step writes the same again."""
    windows = _newest(read_written(spark, f"{out}/window_counts", spark.createDataFrame([], COUNT_SCHEMA)), "batch")
    clock = windows.agg(F.max("newest")).first()[0]
    if clock is None:
        return
    if not input_ended:
        windows = windows.where(F.col("window_end") + F.expr(f"INTERVAL {GRACE_MINUTES} MINUTES") < F.lit(clock))
    told = _newest(written_alerts(spark, out).where(F.col("step") < step), "step").select(
        "window_start", F.col("alert").alias("told"), F.struct("calls", "error_calls").alias("told_counts"))
    news = windows.join(told, "window_start", "left").where(
        F.when(F.col("alert"), ~F.coalesce("told", F.lit(False)) | (F.struct("calls", "error_calls") != F.col("told_counts")))
        .otherwise(F.coalesce("told", F.lit(False))))
    overwrite_partitions(news.select(*ALERT_COLUMNS, "alert", F.lit(step).alias("step")), f"{out}/alerts", ["step"])


def written_alerts(spark: SparkSession, out: str) -> DataFrame:
    """Every alert, correction and withdrawal (``alert`` is false) written so far."""
    return read_written(spark, f"{out}/alerts", spark.createDataFrame([], ALERT_SCHEMA))


def start_error_rate_alerts(
    spark: SparkSession, root: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    logs = source(spark, root, "inference_logs", max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(batch.withColumn("batch", F.lit(batch_id).cast("long")), f"{out}/window_counts", ["batch"])
        write_alerts(batch.sparkSession, out, f"{batch_id:012d}")

    writer = counted_windows(logs).writeStream.outputMode("update").foreachBatch(process)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="2 seconds")
    return writer.start()


def current_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts that stand."""
    return _newest(written_alerts(spark, out), "step").where("alert").select(*ALERT_COLUMNS)


def error_rate_alerts(spark: SparkSession, root: str, out: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Alert on five-minute windows with more than 5 percent errors, from logs read as a stream."""
    out, checkpoint = prepare(spark, "error_rate_alerts", out)
    finish(start_error_rate_alerts(spark, root, out, checkpoint, max_files_per_trigger))
    if batches := partition_values(spark, f"{out}/window_counts", "batch"):
        write_alerts(spark, out, f"{batches[-1]:012d}-end", input_ended=True)
    return current_alerts(spark, out)
