"""Keep the hourly rollup table current from call logs read as a stream.

The aggregation keeps one state row per UTC hour and no watermark, so a log
that arrives weeks late still updates its own hour.  Each micro-batch
rewrites the rollup table from the aggregation's complete output (one row
per hour, a table whose size follows the time span, not the log volume), so
replaying a micro-batch writes the same table again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from callscope.operators.maintenance import ROLLUP_COLUMNS, hourly_rollups
from callscope.plans.maintenance import ROLLUP_SCHEMA
from callscope.sources.sinks import read_latest, write_table
from callscope.streaming.common import finish, prepare, source

# Apart from the table that batch runs keep, as versions here are numbered by micro-batch.
TABLE = "stream_hourly_rollups"


def start_stream_hourly_rollups(
    spark: SparkSession, root: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    table = f"{out}/{TABLE}"

    def process(batch: DataFrame, batch_id: int) -> None:
        write_table(batch.select(*ROLLUP_COLUMNS), f"{table}/version={batch_id}")

    rollups = hourly_rollups(source(spark, root, "inference_logs", max_files_per_trigger))
    writer = rollups.writeStream.outputMode("complete").foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="2 seconds")
    return writer.start()


def stream_hourly_rollups(spark: SparkSession, root: str, out: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the hourly rollup table current from the log table read as a stream; return the table."""
    out, checkpoint = prepare(spark, "stream_hourly_rollups", out)
    finish(start_stream_hourly_rollups(spark, root, out, checkpoint, max_files_per_trigger))
    return read_latest(spark, f"{out}/{TABLE}", ROLLUP_SCHEMA).select(*ROLLUP_COLUMNS)
