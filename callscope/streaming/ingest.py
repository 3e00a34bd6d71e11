"""Continuous ingest of raw log bodies.

Each micro-batch runs the same set-form rules as batch ingest (envelopes by
the batch rules, other bodies by the single-log rules) against the stored
request ids: the input log table plus every row created by earlier
micro-batches.  A request's lateness never drops it: there is no watermark,
because a request id must stay known for all time.  An index of the stored
ids answers each micro-batch, so its cost does not grow with the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callscope.operators import ingest as I
from callscope.plans.ingest import RECEIPT_COLUMNS, RECEIPT_SCHEMA, ingest_entries, run_ingest
from callscope.sources.keys import RequestIndex
from callscope.sources.sinks import read_written
from callscope.sources.tables import spread
from callscope.streaming.common import finish, prepare, source


def start_stream_ingest(
    spark: SparkSession, root: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True, processing_time: str = "2 seconds",
) -> StreamingQuery:
    """Start ingesting ``log_payloads`` under ``root`` as a stream; created rows and receipts go under ``out``."""

    RequestIndex(spark, root, out).refresh()

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = I.parse_log_payloads(spread(batch))
        entries = ingest_entries(parsed, envelopes=True, singles=True)
        # Reads the tables anew each time: a table read once keeps the files that it had then.
        run_ingest(spark, entries, root, out, f"stream-{batch_id:08d}")

    writer = source(spark, root, "log_payloads", max_files_per_trigger).writeStream.foreachBatch(process)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def stream_ingest(spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest every available body as a stream and return all receipts: (arrival_seq, pos, request_id, outcome)."""
    out, checkpoint = prepare(spark, "stream_ingest", out)
    finish(start_stream_ingest(spark, root, out, checkpoint, max_files_per_trigger))
    receipts = read_written(spark, f"{out}/receipts", RECEIPT_SCHEMA).where(F.col("batch_id").startswith("stream-"))
    return receipts.select(*[c for c in RECEIPT_COLUMNS if c != "log_id"])
