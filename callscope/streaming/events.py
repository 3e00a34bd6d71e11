"""Publish completion events continuously as captured chat calls arrive.

Exact repeats are dropped with streaming de-duplication on a digest of the
whole call, so the state keeps one short key per call rather than the call
itself.  The file sink commits each micro-batch once, so a restart emits no
event twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callscope.operators import calls as K
from callscope.streaming.common import finish, prepare, source

EVENT_SCHEMA = ("request_id string, type string, conversation_id string, log_id string, provider string, model string, "
                "latency_ms int, input_tokens int, output_tokens int")
def events_of(calls: DataFrame) -> DataFrame:
    """Completion events as JSON text, one per distinct successful server chat call.

    Streaming de-duplication by the call's digest keeps one short key per
    call in the state store, so a repeat in a later micro-batch emits nothing.
    """
    return K.inference_events(calls).select(F.to_json(F.struct("*")).alias("value"))


def start_stream_inference_events(
    spark: SparkSession, root: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    writer = events_of(source(spark, root, "llm_calls", max_files_per_trigger)).writeStream.format("text")
    writer = writer.option("path", f"{out}/events").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="2 seconds")
    return writer.start()


def read_events(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.text(f"{out}/events").select(F.from_json("value", EVENT_SCHEMA).alias("e")).select("e.*")


def stream_inference_events(spark: SparkSession, root: str, out: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Publish completion events for every available captured call as a stream; return the events."""
    out, checkpoint = prepare(spark, "stream_inference_events", out)
    finish(start_stream_inference_events(spark, root, out, checkpoint, max_files_per_trigger))
    return read_events(spark, out).drop("log_id")
