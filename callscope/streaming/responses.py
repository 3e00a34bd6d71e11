"""Assemble assistant replies from chat event lines arriving as a stream.

Lines come roughly in the order they were received; those of one request may be spread over
micro-batches and stand out of sequence.  Each request has a state of its own that holds its events
until it ends: its terminal event and all lower sequence numbers are there, or it timed out.  A request
times out when its lines pause for more than ``TIMEOUT_SECONDS`` of receive time; a timer notices that
when no more lines come.  Then its events are passed on and only a mark stays, by which later lines are
ignored.  A micro-batch so touches the requests that it has lines or due timers for and no others.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from callscope.operators.responses import assemble_events, chat_events
from callscope.sources.sinks import overwrite_partitions, read_written
from callscope.streaming.common import finish, prepare, read_state, source

TIMEOUT_SECONDS = 300
# A line may be read this much later than one received after it.  Open requests wait this long
# beyond their timeout, which delays them but changes no result.
DISORDER_SECONDS = 60
EVENT = "seq int, at bigint, type string, content string, assistant_message_id string"
RESPONSE_COLUMNS = ["request_id", "outcome", "content", "assistant_message_id"]
RESPONSE_SCHEMA = "request_id string, outcome string, content string, assistant_message_id string, batch bigint"


def until_ended(timeout_seconds: int = TIMEOUT_SECONDS) -> StatefulProcessor:
    """Holds the events of each request and passes them on, without those after a timeout, when it has ended."""
    # The class is nested so that it ships whole to Python workers, which then need nothing from this package.
    timeout, event = timeout_seconds * 1_000_000, EVENT

    class UntilEnded(StatefulProcessor):
        def init(self, handle: Any) -> None:
            self.handle = handle
            self.events = handle.getListState("events", event)
            self.ended = handle.getValueState("ended", "ended boolean")

        def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
            new = [(r.seq, r.at, r.type, r.content, r.assistant_message_id) for r in rows]
            if self.ended.exists():
                return
            events = sorted([*self.events.get(), *new], key=lambda e: e[1])
            pause = next((i for i in range(1, len(events)) if events[i][1] - events[i - 1][1] > timeout), None)
            heeded = events[:pause]
            end = min((e[0] for e in heeded if e[2] in ("done", "error")), default=None)
            if pause is not None or end is not None and len({e[0] for e in heeded if e[0] < end}) == end:
                yield from self.pass_on(key, heeded)
                return
            self.events.appendList(new)
            self.forget_timers()
            # The first whole millisecond that lies more than the timeout after the last line.
            self.handle.registerTimer((events[-1][1] + timeout) // 1000 + 1)

        def handleExpiredTimer(self, key: tuple, timerValues: Any, expiredTimerInfo: Any) -> Iterator[Row]:
            if not self.ended.exists():
                yield from self.pass_on(key, list(self.events.get()))

        def pass_on(self, key: tuple, events: list[tuple]) -> Iterator[Row]:
            self.events.clear()
            self.ended.update((True,))
            self.forget_timers()
            for seq, at, kind, content, message_id in events:
                yield Row(request_id=key[0], seq=seq, at=at, type=kind, content=content, assistant_message_id=message_id)

        def forget_timers(self) -> None:
            for timer in list(self.handle.listTimers()):
                self.handle.deleteTimer(timer)

        def close(self) -> None:
            pass

    return UntilEnded()


def start_stream_assemble(
    spark: SparkSession, root: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    frames = source(spark, root, "timed_frames", max_files_per_trigger)
    events = chat_events(frames.withWatermark("received_at", f"{DISORDER_SECONDS} seconds"))
    events = events.withColumn("at", F.unix_micros("received_at")).drop("received_at")
    ended = events.groupBy("request_id").transformWithState(until_ended(), f"request_id string, {EVENT}", "Append", "EventTime")

    def process(batch: DataFrame, batch_id: int) -> None:
        replies = assemble_events(batch).withColumn("batch", F.lit(batch_id).cast("long"))
        overwrite_partitions(replies, f"{out}/responses", ["batch"])

    writer = ended.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="2 seconds")
    return writer.start()


def all_responses(spark: SparkSession, out: str, checkpoint: str) -> DataFrame:
    """Every emitted reply, and the open requests as if their input had ended; nothing is written."""
    emitted = read_written(spark, f"{out}/responses", spark.createDataFrame([], RESPONSE_SCHEMA)).select(*RESPONSE_COLUMNS)
    held = read_state(spark, checkpoint, "events", f"request_id string, {EVENT}")
    return emitted.union(assemble_events(held).select(*RESPONSE_COLUMNS))


def stream_assemble_responses(spark: SparkSession, root: str, out: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Assemble every available line as a stream; return all replies, those still open at its end included."""
    out, checkpoint = prepare(spark, "stream_assemble_responses", out)
    finish(start_stream_assemble(spark, root, out, checkpoint, max_files_per_trigger))
    return all_responses(spark, out, checkpoint)
