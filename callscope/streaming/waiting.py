"""Report chat turns that got no text of a reply in time, from turns and reply events read as streams.

Turns, provider events and chat event lines may be read in any order.  Each request has a small state: its
first turn, when its first text came, and whether it was reported.  A timer reports it once the newest time
read from any stream lies past its deadline, so an outage that silences replies is noticed while turns keep
coming.  What is read later can withdraw or correct a report; what was written is never written again.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from callscope.operators.calls import reply_texts
from callscope.operators.conversations import fits_turn
from callscope.operators.responses import chat_events
from callscope.sources.sinks import overwrite_partitions, read_written
from callscope.sources.tables import read_table
from callscope.streaming.common import finish, prepare, read_state, source

# The service's proxy ends a request that has had no answer for this long.
DEADLINE_SECONDS = 300
WAITING_COLUMNS = ["request_id", "conversation_id", "provider", "sent_at"]
REPORT = "request_id string, conversation_id string, sent_at bigint, waiting boolean, corrects boolean"
REPORT_SCHEMA = "request_id string, conversation_id string, provider string, sent_at timestamp, waiting boolean, batch bigint"
# The first turn (its message only settles ties), the first text of a reply in pieces, the last
# body of a reply that comes whole (``whole_at`` is null if it has no text), and whether a report stands.
WAIT = ("sent_at bigint, message string, conversation_id string, valid boolean, piece_at bigint, "
        "whole_seq int, whole_at bigint, reported boolean")


def turns_and_texts(turns: DataFrame, chunks: DataFrame, frames: DataFrame) -> DataFrame:
    """Turns and texts of replies in one shape, with the time of each in ``time``."""
    sent = turns.select("request_id", F.col("sent_at").alias("time"), "message", "conversation_id", fits_turn(F.col("message")).alias("valid"))
    lines = chat_events(frames).where((F.col("type") == "delta") & (F.col("content") != ""))
    texts = reply_texts(chunks).unionByName(lines.select("request_id", "received_at", F.lit(True).alias("has_text")), allowMissingColumns=True)
    return sent.unionByName(texts.withColumnRenamed("received_at", "time"), allowMissingColumns=True)


def reports_of_waits(deadline_seconds: int = DEADLINE_SECONDS) -> StatefulProcessor:
    """Emits a row with ``waiting`` true when a turn's deadline passed without text, and false to take that back."""
    # The class is nested so that it ships whole to Python workers, which then need nothing from this package.
    allowed, fields = deadline_seconds * 1_000_000, WAIT

    class Waits(StatefulProcessor):
        def init(self, handle: Any) -> None:
            self.handle = handle
            self.wait = handle.getValueState("wait", fields)

        def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
            known = self.wait.get() if self.wait.exists() else (None,) * 7 + (False,)
            turn, piece, whole, reported = tuple(known[:4]), known[4], tuple(known[5:7]), known[7]
            for r in rows:
                if r.has_text is None:
                    read = (r.at, r.message, r.conversation_id, r.valid)
                    turn = read if turn[0] is None else min(turn, read)
                elif r.whole_seq is None:
                    piece = r.at if piece is None else min(piece, r.at)
                elif whole[0] is None or r.whole_seq > whole[0]:
                    whole = (r.whole_seq, r.at if r.has_text else None)
            yield from self.tell(key, (*turn, piece, *whole, reported), timerValues, turn != tuple(known[:4]))

        def handleExpiredTimer(self, key: tuple, timerValues: Any, expiredTimerInfo: Any) -> Iterator[Row]:
            yield from self.tell(key, tuple(self.wait.get()), timerValues, False)

        def tell(self, key: tuple, wait: tuple, timerValues: Any, new_turn: bool) -> Iterator[Row]:
            sent, _, conversation, valid, piece, _, whole, reported = wait
            waiting = False
            if sent is not None and valid:
                # The first whole millisecond after the deadline.
                over = (sent + allowed) // 1000 + 1
                if timerValues.getCurrentWatermarkInMs() < over:
                    if new_turn:
                        self.handle.registerTimer(over)
                else:
                    waiting = not any(at is not None and at <= sent + allowed for at in (piece, whole))
            if waiting != reported or waiting and new_turn:
                yield Row(request_id=key[0], conversation_id=conversation, sent_at=sent, waiting=waiting, corrects=reported)
            self.wait.update((*wait[:7], waiting))

        def close(self) -> None:
            pass

    return Waits()


def with_provider(spark: SparkSession, root: str, waits: DataFrame) -> DataFrame:
    """``waits`` (sent_at in microseconds) with the provider of each conversation, null if it takes no turns."""
    threads = read_table(spark, root, "chat_threads", ["id", "provider", "status"]).where("status != 'CANCELLED'")
    threads = threads.select(F.col("id").alias("conversation_id"), "provider")
    return waits.withColumn("sent_at", F.timestamp_micros("sent_at")).join(threads, "conversation_id", "left")


def start_unanswered_turns(
    spark: SparkSession, root: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    rows = turns_and_texts(*[source(spark, root, name, max_files_per_trigger) for name in ("chat_turns", "timed_chunks", "timed_frames")])
    rows = rows.withWatermark("time", "0 seconds").withColumn("at", F.unix_micros("time")).drop("time")
    told = rows.groupBy("request_id").transformWithState(
        reports_of_waits(), REPORT, "Append", "EventTime")

    def process(batch: DataFrame, batch_id: int) -> None:
        # A turn that its conversation does not take is no report, but may replace one.
        reports = with_provider(batch.sparkSession, root, batch).where(F.col("provider").isNotNull() | F.col("corrects"))
        waiting = (F.col("waiting") & F.col("provider").isNotNull()).alias("waiting")
        reports = reports.select(*WAITING_COLUMNS, waiting, F.lit(batch_id).cast("long").alias("batch"))
        overwrite_partitions(reports, f"{out}/reports", ["batch"])

    writer = told.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="2 seconds")
    return writer.start()


def written_reports(spark: SparkSession, out: str) -> DataFrame:
    """Every report, correction and withdrawal (``waiting`` is false) written so far."""
    return read_written(spark, f"{out}/reports", spark.createDataFrame([], REPORT_SCHEMA))


def all_unanswered(spark: SparkSession, root: str, out: str, checkpoint: str) -> DataFrame:
    """The reports that stand, and the turns still waiting as if the input had ended; nothing is written."""
    newest = written_reports(spark, out).groupBy("request_id").agg(
        F.max_by(F.struct("conversation_id", "provider", "sent_at", "waiting"), "batch").alias("r"))
    reported = newest.select("request_id", "r.*").where("waiting").select(*WAITING_COLUMNS)
    deadline = F.col("sent_at") + DEADLINE_SECONDS * 1_000_000
    in_time = F.coalesce(F.least("piece_at", "whole_at") <= deadline, F.lit(False))
    rest = read_state(spark, checkpoint, "wait", f"request_id string, {WAIT}").where(F.col("valid") & ~F.col("reported") & ~in_time)
    return reported.union(with_provider(spark, root, rest).where(F.col("provider").isNotNull()).select(*WAITING_COLUMNS))


def unanswered_turns(spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Chat turns that got no text of a reply within ``DEADLINE_SECONDS``, from turns and replies read as streams."""
    out, checkpoint = prepare(spark, "unanswered_turns", out)
    finish(start_unanswered_turns(spark, root, out, checkpoint, max_files_per_trigger))
    return all_unanswered(spark, root, out, checkpoint)
