"""Jobs over model calls: request bodies, recorded responses, call logs, client capture, events, chat turns."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.operators import calls as K
from callscope.operators import conversations as C
from callscope.operators import ingest as I
from callscope.operators.joins import bounded_broadcast
from callscope.operators.responses import assemble_responses as assemble
from callscope.operators.turns import RECORDED, Model, answer_turns, recorded_replies
from callscope.plans.conversations import store_new
from callscope.plans.ingest import classify_once, ingest_entries, not_stored, stored_requests
from callscope.session import configure, materialize, scratch_path
from callscope.sources.sinks import write_version
from callscope.sources.tables import append_rows, content_id, read_continued, read_table, spread

EVENT_COLUMNS = ["request_id", "type", "conversation_id", "log_id", "provider", "model", "latency_ms", "input_tokens",
                 "output_tokens"]


def _windows(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    admitted = C.admit_chat_turns(read_table(spark, root, "chat_turns"), read_table(spark, root, "chat_threads", ["id", "status"]))
    msgs = read_table(spark, root, "chat_messages", ["conversation_id", "created_at", "id", "role", "content"])
    return admitted, C.context_windows(admitted, msgs)


def format_provider_requests(spark: SparkSession, root: str) -> DataFrame:
    """Each accepted turn's context window as its provider's request body."""
    configure(spark)
    _, windows = _windows(spark, root)
    return K.format_provider_requests(windows, read_table(spark, root, "chat_threads", ["id", "provider", "model"]))


def extract_provider_responses(spark: SparkSession, root: str) -> DataFrame:
    """Recorded provider stream events turned into reply text and uniform token counts per request."""
    configure(spark)
    return K.extract_provider_responses(spread(read_table(spark, root, "provider_chunks")))


def assemble_responses(spark: SparkSession, root: str) -> DataFrame:
    """Assistant replies rebuilt from recorded chat event lines: deltas joined, closed on done or error."""
    configure(spark)
    return assemble(spread(read_table(spark, root, "chat_frames")))


def calls_to_logs(spark: SparkSession, root: str) -> DataFrame:
    """Finished or failed server chat calls as SUCCESS or ERROR log rows with latency, totals and previews."""
    configure(spark)
    return K.calls_to_logs(spread(read_table(spark, root, "llm_calls")))


def client_calls_to_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Calls captured by the client wrapper as the JSON log bodies the client sends."""
    configure(spark)
    return K.client_payloads(spread(read_table(spark, root, "llm_calls"))).select("request_id", "body")


def inference_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Completion events of successful server chat calls, written as JSON lines to ``<out>/events``."""
    configure(spark)
    out = out or scratch_path(spark, "inference_events")
    events = K.inference_events(read_table(spark, root, "llm_calls"))
    events.select(F.to_json(F.struct(*EVENT_COLUMNS)).alias("value")).write.mode("overwrite").text(f"{out}/events")
    schema = "request_id string, type string, conversation_id string, log_id string, provider string, model string, " \
             "latency_ms int, input_tokens int, output_tokens int"
    return spark.read.text(f"{out}/events").select(F.from_json("value", schema).alias("e")).select("e.*")


def capture_client_calls(spark: SparkSession, root: str, out: str | None = None, batch_id: str | None = None) -> DataFrame:
    """Client calls with a request id become payloads, go through single-log ingest and are stored when created.

    Calls arrive in (requested_at, request_id) order.  Created rows carry the
    client preview redacted again by the server rules and cut again.
    """
    configure(spark)
    out = out or scratch_path(spark, "capture_client_calls")
    batch_id = batch_id or f"client-calls-{content_id(read_table(spark, root, 'llm_calls'))}"
    payloads = K.client_payloads(spread(read_table(spark, root, "llm_calls"))).where(F.col("request_id").isNotNull())
    # Calls with equal ids and times are told apart by their bodies.
    bodies = payloads.select(F.xxhash64("body").alias("arrival_seq"), F.col("requested_at").alias("received_at"), "body")
    parsed = I.parse_log_payloads(bodies)
    entries = ingest_entries(parsed, envelopes=False, singles=True)
    order = F.struct(F.col("received_at"), F.col("request_id"), F.col("arrival_seq"))
    entries = entries.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stored = stored_requests(spark, root, out, entries, batch_id)
        classified = classify_once(entries, read_table(spark, root, "chat_threads", ["id"]), stored, order)
    finally:
        entries.unpersist()
    append_rows(I.created_rows(classified), out, "inference_logs", batch_id, "request_id", ["requested_date"])
    norm = I.normalize(spread(classified))
    created = F.col("outcome") == "created"
    return norm.select(
        "request_id", "outcome",
        F.when(created, F.col("input_preview")).alias("input_preview"),
        F.when(created, F.col("output_preview")).alias("output_preview"),
        F.when(created, F.col("total_tokens")).alias("total_tokens"),
    )


def process_chat_turns(
    spark: SparkSession, root: str, out: str | None = None, batch_id: str | None = None, model: Model | None = None
) -> DataFrame:
    """The whole chat job: each admitted turn's history goes to ``model``, and what comes of it is stored.

    ``model`` is called as ``answer_turns`` says; without one, recorded provider streams answer and a
    turn without a recording fails.  User messages, replies, call logs, the threads with their new titles
    and one completion event per successful call are written under ``out``.  Returns one row per request.
    A run over turns that were answered before gives the same answers and stores nothing twice: what earlier
    runs saved of its own turns is no part of the histories.
    """
    configure(spark)
    out = out or scratch_path(spark, "process_chat_turns")
    threads = read_table(spark, root, "chat_threads")
    admitted = C.admit_chat_turns(read_table(spark, root, "chat_turns"), threads.select("id", "status"))
    accepted = admitted.where("outcome = 'accepted'").drop("outcome").join(
        threads.select(F.col("id").alias("conversation_id"), "provider",
                       F.coalesce(F.nullif("model", F.lit("")), C.default_model(F.col("provider"))).alias("model")), "conversation_id")
    if model is None:
        turns = accepted.join(recordings(spread(read_table(spark, root, "timed_chunks"))), "request_id", "left")
    else:
        turns = accepted.withColumn("recorded", F.lit(None).cast(RECORDED))
    # Every step below needs the accepted turns; they are found once.
    turns = materialize(turns)
    accepted = turns.drop("recorded")
    messages = read_table(spark, root, "chat_messages", ["conversation_id", "created_at", "id", "role", "content"])
    own = accepted.select(F.explode(F.array(*[C.message_id(F.lit(role)) for role in ("user", "assistant")])).alias("id"))
    messages = messages.join(bounded_broadcast(own), "id", "left_anti")
    answers = answer_turns(turns, messages, model or recorded_replies())

    answered_at = F.timestamp_micros("answered_us")
    calls = accepted.join(answers.drop("conversation_id", "history"), "request_id").select(
        "request_id", "conversation_id", F.lit("chat").alias("origin"), "provider", "model",
        F.col("sent_at").alias("requested_at"), answered_at.alias("responded_at"), F.col("message").alias("input_text"),
        F.col("reply").alias("output_text"), "input_tokens", "output_tokens", "failed", "error")
    responses = answers.select("request_id", F.when(F.col("failed"), "error").otherwise("done").alias("outcome"),
                               F.col("reply").alias("content"), answered_at.alias("answered_at"))
    batch_id = batch_id or f"chat-turns-{content_id(turns.select('request_id', 'message', 'sent_at'))}"
    store_new(spark, root, out, "chat_messages", C.build_messages(admitted, responses).select(*C.MESSAGE_COLUMNS), batch_id)
    logs = K.calls_to_logs(calls).select(
        K.uuid_from("log", F.col("request_id")).alias("id"), *K.LOG_COLUMNS, F.lit(None).cast("long").alias("cost_usd_micro"),
        F.lit(None).cast("string").alias("metadata"), F.col("responded_at").alias("created_at"))
    new = not_stored(logs, read_continued(spark, root, out, "inference_logs", ["request_id"]), "request_id")
    append_rows(new.withColumn("requested_date", K.utc_date(F.col("requested_at"))), out, "inference_logs", batch_id, "request_id",
                ["requested_date"])
    write_version(C.apply_completed_turns(threads, C.completed_turns(admitted, responses)), f"{out}/chat_threads")
    K.inference_events(calls).select(F.to_json(F.struct(*EVENT_COLUMNS)).alias("value")).write.mode("overwrite").text(
        f"{out}/events/batch_id={batch_id}")

    done = ~F.col("failed")
    tokens = F.coalesce("input_tokens", F.lit(0)).cast("long") + F.coalesce("output_tokens", F.lit(0))
    return admitted.join(answers.drop("conversation_id"), "request_id", "left").select(
        "request_id",
        F.when(done, "completed").when(F.col("failed"), "failed").otherwise(F.col("outcome")).alias("outcome"),
        "history", "reply",
        F.when(done, F.floor((F.col("answered_us") - F.unix_micros("sent_at")) / 1000)).alias("latency_ms"),
        F.when(done, tokens).alias("total_tokens"))


def recordings(chunks: DataFrame) -> DataFrame:
    """Per request its recorded reply, as ``answer_turns`` takes it; it ends with its last received chunk."""
    ended = chunks.groupBy("request_id").agg(F.max(F.unix_micros("received_at")).alias("answered_us"))
    replies = K.extract_provider_responses(chunks).join(ended, "request_id")
    return replies.select("request_id", F.struct("text", "input_tokens", "output_tokens", "answered_us").alias("recorded"))


def reply_speed(spark: SparkSession, root: str) -> DataFrame:
    """How long users wait for streamed replies: to the first text and to the end, per provider and day."""
    configure(spark)
    return K.reply_speed(spread(read_table(spark, root, "timed_chunks")), read_table(spark, root, "chat_turns", ["request_id", "sent_at"]))
