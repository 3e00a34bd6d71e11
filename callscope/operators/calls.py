"""Model calls: provider request bodies, recorded provider responses, and calls turned into logs.

Provider shapes (all three take the history in order):

* ANTHROPIC: {model, max_tokens: 1024, messages: [{role, content}]}; text is
  the ``delta.text`` of ``content_block_delta`` events whose delta is a
  ``text_delta``; tokens come from ``message_start`` (input) and the last
  ``message_delta`` (output).
* OPENAI: the same plus ``stream: true`` and
  ``stream_options: {include_usage: true}``; text is the non-empty
  ``choices[0].delta.content``; tokens come from the last event with a
  ``usage`` object (``prompt_tokens``, ``completion_tokens``).
* GEMINI: {contents: [{role, parts: [{text}]}]} with every non-user role sent
  as ``model`` and no token cap; text and tokens come from the last body
  (``candidates[0].content.parts[0].text``, ``usageMetadata``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions import jsontext as J
from callscope.functions.ids import uuid_from
from callscope.functions.redaction import preview
from callscope.functions.times import iso_utc, millis_between, utc_date
from callscope.operators.conversations import default_model

ANTHROPIC_MAX_TOKENS = 1024
ERROR_CODE = "LLM_ERROR"
ERROR_MESSAGE_LENGTH = 500


def format_provider_requests(windows: DataFrame, threads: DataFrame) -> DataFrame:
    """Request body per context window, in the shape the conversation's provider expects."""
    th = threads.select(F.col("id").alias("_tid"), F.col("provider"), F.col("model").alias("_model"))
    j = windows.join(th, windows.conversation_id == th._tid, "left")
    model = F.coalesce(F.nullif(F.col("_model"), F.lit("")), default_model(F.col("provider")))
    messages = F.transform("history", lambda h: F.struct(h["role"].alias("role"), h["content"].alias("content")))
    anthropic = F.to_json(F.struct(model.alias("model"), F.lit(ANTHROPIC_MAX_TOKENS).alias("max_tokens"),
                                   messages.alias("messages")))
    openai = F.to_json(F.struct(
        model.alias("model"), F.lit(ANTHROPIC_MAX_TOKENS).alias("max_tokens"), messages.alias("messages"),
        F.lit(True).alias("stream"), F.struct(F.lit(True).alias("include_usage")).alias("stream_options"),
    ))
    contents = F.transform("history", lambda h: F.struct(
        F.when(h["role"] == "user", F.lit("user")).otherwise(F.lit("model")).alias("role"),
        F.array(F.struct(h["content"].alias("text"))).alias("parts"),
    ))
    gemini = F.to_json(F.struct(contents.alias("contents")))
    body = (
        F.when(F.col("provider") == "ANTHROPIC", anthropic)
        .when(F.col("provider") == "OPENAI", openai)
        .when(F.col("provider") == "GEMINI", gemini)
    )
    return j.select("request_id", "provider", model.alias("model"), body.alias("body"))


def _get(v: str, path: str, typ: str) -> Column:
    return F.expr(f"try_variant_get({v}, '{path}', '{typ}')")


def provider_events(chunks: DataFrame) -> DataFrame:
    """Recorded events with their parsed body in ``v``, NULL when it is no JSON object."""
    parsed = J.with_parsed(chunks, "body", "v")
    ok = F.col("v").isNotNull() & J.text_is_object(F.col("body"))
    return parsed.select(*[c for c in chunks.columns if c != "body"], F.when(ok, F.col("v")).alias("v"))


def text_piece() -> Column:
    """The piece of the reply that an ANTHROPIC or OPENAI event carries, or NULL."""
    is_text = (_get("v", "$.type", "string") == "content_block_delta") & (_get("v", "$.delta.type", "string") == "text_delta")
    content = _get("v", "$.choices[0].delta.content", "string")
    return (F.when((F.col("provider") == "ANTHROPIC") & is_text, _get("v", "$.delta.text", "string"))
            .when((F.col("provider") == "OPENAI") & (content != ""), content))


def reply_texts(chunks: DataFrame) -> DataFrame:
    """When text of replies came: (request_id, received_at, whole_seq, has_text).

    GEMINI replies come whole: each of their bodies gives a row with its seq in ``whole_seq``, and only the last
    counts. Other events give a row if they carry a piece of text.
    """
    whole = F.col("provider") == "GEMINI"
    text = F.when(whole, _get("v", "$.candidates[0].content.parts[0].text", "string")).otherwise(text_piece())
    events = provider_events(chunks).where(F.col("v").isNotNull()).select(
        "request_id", "received_at", F.when(whole, F.col("seq")).alias("whole_seq"), F.coalesce(text != "", F.lit(False)).alias("has_text"))
    return events.where(F.col("has_text") | F.col("whole_seq").isNotNull())


def reply_speed(chunks: DataFrame, turns: DataFrame) -> DataFrame:
    """Waiting times of streamed replies per provider and UTC day: median and 95th percentile, never interpolated.

    The first text comes with the earliest event that adds text to the reply; GEMINI replies come whole
    in the last body.  Replies without text are left out.
    """
    sent = turns.groupBy("request_id").agg(F.min("sent_at").alias("sent_at"))
    whole = F.struct("received_at", _get("v", "$.candidates[0].content.parts[0].text", "string").alias("text"))
    replies = provider_events(chunks).groupBy("request_id").agg(
        F.min_by("provider", "seq").alias("provider"),
        F.min(F.when(text_piece() != "", F.col("received_at"))).alias("piece_at"),
        F.max_by(whole, F.when((F.col("provider") == "GEMINI") & F.col("v").isNotNull(), F.col("seq"))).alias("whole"),
        F.max("received_at").alias("ended_at"))
    first = F.coalesce("piece_at", F.when(F.col("whole.text") != "", F.col("whole.received_at")))

    def waited(until: Column) -> Column:
        return F.floor((F.unix_micros(until) - F.unix_micros("sent_at")) / 1000)

    waits = replies.join(sent, "request_id").where(first.isNotNull()).select(
        "provider", utc_date(F.col("sent_at")).alias("day"), waited(first).alias("first_text"), waited(F.col("ended_at")).alias("total"))
    return waits.groupBy("provider", "day").agg(F.count("*").alias("replies"), *[
        F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY {wait})").cast("long").alias(f"{name}_{wait}_ms")
        for wait in ("first_text", "total") for name, share in (("median", 0.5), ("p95", 0.95))])


def extract_provider_responses(chunks: DataFrame) -> DataFrame:
    """One row per request: reply text and uniform input and output token counts.

    Bodies that are not JSON objects are skipped; repeated (request_id, seq)
    rows are exact copies and count once (pieces are gathered as a set keyed
    by seq).  One aggregate per request, no window.
    """
    ev = provider_events(chunks)
    typ, piece = _get("v", "$.type", "string"), text_piece()
    has_usage = F.coalesce(F.startswith(F.schema_of_variant(_get("v", "$.usage", "variant")), F.lit("OBJECT")), F.lit(False))
    agg = ev.groupBy("request_id").agg(
        F.max("provider").alias("provider"),
        F.collect_set(F.when(piece.isNotNull(), F.struct("seq", piece.alias("piece")))).alias("pieces"),
        F.min_by(_get("v", "$.message.usage.input_tokens", "int"), F.when(typ == "message_start", F.col("seq"))).alias("a_in"),
        F.max_by(_get("v", "$.usage.output_tokens", "int"), F.when(typ == "message_delta", F.col("seq"))).alias("a_out"),
        F.max_by(F.struct(_get("v", "$.usage.prompt_tokens", "int").alias("i"), _get("v", "$.usage.completion_tokens", "int").alias("o")),
                 F.when(has_usage, F.col("seq"))).alias("o_usage"),
        F.max_by(F.struct(
            _get("v", "$.candidates[0].content.parts[0].text", "string").alias("t"),
            _get("v", "$.usageMetadata.promptTokenCount", "int").alias("i"),
            _get("v", "$.usageMetadata.candidatesTokenCount", "int").alias("o"),
        ), F.when(F.col("v").isNotNull(), F.col("seq"))).alias("g_last"),
    )
    joined = F.array_join(F.transform(F.array_sort("pieces"), lambda p: p["piece"]), "")
    prov = F.col("provider")
    return agg.select(
        "request_id",
        "provider",
        F.when(prov == "GEMINI", F.coalesce(F.col("g_last.t"), F.lit(""))).otherwise(joined).alias("text"),
        F.when(prov == "ANTHROPIC", F.col("a_in")).when(prov == "OPENAI", F.col("o_usage.i"))
        .when(prov == "GEMINI", F.col("g_last.i")).cast("int").alias("input_tokens"),
        F.when(prov == "ANTHROPIC", F.col("a_out")).when(prov == "OPENAI", F.col("o_usage.o"))
        .when(prov == "GEMINI", F.col("g_last.o")).cast("int").alias("output_tokens"),
    )


CALL_FIELDS = [
    "request_id", "conversation_id", "origin", "provider", "model", "requested_at", "responded_at", "input_text",
    "output_text", "input_tokens", "output_tokens", "failed", "error",
]


def with_digest(calls: DataFrame, origin: str) -> DataFrame:
    """Calls of one origin with ``_call``, a SHA-256 digest of the whole call.

    Exact repeats share a digest.  Jobs compute their outputs first, in the
    input's own partitions, and then drop repeats by digest, so the shuffle
    carries a digest and short outputs instead of the full texts.
    """
    # JSON text would cut times to milliseconds and merge calls that differ by less.
    fields = [F.unix_micros(c).alias(c) if c in ("requested_at", "responded_at") else F.col(c) for c in CALL_FIELDS]
    digest = F.sha2(F.to_json(F.struct(*fields)), 256)
    return calls.where(F.col("origin") == origin).withColumn("_call", digest)


def once_per_call(rows: DataFrame) -> DataFrame:
    """One row per distinct call (rows carry ``_call``; repeats of a call produce identical rows)."""
    return rows.dropDuplicates(["_call"]).drop("_call")


def call_request_id() -> Column:
    """The call's request id, or a fresh one derived from the whole call (its digest) when it has none."""
    return F.coalesce(F.col("request_id"), uuid_from("call", F.col("_call")))


def _chat_preview(text: Column) -> Column:
    return F.coalesce(preview(text), F.lit(""))


LOG_COLUMNS = [
    "request_id", "conversation_id", "provider", "model", "status", "latency_ms", "input_tokens", "output_tokens",
    "total_tokens", "requested_at", "responded_at", "input_preview", "output_preview", "error_code", "error_message",
]


def calls_to_logs(calls: DataFrame) -> DataFrame:
    """Server chat calls as SUCCESS or ERROR log rows.

    Latency is response minus request time, also on failure.  A success keeps
    its token counts and totals them with a missing part as 0; a failure has
    no tokens or output preview, code LLM_ERROR and the first 500 characters
    of the error.  Previews are redacted then cut; NULL or empty text gives ''.
    """
    c = with_digest(calls, "chat")
    failed = F.col("failed")
    return once_per_call(c.select(
        "_call",
        call_request_id().alias("request_id"),
        "conversation_id", "provider", "model",
        F.when(failed, F.lit("ERROR")).otherwise(F.lit("SUCCESS")).alias("status"),
        millis_between(F.col("requested_at"), F.col("responded_at")).try_cast("int").alias("latency_ms"),
        F.when(~failed, F.col("input_tokens")).alias("input_tokens"),
        F.when(~failed, F.col("output_tokens")).alias("output_tokens"),
        F.when(~failed, F.try_add(F.coalesce("input_tokens", F.lit(0)), F.coalesce("output_tokens", F.lit(0)))).alias("total_tokens"),
        "requested_at", "responded_at",
        _chat_preview(F.col("input_text")).alias("input_preview"),
        F.when(~failed, _chat_preview(F.col("output_text"))).alias("output_preview"),
        F.when(failed, F.lit(ERROR_CODE)).alias("error_code"),
        F.when(failed, F.substring(F.col("error"), 1, ERROR_MESSAGE_LENGTH)).alias("error_message"),
    ))


def _client_preview(text: Column) -> Column:
    return F.when(text.isNotNull() & (text != ""), preview(text, profile="client"))


def client_payloads(calls: DataFrame) -> DataFrame:
    """Client-wrapper calls as the JSON log bodies the client sends: (request_id, requested_at, body).

    Only the client's lighter rules (email, phone, SSN) redact previews before
    the cut; empty or missing texts leave their preview out.  A call without a
    request id gets a fresh one in the body; ``request_id`` stays NULL.
    """
    c = with_digest(calls, "sdk")
    failed = F.col("failed")
    body = F.to_json(F.struct(
        call_request_id().alias("requestId"),
        F.col("conversation_id").alias("conversationId"),
        "provider", "model",
        F.when(failed, F.lit("ERROR")).otherwise(F.lit("SUCCESS")).alias("status"),
        millis_between(F.col("requested_at"), F.col("responded_at")).alias("latencyMs"),
        F.when(~failed, F.col("input_tokens")).alias("inputTokens"),
        F.when(~failed, F.col("output_tokens")).alias("outputTokens"),
        iso_utc(F.col("requested_at")).alias("requestedAt"),
        iso_utc(F.col("responded_at")).alias("respondedAt"),
        _client_preview(F.col("input_text")).alias("inputPreview"),
        F.when(~failed, _client_preview(F.col("output_text"))).alias("outputPreview"),
        F.when(failed, F.lit(ERROR_CODE)).alias("errorCode"),
        F.when(failed, F.substring(F.col("error"), 1, ERROR_MESSAGE_LENGTH)).alias("errorMessage"),
    ))
    return once_per_call(c.select("_call", "request_id", "requested_at", "responded_at", body.alias("body")))


EVENT_TYPE = "INFERENCE_COMPLETE"


def inference_events(calls: DataFrame) -> DataFrame:
    """One completion event per distinct successful server chat call."""
    c = with_digest(calls, "chat").where(~F.col("failed"))
    rid = call_request_id()
    return once_per_call(c.select(
        "_call",
        rid.alias("request_id"),
        F.lit(EVENT_TYPE).alias("type"),
        "conversation_id",
        uuid_from("log", rid).alias("log_id"),
        "provider", "model",
        millis_between(F.col("requested_at"), F.col("responded_at")).try_cast("int").alias("latency_ms"),
        "input_tokens", "output_tokens",
    ))
