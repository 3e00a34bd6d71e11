"""Conversations: listings, transcripts, chat-turn admission, context windows and lifecycle changes.

Per-conversation work is written as aggregates (``min`` of a struct, counts)
rather than windows, so partial aggregation shrinks a hot conversation to one
row per task before any shuffle.  Changes to the thread, message and log
tables are returned as new DataFrames; the jobs write them as new versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscope.functions.ids import uuid_from
from callscope.functions.redaction import preview
from callscope.operators.ranking import global_rank
from callscope.schemas import DEFAULT_MODELS, PROVIDERS

CONTEXT_LIMIT = 20
MAX_TURN_UTF16 = 10000
TITLE_LENGTH = 60

THREAD_COLUMNS = ["id", "title", "provider", "model", "status", "created_at", "updated_at"]
MESSAGE_COLUMNS = ["id", "conversation_id", "role", "content", "content_preview", "created_at"]


def utf16_length(s: Column) -> Column:
    """Length in UTF-16 code units, the unit browsers and JSON validators count."""
    return (F.octet_length(F.encode(s, "UTF-16BE")) / 2).cast("long")


def fits_turn(message: Column) -> Column:
    """Whether a chat turn may have this message: 1 to ``MAX_TURN_UTF16`` units, white space alone included."""
    return utf16_length(message).between(1, MAX_TURN_UTF16)


def select_by_keys(threads: DataFrame, keys: DataFrame, key: str = "conversation_id") -> DataFrame:
    """Thread rows whose id equals a requested key; unknown keys give nothing, repeats give one row."""
    wanted = keys.select(F.col(key).alias("_key"))
    return threads.join(wanted, threads.id == wanted._key, "left_semi")


def message_stats(messages: DataFrame) -> DataFrame:
    """Per conversation: message count and first message (earliest created_at, then smallest id)."""
    return messages.groupBy("conversation_id").agg(
        F.count(F.lit(1)).alias("message_count"),
        F.min(F.struct("created_at", "id", "role", "content")).alias("first"),
    )


def message_counts(threads: DataFrame, messages: DataFrame) -> DataFrame:
    """Messages per conversation (any role), 0 for conversations without messages."""
    counts = messages.groupBy("conversation_id").agg(F.count(F.lit(1)).alias("message_count"))
    return threads.select(F.col("id").alias("conversation_id")).join(counts, "conversation_id", "left").select(
        "conversation_id", F.coalesce(F.col("message_count"), F.lit(0)).cast("long").alias("message_count")
    )


def first_messages(messages: DataFrame) -> DataFrame:
    """The earliest message of each conversation, ties broken by message id."""
    first = messages.groupBy("conversation_id").agg(F.min(F.struct("created_at", "id", "role", "content")).alias("f"))
    return first.select(
        "conversation_id",
        F.col("f.id").alias("message_id"),
        F.col("f.role").alias("role"),
        F.col("f.content").alias("content"),
        F.col("f.created_at").alias("created_at"),
    )


def list_conversations(threads: DataFrame, messages: DataFrame) -> DataFrame:
    """Every conversation with its message count and first message, ranked by updated_at desc, then id."""
    stats = message_stats(messages)
    joined = threads.select(*THREAD_COLUMNS).join(stats, threads.id == stats.conversation_id, "left")
    listed = joined.select(
        *THREAD_COLUMNS,
        F.coalesce(F.col("message_count"), F.lit(0)).cast("long").alias("message_count"),
        F.col("first.role").alias("first_message_role"),
        F.col("first.content").alias("first_message_content"),
    )
    ranked = global_rank(listed, [F.col("updated_at").desc(), F.col("id").asc()])
    return ranked.select("rank", *THREAD_COLUMNS, "message_count", "first_message_role", "first_message_content")


TRANSCRIPT_ENTRY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])


def conversation_transcripts(threads: DataFrame, messages: DataFrame, ids: DataFrame, key: str = "conversation_id") -> DataFrame:
    """Requested conversations with all their messages, oldest first (created_at, then id).

    Messages are filtered to the requested conversations before they are
    grouped; a transcript is one conversation's messages by definition.
    """
    wanted = select_by_keys(threads, ids, key)
    msgs = messages.join(wanted.select(F.col("id").alias("_cid")), messages.conversation_id == F.col("_cid"), "left_semi")
    grouped = msgs.groupBy("conversation_id").agg(
        F.array_sort(F.collect_list(F.struct("created_at", "id", "role", "content"))).alias("_sorted")
    )
    entries = F.transform(
        F.col("_sorted"),
        lambda m: F.struct(m["id"].alias("id"), m["role"].alias("role"), m["content"].alias("content"),
                           m["created_at"].alias("created_at")),
    )
    empty = F.array().cast(T.ArrayType(TRANSCRIPT_ENTRY))
    return wanted.join(grouped, wanted.id == grouped.conversation_id, "left").select(
        "id", "title", "provider", "model", "status", F.coalesce(entries, empty).alias("messages")
    )


def first_turns(turns: DataFrame) -> DataFrame:
    """One turn per request id: the earliest sent_at, then the smallest message."""
    first = turns.groupBy("request_id").agg(F.min(F.struct("sent_at", "message", "conversation_id")).alias("t"))
    return first.select("request_id", "t.conversation_id", "t.message", "t.sent_at")


def admit_chat_turns(turns: DataFrame, threads: DataFrame) -> DataFrame:
    """Label each turn invalid, not_found, cancelled or accepted, tested in that order.

    Returns request_id, conversation_id, outcome plus the turn's message and
    sent_at for the later steps.
    """
    t = first_turns(turns)
    th = threads.select(F.col("id").alias("_tid"), F.col("status").alias("_tstatus"))
    joined = t.join(th, t.conversation_id == th._tid, "left")
    outcome = (
        F.when(~fits_turn(F.col("message")), F.lit("invalid"))
        .when(F.col("_tid").isNull(), F.lit("not_found"))
        .when(F.col("_tstatus") == F.lit("CANCELLED"), F.lit("cancelled"))
        .otherwise(F.lit("accepted"))
    )
    return joined.select("request_id", "conversation_id", outcome.alias("outcome"), "message", "sent_at")


def oldest_messages(messages: DataFrame, limit: int = CONTEXT_LIMIT) -> DataFrame:
    """Per conversation, its first ``limit`` messages in (created_at, id) order, as one sorted array.

    The rank filter plans as a group limit that keeps at most ``limit`` rows
    per conversation in each task before the shuffle.
    """
    w = Window.partitionBy("conversation_id").orderBy("created_at", "id")
    top = messages.select("conversation_id", "created_at", "id", "role", "content", F.row_number().over(w).alias("_rn"))
    top = top.where(F.col("_rn") <= limit)
    return top.groupBy("conversation_id").agg(
        F.array_sort(F.collect_list(F.struct("created_at", "id", "role", "content"))).alias("oldest")
    )


def context_windows(admitted: DataFrame, messages: DataFrame, limit: int = CONTEXT_LIMIT) -> DataFrame:
    """For each accepted turn: the conversation's oldest ``limit`` earlier messages, then the new message.

    Messages before a turn form a prefix of the conversation's (created_at, id)
    order, so the oldest ``limit`` of them are the conversation's first
    ``limit`` messages restricted to those created before the turn.  Each turn
    therefore joins one bounded array instead of all earlier messages.
    """
    acc = admitted.where(F.col("outcome") == "accepted").select("request_id", "conversation_id", "message", "sent_at")
    oldest = oldest_messages(messages, limit)
    joined = acc.join(oldest, "conversation_id", "left")
    earlier = F.filter(F.coalesce(F.col("oldest"), F.array()), lambda m: m["created_at"] < F.col("sent_at"))
    history = F.transform(earlier, lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content")))
    new = F.struct(F.lit("user").alias("role"), F.col("message").alias("content"))
    return joined.select(
        "request_id", "conversation_id", F.array_append(history, new).alias("history"), "sent_at"
    )


def message_id(role: Column) -> Column:
    """The id of the message that a turn (``request_id``) stores for ``role``."""
    return uuid_from("message", F.col("request_id"), role)


def build_messages(admitted: DataFrame, responses: DataFrame) -> DataFrame:
    """Message rows from chat turns: a user row per accepted turn, an assistant row per completed one.

    ``responses`` holds assembled replies (request_id, outcome, content) and may hold ``answered_at``,
    when each reply ended; without it a reply is stored a millisecond after its turn.
    Previews are redacted then cut; the content itself is stored as sent.
    Ids derive from the request id and role, so a rerun writes the same rows.
    """
    acc = admitted.where(F.col("outcome") == "accepted")
    user = acc.select("request_id", "conversation_id", F.lit("user").alias("role"), F.col("message").alias("content"),
                      F.col("sent_at").alias("created_at"))
    answered = F.col("answered_at") if "answered_at" in responses.columns else F.lit(None).cast("timestamp")
    done = responses.where(F.col("outcome") == "done").select(
        "request_id", F.col("content").alias("_reply"), answered.alias("_answered_at"))
    assistant = acc.join(done, "request_id").select(
        "request_id", "conversation_id", F.lit("assistant").alias("role"), F.col("_reply").alias("content"),
        F.coalesce(F.col("_answered_at"), F.col("sent_at") + F.expr("INTERVAL 1 MILLISECOND")).alias("created_at"),
    )
    rows = user.unionByName(assistant)
    return rows.select(
        message_id(F.col("role")).alias("id"),
        "request_id", "conversation_id", "role", "content",
        preview(F.col("content")).alias("content_preview"), "created_at",
    )


def completed_turns(admitted: DataFrame, responses: DataFrame) -> DataFrame:
    """Accepted turns whose reply ended in done."""
    done = responses.where(F.col("outcome") == "done").select("request_id")
    return admitted.where(F.col("outcome") == "accepted").join(done, "request_id", "left_semi")


def apply_completed_turns(threads: DataFrame, completed: DataFrame) -> DataFrame:
    """Threads after successful turns: an empty title takes the first successful message's first 60 characters
    (raw, not redacted) and updated_at moves to the latest such turn when that is later."""
    per = completed.groupBy("conversation_id").agg(
        F.min(F.struct("sent_at", "request_id", "message")).alias("_first"),
        F.max("sent_at").alias("_last"),
    )
    j = threads.join(per, threads.id == per.conversation_id, "left")
    has = F.col("_last").isNotNull()
    empty_title = F.col("title").isNull() | (F.col("title") == F.lit(""))
    return j.select(
        "id",
        F.when(has & empty_title, F.substring(F.col("_first.message"), 1, TITLE_LENGTH)).otherwise(F.col("title")).alias("title"),
        "provider", "model", "status", "created_at",
        F.when(has, F.greatest(F.col("updated_at"), F.col("_last"))).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def default_model(provider: Column) -> Column:
    """The model a conversation gets when none is given."""
    return F.create_map(*[x for p in PROVIDERS for x in (F.lit(p), F.lit(DEFAULT_MODELS[p]))])[provider]


def create_conversations(requests: DataFrame) -> DataFrame:
    """Validate requests to open conversations; created ones get a model (or the default) and ACTIVE status."""
    ok = F.col("provider").isin(*PROVIDERS)
    model = F.coalesce(F.nullif(F.col("model"), F.lit("")), default_model(F.col("provider")))
    return requests.select(
        "request_key",
        F.when(ok, F.lit("created")).otherwise(F.lit("invalid")).alias("outcome"),
        "provider",
        F.when(ok, model).alias("model"),
        F.when(ok, F.col("title")).alias("title"),
        F.when(ok, F.lit("ACTIVE")).alias("status"),
        F.when(ok, F.col("requested_at")).alias("created_at"),
        F.when(ok, F.col("requested_at")).alias("updated_at"),
    )


def created_threads(created: DataFrame) -> DataFrame:
    """Thread rows for the created requests, with ids derived from the request key."""
    return created.where(F.col("outcome") == "created").select(
        uuid_from("conversation", F.col("request_key")).alias("id"), "title", "provider", "model", "status",
        "created_at", "updated_at",
    )


def cancel_conversations(threads: DataFrame, actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(threads after cancels, cancel requests naming unknown ids).

    A cancelled thread gets CANCELLED whatever its status and updated_at = its
    latest cancel's requested_at.
    """
    cancels = actions.where(F.col("action") == "cancel")
    last = cancels.groupBy("conversation_id").agg(F.max("requested_at").alias("_at"))
    j = threads.join(last, threads.id == last.conversation_id, "left")
    hit = F.col("_at").isNotNull()
    updated = j.select(
        "id", "title", "provider", "model",
        F.when(hit, F.lit("CANCELLED")).otherwise(F.col("status")).alias("status"),
        "created_at",
        F.when(hit, F.col("_at")).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    unknown = cancels.join(threads.select(F.col("id").alias("_tid")), F.col("conversation_id") == F.col("_tid"), "left_anti")
    return updated, unknown


def without_conversations(df: DataFrame, removed: DataFrame, column: str = "conversation_id") -> DataFrame:
    """Rows of ``df`` whose ``column`` is not a removed conversation id."""
    ids = removed.select(F.col("id").alias("_rid"))
    return df.join(ids, df[column] == ids._rid, "left_anti")


def delete_targets(threads: DataFrame, actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(existing thread ids named by delete requests, delete requests naming unknown ids)."""
    deletes = actions.where(F.col("action") == "delete")
    ids = threads.select(F.col("id"))
    found = ids.join(deletes.select(F.col("conversation_id").alias("_d")), ids.id == F.col("_d"), "left_semi")
    unknown = deletes.join(ids, deletes.conversation_id == ids.id, "left_anti")
    return found, unknown


def sequence_actions(threads: DataFrame, actions: DataFrame) -> DataFrame:
    """Outcome of each action applied in (requested_at, action_id) order.

    A thread's first delete removes it; anything after that, and anything on
    an unknown id, is not_found; cancels before the delete are cancelled.
    Written as one aggregate per conversation joined back to the actions.
    """
    ids = threads.select(F.col("id").alias("_tid"))
    known = actions.join(ids, actions.conversation_id == ids._tid, "left").withColumn("_exists", F.col("_tid").isNotNull())
    order = F.struct("requested_at", "action_id")
    first_delete = known.where(F.col("_exists")).groupBy(F.col("conversation_id").alias("_cid")).agg(
        F.min(F.when(F.col("action") == "delete", order)).alias("_del")
    )
    j = known.join(first_delete, known.conversation_id == first_delete._cid, "left")
    after = F.col("_del").isNotNull() & (order > F.col("_del"))
    outcome = (
        F.when(~F.col("_exists") | after, F.lit("not_found"))
        .when(F.col("action") == "delete", F.lit("deleted"))
        .when(F.col("action") == "cancel", F.lit("cancelled"))
        .otherwise(F.lit("not_found"))
    )
    return j.select("action_id", "conversation_id", "action", outcome.alias("outcome"), "requested_at")


def apply_sequenced(threads: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Threads after sequenced actions: deleted ones removed, cancelled ones CANCELLED at their last cancel."""
    deleted = outcomes.where(F.col("outcome") == "deleted").select(F.col("conversation_id").alias("id"))
    cancels = outcomes.where(F.col("outcome") == "cancelled").select("conversation_id", "action", "requested_at")
    kept = without_conversations(threads, deleted, "id")
    updated, _ = cancel_conversations(kept, cancels)
    return updated


SITTING_GAP = "INTERVAL 30 MINUTES"


def chat_sittings(messages: DataFrame, logs: DataFrame) -> DataFrame:
    """Each conversation split where nothing happened for more than half an hour, with what each sitting holds.

    Messages count at created_at, calls at requested_at.  Events of the same half hour by the clock always
    share a sitting, so they are summed up first: what is put in order per conversation are its half hours,
    not its events.
    """
    none = F.lit(0).cast("long")
    said = messages.select("conversation_id", F.col("created_at").alias("at"), F.lit(1).cast("long").alias("messages"), none.alias("calls"),
                           none.alias("errors"), none.alias("tokens"))
    called = logs.select("conversation_id", F.col("requested_at").alias("at"), none.alias("messages"), F.lit(1).cast("long").alias("calls"),
                         (F.col("status") == "ERROR").cast("long").alias("errors"), F.coalesce(F.col("total_tokens").cast("long"), none).alias("tokens"))
    sums = [F.sum(c).alias(c) for c in ("messages", "calls", "errors", "tokens")]
    halves = said.unionByName(called).groupBy("conversation_id", F.floor(F.unix_seconds("at") / 1800).alias("half")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), *sums)
    in_order = Window.partitionBy("conversation_id").orderBy("half")
    begins = F.coalesce(F.col("first") > F.lag("last").over(in_order) + F.expr(SITTING_GAP), F.lit(True))
    numbered = halves.withColumn("begins", begins.cast("int")).withColumn("sitting", F.sum("begins").over(in_order))
    return numbered.groupBy("conversation_id", "sitting").agg(F.min("first").alias("started_at"), F.max("last").alias("ended_at"), *sums).select(
        "conversation_id", "started_at", "ended_at", "messages", "calls", "errors", F.col("tokens").alias("total_tokens"))
