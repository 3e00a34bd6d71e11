"""Conversation jobs: listings, transcripts, chat-turn processing and lifecycle changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions.times import utc_date
from callscope.operators import conversations as C
from callscope.operators import imports
from callscope.operators.responses import assemble_responses
from callscope.plans.ingest import not_stored
from callscope.schemas import PROVIDERS
from callscope.session import configure, materialize, scratch_path
from callscope.sources.sinks import read_written, write_table, write_version, write_versions
from callscope.sources.tables import append_rows, content_id, read_continued, read_table, table_path


def _threads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chat_threads")


def read_table_by_keys(spark: SparkSession, root: str) -> DataFrame:
    """Typed scan of the thread table restricted to the conversation ids named in thread actions."""
    configure(spark)
    return C.select_by_keys(_threads(spark, root), read_table(spark, root, "thread_actions", ["conversation_id"]))


def list_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation with its message count and first message, ranked by updated_at desc, then id."""
    configure(spark)
    return C.list_conversations(
        _threads(spark, root), read_table(spark, root, "chat_messages", ["conversation_id", "created_at", "id", "role", "content"])
    )


def message_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages per conversation (every role), 0 for conversations without messages."""
    configure(spark)
    return C.message_counts(read_table(spark, root, "chat_threads", ["id"]),
                            read_table(spark, root, "chat_messages", ["conversation_id"]))


def first_messages(spark: SparkSession, root: str) -> DataFrame:
    """The earliest message of each conversation (ties by message id), whatever its role."""
    configure(spark)
    return C.first_messages(read_table(spark, root, "chat_messages", ["conversation_id", "created_at", "id", "role", "content"]))


def conversation_transcripts(spark: SparkSession, root: str) -> DataFrame:
    """Transcripts of the conversations named in thread actions."""
    configure(spark)
    return C.conversation_transcripts(
        _threads(spark, root),
        read_table(spark, root, "chat_messages", ["conversation_id", "created_at", "id", "role", "content"]),
        read_table(spark, root, "thread_actions", ["conversation_id"]),
    )


def _admitted(spark: SparkSession, root: str) -> DataFrame:
    return C.admit_chat_turns(read_table(spark, root, "chat_turns"), read_table(spark, root, "chat_threads", ["id", "status"]))


def admit_chat_turns(spark: SparkSession, root: str) -> DataFrame:
    """Each incoming turn labelled invalid, not_found, cancelled or accepted, in that order of tests."""
    configure(spark)
    return _admitted(spark, root).select("request_id", "conversation_id", "outcome")


def context_windows(spark: SparkSession, root: str, limit: int = C.CONTEXT_LIMIT) -> DataFrame:
    """For each accepted turn, the conversation's oldest ``limit`` earlier messages, then the new message."""
    configure(spark)
    windows = C.context_windows(
        _admitted(spark, root),
        read_table(spark, root, "chat_messages", ["conversation_id", "created_at", "id", "role", "content"]),
        limit,
    )
    return windows.select("request_id", "conversation_id", "history")


def build_messages(spark: SparkSession, root: str, out: str | None = None, batch_id: str | None = None) -> DataFrame:
    """Messages produced by the recorded chat turns; those not stored yet are appended to the message table as one batch."""
    configure(spark)
    out = out or scratch_path(spark, "build_messages")
    rows = materialize(C.build_messages(_admitted(spark, root), assemble_responses(read_table(spark, root, "chat_frames"))))
    store_new(spark, root, out, "chat_messages", rows.select(*C.MESSAGE_COLUMNS), batch_id)
    return rows.select("request_id", "conversation_id", "role", "content", "content_preview", "created_at")


def store_new(spark: SparkSession, root: str, out: str, name: str, rows: DataFrame, batch_id: str | None = None) -> None:
    """Append those of ``rows`` to a table whose ids it does not hold yet, as a batch named after them by default."""
    new = materialize(not_stored(rows, read_continued(spark, root, out, name, ["id"])))
    if not new.isEmpty():
        append_rows(new, out, name, batch_id or content_id(new))


def apply_completed_turns(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Titles and update times after the recorded successful turns, written as a new thread table version."""
    configure(spark)
    out = out or scratch_path(spark, "apply_completed_turns")
    completed = C.completed_turns(_admitted(spark, root), assemble_responses(read_table(spark, root, "chat_frames")))
    updated = C.apply_completed_turns(_threads(spark, root), completed)
    path = write_version(updated, f"{out}/chat_threads")
    return read_written(spark, path, updated).select("id", "title", "status", "updated_at")


def create_conversations(spark: SparkSession, root: str, out: str | None = None, batch_id: str | None = None) -> DataFrame:
    """Validate thread requests; created threads not stored yet are appended to the thread table as one batch."""
    configure(spark)
    out = out or scratch_path(spark, "create_conversations")
    results = materialize(C.create_conversations(read_table(spark, root, "thread_requests")))
    store_new(spark, root, out, "chat_threads", C.created_threads(results), batch_id)
    return results


def cancel_conversations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply cancel requests; writes the new thread table version and the requests for unknown ids."""
    configure(spark)
    out = out or scratch_path(spark, "cancel_conversations")
    updated, unknown = C.cancel_conversations(_threads(spark, root), read_table(spark, root, "thread_actions"))
    write_table(unknown, f"{out}/errors/cancel_unknown_ids")
    path = write_version(updated, f"{out}/chat_threads")
    return read_written(spark, path, updated).select("id", "status", "updated_at")


def _write_cascade(spark: SparkSession, root: str, out: str, removed: DataFrame, threads: DataFrame) -> DataFrame:
    """Write new versions of the three tables without the removed conversations, in one step; return kept/removed counts."""
    before = {name: read_table(spark, root, name) for name in ("chat_threads", "chat_messages", "inference_logs")}
    logs = C.without_conversations(before["inference_logs"], removed)
    after = {
        "chat_threads": (threads, None),
        "chat_messages": (C.without_conversations(before["chat_messages"], removed), None),
        "inference_logs": (logs.withColumn("requested_date", utc_date(F.col("requested_at"))), ["requested_date"]),
    }
    sizes = {name: rows.select("id").count() for name, rows in before.items()}
    number = write_versions(after, out)
    kept = {name: read_written(spark, f"{out}/{name}/version={number}", rows).count() for name, (rows, _) in after.items()}
    return spark.createDataFrame([(name, n, sizes[name] - n) for name, n in kept.items()], "table_name string, rows_kept bigint, rows_removed bigint")


def delete_conversations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Delete the conversations named by delete requests and cascade to their messages and logs."""
    configure(spark)
    out = out or scratch_path(spark, "delete_conversations")
    threads = _threads(spark, root)
    found, unknown = C.delete_targets(threads, read_table(spark, root, "thread_actions"))
    removed = materialize(found)
    write_table(unknown, f"{out}/errors/delete_unknown_ids")
    return _write_cascade(spark, root, out, removed, C.without_conversations(threads, removed, "id"))


def apply_thread_actions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply cancel and delete requests in time order, cascading deletes; one outcome per request."""
    configure(spark)
    out = out or scratch_path(spark, "apply_thread_actions")
    threads = _threads(spark, root)
    outcomes = materialize(C.sequence_actions(threads, read_table(spark, root, "thread_actions")))
    removed = outcomes.where(F.col("outcome") == "deleted").select(F.col("conversation_id").alias("id"))
    _write_cascade(spark, root, out, removed, C.apply_sequenced(threads, outcomes))
    results = outcomes.select("action_id", "conversation_id", "action", "outcome")
    write_table(results, f"{out}/thread_action_results")
    return read_written(spark, f"{out}/thread_action_results", results)


def chat_sittings(spark: SparkSession, root: str) -> DataFrame:
    """Each conversation's sittings: when it was used without a break of more than 30 minutes, and how much."""
    configure(spark)
    return C.chat_sittings(read_table(spark, root, "chat_messages", ["conversation_id", "created_at"]),
                           read_table(spark, root, "inference_logs", ["conversation_id", "requested_at", "status", "total_tokens"]))


def import_conversations(
    spark: SparkSession, root: str, out: str | None = None, provider: str = "OPENAI", imported_at: dt.datetime | None = None
) -> DataFrame:
    """Move the chats of ``<root>/conversations.parquet`` (conv_id, turn, role, text) into the thread and message tables.

    Threads get ``provider`` and its default model. Rows that cannot be messages go to ``<out>/rejected_messages``
    with the reason. What was imported before is not stored again. Returns one row per conv_id.
    """
    if provider not in PROVIDERS:
        raise ValueError(f"provider must be one of {', '.join(PROVIDERS)}")
    configure(spark)
    out, at = out or scratch_path(spark, "import_conversations"), imported_at or dt.datetime.now(dt.timezone.utc)
    judged = imports.judged_rows(spark.read.parquet(table_path(root, "conversations")))
    found = materialize(imports.imported_conversations(judged))
    # Threads first, so that no message is ever without its conversation.
    store_new(spark, root, out, "chat_threads", imports.imported_threads(found, provider, at))
    store_new(spark, root, out, "chat_messages", imports.imported_messages(found, at))
    write_version(judged.where("reason is not null"), f"{out}/rejected_messages")
    return found.select("conv_id", "title", F.transform(
        "messages", lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content"), m["content_preview"].alias("content_preview"))
    ).alias("messages"), "rejected")
