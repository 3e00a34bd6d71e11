"""Jobs over stored text: redaction, preview backfill, error scrubbing, leak audit, search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions.times import utc_date
from callscope.operators import text as X
from callscope.operators.related import related_conversations
from callscope.session import configure, scratch_path
from callscope.sources.sinks import read_written, write_version
from callscope.sources.tables import read_table, spread

SEARCH_TERM = "Café"


def redact_pii(spark: SparkSession, root: str) -> DataFrame:
    """Every message's content with the server's six rules applied."""
    configure(spark)
    return X.redact_pii(spread(read_table(spark, root, "chat_messages", ["id", "content"])))


def make_previews(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Backfill message previews under the current rule and write the new message table version."""
    configure(spark)
    out = out or scratch_path(spark, "make_previews")
    messages = X.with_previews(spread(read_table(spark, root, "chat_messages")))
    path = write_version(messages, f"{out}/chat_messages")
    return read_written(spark, path, messages).select("id", "content_preview")


def scrub_error_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Redact stored error messages and write the new log table version, partitioned by request date."""
    configure(spark)
    out = out or scratch_path(spark, "scrub_error_messages")
    logs = X.scrub_error_messages(spread(read_table(spark, root, "inference_logs")))
    dated = logs.withColumn("requested_date", utc_date(F.col("requested_at")))
    path = write_version(dated, f"{out}/inference_logs", ["requested_date"])
    return read_written(spark, path, dated).where(F.col("error_message").isNotNull()).select("id", "error_message")


def pii_leak_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per audited text column: non-null values and values that still hold what the server rules redact."""
    configure(spark)
    return X.pii_leak_audit(
        spread(read_table(spark, root, "chat_messages", ["content"])),
        read_table(spark, root, "chat_threads", ["title"]),
        spread(read_table(spark, root, "inference_logs", ["error_message", "metadata", "input_preview", "output_preview"])),
    )


def search_messages(spark: SparkSession, root: str, term: str = SEARCH_TERM) -> DataFrame:
    """Messages whose content contains ``term``, case-insensitively and without accent folding."""
    configure(spark)
    messages = spread(read_table(spark, root, "chat_messages", ["id", "conversation_id", "role", "content", "created_at"]))
    return X.search_messages(messages, term)


def find_related_chats(spark: SparkSession, root: str) -> DataFrame:
    """For each titled request to open a conversation, the five existing ones whose messages match the title best."""
    configure(spark)
    messages = spread(read_table(spark, root, "chat_messages", ["conversation_id", "content"]))
    return related_conversations(read_table(spark, root, "thread_requests", ["request_key", "title"]), messages)
