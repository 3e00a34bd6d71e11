"""Jobs over stored text: redaction, previews, leak audits and search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.redaction import has_pii, preview, redact


def redact_pii(messages: DataFrame, profile: str = "server") -> DataFrame:
    """Message content with personal data and secrets replaced by tags: (id, redacted)."""
    return messages.select("id", redact(F.col("content"), profile).alias("redacted"))


def with_previews(messages: DataFrame) -> DataFrame:
    """The message table with ``content_preview`` rebuilt under the current rule (redact, then cut)."""
    return messages.withColumn("content_preview", preview(F.col("content")))


def scrub_error_messages(logs: DataFrame) -> DataFrame:
    """The log table with every stored error message redacted by the server rules (no cut)."""
    return logs.withColumn("error_message", redact(F.col("error_message")))


# Stored text columns that can hold personal data: (table, column).
AUDITED_COLUMNS = (
    ("chat_messages", "content"),
    ("chat_threads", "title"),
    ("inference_logs", "error_message"),
    ("inference_logs", "metadata"),
    ("inference_logs", "input_preview"),
    ("inference_logs", "output_preview"),
)


def pii_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Per column of one table: non-null values and values the server rules would change.

    One scan of the table computes every column's counts.
    """
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"{c}__n"), F.count_if(has_pii(F.col(c))).alias(f"{c}__p")]
    wide = df.agg(*aggs)
    stacked = F.inline(
        F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(f"{c}__n").alias("rows_checked"), F.col(f"{c}__p").alias("rows_with_pii"))
            for c in columns
        ])
    )
    return wide.select(stacked)


def pii_leak_audit(messages: DataFrame, threads: DataFrame, logs: DataFrame) -> DataFrame:
    """Counts of stored values that still hold what the server rules would redact, per audited column."""
    return (
        pii_counts(messages, "chat_messages", ["content"])
        .unionByName(pii_counts(threads, "chat_threads", ["title"]))
        .unionByName(pii_counts(logs, "inference_logs", ["error_message", "metadata", "input_preview", "output_preview"]))
    )


# The two characters whose JVM lower-casing differs from the Unicode simple case mapping
# (capital dotted I, and capital sigma, which becomes final sigma at the end of a word),
# with their simple lower-case forms.
SPECIAL_UPPER = "İΣ"
SIMPLE_LOWER = "iσ"


def simple_lower(text: Column) -> Column:
    """Lower-case by the Unicode simple case mapping (one character to one character, no context)."""
    return F.lower(F.translate(text, SPECIAL_UPPER, SIMPLE_LOWER))


def search_messages(messages: DataFrame, term: str) -> DataFrame:
    """Messages whose content contains ``term``, both lower-cased by simple case mapping; no accent folding."""
    return messages.where(F.contains(simple_lower(F.col("content")), simple_lower(F.lit(term)))).select(
        "id", "conversation_id", "role", "created_at"
    )
