"""Reference SQL for the text jobs, in DuckDB's dialect.

DuckDB's ``\\b`` is already a boundary between ASCII word characters and
anything else, so the rules keep their shape with ``\\b`` in place of the
look-around boundary Spark's Java regex needs.
"""

from callscope.functions.redaction import BOUNDARY, PROFILES


def _duck(tag: str, pattern: str) -> str:
    """A rule in DuckDB's dialect; its matcher needs no help with long words beside an address."""
    if tag == "[EMAIL]":
        return r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
    return pattern.replace(BOUNDARY, r"\b").replace("'", "''")


def _redact_sql(expr: str, profile: str = "server") -> str:
    for tag, pattern in PROFILES[profile]:
        expr = f"regexp_replace({expr}, '{_duck(tag, pattern)}', '{tag}', 'g')"
    return expr


def _preview_sql(expr: str) -> str:
    r = _redact_sql(expr)
    return f"CASE WHEN length({r}) > 200 THEN substr({r}, 1, 200) || '…' ELSE {r} END"


REDACT_PII_SQL = f"SELECT id, {_redact_sql('content')} AS redacted FROM chat_messages"

MAKE_PREVIEWS_SQL = f"SELECT id, {_preview_sql('content')} AS content_preview FROM chat_messages"

SCRUB_ERROR_MESSAGES_SQL = (
    f"SELECT id, {_redact_sql('error_message')} AS error_message FROM inference_logs WHERE error_message IS NOT NULL"
)


def _audit(table: str, column: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, count({column}) AS rows_checked, "
        f"count(*) FILTER (WHERE {_redact_sql(column)} <> {column}) AS rows_with_pii FROM {table}"
    )


PII_LEAK_AUDIT_SQL = "\nUNION ALL\n".join(
    _audit(t, c)
    for t, c in (
        ("chat_messages", "content"), ("chat_threads", "title"), ("inference_logs", "error_message"),
        ("inference_logs", "metadata"), ("inference_logs", "input_preview"), ("inference_logs", "output_preview"),
    )
)

SEARCH_MESSAGES_SQL = """
SELECT id, conversation_id, role, created_at FROM chat_messages
WHERE contains(lower(content), lower('Café'))
"""
