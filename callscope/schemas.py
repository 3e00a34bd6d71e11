"""Declared schemas of the stored tables and of the raw inputs.

Scans use these instead of inferring, so a job fails fast when a file does not
hold what the table declares.
"""

from __future__ import annotations

from pyspark.sql import types as T

PROVIDERS = ("ANTHROPIC", "OPENAI", "GEMINI")
LOG_STATUSES = ("SUCCESS", "ERROR", "CANCELLED", "TIMEOUT")
THREAD_STATUSES = ("ACTIVE", "CANCELLED", "COMPLETED")
ROLES = ("user", "assistant", "system")

# Model used when a conversation is opened without one.
DEFAULT_MODELS = {
    "ANTHROPIC": "claude-sonnet-4-20250514",
    "OPENAI": "gpt-4o-mini",
    "GEMINI": "gemini-1.5-flash",
}

INT32_MAX = 2147483647


def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, I, L, TS, B = T.StringType(), T.IntegerType(), T.LongType(), T.TimestampType(), T.BooleanType()

CHAT_THREADS = _s(
    ("id", S), ("title", S), ("provider", S), ("model", S), ("status", S),
    ("created_at", TS), ("updated_at", TS),
)

CHAT_MESSAGES = _s(
    ("id", S), ("conversation_id", S), ("role", S), ("content", S),
    ("content_preview", S), ("created_at", TS),
)

INFERENCE_LOGS = _s(
    ("id", S), ("conversation_id", S), ("request_id", S), ("provider", S), ("model", S),
    ("status", S), ("latency_ms", I), ("input_tokens", I), ("output_tokens", I),
    ("total_tokens", I), ("cost_usd_micro", L), ("requested_at", TS), ("responded_at", TS),
    ("input_preview", S), ("output_preview", S), ("error_code", S), ("error_message", S),
    ("metadata", S), ("created_at", TS),
)

LOG_PAYLOADS = _s(("arrival_seq", L), ("received_at", TS), ("body", S))

CHAT_TURNS = _s(("request_id", S), ("conversation_id", S), ("message", S), ("sent_at", TS))

PROVIDER_CHUNKS = _s(("request_id", S), ("provider", S), ("seq", I), ("body", S))

TIMED_CHUNKS = _s(("request_id", S), ("provider", S), ("seq", I), ("received_at", TS), ("body", S))

CHAT_FRAMES = _s(("request_id", S), ("seq", I), ("line", S))

TIMED_FRAMES = _s(("request_id", S), ("seq", I), ("received_at", TS), ("line", S))

LLM_CALLS = _s(
    ("request_id", S), ("conversation_id", S), ("origin", S), ("provider", S), ("model", S),
    ("requested_at", TS), ("responded_at", TS), ("input_text", S), ("output_text", S),
    ("input_tokens", I), ("output_tokens", I), ("failed", B), ("error", S),
)

THREAD_REQUESTS = _s(
    ("request_key", S), ("provider", S), ("model", S), ("title", S), ("requested_at", TS),
)

THREAD_ACTIONS = _s(("action_id", L), ("conversation_id", S), ("action", S), ("requested_at", TS))

MODEL_PRICES = _s(
    ("provider", S), ("model", S), ("input_usd_micro_per_1k", L), ("output_usd_micro_per_1k", L),
)

TABLES: dict[str, T.StructType] = {
    "chat_threads": CHAT_THREADS,
    "chat_messages": CHAT_MESSAGES,
    "inference_logs": INFERENCE_LOGS,
    "log_payloads": LOG_PAYLOADS,
    "chat_turns": CHAT_TURNS,
    "provider_chunks": PROVIDER_CHUNKS,
    "timed_chunks": TIMED_CHUNKS,
    "chat_frames": CHAT_FRAMES,
    "timed_frames": TIMED_FRAMES,
    "llm_calls": LLM_CALLS,
    "thread_requests": THREAD_REQUESTS,
    "thread_actions": THREAD_ACTIONS,
    "model_prices": MODEL_PRICES,
}
