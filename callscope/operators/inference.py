"""Batch inference with a caller-supplied model function.

The function is called once per request inside Arrow-batched ``mapInPandas``
tasks; each call is timed, and an exception becomes a failed call instead of
failing the job.  Because a retried task calls the model again, callers
should checkpoint or write the result once before using it twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame

from callscope.schemas import LLM_CALLS

Request = dict[str, Any]
Result = Any


def run_inference(
    requests: DataFrame,
    call: Callable[[Request], Result],
    extract_output: Callable[[Result], str | None] | None = None,
    origin: str = "chat",
) -> DataFrame:
    """Call ``call`` for every request and return one captured call per request.

    ``requests`` has request_id, conversation_id, provider, model, body (the
    provider request as JSON text) and input_text.  ``call`` receives a dict
    of those fields; its result's text comes from ``extract_output`` (default:
    the ``text`` key) and its token counts from ``usage`` (input_tokens, else
    prompt_tokens; output_tokens, else completion_tokens).  The output has the
    captured-call columns, ready for ``calls_to_logs``.
    """
    columns = [f.name for f in LLM_CALLS.fields]

    # Helpers are nested so the task function ships whole to Python workers,
    # which then need nothing from this package.
    def tokens(result: Any, first: str, second: str) -> int | None:
        """A token count from the result's usage: ``first`` when present (0 counts), else ``second``."""
        usage = result.get("usage", result) if isinstance(result, dict) else {}
        if not isinstance(usage, dict):
            return None
        value = usage.get(first)
        if value is None:
            value = usage.get(second)
        return int(value) if value is not None else None

    def default_output(result: Any) -> str | None:
        if isinstance(result, dict):
            text = result.get("text")
            return None if text is None else str(text)
        return None if result is None else str(result)

    extract = extract_output or default_output

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for req in pdf.to_dict("records"):
                started = dt.datetime.now(dt.timezone.utc)
                try:
                    result = call(req)
                    ended = dt.datetime.now(dt.timezone.utc)
                    row = dict(output_text=extract(result), input_tokens=tokens(result, "input_tokens", "prompt_tokens"),
                               output_tokens=tokens(result, "output_tokens", "completion_tokens"), failed=False, error=None)
                except Exception as exc:  # a failed model call becomes an ERROR row
                    ended = dt.datetime.now(dt.timezone.utc)
                    row = dict(output_text=None, input_tokens=None, output_tokens=None, failed=True, error=str(exc))
                rows.append(dict(
                    request_id=req.get("request_id"), conversation_id=req.get("conversation_id"), origin=origin,
                    provider=req.get("provider"), model=req.get("model"), requested_at=started, responded_at=ended,
                    input_text=req.get("input_text"), **row,
                ))
            out = pd.DataFrame(rows, columns=columns)
            out["input_tokens"] = out["input_tokens"].astype("Int32")
            out["output_tokens"] = out["output_tokens"].astype("Int32")
            yield out

    return requests.select("request_id", "conversation_id", "provider", "model", "body", "input_text").mapInPandas(
        run, schema=LLM_CALLS
    )
