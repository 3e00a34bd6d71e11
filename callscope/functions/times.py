"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_hour(ts: Column) -> Column:
    """The UTC hour holding ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def millis_between(start: Column, end: Column) -> Column:
    """Whole milliseconds from ``start`` to ``end``."""
    return F.unix_millis(end) - F.unix_millis(start)


def iso_utc(ts: Column) -> Column:
    """ISO-8601 text with milliseconds and a Z suffix (the session zone is UTC, see ``configure``)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
