"""Join helpers that keep broadcasts to sides of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table (in rows) that is shipped whole to every task.
BROADCAST_MAX_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged.

    The count is one cheap job over a lookup table.  Above the bound the join
    stays a shuffle join, which AQE may still turn into a broadcast at runtime.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
