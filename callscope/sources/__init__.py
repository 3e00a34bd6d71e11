"""Typed scans of the telemetry tables and the writers for their new versions."""

from callscope.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
