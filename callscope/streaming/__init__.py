"""Structured Streaming jobs.

Each ``start_*`` function starts a query and returns it; each ``*_job``
function runs its query over everything available (``availableNow``), waits
for it and returns the result table.  Progress lives in a checkpoint folder,
so a restarted query resumes without losing or repeating input, and every
micro-batch writes only partitions named by its own batch id, so a replayed
micro-batch reproduces its output instead of adding to it.
"""
