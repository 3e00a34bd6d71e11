"""callscope: LLM call telemetry on Spark.

Validates, redacts and deduplicates inference logs in batch or as a stream;
computes latency, error, token and provider metrics; builds conversation
summaries, transcripts and context windows; and turns model requests and
responses into uniform call logs.  Every job is a DataFrame plan: the library
declares what to compute and leaves the physical strategy to Spark.

Layout:
    sources/    typed table scans and table writers
    functions/  column expressions (redaction, strict JSON checks, ids, rounding)
    operators/  DataFrame -> DataFrame building blocks
    plans/      whole jobs over a table root, with their side outputs
    streaming/  Structured Streaming versions of the continuous jobs
"""

__version__ = "0.1.0"
