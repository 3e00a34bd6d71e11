"""Ingest jobs over the raw body table: parsing, validation, batch and single-log ingest, audits.

Created rows are appended to the log table under ``out``, partitioned by request
date and batch id, and receipts to ``<out>/receipts``.  A batch is named after
its input unless the caller names it: the same bodies are the same batch, which
adds no row twice, and other bodies are another one.  The stored request ids a
batch is checked against are the log table and its archive plus every other
batch already appended under ``out``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.operators import ingest as I
from callscope.session import configure, materialize, scratch_path
from callscope.sources.sinks import append_batch, read_written
from callscope.sources.keys import LOOKUP_IDS, RequestIndex, archived_requests
from callscope.sources.tables import append_rows, content_id, has_batch, read_continued, read_table, spread

RECEIPT_COLUMNS = ["arrival_seq", "pos", "request_id", "outcome", "log_id"]
RECEIPT_SCHEMA = "arrival_seq bigint, pos int, request_id string, outcome string, log_id string, batch_id string"


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return I.parse_log_payloads(spread(read_table(spark, root, "log_payloads")))


def parse_log_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Every raw body parsed strictly: whether it is JSON, its kind (envelope, object, other) and requestId."""
    return _parsed(spark, root).select("arrival_seq", "is_json", "kind", "request_id")


def explode_log_batches(spark: SparkSession, root: str) -> DataFrame:
    """Envelope bodies split into one row per entry with its position; envelopes without a logs array flagged."""
    return I.explode_log_batches(_parsed(spark, root))


def _entries(spark: SparkSession, root: str) -> DataFrame:
    return I.entries_of_objects(I.log_entries(_parsed(spark, root)))


def validate_logs(spark: SparkSession, root: str) -> DataFrame:
    """Every log entry checked against the ingest rules, with the list of failing fields."""
    return _entries(spark, root).select("arrival_seq", "pos", "errors", "valid")


def validate_batches(spark: SparkSession, root: str) -> DataFrame:
    """Each envelope accepted or rejected whole: an array of at most 100 entries, none invalid."""
    return I.validate_batches(_parsed(spark, root))


def normalize_logs(spark: SparkSession, root: str) -> DataFrame:
    """Valid entries as storable rows: parsed times, derived totals, redacted previews, and a storable flag."""
    valid = _entries(spark, root).where("valid")
    return I.normalize(valid).select("arrival_seq", "pos", *I.NORMALIZED_COLUMNS, "storable")


def split_orphan_logs(spark: SparkSession, root: str) -> DataFrame:
    """Valid entries flagged as orphans when their conversation id is no thread id."""
    valid = I.entry_keys(_entries(spark, root).where("valid"))
    ids = read_table(spark, root, "chat_threads", ["id"])
    j = valid.join(ids, valid.conversation_id == ids.id, "left")
    return j.select("arrival_seq", "pos", "conversation_id", F.col("id").isNull().alias("orphan"))


def dedup_logs(spark: SparkSession, root: str) -> DataFrame:
    """The first write of each request id not already stored, with the number of copies sent."""
    entries = I.entry_keys(_entries(spark, root)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stored = relevant_stored_keys(entries, read_table(spark, root, "inference_logs", ["request_id"]))
        return materialize(I.dedup_logs(entries, stored))
    finally:
        entries.unpersist()


def duplicate_request_audit(spark: SparkSession, root: str) -> DataFrame:
    """Request ids sent more than once (or already stored): copies, first arrival and distinct variants."""
    copies = materialize(I.request_copies(_parsed(spark, root)))
    return I.duplicate_request_audit(copies, stored_keys_for(copies.select("request_id"), read_table(spark, root, "inference_logs", ["request_id"])))


def ingest_entries(parsed: DataFrame, envelopes: bool, singles: bool) -> DataFrame:
    """The entries one ingest run considers: entries of accepted envelopes and/or every other body.

    Entries of rejected envelopes are dropped whole; a body that is not a
    JSON object stays as one invalid single entry.
    """
    entries = I.entry_keys(I.log_entries(parsed))
    keep = F.lit(False)
    if envelopes:
        keep = keep | (F.col("in_batch") & F.col("batch_accepted"))
    if singles:
        keep = keep | ~F.col("in_batch")
    return entries.where(keep)


def classify_once(entries: DataFrame, thread_ids: DataFrame, stored: DataFrame, order=None) -> DataFrame:
    """Classify ``entries`` and checkpoint the result.

    The flagged entries are read twice (for the winners and for the join
    back).  They are persisted for that: the cached rows keep their
    partitioning by request id, so neither read shuffles them again or
    parses the bodies again, and a lost executor only recomputes its blocks.
    """
    flagged = I.flag_entries(entries, thread_ids, stored, order).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Fill the cache once; otherwise both readers start computing it at the same time.
        flagged.count()
        return materialize(I.assign_outcomes(flagged))
    finally:
        flagged.unpersist()


# Most distinct incoming request ids shipped whole to every task to pick their stored keys.
INCOMING_KEYS_MAX = 1_000_000


def stored_keys_for(keys: DataFrame, stored: DataFrame, max_keys: int = INCOMING_KEYS_MAX) -> DataFrame:
    """The stored rows whose key is among ``keys`` (a DataFrame of that one column).

    When there are at most ``max_keys`` distinct ids (checked first), they
    are broadcast and the stored keys are filtered by them during the scan,
    so the stored table is never shuffled.  Above the bound the stored keys
    are returned whole and the later join shuffles both sides.
    """
    key = keys.columns[0]
    incoming = keys.where(F.col(key).isNotNull()).distinct()
    if incoming.count() > max_keys:
        return stored
    return stored.join(F.broadcast(incoming), key, "left_semi")


def not_stored(rows: DataFrame, stored: DataFrame, key: str = "id") -> DataFrame:
    """The ``rows`` whose ``key`` is not yet in ``stored``."""
    return rows.join(stored_keys_for(rows.select(key), stored.select(key)), key, "left_anti").select(*rows.columns)


def relevant_stored_keys(entries: DataFrame, stored: DataFrame, max_keys: int = INCOMING_KEYS_MAX) -> DataFrame:
    """The stored (request_id, id) rows that valid incoming entries can match."""
    return stored_keys_for(entries.where(F.col("valid")).select("request_id"), stored, max_keys)


def stored_requests(spark: SparkSession, root: str, out: str, entries: DataFrame, batch_id: str) -> DataFrame:
    """request_id and id of the stored and archived logs that valid ``entries`` can match, but for the batch's own.

    A small batch looks its ids up in the index of request ids when ``out`` has one.
    """
    index = RequestIndex(spark, root, out)
    if index.exists():
        ids = entries.where("valid").select("request_id").distinct().limit(LOOKUP_IDS + 1).collect()
        if len(ids) <= LOOKUP_IDS:
            index.refresh()
            return index.stored_among([r.request_id for r in ids], except_batch=batch_id)
    stored = read_continued(spark, root, out, "inference_logs", ["request_id", "id"], except_batch=batch_id)
    for place in {root.rstrip("/"), out.rstrip("/")}:
        stored = stored.unionByName(archived_requests(spark, place))
    return relevant_stored_keys(entries, stored)


def classify_entries(spark: SparkSession, entries: DataFrame, root: str, out: str, batch_id: str, order=None) -> DataFrame:
    """``entries`` with their outcomes, given the stored threads and logs but for the rows of batch ``batch_id``.

    The entries are parsed once and cached while their request ids pick the
    relevant stored keys.
    """
    entries = entries.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stored = stored_requests(spark, root, out, entries, batch_id)
        return classify_once(entries, read_table(spark, root, "chat_threads", ["id"]), stored, order)
    finally:
        entries.unpersist()


def append_classified(spark: SparkSession, classified: DataFrame, out: str, batch_id: str) -> DataFrame:
    """Append the created rows and the receipts of ``classified`` entries as batch ``batch_id``; return the receipts."""
    append_rows(I.created_rows(classified), out, "inference_logs", batch_id, "request_id", ["requested_date"])
    append_batch(classified.select(*RECEIPT_COLUMNS), f"{out}/receipts", batch_id)
    receipts = read_written(spark, f"{out}/receipts", RECEIPT_SCHEMA)
    return receipts.where(F.col("batch_id") == batch_id).select(*RECEIPT_COLUMNS)


def run_ingest(
    spark: SparkSession, entries: DataFrame, root: str, out: str, batch_id: str
) -> DataFrame:
    """Classify ``entries``, append the created rows and the receipts as batch ``batch_id``; return the receipts.

    The classified rows are checkpointed once, so the stored rows and the
    receipts come from the same computation.
    """
    return append_classified(spark, classify_entries(spark, entries, root, out, batch_id), out, batch_id)


def ingest_batches(
    spark: SparkSession, root: str, out: str | None = None, batch_id: str | None = None, classified: DataFrame | None = None
) -> DataFrame:
    """Envelope bodies to stored logs and one receipt per entry of each accepted envelope.

    A caller that has classified the entries already passes them as ``classified``.
    """
    configure(spark)
    out = out or scratch_path(spark, "ingest_batches")
    batch_id = batch_id or f"envelopes-{content_id(read_table(spark, root, 'log_payloads'))}"
    if classified is None:
        entries = ingest_entries(_parsed(spark, root), envelopes=True, singles=False)
        classified = classify_entries(spark, entries, root, out, batch_id)
    return append_classified(spark, classified, out, batch_id)


def ingest_logs(
    spark: SparkSession, root: str, out: str | None = None, batch_id: str | None = None, classified: DataFrame | None = None
) -> DataFrame:
    """Single-log bodies (every body that is not an envelope) to stored logs and one outcome per body.

    A caller that has classified the entries already passes them as ``classified``.
    """
    configure(spark)
    out = out or scratch_path(spark, "ingest_logs")
    batch_id = batch_id or f"singles-{content_id(read_table(spark, root, 'log_payloads'))}"
    if classified is None:
        entries = ingest_entries(_parsed(spark, root), envelopes=False, singles=True)
        classified = classify_entries(spark, entries, root, out, batch_id)
    return append_classified(spark, classified, out, batch_id).select("arrival_seq", "request_id", "outcome", "log_id")


APPENDED_COLUMNS = ["request_id", "conversation_id", "status", "latency_ms", "total_tokens", "requested_at", "created_at"]


def append_logs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run envelope ingest, then single-log ingest (which sees the envelopes' new rows as stored); return the table.

    Both runs share one pass over the bodies, the threads and the stored
    logs: with all envelope entries ordered before the single bodies, a
    request id that an envelope creates is taken for them.  A replay looks
    the stored logs up for each run, as a run leaves out its own earlier rows
    but not those of the other.
    """
    configure(spark)
    out = out or scratch_path(spark, "append_logs")
    content = content_id(read_table(spark, root, "log_payloads"))
    envelopes, singles = f"envelopes-{content}", f"singles-{content}"
    if any(has_batch(spark, place, "inference_logs", batch) for place in (root, out) for batch in (envelopes, singles)):
        ingest_batches(spark, root, out, envelopes)
        ingest_logs(spark, root, out, singles)
    else:
        entries = ingest_entries(_parsed(spark, root), envelopes=True, singles=True)
        order = F.struct(~F.col("in_batch"), I.order_key())
        classified = classify_entries(spark, entries, root, out, envelopes, order)
        ingest_batches(spark, root, out, envelopes, classified.where("in_batch"))
        ingest_logs(spark, root, out, singles, classified.where(~F.col("in_batch")))
    return read_continued(spark, root, out, "inference_logs", APPENDED_COLUMNS)
