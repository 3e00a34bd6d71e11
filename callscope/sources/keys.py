"""An index of stored request ids, in which a small batch finds its own without reading all of them.

The index holds its keys in segments. A segment spreads them over folders by hash and sorts each folder
by id, with a Bloom filter per file, so a lookup opens the folders of its ids only and reads the pages
that can hold them. Batches appended since are read beside the segments; once there are ``FOLD_BATCHES``
of them they become a segment, together with the segments that are no larger. So a history ten times as
long adds a few segments, and the bytes that a lookup reads stay about the same.

A new snapshot of the log table makes the index stale; the next lookup builds it again.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.sources.sinks import path_exists, plus_columns, read_latest, read_written, subfolders, write_version
from callscope.sources.tables import newest_version, read_table

# Most distinct ids of one lookup; a larger batch is better served by a scan.
LOOKUP_IDS = 10_000
KEYS_PER_FOLDER = 1_000_000
FOLD_BATCHES = 16

KEY_SCHEMA = "request_id string, id string, batch_id string"
# One row per segment (its keys and folders) and one per appended batch that segments cover.
STATE_SCHEMA = "snapshot string, segment int, keys long, folders int, batch string"
IN_FILTER = "spark.sql.parquet.pushdown.inFilterThreshold"


def archived_requests(spark: SparkSession, root: str) -> DataFrame:
    """request_id and id of the logs that were moved to the archive; their ids stay taken."""
    path = f"{root.rstrip('/')}/inference_logs_archive"
    return read_written(spark, path, plus_columns(spark.createDataFrame([], "request_id string, id string"),
                                                  requested_date="date", batch_id="string")).select("request_id", "id")


def _batches(spark: SparkSession, roots: list[str]) -> list[str]:
    """Folders of the batches appended to the log table since its newest snapshot."""
    tables = [f"{root}/inference_logs/since={newest_version(spark, root, 'inference_logs')}" for root in roots]
    return [part for table in tables for batch in subfolders(spark, table, "batch_id=") for part in subfolders(spark, batch, "part=")]


def _keys_of(spark: SparkSession, batches: list[str]) -> Iterator[DataFrame]:
    """The keys of some appended batches, one frame per table that holds them."""
    for table in sorted({batch.rpartition("/batch_id=")[0] for batch in batches}):
        paths = [batch for batch in batches if batch.startswith(f"{table}/")]
        yield spark.read.schema(KEY_SCHEMA).option("basePath", table).parquet(*paths).select("request_id", "id", "batch_id")


class RequestIndex:
    """The request ids stored in ``root`` and in what jobs append under ``out``, where the index lies as well."""

    def __init__(self, spark: SparkSession, root: str, out: str):
        self.spark, self.root, self.out = spark, root.rstrip("/"), out.rstrip("/")
        self.folder, self.roots = f"{self.out}/request_ids", sorted({self.root, self.out})

    def exists(self) -> bool:
        return path_exists(self.spark, self.folder)

    def _state(self) -> tuple[list, set[str]]:
        """(segments, covered batches) as they fit the log table now; both empty when there is no such index."""
        snapshot = " ".join(str(newest_version(self.spark, root, "inference_logs")) for root in self.roots)
        rows = [r for r in read_latest(self.spark, f"{self.folder}/state", STATE_SCHEMA).collect() if r.snapshot == snapshot]
        return [r for r in rows if r.segment is not None], {r.batch for r in rows if r.batch is not None}

    def _add_segment(self, keys: DataFrame, count: int, segments: list, covered: set[str]) -> None:
        """Write ``keys`` as a segment that replaces all but ``segments``, and note what is covered now."""
        number = 1 + max((int(p.rpartition("=")[2]) for p in subfolders(self.spark, f"{self.folder}/keys", "segment=")), default=-1)
        folders = count // KEYS_PER_FOLDER + 1
        placed = keys.withColumn("folder", F.pmod(F.xxhash64("request_id"), F.lit(folders)).cast("int"))
        placed.repartition(folders, "folder").sortWithinPartitions("folder", "request_id").write.partitionBy("folder").option(
            "parquet.bloom.filter.enabled#request_id", "true").option("parquet.page.size", 1 << 16).parquet(f"{self.folder}/keys/segment={number}")
        snapshot = " ".join(str(newest_version(self.spark, root, "inference_logs")) for root in self.roots)
        rows = [(snapshot, s.segment, s.keys, s.folders, None) for s in segments] + [(snapshot, number, count, folders, None)]
        state = self.spark.createDataFrame(rows + [(snapshot, None, None, None, b) for b in sorted(covered)], STATE_SCHEMA)
        write_version(state.coalesce(1), f"{self.folder}/state")

    def refresh(self) -> None:
        """Build the index where there is none that fits, and fold in batches once there are enough of them."""
        segments, covered = self._state()
        batches = _batches(self.spark, self.roots)
        new = [b for b in batches if b not in covered]
        if segments and len(new) < FOLD_BATCHES:
            return
        if segments:
            parts = list(_keys_of(self.spark, new))
            count = sum(part.count() for part in parts)
            while segments and segments[-1]["keys"] <= count:
                last = segments.pop()
                parts.append(self._read(last))
                count += last["keys"]
        else:
            stored = read_table(self.spark, self.root, "inference_logs", ["request_id", "id"], appended=False)
            archived = [archived_requests(self.spark, root) for root in self.roots]
            parts = [rows.withColumn("batch_id", F.lit(None).cast("string")) for rows in (stored, *archived)] + list(_keys_of(self.spark, new))
            count = sum(part.count() for part in parts)
        keys = parts[0]
        for part in parts[1:]:
            keys = keys.unionByName(part)
        self._add_segment(keys, count, segments, covered | set(new))

    def _read(self, segment, folders: list[int] | None = None) -> DataFrame:
        path = f"{self.folder}/keys/segment={segment.segment}"
        keys = self.spark.read.schema(f"{KEY_SCHEMA}, folder int").parquet(path)
        return (keys if folders is None else keys.where(F.col("folder").isin(folders))).select("request_id", "id", "batch_id")

    def scans(self, ids: list[str]) -> list[DataFrame]:
        """The reads that find ``ids``: one per segment, and what was appended since."""
        quoted = ", ".join("'" + i.replace("\\", "\\\\").replace("'", "\\'") + "'" for i in ids)
        named = F.expr(f"request_id in ({quoted})")
        segments, covered = self._state()
        hashes = [r[0] for r in self.spark.createDataFrame([(i,) for i in ids], "request_id string").select(F.xxhash64("request_id")).collect()]
        new = [b for b in _batches(self.spark, self.roots) if b not in covered]
        found = [self._read(s, sorted({h % s.folders for h in hashes})) for s in segments]
        return [keys.where(named) for keys in (*found, *_keys_of(self.spark, new))]

    def stored_among(self, ids: list[str], except_batch: str | None = None) -> DataFrame:
        """request_id and id of those of ``ids`` (at most ``LOOKUP_IDS``) that are stored, but for one batch's own."""
        rows, before = [], self.spark.conf.get(IN_FILTER)
        # Every id takes part in the choice of pages, not only their range.
        self.spark.conf.set(IN_FILTER, str(LOOKUP_IDS))
        try:
            for scan in self.scans(ids) if ids else []:
                rows += [(r.request_id, r.id) for r in scan.collect() if r.batch_id is None or r.batch_id != except_batch]
        finally:
            self.spark.conf.set(IN_FILTER, before)
        return self.spark.createDataFrame(sorted(set(rows)), "request_id string, id string")
