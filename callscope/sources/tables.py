"""Typed scans of the telemetry tables under a table root.

A table root is a folder (any Hadoop file system URI) holding one Parquet
dataset per table, named ``<table>.parquet``.  Jobs that change a table add to
``<table>/`` beside it: whole snapshots as ``version=<n>``, and batches of new
rows as ``since=<n>``, after the snapshot they follow (-1: none yet).  A table is
its newest finished snapshot, or else the given dataset, plus the batches since;
so a job run with ``out`` equal to ``root`` leaves tables that the next job goes
on with.  Jobs that write the same table must run one after the other.  Scans use
the declared schema, so Spark prunes columns and pushes filters into the reader.

Files of a batch appear all at once and never change.  A stream of a table therefore
reads the given files and every batch, before and after any snapshot, each row once.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from callscope.schemas import TABLES
from callscope.sources.sinks import is_file, path_exists, publish_batch, versions

# Tables that jobs append batches to.
GROWING_TABLES = ("chat_threads", "chat_messages", "inference_logs")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def newest_version(spark: SparkSession, root: str, name: str) -> int:
    """The number of a table's newest snapshot, -1 without one."""
    return (versions(spark, f"{root.rstrip('/')}/{name}") or [-1])[-1]


def _newest(spark: SparkSession, root: str, name: str) -> tuple[str, int]:
    """The folder of a table's snapshots and batches, and its newest snapshot's number."""
    return f"{root.rstrip('/')}/{name}", newest_version(spark, root, name)


def read_table(
    spark: SparkSession, root: str, name: str, columns: list[str] | None = None, except_batch: str | None = None,
    requested: tuple[dt.datetime | None, dt.datetime | None] | None = None, appended: bool = True,
) -> DataFrame:
    """Scan table ``name`` under ``root`` as it stands now, with its declared schema.

    ``columns`` narrows the projection so only those Parquet columns are read.
    ``except_batch`` leaves out one appended batch, for a job that writes it again.
    ``requested`` keeps logs from a time on and before another (None: no bound); where
    logs are stored by request date, folders of other days are not opened.
    Without ``appended`` it is the newest snapshot or given dataset alone.
    """
    folder, newest = _newest(spark, root, name)
    path = table_path(root, name) if newest < 0 else f"{folder}/version={newest}"
    df = spark.read.schema(TABLES[name]).parquet(path)
    df = _requested_within(df, requested).select(*(columns or TABLES[name].names))
    new = appended_rows(spark, root, name, except_batch) if appended else None
    return df if new is None else df.unionByName(_requested_within(new, requested).select(*df.columns))


def _requested_within(logs: DataFrame, times: tuple[dt.datetime | None, dt.datetime | None] | None) -> DataFrame:
    begin, end = times or (None, None)
    dated = "requested_date" in logs.columns
    if begin is not None:
        logs = logs.where(F.col("requested_at") >= F.lit(begin))
        logs = logs.where(F.col("requested_date") >= F.lit(_utc_day(begin))) if dated else logs
    if end is not None:
        logs = logs.where(F.col("requested_at") < F.lit(end))
        logs = logs.where(F.col("requested_date") <= F.lit(_utc_day(end))) if dated else logs
    return logs


def _utc_day(time: dt.datetime) -> dt.date:
    return (time.astimezone(dt.timezone.utc) if time.tzinfo else time).date()


def appended_rows(spark: SparkSession, root: str, name: str, except_batch: str | None = None) -> DataFrame | None:
    """The rows appended to a table since its newest snapshot, or None when there are none."""
    folder, newest = _newest(spark, root, name)
    path = f"{folder}/since={newest}"
    if not path_exists(spark, path):
        return None
    rows = spark.read.schema(T.StructType([*TABLES[name].fields, T.StructField("batch_id", T.StringType())])).parquet(path)
    return rows.where(F.col("batch_id") != except_batch) if except_batch else rows


def read_continued(
    spark: SparkSession, root: str, out: str, name: str, columns: list[str], except_batch: str | None = None
) -> DataFrame:
    """A table of ``root`` plus the rows that jobs writing to ``out`` have appended to it."""
    df = read_table(spark, root, name, columns, except_batch)
    new = None if out.rstrip("/") == root.rstrip("/") else appended_rows(spark, out, name, except_batch)
    return df if new is None else df.unionByName(new.select(*columns))


def content_id(rows: DataFrame) -> str:
    """A name that the same rows always get, in any order, and other rows do not."""
    each = F.xxhash64(*rows.columns)
    found = rows.agg(F.count("*"), F.sum(each.cast("decimal(38, 0)")), F.bit_xor(each)).first()
    return hashlib.md5(repr([str(value) for value in found]).encode()).hexdigest()[:16]


def has_batch(spark: SparkSession, root: str, name: str, batch_id: str) -> bool:
    """Whether batch ``batch_id`` has been appended to a table since its newest snapshot."""
    folder, newest = _newest(spark, root, name)
    return path_exists(spark, f"{folder}/since={newest}/batch_id={batch_id}")


def append_rows(df: DataFrame, out: str, name: str, batch_id: str, key: str = "id", partition_by: list[str] | None = None) -> None:
    """Append ``df`` to a table as batch ``batch_id``, without rows whose ``key`` that batch has added before."""
    spark = df.sparkSession
    folder, newest = _newest(spark, out, name)
    path = f"{folder}/since={newest}"
    if path_exists(spark, f"{path}/batch_id={batch_id}"):
        added = appended_rows(spark, out, name).where(F.col("batch_id") == batch_id)
        df = df.join(added.select(key), key, "left_anti").select(*df.columns)
        if df.isEmpty():
            return
    publish_batch(df, path, batch_id, partition_by)


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream: its given files, and every batch that jobs have appended or will append.

    What later snapshots change or remove is not taken back.
    """
    def reader() -> DataStreamReader:
        new = spark.readStream.schema(TABLES[name])
        return new.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else new

    path = table_path(root, name)
    # A table kept as one Parquet file is streamed from its folder, keeping that file only.
    if is_file(spark, path):
        folder, _, leaf = path.rpartition("/")
        given = reader().option("pathGlobFilter", leaf).parquet(folder)
    else:
        given = reader().parquet(path)
    if name not in GROWING_TABLES:
        return given
    return given.unionByName(reader().option("recursiveFileLookup", "true").parquet(f"{root.rstrip('/')}/{name}/since=*"))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its scan yields fewer partitions than cores.

    CPU-heavy row work (JSON parsing, regex redaction) on a small file would
    otherwise run in one task; a large input already has enough splits and
    is left as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
