"""Writers for new table versions and side outputs.

Parquet has no in-place update, so a change to a table is written as a new
snapshot folder; appends go to their own partitions so that a replay can
overwrite exactly what it wrote before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Folder beside the tables with one empty file per finished change of several tables.
CHANGES = "_changes"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a complete table version at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions ``df`` holds rows for; other partitions stay.

    Rerunning the same input therefore rewrites the same partitions with the
    same rows instead of appending copies.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )



def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    hadoop_path, fs = _fs(spark, path)
    return bool(fs.exists(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file on its file system."""
    hadoop_path, fs = _fs(spark, path)
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile())


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def subfolders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Paths of the folders directly under ``path`` whose names begin with ``prefix``, sorted."""
    root, fs = _fs(spark, path)
    if not fs.exists(root):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(root) if status.isDirectory()]
    return [f"{path.rstrip('/')}/{name}" for name in sorted(names) if name.startswith(prefix)]


def partition_values(spark: SparkSession, table: str, column: str) -> list[int]:
    """Integer values of the ``column=<n>`` folders directly under ``table``, sorted."""
    return sorted(int(path.rpartition("=")[2]) for path in subfolders(spark, table, f"{column}="))


def versions(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the finished versions under ``table`` (folders named ``version=<n>``)."""
    found, table = partition_values(spark, table, "version"), table.rstrip("/")
    changes = f"{table.rpartition('/')[0]}/{CHANGES}"
    return [n for n in found if path_exists(spark, f"{table}/version={n}/_SUCCESS") or path_exists(spark, f"{changes}/{n}")]


def write_version(df: DataFrame, table: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of ``table`` and return that version's path.

    Readers take the newest complete version, so a failed write never leaves a
    half-written table behind the current one.
    """
    spark = df.sparkSession
    begun = partition_values(spark, table, "version")
    path = f"{table.rstrip('/')}/version={(begun[-1] + 1) if begun else 0}"
    write_table(df, path, partition_by)
    return path


def write_versions(
    tables: dict[str, tuple[DataFrame, list[str] | None]], root: str, added: dict[str, tuple[DataFrame, list[str] | None]] | None = None
) -> int:
    """Write new versions of several tables (name: rows and partition columns) that all take effect at once.

    Their versions share a number and count as finished when the one file named by it exists, which is
    made last. A run that ends before leaves every table as it was. ``added`` rows take effect with them
    but lie beside the version as a batch, where streams find new rows. Returns the number.
    """
    root = root.rstrip("/")
    spark = next(iter(tables.values()))[0].sparkSession
    number = 1 + max((n for name in tables for n in partition_values(spark, f"{root}/{name}", "version")), default=-1)
    while path_exists(spark, f"{root}/{CHANGES}/{number}"):
        number += 1
    for name, (rows, partition_by) in tables.items():
        writer = rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(f"{root}/{name}/version={number}")
    for name, (rows, partition_by) in (added or {}).items():
        publish_batch(rows, f"{root}/{name}/since={number}", f"change-{number}", partition_by)
    done, fs = _fs(spark, f"{root}/{CHANGES}/{number}")
    fs.mkdirs(done.getParent())
    fs.create(done, False).close()
    return number


def read_latest(spark: SparkSession, table: str, schema=None) -> DataFrame | None:
    """The newest version of ``table``; when it has none yet, an empty table with ``schema`` (or None without one)."""
    done = versions(spark, table)
    if not done:
        return spark.createDataFrame([], schema) if schema is not None else None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{table.rstrip('/')}/version={done[-1]}")


def append_batch(df: DataFrame, table: str, batch_id: str, partition_by: list[str] | None = None) -> None:
    """Add ``df`` to ``table`` as batch ``batch_id``.

    Rows land in partitions keyed by ``batch_id`` (after any ``partition_by``
    columns) and replace only that batch's earlier rows, so a replayed batch
    leaves the table as one run would.
    """
    from pyspark.sql import functions as F

    cols = list(partition_by or []) + ["batch_id"]
    overwrite_partitions(df.withColumn("batch_id", F.lit(batch_id)), table, cols)


def publish_batch(df: DataFrame, table: str, batch_id: str, partition_by: list[str] | None = None) -> None:
    """Add ``df`` to ``table`` in one step as the next part of batch ``batch_id``; what is there stays as it is.

    Rows are written aside and their folder is renamed when it is whole, so readers and streams see all of
    them or none, and each file once.
    """
    spark, table = df.sparkSession, table.rstrip("/")
    aside = f"{table}/_writing-{uuid.uuid4().hex}"
    write_table(df, aside, partition_by)
    part = 1 + max(partition_values(spark, f"{table}/batch_id={batch_id}", "part"), default=-1)
    target, fs = _fs(spark, f"{table}/batch_id={batch_id}/part={part}")
    fs.mkdirs(target.getParent())
    if not fs.rename(_fs(spark, aside)[0], target):
        raise RuntimeError(f"{target} could not be published; another job may be writing the same batch")


def read_written(spark: SparkSession, path: str, like) -> DataFrame:
    """Read back a table this library wrote, with the schema it was written with.

    ``like`` is the written DataFrame or its schema; partition columns must be
    part of it.  A write that produced no rows leaves no data files, so the
    schema is never inferred from them.
    """
    schema = like.schema if isinstance(like, DataFrame) else like
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def plus_columns(df: DataFrame, **columns: str):
    """The schema of ``df`` with extra columns (name=DDL type), such as partition columns added on write."""
    from pyspark.sql.types import StructField, StructType, _parse_datatype_string

    schema = StructType(list(df.schema.fields))
    for name, ddl in columns.items():
        schema = schema.add(StructField(name, _parse_datatype_string(ddl), True))
    return schema
