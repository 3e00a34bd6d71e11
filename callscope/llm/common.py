"""What the operators of this package share: table scans, intermediate tables, Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from callscope.session import scratch_path

# Deletes the shuffle files of a finished query.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, root: str, table: str, *columns: str) -> DataFrame:
    """The named columns of ``<root>/<table>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet").select(*columns)


def written(df: DataFrame, job: str) -> tuple[DataFrame, str]:
    """``df`` written once under the shared checkpoint folder and read again, with its path.

    A lost executor then costs a reread instead of a recomputation, and the planner knows the size.
    Shuffle files behind the table are no longer needed and go at once.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, f"llm/{job}")
    before = spark.conf.get(CLEAN_SHUFFLES, None)
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(CLEAN_SHUFFLES) if before is None else spark.conf.set(CLEAN_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path), path


def discard(spark: SparkSession, path: str) -> None:
    """Delete an intermediate table that ``written`` made earlier in this run."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Non-empty pieces of the batches, so that what a task makes of long texts stays small."""
    for batch in batches:
        for begin in range(0, batch.num_rows, rows):
            yield batch.slice(begin, rows)


def map_batches(df: DataFrame, convert: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """``df`` with each small batch of rows replaced by the columns that ``convert`` returns for it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_pydict(convert(batch))

    return df.mapInArrow(run, schema)


def one_row_each(df: DataFrame, key: str) -> DataFrame:
    """``df`` without rows that lack ``key``, and with the greatest of the rows that repeat one.

    The aggregation that picks it runs only if a scan of the keys finds a repeat.
    """
    df = df.where(F.col(key).isNotNull())
    if not df.groupBy(key).count().where("count > 1").limit(1).count():
        return df
    others = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(F.max(F.struct(*others)).alias("row")).select(key, *(F.col("row")[c].alias(c) for c in others))


def keyed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``text`` alone, one row per id; where an id repeats, its greatest text counts."""
    return one_row_each(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")), "doc_id")
