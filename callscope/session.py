"""Session settings the library relies on, and where jobs keep their files."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job needs. UTC keeps hour buckets and date partitions stable;
# duplicate JSON keys are legal in ingest bodies (the last value wins).
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings recommended for large runs; applied only when the session has none.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Streaming state (seen call digests, hourly and window aggregates) lives off-heap in RocksDB.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the library depends on to an existing session."""
    explicit = spark.conf.getAll
    for key, value in REQUIRED_SETTINGS.items():
        if explicit.get(key) != value:
            spark.conf.set(key, value)
    for key, value in RECOMMENDED_SETTINGS.items():
        if key not in explicit:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and keep streaming checkpoints there, so the folder must
    be on storage every executor can reach.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at storage every executor can reach"
            )
        # A single-machine session has no shared storage to name; keep its files private.
        path = tempfile.mkdtemp(prefix="callscope-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/callscope/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in ``spark.checkpoint.dir``.

    A bare ``checkpoint()`` computes the plan twice: once for its eager count
    and once more to write the checkpoint files.  Persisting first lets the
    write read the cached blocks; the cache is released once the files exist.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint()
    finally:
        cached.unpersist()
