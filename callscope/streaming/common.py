"""Shared helpers for the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from callscope.session import configure, scratch_path
from callscope.sources.sinks import path_exists
from callscope.sources.tables import read_stream


def prepare(spark: SparkSession, name: str, out: str | None) -> tuple[str, str]:
    """(output folder, checkpoint folder) of a streaming job."""
    configure(spark)
    out = out or scratch_path(spark, name)
    return out, f"{out}/_checkpoints/{name}"


def source(spark: SparkSession, root: str, table: str, max_files_per_trigger: int | None) -> DataFrame:
    return read_stream(spark, root, table, max_files_per_trigger)


def finish(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def read_state(spark: SparkSession, checkpoint: str, variable: str, schema: str) -> DataFrame:
    """What a stopped query holds in a state variable: the key, then the variable's fields, named by ``schema``."""
    if not path_exists(spark, f"{checkpoint}/commits/0"):
        return spark.createDataFrame([], schema)
    state = spark.read.format("statestore").option("path", checkpoint).option("stateVarName", variable).load()
    value = "list_element" if "list_element" in state.columns else "value"
    return state.select("key.*", f"{value}.*").to(spark.createDataFrame([], schema).schema)
