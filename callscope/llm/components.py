"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from callscope.llm.common import discard, written


def _relinked(links: DataFrame, node: str, other: str, least: DataFrame) -> DataFrame:
    """``links`` whose ``node`` has a smaller neighbour in ``least``: their ``other`` end linked to that neighbour."""
    return links.join(least, links[node] == least["node"], "left").select(
        F.col(other).alias("far"), F.coalesce("least", node).alias("near")
    )


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Every node of ``links`` with the smallest node that it reaches: ``node``, ``component``.

    Links are undirected; repeats, loops and links with a null end add nothing. Each pass hangs
    the larger neighbours of every node on its smallest neighbour, then the smaller ones, so
    chains shorten by a constant factor and a node of any degree is only ever a join key or a
    minimum. Passes end when the links no longer change; each writes its links once.
    """
    spark = links.sparkSession
    state, path = written(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(f"{a} is not null and {b} is not null and high > low").distinct(), "components")
    before = None
    while True:
        rows, digest = state.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()
        if (rows, digest) == before:
            return state.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                state.select("low", "low").distinct())
        before = (rows, digest)
        made = [path]
        # Larger neighbours move to the smallest neighbour of the node that they hang on.
        least, at = written(state.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least")), "components")
        made.append(at)
        state, at = written(_relinked(state, "low", "high", least).distinct(), "components")
        made.append(at)
        # Smaller neighbours, and the node itself, move to its smallest neighbour.
        least, at = written(state.groupBy(F.col("far").alias("node")).agg(F.min("near").alias("least")), "components")
        made.append(at)
        moved = _relinked(state, "far", "near", least).where("far > near")
        state, path = written(
            moved.union(least).distinct().toDF("high", "low"), "components")
        for old in made:
            discard(spark, old)
