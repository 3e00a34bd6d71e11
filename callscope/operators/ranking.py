"""Dense 1..N numbering of a whole table in a total order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the table is range-partitioned on the order, sorted within each range,
and numbered locally; a tiny table of per-range row counts (one row per
partition, broadcast) turns local positions into global ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.session import materialize


def global_rank(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """``df`` plus ``name`` = position 1..N in ``order``, which must be a total order (end it with a key)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    # Local positions come from each sorted range; checkpointing fixes them before they are read twice.
    local = materialize(ranged.select(
        "*",
        F.spark_partition_id().alias("_range"),
        F.monotonically_increasing_id().alias("_mid"),
    ))
    local = local.withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_range").cast("long"), 33))
    sizes = local.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = local.join(F.broadcast(offsets), "_range")
    return ranked.withColumn(name, (F.col("_offset") + F.col("_pos") + 1).cast("int")).drop(
        "_range", "_mid", "_pos", "_offset"
    )
