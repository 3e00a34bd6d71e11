"""What vector search and vector de-duplication share: usable vectors, k-means, and joins within cells."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from callscope.llm.common import one_row_each, written

# Vectors that k-means is fitted on, at most.
SAMPLE_ROWS = 16_384

# Rows of either side that meet in one task at a time.
BLOCK_ROWS = 1_024


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, and all components present and finite."""
    fine = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))) & ~F.isnan(x))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def usable_rows(vectors: DataFrame, id_col: str, vector_col: str, *others: str) -> list[DataFrame]:
    """``id``, ``vector`` and other columns of the usable vectors, written once; one table per length.

    Only vectors of one length can be compared, so each length is a job of its own.
    """
    rows = one_row_each(vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), *others), "id")
    rows, _ = written(rows.where(usable(F.col("vector"))), "vectors")
    lengths = sorted(r[0] for r in rows.select(F.size("vector")).distinct().collect())
    return [rows.where(F.size("vector") == n) for n in lengths]


def sample_vectors(rows: DataFrame, count: int, most: int = SAMPLE_ROWS) -> np.ndarray:
    """About ``most`` of the ``count`` vectors, chosen by the hash of their id, as doubles."""
    share = F.pmod(F.xxhash64("id", F.lit(5)), F.lit(1 << 20)) < F.lit(int((1 << 20) * min(1.0, most / max(count, 1))) + 1)
    found = rows.where(share).orderBy("id").limit(2 * most).select("vector").toPandas()["vector"]
    return np.stack(found.to_numpy()).astype(np.float64)


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The number of the centre closest to each point."""
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def k_means(points: np.ndarray, k: int, rounds: int = 12, seed: int = 0) -> np.ndarray:
    """Up to ``k`` centres; a centre that loses all its points moves to the point farthest from its own."""
    distinct = np.unique(points, axis=0)
    if len(distinct) <= k:
        return distinct
    centres = distinct[np.random.default_rng(seed).choice(len(distinct), k, replace=False)]
    for _ in range(rounds):
        owner = nearest(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, owner, points)
        counts = np.bincount(owner, minlength=k)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
        if (counts == 0).any():
            far = ((points - centres[owner]) ** 2).sum(axis=1).argsort()[::-1]
            centres[counts == 0] = points[far[: (counts == 0).sum()]]
    return centres


def meet(members: DataFrame, visitors: DataFrame, cell: list[str],
         compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """``compare`` the members of each cell with its visitors, in blocks of about ``BLOCK_ROWS`` rows a side.

    Both have an ``id``. A crowded cell is split on both sides and every pair of blocks meets in a
    task of its own, so no group grows with the data.
    """
    counts = members.groupBy(*cell).agg(F.count("*").alias("m")).join(visitors.groupBy(*cell).agg(F.count("*").alias("v")), cell)
    counts, _ = written(counts.select(*cell, *(F.ceil(F.col(c) / BLOCK_ROWS).cast("int").alias(c) for c in "mv")), "cells")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("id", F.lit(3)), F.col(own)).cast("int")
        rows = rows.join(counts, cell).withColumn(f"{own}_block", block)
        return rows.withColumn(f"{other}_block", F.explode(F.sequence(F.lit(0), F.col(other) - 1))).drop("m", "v")

    keys = [*cell, "m_block", "v_block"]
    return dealt(members, "m", "v").groupBy(*keys).cogroup(dealt(visitors, "v", "m").groupBy(*keys)).applyInPandas(compare, schema)
