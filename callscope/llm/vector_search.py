"""Nearest neighbours by inner product, through a tree of k-means centres searched best bin first."""

from __future__ import annotations

import functools
import heapq
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from callscope.llm.common import map_batches, written
from callscope.llm.vectors import k_means, meet, nearest, sample_vectors, usable_rows

NEIGHBOURS = 20
BRANCHES = 8
LEAF_ROWS = 4_096
# Queries answered by brute force to find how many leaves to visit, and the share of their
# neighbours that those leaves must hold.
CALIBRATION_QUERIES = 128
RECALL = 0.97


@dataclass
class Node:
    """A cell of the tree: its children with their centres, or a leaf with a number."""

    centres: np.ndarray | None = None
    children: list[Node] = field(default_factory=list)
    leaf: int = -1


def grow(points: np.ndarray, depth: int, leaves: list[Node]) -> Node:
    """Split ``points`` by k-means ``depth`` times."""
    if depth == 0 or len(points) <= BRANCHES:
        leaves.append(Node(leaf=len(leaves)))
        return leaves[-1]
    centres = k_means(points, BRANCHES, seed=depth)
    owner = nearest(points, centres)
    return Node(centres, [grow(points[owner == i], depth - 1, leaves) for i in range(len(centres))])


def leaf_of(node: Node, points: np.ndarray) -> np.ndarray:
    """The leaf that each point falls into, down the closest centres."""
    if node.centres is None:
        return np.full(len(points), node.leaf)
    owner, found = nearest(points, node.centres), np.empty(len(points), np.int64)
    for i in np.unique(owner):
        found[owner == i] = leaf_of(node.children[i], points[owner == i])
    return found


def best_leaves(root: Node, query: np.ndarray, visits: int, held: np.ndarray, least: int = 0) -> list[int]:
    """The first ``visits`` leaves for a query, and more until they hold ``least`` rows, of ``held`` in each leaf.

    Of all cells seen so far, the most promising is opened next.
    """
    queue, found, rows = [(0.0, 0, root)], [], 0
    order = 1
    while queue and (len(found) < visits or rows < least):
        _, _, node = heapq.heappop(queue)
        if node.centres is None:
            found.append(node.leaf)
            rows += held[node.leaf]
            continue
        for score, child in zip((node.centres @ query).tolist(), node.children):
            heapq.heappush(queue, (-score, order, child))
            order += 1
    return found


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _top(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """The places of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        edge = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= edge)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _calibrate(indexed: DataFrame, queries: DataFrame, tree: Node, held: np.ndarray, k: int, recall: float) -> int:
    """How many leaves a search visits so that a sample of queries finds ``recall`` of its true neighbours."""
    sample = queries.orderBy(F.xxhash64("id", F.lit(9))).limit(CALIBRATION_QUERIES).toPandas()
    if not len(sample):
        return len(held)
    ids, points = sample["id"].to_numpy(), _matrix(sample["vector"])

    def brute(batch: pa.RecordBatch) -> dict:
        rows = batch.to_pandas()
        own, scores, out = rows["id"].to_numpy(), points @ _matrix(rows["vector"]).T, []
        for query, line in zip(ids, scores):
            line[own == query] = -np.inf
            out += [(query, own[i], line[i], rows["leaf"][i]) for i in _top(own, line, k) if np.isfinite(line[i])]
        return {name: pa.array([o[i] for o in out], kind) for i, (name, kind) in enumerate(
            (("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64()), ("leaf", pa.int32())))}

    truth = _ranked(map_batches(indexed, brute, "query_id long, vec_id long, score double, leaf int"), k).select("query_id", "leaf").collect()
    place = {query: {leaf: i for i, leaf in enumerate(best_leaves(tree, point, len(held), held))} for query, point in zip(ids.tolist(), points)}
    visits = sorted(place[r.query_id][r.leaf] + 1 for r in truth)
    return visits[min(len(visits) - 1, int(recall * len(visits)))] if visits else len(held)


def search(vectors: DataFrame, is_query, k: int = NEIGHBOURS, id_col: str = "vec_id", vector_col: str = "embedding",
           recall: float = RECALL) -> DataFrame:
    """For each row whose ``id`` fulfils ``is_query`` its ``k`` nearest other rows by inner product.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product of the
    original vectors in double precision; ties go to the smaller id. The tree is fitted on a
    bounded sample and holds every row; a query gets fewer than ``k`` only if there are no more.
    Vectors are compared with those of their own length; null, zero and not finite ones take no
    part. Rows without an id are left out; of rows with one id the greatest counts. An empty table
    gives an empty result.
    """
    nothing = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return functools.reduce(DataFrame.union, [_search(rows, is_query, k, recall) for rows in usable_rows(vectors, id_col, vector_col)], nothing)


def _search(rows: DataFrame, is_query, k: int, recall: float) -> DataFrame:
    """``search`` among vectors of one length."""
    count = rows.count()
    depth, leaves = 2, []
    while BRANCHES**depth * LEAF_ROWS < count and BRANCHES ** (depth + 1) <= 4_096:
        depth += 1
    tree = grow(sample_vectors(rows, count), depth, leaves)

    def place(batch: pa.RecordBatch) -> dict:
        points = _matrix(batch.column(1).to_pandas())
        return {"id": batch.column(0), "vector": batch.column(1), "leaf": leaf_of(tree, points).astype(np.int32)}

    kind = rows.schema["vector"].dataType.simpleString()
    indexed, _ = written(map_batches(rows, place, f"id long, vector {kind}, leaf int"), "leaves")
    queries = rows.where(is_query(F.col("id")))
    held = np.zeros(len(leaves), np.int64)
    for leaf, n in indexed.groupBy("leaf").count().collect():
        held[leaf] = n
    visits = _calibrate(indexed, queries, tree, held, k, recall)

    def visit(batch: pa.RecordBatch) -> dict:
        # One row more than k, as the query itself may be among them.
        chosen = [best_leaves(tree, q, visits, held, k + 1) for q in _matrix(batch.column(1).to_pandas())]
        again = pa.array(np.repeat(np.arange(len(chosen)), list(map(len, chosen))))
        return {"id": batch.column(0).take(again), "vector": batch.column(1).take(again), "leaf": np.concatenate(chosen).astype(np.int32)}

    def compare(members: pd.DataFrame, visitors: pd.DataFrame) -> pd.DataFrame:
        if not len(members) or not len(visitors):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, found = members["id"].to_numpy(), []
        scores = _matrix(visitors["vector"]) @ _matrix(members["vector"]).T
        for query, line in zip(visitors["id"].to_numpy(), scores):
            best = _top(ids, np.where(ids == query, -np.inf, line), k)
            best = best[ids[best] != query]
            found.append((np.full(len(best), query), ids[best], line[best]))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    visitors = map_batches(queries, visit, f"id long, vector {kind}, leaf int")
    found = meet(indexed, visitors, ["leaf"], compare, "query_id long, vec_id long, score double")
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")
