"""Near-duplicate vectors by product quantisation, confirmed by their exact cosine.

Unit vectors are kept in coarse lists, each as a list centre and a residual coded piece by piece.
A vector visits every list that can hold one within reach of it. There, a table of distances from
its pieces to all codes sums up to its distance from each coded vector, and what the coding error
leaves in reach is compared exactly. No link is lost: lists and codes are ruled out only by the
triangle inequality.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from callscope.llm.common import map_batches, written
from callscope.llm.components import connected_components
from callscope.llm.vectors import k_means, meet, nearest, sample_vectors, usable_rows

COSINE = 0.93
LIST_ROWS = 2_048
MOST_LISTS = 4_096
PIECES = 8
CODES = 256


def _units(vectors) -> np.ndarray:
    points = np.stack(vectors.to_numpy()).astype(np.float64)
    # Scaling by the largest component first keeps squares of tiny and huge vectors in range.
    points /= np.abs(points).max(axis=1, keepdims=True)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


class Quantiser:
    """List centres, and codebooks for the pieces of what remains of a vector beside its centre."""

    def __init__(self, sample: np.ndarray, lists: int):
        self.centres = k_means(sample, lists)
        squares = (self.centres**2).sum(axis=1)
        # How far list centres lie from each other.
        self.apart = np.sqrt(np.maximum(squares[:, None] + squares - 2 * self.centres @ self.centres.T, 0))
        rest = sample - self.centres[nearest(sample, self.centres)]
        self.cuts = np.array_split(np.arange(sample.shape[1]), min(PIECES, sample.shape[1]))
        self.books = [k_means(rest[:, cut], CODES, rounds=6, seed=i) for i, cut in enumerate(self.cuts)]

    def encode(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each point's list, its codes, and how far it lies from what they stand for."""
        home = nearest(points, self.centres)
        rest = points - self.centres[home]
        codes = np.stack([nearest(rest[:, cut], book) for cut, book in zip(self.cuts, self.books)], axis=1)
        coded = np.concatenate([book[codes[:, i]] for i, book in enumerate(self.books)], axis=1)
        return home, codes.astype(np.uint8), np.linalg.norm(rest - coded[:, np.argsort(np.concatenate(self.cuts))], axis=1)

    def probes(self, points: np.ndarray, reach: float) -> list[np.ndarray]:
        """The lists that can hold a vector within ``reach`` of each point.

        A point's own list and another are parted by the plane halfway between their centres; the
        other can hold a near vector only if that plane is in reach.
        """
        away = (self.centres**2).sum(axis=1) - 2 * points @ self.centres.T
        home = away.argmin(axis=1)
        plane = (away - away.min(axis=1, keepdims=True)) / np.maximum(2 * self.apart[home], 1e-12)
        return [np.flatnonzero(line <= reach + 1e-9) for line in plane]

    def distances(self, points: np.ndarray, home: int, codes: np.ndarray) -> np.ndarray:
        """From each point to the coded vectors of one list, summed from tables of the pieces' distances."""
        rest, total = points - self.centres[home], 0.0
        for i, (cut, book) in enumerate(zip(self.cuts, self.books)):
            table = (rest[:, cut] ** 2).sum(axis=1)[:, None] - 2 * rest[:, cut] @ book.T + (book**2).sum(axis=1)
            total = total + table[:, codes[:, i]]
        return np.sqrt(np.maximum(total, 0))


def block_groups(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of a matrix of links the smallest id that it reaches by them."""
    never = np.iinfo(np.int64).max
    while True:
        lower = np.minimum(rows, np.where(linked, columns, never).min(axis=1))
        across = np.minimum(columns, np.where(linked, lower[:, None], never).min(axis=0))
        if (lower == rows).all() and (across == columns).all():
            return rows, columns
        rows, columns = lower, across


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 cosine: float = COSINE) -> DataFrame:
    """Every row's ``vec_id`` with its number of direct links and the smallest id that it reaches by links.

    Vectors link if their labels and lengths are equal, the label is not null and their cosine is at
    least ``cosine``. Those that are null, zero or not finite link with nothing. Equal
    vectors are compared once and counted in full. Returns ``vec_id``, ``n_links`` and
    ``component_id``. Rows that repeat an id get equal results, for the greatest of them; rows
    without an id are left out. An empty table gives an empty result.
    """
    tables = usable_rows(vectors.where(F.col(label_col).isNotNull()), id_col, vector_col, F.col(label_col).alias("label"))
    every = vectors.select(F.col(id_col).cast("long").alias("vec_id")).where("vec_id is not null")
    nothing = vectors.sparkSession.createDataFrame([], "id long, n_links long, component_id long")
    linked = functools.reduce(DataFrame.union, [_linked(rows, cosine) for rows in tables], nothing)
    return every.join(linked, F.col("vec_id") == F.col("id"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def _linked(rows: DataFrame, cosine: float) -> DataFrame:
    """Of vectors of one length (id, vector, label) those with links: ``id``, ``n_links`` and ``component_id``."""
    classes, _ = written(rows.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vector-classes")
    count = classes.count()
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0]
    sample = sample_vectors(classes, count)
    quantiser = Quantiser(_units(pd.Series(list(sample))), min(MOST_LISTS, -(-largest // LIST_ROWS)))
    reach = float(np.sqrt(2 - 2 * cosine))

    def place(batch: pa.RecordBatch) -> dict:
        home, codes, error = quantiser.encode(_units(batch.column("vector").to_pandas()))
        return {n: batch.column(n) for n in ("label", "vector", "id", "copies")} | {
            "list": home.astype(np.int32), "codes": pa.array([c.tobytes() for c in codes], pa.binary()), "error": error}

    def visit(batch: pa.RecordBatch) -> dict:
        lists = quantiser.probes(_units(batch.column("vector").to_pandas()), reach)
        again = pa.array(np.repeat(np.arange(len(lists)), list(map(len, lists))))
        return {n: batch.column(n).take(again) for n in ("label", "vector", "id")} | {"list": np.concatenate(lists).astype(np.int32)}

    def compare(members: pd.DataFrame, visitors: pd.DataFrame) -> pd.DataFrame:
        if not len(members) or not len(visitors):
            return pd.DataFrame({"id": [], "links": [], "near": []})
        home, points = int(members["list"].iloc[0]), _units(visitors["vector"])
        codes = np.frombuffer(b"".join(members["codes"]), np.uint8).reshape(len(members), -1)
        close = quantiser.distances(points, home, codes) <= reach + members["error"].to_numpy() + 1e-6
        own, others = visitors["id"].to_numpy(), members["id"].to_numpy()
        linked = np.zeros(close.shape, bool)
        left, right = np.nonzero(close & (own[:, None] != others))
        exact = _units(members["vector"])
        for k in range(0, len(left), 100_000):
            i, j = left[k : k + 100_000], right[k : k + 100_000]
            linked[i, j] = np.einsum("ij,ij->i", points[i], exact[j]) >= cosine
        lower, across = block_groups(linked, own, others)
        links = linked @ members["copies"].to_numpy()
        some, met = links > 0, linked.any(axis=0)
        return pd.DataFrame({"id": np.concatenate((own[some], others[met])), "near": np.concatenate((lower[some], across[met])),
                             "links": np.concatenate((links[some], np.zeros(met.sum(), np.int64)))})[["id", "links", "near"]]

    kind = classes.schema["vector"].dataType.simpleString()
    label = classes.schema["label"].dataType.simpleString()
    members = map_batches(classes, place, f"label {label}, vector {kind}, id long, copies long, list int, codes binary, error double")
    visitors = map_batches(classes, visit, f"label {label}, vector {kind}, id long, list int")
    found, _ = written(meet(members, visitors, ["label", "list"], compare, "id long, links long, near long"), "vector-links")
    groups = connected_components(found, "id", "near")
    others = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = classes.join(others, "id", "left").join(groups, F.col("id") == F.col("node"), "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return written(rows.join(classes, ["label", "vector"]).select("id", "n_links", "component_id").where("n_links > 0"), "linked-vectors")[0]
