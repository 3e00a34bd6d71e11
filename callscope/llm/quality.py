"""Text quality by learned subword embeddings.

Every word, every run of three to five characters within a word and every distance at which a word comes
again has a vector, found by hash. A text is the average of its vectors, from which a softmax layer tells how likely people are to call it good.
Vectors and layer are learnt together by stochastic gradient descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from callscope.llm.common import map_batches

# Texts that score this much or more count as good.
GOOD = 0.7

BUCKETS = 1 << 17
DIMENSIONS = 8
SHORTEST_GRAM, LONGEST_GRAM = 3, 5

# Words further apart than this do not count as said again.
LONGEST_DISTANCE = 8

# Labelled texts of each class that the model is fitted on.
TEXTS_PER_CLASS = 1500
EPOCHS, RATE = 8, 2.0
# Characters handled at once, so that a very long text needs little memory.
WINDOW = 1 << 18


def subwords(text: str) -> np.ndarray:
    """The buckets of words, of runs of characters in a word, and of the distances at which words come again.

    A blank marks where a word begins or ends.
    """
    words = text.split()
    if not words:
        return np.zeros(0, np.int64)
    each = pd.util.hash_array(np.array(words, object), categorize=False)
    found = [each >> np.uint64(47)]
    for distance in range(1, min(LONGEST_DISTANCE, len(words) - 1) + 1):
        found.append(np.full((each[distance:] == each[:-distance]).sum(), distance, np.uint64))
    codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    blank = np.concatenate([[0], np.cumsum(codes == 32)])
    grams = codes.astype(np.uint64)
    for n in range(2, min(LONGEST_GRAM, len(codes)) + 1):
        grams = (grams[:-1] * np.uint64(0x100000001B3)) ^ codes[n - 1 :]
        if n >= SHORTEST_GRAM:
            # Blanks may stand at either end only.
            inner = blank[n - 1 : len(codes)] - blank[1 : len(codes) - n + 2] == 0
            found.append(grams[inner] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(47))
    return np.concatenate(found).astype(np.int64)


def pieces(text: str) -> list[str]:
    """The text in pieces of about ``WINDOW`` characters that end between words where they can."""
    found, begin = [], 0
    while len(text) - begin > WINDOW:
        cut = text.rfind(" ", begin + 1, begin + WINDOW)
        end = cut if cut > 0 else begin + WINDOW
        found.append(text[begin:end])
        begin = end
    return [*found, text[begin:]]


@dataclass
class Model:
    # What each bucket's vector adds to the odds of the good class, on a log scale: softmax of two classes needs no more.
    odds: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """How likely ``text`` is good, from 0 to 1; a null or blank text has the bias alone."""
        total, n = 0.0, 0
        for piece in pieces(text or ""):
            buckets = subwords(piece)
            total, n = total + self.odds[buckets].sum(dtype=np.float64), n + len(buckets)
        return float(1 / (1 + np.exp(-np.clip(total / max(n, 1) + self.bias, -500, 500))))


def _sample(docs: DataFrame, labels: DataFrame, per_class: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """The texts of about ``per_class`` labels of each class by the hash of their id: class, buckets and shares."""
    sizes = dict(map(tuple, labels.groupBy("label").count().collect()))
    share = F.when(F.col("label") == 1, per_class / sizes.get(1, 1)).otherwise(per_class / sizes.get(0, 1))
    sample = labels.where(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1_000_000)) < share * 1_000_000)
    # The sample's size is set by ``per_class``, so that no text is shuffled for it.
    chosen = docs.join(F.broadcast(sample), "doc_id")

    def convert(batch: pa.RecordBatch) -> dict:
        counted = [np.unique(np.concatenate([subwords(p) for p in pieces(t)]), return_counts=True) for t in batch.column(1).to_pylist()]
        return {"label": batch.column(0), "buckets": [b.astype("<i4").tobytes() for b, _ in counted],
                "shares": [(n / max(n.sum(), 1)).astype("<f4").tobytes() for _, n in counted], "doc_id": batch.column(2)}

    rows = map_batches(chosen.select("label", "text", "doc_id"), convert, "label int, buckets binary, shares binary, doc_id long").collect()
    rows.sort(key=lambda r: ((r.doc_id or 0) * 2654435761 % 2**32, r.label))
    return [(r.label, np.frombuffer(r.buckets, "<i4"), np.frombuffer(r.shares, "<f4")) for r in rows]


def fit(rows: list[tuple[int, np.ndarray, np.ndarray]]) -> Model:
    """Vectors and layer after ``EPOCHS`` passes over (class, buckets, shares) rows, at a rate that falls to zero."""
    draw = np.random.default_rng(0)
    vectors, layer, bias = draw.uniform(-1, 1, (BUCKETS, DIMENSIONS)) / DIMENSIONS, np.zeros((DIMENSIONS, 2)), np.zeros(2)
    # Rare classes weigh more, so that the score does not lean to the common one.
    sizes = np.bincount([label for label, *_ in rows], minlength=2)
    weight = len(rows) / np.maximum(2 * sizes, 1)
    steps, done = EPOCHS * len(rows), 0
    for _ in range(EPOCHS):
        for i in draw.permutation(len(rows)):
            label, buckets, shares = rows[i]
            rate = RATE * (1 - done / steps)
            done += 1
            mean = shares @ vectors[buckets]
            error = softmax(mean @ layer + bias)
            error[label] -= 1
            error *= weight[label]
            pull = layer @ error
            layer -= rate * np.outer(mean, error)
            bias -= rate * 0.01 * error
            vectors[buckets] -= rate * np.outer(shares, pull)
    odds = layer[:, 1] - layer[:, 0]
    return Model((vectors @ odds).astype(np.float32), float(bias[1] - bias[0]))


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max())
    return powers / powers.sum()


def train(docs: DataFrame, labels: DataFrame, per_class: int = TEXTS_PER_CLASS) -> Model:
    """A model fitted on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, quality) calls 0 or 1.

    It learns from the whole texts of about ``per_class`` labels of each class. Null texts and labels teach nothing;
    without texts of both classes every score is one half.
    """
    marked = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("int").alias("label"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null")
    rows = _sample(texts, marked, per_class)
    if len({label for label, *_ in rows}) < 2:
        return Model(np.zeros(BUCKETS, np.float32), 0.0)
    return fit(rows)


def quality_of(text: Column, model: Model) -> Column:
    """The score of a text from 0 to 1: the higher, the likelier it is good."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts])

    return score(text)
