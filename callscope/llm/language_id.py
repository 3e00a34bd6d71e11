"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, functions as F

from callscope.llm.common import map_batches

UNKNOWN = "und"
BUCKETS = 1 << 16
LONGEST_GRAM = 3

# Labelled texts of each language that the weights are fitted on; document frequencies use all.
TEXTS_PER_LANGUAGE = 500

# Learning rate, its smoothing, and the lasso and ridge penalties of the leader that is followed.
RATE, SMOOTHING, LASSO, RIDGE = 0.5, 1.0, 0.02, 0.01
EPOCHS = 4
# Shares of a text are small numbers; this brings them to the size that the rates expect.
SCALE = 50.0

_letter = regex.compile(r"\p{L}").search


def gram_buckets(text: str) -> np.ndarray:
    """The hash bucket of every run of one to three characters, in lower case."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    grams, found = np.zeros(len(codes), np.uint32), []
    for n in range(min(LONGEST_GRAM, len(codes))):
        grams = (grams[: len(codes) - n] + np.uint32(n + 1)) * np.uint32(0x9E3779B1) ^ codes[n:] * np.uint32(0x85EBCA6B)
        found.append((grams ^ grams >> np.uint32(15)) * np.uint32(0xC2B2AE35) >> np.uint32(16))
    return np.concatenate(found)


@dataclass
class Model:
    languages: list[str]
    # By bucket and language; the inverse document frequency is already multiplied in.
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its calibrated probability."""
        if not self.languages or not text or not _letter(text):
            return UNKNOWN, 0.0
        buckets = gram_buckets(text)
        total = sum(self.weights[buckets[i : i + 100_000]].sum(axis=0, dtype=np.float64) for i in range(0, len(buckets), 100_000))
        chance = softmax((total / len(buckets) + self.bias) / self.temperature)
        return self.languages[int(chance.argmax())], float(chance.max())


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def _document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of ``texts`` each bucket occurs, and their number."""

    def run(batches):
        found, rows, mark = np.zeros(BUCKETS + 1, np.int64), 0, np.zeros(BUCKETS, bool)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if text:
                    mark[gram_buckets(text)] = True
                    here = np.flatnonzero(mark)
                    found[here] += 1
                    mark[here] = False
                    rows += 1
        found[BUCKETS] = rows
        here = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"bucket": here.astype(np.int32), "n": found[here]})

    rows = texts.select("text").mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect()
    found = np.zeros(BUCKETS + 1, np.int64)
    for bucket, n in rows:
        found[bucket] = n
    return found[:BUCKETS], int(found[BUCKETS])


def _sample(texts: DataFrame, per_language: int) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """About ``per_language`` texts of each language by the hash of their id: language, buckets and shares."""
    counts = texts.groupBy("lang").count().withColumnRenamed("lang", "of")
    chosen = texts.join(F.broadcast(counts), F.col("lang") == F.col("of")).where(
        F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1_000_000)) < F.lit(per_language * 1_000_000) / F.col("count"))

    def convert(batch: pa.RecordBatch) -> dict:
        pairs = [np.unique(gram_buckets(t), return_counts=True) for t in batch.column(1).to_pylist()]
        return {"lang": batch.column(0), "buckets": [b.astype("<i4").tobytes() for b, _ in pairs],
                "shares": [(n / n.sum()).astype("<f4").tobytes() for _, n in pairs], "doc_id": batch.column(2)}

    rows = map_batches(chosen.select("lang", "text", "doc_id"), convert, "lang string, buckets binary, shares binary, doc_id long").collect()
    rows.sort(key=lambda r: (r.doc_id is None, (r.doc_id or 0) * 2654435761 % 2**32, r.lang))
    return [(r.lang, np.frombuffer(r.buckets, "<i4"), np.frombuffer(r.shares, "<f4")) for r in rows]


def _follow_leader(rows: list[tuple[int, np.ndarray, np.ndarray]], languages: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias fitted one text at a time; each step minimises all losses so far plus both penalties."""
    pull, squares = np.zeros((BUCKETS + 1, languages)), np.zeros((BUCKETS + 1, languages))

    def leader(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - LASSO, 0) / ((SMOOTHING + np.sqrt(n)) / RATE + RIDGE)

    for _ in range(EPOCHS):
        for language, buckets, values in rows:
            at, x = np.append(buckets, BUCKETS), np.append(values, 1.0)[:, None]
            z, n = pull[at], squares[at]
            weights = leader(z, n)
            error = softmax((weights * x).sum(axis=0))
            error[language] -= 1
            gradient = x * error
            more = n + gradient**2
            pull[at] = z + gradient - (np.sqrt(more) - np.sqrt(n)) / RATE * weights
            squares[at] = more
    weights = leader(pull, squares)
    return weights[:BUCKETS], weights[BUCKETS]


def train(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> Model:
    """A model fitted on ``doc_id``, ``text`` and ``lang``; rows without a text, letters or a language teach nothing.

    Document frequencies cover all those rows. Weights are fitted on a sample of about
    ``per_language`` whole texts of each language, of which every fifth only sets the temperature.
    Without any labelled row the model knows no language.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang").where("lang is not null and text rlike '\\\\p{L}'")
    frequency, total = _document_frequencies(texts)
    if not total:
        return Model([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    rarity = SCALE * np.log((1 + total) / (1 + frequency)) + SCALE / 10
    sample = _sample(texts, per_language)
    languages = sorted({language for language, *_ in sample})
    rows = [(languages.index(language), buckets, shares * rarity[buckets]) for language, buckets, shares in sample]
    weights, bias = _follow_leader([r for i, r in enumerate(rows) if i % 5 or len(rows) < 50], len(languages))
    scores = np.array([(weights[b] * x[:, None]).sum(axis=0) + bias for _, b, x in rows[::5]])
    truth = np.array([language for language, *_ in rows[::5]])

    def loss(temperature: float) -> float:
        return -np.log(softmax(scores / temperature)[np.arange(len(truth)), truth] + 1e-12).mean()

    temperature = min(np.geomspace(0.05, 20, 121), key=loss)
    return Model(languages, (weights * rarity[:, None]).astype(np.float32), bias, float(temperature))


def language_of(text: Column, model: Model) -> Column:
    """A struct of ``lang``, ``und`` for a null text or one without letters, and ``score`` from 0 to 1."""

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    return predict(text)
