"""Removal of repeated bytes and passages against plain versions that keep every window seen."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from callscope.llm import substring_dedup, suffix_dedup
from callscope.llm.anchors import Windows, _pack, covered, repeated_runs
from callscope.llm.common import read


def without_repeats(docs, size, words):
    seen, out = {}, {}
    for doc_id, text in sorted(docs):
        parts = (text or "").encode()
        parts = parts.split() if words else parts
        gone = [False] * len(parts)
        for k in range(len(parts) - size + 1):
            window = tuple(parts[k : k + size]) if words else parts[k : k + size]
            before = seen.setdefault(window, (doc_id, k))
            if (before[0] < doc_id) if words else (before < (doc_id, k)):
                gone[k : k + size] = [True] * size
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        left = [p for p, g in zip(parts, gone) if not g]
        out[doc_id] = (len(parts), sum(gone), spans, b" ".join(left) if words else bytes(left))
    return out


def planted(rng, units, glue):
    """Rows made up for the test: shared passages of varied cut, runs of one unit, and odd rows."""
    shared = [[rng.choice(units) for _ in range(300)] for _ in range(4)]
    docs = []
    for i in range(120):
        at = rng.randint(0, 150)
        part = rng.choice(shared)[at : at + rng.randint(40, 150)]
        around = [rng.choice("xyz") for _ in range(rng.randint(0, 90))]
        docs.append((1000 + i, glue.join(around + part + rng.choice([[], part, ["q"] * 170, ["a", "b"] * 80]))))
    return docs + [(5000, None), (5001, ""), (5002, glue.join("a" * 3000)), (5003, " \n\t "), (5004, docs[3][1]), (-7, docs[5][1])]


@pytest.fixture(scope="module")
def documents(spark, sf001):
    return [tuple(r) for r in read(spark, sf001, "documents", "doc_id", "text").where("doc_id < 250").collect()]


def test_bytes(spark, documents):
    docs = documents + planted(random.Random(1), ["a", "b", "é", " ", "\n", "\0"], "")
    df = spark.createDataFrame([(*d, 1) for d in docs] + [(None, "x" * 300, 1)], "doc_id long, text string, runs int").repartition(3)
    rows = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffix_dedup.remove_repeats(df).collect()}
    assert rows == without_repeats(docs, 100, False)
    assert suffix_dedup.remove_repeats(df.limit(0)).count() == 0


def test_words(spark, documents):
    docs = documents + planted(random.Random(2), ["a", "B", "é,", "ab"], " ")
    df = spark.createDataFrame([(*d, 1) for d in docs] + [(None, "x " * 300, 1)], "doc_id long, text string, kept int").repartition(3)
    found = {r.doc_id: r for r in substring_dedup.remove_passages(df).collect()}
    want = without_repeats(docs, 50, True)
    assert {i: (r.n_words, r.n_removed, r.kept_words.encode()) for i, r in found.items()} == {i: (a, b, d) for i, (a, b, _, d) in want.items()}
    texts = dict(docs)
    assert all(r.kept == (r.kept_words if r.n_removed else texts[i]) for i, r in found.items())
    assert substring_dedup.remove_passages(df.limit(0)).count() == 0


def test_an_id_that_repeats_counts_once(spark):
    df = spark.createDataFrame([(1, "b" * 40 + "a" * 100), (1, "a" * 120), (2, "b" * 40 + "a" * 100)], "doc_id long, text string")
    rows = {r.doc_id: r.n_removed for r in suffix_dedup.remove_repeats(df).collect()}
    assert rows == {1: 0, 2: 140}


@pytest.mark.parametrize("search, words", [(suffix_dedup.repeated_starts, False), (substring_dedup.repeated_starts, True)])
def test_one_shard(search, words):
    """Two parts of two documents with one anchor, the second shifted by three units."""
    windows = Windows(8, 2, words)
    units = list("kabcdefghijklm")
    texts = [units, ["x", "y", "z", *units[1:]]]
    join = (lambda t: " ".join(t).encode()) if words else (lambda t: "".join(t).encode())
    places = _pack(np.array([5, 7]), np.array([0, 2]), np.array([6, 8]))
    table = pa.table({"doc_id": [1, 2], "place": places, "content": [join(texts[0][:13]), join(texts[1][2:15])]})
    number, low, high = search(table, windows)
    assert (number.tolist(), low.tolist(), high.tolist()) == ([1], [3], [8])
    assert covered(low, high, 8, 16).sum() == 12


def test_copies_need_no_search(spark):
    """Every passage here is a whole copy of one in the first text, which settles it."""

    def search(table, windows):
        raise AssertionError(f"{table.num_rows} parts searched")

    passage = " ".join(f"w{i}" for i in range(300)).encode()
    docs = spark.createDataFrame([(i, bytearray(passage)) for i in range(1, 5)], "doc_id long, text binary")
    runs = repeated_runs(docs, Windows(50, 8, words=True), 500_000, search).collect()
    starts = sorted((r.doc_id, start) for r in runs for start in range(r.low, r.high))
    assert starts == [(i, start) for i in range(2, 5) for start in range(251)]
