"""Ranked lexical search against scoring every document with plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from callscope.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return TERM.findall(lower)


def score_all(docs, items, k):
    counted = {i: Counter(terms(t)) for i, t in docs}
    counted = {i: c for i, c in counted.items() if c}
    number, total = len(counted), sum(map(Counter.total, counted.values()))
    held = Counter(t for c in counted.values() for t in c)
    rows = []
    for item, text in items:
        scores = []
        for doc, counts in counted.items():
            m = 25 + 75 * counts.total() * number // total
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * held[t] + 1))) * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * m))
                        for t in terms(text))
            if score:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], start=1)]
    return sorted(rows)


def test_equals_scoring_every_document(spark, monkeypatch):
    draw = random.Random(5)
    words = ["the", "of", "Straße", "ÉTÉ", "été", "x1", "don't"] + [f"w{i}" for i in range(60)]

    def text(n):
        return " ".join(draw.choices(words, [60 / (i + 1) for i in range(len(words))], k=n)).replace(" w1 ", "-W1 _")

    docs = [(i, text(draw.randint(0, 60))) for i in range(400)]
    # Copies tie; null, empty, blank and very long texts occur.
    docs += [(1000 + i, docs[7][1]) for i in range(30)] + [(2000, None), (2001, ""), (2002, " -- "), (2003, text(30_000))]
    items = [(i, text(draw.randint(1, 40))) for i in range(25)] + [(90, None), (91, "!"), (92, "unheard"), (93, docs[7][1] * 2)]
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id int, text string, score string").repartition(3)
    monkeypatch.setattr(ranked_search, "SHARD_DOCUMENTS", 50)
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 2000)
    found = ranked_search.search(frame, spark.createDataFrame(items, "item_id int, text string"), 10)
    assert sorted(map(tuple, found.collect())) == score_all(docs, items, 10)


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "b"), (None, "b"), (2, "b c")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "b"), ("q", "a"), (None, "b")], "item_id string, text string")
    assert [(r.item_id, r["rank"], r.doc_id) for r in ranked_search.search(docs, items).orderBy("rank").collect()] == [("q", 1, 1), ("q", 2, 2)]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert ranked_search.search(docs, items).collect() == []
    some = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert ranked_search.search(some, items.where("false")).collect() == []
