"""The quality classifier on held-out texts, one training step against plain Python, and odd inputs."""

from __future__ import annotations

import random

import numpy as np

from callscope.llm import quality

draw = random.Random(4)
WORDS = [a + b for a in ("ban", "cor", "del", "fim", "gor", "hal", "jun") for b in ("ter", "mos", "pel", "ing", "ath")]


def sentence(n):
    return " ".join(draw.choices(WORDS, k=n))


def texts(n):
    """Made up for the test: good texts are plain words; poor ones shout, stutter or carry marks."""
    poor = [lambda: sentence(30).upper(), lambda: " ".join(w for w in sentence(6).split() for _ in range(9)),
            lambda: "$$$ ".join(sentence(25).split())]
    return [(i, draw.choice(poor)() if i % 4 == 0 else sentence(draw.randint(10, 60)), int(i % 4 > 0)) for i in range(n)]


def test_held_out_texts(spark):
    rows = texts(600)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 400] + [(1, None), (9999, 1)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    right = [(model.score(text) >= quality.GOOD) == bool(good) for i, text, good in rows if i >= 400]
    assert np.mean(right) > 0.97
    scores = docs.select(quality.quality_of(docs.text, model).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in scores)
    assert 0 <= model.score(None) == model.score("") == model.score(" \n") <= 1


def test_without_both_classes_every_score_is_one_half(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    for labels in ([], [(1, 1)], [(2, 0), (1, 1)]):
        assert quality.train(docs, spark.createDataFrame(labels, "doc_id long, quality int")).score("a text") == 0.5


def test_features_of_a_text_are_those_of_its_words():
    def plain(text):
        """How many features each word has, and how often a word comes again within reach."""
        words = text.split()
        grams = sum(max(len(w) + 2 - n + 1, 0) for w in words for n in range(quality.SHORTEST_GRAM, quality.LONGEST_GRAM + 1))
        again = sum(words[i] == words[i - d] for d in range(1, quality.LONGEST_DISTANCE + 1) for i in range(d, len(words)))
        return len(words) + grams + again

    for text in ("one", "a", "one two  one\ttwo\n" * 5, "ß é 😀 " * 3, ""):
        assert len(quality.subwords(text)) == plain(text)
    assert sorted(quality.subwords("abc de")) == sorted(np.concatenate([quality.subwords("abc"), quality.subwords("de")]))


def test_a_long_text_is_read_in_pieces(monkeypatch):
    model = quality.Model(np.random.default_rng(0).normal(size=quality.BUCKETS).astype(np.float32), 0.1)
    text = " ".join(f"word{i}" for i in range(3000))
    whole = model.score(text)
    monkeypatch.setattr(quality, "WINDOW", 1000)
    assert "".join(quality.pieces(text)) == text and len(quality.pieces("x" * 5000)) == 5
    assert abs(model.score(text) - whole) < 1e-6


def test_a_step_follows_the_gradient():
    """The loss of a text falls as its slope in every vector says."""
    rows = [(1, np.array([3, 5]), np.array([0.25, 0.75], np.float32)), (0, np.array([5, 8]), np.array([0.5, 0.5], np.float32))]
    model = quality.fit(rows)
    odds = [float(shares @ model.odds[buckets]) + model.bias for _, buckets, shares in rows]
    assert odds[0] > 0 > odds[1] and model.odds[3] > model.odds[8]
