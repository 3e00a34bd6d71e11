"""Collocations against counting every phrase with plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from callscope.llm import collocations


def mine(rows, longest, least, contained, best):
    counts, words = Counter(), Counter()
    for text, lang in rows:
        lang, lower = lang or "und", "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            tokens = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(tokens)
            counts.update((lang, *tokens[i : i + n]) for n in range(1, longest + 1) for i in range(len(tokens) - n + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    found = []
    for (lang, *phrase), a in frequent.items():
        def inside(longer):
            return longer[0] == lang and any(list(longer[i : i + len(phrase)]) == phrase for i in range(1, len(longer) - len(phrase) + 1))
        if any(len(p) > len(phrase) + 1 and inside(p) and 100 * b >= contained * a for p, b in frequent.items()):
            continue
        cuts = []
        for k in range(1, len(phrase)):
            left, right = counts[lang, *phrase[:k]], counts[lang, *phrase[k:]]
            cuts.append((1_000_000 * a * a // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        found.append((lang, -score, -a, " ".join(phrase).encode(), left, right))
    ranked, places = [], Counter()
    for lang, score, a, phrase, left, right in sorted(found):
        places[lang] += 1
        if places[lang] <= best:
            ranked.append((lang, places[lang], phrase.decode(), -a, left, right, words[lang], -score))
    return ranked


def test_equals_counting_every_phrase(spark, monkeypatch):
    draw = random.Random(3)
    vocabulary = ["New", "york", "CITY", "ÉTÉ", "ß", "of", "the", "\x00", "x\x1cy"] + [f"w{i}" for i in range(25)]
    glue = [" "] * 9 + ["  ", "\t", ". ", "\n", " ,", "!"]

    def text(n):
        return "".join(draw.choice(vocabulary) + draw.choice(glue) + draw.choice(["", "new york city "]) * (draw.random() < 0.3) for _ in range(n))

    rows = [(text(draw.randint(0, 40)), draw.choice(["en", "de", None, "und"])) for _ in range(300)]
    rows += [(rows[0][0], "en")] * 40 + [(None, "en"), ("", None), (" . ", "fr"), (text(5000), "de")]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, a int").repartition(4)
    monkeypatch.setattr(collocations, "CHUNK_WORDS", 700)
    monkeypatch.setattr(collocations, "PARTITION_BYTES", 10_000)
    for options in [(3, 10, 50, 2000), (4, 5, 80, 7)]:
        found = collocations.mine_collocations(frame, *options)
        assert sorted(map(tuple, found.collect())) == mine(rows, *options)


def test_no_frequent_key_is_lost_in_a_merge():
    draw = np.random.default_rng(1)
    keys = np.concatenate([draw.integers(0, 5000, 20_000), np.repeat(np.arange(20), 10)]).astype(np.uint32)
    kept, _ = collocations.merge_summaries(keys, np.ones(len(keys), np.uint32), 10)
    frequent = {k for k, n in Counter(keys.tolist()).items() if n >= 10}
    assert frequent == set(kept.tolist())


def test_empty_table(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
