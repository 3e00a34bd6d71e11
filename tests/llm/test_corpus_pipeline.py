"""The corpus pipeline: columns stay, and each stage does its work on a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages(spark):
    rng = random.Random(1)
    texts = [" ".join("".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(120)) for letters in ["abcdefgh"] * 20 + ["qrstuvwx"] * 20]
    passage = " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(60))
    rows = [(i, t, "one" if i < 20 else "two", "s", len(t)) for i, t in enumerate(texts)]
    rows += [(100, texts[0], "one", "s", 1), (101, None, None, "s", 0), (102, " 12 ", None, None, 4), (100, texts[0], "one", "s", 1)]
    rows += [(200 + i, f"{texts[i]} {passage}", "one", "s", 1) for i in (1, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, "")
        if name != "best_fit_packing":
            assert found.dtypes == docs.dtypes
        docs = found.checkpoint()
        kept[name] = {r.doc_id: r for r in docs.collect()}
    assert not {101, 102} & set(kept["language_id"]) and len(kept["language_id"]) >= 40
    assert 100 not in kept["simhash_near_dedup"] and 0 in kept["simhash_near_dedup"]
    cut = kept["substring_dedup"]
    assert set(cut) == set(kept["simhash_near_dedup"]) == set(kept["best_fit_packing"])
    assert passage in cut[201].text and passage not in cut[202].text and cut[202].n_chars == len(cut[202].text)


def test_documents_with_missing_or_repeated_ids_stay(spark):
    """Made-up texts: different ones under one id or none, a near copy without an id, and a passage they share."""
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 9))) for _ in range(120)) for _ in range(6)]
    passage = " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(60))
    rows = [(7, texts[0]), (7, texts[1]), (None, texts[2]), (None, texts[3]), (None, texts[0]), (8, f"{texts[4]} {passage}"), (None, f"{texts[5]} {passage}")]
    docs = spark.createDataFrame([(i, t, "one", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "").checkpoint()
    assert sorted((str(r.doc_id), r.text) for r in kept.collect()) == sorted((str(i), t) for k, (i, t) in enumerate(rows) if k != 4)
    cut = corpus_pipeline.cut_shared_passages(spark, kept, "")
    want = [*rows[:4], rows[5], (None, texts[5])]
    assert cut.dtypes == docs.dtypes and sorted((str(r.doc_id), r.text) for r in cut.collect()) == sorted((str(i), t) for i, t in want)


def test_documents_stay_when_none_is_labelled(spark):
    rows = [(1, "some words", None), (2, "ещё слова", None), (3, " 12 ", "one"), (4, None, "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == [1, 2]
