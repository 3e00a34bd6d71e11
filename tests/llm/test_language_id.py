"""Languages: held-out accuracy, and rows without a language to tell."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from callscope.llm import language_id
from callscope.llm.common import read


def predicted(docs, model):
    return docs.select("doc_id", "lang", language_id.language_of(F.col("text"), model).alias("p")).select("doc_id", "lang", "p.lang", "p.score").collect()


def test_held_out_documents(spark, sf001):
    docs = read(spark, sf001, "documents", "doc_id", "text", "lang").withColumn("score", F.lit(1))
    model = language_id.train(docs.where("doc_id % 3 != 1"))
    rows = predicted(docs.where("doc_id % 3 = 1"), model)
    right = [r[1] == r[2] for r in rows]
    assert sum(right) >= 0.97 * len(rows)
    # Calibrated scores promise about as many hits as there are.
    assert abs(sum(r.score for r in rows) / len(rows) - sum(right) / len(rows)) < 0.03


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "le chat et le chien", "fr"), (3, None, "fr"), (4, "", None), (5, "12 ?! \n", "en"), (None, "la maison", "fr"), (7, "x" * 200_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: (r[2], r.score) for r in predicted(docs, language_id.train(docs))}
    assert found[3] == found[4] == found[5] == ("und", 0.0)
    assert found[1][0] == "en" and found[2][0] == "fr" and all(0 <= s <= 1 for _, s in found.values())
    nothing = language_id.train(docs.where("lang is null"))
    assert {r[2] for r in predicted(docs, nothing)} == {"und"}


def test_numbers_and_marks_are_no_letters():
    model = language_id.Model(["en"], np.zeros((language_id.BUCKETS, 1), np.float32), np.zeros(1))
    assert [model.predict(text)[0] for text in ("½ ² ①", "12 _ -", "", None, "é", "½a", "中")] == ["und"] * 4 + ["en"] * 3
