"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and returns those that it keeps, with
the same columns; the last returns where every piece of text lies in the training sequences.
``run`` writes each stage's result to the shared checkpoint folder and reads it for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from callscope.llm import language_id, packing, simhash, substring_dedup
from callscope.llm.common import read, written
from callscope.llm.queries import vocabulary

# A document whose likeliest language is less probable than this is in none of the learnt ones.
LEAST_CONFIDENCE = 0.5


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``_row`` of its own for each row, in the order of ``doc_id`` and without one last.

    It is the id itself unless a scan of the ids finds a missing or repeated one; then the rows are
    sorted, numbered and written once, so that every use sees the same numbers.
    """
    if not docs.groupBy("doc_id").count().where("doc_id is null or count > 1").limit(1).count():
        return docs.withColumn("_row", F.col("doc_id"))
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), "text")
    return written(ordered.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")[0]


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters and, if any are labelled to learn from, those whose language cannot be told."""
    columns, docs = docs.columns, with_row_keys(docs)
    model = language_id.train(docs.withColumn("doc_id", F.col("_row")))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(*columns)
    found = docs.withColumn("_found", language_id.language_of(F.col("text"), model))
    return found.where((F.col("_found.lang") != language_id.UNKNOWN) & (F.col("_found.score") >= LEAST_CONFIDENCE)).select(*columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    columns, docs = docs.columns, with_row_keys(docs)
    groups = simhash.near_duplicates(docs, "_row").where("doc_id = component_id").select(F.col("doc_id").alias("_row"))
    return docs.join(groups, "_row", "left_semi").select(*columns)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document, by id, holds too; every document stays."""
    columns, docs = docs.columns, with_row_keys(docs)
    cut = substring_dedup.remove_passages(docs, "_row").where("n_removed > 0").select(F.col("doc_id").alias("_row"), F.col("kept").alias("_kept"))
    found = docs.join(cut, "_row", "left")
    text = F.coalesce("_kept", "text")
    return found.withColumns({"text": text, "n_chars": F.when(F.col("_kept").isNull(), F.col("n_chars")).otherwise(
        F.length("_kept")).cast(docs.schema["n_chars"].dataType)}).select(*columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place every document's tokens in as few sequences as can be."""
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_shared_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``<root>/documents.parquet``."""
    docs = read(spark, root, "documents", "*")
    for name, stage in STAGES:
        docs, _ = written(stage(spark, docs, root), name)
    return docs
