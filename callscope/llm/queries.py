"""Whole jobs of this package over a table root: each reads its table, applies an operator and returns the result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from callscope.llm import bpe, collocations, language_id, packing, page_text, quality, ranked_search, sharding, simhash, substring_dedup, suffix_dedup, vector_dedup, vector_search
from callscope.llm.common import read


def vocabulary(name: str) -> str:
    """The path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_and_decode(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of the text they decode to."""
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    texts = bpe.decode_ids(bpe.encode_texts(read(spark, root, "documents", "doc_id", "text"), path), path)
    return texts.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def remove_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Every document's size, what goes as a repeat of earlier text, and a digest of what stays."""
    found = suffix_dedup.remove_repeats(read(spark, root, "documents", "doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def remove_shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words, those in passages of earlier documents, and a digest of the rest."""
    found = substring_dedup.remove_passages(read(spark, root, "documents", "doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_words").cast("binary"), 256).alias("kept_sha256"))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    found = simhash.near_duplicates(read(spark, root, "documents", "doc_id", "text"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def pack_all_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces in as few training sequences as can be."""
    return packing.pack_documents(read(spark, root, "documents", "doc_id", "text"), vocabulary("byte_bpe_50k.json"))


def predict_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the labelled ones; the rest is held out."""
    docs = read(spark, root, "documents", "doc_id", "text", "lang").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False)))
    model = language_id.train(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", language_id.language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    return vector_search.search(read(spark, root, "embeddings", "vec_id", "embedding"), lambda vec_id: vec_id % 20 == 0)


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's links and group of near copies, and whether it is the one of its group to keep."""
    found = vector_dedup.link_vectors(read(spark, root, "embeddings", "vec_id", "embedding", "label"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def extract_page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page and its length."""
    found = page_text.extract_articles(read(spark, root, "pages", "page_id", "url", "html"), "page_id", "html", "url")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def place_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document."""
    return sharding.place_rows(read(spark, root, "documents", "doc_id"))


def rank_benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search(read(spark, root, "documents", "doc_id", "text"), read(spark, root, "benchmark", "item_id", "text"))


def mine_document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The telling phrases of two and three words in each language's documents."""
    return collocations.mine_collocations(read(spark, root, "documents", "text", "lang"))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is a good text, learnt from three quarters of the labelled ones; the rest is held out."""
    docs = read(spark, root, "documents", "doc_id", "text").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)))
    model = quality.train(docs.where("not held_out"), read(spark, root, "labels", "doc_id", "quality"))
    scored = docs.select("doc_id", "held_out", quality.quality_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.GOOD).cast("int"))
