"""Collocation mining: phrases whose words come together more often than their parts would suggest.

Exact counts of all phrases would shuffle the text several times over, most of it phrases that occur once.
So a first pass only finds out which phrases may be frequent. Every task sums the phrases it sees up by
hash and the tasks' summaries are merged per hash partition as Misra and Gries do: a partition keeps
more counters than its phrases divided by the threshold, takes the greatest count beyond them off each
one and drops those that reach zero. No phrase loses as much as the threshold, so every frequent one
survives; a phrase whose counter and loss together stay below the threshold is none. A second pass counts the survivors exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from callscope.llm.common import slices, written

# ASCII letters in lower case; marks and line ends that part phrases as line ends, tabs as blanks.
PLAIN = bytes(10 if chr(b) in ".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b for b in range(256)).lower()
# Words whose phrases are summed up before they leave a task.
CHUNK_WORDS = 500_000
# Text per hash partition. Its summaries are merged in one task.
PARTITION_BYTES = 16 << 20
# Survivors are marked by hash in this many bits per partition, and in at most so many in all (64 MB).
# When marks run into each other, more phrases are counted than need be, and results stay the same.
PARTITION_BITS, ALL_BITS = 1 << 21, 1 << 29


def words_of(texts: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Chunks of words of (lang, text) rows, with the number of each word's piece of text and its language."""
    pieces, langs = [], []

    def chunk() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        words = np.empty(int(sizes.sum()), object)
        words[:] = list(chain.from_iterable(pieces))
        found = words, np.repeat(np.arange(len(pieces)), sizes), np.repeat(np.array(langs, object), sizes)
        pieces.clear(), langs.clear()
        return found

    waiting = 0
    for batch in slices(texts):
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            new = [words for piece in (text.as_py() or b"").translate(PLAIN).split(b"\n") if (words := piece.split())]
            pieces += new
            langs += [lang] * len(new)
            waiting += sum(map(len, new))
            if waiting >= CHUNK_WORDS:
                yield chunk()
                waiting = 0
    if pieces:
        yield chunk()


def phrase_hashes(words: np.ndarray, piece: np.ndarray, lang: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For phrases of 1 to ``longest`` words, where they begin and the hashes of their languages and words."""
    codes, names = pd.factorize(lang)
    each = pd.util.hash_array(words, categorize=False)
    begin, running = np.arange(len(words)), pd.util.hash_array(np.asarray(names, object), categorize=False)[codes]
    for size in range(1, longest + 1):
        inside = begin[: len(words) - size + 1]
        inside = inside[piece[inside] == piece[inside + size - 1]]
        running[inside] = (running[inside] ^ running[inside] >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + each[inside + size - 1]
        mixed = (running[inside] ^ running[inside] >> np.uint64(32)) * np.uint64(0x94D049BB133111EB)
        yield inside, mixed ^ mixed >> np.uint64(29)


def place(hashes: np.ndarray, partitions: int) -> np.ndarray:
    """The partition of each hash; in the order of the hashes."""
    return (hashes >> np.uint64(32)) * np.uint64(partitions) >> np.uint64(32)


def merge_summaries(keys: np.ndarray, counts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """One summary of all counters, without the keys whose counts cannot add up to ``least``.

    It has more counters than the sum of all counts divided by ``least``. Each may stand for as much more
    as was taken off all of them, so a key stays while both together reach ``least``.
    """
    order = np.argsort(keys, kind="stable")
    keys, begin = np.unique(keys[order], return_index=True)
    counts = np.add.reduceat(counts[order].astype(np.int64), begin) if len(begin) else counts
    capacity, taken = int(counts.sum()) // least + 1, 0
    if len(counts) > capacity:
        taken = np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1]
    left = counts - taken
    kept = (left > 0) & (left + taken >= least)
    return keys[kept], left[kept]


def _frequent_marks(texts: DataFrame, longest: int, least: int, partitions: int, bits: int) -> np.ndarray:
    """One row of ``bits`` bits per hash partition, in which the phrases that may be frequent are marked."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, piece, lang in words_of(batches):
            found = [hashes for _, hashes in phrase_hashes(words, piece, lang, longest)]
            hashes, counts = np.unique(np.concatenate(found), return_counts=True)
            where, begin = np.unique(place(hashes, partitions), return_index=True)
            keys, counts = hashes.astype("<u4"), counts.astype("<u4")
            ends = [*begin[1:], len(keys)]
            yield pa.RecordBatch.from_pydict({
                "part": where.astype(np.int32), "hashes": [keys[b:e].tobytes() for b, e in zip(begin, ends)],
                "counts": [counts[b:e].tobytes() for b, e in zip(begin, ends)]})

    def merge(summaries: pa.Table) -> pa.Table:
        keys, counts = (np.frombuffer(b"".join(summaries.column(c).to_pylist()), "<u4") for c in ("hashes", "counts"))
        survivors, _ = merge_summaries(keys, counts, least)
        marks = np.zeros(bits, bool)
        marks[survivors % bits] = True
        return pa.table({"part": summaries.column("part")[:1], "marks": [np.packbits(marks).tobytes()]})

    summaries = texts.mapInArrow(summarise, "part int, hashes binary, counts binary")
    found = np.zeros((partitions, bits // 8), np.uint8)
    for part, marks in summaries.groupBy("part").applyInArrow(merge, "part int, marks binary").toLocalIterator():
        found[part] = np.frombuffer(marks, np.uint8)
    return found


def count_phrases(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """Exact counts of all phrases of 1 to ``longest`` words that occur ``least`` times or more in their language.

    Rows are lang, phrase, size (its words) and a (its occurrences); a row of size 0 counts all words of a language.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    partitions = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PARTITION_BYTES + 1
    bits = max(min(PARTITION_BITS, ALL_BITS // partitions) // 8 * 8, 8)
    marks = docs.sparkSession.sparkContext.broadcast(_frequent_marks(texts, longest, least, partitions, bits))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = marks.value
        for words, piece, lang in words_of(batches):
            langs, n = np.unique(lang, return_counts=True)
            yield pa.RecordBatch.from_pydict({"lang": langs, "phrase": pa.nulls(len(langs), pa.string()), "size": np.zeros(len(langs), np.int32), "a": n})
            for size, (begin, hashes) in enumerate(phrase_hashes(words, piece, lang, longest), start=1):
                bit = (hashes & np.uint64(0xFFFFFFFF)) % np.uint64(bits)
                marked = frequent[place(hashes, partitions), bit >> np.uint64(3)] << (bit & np.uint64(7)).astype(np.uint8) & 128 > 0
                _, first, n = np.unique(hashes[marked], return_index=True, return_counts=True)
                first = begin[marked][first]
                phrases = words[first] if size == 1 else [b" ".join(words[i : i + size]) for i in first.tolist()]
                yield pa.RecordBatch.from_pydict({"lang": lang[first], "phrase": pa.array(phrases, pa.string()),
                                                  "size": np.full(len(first), size, np.int32), "a": n})

    counted = texts.mapInArrow(count, "lang string, phrase string, size int, a long")
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("a").alias("a")).where((F.col("a") >= least) | (F.col("size") == 0))


def mine_collocations(docs: DataFrame, longest: int = 3, least: int = 10, contained: int = 50, best: int = 2000) -> DataFrame:
    """The ``best`` collocations of each language in ``docs`` (lang and text; other columns are ignored).

    A phrase is 2 to ``longest`` words between marks, with ASCII letters in lower case, that occurs a >= ``least``
    times in its language. Cut in two parts that occur l and r times it scores 1000000 * a * a / (l * r), rounded
    down; its weakest cut counts. A phrase is left out when a longer one holds it in at least ``contained`` percent
    of its occurrences. Rows are lang, rank, phrase, a, l, r, n (words of the language) and score, ranked by score,
    then a, then phrase. Null languages count as ``und``; null and empty texts have no words; repeated rows count
    as often as they occur.
    """
    counts, _ = written(count_phrases(docs, longest, least), "phrase-counts")
    parts = counts.where("size >= 1").select("lang", "phrase", "a")
    phrases = counts.where("size >= 2").select("lang", "phrase", "size", "a", F.split("phrase", " ").alias("words"))

    def part(begin: str, length: str) -> str:
        return f"array_join(slice(words, {begin}, {length}), ' ')"

    cuts = phrases.select("lang", "phrase", "a", F.expr(
        f"inline(transform(sequence(1, size - 1), k -> named_struct('k', k, 'first', {part('1', 'k')}, 'rest', {part('k + 1', 'size - k')})))"))
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"])
    # Up to 38 digits are exact.
    a, l, r = (F.col(c).cast("decimal(15, 0)") for c in "alr")
    cuts = cuts.withColumns({"above": F.lit(1_000_000).cast("decimal(7, 0)") * (a * a), "below": l * r})
    weakest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(F.expr("above div below").alias("score"), "k", "a", "l", "r")).alias("cut"))

    within = phrases.where("size > 2").select("lang", "a", F.explode(F.expr(
        f"flatten(transform(sequence(2, size - 1), w -> transform(sequence(1, size - w + 1), i -> {part('i', 'w')})))")).alias("phrase"))
    holders = within.groupBy("lang", "phrase").agg(F.max("a").alias("held"))
    kept = weakest.select("lang", "phrase", "cut.*").join(holders, ["lang", "phrase"], "left").where(
        F.col("held").isNull() | (100 * F.col("held") < contained * F.col("a")))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    top = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
    words = counts.where("size = 0").select("lang", F.col("a").alias("n"))
    return top.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
