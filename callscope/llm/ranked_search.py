"""Ranked lexical search: the exact best documents for every query text, found best first in ranges of documents.

Every task indexes its documents in shards. A term's posting list holds the documents with the term and
each one's impact, with a range-maximum table over the impacts. A range of documents can score no more
than the weighted sum of its terms' greatest impacts. So the most promising range is always taken next
and split at the document with its greatest impact, which is scored exactly, until no range can hold a
better document than those found.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from callscope.llm.common import keyed_texts, one_row_each, slices

# Query texts that one pass over the documents takes at a time. Their terms are all that the driver holds.
BLOCK_BYTES = 4 << 20
# A shard ends with the document that brings it to one of these.
SHARD_DOCUMENTS, SHARD_POSTINGS = 4096, 500_000
# Terms of ranges looked at in one step, over all the ranges that are split together.
STEP_TERMS = 8192

# ASCII letters in lower case, digits and all bytes beyond ASCII make up terms; other bytes part them.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order, repeats included."""
    return text.translate(TERM_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of ``documents`` documents hold: more for a rarer one."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(counts: np.ndarray, lengths: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What a term that occurs ``counts`` times in a document of ``lengths`` terms adds per unit of its weight."""
    return 1_000_000_000 * counts // (1000 * counts + 8 * (25 + 75 * lengths * documents // total))


class Shard:
    """Posting lists of some documents, one after another, and the greatest impact in any range of each list."""

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impact: np.ndarray, ids: np.ndarray, vocabulary: int):
        keys = terms * len(ids) + docs
        order = np.argsort(keys)
        self.keys, self.ids, self.docs, self.impact = keys[order], ids, docs[order], impact[order]
        self.starts = np.searchsorted(self.keys, np.arange(vocabulary + 1) * len(ids))
        # The place of the greatest impact rides in the lower half of each entry.
        tables = [self.impact << 32 | np.arange(len(keys))]
        for level in range(int(np.diff(self.starts).max()).bit_length() - 1):
            below, step = tables[-1], 1 << level
            tables.append(np.concatenate([np.maximum(below[:-step], below[step:]), below[-step:]]))
        self.tables = np.stack(tables)

    def greatest(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The greatest entry from each ``begin`` to before its ``end``, 0 where there is none."""
        length = end - begin
        level = np.frexp(np.maximum(length, 1).astype(np.float64))[1] - 1
        last = len(self.keys) - 1
        both = np.maximum(self.tables[level, np.minimum(begin, last)], self.tables[level, np.maximum(end - (1 << level), 0)])
        return np.where(length > 0, both, 0)

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, found: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of the documents ``found`` before (ids and scores) and those of this shard."""
        here = self.starts[terms + 1] > self.starts[terms]
        terms, weights = terms[here], weights[here]
        if not len(terms):
            return found

        def ranges(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
            entry = self.greatest(begin, end)
            worth = (entry >> 32) * weights
            top = entry[np.arange(len(entry)), worth.argmax(axis=1)] & 0xFFFFFFFF
            return begin, end, worth.sum(axis=1), self.docs[top]

        ids, scores = found
        open_ranges = ranges(self.starts[terms][None, :], self.starts[terms + 1][None, :])
        while True:
            least = scores[k - 1] if len(scores) >= k else 1
            open_ranges = tuple(part[open_ranges[2] >= least] for part in open_ranges)
            bound = open_ranges[2]
            if not len(bound):
                return ids, scores
            taken, step = np.ones(len(bound), bool), max(STEP_TERMS // len(terms), 1)
            if len(bound) > step:
                taken[np.argpartition(-bound, step)[step:]] = False
            begin, end, _, doc = (part[taken] for part in open_ranges)
            keys = terms * len(self.ids) + doc[:, None]
            at = np.searchsorted(self.keys, keys)
            held = self.keys[np.minimum(at, len(self.keys) - 1)] == keys
            score = (np.where(held, self.impact[np.minimum(at, len(self.keys) - 1)], 0) * weights).sum(axis=1)
            ids, scores = best_of(np.concatenate([ids, self.ids[doc]]), np.concatenate([scores, score]), k)
            halves = ranges(np.concatenate([begin, at + held]), np.concatenate([at, end]))
            open_ranges = tuple(np.concatenate([part[~taken], half]) for part, half in zip(open_ranges, halves))


def best_of(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, best first; of equal ones those with smaller ids."""
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> tuple[dict[int, int], int, int]:
    """How many documents hold each term of ``vocabulary``, how many have terms at all, and all their terms."""
    documents, total = len(vocabulary), len(vocabulary) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                if terms := terms_of(text.as_py() or b""):
                    found.update(vocabulary.keys() & set(terms))
                    found[None] += 1
                    found[...] += len(terms)
        places = vocabulary | {None: documents, ...: total}
        yield pa.RecordBatch.from_pydict({"place": pa.array([places[t] for t in found], pa.int32()), "n": pa.array(found.values(), pa.int64())})

    rows = docs.select(F.col("text").cast("binary")).mapInArrow(run, "place int, n long").groupBy("place").agg(F.sum("n")).collect()
    counts = dict(map(tuple, rows))
    return counts, counts.get(documents, 0), counts.get(total, 0)


def _search_block(docs: DataFrame, queries: list, k: int, id_type: DataType) -> DataFrame | None:
    """The ``k`` best documents of every task for each query (id, text), or None when no document has terms."""
    counted = [(query, Counter(terms_of(text.encode()))) for query, text in queries]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*(terms for _, terms in counted))))}
    holding, documents, total = _count_terms(docs, vocabulary)
    if not documents:
        return None
    weight = {term: term_weight(documents, holding.get(i, 0)) for term, i in vocabulary.items()}
    asked = [(query, np.array([vocabulary[t] for t in terms], np.int64), np.array([n * weight[t] for t, n in terms.items()], np.int64))
             for query, terms in counted if terms]

    arrow_id = to_arrow_type(id_type)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in asked]
        ids, lengths, held, counts, sizes = [], [], [], [], []

        def search_shard() -> None:
            size, count = np.array(sizes), np.array(counts, np.int64)
            impact = impacts(count, np.repeat(np.array(lengths, np.int64), size), documents, total)
            shard = Shard(np.array(held, np.int64), np.repeat(np.arange(len(ids)), size), impact, np.array(ids, np.int64), len(vocabulary))
            for i, (_, terms, weights) in enumerate(asked):
                best[i] = shard.search(terms, weights, k, best[i])
            for part in (ids, lengths, held, counts, sizes):
                part.clear()

        for batch in slices(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                terms = terms_of(text.as_py() or b"")
                known = Counter(map(vocabulary.get, terms))
                known.pop(None, None)
                if not known:
                    continue
                ids.append(doc_id), lengths.append(len(terms)), sizes.append(len(known))
                held.extend(known), counts.extend(known.values())
                if len(ids) >= SHARD_DOCUMENTS or len(held) >= SHARD_POSTINGS:
                    search_shard()
        if ids:
            search_shard()
        for (query, *_), (found, scores) in zip(asked, best):
            if len(found):
                yield pa.RecordBatch.from_pydict({"item_id": pa.array([query] * len(found), arrow_id), "doc_id": found, "score": scores})

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, f"item_id {id_type.simpleString()}, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that score highest for each item: item_id, rank from 1, doc_id and score.

    ``docs`` holds doc_id and text, ``items`` item_id and text; other columns are ignored. A score is above
    0 and adds up the weights of the item's terms, repeats included, each times its impact in the document.
    Equal scores rank by doc_id. A null or empty text holds no terms: such an item has no rows. Rows without
    an id are left out; where an id repeats, its greatest text counts. Items are taken in blocks of about
    ``BLOCK_BYTES`` of text, each block against all documents.
    """
    docs = keyed_texts(docs)
    items = one_row_each(items.select("item_id", F.coalesce("text", F.lit("")).alias("text")), "item_id")
    id_type = items.schema["item_id"].dataType
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = [_search_block(docs, items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect(), k, id_type) for block in range(blocks)]
    empty = docs.sparkSession.createDataFrame([], f"item_id {id_type.simpleString()}, doc_id long, score long")
    scored = functools.reduce(DataFrame.union, [rows for rows in found if rows is not None], empty)
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return scored.withColumn("rank", place).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
