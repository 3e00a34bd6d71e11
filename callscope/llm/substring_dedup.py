"""Removal of passages that an earlier document holds, by an FM-index per shard.

Each shard indexes the parts of texts that may share a passage and streams them through the index
backwards. Where the match with the index covers a whole window, the window's suffixes name the
documents that hold it; one with a smaller id makes the window repeated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from callscope.llm.anchors import Windows, covered, repeated_runs, unpack, word_codes
from callscope.llm.common import keyed_texts, map_batches
from callscope.llm.fm_index import FmIndex

WINDOW_WORDS = 50
SHARD_WORDS = 500_000


def repeated_starts(table: pa.Table, windows: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the parts of one shard, the runs of windows that a part of a smaller document holds too."""
    texts = [t.split() for t in table["content"].to_pylist()]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    symbols = np.unique(word_codes([w for t in texts for w in t]), return_inverse=True)[1] + 1
    sequences = np.split(symbols, np.cumsum(lengths)[:-1])
    doc_id, first = table["doc_id"].to_numpy(), unpack(table["place"].to_numpy())[1]
    index = FmIndex(sequences, windows.size)
    earliest = index.least(doc_id)
    numbers, starts = [], []
    for back, number, window in index.matching_classes(sequences):
        repeated = earliest[window] < doc_id[number]
        numbers.append(number[repeated])
        starts.append(lengths[number[repeated]] - 1 - back)
    number, start = np.concatenate(numbers), np.concatenate(starts)
    order = np.lexsort((start, number))
    number, start = number[order], start[order]
    if not len(number):
        return number, start, start
    head = np.flatnonzero(np.concatenate(([True], (number[1:] != number[:-1]) | (start[1:] != start[:-1] + 1))))
    tail = np.append(head[1:], len(number)) - 1
    return number[head], start[head] + first[number[head]], start[tail] + first[number[head]] + 1


def remove_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """Every document without the words covered by ``size`` words in a row that a document with a smaller id holds.

    Words stand between ASCII white space and are compared unchanged; passages are judged on the
    input. Returns ``doc_id``, ``n_words`` before, ``n_removed`` and ``kept``: the text itself if
    nothing goes, else the words left, joined by one space, and ``kept_words``, which joins them in
    either case. A null text has no words and stays null in ``kept``. Rows without an id are left
    out; of rows with one id the greatest text counts. An empty table gives an empty result.
    """
    windows = Windows(size, 1 << max(0, (size // 6).bit_length() - 1), words=True)
    texts = keyed_texts(docs, id_col, text_col).select("doc_id", F.col("text").cast("binary").alias("text"))
    runs = repeated_runs(texts, windows, SHARD_WORDS, repeated_starts)

    def convert(batch: pa.RecordBatch) -> dict:
        n_words, n_removed, kept, kept_words = [], [], [], []
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            words = (text or b"").split()
            n_words.append(len(words))
            if spans:
                gone = covered(np.array([s["low"] for s in spans]), np.array([s["high"] for s in spans]), size, len(words))
                words = [word for word, out in zip(words, gone.tolist()) if not out]
            n_removed.append(n_words[-1] - len(words))
            kept_words.append(b" ".join(words))
            kept.append(kept_words[-1] if n_removed[-1] else text)
        return {"doc_id": batch.column(0), "n_words": n_words, "n_removed": n_removed,
                "kept": pa.array(kept, pa.binary()).cast(pa.string()), "kept_words": pa.array(kept_words, pa.binary()).cast(pa.string())}

    spans = runs.groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    joined = texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans")
    return map_batches(joined, convert, "doc_id long, n_words long, n_removed long, kept string, kept_words string")
