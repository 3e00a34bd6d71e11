"""Removal of byte strings that occur earlier in the collection, by column-wise suffix sorting.

A shard holds parts of many texts, aligned at their anchors. Going through the columns from the
last to the first, each round puts one more symbol in front of every part's suffix, which sorts the
suffixes anew by one stable pass over that symbol and lengthens the common prefixes of neighbours
that share it. The symbols lie column by column in a sequential file outside memory. Equal windows
start in the same column and there stand next to each other, with common prefixes of at least the
window's size; all but the earliest repeat it.
"""

from __future__ import annotations

import tempfile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from callscope.llm.anchors import Windows, covered, repeated_runs, unpack
from callscope.llm.common import keyed_texts, map_batches

WINDOW_BYTES = 100
SHARD_BYTES = 16 << 20

_FILL_ROWS = 20_000


def _columns(file, parts: pa.ChunkedArray, shift: np.ndarray, width: int) -> np.memmap:
    """The parts' bytes in a file with a row for each column; part i starts in column ``shift[i]``."""
    table = np.memmap(file, np.uint8, "w+", shape=(width, len(parts)))
    for begin in range(0, len(parts), _FILL_ROWS):
        texts = parts.slice(begin, _FILL_ROWS).to_pylist()
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        starts = np.arange(len(texts)) * width + shift[begin : begin + len(texts)]
        block = np.zeros(len(texts) * width, np.uint8)
        at = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
        block[at] = np.frombuffer(b"".join(texts), np.uint8)
        table[:, begin : begin + len(texts)] = block.reshape(-1, width).T
    return table


def _least_between(common: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The least of ``common[low + 1 .. high]`` for each pair of neighbours-to-be."""
    least, reach = common[high].copy(), high - low
    span, level = 1, common
    while True:
        far = np.flatnonzero(reach >= 2 * span)
        if not len(far):
            return least
        # level[i] is the least of the next 2 * span common prefixes from i on.
        level = np.minimum(level, np.concatenate((level[span:], np.full(span, 255, np.uint8))))
        span *= 2
        least[far] = np.minimum(level[low[far] + 1], level[high[far] - span + 1])


def repeated_starts(table: pa.Table, windows: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the parts of one shard, the runs of windows that an earlier part holds too."""
    size, reach = windows.size, windows.size - windows.gram
    (anchor, first, last), doc_id = unpack(table["place"].to_numpy()), table["doc_id"].to_numpy()
    begin = reach - (anchor - first)
    stop = begin + last - first
    place = np.empty(len(begin), np.int64)
    place[np.lexsort((anchor, doc_id))] = np.arange(len(begin))
    never = len(begin)
    repeated = np.zeros((reach + 1, len(begin)), bool)
    with tempfile.TemporaryFile() as file:
        columns = _columns(file, table["content"], begin, reach + size)
        order = np.arange(len(begin))
        common = np.zeros(len(begin), np.uint8)
        for column in range(reach + size - 1, -1, -1):
            symbols = columns[column][order]
            moved = np.argsort(symbols, kind="stable")
            symbols, order = symbols[moved], order[moved]
            same = np.flatnonzero(symbols[1:] == symbols[:-1])
            longer = np.zeros(len(begin), np.uint8)
            longer[same + 1] = np.minimum(_least_between(common, moved[same], moved[same + 1]), size - 1) + 1
            common = longer
            if column <= reach and (common >= size).any():
                heads = np.flatnonzero(common < size)
                whole = (begin[order] <= column) & (column < stop[order])
                rank = np.where(whole, place[order], never)
                earliest = np.repeat(np.minimum.reduceat(rank, heads), np.diff(np.append(heads, never)))
                repeated[column, order] = whole & (rank > earliest)
        del columns
    edge = np.diff(repeated.T.astype(np.int8), axis=1, prepend=0, append=0)
    number, low = np.nonzero(edge == 1)
    high = np.nonzero(edge == -1)[1]
    offset = first[number] - begin[number]
    return number, low + offset, high + offset


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = WINDOW_BYTES) -> DataFrame:
    """Every document without the bytes covered by a ``size``-byte string that also starts earlier.

    Earlier means in a document with a smaller id or at a smaller place of the same one. Strings
    are judged on the input and never cross documents. Returns ``doc_id``, ``n_bytes`` before,
    ``n_removed``, ``n_spans`` (removed runs) and the ``kept`` bytes, which may cut a character. A
    null text counts as empty. Rows without an id are left out; of rows with one id the greatest
    text counts. An empty table gives an empty result.
    """
    windows = Windows(size, 1 << max(0, (size // 3).bit_length() - 1))
    texts = keyed_texts(docs, id_col, text_col).select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    runs = repeated_runs(texts, windows, SHARD_BYTES, repeated_starts)

    def convert(batch: pa.RecordBatch) -> dict:
        out = {"doc_id": batch.column(0), "n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            kept, removed, count = text, 0, 0
            if spans:
                gone = covered(np.array([s["low"] for s in spans]), np.array([s["high"] for s in spans]), size, len(text))
                kept, removed = np.frombuffer(text, np.uint8)[~gone].tobytes(), int(gone.sum())
                count = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            for name, value in (("n_bytes", len(text)), ("n_removed", removed), ("n_spans", count), ("kept", kept)):
                out[name].append(value)
        return out | {"kept": pa.array(out["kept"], pa.binary())}

    spans = runs.groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    joined = texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans")
    return map_batches(joined, convert, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
