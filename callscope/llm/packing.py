"""Packing of token sequences: best-fit decreasing by partition, certified by lower bounds.

Each partition packs its pieces and compares its number of sequences with what dual-feasible
functions prove that any packing needs. A partition that may have used too many gives up all its
pieces, one that is proven best gives up only its emptiest sequence. What was given up is mixed
anew and packed again, until one partition holds all of it.
"""

from __future__ import annotations

import json
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, functions as F

from callscope.llm.bpe import SPLIT_PATTERN
from callscope.llm.common import map_batches, written

SEQUENCE_TOKENS = 2048
END_ID = 0

# Pieces packed together, and how often uncertified partitions mix all their pieces again.
PARTITION_PIECES = 50_000
FULL_EXCHANGES = 2


@lru_cache(2)
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a tokenizer file; strings of special tokens are ordinary text."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    # The vocabulary writes bytes that do not print as the characters from 256 on, in order.
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in printed}
    byte |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printed)}
    special = {token["content"] for token in spec["added_tokens"]}
    ranks = {bytes(map(byte.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def tokenized_pieces(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of each whole text and an end id, cut from the end into pieces of ``size``; the first may be shorter."""

    def convert(batch: pa.RecordBatch) -> dict:
        encode, rows = load_tokenizer(vocabulary).encode_ordinary, []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            ids = np.array([*encode(text or ""), END_ID], "<u4")
            begin = 0
            for piece, end in enumerate(range((len(ids) - 1) % size + 1, len(ids) + 1, size)):
                rows.append((doc_id, piece, begin, end - begin, zlib.crc32(ids[begin:end])))
                begin = end
        return dict(zip(("doc_id", "piece", "start", "length", "ids_crc32"), map(list, zip(*rows)))) | {
            "doc_id": pa.array([r[0] for r in rows], pa.int64()), "piece": pa.array([r[1] for r in rows], pa.int32())}

    return map_batches(docs.select(F.col(id_col).cast("long"), F.col(text_col)), convert, PIECE)


def best_fit(lengths: np.ndarray, size: int) -> np.ndarray:
    """A sequence number for each length: longest first, each into the fullest sequence that still has room."""
    room: list[list[int]] = [[] for _ in range(size + 1)]
    found, open_rooms, count = np.empty(len(lengths), np.int64), 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = open_rooms >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = room[free].pop()
            if not room[free]:
                open_rooms ^= 1 << free
        else:
            free, number, count = size, count, count + 1
        found[i] = number
        if free > length:
            room[free - length].append(number)
            open_rooms |= 1 << (free - length)
    return found


def fewest_sequences(lengths: np.ndarray, size: int) -> int:
    """A number of sequences that no packing can undercut.

    A dual-feasible function maps lengths so that any that fit together still do; the mapped
    total over ``size`` is then a bound. Two families are tried: lengths over ``size - e`` count as
    whole and those under ``e`` as nothing; and lengths rounded down to multiples of a k-th.
    """
    counts = np.bincount(lengths, minlength=size + 1)
    sizes = np.arange(size + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * sizes)
    small = np.arange(size // 2 + 1)
    whole = number[size] - number[size - small]
    middle = total[size - small] - np.where(small > 0, total[small - 1], 0)
    best = int(np.max(-(-(whole * size + middle) // size)))
    for k in range(1, 64):
        parts = (k + 1) * sizes
        # In units of 1 / (k * size), so that the sum is exact.
        value = np.where(parts % size == 0, sizes * k, parts // size * size)
        best = max(best, int(-(-(counts * value).sum() // (k * size))))
    return best


PACKED = f"{PIECE}, part long, sequence long, offset long, settled boolean"


def _pack_round(pieces: DataFrame, parts: int, turn: int, size: int, last: bool) -> DataFrame:
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy()
        sequence = best_fit(lengths, size)
        order = np.argsort(sequence, kind="stable")
        begin = np.cumsum(lengths[order]) - lengths[order]
        heads = np.concatenate(([True], np.diff(sequence[order]) > 0))
        offset = np.empty(len(rows), np.int64)
        offset[order] = begin - np.maximum.accumulate(np.where(heads, begin, 0))
        filled = np.bincount(sequence, lengths)
        if last:
            settled = np.ones(len(rows), bool)
        elif turn < FULL_EXCHANGES and len(filled) > fewest_sequences(lengths, size):
            settled = np.zeros(len(rows), bool)
        else:
            settled = sequence != filled.argmin()
        return rows.assign(sequence=sequence, offset=offset, settled=settled)

    part = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.lit(turn)), F.lit(parts)).alias("part")
    return pieces.select("doc_id", "piece", "start", "length", "ids_crc32", part).groupBy("part").applyInPandas(pack, PACKED)


def pack_documents(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's pieces with the ``sequence_id`` and ``offset`` they are packed at.

    A text becomes its token ids and an end id; a null one counts as empty. Only what is longer
    than ``size`` is cut. Sequences have no gaps. Returns ``doc_id``, ``piece``, ``start`` (ids
    before it in its document), ``length``, ``ids_crc32`` (of the little-endian unsigned 32-bit
    ids), ``sequence_id`` and ``offset``. Repeated rows are packed each; an empty table gives an
    empty result.
    """
    pieces, _ = written(tokenized_pieces(docs, vocabulary, size, id_col, text_col), "pieces")
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    # A piece that fills a sequence needs no search; its place in the table is its number.
    packed = pieces.where(F.col("length") == size).select(
        *names, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    left, turn = pieces.where(F.col("length") < size), 0
    while rows := left.count():
        parts = -(-rows // PARTITION_PIECES)
        # One partition is packed at once; two or more always give something up for the next turn.
        done, _ = written(_pack_round(left, parts, turn, size, parts == 1), "packed-pieces")
        number = F.lit(turn << 56) + F.col("part") * (1 << 24) + F.col("sequence")
        packed = packed.union(done.where("settled").select(*names, number.alias("sequence_id"), "offset"))
        left, turn = done.where("not settled").select(*names), turn + 1
    return packed
