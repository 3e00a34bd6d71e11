"""Repeated windows of a collection: finding the parts of texts that can hold any, and sharding them.

A window is a fixed number of consecutive units (bytes or words) of one text. Each is anchored at
the gram in it whose hash is least. Equal windows have their anchors at the same place and with the
same gram, so texts are cut into runs of windows with one anchor, runs go to the shard of their
anchor's gram, and a shard sees every copy of its windows. Runs whose gram occurs once in the
collection hold no repeated window and are never moved.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from callscope.llm.common import map_batches, shuffle_partitions, slices, written

_BYTE_CODES = np.array([xxhash.xxh64_intdigest(bytes([b]), 7) for b in range(256)], np.uint64)
_BYTE_LOWS = (_BYTE_CODES >> np.uint64(32)).astype(np.uint32)

# Units hashed at a time, so that the arrays stay in the processor's cache.
_CHUNK_UNITS = 1 << 17
_MEMO_WORDS = 300_000


@dataclass(frozen=True)
class Windows:
    """What a window is: ``size`` units, anchored at grams of ``gram`` units (a power of two)."""

    size: int
    gram: int
    words: bool = False


class _WordCodes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= _MEMO_WORDS:
            self.clear()
        code = self[word] = xxhash.xxh64_intdigest(word)
        return code


_word_codes = _WordCodes()


def units(text: bytes | None, words: bool) -> np.ndarray | list[bytes]:
    """The bytes of a text, or its words between ASCII white space."""
    return (text or b"").split() if words else np.frombuffer(text or b"", np.uint8)


def word_codes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(_word_codes.__getitem__, words), np.uint64, len(words))


def anchor_runs(codes: np.ndarray, lengths: np.ndarray, windows: Windows) -> tuple[np.ndarray, ...]:
    """The runs of windows with one anchor in texts whose codes stand one after another.

    Returns for each run the text's number, the hash of the anchor's gram, and the places in the
    text of the anchor, the first window and the end of the windows' starts.
    """
    ends = np.cumsum(lengths)
    long_enough = lengths >= windows.size
    if not long_enough.any():
        return (np.zeros(0, np.int64),) * 5
    grams = _BYTE_LOWS[codes] if codes.dtype == np.uint8 else (codes >> np.uint64(32)).astype(np.uint32)
    step = 1
    while step < windows.gram:
        grams = grams[:-step] * np.uint32(0x9E3779B1 + 2 * step) + grams[step:]
        step *= 2
    grams ^= grams >> np.uint32(15)
    grams *= np.uint32(0x85EBCA6B)
    grams ^= grams >> np.uint32(13)
    # The place in the low bits makes the leftmost of equal grams the least.
    least = grams.astype(np.uint64) << np.uint64(32) | np.arange(len(grams), dtype=np.uint64)
    width, step = windows.size - windows.gram + 1, 1
    while 2 * step <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    starts = len(codes) - windows.size + 1
    least = np.minimum(least[:starts], least[width - step : width - step + starts])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)

    first, stop = (ends - lengths)[long_enough], ends[long_enough] - windows.size + 1
    edges = np.unique(np.concatenate((np.flatnonzero(anchor[1:] != anchor[:-1]) + 1, first, stop)))
    low, high = edges[:-1], edges[1:]
    text = np.searchsorted(first, low, "right") - 1
    inside = (text >= 0) & (low < stop[text])
    low, high, text = low[inside], high[inside], text[inside]
    gram = codes[anchor[low][:, None] + np.arange(windows.gram)]
    gram = _BYTE_CODES[gram] if codes.dtype == np.uint8 else gram
    weights = np.array([xxhash.xxh64_intdigest(b"", i) | 1 for i in range(windows.gram)], np.uint64)
    keys = (gram * weights).sum(axis=1, dtype=np.uint64)
    keys ^= keys >> np.uint64(31)
    return np.flatnonzero(long_enough)[text], keys.view(np.int64), anchor[low] - first[text], low - first[text], high - first[text]


def _batch_runs(texts: list[bytes | None], windows: Windows) -> Iterator[tuple[np.ndarray, ...]]:
    """``anchor_runs`` of a batch of texts, a few at a time."""
    held, size, begin = [], 0, 0
    for i, text in enumerate(texts):
        found = units(text, windows.words)
        held.append(word_codes(found) if windows.words else found)
        size += len(found)
        if size >= _CHUNK_UNITS or i == len(texts) - 1:
            number, *rest = anchor_runs(np.concatenate(held), np.array(list(map(len, held))), windows)
            yield number + begin, *rest
            held, size, begin = [], 0, i + 1


def _shared_keys(docs: DataFrame, windows: Windows) -> tuple[DataFrame, int]:
    """The grams that anchor more than one run in the collection, and the number of those runs."""

    def convert(batch: pa.RecordBatch) -> dict:
        keys = np.concatenate([r[1] for r in _batch_runs(batch.column(0).to_pylist(), windows)])
        keys, counts = np.unique(keys, return_counts=True)
        return {"key": keys, "n": counts}

    keys = map_batches(docs.select("text"), convert, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    shared, _ = written(keys.where("n > 1"), "shared-anchors")
    return shared.select("key"), shared.agg(F.sum("n")).first()[0] or 0


def _wanted_runs(docs: DataFrame, shared: DataFrame, windows: Windows) -> DataFrame:
    """For each text the runs that other runs share an anchor with: their keys and packed places."""

    def convert(batch: pa.RecordBatch) -> dict:
        found = list(_batch_runs(batch.column(1).to_pylist(), windows))
        number, key, anchor, first, last = (np.concatenate(x) for x in zip(*found))
        return {"doc_id": batch.column(0).take(pa.array(number)), "key": key, "place": _pack(anchor, first, last)}

    runs = map_batches(docs, convert, "doc_id long, key long, place long")
    return written(runs.join(shared, "key").groupBy("doc_id").agg(F.collect_list(F.struct("key", "place")).alias("runs")), "anchored-runs")[0]


def _pack(anchor: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A run's places as one number, which is short once compressed; windows have under 1,024 units."""
    return (first << 20) | (anchor - first << 10) | (last - first)


def unpack(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first start and end of starts of packed runs."""
    first = place >> 20
    return first + (place >> 10 & 1023), first, first + (place & 1023)


def _cut(docs: DataFrame, wanted: DataFrame, windows: Windows) -> DataFrame:
    """The units of each wanted run, without those of runs that an earlier text of the same task repeats.

    Texts come in the order of their ids, so a run that was seen before is repeated as a whole.
    It keeps a row without units under a key of its own: a passage shared by any number of texts
    then leaves each task once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, int] = {}
        for batch in slices(batches):
            counts = batch.column(2).value_lengths().to_numpy()
            runs = batch.column(2).flatten()
            keys, places = (runs.field(name).to_numpy().copy() for name in ("key", "place"))
            doc_ids = np.repeat(batch.column(0).to_numpy(), counts)
            _, first, last = unpack(places)
            bounds, contents, at = list(zip(first.tolist(), (last + windows.size - 1).tolist())), [], 0
            for doc_id, text, count in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), counts.tolist()):
                parts = text.split() if windows.words else text
                for low, high in bounds[at : at + count]:
                    content = b" ".join(parts[low:high]) if windows.words else parts[low:high]
                    known = seen.setdefault(blake2b(content, digest_size=16).digest(), doc_id) != doc_id
                    contents.append(None if known else content)
                at += count
            known = np.fromiter((c is None for c in contents), bool, len(contents))
            keys[known] = (doc_ids * 1_000_003 + places)[known]
            yield pa.RecordBatch.from_pydict({"key": keys, "doc_id": doc_ids, "place": places, "content": pa.array(contents, pa.binary())})

    joined = docs.join(wanted, "doc_id").select("doc_id", "text", "runs").sortWithinPartitions("doc_id")
    return joined.mapInArrow(run, "key long, doc_id long, place long, content binary")


def _sort_out(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Which parts of a shard are repeated as a whole, and which share an anchor with others that differ, as masks.

    A part without content, or with that of a smaller document, is repeated. One that is then alone
    with its anchor's gram holds no repeated window. Only the rest has to be searched.
    """
    key, doc_id = table["key"].to_numpy(), table["doc_id"].to_numpy()
    content = table["content"].combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy()
    order = np.lexsort((doc_id, content))
    _, first, copies = np.unique(content[order], return_index=True, return_counts=True)
    repeated = content < 0
    repeated[order] |= doc_id[order] > np.repeat(doc_id[order][first], copies)
    searched = ~repeated
    _, group, parts = np.unique(key[searched], return_inverse=True, return_counts=True)
    searched[searched] = parts[group] > 1
    return repeated, searched


def repeated_runs(docs: DataFrame, windows: Windows, shard_units: int,
                  search: Callable[[pa.Table, Windows], tuple[np.ndarray, np.ndarray, np.ndarray]]) -> DataFrame:
    """The repeated windows of ``docs`` (``doc_id``, binary ``text``), as runs of starts: ``doc_id``, ``low``, ``high``.

    ``search`` gets the parts of one shard, about ``shard_units`` units, and returns the number of
    a part and the bounds of starts in its text for each run of repeated windows.
    """
    shared, runs = _shared_keys(docs, windows)
    shards = max(shuffle_partitions(docs), -(-runs * windows.size * 3 // (2 * shard_units)))
    parts = _cut(docs, _wanted_runs(docs, shared, windows), windows).repartition(shards, "key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None:
            return
        repeated, searched = _sort_out(table)
        repeats = table.filter(repeated)
        _, low, high = unpack(repeats["place"].to_numpy())
        yield pa.RecordBatch.from_pydict({"doc_id": repeats["doc_id"].to_numpy(), "low": low, "high": high})
        table = table.filter(searched).combine_chunks()
        if table.num_rows:
            number, low, high = search(table, windows)
            ids = table["doc_id"].to_numpy()[number]
            yield pa.RecordBatch.from_pydict({"doc_id": ids, "low": low, "high": high})

    return parts.mapInArrow(run, "doc_id long, low long, high long")


def covered(low: np.ndarray, high: np.ndarray, size: int, length: int) -> np.ndarray:
    """The units of a text of ``length`` that windows starting in the given runs cover, as a mask."""
    change = np.zeros(length + 1, np.int64)
    np.add.at(change, low, 1)
    np.add.at(change, high + size - 1, -1)
    return np.cumsum(change[:-1]) > 0
