"""Near-duplicate texts by SimHash fingerprints, joined under the generalised pigeonhole principle.

If two fingerprints differ in at most T bits and their bits are dealt into m parts with thresholds
that add up to T - m + 1, then in some part they differ by no more than its threshold. Bits that
tend to agree share a part, and a dynamic programme gives each part the threshold that makes the
fewest expected candidates. Every candidate is verified on all bits.
"""

from __future__ import annotations

from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from callscope.llm.common import map_batches, written
from callscope.llm.components import connected_components

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Fingerprints that may meet in one bucket before the bucket is joined by single-bit flips instead.
BUCKET_ROWS = 64

_CHUNK = 100_000


def fingerprint(text: bytes | None, words_each: int = SHINGLE_WORDS) -> int:
    """The majority of each bit over the text's shingle hashes, as an unsigned integer."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    each = min(words_each, len(words))
    starts, ends = starts[: len(words) - each + 1].tolist(), ends[each - 1 :].tolist()
    votes = np.zeros(BITS, np.int64)
    for k in range(0, len(starts), _CHUNK):
        pieces = map(joined.__getitem__, map(slice, starts[k : k + _CHUNK], ends[k : k + _CHUNK]))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(42)), np.uint64)
        votes += np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words_each: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and signed 64-bit ``fingerprint`` of every row's whole text; 0 without words."""

    def convert(batch: pa.RecordBatch) -> dict:
        found = np.array([fingerprint(t, words_each) for t in batch.column(1).to_pylist()], np.uint64)
        return {"doc_id": batch.column(0), "fingerprint": pa.array(found.view(np.int64))}

    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return map_batches(chosen, convert, "doc_id long, fingerprint long")


def bit_products(codes: DataFrame) -> np.ndarray:
    """How many of ``codes`` have both bits i and j set, over all of them."""

    def convert(batch: pa.RecordBatch) -> dict:
        bits = np.unpackbits(batch.column(0).to_numpy().astype(">i8").view(np.uint8)).reshape(-1, BITS).astype(np.float32)
        return {"cell": pa.array(range(BITS * BITS), pa.int32()), "n": pa.array((bits.T @ bits).ravel().astype(np.int64))}

    cells = map_batches(codes.select("fingerprint"), convert, "cell int, n long").groupBy("cell").agg(F.sum("n")).collect()
    both = np.zeros(BITS * BITS)
    for cell, n in cells:
        both[cell] = n
    return both.reshape(BITS, BITS)


def group_bits(both: np.ndarray, rows: int, parts: int) -> list[list[int]]:
    """The bits in ``parts`` groups of nearly equal size, correlated ones together."""
    share = both.diagonal() / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    alike = np.abs(both / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, groups = set(range(BITS)), []
    for left in range(parts, 0, -1):
        group = [max(free, key=lambda b: (alike[b, list(free)].sum(), -b))]
        free.remove(group[0])
        while len(group) < round((len(free) + len(group)) / left):
            group.append(max(free, key=lambda b: (alike[b, group].sum(), -b)))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def allot(groups: list[list[int]], share: np.ndarray, rows: int, distance: int) -> tuple[float, list[int]]:
    """The cheapest thresholds for ``groups`` that still catch every pair within ``distance``, and their cost.

    A threshold costs its probes and the pairs it is expected to bring together, as if bits
    differed independently; -1 leaves a group out.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in groups:
        within = np.array([1.0])
        for bit in group:
            differ = 2 * share[bit] * (1 - share[bit])
            within = np.convolve(within, [1 - differ, differ])
        costs = {-1: 0.0}
        for t in range(distance + 1):
            costs[t] = rows * sum(comb(len(group), k) for k in range(t + 1)) + rows**2 * within[: t + 1].sum()
        best_next: dict[int, tuple[float, list[int]]] = {}
        for total, (cost, chosen) in best.items():
            for t, more in costs.items():
                if total + t not in best_next or cost + more < best_next[total + t][0]:
                    best_next[total + t] = (cost + more, [*chosen, t])
        best = best_next
    return best[distance - len(groups) + 1]


def _mask(bits: tuple[int, ...] | list[int]) -> int:
    """The signed integer with these bits set, bit 0 the highest."""
    value = sum(1 << (BITS - 1 - b) for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _keys(code: Column, groups: list[list[int]], thresholds: list[int]) -> Column:
    """An array of (part, key, exact): each group's bits, and its bits with up to its threshold flipped."""
    found = []
    for part, (group, threshold) in enumerate(zip(groups, thresholds)):
        for flips in range(threshold + 1):
            for bits in combinations(group, flips):
                key = code.bitwiseAND(F.lit(_mask(group)))
                if bits:
                    key = key.bitwiseXOR(F.lit(_mask(bits)))
                found.append(F.struct(F.lit(part).alias("part"), key.alias("key"), F.lit(not flips).alias("exact")))
    return F.array(*found)


def link_codes(codes: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` between the ``id`` of distinct fingerprints that connect all within ``distance`` bits.

    Each link joins two ids whose fingerprints differ by at most ``distance`` bits, and any two
    such ids are connected by links. Buckets over ``BUCKET_ROWS`` are not expanded into pairs:
    their members meet at the fingerprints one flip away, of which two members share one exactly
    if they differ by two bits or fewer, and at most 65 members share any.
    """
    if distance not in (1, 2):
        raise ValueError("distances of 1 and 2 bits are supported")
    rows = codes.count()
    both = bit_products(codes)
    plans = [(allot(groups := group_bits(both, rows, parts), both.diagonal() / max(rows, 1), rows, distance), groups)
             for parts in range(2, distance + 4)]
    (_, thresholds), groups = min(plans, key=lambda plan: plan[0][0])

    keys = codes.select("id", "fingerprint", F.explode(_keys(F.col("fingerprint"), groups, thresholds)).alias("k")).select("id", "fingerprint", "k.*")
    sizes, _ = written(keys.groupBy("part", "key").agg(F.count("*").alias("n")).where("n > 1"), "simhash-buckets")
    met = keys.join(sizes, ["part", "key"])

    near = F.expr(f"bit_count(x.fingerprint ^ y.fingerprint) <= {distance}")
    small = (
        met.where(F.col("n") <= BUCKET_ROWS).groupBy("part", "key")
        .agg(F.collect_list(F.struct("id", "fingerprint", "exact")).alias("members"))
        .select(F.explode("members").alias("x"), "members").where("x.exact")
        .select("x", F.explode("members").alias("y")).where("x.id != y.id").where(near)
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    )
    flips = F.array(F.col("fingerprint"), *[F.col("fingerprint").bitwiseXOR(F.lit(_mask([b]))) for b in range(BITS)])
    large = (
        met.where(F.col("n") > BUCKET_ROWS).select("id", "fingerprint").distinct()
        .select(F.struct("id", "fingerprint").alias("x"), F.explode(flips).alias("between"))
        .groupBy("between").agg(F.collect_list("x").alias("members")).where("size(members) > 1")
    )
    if distance == 2:
        large = large.select(F.array_min("members.id").alias("a"), F.explode("members.id").alias("b")).where("a != b")
    else:
        large = (large.select(F.explode("members").alias("x"), "members").select("x", F.explode("members").alias("y"))
                 .where("x.id < y.id").where(near).select("x.id", "y.id").toDF("a", "b"))
    return small.union(large).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words_each: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Every row's ``doc_id``, signed ``fingerprint`` and ``component_id``, the smallest id it reaches.

    Texts are lower-cased (A-Z), split into words at ASCII white space and hashed as shingles of
    ``words_each`` words; a shorter text is one shingle, one without words or null has fingerprint 0
    and links like any other. Rows that repeat an id each keep their own fingerprint; the id then
    belongs to the components of all of them. Rows without an id are left out. An empty table gives
    an empty result.
    """
    rows, _ = written(fingerprints(docs.where(F.col(id_col).isNotNull()), id_col, text_col, words_each), "simhash-rows")
    codes, _ = written(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "simhash-codes")
    groups = connected_components(link_codes(codes, distance))
    labels, _ = written(
        codes.join(groups, codes["id"] == groups["node"], "left")
        .select("fingerprint", F.coalesce("component", "id").alias("component_id")), "simhash-labels")
    return rows.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")
