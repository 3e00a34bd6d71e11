"""Fingerprints, links and components against plain versions over all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from callscope.llm import simhash
from callscope.llm.common import read
from callscope.llm.components import connected_components


def components(nodes, links):
    group = {n: n for n in nodes}

    def top(n):
        while group[n] != n:
            n = group[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        group[b] = a
    return {n: top(n) for n in nodes}


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_chains_and_stars(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 500)] + [(5, 5), (9, 8), (8, 9)]
    links += [(rng.randint(1000, 1400), rng.randint(1000, 1400)) for _ in range(250)]
    df = spark.createDataFrame([*links, (None, 3)], "a long, b long")
    want = components({n for a, b in links if a != b for n in (a, b)}, [x for x in links if x[0] != x[1]])
    assert {r.node: r.component for r in connected_components(df).collect()} == want
    assert connected_components(df.limit(0)).count() == 0


@pytest.mark.parametrize("bucket", [1, 64])
def test_links_reach_all_codes_within_two_bits(spark, monkeypatch, bucket):
    """Random codes, and clusters around some of them, with every bucket joined by pairs or by flips."""
    monkeypatch.setattr(simhash, "BUCKET_ROWS", bucket)
    rng = random.Random(bucket)
    codes = [rng.getrandbits(64) for _ in range(150)]
    codes += [c ^ (1 << rng.randint(0, 63)) ^ (1 << rng.randint(0, 63)) ^ (1 << rng.randint(0, 63)) for c in codes[:8] for _ in range(40)]
    codes = sorted(set(codes))
    df = spark.createDataFrame([(i, c - (1 << 64) if c >> 63 else c) for i, c in enumerate(codes)], "id long, fingerprint long")
    links = [(r.a, r.b) for r in simhash.link_codes(df).collect()]
    true = [(i, j) for i in range(len(codes)) for j in range(i) if (codes[i] ^ codes[j]).bit_count() <= 2]
    assert all((codes[a] ^ codes[b]).bit_count() <= 2 for a, b in links)
    assert components(range(len(codes)), links) == components(range(len(codes)), true)


def test_one_bit(spark):
    df = spark.createDataFrame([(0, 0), (1, 1), (2, 3), (3, 15)], "id long, fingerprint long")
    assert {frozenset((r.a, r.b)) for r in simhash.link_codes(df, 1).collect()} == {frozenset((0, 1)), frozenset((1, 2))}


def test_documents(spark, sf001):
    docs = read(spark, sf001, "documents", "doc_id", "text").limit(300)
    extra = spark.createDataFrame([(-1, None), (-2, " \n"), (-3, "One"), (-4, "one"), (-5, "a b c D"), (-5, "a b c d"), (None, "x")], docs.schema)
    docs = docs.union(extra).withColumn("fingerprint", F.lit(1))
    texts = [(r.doc_id, r.text) for r in docs.collect() if r.doc_id is not None]
    want = [(i, plain_fingerprint(t)) for i, t in texts]
    rows = simhash.near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.fingerprint % (1 << 64)) for r in rows) == sorted(want)
    links = [(a, b) for a, x in want for b, y in want if a < b and (x ^ y).bit_count() <= 2]
    assert {r.doc_id: r.component_id for r in rows} == components({i for i, _ in want}, links)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
