"""Vector search and near-duplicate vectors against brute force."""

from __future__ import annotations

import numpy as np

from callscope.llm import vectors
from callscope.llm.vector_dedup import link_vectors
from callscope.llm.vector_search import search

SCHEMA = "vec_id long, embedding array<float>, label int, id int, list int"


def table(spark):
    """Made-up vectors: clusters of near copies, equal ones, other lengths, and unusable ones."""
    rng, count, dims = np.random.default_rng(4), 900, 12
    points = rng.normal(size=(count, dims)).astype(np.float32)
    points[100:400] = points[rng.integers(0, 6, 300)] + rng.normal(size=(300, dims)).astype(np.float32) * 0.15
    points[400:450] = points[7] * 3
    rows = [(i, [float(x) for x in p], i % 3, 0, 0) for i, p in enumerate(points)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [0.0] * dims, [nan] * dims, [inf] + [1.0] * (dims - 1), [None] * dims, [], [1.0] * 3]
    rows += [(2000 + 20 * i, v, 1, 0, 0) for i, v in enumerate(odd)] + [(3000, rows[0][1], None, 0, 0), (None, rows[0][1], 0, 0, 0), rows[5]]
    return spark.createDataFrame(rows, SCHEMA).repartition(3), points.astype(float)


def test_search(spark):
    df, points = table(spark)
    df = df.where("vec_id < 2000")
    found = {}
    for r in search(df, lambda i: i % 20 == 0).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    hits = 0
    assert set(found) == set(range(0, 900, 20))
    for query, ranked in found.items():
        scores = points @ points[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(900), -scores))[:20]
        assert sorted(ranked) == list(range(1, 21))
        assert [(-s, v) for v, s in (ranked[k] for k in sorted(ranked))] == sorted((-s, v) for v, s in ranked.values())
        assert all(abs(s - points[query] @ points[v]) < 1e-9 for v, s in ranked.values())
        hits += len({v for v, _ in ranked.values()} & set(best.tolist()))
    assert hits >= 0.9 * 45 * 20


def test_queries_search_on_until_they_have_enough(spark):
    """At no recall one leaf is visited, and most hold fewer than 20 rows."""
    df = table(spark)[0].where("vec_id < 2000")
    counts = search(df, lambda i: i % 20 == 0, recall=0.0).groupBy("query_id").count().collect()
    assert len(counts) == 45 and {r["count"] for r in counts} == {20}


def test_odd_vectors_take_no_part(spark):
    df = table(spark)[0].where("vec_id < 30 or vec_id >= 2000 or vec_id is null")
    rows = search(df, lambda i: i % 20 == 0, k=100).collect()
    assert {r.query_id for r in rows} == {0, 20, 3000} and {r.vec_id for r in rows} == {*range(30), 3000}
    assert search(df.limit(0), lambda i: i % 20 == 0).count() == link_vectors(df.limit(0)).count() == 0
    assert search(df.where("vec_id = 0"), lambda i: i % 20 == 0).count() == 0


def test_links(spark, monkeypatch):
    """Small lists and blocks, so that links cross both."""
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 60)
    monkeypatch.setattr("callscope.llm.vector_dedup.LIST_ROWS", 50)
    df, points = table(spark)
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.93) & (np.arange(900)[:, None] % 3 == np.arange(900) % 3)
    np.fill_diagonal(linked, False)
    group = np.arange(900)
    while (lower := np.minimum(group, np.where(linked, group, 10_000).min(axis=1))).tolist() != group.tolist():
        group = lower
    rows = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(df).collect()}
    assert {i: rows[i] for i in range(900)} == {i: (int(linked[i].sum()), int(group[i])) for i in range(900)}
    assert all(links == 0 and component == i for i, (links, component) in rows.items() if i >= 2000)
    assert linked.sum() > 5000


def test_vectors_of_each_length_are_compared(spark):
    """Made-up near copies of two lengths; the rarer length counts as much as the other."""
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in np.ones(size) + rng.normal(size=size) * 0.01], 1, 0, 0) for i, size in enumerate([8] * 30 + [4] * 5)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert {(r.n_links, r.component_id) for r in link_vectors(df).collect()} == {(29, 0), (4, 30)}
    found = {}
    for r in search(df, lambda i: i % 2 == 0, k=50).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    assert found == {i: set(range(*((0, 30) if i < 30 else (30, 35)))) - {i} for i in range(0, 35, 2)}
