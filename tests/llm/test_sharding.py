"""Placement: equal shares, few moves when a shard leaves, equal keys together."""

from __future__ import annotations

from collections import Counter

import pytest

from callscope.llm.sharding import SHARDS, TABLE_SIZE, lookup_table, place_rows


def test_shares_are_equal_and_few_slots_move():
    owner = lookup_table(SHARDS)
    counts = Counter(owner)
    assert len(owner) == TABLE_SIZE and set(counts) == set(range(len(SHARDS)))
    assert max(counts.values()) - min(counts.values()) <= 1
    fewer = lookup_table(SHARDS[:-1])
    moved = sum(a != b for a, b in zip(owner, fewer) if a != len(SHARDS) - 1)
    assert moved < 0.05 * TABLE_SIZE


def test_slots_are_claimed_in_turns():
    """A shard's slots come in the order of its preferences, one each turn."""
    names, size = ["a", "b", "c"], 7
    assert sorted(Counter(lookup_table(names, size)).values()) == [2, 2, 3]


@pytest.mark.parametrize("names, size", [(["a"], 6), ([], 7), (["a", "a"], 7), (list("abcd"), 3)])
def test_wrong_tables_are_refused(names, size):
    with pytest.raises(ValueError):
        lookup_table(names, size)


def test_every_row_is_placed(spark):
    df = spark.createDataFrame([(1, 9), (1, 8), (None, 7), (None, 6), (5, 5)], "doc_id long, slot int")
    rows = place_rows(df).collect()
    assert len(rows) == 5
    assert len({r.shard for r in rows if r.doc_id == 1}) == len({r.shard for r in rows if r.doc_id is None}) == 1
    assert place_rows(df.limit(0)).count() == 0
