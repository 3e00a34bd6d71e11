"""Packing: token pieces against the tokenizers library, gapless sequences, counts against bounds and all packings."""

from __future__ import annotations

import os
import random
import zlib
from itertools import product

import numpy as np
from tokenizers import Tokenizer

from callscope.llm import packing
from callscope.llm.common import read

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_bound_and_packing_of_small_sets():
    """No packing of up to six lengths beats the bound, and best fit is never below it."""
    rng = random.Random(2)
    for _ in range(150):
        size = rng.randint(5, 30)
        lengths = np.array([rng.randint(1, size) for _ in range(rng.randint(1, 6))])
        best = min(len(set(c)) for c in product(range(len(lengths)), repeat=len(lengths))
                   if all(sum(lengths[i] for i in range(len(lengths)) if c[i] == b) <= size for b in set(c)))
        found = packing.best_fit(lengths, size)
        assert packing.fewest_sequences(lengths, size) <= best <= len(set(found.tolist()))
        assert np.bincount(found, lengths).max() <= size


def test_documents(spark, sf001, monkeypatch):
    monkeypatch.setattr(packing, "PARTITION_PIECES", 200)
    docs = read(spark, sf001, "documents", "doc_id", "text")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "a <|endoftext|> b"), (-4, " x" * 9000), (None, "no id"), (-3, "a <|endoftext|> b")], docs.schema)
    docs = docs.union(odd)
    library = Tokenizer.from_file(PATH)
    library.encode_special_tokens = True
    want = []
    for doc_id, text in docs.collect():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        cuts = [0, *range((len(ids) - 1) % 2048 + 1, len(ids) + 1, 2048)]
        want += [(str(doc_id), i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    rows = packing.pack_documents(docs, PATH).collect()
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(want)
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= 1.01 * packing.fewest_sequences(np.array([w[3] for w in want]), 2048) + 1
    assert packing.pack_documents(docs.limit(0), PATH).count() == 0
