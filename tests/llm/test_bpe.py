"""Encoding by prefixes against the tiktoken library, decoding as a round trip, edits against encoding anew."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import regex
import tiktoken

from callscope.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
TEXTS = ["", " ", "a", "It's we'll 'r' don''t", "  two  spaces \n\n\t x ", "Größe naïve ½ ² ١٢٣ 你好 🙂🙂", "ab" * 3000,
         " " * 500, "\x1c\x1f\x85 _a__b_", "x" * 5000 + "é" * 50, "<|endoftext|>", "thtionhe ering. 12345 !!??"]


@pytest.fixture(scope="module")
def encoder():
    return bpe.load_encoder(PATH)[0]


@pytest.fixture(scope="module")
def library(encoder):
    return tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})


def test_texts_are_split_as_the_library_does(encoder, library):
    memo = bpe._Memo(encoder)
    for low in range(1, 0x3000):
        text = f"a{chr(low)}a 1{chr(low)}1 {chr(low)}?{chr(low)}"
        packed = b"".join(map(memo.__getitem__, bpe.split(text)))
        assert np.frombuffer(packed, "<u4").tolist() == library.encode_ordinary(text), hex(low)


def test_every_character_is_of_the_class_that_the_library_gives_it():
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    known = bpe.as_known(every)
    for named in (r"\p{L}", r"\p{N}", r"\s"):
        there = tiktoken.Encoding("test", pat_str=named, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
        assert "".join(every[m.start()] for m in regex.finditer(named, known)) == bytes(there.encode_ordinary(every)).decode()


def test_rows(spark, library):
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)] + [(99, None, 0), (3, TEXTS[3], 0)],
                               "doc_id long, text string, token_ids int")
    rows = bpe.decode_ids(bpe.encode_texts(df, PATH), PATH).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        text = TEXTS[row.doc_id] if row.doc_id < 99 else ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert bpe.encode_texts(df.limit(0), PATH).count() == 0


def test_edits_equal_encoding_anew(encoder, library):
    rng = random.Random(5)
    kept, text = bpe.EditableText(encoder), ""
    for _ in range(1500):
        start = rng.randint(0, len(text))
        end = min(len(text), start + rng.choice([0, 0, 1, 4]))
        new = "".join(rng.choice("ab 're\n12é!  ll\u088f") for _ in range(rng.randint(0, 6)))
        if rng.random() < 0.3:
            kept.append(new)
            text += new
        else:
            kept.replace(start, end, new)
            text = text[:start] + new + text[end:]
        assert kept.text == text and kept.ids() == library.encode_ordinary(text)
        if len(text) > 150:
            kept, text = bpe.EditableText(encoder), ""
