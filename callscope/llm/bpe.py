"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

A string of tokens is what greedy merging gives exactly if each pair of neighbours is. So each
prefix of a piece of text has one last token: the one that ends there and may follow the last
token of the prefix before it. Storing that token per prefix makes encoding linear, an append a
continuation, and an edit a restart at the first byte that changed.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, functions as F

from callscope.llm.common import map_batches

# How the vocabularies' texts are split before merging; merges never cross a match.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The same for texts without the characters of UNCOMMON, on which the two ways of naming letters,
# digits and white space differ; the standard library's matcher is about twice as fast.
COMMON_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"""
UNCOMMON = "[\x1c-\x1f\u00b2\u00b3\u00b9\u00bc-\u00be\u0250-\u200f\u2028-\u20ab\u20ad-\U0010ffff]"

# No match of the pattern depends on text more than this far behind its end.
LOOKAHEAD = 2

# Encoded pieces and tested pairs of tokens a worker remembers; a full memory is emptied, which
# changes no result.
MEMO_PIECES = 1_000_000
MEMO_PAIRS = 1_000_000

_split_any, _split_common, _uncommon = regex.compile(SPLIT_PATTERN).findall, re.compile(COMMON_PATTERN).findall, re.compile(UNCOMMON).search


# A character that is no letter, digit or white space in any version of Unicode.
NO_LETTER = "\ue000"


@lru_cache(1)
def _newer_letters() -> regex.Pattern:
    """Letters and digits of a newer Unicode version than tiktoken knows, which are other characters to it."""
    named = r"[\p{L}\p{N}]"
    here = regex.findall(named, "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)])))
    single_bytes = {bytes([i]): i for i in range(256)}
    there = tiktoken.Encoding("bytes", pat_str=named, mergeable_ranks=single_bytes, special_tokens={}).encode_ordinary("".join(here))
    newer = set(here) - set(bytes(there).decode())
    return regex.compile(f"[{''.join(sorted(newer))}]" if newer else "(?!)")


def as_known(text: str) -> str:
    """``text``, of equal length, with each letter and digit that tiktoken does not know as such replaced."""
    return _newer_letters().sub(NO_LETTER, text)


def split(text: str) -> list[str]:
    """The matches of the split pattern, which cover the whole text."""
    if not _uncommon(text):
        return _split_common(text)
    known = as_known(text)
    if known == text:
        return _split_any(text)
    return [text[i:j] for i, j in pairwise(accumulate(map(len, _split_any(known)), initial=0))]


class PrefixEncoder:
    """Encodes byte strings by a vocabulary of ranks, one split match at a time."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.longest = max(map(len, ranks))
        self._parts: dict[bytes, tuple[bytes, bytes]] = {}
        self._edges: dict[tuple[int, bool], list[tuple[bytes, int, int]]] = {}
        self._fits: dict[int, bool] = {}

    def parts(self, token: bytes) -> tuple[bytes, bytes]:
        """The two tokens that the merge making ``token`` joins."""
        if token not in self._parts:
            left = [token[i : i + 1] for i in range(len(token))]
            while len(left) > 2:
                at = min(range(len(left) - 1), key=lambda i: self.ranks.get(left[i] + left[i + 1], len(self.tokens)))
                left[at : at + 2] = [left[at] + left[at + 1]]
            self._parts[token] = (left[0], left[1])
        return self._parts[token]

    def edge(self, token: int, right: bool) -> list[tuple[bytes, int, int]]:
        """The tokens that stood at one edge of ``token`` while it was merged, the whole first.

        Each comes with the ranks of the merges that made it and that absorbed it.
        """
        key = (token, right)
        if key not in self._edges:
            part, until, found = self.tokens[token], len(self.tokens), []
            while True:
                made = self.ranks[part] if len(part) > 1 else -1
                found.append((part, made, until))
                if made < 0:
                    break
                part, until = self.parts(part)[right], made
            self._edges[key] = found
        return self._edges[key]

    def fits(self, left: int, right: int) -> bool:
        """Whether greedy merging keeps the two tokens apart when one follows the other.

        It joins across the border if two tokens that meet there make a merge that comes before
        either of them is absorbed; of equal ranks the leftmost merge comes first. The tokens
        that meet are walked back in time, undoing the later of the two merges first.
        """
        rank, never = self.ranks.get, len(self.tokens)
        lefts, rights, i, j = self.edge(left, True), self.edge(right, False), 0, 0
        while True:
            a, a_made, a_until = lefts[i]
            b, b_made, b_until = rights[j]
            at = rank(a + b, never)
            if at < a_until and at <= b_until and at < never:
                return False
            if a_made < 0 and b_made < 0:
                return True
            if a_made >= b_made:
                i += 1
            else:
                j += 1

    def extend(self, last: list[int], data: bytes) -> list[int]:
        """Continue ``last``, the last token of each prefix of ``data``, up to the whole of ``data``."""
        rank, longest, known, size = self.ranks.get, self.longest, self._fits, len(self.tokens)
        for end in range(len(last) + 1, len(data) + 1):
            for start in range(end - longest if end > longest else 0, end):
                token = rank(data[start:end])
                if token is None:
                    continue
                if start:
                    pair = last[start - 1] * size + token
                    fits = known.get(pair)
                    if fits is None:
                        if len(known) >= MEMO_PAIRS:
                            known.clear()
                        fits = known[pair] = self.fits(last[start - 1], token)
                    if not fits:
                        continue
                last.append(token)
                break
            else:
                raise ValueError("the vocabulary lacks a byte")
        return last

    def read_back(self, last: list[int]) -> list[int]:
        """The tokens of the longest prefix in ``last``."""
        ids, end = [], len(last)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def encode_piece(self, data: bytes) -> list[int]:
        return [self.ranks[data]] if data in self.ranks else self.read_back(self.extend([], data))


class EditableText:
    """A text kept with the encodings of its pieces, so that a change costs what lies near it."""

    def __init__(self, encoder: PrefixEncoder, text: str = "", pattern: str = SPLIT_PATTERN):
        self.encoder, self.pattern = encoder, regex.compile(pattern)
        self.text, self.starts, self.last = "", [], []
        self.replace(0, 0, text)

    def append(self, text: str) -> None:
        self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, end: int, text: str) -> None:
        """Put ``text`` in place of characters ``start`` to ``end`` and re-encode what that touches."""
        new = self.text[:start] + text + self.text[end:]
        shift, keep = len(new) - len(self.text), 0
        ends = [*self.starts[1:], len(self.text)] if self.starts else []
        while keep < len(ends) and ends[keep] + LOOKAHEAD <= start:
            keep += 1
        old = {s + shift: i for i, s in enumerate(self.starts) if s >= end}
        starts, last, tail = self.starts[:keep], self.last[:keep], None
        for match in self.pattern.finditer(as_known(new), self.starts[keep] if keep < len(ends) else (ends[-1] if ends else 0)):
            if match.start() in old and match.start() >= start + len(text):
                tail = old[match.start()]
                break
            data = new[match.start() : match.end()].encode()
            known = self.last[len(starts)] if len(starts) == keep < len(self.last) else []
            before = b"".join(self.encoder.tokens[t] for t in self.encoder.read_back(known))
            same = next((i for i, (a, b) in enumerate(zip(before, data)) if a != b), min(len(before), len(data)))
            starts.append(match.start())
            last.append(self.encoder.extend(known[:same], data))
        if tail is not None:
            starts += [s + shift for s in self.starts[tail:]]
            last += self.last[tail:]
        self.text, self.starts, self.last = new, starts, last

    def ids(self) -> list[int]:
        return [i for last in self.last for i in self.encoder.read_back(last)]


class _Memo(dict):
    """Encoded pieces as little-endian unsigned 32-bit ids."""

    def __init__(self, encoder: PrefixEncoder):
        self.encoder = encoder

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= MEMO_PIECES:
            self.clear()
        ids = np.array(self.encoder.encode_piece(piece.encode()), "<u4").tobytes()
        if len(piece) < 100:
            self[piece] = ids
        return ids


@lru_cache(2)
def load_encoder(path: str) -> tuple[PrefixEncoder, _Memo]:
    """The encoder of a file of ``base64(token) rank`` lines, once per worker process."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoder = PrefixEncoder(ranks)
    return encoder, _Memo(encoder)


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id and the ``token_ids`` of its whole text, packed as little-endian unsigned 32-bit integers.

    ``vocabulary`` is the path of a rank file that every worker can open. A null text counts as
    empty and gives no ids. Every row gives one row, repeated ones too; other columns are not read.
    """
    def convert(batch: pa.RecordBatch) -> dict:
        memo = load_encoder(vocabulary)[1]
        packed = [b"".join(map(memo.__getitem__, split(t))) if t else b"" for t in batch.column(1).to_pylist()]
        return {"doc_id": batch.column(0), "token_ids": pa.array(packed, pa.binary())}

    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(chosen, convert, "doc_id long, token_ids binary")


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """The rows of ``encode_texts`` with the ``decoded`` bytes of their token ids added."""

    def convert(batch: pa.RecordBatch) -> dict:
        token = load_encoder(vocabulary)[0].tokens.__getitem__
        ids = batch.column(1)
        texts = [b"".join(map(token, np.frombuffer(i, "<u4").tolist())) if i else b"" for i in ids.to_pylist()]
        return {"doc_id": batch.column(0), "token_ids": ids, "decoded": pa.array(texts, pa.binary())}

    return map_batches(encoded.select("doc_id", "token_ids"), convert, "doc_id long, token_ids binary, decoded binary")
