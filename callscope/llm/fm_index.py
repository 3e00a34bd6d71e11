"""A compressed full-text index over sequences of numbers, with matching statistics for streamed sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


class WaveletMatrix:
    """A sequence of numbers as one bit vector per binary digit, with counts of set bits before each word."""

    def __init__(self, values: np.ndarray, digits: int):
        self.levels: list[tuple[np.ndarray, np.ndarray, int]] = []
        self.digits = digits
        for digit in range(digits - 1, -1, -1):
            bits = (values >> digit & 1).astype(bool)
            padded = np.zeros(-(-(len(bits) + 1) // 64) * 64, bool)
            padded[: len(bits)] = bits
            packed = np.packbits(padded, bitorder="little").view(np.uint64)
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int32)))[:-1].astype(np.int32)
            self.levels.append((packed, before, int(len(bits) - bits.sum())))
            values = np.concatenate((values[~bits], values[bits]))

    def descend(self, places: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Where ``places`` lead in the sequence sorted by digits: the block of the symbol, plus its count before the place."""
        for level, (packed, before, zeros) in enumerate(self.levels):
            word = places >> 6
            ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)))
            places = np.where(symbols >> (self.digits - 1 - level) & 1, zeros + ones, places - ones)
        return places


class FmIndex:
    """Sequences of symbols from 1 on, indexed for windows of ``size`` symbols.

    Each sequence ends in a separator of its own, so that no match runs past its end.
    """

    def __init__(self, sequences: list[np.ndarray], size: int):
        lengths = np.fromiter(map(len, sequences), np.int64, len(sequences))
        count, self.size = len(sequences), size
        text = np.empty(lengths.sum() + count, np.int64)
        ends = np.cumsum(lengths + 1) - 1
        inside = np.ones(len(text), bool)
        inside[ends] = False
        text[ends] = np.arange(count)
        symbols = np.concatenate(sequences)
        text[inside] = symbols + (count - 1)
        order, rank, span = self._sort(text, size)

        # Neighbours in suffix order that agree on their first n symbols, span <= n <= 2 * span.
        def agree(n: int) -> np.ndarray:
            tail = np.minimum(order + (n - span), len(text) - 1)
            return (rank[order][1:] == rank[order][:-1]) & (rank[tail][1:] == rank[tail][:-1])

        self.whole = np.concatenate(([0], np.cumsum(~agree(size)))).astype(np.int32)
        heads = np.flatnonzero(np.concatenate(([True], ~agree(size - 1))))
        shorter = np.cumsum(np.concatenate(([0], ~agree(size - 1))))
        self.low = heads.astype(np.int32)[shorter]
        self.high = np.append(heads[1:], len(text)).astype(np.int32)[shorter]
        self.sequence = np.searchsorted(ends, order)

        before = text[order - 1]
        before = np.where(before < count, 0, before - (count - 1))
        most = int(symbols.max())
        self.rows = WaveletMatrix(before, most.bit_length())
        every = np.arange(most + 1)
        first = np.searchsorted(text[order], every + (count - 1))
        self.shift = first - self.rows.descend(np.zeros(most + 1, np.int64), every)

    @staticmethod
    def _sort(text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, int]:
        """The order of all suffixes, and each one's rank by the last power of two of symbols under ``size``."""
        rank, span, kept = text, 1, (text, 1)
        while True:
            key = rank * (int(rank.max()) + 2)
            key[:-span] += rank[span:] + 1
            order = np.argsort(key, kind="stable")
            ordered = key[order]
            new = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
            rank = np.empty(len(text), np.int64)
            rank[order] = new
            span *= 2
            if span < size:
                kept = (rank, span)
            if new[-1] == len(text) - 1 and 2 * span >= size:
                return order, *kept

    def least(self, values: np.ndarray) -> np.ndarray:
        """For each class of suffixes with the same first ``size`` symbols, the least value of their sequences."""
        heads = np.flatnonzero(np.concatenate(([True], self.whole[1:] != self.whole[:-1])))
        return np.minimum.reduceat(values[self.sequence], heads)

    def search_back(self, low: np.ndarray, high: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that start with ``symbols`` followed by what those from ``low`` up to ``high`` start with."""
        shift = self.shift[symbols]
        return shift + self.rows.descend(low, symbols), shift + self.rows.descend(high, symbols)

    def matching_classes(self, sequences: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Stream sequences that the index holds through it from their ends, all at once.

        The state of each is the suffixes that start with its last symbols, at most ``size`` of
        them: before each step a full match gives up its last symbol. Yields for each place from
        the end the numbers of the sequences with a window there, and the windows' classes.
        """
        lengths = np.fromiter(map(len, sequences), np.int64, len(sequences))
        order = np.argsort(-lengths, kind="stable")
        joined = np.concatenate(sequences)
        last = np.cumsum(lengths)[order] - 1
        low, high = np.zeros(len(order), np.int64), np.full(len(order), len(self.whole), np.int64)
        for back in range(int(lengths.max())):
            active = np.searchsorted(-lengths[order], -back, "left")
            low, high = low[:active], high[:active]
            if back >= self.size:
                low, high = self.low[low].astype(np.int64), self.high[low].astype(np.int64)
            low, high = self.search_back(low, high, joined[last[:active] - back])
            if back >= self.size - 1:
                yield back, order[:active], self.whole[low]
