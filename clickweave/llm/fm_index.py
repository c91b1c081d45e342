"""FM-index over a numpy array of symbols: find phrases without reading the text again.

Many phrases are searched at a time: each numpy call takes one step for all of them.
"""
from __future__ import annotations

import numpy as np

from clickweave.llm.words import ranges


class Bits:
    """A bit vector that counts its ones up to any position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.blocks = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.blocks), dtype=np.int64)))

    def at(self, i: np.ndarray) -> np.ndarray:
        return (self.blocks[i >> 6] >> (i & 63).astype(np.uint64)) & np.uint64(1) == 1

    def rank(self, i: np.ndarray) -> np.ndarray:
        """Ones among the first ``i`` bits."""
        below = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[i >> 6] + np.bitwise_count(self.blocks[i >> 6] & below)


class WaveletTree:
    """Symbols split by one bit after another, high bits first; all nodes of a level share a bit vector."""

    def __init__(self, symbols: np.ndarray):
        self.levels: list[tuple[int, int, Bits]] = []
        for shift in reversed(range(max(1, int(symbols.max()).bit_length()))):
            ones = (symbols >> shift) & 1 == 1
            self.levels.append((shift, len(ones) - int(ones.sum()), Bits(ones)))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))

    def rank(self, symbol: np.ndarray, i: np.ndarray) -> np.ndarray:
        """How often each symbol stands among the first ``i`` ones."""
        start = np.zeros_like(i)
        for shift, zeros, bits in self.levels:
            one = (symbol >> shift) & 1 == 1
            ones, ones_before = bits.rank(i), bits.rank(start)
            i = np.where(one, zeros + ones, i - ones)
            start = np.where(one, zeros + ones_before, start - ones_before)
        return i - start

    def at(self, i: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each position, and how often it stands before it."""
        symbol, start = np.zeros_like(i), np.zeros_like(i)
        for shift, zeros, bits in self.levels:
            one, ones, ones_before = bits.at(i), bits.rank(i), bits.rank(start)
            symbol |= one.astype(np.int64) << shift
            i = np.where(one, zeros + ones, i - ones)
            start = np.where(one, zeros + ones_before, start - ones_before)
        return symbol, i - start


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Order of the suffixes, by doubling the length on which they are sorted.

    Symbol 0 ends a passage.  Each 0 differs from every other, so that no comparison goes beyond
    the end of a passage; the last symbol must be 0.
    """
    ends = symbols == 0
    rank = np.where(ends, np.cumsum(ends) - 1, symbols + np.count_nonzero(ends))
    length = 1
    while True:
        behind = np.zeros_like(rank)
        behind[: max(0, len(rank) - length)] = rank[length:]
        pair = rank * (int(rank.max()) + 1) + behind
        order = np.argsort(pair, kind="stable")
        new = np.concatenate(([False], pair[order][1:] != pair[order][:-1]))
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(new)
        if int(new.sum()) == len(rank) - 1:
            return order
        length *= 2


class FMIndex:
    """``symbols`` are passages that each end with a 0; every ``sample``-th position is kept."""

    def __init__(self, symbols: np.ndarray, sample: int = 16):
        symbols = symbols.astype(np.int64)
        order = suffix_array(symbols)
        before = symbols[order - 1]
        self.tree = WaveletTree(before)
        self.first = np.concatenate(([0], np.cumsum(np.bincount(symbols))))
        kept = (order % sample == 0) | (before == 0)
        self.kept, self.positions, self.size = Bits(kept), order[kept], len(symbols)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each phrase (a row, its symbols at the right end) its range among the sorted suffixes."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        low[lengths == 0] = self.size
        live = np.flatnonzero(lengths)
        for step in range(1, phrases.shape[1] + 1):
            live = live[(lengths[live] >= step) & (low[live] < high[live])]
            if not len(live):
                break
            symbol = phrases[live, -step].astype(np.int64)
            known = symbol < len(self.first) - 1
            high[live[~known]] = 0
            live, symbol = live[known], symbol[known]
            low[live] = self.first[symbol] + self.tree.rank(symbol, low[live])
            high[live] = self.first[symbol] + self.tree.rank(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the phrases of these ranges begin in the text, and the number of each one's phrase."""
        row = ranges(low, high - low)
        phrase = np.repeat(np.arange(len(low)), high - low)
        position, open_, steps = np.zeros(len(row), np.int64), np.arange(len(row)), 0
        while len(open_):
            kept = self.kept.at(row)
            position[open_[kept]] = self.positions[self.kept.rank(row[kept])] + steps
            open_, row = open_[~kept], row[~kept]
            symbol, before = self.tree.at(row)
            row = self.first[symbol] + before
            steps += 1
        return position, phrase
