"""Recompression of word sequences: equal stretches of text get equal symbols.

A round replaces runs of one symbol, or neighbours of which the first is a left and the second a right
symbol, by a new symbol.  A symbol is named by a hash of what it stands for and is left or right by one
bit of its name, so all tasks agree on names and on where symbols begin without talking to each other.
"""
from __future__ import annotations

from typing import NamedTuple

import numpy as np

from clickweave.llm.words import mix

_PAIR, _RUN = np.uint64(0xA24BAED4963EE407), np.uint64(0x9FB21C651E98DF25)

#: More rounds would make symbols that depend on more than a short window of words.
ROUNDS = ("runs", "pairs", "pairs")


class Level(NamedTuple):
    """Symbols in order.  Words ``low`` to ``high`` decide that a symbol exists as it is."""

    names: np.ndarray
    low: np.ndarray
    high: np.ndarray
    begins: np.ndarray  #: True at the first symbol of a text
    words: np.ndarray  #: how many words the symbol stands for


def _neighbours(level: Level) -> tuple[np.ndarray, np.ndarray]:
    """How far the symbols before and behind reach; the edge of a text counts as one more word."""
    before = np.where(level.begins, level.low - 1, np.roll(level.low, 1))
    behind = np.where(np.roll(level.begins, -1), level.high + 1, np.roll(level.high, -1))
    return np.minimum(before, level.low), np.maximum(behind, level.high)


def name_pairs(level: Level) -> Level:
    """Join each left symbol with the right symbol behind it."""
    right = (level.names >> np.uint64(17)) & np.uint64(1) == 1
    before, behind = _neighbours(level)
    joined = ~right & np.roll(right & ~level.begins, -1)
    joined[-1:] = False
    second = np.roll(joined, 1)
    low = np.where(joined | ~right, level.low, before)
    high = np.where(joined, np.roll(level.high, -1), np.where(right, level.high, behind))
    names = np.where(joined, mix(level.names * _PAIR + np.roll(level.names, -1)), level.names)
    kept = ~second
    words = np.where(joined, level.words + np.roll(level.words, -1), level.words)
    return Level(names[kept], low[kept], high[kept], level.begins[kept], words[kept])


def name_runs(level: Level) -> Level:
    """Join neighbours that are equal."""
    before, behind = _neighbours(level)
    starts = np.flatnonzero(level.begins | (level.names != np.roll(level.names, 1)))
    if not len(starts):
        return level
    ends = np.concatenate((starts[1:], [len(level.names)])) - 1
    length = ends - starts + 1
    names = np.where(length > 1, mix(level.names[starts] * _RUN + length.astype(np.uint64)), level.names[starts])
    return Level(names, before[starts], behind[ends], level.begins[starts], np.add.reduceat(level.words, starts))


def levels(names: np.ndarray, offsets: np.ndarray) -> list[Level]:
    """The words themselves and the symbols after each round; texts begin at ``offsets``."""
    begins = np.zeros(len(names) + 1, bool)
    begins[offsets] = True
    at = np.arange(len(names), dtype=np.int32)
    found = [Level(names, at, at, begins[:-1], np.ones(len(names), np.int32))]
    for kind in ROUNDS:
        found.append((name_runs if kind == "runs" else name_pairs)(found[-1]))
    return found


def anchors(names: np.ndarray, offsets: np.ndarray, first: np.ndarray, window: int) -> np.ndarray:
    """For each window of words that begins at ``first``, the name of one symbol that lies in it.

    It is a symbol of the highest round that has one which the window's words alone decide, so equal
    windows get equal anchors wherever they stand.
    """
    chosen = np.zeros(len(first), np.uint64)
    open_ = first
    where = np.arange(len(first), dtype=np.int32)
    for level in reversed(levels(names, offsets)):
        if not len(open_):
            break
        # Symbols before one that begins in the window, and symbols up to the last that ends in it.
        before = np.cumsum(np.bincount(np.maximum(level.low + 1, 0), minlength=len(names) + 2), dtype=np.int32)
        within = np.cumsum(np.bincount(np.minimum(level.high, len(names)) + 1, minlength=len(names) + 2), dtype=np.int32)
        from_, to = before[open_ + 0], within[open_ + window]
        inside = to > from_
        # The longest symbol is the rarest; the name settles ties.
        rank = (np.uint64(15) - np.minimum(level.words, 15).astype(np.uint64)) << np.uint64(60)
        chosen[where[inside]] = _least(rank | (level.names >> np.uint64(4)), from_[inside], to[inside])
        open_, where = open_[~inside], where[~inside]
    return chosen


def _least(names: np.ndarray, from_: np.ndarray, to: np.ndarray) -> np.ndarray:
    """The least name in each range, as the lesser of two overlapping powers of two."""
    width = to - from_
    result = np.zeros(len(width), np.uint64)
    power = 1
    while len(width) and power <= int(width.max()):
        fits = np.flatnonzero((width >= power) & (width < 2 * power))
        result[fits] = np.minimum(names[from_[fits]], names[to[fits] - power])
        names = np.minimum(names, np.concatenate((names[power:], np.full(min(power, len(names)), np.uint64(2**64 - 1)))))
        power *= 2
    return result
