"""Words of Arrow text columns as numpy arrays, for functions that run inside ``mapInArrow``.

A word is a run of bytes that are not separators.  Every separator is an ASCII character, so
byte runs are the same as character runs in UTF-8.  Words and word windows are named by 64-bit
hashes of their content, which are the same in every task and every run.
"""
from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Text bytes that are held as numpy arrays at one time; a longer text is held whole.
CHUNK_BYTES = 1 << 18

SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
#: All of ASCII but digits and lower-case letters.
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

_STEP = 0x9E3779B97F4A7C15
_BASE = 0xD1342543DE82EF95
_MASK = (1 << 64) - 1


class Words(NamedTuple):
    """The words of some texts, in order."""

    data: np.ndarray  #: bytes of all the texts, uint8
    offsets: np.ndarray  #: of each text's first word, and the number of words
    starts: np.ndarray  #: of each word in ``data``
    ends: np.ndarray
    hashes: np.ndarray  #: of each word, uint64
    texts: np.ndarray  #: of each text's first byte in ``data``, and the number of bytes


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of uint64 values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
    if lower:
        values[65:91] = values[97:123]
    return values


_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            power = np.full(size, base, np.uint64)
            power[0] = 1
            _powers[k] = np.multiply.accumulate(power)
    return _powers[0], _powers[1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, and where each text begins; a null text is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    size = int(at[-1] - at[0])
    return np.frombuffer(data, np.uint8, size, int(at[0])) if size else np.zeros(0, np.uint8), at - at[0]


def split_words(texts: pa.Array, separators: bytes = SPACE, lower: bool = False) -> Words:
    """Words of every text; ``lower`` makes A-Z equal to a-z."""
    data, at = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, np.zeros(len(at), np.int64), none, none, np.zeros(0, np.uint64), at)
    in_word = np.ones(256, bool)
    in_word[np.frombuffer(separators, np.uint8)] = False
    if lower:
        in_word[65:91] = in_word[97:123]
    inside = in_word[data]
    first = np.zeros(len(data) + 1, bool)
    first[at] = True
    starts = np.flatnonzero(inside & (first[:-1] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (first[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    return Words(data, np.searchsorted(starts, at), starts, ends, span_hashes(data, lower)(starts, ends), at)


def span_hashes(data: np.ndarray, lower: bool = False) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes any spans of bytes, given their starts and ends."""
    power, inverse = _powers_up_to(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values(lower)[data] * power[: len(data)], out=total[1:])
    return lambda starts, ends: mix((total[ends] - total[starts]) * inverse[starts])


def windows(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` consecutive words of one text, and each run's first word."""
    if len(words.hashes) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    named = np.full(len(words.hashes) - n + 1, n, np.uint64)
    for k in range(n):
        named = named * np.uint64(_BASE) + words.hashes[k : len(named) + k]
    first = ranges(words.offsets[:-1], np.maximum(np.diff(words.offsets) - n + 1, 0))
    return mix(named[first]), first


def owner(offsets: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The number of the text that holds each item, where texts begin at ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[at]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start, ``length`` numbers each, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


def covered(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in any of the given spans."""
    change = np.bincount(starts, minlength=size + 1)[: size + 1] - np.bincount(starts + lengths, minlength=size + 1)[: size + 1]
    return np.cumsum(change)[:size] > 0


def chunks(batches: Iterable[pa.RecordBatch], text: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = text_bytes(batch.column(text))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end
