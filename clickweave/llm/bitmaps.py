"""A set of numbers as a bitmap of fixed size, small enough to broadcast.

It never misses a number of the set but lets some others through, more of them the fuller it is.  So it
only spares work: whoever uses it still compares what passes.
"""
from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.components import saved

#: 8 MB.
BITS = 1 << 26
_SEGMENT_BITS = 15


def bitmap(numbers: DataFrame, value: Column, bits: int = BITS) -> np.ndarray:
    """The bitmap of a column of bigints whose low bits are evenly spread."""
    place = value.bitwiseAND(bits - 1)
    segments = numbers.groupBy(F.shiftright(place, _SEGMENT_BITS).alias("segment")).agg(
        F.bitmap_construct_agg(place.bitwiseAND((1 << _SEGMENT_BITS) - 1)).alias("bits"))
    found = np.zeros((bits >> _SEGMENT_BITS, 1 << _SEGMENT_BITS >> 3), np.uint8)
    for row in saved(segments).toLocalIterator():
        found[row["segment"]] = np.frombuffer(row["bits"], np.uint8)
    return found.ravel()


def contains(found: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each number may be in the set."""
    place = values.view(np.uint64) & np.uint64(len(found) * 8 - 1)
    return (found[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
