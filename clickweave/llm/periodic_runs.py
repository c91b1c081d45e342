"""Stretches of words that repeat with a period, as looping generators and broken scrapers leave them.

Periods are looked for octave by octave: P to 2P - 1 for P = 1, 2, 4 and so on.  For each octave a text
is cut into overlapping tiles of its own scale, with boundaries 2P words apart, so every long run has
two full periods behind some boundary.  How far a text agrees there with itself shifted by a period, to
both sides, gives the part of the run that lies in the tile.  Tiles are solved alone, in the task that
has the text.  The parts are then shuffled by text and period, and parts of one run are stitched.
"""
from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickweave.llm.words import Words, chunks, covered, ranges, split_words
from clickweave.session import scratch_path

#: A run has at least this many words and this many periods.
WORDS, PERIODS = 6, 4
#: Words from one tile to the next, at least; those of long periods are larger.
TILE = 4096

_PRIME = np.uint64((1 << 31) - 1)
_BASES = (1_103_515_245, 1_664_525_013)

PARTS = T.ArrayType(T.StructType([T.StructField(x, T.LongType()) for x in ("start", "end", "period")]))
RUNS = T.ArrayType(T.StructType([T.StructField(x, T.LongType()) for x in ("start", "length", "period")]))
RESULT = T.StructType([T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())])


class Parts(NamedTuple):
    """Parts of runs: the words ``start`` to ``end`` of the whole batch, and their smallest period."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


class Sequence:
    """Compares spans of a sequence by polynomial hashes modulo a prime, twice."""

    def __init__(self, values: np.ndarray):
        self.powers = [_powers(base, len(values) + 1) for base in _BASES]
        self.totals = [np.concatenate((np.zeros(1, np.uint64), np.cumsum((values >> shift) % _PRIME * power[:-1] % _PRIME)))
                       for shift, power in zip((np.uint64(0), np.uint64(32)), self.powers, strict=True)]

    def equal(self, at: np.ndarray, by: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` items from ``at`` equal those ``by`` places further on."""
        same = np.ones(len(at), bool)
        for total, power in zip(self.totals, self.powers, strict=True):
            here, there = (total[x + length] - total[x] for x in (at, at + by))
            same &= here % _PRIME * power[by] % _PRIME == there % _PRIME
        return same

    def agree(self, at: np.ndarray, by: np.ndarray, most: np.ndarray, forwards: bool) -> np.ndarray:
        """How many items from ``at``, or before it, equal those ``by`` places further on; ``most`` at most."""
        low, high = np.zeros(len(at), np.int64), most.copy()
        while (low < high).any():
            half = (low + high + 1) // 2
            same = self.equal(at if forwards else at - half, by, half)
            low, high = np.where(same, half, low), np.where(same, high, half - 1)
        return low


def _powers(base: int, size: int) -> np.ndarray:
    """Powers of ``base`` modulo the prime, at least ``size`` of them, cut to that."""
    return _all_powers(base, max(size - 1, 1).bit_length())[:size]


@cache
def _all_powers(base: int, bits: int) -> np.ndarray:
    power = np.ones(1, np.uint64)
    for _ in range(bits):
        power = np.concatenate((power, power * np.uint64(pow(base, len(power), int(_PRIME))) % _PRIME))
    return power


@cache
def _least_factors(bits: int) -> np.ndarray:
    """The least prime factor of every number below ``2 ** bits``."""
    least = np.arange(1 << bits)
    for k in range(2, 1 << (bits + 1) // 2):
        if least[k] == k:
            multiples = least[k * k :: k]
            multiples[multiples > k] = np.minimum(multiples[multiples > k], k)
    return least


def _smallest(words: Sequence, at: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Whether two periods from ``at`` have no smaller period.  Such a one would divide ``period``."""
    left, smallest = period.copy(), np.ones(len(period), bool)
    factors = _least_factors(int(period.max(initial=1)).bit_length())
    while len(open_ := np.flatnonzero(smallest & (left > 1))):
        factor = factors[left[open_]]
        smaller = period[open_] // factor
        smallest[open_] = ~words.equal(at[open_], smaller, 2 * period[open_] - smaller)
        left[open_] //= factor
    return smallest


def find_parts(values: np.ndarray, offsets: np.ndarray, tile: int = TILE) -> Parts:
    """Parts of all runs in the sequences of ``values`` that begin at ``offsets``."""
    words, found = Sequence(values), []
    octave = 1
    sizes = np.diff(offsets)
    while len(texts := np.flatnonzero(sizes >= max(WORDS, PERIODS * octave))):
        step = 2 * octave
        counts = (sizes[texts] - step) // step + 1
        text = np.repeat(texts, counts)
        place = step * ranges(np.zeros(len(texts), np.int64), counts)
        # Almost all pairs of boundary and period differ in the first word.
        at, end = offsets[text] + place, offsets[text + 1]
        shifted = at[:, None] + np.arange(octave, step)
        row, column = np.nonzero(values[np.minimum(shifted, len(values) - 1)] == values[at][:, None])
        period = column + octave
        fits = at[row] + 2 * period <= end[row]
        row, period = row[fits], period[fits]
        twice = words.equal(at[row], period, period)
        row, period = row[twice], period[twice]
        smallest = _smallest(words, at[row], period)
        row, period = row[smallest], period[smallest]
        if len(row):
            text, place, at = text[row], place[row], at[row]
            core = step * -(-tile // step)
            first = offsets[text] + np.maximum(place // core * core - step, 0)
            last = np.minimum(offsets[text] + (place // core + 1) * core + 2 * step, offsets[text + 1])
            before = words.agree(at, period, at - first, forwards=False)
            behind = words.agree(at, period, last - at - period, forwards=True)
            start, end = at - before, at + period + behind
            # What ends inside its tile is whole, and so no run if it is short.
            long = end - start >= np.maximum(WORDS, PERIODS * period)
            long |= ((start == first) & (first > offsets[text])) | ((end == last) & (last < offsets[text + 1]))
            found.append(np.unique(np.stack((start, end, period))[:, long], axis=1))
        octave = step
    return Parts(*(np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)))


def _lists(parts: Parts, offsets: np.ndarray, type: pa.DataType) -> pa.Array:
    """The parts of each text, with word numbers that begin at 0 in the text."""
    text = np.searchsorted(offsets, parts.start, "right") - 1
    order = np.argsort(text, kind="stable")
    text = text[order]
    columns = [parts.start[order] - offsets[text], parts.end[order] - offsets[text], parts.period[order]]
    items = pa.StructArray.from_arrays([pa.array(x) for x in columns], fields=list(type.value_type))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(offsets))).astype(np.int32)), items, type=type)


def _joined(texts: pa.Array) -> pa.Array:
    return pa.array([b" ".join((x or "").encode().split()).decode() for x in texts.to_pylist()], pa.string())


def _collapsed(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """The words of each text without those behind the first period of a run, joined by one space."""
    left = []
    for text, own in zip(texts.to_pylist(), runs, strict=True):
        words = text.encode().split()
        start, length, period = (own.values.field(k).to_numpy() for k in range(3))
        left.append(b" ".join(compress(words, ~covered(start + period, length - period, len(words)))).decode())
    return pa.array(left, pa.string())


def _each_chunk(make: Callable[[pa.RecordBatch, Words], list[pa.RecordBatch]], text: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text):
            yield make(batch, split_words(batch.column(text)))

    return run


def _search(text: str, schema: pa.Schema, with_runs: bool, tile: int):
    """Rows that have parts of runs, with those; or the others, with their result."""

    def make(batch: pa.RecordBatch, words: Words) -> pa.RecordBatch:
        parts, added = find_parts(words.hashes, words.offsets, tile), schema.field(len(schema) - 1)
        some = np.diff(np.searchsorted(np.sort(parts.start), words.offsets)) > 0
        kept = pa.array(some == with_runs)
        if with_runs:
            column = _lists(parts, words.offsets, added.type).filter(kept)
        else:
            left = _joined(batch.column(text).filter(kept))
            none = pa.ListArray.from_arrays(pa.array(np.zeros(len(left) + 1, np.int32)), pa.array([], added.type[0].type.value_type), type=added.type[0].type)
            column = pa.StructArray.from_arrays([none, left], fields=list(added.type))
        return pa.RecordBatch.from_arrays([*batch.filter(kept).columns, column], schema=schema)

    return _each_chunk(make, text)


def _collapse(text: str, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text):
            runs = batch.column(batch.num_columns - 1)
            result = pa.StructArray.from_arrays([runs, _collapsed(batch.column(text), runs)], fields=list(schema.field(len(schema) - 1).type))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], result], schema=schema)

    return run


def stitch(parts: DataFrame) -> DataFrame:
    """Whole runs from rows of ``row, start, end, period``: ``row`` and its sorted ``runs``.

    Parts of one run share at least a period of words; different runs of one period share fewer.
    """
    before = Window.partitionBy("row", "period").orderBy("start", "end")
    last = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(last - F.col("period") >= F.col("start"), 0).otherwise(1)
    runs = parts.withColumn("new", new).withColumn("run", F.sum("new").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    runs = runs.groupBy("row", "period", "run").agg(F.min("start").alias("start"), (F.max("end") - F.min("start")).alias("length"))
    runs = runs.where(F.col("length") >= F.greatest(F.lit(WORDS), PERIODS * F.col("period")))
    return runs.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))


def find_runs(documents: DataFrame, text: str = "text", into: str = "periodic", tile: int = TILE) -> DataFrame:
    """Documents with a struct column ``into``: ``runs`` and the ``collapsed`` text.

    A run is a stretch of at least six words that repeats with a period, four times or more, and cannot
    be longer.  ``runs`` gives the ``start`` (from 0), ``length`` and smallest ``period`` of each, in
    words, sorted by start.  ``collapsed`` has the words that stay when each run keeps only its first
    period, joined by one space.

    Null, empty and short texts have no runs.  Texts may be of any length.  Each row is taken by itself,
    so repeated rows and ids give equal results.  A column that is already called ``into`` is replaced.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    documents, spark = documents.drop(into), documents.sparkSession
    given = documents.select(F.struct("*").alias("document"), F.col(text).alias("text"))
    schemas = [T.StructType([*given.schema.fields, T.StructField("found", x)]) for x in (PARTS, RESULT, RUNS)]
    with_parts, result, with_runs = schemas
    search = lambda schema, with_runs: given.mapInArrow(_search("text", to_arrow_schema(schema), with_runs, tile), schema)

    # Only documents with parts of runs are written and shuffled.
    path = scratch_path(spark, "periodic-runs")
    search(with_parts, True).withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    cut = spark.read.schema(T.StructType([*with_parts.fields, T.StructField("row", T.LongType())])).parquet(path)
    runs = stitch(cut.select("row", F.explode("found").alias("part")).select("row", "part.*"))
    met = cut.drop("found").join(runs, "row", "left").select("document", "text", F.coalesce("runs", F.array().cast(RUNS)).alias("found"))
    repeated = met.mapInArrow(_collapse("text", to_arrow_schema(result)), result)
    return repeated.union(search(result, False)).select("document.*", F.col("found").alias(into))
