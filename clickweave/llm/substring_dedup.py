"""Remove word passages that an earlier document already has.

Recompression (``recompression.py``) gives every window of words an anchor, a symbol that is the same
wherever the window stands.  A first Spark round names the anchors of all documents and keeps those
that several texts share; a second round compares the windows around shared anchors in full.  Most
text has no shared anchor and is compared no further.
"""
from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickweave.llm.bitmaps import bitmap, contains
from clickweave.llm.components import saved
from clickweave.llm.recompression import anchors
from clickweave.llm.words import Words, chunks, covered, mix, owner, ranges, split_words, windows

#: Bits of the broadcast bitmap of documents that lose words: 8 MB.
TOUCHED_BITS = 1 << 26

_ODD = np.uint64(1)

RESULT = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_removed", T.LongType()),
    T.StructField("kept", T.StringType()),
])


def _text_names(words: Words) -> np.ndarray:
    """A name for the words of each whole text; odd, where names of windows are even."""
    counts = np.diff(words.offsets).astype(np.uint64)
    place = np.arange(len(words.hashes)) - np.repeat(words.offsets[:-1], np.diff(words.offsets))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(words.hashes + mix(place.astype(np.uint64))))))
    return mix(total[words.offsets[1:]] - total[words.offsets[:-1]] + mix(counts)) | _ODD


def _windows_of(words: Words, window: int) -> np.ndarray:
    return ranges(words.offsets[:-1], np.maximum(np.diff(words.offsets) - window + 1, 0))


def _lists(values: np.ndarray, text: np.ndarray, texts: int) -> pa.Array:
    """One list for each text, of its different values."""
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    values, text = values[new], text[new]
    return pa.ListArray.from_arrays(np.searchsorted(text, np.arange(texts + 1)).astype(np.int32), pa.array(values.view(np.int64)))


def _member(values: np.ndarray, text: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each value is in the list of its text."""
    lists = lists.fill_null([]) if lists.null_count else lists
    named = lists.flatten().to_numpy().view(np.uint64)
    if not len(named):
        return np.zeros(len(values), bool)
    length = lists.value_lengths().to_numpy(zero_copy_only=False)
    keys = np.sort(mix(named + mix(np.repeat(np.arange(len(lists), dtype=np.uint64), length))))
    wanted = mix(values + mix(text.astype(np.uint64)))
    return keys[np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)] == wanted


def _each_chunk(make: Callable[[pa.RecordBatch, Words], pa.RecordBatch], text: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text):
            yield make(batch, split_words(batch.column(text)))

    return run


def _anchors(window: int):
    """The anchors of each document's windows, and the name of its whole text."""

    def make(batch: pa.RecordBatch, words: Words) -> pa.RecordBatch:
        first = _windows_of(words, window)
        lists = _lists(anchors(words.hashes, words.offsets, first, window), owner(words.offsets, first), batch.num_rows)
        return pa.RecordBatch.from_arrays([pa.array(_text_names(words).view(np.int64)), lists], ["text", "anchors"])

    return make


def _shared_windows(window: int, shared, repeated=None):
    """The windows of each document that have a shared anchor, and the name of its whole text.

    Once it is known which names are repeated, only those.
    """

    def make(batch: pa.RecordBatch, words: Words) -> pa.RecordBatch:
        names, first = windows(words, window)
        names, texts = names & ~_ODD, np.flatnonzero(np.diff(words.offsets) >= window)
        wanted = contains(repeated.value, names) if repeated else np.ones(len(names), bool)
        if wanted.any():
            wanted &= contains(shared.value, anchors(words.hashes, words.offsets, first, window))
        names = np.concatenate((names[wanted], _text_names(words)[texts]))
        text = np.concatenate((owner(words.offsets, first[wanted]), texts))
        if repeated:
            kept = contains(repeated.value, names)
            names, text = names[kept], text[kept]
        return pa.RecordBatch.from_arrays([batch.column("id"), _lists(names, text, batch.num_rows)], ["id", "names"])

    return make


def _touched(touched, inside: bool):
    """Documents that the bitmap ``touched`` lets through, or the others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(contains(touched.value, batch.column("hash").to_numpy()) == inside))

    return run


def _removed(window: int, in_place: bool, into: str, schema: pa.Schema):
    def make(batch: pa.RecordBatch, words: Words) -> pa.RecordBatch:
        names, first = windows(words, window)
        text, earlier = owner(words.offsets, first), batch.column("earlier")
        copy = _member(_text_names(words), np.arange(batch.num_rows), earlier)
        start = first[copy[text] | _member(names & ~_ODD, text, earlier)]
        gone = covered(start, np.full(len(start), window), len(words.hashes))
        before = np.concatenate(([0], np.cumsum(gone)))[words.offsets]
        result = pa.StructArray.from_arrays(
            [pa.array(np.diff(words.offsets)), pa.array(np.diff(before)), _left(words, gone) if in_place else _kept(words, ~gone)], fields=list(schema.field(into).type))
        return pa.RecordBatch.from_arrays([result if x.name == into else batch.column(x.name) for x in schema], schema=schema)

    return make


def _kept(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    starts, length = words.starts[kept], (words.ends - words.starts)[kept] + 1
    joined = np.concatenate((words.data, [32]))[ranges(starts, length)]
    ends = np.concatenate(([0], np.cumsum(length)))
    joined[ends[1:] - 1] = 32
    at = ends[np.concatenate(([0], np.cumsum(kept)))[words.offsets]]
    inside = np.ones(len(joined), bool)
    inside[at[1:][np.diff(at) > 0] - 1] = False
    size = np.maximum(np.diff(at) - 1, 0)
    offsets = np.concatenate(([0], np.cumsum(size))).astype(np.int32)
    return pa.StringArray.from_buffers(len(size), pa.py_buffer(offsets), pa.py_buffer(joined[inside].astype(np.uint8)))


def _left(words: Words, gone: np.ndarray) -> pa.Array:
    """Each text as it was, without the words that are gone and the space behind them."""
    text = owner(words.offsets, np.arange(len(gone)))
    behind = np.minimum(np.append(words.starts[1:], len(words.data)), words.texts[text + 1])
    left = ~covered(words.starts[gone], (behind - words.starts)[gone], len(words.data))
    offsets = np.concatenate(([0], np.cumsum(left)))[words.texts].astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(words.data[left]))


def remove_repeats(documents: DataFrame, id: str = "doc_id", text: str = "text", window: int = 13, into: str = "deduplicated", in_place: bool = False) -> DataFrame:
    """Documents with a struct column ``into``: ``n_words``, ``n_removed`` and ``kept``, the words left.

    A word is removed if it lies in ``window`` consecutive words that also stand, in the same order, in
    a document with a smaller id.  Documents are compared as they come, not with what is left of them.
    ``kept`` has the words that stay, joined by one space, or if ``in_place`` with the space around them
    as it was.

    Null and empty texts have no words; shorter texts than a window stay whole.  A document without an
    id stays whole and removes nothing.  Rows that repeat an id remove nothing from each other.  A
    column that is already called ``into`` is replaced.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    documents = documents.drop(into)
    texts = documents.select(F.col(id).alias("id"), F.col(text).alias("text")).where(F.col("id").isNotNull())
    listed = T.StructType([T.StructField("id", texts.schema["id"].dataType), T.StructField("names", T.ArrayType(T.LongType()))])

    # Copies of a text are found by its name, so what only they share is not compared.
    found = texts.select("text").mapInArrow(_each_chunk(_anchors(window), "text"), "text bigint, anchors array<bigint>")
    found = found.select(F.explode("anchors").alias("anchor"), "text").groupBy("anchor").agg(F.min("text").alias("low"), F.max("text").alias("high"))
    shared = texts.sparkSession.sparkContext.broadcast(bitmap(found.where("low < high"), F.col("anchor")))

    name = lambda repeated=None: texts.mapInArrow(_each_chunk(_shared_windows(window, shared, repeated), "text"), listed).select(F.explode("names").alias("name"), "id")
    first = saved(name().groupBy("name").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("name", "first"))
    repeated = texts.sparkSession.sparkContext.broadcast(bitmap(first, F.col("name")))
    earlier = name(repeated).join(first, "name").where("id > first").groupBy(F.col("id").alias("of")).agg(F.collect_set("name").alias("earlier"))
    earlier = saved(earlier)

    # Only documents that lose words are shuffled to meet what they lose.
    touched = texts.sparkSession.sparkContext.broadcast(bitmap(earlier, F.xxhash64("of"), TOUCHED_BITS))
    given = documents.select(F.struct("*").alias("document"), F.col(id).alias("id"), F.col(text).alias("text"), F.xxhash64(id).alias("hash"))
    schema = T.StructType([given.schema["document"], T.StructField("result", RESULT)])
    remove = _each_chunk(_removed(window, in_place, "result", to_arrow_schema(schema)), "text")
    cut = given.mapInArrow(_touched(touched, True), given.schema).join(earlier, F.col("id") == F.col("of"), "left").drop("of")
    # The others are chosen and finished by one function, so that no task needs two Python workers.
    others = _touched(touched, False)
    whole = given.withColumn("earlier", F.lit(None).cast("array<bigint>")).mapInArrow(lambda batches: remove(others(batches)), schema)
    result = cut.mapInArrow(remove, schema).union(whole)
    return result.select("document.*", F.col("result").alias(into))
