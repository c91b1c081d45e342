"""Find the passages of benchmark items that training documents repeat, and cut them out.

Each task indexes its own documents with an FM-index and searches all test phrases in it, so
documents are never shuffled.  Items come to the tasks in blocks of bounded size, one pass over the
documents for each block.
"""
from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickweave.llm.components import saved
from clickweave.llm.fm_index import FMIndex
from clickweave.llm.words import NOT_ALPHANUMERIC, chunks, covered, owner, ranges, split_words

#: Item words that are sent to the tasks at one time.
BLOCK_WORDS = 500_000

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("hits", T.ArrayType(T.StructType([T.StructField("first", T.LongType()), T.StructField("length", T.LongType())]))),
    T.StructField("clean", T.StringType()),
])


class Phrases(NamedTuple):
    """Test phrases: each a window of an item's words."""

    vocabulary: np.ndarray  #: sorted hashes of their words; the symbol of a word is its place, from 1
    symbols: np.ndarray  #: a row for each different phrase, right-aligned
    lengths: np.ndarray
    items: np.ndarray  #: the items of the phrases, one phrase after another
    offsets: np.ndarray  #: of each phrase in ``items``
    names: pa.Array  #: item ids as sorted strings


def _item_words(item: str, text: str):
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text):
            words = split_words(batch.column(text), NOT_ALPHANUMERIC, lower=True)
            hashes = pa.ListArray.from_arrays(words.offsets.astype(np.int32), pa.array(words.hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(item).cast(pa.string()), hashes], ["item", "words"])

    return split


def _phrases(items: list[tuple[str | None, np.ndarray]], window: int) -> Phrases:
    names = sorted({name for name, _ in items if name is not None})
    number = {name: k for k, name in enumerate(names)} | {None: -1}
    vocabulary = np.unique(np.concatenate([words for _, words in items]))
    rows, lengths, owners = [], [], []
    for name, words in items:
        symbols = np.searchsorted(vocabulary, words) + 1
        length = min(window, len(symbols))
        found = np.zeros((len(symbols) - length + 1, window), np.int32)
        found[:, window - length :] = np.lib.stride_tricks.sliding_window_view(symbols, length)
        rows.append(found)
        lengths.append(np.full(len(found), length))
        owners.append(np.full(len(found), number[name]))
    symbols, which = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
    which = which.reshape(-1)
    length = np.zeros(len(symbols), np.int64)
    length[which] = np.concatenate(lengths)
    order = np.argsort(which, kind="stable")
    offsets = np.searchsorted(which[order], np.arange(len(symbols) + 1))
    return Phrases(vocabulary, symbols, length, np.concatenate(owners)[order], offsets, pa.array(names, pa.string()))


def phrase_blocks(benchmark: DataFrame, item: str, text: str, window: int, block_words: int) -> Iterator[Phrases]:
    """The phrases of all items, in blocks of about ``block_words`` words; the items pass by one at a time."""
    split = benchmark.select(item, text).mapInArrow(_item_words(item, text), "item string, words array<bigint>")
    block, size = [], 0
    for row in split.where(F.size("words") > 0).toLocalIterator():
        block.append((row["item"], np.array(row["words"], np.int64).view(np.uint64)))
        size += len(row["words"])
        if size >= block_words:
            yield _phrases(block, window)
            block, size = [], 0
    if block:
        yield _phrases(block, window)


def _search(symbols: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """First word and phrase of every occurrence in a text of ``symbols``, where 0 is in no phrase."""
    if not len(phrases.lengths):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    ends = np.flatnonzero(np.concatenate((symbols, [0])) == 0)
    starts = np.concatenate(([0], ends[:-1] + 1))
    long_enough = ends - starts >= max(1, phrases.lengths.min())
    at = ranges(starts[long_enough], (ends - starts)[long_enough] + 1)
    if not len(at):
        return at, at
    index = FMIndex(np.concatenate((symbols, [0]))[at])
    position, phrase = index.locate(*index.search(phrases.symbols, phrases.lengths))
    return at[position], phrase


def _scan(broadcast, text: str, into: str, schema: pa.Schema):
    """Search one block's phrases; ``into`` has what earlier blocks found."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases: Phrases = broadcast.value
        slot = np.zeros(1 << 20, bool)
        slot[phrases.vocabulary & np.uint64(len(slot) - 1)] = True
        for batch in chunks(batches, text):
            words = split_words(batch.column(text), NOT_ALPHANUMERIC, lower=True)
            #: A 0 between two texts keeps phrases from running over the end of a text.
            symbols = np.zeros(len(words.hashes) + batch.num_rows, np.int64)
            place = np.arange(len(words.hashes)) + owner(words.offsets, np.arange(len(words.hashes)))
            known = np.flatnonzero(slot[words.hashes & np.uint64(len(slot) - 1)])
            at = np.minimum(np.searchsorted(phrases.vocabulary, words.hashes[known]), len(phrases.vocabulary) - 1)
            same = phrases.vocabulary[at] == words.hashes[known]
            symbols[place[known[same]]] = at[same] + 1
            start, phrase = _search(symbols, phrases)
            text_of = np.searchsorted(words.offsets + np.arange(batch.num_rows + 1), start, "right") - 1
            start = start - text_of
            hit = covered(start, phrases.lengths[phrase], len(words.hashes))
            counts = np.diff(phrases.offsets)[phrase]
            pairs = np.stack((np.repeat(text_of, counts), phrases.items[ranges(phrases.offsets[phrase], counts)]), axis=1)
            pairs = np.unique(pairs[pairs[:, 1] >= 0], axis=0)
            yield _with_found(batch, words, hit, pairs, phrases.names, into, schema)

    return scan


def _with_found(batch, words, hit, pairs, names, into, schema) -> pa.RecordBatch:
    items = [names.take(pa.array(pairs[a:b, 1])).to_pylist() for a, b in
             zip(*(np.searchsorted(pairs[:, 0], np.arange(batch.num_rows) + k) for k in (0, 1)), strict=True)]
    edge = np.zeros(len(hit) + 1, bool)
    edge[words.offsets] = True
    first = np.flatnonzero(hit & (edge[:-1] | ~np.concatenate(([False], hit[:-1]))))
    last = np.flatnonzero(hit & (edge[1:] | ~np.concatenate((hit[1:], [False]))))
    spans = np.searchsorted(first, words.offsets)
    earlier = batch.column(into).to_pylist() if into in batch.schema.names else [None] * batch.num_rows
    rows = []
    for k, old in enumerate(earlier):
        own = list(zip(first[spans[k] : spans[k + 1]].tolist(), last[spans[k] : spans[k + 1]].tolist(), strict=True))
        begin, count = int(words.offsets[k]), int(words.offsets[k + 1] - words.offsets[k])
        if old and old["hits"]:
            own = _merged(own, [(begin + x["first"], begin + x["first"] + x["length"] - 1) for x in old["hits"]])
        rows.append({
            "n_words": count, "n_hit": sum(b - a + 1 for a, b in own),
            "items": sorted({*items[k], *(old["items"] if old else ())}),
            "hits": [{"first": a - begin, "length": b - a + 1} for a, b in own],
            "clean": _cut(words, k, own) if own else None,
        })
    columns = [pa.array(rows, x.type) if x.name == into else batch.column(x.name) for x in schema]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def _merged(*spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    found: list[tuple[int, int]] = []
    for a, b in sorted(x for part in spans for x in part):
        if found and a <= found[-1][1] + 1:
            found[-1] = (found[-1][0], max(b, found[-1][1]))
        else:
            found.append((a, b))
    return found


def _cut(words, k: int, spans: list[tuple[int, int]]) -> str:
    """Text ``k`` without the words of the spans and what stands between them."""
    kept, at = [], int(words.texts[k])
    for a, b in spans:
        kept.append(words.data[at : words.starts[a]].tobytes())
        at = int(words.ends[b])
    return b"".join([*kept, words.data[at : words.texts[k + 1]].tobytes()]).decode()


def find_passages(documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
                  window: int = 10, into: str = "found", block_words: int = BLOCK_WORDS) -> DataFrame:
    """Documents with a struct column ``into`` that tells which words belong to benchmark passages.

    A passage is ``window`` consecutive words of an item, or all of a shorter item; words are runs of
    letters and digits, case of A-Z aside.  The struct has ``n_words``, ``n_hit`` (words inside any
    passage), ``items`` (ids of the items found, sorted as strings), ``hits`` (runs of hit words) and
    ``clean``, the text without them (null where nothing was hit).

    Null and empty texts have no words.  Items without words are never found; an item without an id
    hits words but is not named; repeated items count once.  Repeated documents are separate rows.
    A column that is already called ``into`` is replaced.  Without items, nothing is hit.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    spark, documents = documents.sparkSession, documents.drop(into)
    schema = T.StructType([*documents.schema.fields, T.StructField(into, FOUND)])
    found = None
    for phrases in phrase_blocks(benchmark, item, item_text, window, block_words):
        if found is not None:
            found = saved(found)
        source = documents if found is None else found
        found = source.mapInArrow(_scan(spark.sparkContext.broadcast(phrases), text, into, to_arrow_schema(schema)), schema)
    if found is None:
        nothing = Phrases(np.ones(1, np.uint64), np.zeros((0, window), np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(1, np.int64), pa.array([], pa.string()))
        found = documents.mapInArrow(_scan(spark.sparkContext.broadcast(nothing), text, into, to_arrow_schema(schema)), schema)
    return found

