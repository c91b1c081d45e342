"""Score texts with a word-pair language model that fits into a Bloom filter.

The filter holds each word pair and each rarer word once for every doubling of its count, so a count is
read back, to a factor of two, by asking for one level after another until the answer is no.  Tasks build
it in segments, each as large as its names need, so its size follows the corpus and no name is left out.
Segments are broadcast in blocks of bounded size.  If there are several, each block has a pass over the
texts, which carry the levels found so far.  Counts of frequent words are broadcast as they are; they are
bounded in number.
"""
from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.components import saved
from clickweave.llm.words import Words, chunks, mix, split_words
from clickweave.session import shuffle_partitions

#: Bits of the filter that are broadcast at one time: 64 MB.
BITS = 1 << 29
#: Bits of the filter for each level of a name; about one in 40 names that are not there seems to be.
ROOM = 8
#: Training tokens for each segment, at most about.
SEGMENT = 1 << 22
#: Words with exact counts in every task.
FREQUENT = 500_000
PROBES = 4
#: Pairs are trusted more than single words once the first word was seen this often.
PRIOR = 30.0
#: Hashes that a task gathers before it sends their counts.
GATHERED = 4_000_000

_END = np.uint64(0x5851F42D4C957F2D)
_PAIR = np.uint64(0xDA942042E4DD58B5)
_WORD = np.uint64(0x2545F4914F6CDD1D)


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text and one end behind them, and where each text's begin."""
    text = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    tokens = np.full(len(words.hashes) + len(words.offsets) - 1, _END)
    tokens[np.arange(len(words.hashes)) + text] = words.hashes
    return tokens, words.offsets + np.arange(len(words.offsets))


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Names of each token with the one before; before a text stands the end of another."""
    return mix(np.concatenate(([_END], tokens[:-1])) * _PAIR + tokens)


def _tally(batches: Iterator[pa.RecordBatch], names) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Different names, sorted, and their counts, for about ``GATHERED`` names at a time."""
    gathered, size = [], 0
    for batch in chunks(batches):
        gathered.append(names(_tokens(split_words(batch.column("text"), lower=True))[0]))
        size += len(gathered[-1])
        if size >= GATHERED:
            yield np.unique(np.concatenate(gathered), return_counts=True)
            gathered, size = [], 0
    if gathered:
        yield np.unique(np.concatenate(gathered), return_counts=True)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for names, counts in _tally(batches, lambda tokens: tokens):
        yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(counts.astype(np.int64))], ["word", "count"])


def _segmented(segments: int):
    """Counts of pairs and words, packed by filter segment; within one, 32 bits of a name are kept."""
    shift = np.uint64(65 - segments.bit_length())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, counts in _tally(batches, lambda tokens: np.concatenate((_pairs(tokens), mix(tokens * _WORD)))):
            edge = np.searchsorted(names >> shift, np.arange(segments + 1, dtype=np.uint64)) if segments > 1 else [0, len(names)]
            short, counts = _short(names, segments), np.minimum(counts, 2**32 - 1).astype(np.uint32)
            rows = [(k, short[a:b].tobytes(), counts[a:b].tobytes()) for k, (a, b) in enumerate(zip(edge[:-1], edge[1:], strict=True)) if b > a]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.int32(), pa.binary(), pa.binary()), strict=True)], ["segment", "names", "counts"])

    return run


def _short(names: np.ndarray, segments: int) -> np.ndarray:
    return (names >> np.uint64(33 - segments.bit_length())).astype(np.uint32)


def _places(short: np.ndarray, level: int, probe: int, bits: np.ndarray | int) -> np.ndarray:
    """The bit of a segment that one probe of one level looks at."""
    spread = mix(short.astype(np.uint64) + np.uint64((level * PROBES + probe + 1) << 32)) >> np.uint64(32)
    return (spread * np.uint64(bits) if isinstance(bits, int) else spread * bits) >> np.uint64(32)


def _segment(table: pa.Table) -> pa.Table:
    """The filter bits of one segment, as many as its names need."""
    names = np.frombuffer(b"".join(table["names"].to_pylist()), np.uint32)
    counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint32)
    names, which = np.unique(names, return_inverse=True)
    levels = np.floor(np.log2(np.bincount(which, counts))).astype(np.int64) + 1
    bits = -(-int(levels.sum()) * ROOM // 64) * 64
    found = np.zeros(bits, np.uint8)
    for level in range(1, levels.max() + 1):
        for probe in range(PROBES):
            found[_places(names[levels >= level], level, probe, bits)] = 1
    return pa.table({"segment": table["segment"][:1], "bits": [np.packbits(found, bitorder="little").tobytes()]}, schema=pa.schema([("segment", pa.int32()), ("bits", pa.binary())]))


class Block(NamedTuple):
    """Neighbouring segments of the filter."""

    bits: np.ndarray
    starts: np.ndarray  #: of each segment of the whole filter in ``bits``
    sizes: np.ndarray  #: bits of each segment; 0 for those of other blocks

    def levels(self, names: np.ndarray) -> np.ndarray:
        """How many levels of each name the filter holds; 0 for names of other blocks."""
        segments = len(self.sizes)
        segment = (names >> np.uint64(65 - segments.bit_length())).astype(np.int64) if segments > 1 else np.zeros(len(names), np.int64)
        size, level = self.sizes[segment], np.zeros(len(names), np.uint8)
        live = np.flatnonzero(size)
        short, start, size = _short(names[live], segments), self.starts[segment[live]], size[live]
        asked = 1
        while len(live):
            for probe in range(PROBES):
                at = start + _places(short, asked, probe, size)
                there = (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
                live, short, start, size = live[there], short[there], start[there], size[there]
            level[live] = asked
            asked += 1
        return level


class Model(NamedTuple):
    words: np.ndarray  #: hashes of frequent words, sorted
    counts: np.ndarray
    total: int  #: training tokens
    different: int

    def exact(self, tokens: np.ndarray) -> np.ndarray:
        """Exact counts of frequent words, -1 for others."""
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        return np.where(self.words[at] == tokens, self.counts[at], -1)

    def score(self, exact: np.ndarray, levels: np.ndarray) -> np.ndarray:
        """log10 probability of each token after the one before."""
        pair, word = _middle(levels).T
        count = np.where(exact < 0, word, exact)
        before = np.concatenate(([float(self.counts[np.searchsorted(self.words, _END)])], count[:-1]))
        alone = (count + 1) / (self.total + self.different + 1)
        together = np.minimum(pair, np.minimum(before, count))
        return np.log10((together + PRIOR * alone) / (before + PRIOR))


def _middle(levels: np.ndarray) -> np.ndarray:
    """Counts from levels: 0, 1, or the middle of the doubling that a count lies in."""
    return np.where(levels > 1, 0.72 * 2.0**levels, levels)


def _look_up(model: Model, block: Block, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens, where each text's begin, exact counts, and levels of each token's pair and of rarer words.

    Levels from earlier blocks are in the column ``levels``.
    """
    tokens, offsets = _tokens(split_words(batch.column("text"), lower=True))
    exact = model.exact(tokens)
    rare = np.flatnonzero(exact < 0)
    levels = np.zeros((len(tokens), 2), np.uint8)
    levels[:, 0] = block.levels(_pairs(tokens))
    levels[rare, 1] = block.levels(mix(tokens[rare] * _WORD))
    if "levels" in batch.schema.names:
        levels += np.frombuffer(b"".join(batch.column("levels").to_pylist()), np.uint8).reshape(-1, 2)
    return tokens, offsets, exact, levels


def _mark(model, block):
    """Texts with the levels that are known after one more block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            _, offsets, _, levels = _look_up(model.value, block.value, batch)
            found = [levels[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            names = ["id", "text", "held_out"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(found, pa.binary())], [*names, "levels"])

    return run


def _score(model, block):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            tokens, offsets, exact, levels = _look_up(model.value, block.value, batch)
            scores = model.value.score(exact, levels)
            text = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            rare = np.flatnonzero(exact < 0)
            per_text = lambda values, text=text, rows=batch.num_rows: pa.array(np.bincount(text, values, minlength=rows))
            lists = np.searchsorted(rare, offsets).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), batch.column("held_out"), pa.array(np.diff(offsets)), per_text(exact > 0).cast(pa.int64()),
                per_text(np.log10(np.maximum(exact, 0) + 1.0)), per_text(scores), pa.ListArray.from_arrays(lists, pa.array(tokens[rare].view(np.int64)))],
                ["id", "held_out", "n_tokens", "n_known", "logs", "score", "rare"])

    return run


def _blocks(filters: DataFrame, segments: int, bits: int) -> Iterator[Block]:
    """The filter in blocks of at most ``bits``, or of one segment; one empty block if there is nothing in it."""
    sizes = np.zeros(segments, np.uint64)
    for segment, size in filters.select("segment", F.length("bits")).collect():
        sizes[segment] = size * 8
    first = 0
    while first < segments:
        starts = np.cumsum(sizes[first:]) - sizes[first:]
        end = first + max(1, int(np.searchsorted(starts + sizes[first:], bits, side="right")))
        own = np.zeros((2, segments), np.uint64)
        own[:, first:end] = starts[: end - first], sizes[first:end]
        found = np.zeros(int(own[1].sum()) // 8, np.uint8)
        for row in filters.where(F.col("segment").between(first, end - 1)).toLocalIterator():
            at = int(own[0, row["segment"]]) // 8
            found[at : at + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
        yield Block(found, *own)
        first = end


def train(texts: DataFrame, bits: int = BITS, frequent: int = FREQUENT) -> tuple[Model, Iterator[Block], DataFrame]:
    """The model of a table with a column ``text``, its filter, and its exact word counts (``word``, ``count``)."""
    texts = texts.select("text")
    counts = saved(texts.mapInArrow(_word_counts, "word bigint, count bigint").groupBy("word").agg(F.sum("count").alias("count")))
    total, different = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    sizes = sorted(map(tuple, counts.groupBy(F.floor(F.log2("count") * 8).alias("size")).count().collect()), reverse=True)
    # The least size from which on there are few enough words.
    within = [size for k, (size, _) in enumerate(sizes) if sum(n for _, n in sizes[: k + 1]) <= frequent]
    end = int(_END.view(np.int64))
    often = counts.where((F.floor(F.log2("count") * 8) >= (within[-1] if within else 2**30)) | (F.col("word") == end)).toArrow()
    words, known = often["word"].to_numpy().view(np.uint64), often["count"].to_numpy()
    if not np.isin(_END, words):
        words, known = np.append(words, _END), np.append(known, 0)
    order = np.argsort(words)

    segments = 1 << (max(16 * shuffle_partitions(texts.sparkSession), total // SEGMENT) - 1).bit_length()
    packed = texts.mapInArrow(_segmented(segments), "segment int, names binary, counts binary")
    filters = saved(packed.groupBy("segment").applyInArrow(_segment, "segment int, bits binary"))
    return Model(words[order], known[order], total, different), _blocks(filters, segments, bits), counts


def score_texts(documents: DataFrame, held_out, id: str = "doc_id", text: str = "text", bits: int = BITS, frequent: int = FREQUENT) -> DataFrame:
    """log10 probabilities of all documents under a model of those where ``held_out`` is not true.

    Returns ``id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (each token alone, from exact counts plus one) and ``score`` (each
    token after the one before).  Words are runs of characters without white space, case of A-Z aside.

    A null text is scored like an empty one, as one end.  Each row has its own result, also where an id
    is null or repeated.  Without training documents every token is unknown.
    """
    texts = documents.select(F.col(id).alias("id"), F.col(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    kind = texts.schema["id"].dataType.simpleString()
    model, blocks, counts = train(texts.where(~F.col("held_out")), bits, frequent)
    context = texts.sparkSession.sparkContext
    shared, block = context.broadcast(model), context.broadcast(next(blocks))
    for following in blocks:
        texts = saved(texts.mapInArrow(_mark(shared, block), f"id {kind}, text string, held_out boolean, levels binary"))
        block.unpersist()
        block = context.broadcast(following)
    scored = texts.mapInArrow(_score(shared, block), f"id {kind}, held_out boolean, n_tokens bigint, n_known bigint, logs double, score double, rare array<bigint>")
    scored = saved(scored.withColumn("row", F.monotonically_increasing_id()))
    # Exact counts of rarer words come by a join.
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("count") + 1)).alias("more_logs"))
    whole = scored.drop("rare").join(rare, "row", "left")
    return whole.select(
        F.col("id").alias(id), "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(model.total + model.different + 1))).alias("base_score"), "score")
