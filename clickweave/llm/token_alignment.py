"""Align the tokens that two tokenizers make of the same text.

Places where tokens of both end cut a text into groups, the smallest parts that both spell alone.  They
are found by divide and conquer: an interval is split at the common end nearest to its middle, found by
bisection in the other tokenizer's ends, and each half is treated alike.  An interval without a common
end inside is a group.  All open intervals of an Arrow batch take each step together.

Tokens whose bytes overlap are linked.  How often each pair of ids is linked is counted over all texts,
which shows what a token of one vocabulary usually is in the other.
"""
from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickweave.llm.words import chunks, ranges, text_bytes
from clickweave.session import scratch_path

#: The most frequent pairs, which every task gets (17 bytes each); the counts of others are joined.
COMMON = 1 << 19
#: How byte-level BPE cuts a text into parts that are encoded alone.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ENCODED = T.StructType([
    *(T.StructField(x, T.LongType()) for x in ("n_a", "n_b", "n_groups", "n_links")),
    T.StructField("groups_sha256", T.StringType()),
    T.StructField("groups", T.StringType()),
    T.StructField("pairs", T.ArrayType(T.LongType())),
    T.StructField("times", T.ArrayType(T.LongType())),
])


class Vocabulary(NamedTuple):
    """A tokenizer and the bytes of its tokens, one after another."""

    encode: object  #: a function from texts to lists of ids
    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def _vocabulary(encode, tokens: list[bytes]) -> Vocabulary:
    lengths = np.array([len(x) for x in tokens])
    return Vocabulary(encode, np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(lengths) - lengths, lengths)


@cache
def byte_level(path: str) -> Vocabulary:
    """A byte-level BPE tokenizer file, with a space put before each text.  Special tokens are plain text."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    ids, merges = tokenizer["model"]["vocab"], tokenizer["model"]["merges"]
    merged = [ids["".join(x.split(" ") if isinstance(x, str) else x)] for x in merges]
    if tokenizer["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(merged):
        raise ValueError(f"{path} is no byte-level BPE whose ids follow the order of its merges")
    # Printable bytes stand for themselves in the file, and the others for characters from U+0100 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(x): x for x in plain} | {chr(0x100 + k): x for k, x in enumerate(sorted(set(range(256)) - set(plain)))}
    special = {x["id"] for x in tokenizer["added_tokens"]}
    tokens = [b""] * (max([*ids.values(), *special]) + 1)
    for name, k in ids.items():
        if k not in special:
            tokens[k] = bytes(map(byte.__getitem__, name))
    library = tiktoken.Encoding("byte-level", pat_str=PARTS, mergeable_ranks={x: k for k, x in enumerate(tokens) if x}, special_tokens={})
    return _vocabulary(lambda texts: [library.encode_ordinary(" " + x) for x in texts], tokens)


@cache
def pieces(path: str) -> Vocabulary:
    """A SentencePiece model, which puts a space before each text by itself."""
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [library.id_to_piece(k) for k in range(library.get_piece_size())]
    tokens = [bytes([int(x[3:5], 16)]) if library.is_byte(k) else x.replace("▁", " ").encode() for k, x in enumerate(names)]
    return _vocabulary(lambda texts: library.encode(texts, num_threads=1), tokens)


class Tokens(NamedTuple):
    """Tokens of some texts, one text after another."""

    ids: np.ndarray
    ends: np.ndarray  #: of each token, in bytes of all the texts
    counts: np.ndarray  #: tokens of each text


def _tokens(vocabulary: Vocabulary, texts: list[str]) -> tuple[Tokens, np.ndarray]:
    """The tokens of ``texts``, and which of the texts they spell byte by byte, with a space before."""
    lists = vocabulary.encode(texts)
    counts = np.array([len(x) for x in lists], np.int64)
    ids = np.fromiter(chain.from_iterable(lists), np.int64, int(counts.sum()))
    lengths = vocabulary.lengths[ids]
    data = vocabulary.data[ranges(vocabulary.starts[ids], lengths)].tobytes()
    ends = np.concatenate(([0], np.cumsum(lengths)))
    at = ends[np.concatenate(([0], np.cumsum(counts)))].tolist()
    spelled = [data[start:end] == b" " + x.encode() for x, start, end in zip(texts, at, at[1:], strict=False)]
    return Tokens(ids, ends[1:], counts), np.array(spelled, bool)


def _only(tokens: Tokens, vocabulary: Vocabulary, kept: np.ndarray) -> Tokens:
    """The tokens of some of the texts."""
    if kept.all():
        return tokens
    ids = tokens.ids[np.repeat(kept, tokens.counts)]
    return Tokens(ids, np.cumsum(vocabulary.lengths[ids]), tokens.counts[kept])


def common_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Places in ``a`` of all values that are in ``b`` too.  Both increase and have the same last value."""
    found = [np.array([len(a) - 1])]
    low, high, reach = np.array([0]), np.array([len(a) - 1]), np.array([0])
    while len(low):
        middle = (low + high) // 2
        first, last = np.maximum(middle - reach, low), np.minimum(middle + reach + 1, high)
        inside = last > first
        low, high, reach, middle, first, last = (x[inside] for x in (low, high, reach, middle, first, last))
        if not len(low):
            break
        at = ranges(first, last - first)
        far = np.abs(at - np.repeat(middle, last - first)) * 2 + (at < np.repeat(middle, last - first))
        far[b[np.searchsorted(b, a[at])] != a[at]] = 2 * len(a)
        nearest = np.minimum.reduceat(far, np.cumsum(last - first) - (last - first))
        split = nearest < 2 * len(a)
        cut = (middle + np.where(nearest % 2, -(nearest // 2), nearest // 2))[split]
        found.append(cut)
        # Without a common end so far, look further around the middle, until nothing is left.
        more = ~split & ((first > low) | (last < high))
        low, high, reach = (np.concatenate(x) for x in (
            (low[split], cut + 1, low[more]), (cut, high[split], high[more]), (np.zeros(2 * len(cut), np.int64), 4 * reach[more] + 1)))
    return np.sort(np.concatenate(found))


@cache
def _decimal(size: int, behind: bytes) -> np.ndarray:
    """Every id as decimal text, followed by each of the characters in ``behind`` and by none."""
    return np.array([b"%d%s" % (k, x) for x in [*(behind[i : i + 1] for i in range(len(behind))), b""] for k in range(size)], object)


def _spelled(a: Tokens, b: Tokens, cut_a: np.ndarray, cut_b: np.ndarray, sizes: tuple[int, int]) -> list[bytes]:
    """For each text its groups as ``a1,a2|b1;a3|b2,b3``."""
    last_a, last_b = np.zeros(len(a.ids), np.int64), np.zeros(len(b.ids), np.int64)
    last_a[cut_a] = last_b[cut_b] = 1
    last_b[np.cumsum(b.counts) - 1] = 2
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b > 0) - (last_b > 0)
    parts = np.empty(len(a.ids) + len(b.ids), object)
    parts[np.arange(len(a.ids)) + np.concatenate(([0], cut_b + 1))[group_a]] = _decimal(sizes[0], b",|")[a.ids + sizes[0] * last_a]
    parts[np.arange(len(b.ids)) + (cut_a + 1)[group_b]] = _decimal(sizes[1], b",;")[b.ids + sizes[1] * last_b]
    ends = np.cumsum(a.counts + b.counts).tolist()
    parts = parts.tolist()
    return [b"".join(parts[start:end]) for start, end in zip([0, *ends], ends, strict=False)]


def _aligned(texts: pa.Array, one: Vocabulary, two: Vocabulary, full: bool) -> pa.StructArray:
    """What ``ENCODED`` says about each text."""
    rows = np.flatnonzero(np.diff(text_bytes(texts)[1]) > 0)
    found = texts.take(pa.array(rows)).to_pylist()
    (a, spells_a), (b, spells_b) = (_tokens(v, found) for v in (one, two))
    spelled = spells_a & spells_b
    a, b, rows = _only(a, one, spelled), _only(b, two, spelled), rows[spelled]

    count = np.zeros((4, len(texts)), np.int64)
    digest, groups = np.full(len(texts), "", object), np.full(len(texts), "" if full else None, object)
    pairs = times = np.zeros(0, np.int64)
    starts = np.zeros(len(texts) + 1, np.int64)
    if len(rows):
        cut_a = common_ends(a.ends, b.ends)
        cut_b = np.searchsorted(b.ends, a.ends[cut_a])
        groups_of = _spelled(a, b, cut_a, cut_b, (len(one.lengths), len(two.lengths)))
        digest[rows] = [hashlib.sha256(x).hexdigest() for x in groups_of]
        if full:
            groups[rows] = [x.decode() for x in groups_of]
        # Each stretch between two ends of any kind lies in one token of both.
        ends = np.sort(np.concatenate((a.ends, np.delete(b.ends, cut_b))), kind="stable")
        linked = a.ids[np.searchsorted(a.ends, ends)] * len(two.lengths) + b.ids[np.searchsorted(b.ends, ends)]
        last = a.ends[np.cumsum(a.counts) - 1]
        of_text = lambda places: np.diff(np.searchsorted(places, last, "right"), prepend=0)
        count[:, rows] = a.counts, b.counts, of_text(a.ends[cut_a]), of_text(ends)
        size = len(one.lengths) * len(two.lengths)
        keys = np.sort(np.repeat(rows, count[3, rows]) * size + linked)
        new = np.flatnonzero(np.diff(keys, prepend=-1))
        times, pairs = np.diff(new, append=len(keys)), keys[new] % size
        starts = np.searchsorted(keys[new], np.arange(len(texts) + 1) * size)
    lists = [pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(x)) for x in (pairs, times)]
    columns = [*(pa.array(x) for x in count), pa.array(digest, pa.string()), pa.array(groups, pa.string()), *lists]
    return pa.StructArray.from_arrays(columns, ENCODED.names)


def _align(one: str, two: str, full: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = byte_level(SparkFiles.get(one)), pieces(SparkFiles.get(two))
        for batch in chunks(batches):
            found = _aligned(batch.column("text"), *vocabularies, full)
            yield pa.RecordBatch.from_arrays([batch.column("id"), *found.flatten()], ["id", *ENCODED.names])

    return run


def _count_common(common):
    """Sum up the counts of each row's common pairs, and leave it the others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, count, best = common.value
        for batch in batches:
            pairs, times = (batch.column(x).flatten().to_numpy() for x in ("pairs", "times"))
            starts = np.concatenate(([0], np.cumsum(batch.column("pairs").value_lengths().to_numpy())))
            at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
            there = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            total = lambda values, starts=starts: pa.array(np.diff(np.concatenate(([0], np.cumsum(values)))[starts]))
            rest = np.concatenate(([0], np.cumsum(~there)))[starts].astype(np.int32)
            left = [pa.ListArray.from_arrays(pa.array(rest), pa.array(x[~there])) for x in (pairs, times)]
            sums = [total(np.where(there, times * x[at], 0)) for x in (best, count)] if len(known) else [total(np.zeros(len(pairs), np.int64))] * 2
            yield pa.RecordBatch.from_arrays([batch.column("row"), *sums, *left], ["row", "n_best", "count_sum", "pairs", "times"])

    return run


def _broadcast(spark: SparkSession, counts: DataFrame, common: int):
    rows = counts.orderBy(F.desc("count"), "pair").limit(common).toArrow().sort_by("pair")
    return spark.sparkContext.broadcast(tuple(rows.column(x).to_numpy().astype(t) for x, t in (("pair", np.int64), ("count", np.int64), ("best", np.int8))))


def align(documents: DataFrame, one: str, two: str, id: str = "doc_id", text: str = "text", full: bool = True, common: int = COMMON) -> DataFrame:
    """For each document how its tokens in two vocabularies, A and B, belong together.

    ``one`` is the path of a byte-level BPE file (A), ``two`` that of a SentencePiece model (B); Spark
    copies them to the executors.  A gets a space before the text, as B puts one there itself.  The
    result has ``id`` and

    * ``n_a``, ``n_b``: tokens; ``n_groups``: groups between common ends; ``n_links``: overlapping tokens;
    * ``n_best``: links to the A token that the B token is most often linked with in all documents, ties
      included; ``count_sum``: the corpus-wide counts of the pairs, summed over the links;
    * ``groups``: ids as ``a1,a2|b1;a3|b2,b3``, null unless ``full``; ``groups_sha256``: their digest.

    Null and empty texts have no tokens, nor have texts that one vocabulary cannot spell byte by byte:
    their numbers are 0 and their groups ''.  Every row counts, also if it repeats another or its id.
    """
    spark = documents.sparkSession
    for path in (one, two):
        spark.sparkContext.addFile(path)
    given = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    schema = T.StructType([given.schema["id"], *ENCODED.fields])
    size = len(pieces(two).lengths)
    root = scratch_path(spark, "token-alignment")

    found = given.mapInArrow(_align(os.path.basename(one), os.path.basename(two), full), schema).withColumn("row", F.monotonically_increasing_id())
    found.write.option("compression", "zstd").parquet(f"{root}/texts")
    found = spark.read.schema(found.schema).parquet(f"{root}/texts")

    counts = found.select(F.explode(F.arrays_zip("pairs", "times")).alias("x")).groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.times").alias("count"))
    counts.write.parquet(f"{root}/pairs")
    counts = spark.read.schema(counts.schema).parquet(f"{root}/pairs").withColumn("b", F.col("pair") % size)
    # One row for each id of a vocabulary.
    highest = F.broadcast(counts.groupBy("b").agg(F.max("count").alias("highest")))
    counts = counts.join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))

    sums = found.select("row", "pairs", "times").mapInArrow(
        _count_common(_broadcast(spark, counts, common)), "row bigint, n_best bigint, count_sum bigint, pairs array<bigint>, times array<bigint>")
    sums.write.option("compression", "zstd").parquet(f"{root}/sums")
    sums = spark.read.schema(sums.schema).parquet(f"{root}/sums")
    rest = sums.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("x")).join(counts, F.col("x.pairs") == F.col("pair"))
    rest = rest.select("row", F.when(F.col("best"), F.col("x.times")).otherwise(0).alias("n_best"), (F.col("x.times") * F.col("count")).alias("count_sum"))
    sums = sums.select("row", "n_best", "count_sum").union(rest).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    names = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "groups")
    return found.join(sums, "row").select(F.col("id").alias(id), *names)
