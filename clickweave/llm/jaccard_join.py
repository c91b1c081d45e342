"""Groups of documents whose sets of word shingles are nearly equal.

Only documents that share one of their rarest shingles can be similar enough, so these go into index
lists.  Relations between sets keep the lists from being compared pair by pair:

* equal sets are one set;
* each set of a list is first compared with the list's leader.  Sets that are similar to it are in its
  group, so their answers follow from the leader's and they are not compared with each other;
* what is left are lists that hold several groups.  There, only sets of different groups are compared.

Each list is joined as a whole; pairs whose lengths and positions rule out enough common shingles are
dropped one by one after the join.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.bitmaps import bitmap, contains
from clickweave.llm.components import components, saved
from clickweave.llm.words import Words, chunks, split_words, windows

#: Slots in which the shingles of all documents are counted.  The counts only set the order in which
#: shingles are indexed, never which documents are found, so different shingles may share a slot.
SLOTS = 1 << 20
#: The counts are added up in parts of this many slots.
PART = 1 << 14
#: Bits of the broadcast bitmap of documents that have to be compared in full: 8 MB.
WANTED_BITS = 1 << 26


def _shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """The sorted different shingles of each text; a text of fewer words is one shingle."""
    found = {n: windows(words, n) for n in range(1, size + 1)}
    at = {n: np.searchsorted(first, words.offsets) for n, (_, first) in found.items()}
    for k, count in enumerate(np.diff(words.offsets).tolist()):
        n = min(count, size)
        yield np.unique(found[n][0][at[n][k] : at[n][k + 1]]) if n else np.zeros(0, np.uint64)


def _slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(SLOTS - 1)).astype(np.int64)


def _count_shingles(size: int):
    """How many texts have the shingles of each slot: a row for each part that a task has counted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.uint32)
        for batch in chunks(batches):
            for shingles in _shingle_sets(split_words(batch.column("text"), lower=True), size):
                np.add.at(counts, _slot(shingles), np.uint32(1))
        if counts.any():
            parts = counts.reshape(-1, PART)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts))), pa.array([x.tobytes() for x in parts])], ["part", "counts"])

    return run


def _add_up(parts: pa.Table) -> pa.Table:
    total = np.zeros(PART, np.int64)
    for counts in parts.column("counts"):
        total += np.frombuffer(counts.as_buffer(), np.uint32)
    return pa.table({"part": parts.column("part")[:1], "counts": [total.tobytes()]})


def _shingle_counts(texts: DataFrame, size: int) -> np.ndarray:
    """The number of documents for each slot, from all documents; rounded, as only their order matters."""
    parts = texts.select("text").mapInArrow(_count_shingles(size), "part bigint, counts binary")
    found = np.zeros((SLOTS // PART, PART), np.float32)
    for row in parts.groupBy("part").applyInArrow(_add_up, "part bigint, counts binary").collect():
        found[row["part"]] = np.frombuffer(row["counts"], np.int64)
    return found.ravel()


def _index(size: int, percent: int, frequent):
    """One row for each document: its set's name, size and parity bits, and its rarest shingles in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            sizes, names, bits, rarest = [], [], [], []
            for shingles in _shingle_sets(split_words(batch.column("text"), lower=True), size):
                prefix = len(shingles) - (percent * len(shingles) + 99) // 100 + 1 if len(shingles) else 0
                ordered = shingles[np.argsort(frequent.value[_slot(shingles)], kind="stable")]
                sizes.append(len(shingles))
                with np.errstate(over="ignore"):
                    names.append(int(np.sum(shingles * (shingles | np.uint64(1)) ^ (shingles >> np.uint64(29)))) ^ len(shingles))
                width = max(256, 1 << len(shingles).bit_length())
                bits.append(np.packbits(np.bincount((shingles & np.uint64(width - 1)).astype(np.int64), minlength=width).astype(np.uint8) & 1).tobytes())
                rarest.append(ordered[:prefix].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(np.array(names, np.uint64).view(np.int64)), pa.array(bits, pa.binary()),
                 pa.ListArray.from_arrays(np.cumsum([0, *map(len, rarest)]).astype(np.int32), pa.array(np.concatenate(rarest)))],
                ["id", "size", "set", "bits", "shingles"])

    return run


def _sets_of(size: int, wanted):
    """The sets of the documents whose ``hash`` the bitmap ``wanted`` lets through."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(contains(wanted.value, batch.column("hash").to_numpy())))
            for part in chunks([batch]):
                sets = list(_shingle_sets(split_words(part.column("text"), lower=True), size))
                lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, sets)]).astype(np.int32), pa.array(np.concatenate(sets).view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("id"), lists], ["node", "set"])

    return run


def _differing_bits(one: bytes, two: bytes) -> int:
    """In how many parity bits two sets differ; the bits of the larger set are folded to fit the other's."""
    short, long = sorted((np.frombuffer(one, np.uint8), np.frombuffer(two, np.uint8)), key=len)
    while len(long) > len(short):
        long = long[: len(long) // 2] ^ long[len(long) // 2 :]
    return int(np.bitwise_count(short ^ long).sum())


def _near(percent: int):
    """Pairs whose parity bits leave enough shingles in common.

    Each shingle flips one bit, so sets differ in at least as many shingles as their bits differ.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            differ = np.array([_differing_bits(x, y) for x, y in zip(batch.column("a_bits").to_pylist(), batch.column("b_bits").to_pylist(), strict=True)], np.int64)
            total = batch.column("a_size").to_numpy() + batch.column("b_size").to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array((total - differ) // 2 * (100 + percent) >= percent * total))

    return run


def _shared(several):
    """The indexed shingles that the bitmap ``several`` lets through, with their places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = batch.column("shingles")
            values, length = shingles.flatten().to_numpy(), shingles.value_lengths().to_numpy()
            row = np.repeat(np.arange(batch.num_rows), length)
            place = np.arange(len(values)) - np.repeat(np.cumsum(length) - length, length)
            kept = contains(several.value, values)
            rows = batch.select(["set", "size"]).take(pa.array(row[kept]))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(place[kept]), pa.array(values[kept])], ["set", "size", "place", "shingle"])

    return run


def _possible(percent: int, a: str, b: str) -> Column:
    """Whether two sets that share a shingle can be similar, by their sizes and its place in each."""
    size = lambda x: F.col(f"{x}.size")
    left = F.least(*(size(x) - F.col(f"{x}.place") for x in (a, b)))
    return (100 * F.least(size(a), size(b)) >= percent * F.greatest(size(a), size(b))) & (left * (100 + percent) >= percent * (size(a) + size(b)))


def near_duplicates(documents: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` of each document.

    Two documents are linked if at least ``percent`` percent of the different shingles of both are in
    both.  A shingle is ``shingle`` consecutive words, case of A-Z aside; a document of fewer words has
    all of them as its only one.  ``component_id`` is the smallest id that links lead to.

    A document without words (null or empty text) is linked with nothing.  Rows without an id are left
    out, as nothing could name them.  Rows that repeat an id are one group.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id).alias("id"), F.col(text).alias("text")).where(F.col("id").isNotNull())
    kind = texts.schema["id"].dataType.simpleString()

    frequent = spark.sparkContext.broadcast(_shingle_counts(texts, shingle))
    index = saved(texts.mapInArrow(_index(shingle, percent, frequent), f"id {kind}, size bigint, set bigint, bits binary, shingles array<bigint>"))
    sets = index.where("size > 0").groupBy("set", "size").agg(F.min("id").alias("node"), F.first("bits").alias("bits"))
    nodes = saved(sets.select("node", "set", "size", "bits"))

    shingles = index.select(F.explode("shingles").alias("shingle"), "set").groupBy("shingle").agg(F.min("set").alias("low"), F.max("set").alias("high"))
    several = spark.sparkContext.broadcast(bitmap(shingles.where("low < high"), F.col("shingle")))
    places = index.select("set", "size", "shingles").mapInArrow(_shared(several), "set bigint, size bigint, place bigint, shingle bigint")
    shared = places.distinct().join(nodes.select("set", "size", "node"), ["set", "size"])
    lists = saved(shared.select("shingle", "node", "size", "place"))

    def links(pairs: DataFrame) -> DataFrame:
        side = lambda x: nodes.select(F.col("node").alias(x), F.col("size").alias(f"{x}_size"), F.col("bits").alias(f"{x}_bits"))
        near = saved(pairs.distinct().join(side("a"), "a").join(side("b"), "b").mapInArrow(_near(percent), f"a {kind}, b {kind}"))
        wanted = near.select(F.col("a").alias("id")).union(near.select("b"))
        passes = spark.sparkContext.broadcast(bitmap(wanted, F.xxhash64("id"), WANTED_BITS))
        full = texts.withColumn("hash", F.xxhash64("id")).mapInArrow(_sets_of(shingle, passes), f"node {kind}, set array<bigint>")
        pair = near.join(full.toDF("a", "a_set"), "a").join(full.toDF("b", "b_set"), "b")
        common = F.size(F.array_intersect("a_set", "b_set"))
        return pair.where(common * (100 + percent) >= percent * (F.size("a_set") + F.size("b_set"))).select("a", "b").distinct()

    entry = F.struct("node", "size", "place")
    leaders = lists.groupBy("shingle").agg(F.min(entry).alias("one"))
    led = lists.select("shingle", entry.alias("two")).join(leaders, "shingle").where("one.node < two.node").where(_possible(percent, "one", "two"))
    first_links = saved(links(led.select(F.col("one.node").alias("a"), F.col("two.node").alias("b"))))
    groups = saved(components(first_links)).toDF("node", "group")

    grouped = lists.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    largest = grouped.groupBy("shingle", "group").count().groupBy("shingle").agg(
        F.max_by("group", F.struct("count", "group")).alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    entry = F.struct("node", "size", "place", "group")
    mixed = saved(grouped.select("shingle", entry.alias("one")).join(largest.select("shingle", "largest"), "shingle"))
    # A pair of different groups has at least one set outside the list's largest group.
    others = mixed.where("one.group != largest").select("shingle", F.col("one").alias("two"))
    pairs = mixed.join(others, "shingle").where("one.group < two.group or (one.group > two.group and one.group = largest)")
    pairs = pairs.where(_possible(percent, "one", "two")).select(F.least("one.node", "two.node").alias("a"), F.greatest("one.node", "two.node").alias("b"))
    found = components(first_links.union(links(pairs))).toDF("node", "component_id")

    members = nodes.join(found, "node", "left").select("set", "size", F.coalesce("component_id", "node").alias("component_id"))
    result = index.select("id", "size", "set").join(members, ["set", "size"], "left")
    return result.select(F.col("id").alias(id), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
