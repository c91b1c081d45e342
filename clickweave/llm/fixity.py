"""Find damaged records in copies of web archives by comparing hash trees.

The records of an archive file are the leaves of a tree.  A node stands for a range of offsets and hashes
the nodes of the smaller ranges in it, in order.  Where the roots of all copies agree, nothing below is
compared; otherwise only branches that differ are followed down to the records.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.components import saved

#: Bits of an offset that the lowest ranges span (1 MB), and by how many bits each level is wider.
RANGE_BITS, LEVEL_BITS = 20, 5
#: Levels below the root: together they span files of up to 32 TB; beyond, a root has more children.
LEVELS = 6


def _parents(nodes: DataFrame, bits: int | None) -> DataFrame:
    """Hash the children of each range, ordered by where they begin."""
    place = F.lit(0).cast("long") if bits is None else F.shiftright("place", bits)
    grouped = nodes.groupBy("copy", "archive", place.alias("place"))
    children = F.sort_array(F.collect_list(F.struct("place", "hash")))
    return grouped.agg(F.sha2(F.array_join(F.transform(children, lambda x: F.concat_ws(":", x["place"], x["hash"])), ",").cast("binary"), 256).alias("hash"))


def _differing(nodes: DataFrame, copies: int) -> DataFrame:
    """Ranges that do not have one and the same hash in all copies."""
    agree = (F.count("*") == copies) & (F.min("hash") == F.max("hash"))
    return nodes.groupBy("archive", "place").agg(agree.alias("agree")).where(~F.col("agree")).select("archive", "place")


def audit(records: DataFrame, copy: str = "copy", archive: str = "archive", offset: str = "offset", record: str = "record_id", content: str | Column = "content") -> DataFrame:
    """Records that are not the same in all copies: ``archive``, ``offset``, ``record_ids``, ``damaged``, ``missing``.

    ``records`` has a row for each record of each copy.  ``damaged`` names the copies whose record differs
    from what most copies have, and ``missing`` those that have none at this offset; without a
    majority all copies that have the record are damaged.

    A null content is the same as another null content and as nothing else.  Two rows of one copy at one
    offset are compared together.  Rows without a copy, archive or offset belong to no file and are left
    out.  A single copy, or no rows, gives no result.
    """
    hashed = F.coalesce(F.sha2(F.col(content).cast("binary") if isinstance(content, str) else content.cast("binary"), 256), F.lit("none"))
    leaves = records.select(
        F.col(copy).cast("string").alias("copy"), F.col(archive).alias("archive"), F.col(offset).cast("long").alias("place"), F.col(record).alias("record"),
        F.sha2(F.concat_ws("\n", F.col(record).cast("string"), hashed).cast("binary"), 256).alias("hash"))
    leaves = saved(leaves.where("copy is not null and archive is not null and place is not null"))
    copies = [row["copy"] for row in leaves.select("copy").distinct().collect()]

    levels = [saved(_parents(leaves, RANGE_BITS))]
    for _ in range(1, LEVELS):
        levels.append(saved(_parents(levels[-1], LEVEL_BITS)))
    wrong = _differing(_parents(levels[-1], None), len(copies)).select("archive")
    below = levels[-1].join(wrong, "archive", "left_semi")
    for level in [*reversed(levels[:-1]), leaves]:
        wrong = _differing(below, len(copies)).withColumnRenamed("place", "parent")
        bits = RANGE_BITS if level is leaves else LEVEL_BITS
        below = level.withColumn("parent", F.shiftright("place", bits)).join(wrong, ["archive", "parent"], "left_semi").drop("parent")
    own = below.groupBy("archive", "place", "copy").agg(F.array_sort(F.collect_list("hash")).alias("hash"), F.collect_set("record").alias("records"))
    found = own.groupBy("archive", "place", "hash").agg(F.collect_list("copy").alias("copies"), F.first("records").alias("records"))
    found = found.groupBy("archive", "place").agg(F.collect_list(F.struct("copies", "records")).alias("versions"))
    present = F.flatten(F.transform("versions", lambda x: x["copies"]))
    right = F.flatten(F.filter(F.transform("versions", lambda x: x["copies"]), lambda x: 2 * F.size(x) > len(copies)))
    return found.select(
        "archive", F.col("place").alias("offset"), F.array_sort(F.array_distinct(F.flatten(F.transform("versions", lambda x: x["records"])))).alias("record_ids"),
        F.array_sort(F.array_except(present, right)).alias("damaged"),
        F.array_sort(F.array_except(F.array(*map(F.lit, copies)).cast("array<string>"), present)).alias("missing"),
    ).where((F.size("damaged") > 0) | (F.size("missing") > 0))
