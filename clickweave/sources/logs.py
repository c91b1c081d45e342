"""Click log files: lines of ``user, url, millis`` into a typed click table.

Bad lines are not dropped silently: they are returned (and written) as a
quarantine table with their file name and line number, so accepted plus
rejected equals the input.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweave.functions.clicks import event_text, parse_click_line


def parse_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_click``: the parsed struct, null for a bad line."""
    return lines.withColumn("_click", parse_click_line(value))


def accepted_clicks(lines: DataFrame, value: str = "value", seq: str = "line_id") -> DataFrame:
    """One click per good line: seq (= line id), user_name, url, ts_ms."""
    p = parse_lines(lines, value)
    return p.filter(F.col("_click").isNotNull()).select(
        F.col(seq).alias("seq"), "_click.user_name", "_click.url", "_click.ts_ms"
    )


def rejected_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """The bad lines, unchanged, with every input column kept."""
    p = parse_lines(lines, value)
    return p.filter(F.col("_click").isNull()).drop("_click")


def normalized_lines(lines: DataFrame, value: str = "value", line_id: str = "line_id") -> DataFrame:
    """Each good line rendered as ``Event{user='U', url='L', timestamp=T}``: line_id, line."""
    c = accepted_clicks(lines, value, line_id)
    return c.select(F.col("seq").alias(line_id), event_text().alias("line"))


def ingest_click_files(
    lines: DataFrame, clicks_path: str, quarantine_path: str, strict: bool = False, value: str = "value"
) -> None:
    """Parse log lines and write the click table and the quarantine table (parquet).

    With ``strict`` a bad line fails the job instead of being quarantined.
    """
    parsed = parse_lines(lines, value)
    if strict:
        parsed = parsed.withColumn(
            "_click",
            F.when(F.col("_click").isNotNull(), F.col("_click")).otherwise(
                F.raise_error(F.concat(F.lit("bad click line: "), F.coalesce(F.col(value), F.lit("null"))))
            ),
        )
    good = parsed.filter(F.col("_click").isNotNull()).select(
        F.col("line_id").alias("seq"), "_click.user_name", "_click.url", "_click.ts_ms"
    )
    good.write.mode("overwrite").parquet(clicks_path)
    if not strict:
        parsed.filter(F.col("_click").isNull()).drop("_click").write.mode("overwrite").parquet(quarantine_path)


#: How numbered lines are read: where each comes from, and its text.
_FROM_FILES = ("_metadata.file_path AS file_name", "_metadata.file_block_start AS _block", "value")


def number_lines(lines: DataFrame) -> DataFrame:
    """Number lines as read from files with ``_FROM_FILES``: line_id, file_name, line_no, value.

    ``line_no`` counts from 1 in each file, ``line_id`` over all files in the order of their names.
    Lines are numbered inside each block that one task reads, and blocks by their line counts, so
    no task numbers a whole large file.
    """
    block = ["file_name", "_block"]
    lines = lines.withColumn("_at", F.monotonically_increasing_id())
    sizes = lines.groupBy(*block).agg(F.count("*").alias("_lines"))
    earlier = lambda w: F.coalesce(F.sum("_lines").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    before = sizes.select(*block, earlier(Window.orderBy(*block)).alias("_all"), earlier(Window.partitionBy("file_name").orderBy("_block")).alias("_file"))
    row = F.row_number().over(Window.partitionBy(*block).orderBy("_at"))
    return lines.withColumn("_row", row).join(before, block).select(
        (F.col("_all") + F.col("_row")).alias("line_id"), "file_name", (F.col("_file") + F.col("_row")).alias("line_no"), "value")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as numbered lines without their ends, see ``number_lines``."""
    return number_lines(spark.read.text(path).selectExpr(*_FROM_FILES))


def stream_log_files(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Log files that arrive anywhere in a folder, as a stream of lines that end at LF only.

    The micro-batches are for ``number_lines``.
    """
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(folder).selectExpr(*_FROM_FILES)


def name_in(folder: str, file: str = "file_name") -> Column:
    """The name that a file has in ``folder``, from its whole encoded address."""
    inside = re.sub("^[a-z0-9]+:/+", "/", folder, flags=re.I).rstrip("/") + "/"
    address = F.url_decode(F.replace(file, F.lit("+"), F.lit("%2B")))
    return F.substring(address, F.locate(inside, address) + len(inside), F.length(address))
