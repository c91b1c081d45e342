"""One click history from all the places that clicks are sent to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.text import trim_control
from clickweave.operators.windows import valid_clicks
from clickweave.sources import logs, topics

#: Where a click comes from, and the column that counts its copies there.
SOURCES = {"collector": "collector_copies", "log": "log_copies", "topic": "topic_copies"}


def click_history(clicks: DataFrame, lines: DataFrame, records: DataFrame) -> DataFrame:
    """Every different click once: ``user_name, url, ts_ms`` and how many copies each source holds.

    ``clicks`` is the collector's table, ``lines`` are those of log files and ``records`` those of the
    message topic.  User and URL are trimmed of control characters and spaces; text is otherwise
    compared exactly.  Clicks with a null, and lines and records that do not parse, are left out.
    """
    click = ("user_name", "url", "ts_ms")
    typed = valid_clicks(clicks).select(trim_control("user_name").alias("user_name"), trim_control("url").alias("url"), "ts_ms")
    sent = {"collector": typed, "log": logs.accepted_clicks(lines).select(*click), "topic": topics.clicks_from_records(records).select(*click)}
    every = None
    for source, rows in sent.items():
        rows = rows.withColumn("source", F.lit(source))
        every = rows if every is None else every.unionByName(rows)
    return every.groupBy(*click).agg(*(F.count_if(F.col("source") == s).alias(copies) for s, copies in SOURCES.items()))


def rejected_clicks(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Lines and records that do not parse, unchanged: ``source``, ``place`` (file or partition), ``position``, ``value``."""
    bad_lines = logs.rejected_lines(lines).select(F.lit("log").alias("source"), F.col("file_name").alias("place"), F.col("line_no").alias("position"), "value")
    bad_records = topics.rejected_records(records).select(
        F.lit("topic").alias("source"), F.col("topic_partition").cast("string").alias("place"), F.col("record_offset").alias("position"), F.col("record_value").alias("value"))
    return bad_lines.unionByName(bad_records)
