"""Readers for the input tables of a folder: ``<folder>/<name>.parquet``.

Readers select only the columns a job needs, so the parquet scan prunes the
rest (``ReadSchema`` in the plan), and filters placed after them are pushed
into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CLICK_EVENTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]
)
LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)
TOPIC_RECORDS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("record_offset", T.LongType()),
        T.StructField("append_ts", T.TimestampType()),
        T.StructField("record_key", T.StringType()),
        T.StructField("record_value", T.StringType()),
    ]
)
SCHEMAS = {
    "click_events": CLICK_EVENTS,
    "click_log_lines": LINES,
    "text_lines": LINES,
    "topic_records": TOPIC_RECORDS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read one input table, optionally keeping only ``columns``."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def read_clicks(spark: SparkSession, folder: str, columns: Sequence[str] = ("seq", "user_name", "url", "ts_ms")) -> DataFrame:
    """The typed click table ``click_events``."""
    return read_table(spark, folder, "click_events", columns)


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one input table as a stream of files.

    A table is a parquet file or a folder of them; files are picked up in
    the order they appear.  The schema is fixed, never inferred.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A glob that matches only this table, so a single file can be a stream source.
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")
