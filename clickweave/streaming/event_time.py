"""Event time for click streams: a timestamp column and a watermark.

``ts_ms`` (epoch milliseconds) becomes ``ts`` (a timestamp, what Spark's
watermark and time windows need).  Spark's watermark is the largest event
time seen minus the delay, advanced once per micro-batch; a window is final
once the watermark reaches its end.  ``ordered`` tolerates no disorder
(delay 0); ``bounded`` a fixed delay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_event_time(df: DataFrame, ts_ms: str = "ts_ms", out: str = "ts") -> DataFrame:
    return df.withColumn(out, F.timestamp_millis(F.col(ts_ms)))


def ordered(df: DataFrame, ts_ms: str = "ts_ms") -> DataFrame:
    """Event time that is expected in order: any click behind the newest is late."""
    return with_event_time(df, ts_ms).withWatermark("ts", "0 seconds")


def bounded(df: DataFrame, delay: str = "2 seconds", ts_ms: str = "ts_ms") -> DataFrame:
    """Event time that may run up to ``delay`` out of order."""
    return with_event_time(df, ts_ms).withWatermark("ts", delay)
