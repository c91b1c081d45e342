from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

CLICK_SCHEMA = "seq bigint, user_name string, url string, ts_ms bigint"


def clicks(spark: SparkSession, rows) -> DataFrame:
    """A click frame from (seq, user, url, ts_ms) tuples."""
    return spark.createDataFrame(rows, CLICK_SCHEMA)


def seq_clicks(spark: SparkSession, rows) -> DataFrame:
    """A click frame from (user, url, ts_ms) tuples, numbered 1.. in order."""
    return clicks(spark, [(i + 1, *r) for i, r in enumerate(rows)])


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "timestamp"):
        return int(v.timestamp() * 1_000_000)
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def bag(rows) -> list:
    """Rows as a sorted list of normalized tuples (an order-insensitive multiset)."""
    return sorted((tuple(norm(x) for x in r) for r in rows), key=_key)


def rows_of(df: DataFrame, *cols: str) -> list:
    return bag(df.select(*cols).collect() if cols else df.collect())
