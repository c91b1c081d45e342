"""A seeded, distributed click generator for load tests and demos.

Rows come from ``spark.range``, so they are produced in parallel by every
task and the same seed gives the same clicks.  Users and pages are numbered
and drawn by a hash of the row id and the seed; ``skew`` above 1 makes low
numbers more frequent, so that hot keys can be tried at any size.  Event
times advance by ``step_ms`` per row with a seeded jitter.  Works as a
batch table or, with ``rate_stream``, as an unbounded stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _pick(prefix: str, count: int, skew: float, row: Column, seed: int, salt: int) -> Column:
    even = F.pmod(F.xxhash64(row, F.lit(seed), F.lit(salt)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return F.concat(F.lit(prefix), F.floor(F.lit(count) * F.pow(even, F.lit(float(skew)))).cast("string"))


def clicks_from_ids(ids: DataFrame, seed: int, start_ms: int, step_ms: int, jitter_ms: int, users: int, pages: int, skew: float) -> DataFrame:
    row = F.col("id")
    jitter = F.pmod(F.xxhash64(row, F.lit(seed), F.lit(3)), F.lit(max(1, jitter_ms))) if jitter_ms else F.lit(0)
    return ids.select(
        row.alias("seq"),
        _pick("user", users, skew, row, seed, 1).alias("user_name"),
        _pick("./page", pages, skew, row, seed, 2).alias("url"),
        (F.lit(start_ms) + row * F.lit(step_ms) + jitter).cast("bigint").alias("ts_ms"),
    )


def generate_clicks(
    spark: SparkSession,
    rows: int,
    seed: int = 42,
    start_ms: int = 0,
    step_ms: int = 1000,
    jitter_ms: int = 0,
    users: int = 10,
    pages: int = 6,
    skew: float = 1.0,
    partitions: int | None = None,
) -> DataFrame:
    """``rows`` clicks: seq, user_name, url, ts_ms."""
    ids = spark.range(0, rows, 1, partitions) if partitions else spark.range(rows)
    return clicks_from_ids(ids, seed, start_ms, step_ms, jitter_ms, users, pages, skew)


def rate_stream(
    spark: SparkSession, rows_per_second: int, seed: int = 42, users: int = 10, pages: int = 6, skew: float = 1.0
) -> DataFrame:
    """An unbounded click stream from the rate source; event time is the rate source's clock."""
    src = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    ids = src.select(F.col("value").alias("id"), F.unix_millis("timestamp").alias("_t"))
    return ids.select(
        F.col("id").alias("seq"),
        _pick("user", users, skew, F.col("id"), seed, 1).alias("user_name"),
        _pick("./page", pages, skew, F.col("id"), seed, 2).alias("url"),
        F.col("_t").alias("ts_ms"),
    )
