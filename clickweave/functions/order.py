"""Balanced buckets along an order column.

Running values in arrival order (a watermark, a per-user count) need a global
order.  Rather than one task scanning every row, rows are cut into contiguous
ranges of the order column with about the same number of rows each.  The cut
points come from quantile sketches; their number is a parameter, so what
reaches the driver is bounded.  The bucket of a row is found by binary
search with Spark ML's ``Bucketizer``, with no join and no Python; its plan
stays small however many cut points there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.session import shuffle_partitions

#: The most accurate quantile sketch there is.  Cut points decide only how even buckets are.
MAX_SKETCH = 65_535


def order_bounds(df: DataFrame, column: str, buckets: int) -> list[int]:
    """Up to ``buckets - 1`` increasing cut points that split an integer ``column`` about evenly.

    Runs one aggregation job over the column, which reads every row.
    """
    return order_bounds_and_max(df, column, buckets, column)[0] if buckets > 1 else []


def order_bounds_and_max(df: DataFrame, column: str, buckets: int, of: str) -> tuple[list[int], int | None]:
    """``order_bounds`` and the greatest value of the column ``of``, from the same pass."""
    size = min(MAX_SKETCH, max(1_000, 20 * buckets))
    group = F.pmod(F.spark_partition_id(), F.lit(shuffle_partitions(df.sparkSession)))
    values = df.select(group.alias("part"), F.col(column).cast("bigint").alias("value"), F.col(of).alias("of"))
    parts = values.groupBy("part").agg(F.kll_sketch_agg_bigint("value", size).alias("sketch"), F.max("of").alias("of"))
    whole = parts.agg(F.kll_merge_agg_bigint("sketch", size).alias("sketch"), F.max("of").alias("of"))
    ranks = F.lit([i / buckets for i in range(1, buckets)] or [0.5])
    cuts = F.when(F.kll_sketch_get_n_bigint("sketch") > 0, F.kll_sketch_get_quantile_bigint("sketch", ranks))
    row = whole.select(cuts.alias("cuts"), "of").first()
    return sorted(set(row["cuts"] or [])) if buckets > 1 else [], row["of"]


def bucket_of(value: Column | str, bounds: list) -> Column:
    """Index of the range ``value`` falls in: the number of cut points <= value.

    Monotone in ``value``, so every bucket is a contiguous range of the order.
    A null value goes to the last bucket.
    """
    value = F.col(value) if isinstance(value, str) else value

    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(value < F.lit(bounds[mid - 1]), build(lo, mid - 1)).otherwise(build(mid, hi))

    return build(0, len(bounds)).cast("int")


def with_bucket(df: DataFrame, column: str, bounds: list, name: str) -> DataFrame:
    """Add ``name``: the bucket of integer column ``column`` among increasing ``bounds``.

    Monotone in the column, so each bucket is a contiguous range; null goes
    to the last bucket.  Values are compared as doubles: rounding is monotone,
    so buckets stay contiguous ranges.
    """
    if not bounds:
        return df.withColumn(name, F.lit(0))
    from pyspark.ml.feature import Bucketizer

    splits = sorted({float(b) for b in bounds})
    tmp = f"{name}_value"
    bucketizer = Bucketizer(
        splits=[float("-inf"), *splits, float("inf")], inputCol=tmp, outputCol=f"{name}_raw", handleInvalid="keep"
    )
    out = bucketizer.transform(df.withColumn(tmp, F.col(column).cast("double")))
    last = F.lit(len(bounds)).cast("int")
    bucket = F.when(F.col(column).isNull(), last).otherwise(F.col(f"{name}_raw").cast("int"))
    return out.withColumn(name, bucket).drop(tmp, f"{name}_raw")
