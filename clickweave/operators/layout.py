"""Data layout before a write: which shard (output partition) each row goes to.

``shard`` is a column; ``write_shards`` lays rows out with one folder per
shard, so readers can prune to a shard.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators.running import running_count


def shard_by_key(df: DataFrame, key: str = "user_name", n: int = 4) -> DataFrame:
    """Equal keys get equal shards (a hash of the key); null keys share one shard.

    A hot key makes its shard large, but every task writes its own part of it.
    """
    return df.withColumn("shard", F.pmod(F.xxhash64(F.col(key)), F.lit(n)).cast("int"))


def shard_evenly(df: DataFrame, n: int = 4, order: str = "seq") -> DataFrame:
    """Round-robin: row number k (in ``order``) goes to shard k mod n.

    Shard sizes differ by at most one.  The row number is the two-level
    running count, so no single task numbers all rows.
    """
    numbered = running_count(df, "_k", [order])
    return numbered.withColumn("shard", F.pmod(F.col("_k") - F.lit(1), F.lit(n)).cast("int")).drop("_k")


def shard_by_rule(df: DataFrame, rule=None, n: int = 4) -> DataFrame:
    """Each row goes to the shard a rule names; default ``seq mod 2``.

    The rule's value is the shard itself (it is not hashed), so shards the
    rule never names stay empty.  Values outside 0..n-1 are rejected.
    """
    rule = F.pmod(F.col("seq"), F.lit(2)) if rule is None else rule
    shard = rule.cast("int")
    checked = F.when((shard >= 0) & (shard < n), shard).otherwise(
        F.raise_error(F.lit(f"shard rule gave a value outside 0..{n - 1}"))
    )
    return df.withColumn("shard", checked)


def replicate_to_shards(df: DataFrame, n: int = 4) -> DataFrame:
    """Copy every row to every shard 0..n-1 (a broadcast to all consumers)."""
    return df.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n - 1)))).withColumn(
        "shard", F.col("shard").cast("int")
    )


def write_shards(df: DataFrame, path: str, n: int) -> DataFrame:
    """Write rows as Parquet with one folder for each shard 0..n-1 (``shard=<i>``), and read them back.

    Shards without rows get a folder too.  Rows are not shuffled: each task adds a file to every shard
    that it has rows of, so a large shard is written by many tasks.  ``path`` must not hold shards yet.
    """
    spark = df.sparkSession
    none = spark.createDataFrame([], df.drop("shard").schema)
    for shard in range(n):
        none.write.parquet(f"{path}/shard={shard}")
    with _open_together(spark, n):
        df.write.mode("append").partitionBy("shard").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def _open_together(spark: SparkSession, files: int):
    """Writes started inside keep a file open for each folder, so that a task need not sort its rows by folder."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name, None)
    spark.conf.set(name, files + 1)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
