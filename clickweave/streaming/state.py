"""State tables versioned by micro-batch id.

Batch N reads the state written by batch N - 1 and writes its own version;
a retried batch overwrites its version.  Micro-batch ids are consecutive and
batch N starts only after N - 1 committed, so N - 1 is always complete.
Old versions are kept: they are the history a restart or an audit can read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def version_path(root: str, name: str, batch_id: int) -> str:
    return f"{root}/{name}/v={batch_id}"


def read_state(spark: SparkSession, root: str, name: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """State ``name`` as of the end of batch ``batch_id`` (empty before batch 0)."""
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(root, name, batch_id))


def write_state(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(version_path(root, name, batch_id))


def last_version(spark: SparkSession, root: str, name: str) -> int:
    """Highest version of state ``name`` written so far, -1 if none."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(f"{root}/{name}")
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return -1
    best = -1
    for status in fs.listStatus(path):
        n = status.getPath().getName()
        if n.startswith("v="):
            best = max(best, int(n[2:]))
    return best


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder of state that the caller wrote in this run."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
