"""Starting bounded stream runs and reading per-batch outputs back."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BATCH = "batch_id"


def start_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Run ``handle(batch_df, batch_id)`` for every micro-batch of ``stream``."""
    w = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def await_done(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for a bounded (available-now) run to finish, however long it takes unless ``timeout_s`` is given."""
    finished = query.awaitTermination(timeout_s)
    if timeout_s is not None and not finished:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s} s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one batch's output to ``path/batch_id=N``, replacing an earlier attempt."""
    df.write.mode("overwrite").format(fmt).save(f"{path}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batches written by ``write_batch`` (with a ``batch_id`` column); empty if none."""
    return read_written(spark, path, T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())]))


def read_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A folder that a job may not have written yet: then it is empty.  Any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def latest_per_key(batches: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """The values each key had in the last batch that updated it."""
    packed = F.max_by(F.struct(*value_cols), F.col(BATCH)).alias("_last")
    return batches.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_last.{c}").alias(c) for c in value_cols])
