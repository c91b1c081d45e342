"""Streams whose result is the same however the clicks are cut into micro-batches.

The watermark of these jobs moves with every click: it is the largest event time so far, over all users,
minus the allowed delay, minus 1 ms.  Each micro-batch takes up what the one before left open, and
writes one table of rows that are either finished or still open.  The finished rows of all batches are
the output; the open rows of the last batch are the state, and what an input that has ended adds.

A job folder holds the checkpoint, the tables and the position, so a job that starts again with the same
folder goes on where it stopped.  A batch that runs twice replaces what it wrote before.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickweave.functions.order import order_bounds
from clickweave.operators.windows import valid_clicks
from clickweave.session import TASK_ROWS, settings, shuffle_partitions
from clickweave.streaming import runner, state


class Position(NamedTuple):
    """How far a stream has come: the largest event time and the last ``seq`` of all clicks so far."""

    max_ts: int | None = None
    last_seq: int | None = None


POSITION = T.StructType([T.StructField("max_ts", T.LongType()), T.StructField("last_seq", T.LongType())])


class ExactJob:
    """Handles micro-batches of clicks for ``start_batches``; subclasses say what happens to the clicks.

    Batches must come in the order of ``seq``.  One that begins below the last ``seq`` stops the job.
    """

    def __init__(self, folder: str, delay_ms: int, buckets: int | None = None):
        self.folder = folder
        self.lag = delay_ms + 1
        self.buckets = buckets
        self._written: dict[str, list[str]] = {}

    def handle(self, clicks: DataFrame, bounds: list, before: Position, after: Position, batch_id: int) -> None:
        """Write the tables of one batch.  ``bounds`` cut ``seq`` into even ranges."""
        raise NotImplementedError

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = self.position(spark, batch_id - 1)
        clicks = valid_clicks(batch).select("seq", "user_name", "url", "ts_ms")
        seen = clicks.agg(F.min("seq").alias("first"), F.max("seq").alias("last"), F.max("ts_ms").alias("max"), F.count("*").alias("clicks")).first()
        after = before
        if seen["last"] is not None:
            if before.last_seq is not None and seen["first"] <= before.last_seq:
                raise ValueError(f"batch {batch_id} begins at seq {seen['first']}, but {before.last_seq} has been handled; files must arrive in the order of seq")
            after = Position(max(x for x in (before.max_ts, seen["max"]) if x is not None), seen["last"])
        partitions = max(shuffle_partitions(spark), -(-seen["clicks"] // TASK_ROWS))
        buckets = self.buckets if self.buckets is not None else partitions
        with settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
            self.handle(clicks, order_bounds(clicks, "seq", buckets), before, after, batch_id)
        state.write_state(spark.createDataFrame([after], POSITION), self.folder, "position", batch_id)

    def position(self, spark: SparkSession, batch_id: int) -> Position:
        row = state.read_state(spark, self.folder, "position", batch_id, POSITION).first()
        return Position(*row) if row else Position()

    def write(self, table: str, rows: DataFrame, batch_id: int) -> None:
        """Write a batch's rows, which have a boolean column ``open``.

        State that this run wrote and that no retry can need any more is deleted.
        """
        path = f"{self.folder}/{table}/{runner.BATCH}={batch_id}"
        rows.write.mode("overwrite").partitionBy("open").parquet(path)
        written = self._written.setdefault(table, [])
        written.append(f"{path}/open=true")
        while len(written) > 2:
            state.delete(rows.sparkSession, written.pop(0))

    def left_open(self, spark: SparkSession, table: str, batch_id: int, schema: T.StructType) -> DataFrame:
        """What a batch left open."""
        return runner.read_written(spark, f"{self.folder}/{table}/{runner.BATCH}={batch_id}/open=true", schema)

    def rows(self, spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
        """Finished rows of all batches, and those still open after the last."""
        last = state.last_version(spark, self.folder, "position")
        keys = [T.StructField(runner.BATCH, T.LongType()), T.StructField("open", T.BooleanType())]
        rows = runner.read_written(spark, f"{self.folder}/{table}", T.StructType([*schema.fields, *keys]))
        return rows.where((~F.col("open") & (F.col(runner.BATCH) <= last)) | (F.col("open") & (F.col(runner.BATCH) == last))).select(*schema.names)
