"""Event-time windows whose watermark advances after every click.

Each click is judged against the watermark in force when it arrived: the
largest event time of the clicks before it (in ``seq`` order, across all
batches so far) minus the delay, minus 1 ms.  A click is kept in each of its
windows whose ``end - 1`` is above that watermark, and a window is emitted
once, when the watermark passes its end.  Because the watermark moves per
click, not per micro-batch, the result is the same however the stream is cut
into batches.

Per micro-batch (in ``foreachBatch``):

1. the carried maximum event time is read from the previous batch's state;
2. the running maximum inside the batch comes from the two-level primitive
   (``clickweave.operators.running``), so no task sees the whole batch;
3. kept clicks are counted per (window, key) and merged with the open
   windows carried over;
4. windows the new watermark has passed are finished and written to the
   batch's output; the others become the next state.

State is the open windows (one row per window and key) and one number.
Batches must arrive in ``seq`` order, as a log or a single topic partition
delivers them; another arrival order can be named with ``order``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickweave.functions.order import order_bounds_and_max
from clickweave.operators.lateness import with_prior_max
from clickweave.operators.running import running
from clickweave.operators.windows import valid_clicks, window_starts
from clickweave.session import shuffle_partitions
from clickweave.streaming import runner, state

MAX_SCHEMA = T.StructType([T.StructField("max_ts", T.LongType())])


def carried_max(spark: SparkSession, root: str, batch_id: int):
    """Largest event time seen before batch ``batch_id`` (None at the start)."""
    if batch_id == 0:
        return None
    row = state.read_state(spark, root, "max", batch_id - 1, MAX_SCHEMA).first()
    return None if row is None else row["max_ts"]


def judged_clicks(
    batch: DataFrame,
    prev_max,
    delay_ms: int,
    buckets: int | None = None,
    bounds: list | None = None,
    order: Sequence[str] = ("seq",),
) -> DataFrame:
    """Valid clicks of one batch with ``watermark_ms``: the watermark each arrived under.

    ``order`` is the arrival order (its first column decides the buckets).
    """
    v = valid_clicks(batch)
    if tuple(order) == ("seq",):
        v = with_prior_max(v, "_prior", buckets, bounds)
    else:
        v = running(v, F.col("ts_ms"), "_prior", list(order), [], "max", False, buckets, bounds)
    prior = F.col("_prior") if prev_max is None else F.greatest(F.col("_prior"), F.lit(prev_max))
    return v.withColumn("watermark_ms", prior - F.lit(delay_ms + 1)).drop("_prior")


class ExactWindowJob:
    """Counts per (window, keys) under a per-click watermark, finished by ``finish``.

    ``finish`` maps closed state rows ``window_start, keys..., n`` to output
    rows; ``output_schema`` is the schema of what it returns.
    """

    def __init__(
        self,
        keys: Sequence[str],
        size: int,
        slide: int | None,
        finish: Callable[[DataFrame], DataFrame],
        output_schema: T.StructType,
        out_path: str,
        state_root: str,
        delay_ms: int = 0,
        buckets: int | None = None,
        order: Sequence[str] = ("seq",),
    ):
        self.order = list(order)
        self.keys = list(keys)
        self.size = size
        self.slide = slide or size
        self.finish = finish
        self.output_schema = output_schema
        self.out_path = out_path
        self.root = state_root
        self.delay_ms = delay_ms
        self.buckets = buckets

    def _window_schema(self, batch: DataFrame) -> T.StructType:
        fields = [T.StructField("window_start", T.LongType())]
        fields += [T.StructField(k, batch.schema[k].dataType) for k in self.keys]
        return T.StructType(fields + [T.StructField("n", T.LongType()), T.StructField("closed", T.BooleanType())])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev_max = carried_max(spark, self.root, batch_id)
        wschema = self._window_schema(batch)
        open_windows = state.read_state(spark, self.root, "windows", batch_id - 1, wschema).filter(~F.col("closed"))

        clicks = batch.select(*self.order, *[c for c in ("user_name", "url", "ts_ms") if c not in self.order])
        n = self.buckets if self.buckets is not None else shuffle_partitions(spark)
        bounds, batch_max = order_bounds_and_max(valid_clicks(clicks), self.order[0], n, "ts_ms")
        judged = judged_clicks(clicks, prev_max, self.delay_ms, self.buckets, bounds, self.order)
        exploded = judged.withColumn("window_start", F.explode(window_starts("ts_ms", self.size, self.slide)))
        end1 = F.col("window_start") + F.lit(self.size - 1)
        kept = exploded.filter(F.col("watermark_ms").isNull() | (F.col("watermark_ms") < end1))
        counts = kept.groupBy("window_start", *self.keys).agg(F.count(F.lit(1)).alias("n"))
        merged = (
            open_windows.drop("closed")
            .unionByName(counts)
            .groupBy("window_start", *self.keys)
            .agg(F.sum("n").cast("bigint").alias("n"))
        )

        known = [v for v in (prev_max, batch_max) if v is not None]
        new_max = max(known) if known else None
        closed = F.lit(False) if new_max is None else end1 <= F.lit(new_max - self.delay_ms - 1)

        # One write of the merged windows; output and next state are read from it.
        state.write_state(merged.withColumn("closed", closed), self.root, "windows", batch_id)
        written = state.read_state(spark, self.root, "windows", batch_id, wschema)
        runner.write_batch(self.finish(written.filter(F.col("closed")).drop("closed")), self.out_path, batch_id)
        state.write_state(spark.createDataFrame([(new_max,)], MAX_SCHEMA), self.root, "max", batch_id)

    def flush(self, spark: SparkSession, schema: T.StructType) -> None:
        """End of input: finish every window still open.  ``schema`` is the input's."""
        last = state.last_version(spark, self.root, "max")
        if last < 0:
            return
        fields = [T.StructField("window_start", T.LongType())] + [schema[k] for k in self.keys]
        wschema = T.StructType(fields + [T.StructField("n", T.LongType()), T.StructField("closed", T.BooleanType())])
        still_open = state.read_state(spark, self.root, "windows", last, wschema).filter(~F.col("closed"))
        self.finish(still_open.drop("closed")).write.mode("overwrite").parquet(f"{self.out_path}_flush")

    def result(self, spark: SparkSession) -> DataFrame:
        """Everything emitted: all batches plus the end-of-input flush."""
        emitted = runner.read_batches(spark, self.out_path, self.output_schema).drop(runner.BATCH)
        return emitted.unionByName(runner.read_written(spark, f"{self.out_path}_flush", self.output_schema))
