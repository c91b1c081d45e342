"""Late data in a stream: first counts, corrections and a side output.

URL views per window with a watermark delay and an allowed lateness, judged
per click against the watermark in force when it arrived (see
``clickweave.streaming.event_windows``).  For each (url, window):

* its on-time clicks are counted and the count is emitted once, when the
  watermark passes the window's end (``is_update`` false);
* every tolerated late click emits the new cumulative count at once
  (``is_update`` true);
* clicks later than the lateness go to the side output, unchanged;
* the window's state is dropped when the watermark passes ``end - 1 +
  lateness``.

Per micro-batch the judged clicks are written once under the checkpoint
folder and every output is derived from that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickweave.functions.order import order_bounds_and_max
from clickweave.operators.lateness import LATE_UPDATE, ON_TIME, TOO_LATE, status_of
from clickweave.operators.running import running_count
from clickweave.operators.windows import floor_to, valid_clicks
from clickweave.session import shuffle_partitions
from clickweave.streaming import runner, state
from clickweave.streaming.event_windows import MAX_SCHEMA, carried_max, judged_clicks

KEYS = ["url", "window_start", "window_end"]
WINDOW_STATE = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("window_start", T.LongType()),
        T.StructField("window_end", T.LongType()),
        T.StructField("on_n", T.LongType()),
        T.StructField("late_n", T.LongType()),
        T.StructField("first_done", T.BooleanType()),
        T.StructField("emit_first", T.BooleanType()),
        T.StructField("expired", T.BooleanType()),
    ]
)
VIEWS = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("window_start", T.LongType()),
        T.StructField("window_end", T.LongType()),
        T.StructField("cnt", T.LongType()),
        T.StructField("is_update", T.BooleanType()),
    ]
)
CLICKS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
    ]
)


class LateDataJob:
    def __init__(
        self,
        out_path: str,
        late_path: str,
        state_root: str,
        size: int = 10_000,
        delay_ms: int = 2_000,
        lateness_ms: int = 60_000,
        buckets: int | None = None,
    ):
        self.out_path = out_path
        self.late_path = late_path
        self.root = state_root
        self.size = size
        self.delay_ms = delay_ms
        self.lateness_ms = lateness_ms
        self.buckets = buckets

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev_max = carried_max(spark, self.root, batch_id)
        clicks = batch.select("seq", "user_name", "url", "ts_ms")
        n = self.buckets if self.buckets is not None else shuffle_partitions(spark)
        bounds, batch_max = order_bounds_and_max(valid_clicks(clicks), "seq", n, "ts_ms")
        judged = (
            judged_clicks(clicks, prev_max, self.delay_ms, self.buckets, bounds)
            .withColumn("window_start", floor_to("ts_ms", self.size))
            .withColumn("window_end", F.col("window_start") + F.lit(self.size))
            .withColumn("status", status_of("watermark_ms", "window_end", self.lateness_ms))
        )
        state.write_state(judged, self.root, "judged", batch_id)
        judged = spark.read.parquet(state.version_path(self.root, "judged", batch_id))

        known = [v for v in (prev_max, batch_max) if v is not None]
        new_max = max(known) if known else None

        prev = state.read_state(spark, self.root, "windows", batch_id - 1, WINDOW_STATE).filter(~F.col("expired"))
        prev = prev.select(*KEYS, "on_n", "late_n", (F.col("first_done") | F.col("emit_first")).alias("first_done"))
        status = F.col("status")
        fresh = judged.filter(status.isin(ON_TIME, LATE_UPDATE)).groupBy(*KEYS).agg(
            F.count(F.when(status == ON_TIME, 1)).alias("on_n"),
            F.count(F.when(status == LATE_UPDATE, 1)).alias("late_n"),
            F.lit(False).alias("first_done"),
        )
        merged = (
            prev.unionByName(fresh)
            .groupBy(*KEYS)
            .agg(
                F.sum("on_n").cast("bigint").alias("on_n"),
                F.sum("late_n").cast("bigint").alias("late_n"),
                F.max("first_done").alias("first_done"),
            )
        )
        wm_after = None if new_max is None else new_max - self.delay_ms - 1
        end1 = F.col("window_end") - F.lit(1)
        closed = F.lit(False) if wm_after is None else end1 <= F.lit(wm_after)
        expired = F.lit(False) if wm_after is None else end1 + F.lit(self.lateness_ms) <= F.lit(wm_after)
        merged = merged.withColumn("emit_first", closed & ~F.col("first_done") & (F.col("on_n") > 0)).withColumn(
            "expired", expired
        )
        state.write_state(merged, self.root, "windows", batch_id)
        windows = state.read_state(spark, self.root, "windows", batch_id, WINDOW_STATE)

        firsts = windows.filter(F.col("emit_first")).select(*KEYS, F.col("on_n").alias("cnt"), F.lit(False).alias("is_update"))
        late = running_count(
            judged.filter(status == LATE_UPDATE).select(*KEYS, "seq"), "_k", ["seq"], KEYS, self.buckets, bounds
        )
        base = prev.select(*[F.col(k).alias(f"_{k}") for k in KEYS], F.col("late_n").alias("_late_before"))
        on_total = windows.select(*[F.col(k).alias(f"__{k}") for k in KEYS], F.col("on_n").alias("_on"))
        updates = (
            late.join(base, [late[k] == base[f"_{k}"] for k in KEYS], "left")
            .join(on_total, [late[k] == on_total[f"__{k}"] for k in KEYS], "left")
            .select(
                *KEYS,
                (F.col("_on") + F.coalesce(F.col("_late_before"), F.lit(0)) + F.col("_k")).cast("bigint").alias("cnt"),
                F.lit(True).alias("is_update"),
            )
        )
        runner.write_batch(firsts.unionByName(updates), self.out_path, batch_id)
        runner.write_batch(
            judged.filter(status == TOO_LATE).select("seq", "user_name", "url", "ts_ms"), self.late_path, batch_id
        )
        state.write_state(spark.createDataFrame([(new_max,)], MAX_SCHEMA), self.root, "max", batch_id)

    def flush(self, spark: SparkSession) -> None:
        """End of input: emit the first count of every window not yet reported."""
        last = state.last_version(spark, self.root, "max")
        if last < 0:
            return
        w = state.read_state(spark, self.root, "windows", last, WINDOW_STATE)
        pending = w.filter(~F.col("expired") & ~F.col("first_done") & ~F.col("emit_first") & (F.col("on_n") > 0))
        pending.select(*KEYS, F.col("on_n").alias("cnt"), F.lit(False).alias("is_update")).write.mode(
            "overwrite"
        ).parquet(f"{self.out_path}_flush")

    def result(self, spark: SparkSession) -> DataFrame:
        emitted = runner.read_batches(spark, self.out_path, VIEWS).drop(runner.BATCH)
        return emitted.unionByName(runner.read_written(spark, f"{self.out_path}_flush", VIEWS))

    def side_output(self, spark: SparkSession) -> DataFrame:
        return runner.read_batches(spark, self.late_path, CLICKS).drop(runner.BATCH)
