"""Per-user follow-ups by recorded arrival times, over a click stream.

Pending timers are per-user state: a table of (user, time) versioned by batch id.  The clock is the
arrival time (``ingest_ts``) of the newest click seen; timers due by then fire, and all others fire
when the input ends.  ``clickweave.streaming.followups`` has the jobs that follow event time and the
running clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickweave.session import row_partitions
from clickweave.streaming import runner, state
from clickweave.streaming.event_windows import MAX_SCHEMA, carried_max

CLOCK_ROWS = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("time_ms", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]
)
CLOCK_PENDING = T.StructType([T.StructField("user_name", T.StringType()), T.StructField("time_ms", T.LongType())])
CLOCK_TIMERS = T.StructType(
    [
        T.StructField("user_name", T.StringType()),
        T.StructField("time_ms", T.LongType()),
        T.StructField("_due", T.BooleanType()),
    ]
)


def _once(timers: DataFrame) -> DataFrame:
    """Each timer once.  Few repeat, so they are dealt out before a task collects them, not after."""
    return timers.repartition(row_partitions(timers), "user_name", "time_ms").distinct()


class ProcessingTimeTimerJob:
    def __init__(self, out_path: str, state_root: str, after_ms: int = 10_000):
        self.out_path = out_path
        self.root = state_root
        self.after_ms = after_ms

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        c = batch.filter(F.col("user_name").isNotNull()).select(
            "user_name", F.unix_millis("ingest_ts").alias("time_ms"), "seq"
        )
        prev_clock = carried_max(spark, self.root, batch_id)
        batch_clock = c.agg(F.max("time_ms").alias("m")).first()["m"]
        clock = max(x for x in (prev_clock, batch_clock) if x is not None) if (prev_clock, batch_clock) != (None, None) else None
        carried = state.read_state(spark, self.root, "pending", batch_id - 1, CLOCK_PENDING)
        timers = carried.unionByName(
            c.select("user_name", (F.col("time_ms") + F.lit(self.after_ms)).alias("time_ms"))
        )
        timers = _once(timers)
        due = F.lit(False) if clock is None else F.col("time_ms") <= F.lit(clock)
        state.write_state(timers.withColumn("_due", due), self.root, "timers", batch_id)
        timers = state.read_state(spark, self.root, "timers", batch_id, CLOCK_TIMERS)
        fired = timers.filter(F.col("_due")).select(
            F.lit("timer").alias("kind"), "user_name", "time_ms", F.lit(None).cast("bigint").alias("seq")
        )
        echoes = c.select(F.lit("click").alias("kind"), "user_name", "time_ms", "seq")
        runner.write_batch(echoes.unionByName(fired), self.out_path, batch_id)
        state.write_state(timers.filter(~F.col("_due")).drop("_due"), self.root, "pending", batch_id)
        state.write_state(spark.createDataFrame([(clock,)], MAX_SCHEMA), self.root, "max", batch_id)

    def flush(self, spark: SparkSession) -> None:
        """End of input: every pending timer fires."""
        last = state.last_version(spark, self.root, "max")
        pending = state.read_state(spark, self.root, "pending", last, CLOCK_PENDING)
        pending.select(
            F.lit("timer").alias("kind"), "user_name", "time_ms", F.lit(None).cast("bigint").alias("seq")
        ).write.mode("overwrite").parquet(f"{self.out_path}_flush")

    def result(self, spark: SparkSession) -> DataFrame:
        rows = runner.read_batches(spark, self.out_path, CLOCK_ROWS).drop(runner.BATCH)
        rows = rows.unionByName(runner.read_written(spark, f"{self.out_path}_flush", CLOCK_ROWS))
        return rows.filter(F.col("kind") == "click").unionByName(_once(rows.filter(F.col("kind") == "timer")))
