"""Follow-ups of clicks on a running stream: by event time, and by the clock.

By event time, a click asks for a timer of its user some time after it.  The timer fires at the first
click of any user whose watermark reaches it.  Where that is depends only on the timer's time, unless
the watermark was there already when it was asked for; then it fires at that click.

By the clock, a Spark stateful processor keeps the timers of each user.  They fire also when no click
comes any more, and after a restart if they fell due while the job was down.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from clickweave.operators.timers import click_echoes, click_maxima, fire_timers
from clickweave.session import settings
from clickweave.streaming import runner
from clickweave.streaming.exact import ExactJob, Position

CLICKS = T.StructType([T.StructField("user_name", T.StringType()), *(T.StructField(x, T.LongType()) for x in ("seq", "ts_ms", "_prior", "_max"))])
TIMERS = T.StructType([T.StructField("user_name", T.StringType()), *(T.StructField(x, T.LongType()) for x in ("time_ms", "watermark_ms", "seq"))])


class EventTimeFollowups(ExactJob):
    """Echoes each click and fires a timer per user and time.

    A request equal to a pending timer merges with it.  After the timer has fired, an equal request
    makes a new one.
    """

    def __init__(self, folder: str, delay_ms: int = 2_000, after_ms: int = 10_000, buckets: int | None = None):
        super().__init__(folder, delay_ms, buckets)
        self.after_ms = after_ms

    def handle(self, clicks: DataFrame, bounds: list, before: Position, after: Position, batch_id: int) -> None:
        spark = clicks.sparkSession
        seen = click_maxima(clicks, before.max_ts, self.buckets, bounds)
        self.write("clicks", seen.select(*CLICKS.names).withColumn("open", F.lit(False)), batch_id)
        seen = runner.read_written(spark, f"{self.folder}/clicks/{runner.BATCH}={batch_id}/open=false", CLICKS)

        asked = seen.where(~self._reached()).select("user_name", (F.col("ts_ms") + self.after_ms).alias("time_ms"))
        none = F.lit(None).cast("bigint")
        pending = self.left_open(spark, "timers", batch_id - 1, TIMERS).select("user_name", "time_ms").union(asked).distinct()
        fired = fire_timers(seen, pending.withColumn("req_seq", none).withColumn("_req_max", none), self.lag, self.buckets)
        self.write("timers", fired.select(*TIMERS.names, F.col("seq").isNull().alias("open")), batch_id)

    def _reached(self):
        """Whether the watermark after a click is at its timer's time already."""
        return F.col("_max") - self.lag >= F.col("ts_ms") + self.after_ms

    def result(self, spark: SparkSession) -> DataFrame:
        """Rows ``kind, user_name, time_ms, watermark_ms, seq``: each click, and each firing.

        Timers still pending fire at the end of the input, with null watermark and ``seq``.
        """
        clicks = self.rows(spark, "clicks", CLICKS)
        at_once = clicks.where(self._reached()).select("user_name", (F.col("ts_ms") + self.after_ms).alias("time_ms"), (F.col("_max") - self.lag).alias("watermark_ms"), "seq")
        timers = self.rows(spark, "timers", TIMERS).union(at_once).withColumn("kind", F.lit("timer"))
        return click_echoes(clicks, self.lag).unionByName(timers)


def earliest_per_timer(rows: DataFrame) -> DataFrame:
    """Click rows as they are; per timer (user, time) the earliest firing, else the unfired row."""
    clicks = rows.filter(F.col("kind") == "click")
    first = F.min(F.struct(F.col("seq").isNull().alias("_open"), F.col("seq").alias("seq"), F.col("watermark_ms").alias("wm")))
    timers = rows.filter(F.col("kind") == "timer").groupBy("kind", "user_name", "time_ms").agg(first.alias("_f"))
    return clicks.unionByName(
        timers.select("kind", "user_name", "time_ms", F.col("_f.wm").alias("watermark_ms"), F.col("_f.seq").alias("seq"))
    )


HANDLED = T.StructType([T.StructField("user_name", T.StringType()), *(T.StructField(x, T.LongType()) for x in ("share", "seq", "click_ms", "due_ms", "fired_ms"))])


#: Streams started with these keep their state in RocksDB, which timers need.
ROCKSDB = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}
#: Users that a task remembers while it looks for different ones.
REMEMBERED = 100_000


class ClockFollowups(StatefulProcessor):
    """Keeps one timer for a user's clicks of one instant, and reports when it fires."""

    def init(self, handle) -> None:
        self.timers = handle

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        for due_ms in {row["due_ms"] for row in rows}:
            self.timers.registerTimer(due_ms)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        yield Row(user_name=key[0], due_ms=expiredTimerInfo.getExpiryTimeInMs(), fired_ms=timerValues.getCurrentProcessingTimeInMs())

    def close(self) -> None:
        pass


def _different(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different rows of a task; some may come again if there are very many."""
    seen: set[tuple] = set()
    for batch in batches:
        rows = pa.Table.from_batches([batch]).group_by(batch.schema.names).aggregate([])
        found = list(zip(*(rows.column(x).to_pylist() for x in batch.schema.names), strict=True))
        new = [x not in seen for x in found]
        if len(seen) > REMEMBERED:
            seen.clear()
        seen.update(found)
        yield from rows.filter(pa.array(new, pa.bool_())).select(batch.schema.names).to_batches()


def start_clock_followups(clicks: DataFrame, folder: str, after_ms: int = 10_000, shares: int = 16) -> StreamingQuery:
    """Start a job that follows up every click ``after_ms`` later by the clock.

    ``folder`` keeps its checkpoint and output; a job started again with the same folder goes on with the
    timers that are pending.  The clock is that of the micro-batch, the same in all tasks.  Clicks are
    written as they come; only the different users of a micro-batch go on to the timers.  Each firing is
    written once for each of ``shares``, over which the clicks of a busy user are dealt to meet it.
    """
    now = F.unix_millis(F.current_timestamp())
    share = F.pmod(F.xxhash64("seq"), F.lit(shares))
    none = F.lit(None).cast("bigint")
    handled = clicks.where(F.col("user_name").isNotNull()).select(
        "user_name", share.alias("share"), "seq", now.alias("click_ms"), (now + after_ms).alias("due_ms"), none.alias("fired_ms"))
    asked = handled.select("user_name", "due_ms").mapInArrow(_different, "user_name string, due_ms bigint")
    with settings(clicks.sparkSession, ROCKSDB):
        fired = asked.groupBy("user_name").transformWithState(ClockFollowups(), "user_name string, due_ms bigint, fired_ms bigint", "append", "processingTime")
        fired = fired.select("user_name", F.explode(F.sequence(*(F.lit(x).cast("bigint") for x in (0, shares - 1)))).alias("share"), none.alias("seq"), none.alias("click_ms"), "due_ms", "fired_ms")
        rows = handled.union(fired)
        return rows.writeStream.format("parquet").option("path", f"{folder}/out").option("checkpointLocation", f"{folder}/checkpoint").start()


def await_followups(spark: SparkSession, query: StreamingQuery, folder: str, pause_s: float = 1.0) -> None:
    """Wait until the input has been read and every timer has fired, then stop the job."""
    last_due = None
    while query.isActive:
        time.sleep(pause_s)
        progress = query.lastProgress
        if not progress or progress["numInputRows"] or query.status["isDataAvailable"]:
            last_due = None
            continue
        if last_due is None:
            last_due = runner.read_written(spark, f"{folder}/out", HANDLED).agg(F.max("due_ms")).first()[0] or 0
        # All clicks are looked through only when the last timer is due.
        if time.time() * 1000 > last_due and handled_clicks(spark, folder).where("fired_ms is null").isEmpty():
            query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def handled_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Each click with the times when it was handled, due and followed up (null while that is pending)."""
    rows, key = runner.read_written(spark, f"{folder}/out", HANDLED), ["user_name", "share", "due_ms"]
    fired = rows.where("seq is null").groupBy(*key).agg(F.min("fired_ms").alias("fired_ms"))
    return rows.where("seq is not null").drop("fired_ms").join(fired, key, "left").select("seq", "user_name", "click_ms", "due_ms", "fired_ms")
