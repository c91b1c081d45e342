"""Per-user sessions over a click stream, each final when the per-click watermark passes its end.

Whether a late click still joins a session depends on what arrived before it, so clicks are taken one by
one in the order of ``seq``.  Not all of a user's: clicks and open sessions are first cut into islands, with
pauses of more than the gap between them, which no session can cross.  A busy user is spread over tasks
by them.  Where clicks are dense, those that are sure to be in one session are first counted together.
Islands come from a small table of the time cells, one gap long, in which a user was active.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickweave.operators.timers import click_maxima
from clickweave.streaming.exact import ExactJob, Position

SESSIONS = T.StructType([T.StructField("user_name", T.StringType()), *(T.StructField(x, T.LongType()) for x in ("session_start", "session_end", "clicks"))])
#: Clicks or an open session: the first and last click time, and the watermark before the first click.
SPANS = ("user_name", "island", "seq", "first", "last", "clicks", "watermark_ms")


def merge_clicks(seen: DataFrame, gap_ms: int, lag: int) -> DataFrame:
    """Clicks as spans; a user's clicks in one short cell of time are one span if they came early enough.

    Early enough is before the watermark is at the cell.  Until then no session that one of them can
    join has closed, and no click that could join them is dropped, so it does not matter which comes
    first.  Later clicks stay spans of their own.
    """
    width = max(1, min(gap_ms, lag) // 4)
    begins = F.floor(F.col("ts_ms") / F.lit(width)) * width
    watermark = F.col("_prior") - lag
    alone = F.when(watermark >= begins - 1, F.col("seq"))
    return seen.groupBy("user_name", begins.alias("cell"), alone.alias("alone")).agg(
        F.min("seq").alias("seq"), F.min("ts_ms").alias("first"), F.max("ts_ms").alias("last"), F.count("*").alias("clicks"), F.min(watermark).alias("watermark_ms")
    ).drop("cell", "alone")


def with_islands(spans: DataFrame, gap_ms: int) -> DataFrame:
    """Add ``island``: spans of one user with different ones are more than ``gap_ms`` apart."""
    cell = F.floor(F.col("first") / F.lit(gap_ms))
    cells = spans.select("user_name", F.explode(F.sequence(cell, F.floor(F.col("last") / F.lit(gap_ms)))).alias("cell")).distinct()
    user = Window.partitionBy("user_name").orderBy("cell")
    begins = F.when(F.coalesce(F.col("cell") - F.lag("cell").over(user) > 1, F.lit(True)), F.col("cell"))
    islands = cells.withColumn("begins", begins).select("user_name", "cell", F.max("begins").over(user).alias("island"))
    return spans.withColumn("cell", cell).join(islands, ["user_name", "cell"]).drop("cell")


def _join_sessions(gap_ms: int):
    """Sessions from sorted spans; a task holds only the open sessions of one island."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = SESSIONS.names
        island, sessions = None, []
        for batch in batches:
            done = []
            for user, number, seq, first, last, clicks, watermark in zip(*(batch.column(x).to_pylist() for x in SPANS), strict=True):
                if (user, number) != island:
                    done += [(island[0], *s) for s in sessions]
                    island, sessions = (user, number), []
                if watermark is not None:
                    done += [(user, *s) for s in sessions if s[1] + gap_ms - 1 <= watermark]
                    sessions = [s for s in sessions if s[1] + gap_ms - 1 > watermark]
                near = [s for s in sessions if s[0] - gap_ms <= last and first <= s[1] + gap_ms] if seq is not None else []
                if near or watermark is None or watermark < last + gap_ms - 1:
                    sessions = [s for s in sessions if s not in near]
                    near.append((first, last, clicks))
                    sessions.append((min(s[0] for s in near), max(s[1] for s in near), sum(s[2] for s in near)))
            yield _batch(done, gap_ms, names)
        yield _batch([(island[0], *s) for s in sessions] if island else [], gap_ms, names)

    return run


def _batch(rows: list[tuple], gap_ms: int, names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 4
    ends = [x + gap_ms for x in columns[2]]
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), *(pa.array(x, pa.int64()) for x in (columns[1], ends, columns[3]))], names)


class SessionJob(ExactJob):
    """Counts clicks per session: ``user_name, session_start, session_end, clicks``.

    A session runs from its first click to its last plus the gap, and closes when the watermark reaches
    its last millisecond.  A click joins its user's open sessions that are at most a gap away, and merges
    them.  One that fits none begins a session, or is dropped if that would be closed at once.
    """

    def __init__(self, folder: str, gap_ms: int = 2_000, delay_ms: int = 2_000, buckets: int | None = None):
        super().__init__(folder, delay_ms, buckets)
        self.gap_ms = gap_ms

    def handle(self, clicks: DataFrame, bounds: list, before: Position, after: Position, batch_id: int) -> None:
        seen = click_maxima(clicks, before.max_ts, self.buckets, bounds)
        new = merge_clicks(seen, self.gap_ms, self.lag)
        none = F.lit(None).cast("bigint")
        carried = self.left_open(clicks.sparkSession, "sessions", batch_id - 1, SESSIONS).select(
            "user_name", none.alias("seq"), F.col("session_start").alias("first"), (F.col("session_end") - self.gap_ms).alias("last"), "clicks", none.alias("watermark_ms"))
        spans = with_islands(new.unionByName(carried), self.gap_ms).select(*SPANS)
        spans = spans.repartition("user_name", "island").sortWithinPartitions("user_name", "island", F.col("seq").asc_nulls_first())
        sessions = spans.mapInArrow(_join_sessions(self.gap_ms), SESSIONS)
        is_open = F.lit(True) if after.max_ts is None else F.col("session_end") - 1 > after.max_ts - self.lag
        self.write("sessions", sessions.withColumn("open", is_open), batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        """All sessions; those still open are closed as if the input had ended."""
        return self.rows(spark, "sessions", SESSIONS)
