"""Per-user follow-up timers, in event time and in processing time.

Each click asks for a follow-up for its user at a later instant; requests
for the same (user, instant) collapse into one timer.  The batch forms here
give the full history: one row per click and one per timer, with the click at
which an event-time timer fires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickweave.operators.lateness import with_prior_max
from clickweave.operators.running import running
from clickweave.operators.windows import valid_clicks


def click_maxima(v: DataFrame, prev_max=None, buckets: int | None = None, bounds: list | None = None) -> DataFrame:
    """Valid clicks with ``_prior`` (largest earlier ts_ms, counting ``prev_max``) and ``_max`` (including this click)."""
    m = with_prior_max(v, "_prior", buckets, bounds)
    if prev_max is not None:
        m = m.withColumn("_prior", F.greatest(F.col("_prior"), F.lit(prev_max)))
    return m.withColumn("_max", F.greatest(F.col("_prior"), F.col("ts_ms")))


def click_echoes(m: DataFrame, lag: int) -> DataFrame:
    return m.select(
        F.lit("click").alias("kind"),
        "user_name",
        F.col("ts_ms").alias("time_ms"),
        (F.col("_prior") - F.lit(lag)).alias("watermark_ms"),
        "seq",
    )


def new_requests(m: DataFrame, after_ms: int) -> DataFrame:
    """Timer requests of these clicks: user_name, time_ms, req_seq (first request), _req_max."""
    return m.groupBy("user_name", (F.col("ts_ms") + F.lit(after_ms)).alias("time_ms")).agg(
        F.min("seq").alias("req_seq"), F.min_by("_max", "seq").alias("_req_max")
    )


def fire_timers(m: DataFrame, requests: DataFrame, lag: int, buckets: int | None = None) -> DataFrame:
    """Where each requested timer fires among the clicks ``m``.

    ``requests`` has user_name, time_ms, req_seq and _req_max (the running
    maximum at the request).  A timer fires at the first click at or after
    its request whose watermark (running max - lag) reaches time_ms.  The
    running maximum only rises at *record* clicks, so the first click to
    reach a level is the first record at or above it: records and levels
    are merged in one order and each level takes the next record, a running
    minimum scanned from the end on the two-level primitive.  Returns timer
    rows: kind, user_name, time_ms, watermark_ms, seq (both null if the timer
    has not fired), plus the request's req_seq.
    """
    requests = requests.withColumn("_level", F.col("time_ms") + F.lit(lag))
    rec_type = T.StructType([T.StructField("seq", T.LongType()), T.StructField("max", T.LongType())])
    records = m.filter(F.col("_prior").isNull() | (F.col("ts_ms") > F.col("_prior"))).select(
        F.col("ts_ms").alias("_value"),
        F.lit(1).alias("_kind"),
        F.struct(F.col("seq").alias("seq"), F.col("ts_ms").alias("max")).alias("_rec"),
    )
    reached = F.coalesce(F.col("_req_max") >= F.col("_level"), F.lit(False))
    levels = (
        requests.filter(~reached)
        .select(F.col("_level").alias("_value"))
        .distinct()
        .select("_value", F.lit(0).alias("_kind"), F.lit(None).cast(rec_type).alias("_rec"))
    )
    merged = records.unionByName(levels).select("*", (-F.col("_value")).alias("_o1"), (-F.col("_kind")).alias("_o2"))
    nxt = running(merged, F.col("_rec"), "_next", ["_o1", "_o2"], [], "min", True, buckets)
    found = nxt.filter(F.col("_kind") == 0).select(F.col("_value").alias("_lv"), F.col("_next").alias("_next"))
    timers = requests.join(found, requests["_level"] == found["_lv"], "left")
    return timers.select(
        F.lit("timer").alias("kind"),
        "user_name",
        "time_ms",
        (F.when(reached, F.col("_req_max")).otherwise(F.col("_next.max")) - F.lit(lag)).alias("watermark_ms"),
        F.when(reached, F.col("req_seq")).otherwise(F.col("_next.seq")).alias("seq"),
        "req_seq",
    )


def event_time_followups(
    df: DataFrame, delay_ms: int = 2_000, after_ms: int = 10_000, buckets: int | None = None
) -> DataFrame:
    """Click rows and event-time timer rows: kind, user_name, time_ms, watermark_ms, seq.

    The watermark after click s is the largest ts_ms up to s minus
    ``delay_ms + 1``.  A timer for (user, t) fires at the first click at or
    after its first request whose watermark reaches t; both columns are null
    if the input ends first.  See ``fire_timers``.
    """
    lag = delay_ms + 1
    m = click_maxima(valid_clicks(df).select("seq", "user_name", "ts_ms"), None, buckets)
    timers = fire_timers(m, new_requests(m, after_ms), lag, buckets).drop("req_seq")
    return click_echoes(m, lag).unionByName(timers)


def processing_time_followups(df: DataFrame, after_ms: int = 10_000) -> DataFrame:
    """Click rows at their arrival time and one timer per (user, arrival + after_ms).

    Processing time is ``ingest_ts`` truncated to whole milliseconds; rows
    with a null user are skipped.  Columns: kind, user_name, time_ms, seq.
    """
    c = df.filter(F.col("user_name").isNotNull()).select(
        "user_name", F.unix_millis("ingest_ts").alias("time_ms"), "seq"
    )
    clicks = c.select(F.lit("click").alias("kind"), "user_name", "time_ms", "seq")
    timers = (
        c.select("user_name", (F.col("time_ms") + F.lit(after_ms)).alias("time_ms"))
        .distinct()
        .select(F.lit("timer").alias("kind"), "user_name", "time_ms", F.lit(None).cast("bigint").alias("seq"))
    )
    return clicks.unionByName(timers)
