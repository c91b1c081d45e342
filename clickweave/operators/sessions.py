"""Per-user event-time sessions and the profiles built on them.

A user's valid clicks are sorted by ts_ms; a new session starts where the
next ts_ms exceeds the previous by more than the gap, so clicks exactly one
gap apart share a session.  Arrival order plays no part.

Sessionising by ``Window.partitionBy(user)`` would give a hot user's clicks
to one task.  Instead clicks are bucketed along ts_ms, and sessions that go
on across buckets are put together from the ends of each bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.order import order_bounds
from clickweave.operators.running import add_order_bucket, running
from clickweave.operators.windows import valid_clicks
from clickweave.session import row_partitions, shuffle_partitions


ORDER = ["ts_ms", "seq"]


def _ts_bounds(v: DataFrame, buckets: int | None) -> list:
    return order_bounds(v, "ts_ms", buckets if buckets is not None else shuffle_partitions(v.sparkSession))


def with_session_flags(
    df: DataFrame, gap_ms: int = 2_000, buckets: int | None = None, bounds: list | None = None
) -> DataFrame:
    """Valid clicks with ``_start``: their ts_ms if they open a session, else null."""
    v = valid_clicks(df).select("seq", "user_name", "url", "ts_ms")
    bounds = _ts_bounds(v, buckets) if bounds is None else bounds
    prev = running(v, F.col("ts_ms"), "_prev", ORDER, ["user_name"], "max", False, buckets, bounds)
    return prev.withColumn(
        "_start", F.when(F.col("_prev").isNull() | (F.col("ts_ms") - F.col("_prev") > gap_ms), F.col("ts_ms"))
    ).drop("_prev")


def _cut_sessions(df: DataFrame, gap_ms: int, buckets: int | None) -> DataFrame:
    """Valid clicks with ``session_start``, ``_bucket`` and ``_cut``: whether their session has clicks in another bucket.

    All clicks are shuffled once, by user and bucket, and stay laid out that way.  Inside a bucket, runs of
    clicks without a longer pause are found on their own.  Which runs go on across buckets follows from
    the ends of each bucket's clicks, a small table.
    """
    v = valid_clicks(df).select("seq", "user_name", "url", "ts_ms")
    key = ["user_name", "_bucket"]
    clicks = add_order_bucket(v, "ts_ms", bounds=_ts_bounds(v, buckets)).repartition(row_partitions(df), *key)
    order = Window.partitionBy(*key).orderBy("ts_ms")
    pause = F.col("ts_ms") - F.lag("ts_ms").over(order)
    runs = clicks.withColumn("_begins", F.when(pause.isNull() | (pause > gap_ms), F.col("ts_ms"))).withColumn("_run", F.max("_begins").over(order)).drop("_begins")

    ends = runs.groupBy(*key).agg(F.min("ts_ms").alias("first"), F.max("ts_ms").alias("last"), F.max("_run").alias("last_run"))
    user = Window.partitionBy("user_name").orderBy("_bucket")
    follows = F.coalesce(F.col("first") - F.lag("last").over(user) <= gap_ms, F.lit(False))
    goes_on = F.coalesce(F.lead("first").over(user) - F.col("last") <= gap_ms, F.lit(False))
    ends = ends.withColumns({"follows": follows, "goes_on": goes_on})
    # Where the last run began, unless it fills its bucket and began in an earlier one.
    began = F.when((F.col("last_run") > F.col("first")) | ~F.col("follows"), F.col("last_run"))
    ends = ends.withColumn("began", began).withColumn("began", F.max("began").over(user.rowsBetween(Window.unboundedPreceding, -1)))

    continued = (F.col("_run") == F.col("first")) & F.col("follows")
    return runs.join(ends, key).select(
        "seq", "user_name", "url", "ts_ms", "_bucket",
        F.when(continued, F.col("began")).otherwise(F.col("_run")).alias("session_start"),
        (continued | ((F.col("_run") == F.col("last_run")) & F.col("goes_on"))).alias("_cut"))


def with_session(df: DataFrame, gap_ms: int = 2_000, buckets: int | None = None) -> DataFrame:
    """Valid clicks with ``session_start`` (the ts_ms of the session's first click)."""
    return _cut_sessions(df, gap_ms, buckets).drop("_bucket", "_cut")


def user_sessions(df: DataFrame, gap_ms: int = 2_000, buckets: int | None = None) -> DataFrame:
    """One row per session: user_name, session_start, session_end (last + gap), clicks."""
    s = with_session(df, gap_ms, buckets)
    return s.groupBy("user_name", "session_start").agg(
        (F.max("ts_ms") + F.lit(gap_ms)).alias("session_end"), F.count(F.lit(1)).alias("clicks")
    )


def session_summary(df: DataFrame, gap_ms: int = 2_000, buckets: int | None = None) -> DataFrame:
    """Per session: bounds, clicks, entry and exit page, distinct pages."""
    s = _cut_sessions(df, gap_ms, buckets)
    key = F.struct(F.col("ts_ms"), F.col("seq"), F.col("url"))
    summary = [
        (F.max("ts_ms") + F.lit(gap_ms)).alias("session_end"),
        F.count(F.lit(1)).alias("clicks"),
        F.min(key)["url"].alias("entry_url"),
        F.max(key)["url"].alias("exit_url"),
        F.countDistinct("url").alias("distinct_urls"),
    ]
    # Sessions inside one bucket are summed up where they lie; only the others are shuffled again.
    whole = s.where(~F.col("_cut")).groupBy("user_name", "_bucket", "session_start").agg(*summary).drop("_bucket")
    return whole.union(s.where("_cut").groupBy("user_name", "session_start").agg(*summary))


def user_activity_profile(df: DataFrame, gap_ms: int = 2_000, buckets: int | None = None) -> DataFrame:
    """Per user over all input: clicks, distinct_urls, first/last ts_ms, sessions, top_url."""
    s = with_session_flags(df, gap_ms, buckets)
    per_url = s.groupBy("user_name", "url").agg(F.count(F.lit(1)).alias("n"))
    urls = per_url.groupBy("user_name").agg(
        F.sum("n").alias("clicks"),
        F.count(F.lit(1)).alias("distinct_urls"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("url").alias("url")))["url"].alias("top_url"),
    )
    times = s.groupBy("user_name").agg(
        F.min("ts_ms").alias("first_ts_ms"),
        F.max("ts_ms").alias("last_ts_ms"),
        F.count("_start").alias("sessions"),
    )
    return urls.join(times, "user_name").select(
        "user_name",
        F.col("clicks").cast("bigint"),
        "distinct_urls",
        "first_ts_ms",
        "last_ts_ms",
        "sessions",
        "top_url",
    )
