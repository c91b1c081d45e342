"""Per-click values in arrival order (``seq``): running maxima and counts,
the running leader, and count windows.

Every one of them runs on the two-level running primitive in
``clickweave.operators.running``: no window spans all rows or all of a hot
user's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.order import order_bounds
from clickweave.operators.running import running, running_count, running_many
from clickweave.operators.windows import valid_clicks
from clickweave.session import shuffle_partitions


def seq_bounds(df: DataFrame, buckets: int | None = None) -> list:
    """Cut points along seq of the valid clicks, for passes that share them."""
    n = buckets if buckets is not None else shuffle_partitions(df.sparkSession)
    return order_bounds(valid_clicks(df), "seq", n)


def running_user_click_count(df: DataFrame, buckets: int | None = None, bounds: list | None = None) -> DataFrame:
    """After each valid click, its user's clicks so far: seq, user_name, cnt."""
    v = valid_clicks(df).select("seq", "user_name")
    return running_count(v, "cnt", ["seq"], ["user_name"], buckets, bounds).select("seq", "user_name", "cnt")


def running_max_timestamp(df: DataFrame, buckets: int | None = None) -> DataFrame:
    """After each valid click, the user's highest ts_ms so far, with the URL of
    the user's first click: seq, user_name, url, max_ts_ms."""
    v = valid_clicks(df).select("seq", "user_name", "url", "ts_ms")
    specs = [
        (F.col("ts_ms"), "max_ts_ms", "max"),
        (F.struct((-F.col("seq")).alias("k"), F.col("url").alias("url")), "_first", "max"),
    ]
    first = running_many(v, specs, ["seq"], ["user_name"], True, buckets)
    return first.select("seq", "user_name", F.col("_first.url").alias("url"), "max_ts_ms")


def running_max_by_timestamp(df: DataFrame, buckets: int | None = None) -> DataFrame:
    """After each valid click, the user's click with the highest ts_ms so far
    (the earlier arrival wins a tie): seq, user_name, best_seq, url, ts_ms."""
    v = valid_clicks(df).select("seq", "user_name", "url", "ts_ms")
    best = F.struct(
        F.col("ts_ms").alias("ts_ms"),
        (-F.col("seq")).alias("neg_seq"),
        F.col("seq").alias("seq"),
        F.col("url").alias("url"),
    )
    out = running(v, best, "_best", ["seq"], ["user_name"], "max", True, buckets)
    return out.select(
        "seq",
        "user_name",
        F.col("_best.seq").alias("best_seq"),
        F.col("_best.url").alias("url"),
        F.col("_best.ts_ms").alias("ts_ms"),
    )


def most_active_user(df: DataFrame, buckets: int | None = None) -> DataFrame:
    """After each valid click, the user with the most clicks so far; on a tie the
    user who reached that count latest: seq, leader_user, leader_cnt.

    Per-user running counts first, then a global running max of
    ``(count, seq, user)`` in seq order.
    """
    bounds = seq_bounds(df, buckets)
    counts = running_user_click_count(df, buckets, bounds)
    lead = F.struct(F.col("cnt").alias("cnt"), F.col("seq").alias("seq"), F.col("user_name").alias("user"))
    out = running(counts, lead, "_lead", ["seq"], [], "max", True, buckets, bounds)
    return out.select("seq", F.col("_lead.user").alias("leader_user"), F.col("_lead.cnt").alias("leader_cnt"))


def count_window_tumbling(df: DataFrame, size: int = 10, buckets: int | None = None) -> DataFrame:
    """One row per complete group of ``size`` clicks of a user, in seq order:
    user_name, window_no, first_seq, last_seq, clicks.  An incomplete last
    group is never reported."""
    numbered = running_user_click_count(df, buckets)
    groups = numbered.groupBy("user_name", ((F.col("cnt") - 1).cast("bigint") / size).cast("bigint").alias("_g")).agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("clicks")
    )
    return groups.filter(F.col("clicks") == size).select(
        "user_name", (F.col("_g") + 1).alias("window_no"), "first_seq", "last_seq", "clicks"
    )


def count_window_sliding(df: DataFrame, size: int = 10, slide: int = 2, buckets: int | None = None) -> DataFrame:
    """On every ``slide``-th click of a user, a result over its last ``size``
    clicks (fewer at the start): user_name, end_no, clicks, first_seq, last_seq.

    The first click of each window is found by an equi-join on
    (user, click number), which spreads a hot user over all tasks.
    """
    numbered = running_user_click_count(df, buckets)
    ends = numbered.filter(F.pmod(F.col("cnt"), F.lit(slide)) == 0).select(
        "user_name",
        F.col("cnt").alias("end_no"),
        F.col("seq").alias("last_seq"),
        F.greatest(F.col("cnt") - F.lit(size - 1), F.lit(1)).alias("_start_no"),
    )
    starts = numbered.select(
        F.col("user_name").alias("_u"), F.col("cnt").alias("_start_no2"), F.col("seq").alias("first_seq")
    )
    joined = ends.join(
        starts, (ends["user_name"] == starts["_u"]) & (ends["_start_no"] == starts["_start_no2"]), "inner"
    )
    return joined.select(
        "user_name",
        "end_no",
        F.least(F.col("end_no"), F.lit(size)).cast("bigint").alias("clicks"),
        "first_seq",
        "last_seq",
    )
