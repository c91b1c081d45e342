"""Event-time window aggregates over clicks.

Windows are ``[start, start + size)`` with ``start`` a multiple of ``slide``
since the epoch (negative allowed); tumbling windows have ``slide == size``.
Times are epoch milliseconds (bigint) throughout, so no time zone is involved.

Sliding counts are computed over *panes*: clicks are first counted per key and
pane (the gcd of size and slide), map-side combined, and only then expanded to
the ``size / slide`` windows each pane belongs to.  Rows are multiplied after
they have been reduced, not before.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.clicks import is_valid_click
from clickweave.session import row_partitions

#: Length of a user's blocks of time, in windows.
BLOCK_WINDOWS = 100


def valid_clicks(df: DataFrame) -> DataFrame:
    """Clicks with non-null user_name, url and ts_ms."""
    return df.filter(is_valid_click())


def floor_to(ts: Column | str, step: int) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts - F.pmod(ts, F.lit(step))


def window_starts(ts: Column | str, size: int, slide: int) -> Column:
    """Array of the starts of every window holding ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    last = floor_to(ts, slide)
    low = ts - F.lit(size - 1)
    first = low + F.pmod(-low, F.lit(slide))
    return F.when(first <= last, F.sequence(first, last, F.lit(slide).cast("bigint"))).otherwise(
        F.array().cast("array<bigint>")
    )


def _with_window(df: DataFrame, ts: str, size: int, slide: int) -> DataFrame:
    if size == slide:
        return df.withColumn("window_start", floor_to(ts, size))
    return df.withColumn("window_start", F.explode(window_starts(ts, size, slide)))


def window_counts(
    df: DataFrame,
    keys: Sequence[str],
    size: int,
    slide: int | None = None,
    ts: str = "ts_ms",
    out: str = "cnt",
) -> DataFrame:
    """Rows per key and window: ``keys, window_start, window_end, out``.

    Empty windows give no row.  Counted in panes first, then expanded.
    """
    slide = slide or size
    keys = list(keys)
    pane = gcd(size, slide)
    panes = df.groupBy(*keys, floor_to(ts, pane).alias("_pane")).agg(F.count(F.lit(1)).alias("_n"))
    if pane == size == slide:
        counted = panes.withColumnRenamed("_pane", "window_start").withColumnRenamed("_n", out)
    else:
        counted = (
            _with_window(panes, "_pane", size, slide)
            .groupBy(*keys, "window_start")
            .agg(F.sum("_n").alias(out))
        )
    return counted.withColumn("window_end", F.col("window_start") + F.lit(size))


def window_distinct(
    df: DataFrame, column: str, size: int, slide: int | None = None, ts: str = "ts_ms", out: str = "uv"
) -> DataFrame:
    """Exact distinct values of ``column`` per window: ``window_start, window_end, out``.

    Deduplicated per (value, pane) and then per (window, value) before the
    final count, so a value seen many times costs one row per window.
    """
    slide = slide or size
    pane = gcd(size, slide)
    pairs = df.select(F.col(column), floor_to(ts, pane).alias("_pane")).distinct()
    pairs = _with_window(pairs, "_pane", size, slide).select("window_start", column).distinct()
    return (
        pairs.groupBy("window_start")
        .agg(F.count(F.lit(1)).alias(out))
        .withColumn("window_end", F.col("window_start") + F.lit(size))
    )


def user_clicks(df: DataFrame, size: int = 10_000, slide: int | None = None) -> DataFrame:
    """Valid clicks per user and window: user_name, window_start, window_end, cnt."""
    out = window_counts(valid_clicks(df), ["user_name"], size, slide)
    return out.select("user_name", "window_start", "window_end", "cnt")


def url_views(df: DataFrame, size: int = 10_000, slide: int | None = None) -> DataFrame:
    """Views per URL and window: url, cnt, window_start, window_end."""
    out = window_counts(valid_clicks(df), ["url"], size, slide)
    return out.select("url", "cnt", "window_start", "window_end")


def unique_visitors(df: DataFrame, size: int = 10_000, slide: int | None = None) -> DataFrame:
    """Exact distinct users per window: window_start, window_end, uv."""
    out = window_distinct(valid_clicks(df), "user_name", size, slide)
    return out.select("window_start", "window_end", "uv")


def unique_visitors_approx(df: DataFrame, size: int = 10_000, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct users per tumbling window: window_start, window_end, uv_approx.

    Keeps a fixed-size sketch per window instead of a set of users, so memory
    does not grow with the number of visitors.  ``rsd`` is the relative
    standard deviation of the estimate.
    """
    v = valid_clicks(df)
    return (
        v.groupBy(floor_to("ts_ms", size).alias("window_start"))
        .agg(F.greatest(F.approx_count_distinct("user_name", rsd), F.lit(1)).cast("bigint").alias("uv_approx"))
        .select("window_start", (F.col("window_start") + F.lit(size)).alias("window_end"), "uv_approx")
    )


def pv_per_uv(df: DataFrame, size: int = 10_000, slide: int = 2_000) -> DataFrame:
    """Site-wide page views per unique visitor per sliding window.

    ``pv_per_uv`` is the integer quotient as a double (7 and 3 give 2.0);
    ``pv_per_uv_exact`` is the true ratio.

    A user is new to the windows that begin after the user's last pane with
    clicks.  So panes are summed up over all users, by how long ago that was,
    before they are expanded to windows.  Users are cut into blocks of time;
    the panes at the end of a block are also seen by the next one.
    """
    pane = gcd(size, slide)
    block = BLOCK_WINDOWS * size
    clicks = valid_clicks(df).select("user_name", floor_to("ts_ms", pane).alias("_pane"))
    own = floor_to("_pane", block)
    blocks = F.when(own + F.lit(block - size) <= F.col("_pane"), F.array(own, own + F.lit(block))).otherwise(F.array(own))
    key = ["user_name", "_block"]
    clicks = clicks.select("*", F.explode(blocks).alias("_block")).repartition(row_partitions(df), *key)
    panes = clicks.groupBy(*key, "_pane").agg(F.count(F.lit(1)).alias("_n"))
    away = F.col("_pane") - F.lag("_pane").over(Window.partitionBy(*key).orderBy("_pane"))
    seen = panes.withColumn("_away", F.least(away, F.lit(size))).where("_pane >= _block")
    seen = seen.groupBy("_pane", "_away").agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_users"))
    new = F.col("window_start") > F.col("_pane") - F.col("_away")
    return (
        _with_window(seen, "_pane", size, slide)
        .groupBy("window_start", (F.col("window_start") + F.lit(size)).alias("window_end"))
        .agg(F.sum("_n").alias("pv"), F.sum(F.when(new, F.col("_users")).otherwise(0)).alias("uv"))
        .select(
            "window_start",
            "window_end",
            F.col("pv").cast("bigint").alias("pv"),
            F.col("uv").cast("bigint").alias("uv"),
            F.expr("pv div uv").cast("double").alias("pv_per_uv"),
            (F.col("pv") / F.col("uv")).cast("double").alias("pv_per_uv_exact"),
        )
    )


def user_mean_time(df: DataFrame, size: int = 10_000) -> DataFrame:
    """Mean event time per user and tumbling window, by integer division.

    ``mean_ms`` is the floor of sum / count, ``mean_text`` its UTC text.  Times are summed from the start
    of their window, so the sum is exact and stays far below the limits of a bigint.
    """
    from clickweave.functions.clicks import millis_text

    start = floor_to("ts_ms", size)
    means = valid_clicks(df).groupBy("user_name", start.alias("window_start")).agg(F.sum(F.col("ts_ms") - start).alias("_sum"), F.count(F.lit(1)).alias("_n"))
    means = means.select("user_name", "window_start", (F.col("window_start") + F.lit(size)).alias("window_end"), F.expr("window_start + _sum div _n").alias("mean_ms"))
    return means.withColumn("mean_text", millis_text("mean_ms"))


def traffic_summary(df: DataFrame, size: int = 10_000) -> DataFrame:
    """One row per tumbling window: pv, uv, distinct urls and the most viewed url.

    Computed from per-(window, url) and per-(window, user) partial results;
    the top URL is the smallest of ``(-cnt, url)``, so ties go to the
    smallest URL in binary order.
    """
    v = valid_clicks(df).withColumn("window_start", floor_to("ts_ms", size))
    per_url = v.groupBy("window_start", "url").agg(F.count(F.lit(1)).alias("cnt"))
    by_url = per_url.groupBy("window_start").agg(
        F.sum("cnt").cast("bigint").alias("pv"),
        F.count(F.lit(1)).alias("urls"),
        F.min(F.struct((-F.col("cnt")).alias("neg"), F.col("url").alias("url"))).alias("_top"),
    )
    by_user = v.select("window_start", "user_name").distinct().groupBy("window_start").agg(
        F.count(F.lit(1)).alias("uv")
    )
    return by_url.join(by_user, "window_start").select(
        "window_start",
        (F.col("window_start") + F.lit(size)).alias("window_end"),
        "pv",
        "uv",
        "urls",
        F.col("_top.url").alias("top_url"),
        (-F.col("_top.neg")).alias("top_url_cnt"),
    )
