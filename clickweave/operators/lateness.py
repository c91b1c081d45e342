"""Event-time watermarks in arrival order, and late-data handling.

The watermark in force when a click arrives is the largest event time seen
in earlier valid clicks, minus the allowed delay, minus 1 ms; it is global,
not per key.  A click's *window* decides its status:

* ``on_time``     no watermark yet, or ``wm < end - 1``: counted in the first result;
* ``late_update`` ``wm < end - 1 + lateness``: counted, and emits a correction;
* ``too_late``    otherwise: counted nowhere, sent to a side output.

The watermark is a running maximum over ``seq``, computed with the two-level
primitive (balanced seq buckets, a carried value per bucket), so no single
task sees every click.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.order import order_bounds
from clickweave.operators.running import running, running_count
from clickweave.operators.windows import floor_to, valid_clicks
from clickweave.session import shuffle_partitions

ON_TIME, LATE_UPDATE, TOO_LATE = "on_time", "late_update", "too_late"


def with_prior_max(
    df: DataFrame, out: str = "prior_max", buckets: int | None = None, bounds: list | None = None
) -> DataFrame:
    """Add the largest ts_ms among rows with a smaller seq (null for the first)."""
    return running(df, F.col("ts_ms"), out, ["seq"], [], "max", False, buckets, bounds)


def with_watermark(
    df: DataFrame, delay_ms: int = 2_000, buckets: int | None = None, bounds: list | None = None
) -> DataFrame:
    """Add ``watermark_ms`` = prior max ts_ms - delay_ms - 1 (null for the first click)."""
    out = with_prior_max(df, "_prior", buckets, bounds)
    return out.withColumn("watermark_ms", F.col("_prior") - F.lit(delay_ms + 1)).drop("_prior")


def lateness_audit(df: DataFrame, delay_ms: int = 2_000, buckets: int | None = None) -> DataFrame:
    """Per valid click: seq, user_name, ts_ms, watermark_ms, behind, lag_ms."""
    v = valid_clicks(df).select("seq", "user_name", "ts_ms")
    wm = with_watermark(v, delay_ms, buckets)
    return wm.select(
        "seq",
        "user_name",
        "ts_ms",
        "watermark_ms",
        F.coalesce(F.col("ts_ms") <= F.col("watermark_ms"), F.lit(False)).alias("behind"),
        (F.col("watermark_ms") - F.col("ts_ms")).alias("lag_ms"),
    )


def status_of(wm: str, window_end: str, lateness_ms: int):
    end1 = F.col(window_end) - F.lit(1)
    return (
        F.when(F.col(wm).isNull() | (F.col(wm) < end1), F.lit(ON_TIME))
        .when(F.col(wm) < end1 + F.lit(lateness_ms), F.lit(LATE_UPDATE))
        .otherwise(F.lit(TOO_LATE))
    )


def classify(
    df: DataFrame,
    size: int = 10_000,
    delay_ms: int = 2_000,
    lateness_ms: int = 60_000,
    buckets: int | None = None,
    bounds: list | None = None,
) -> DataFrame:
    """Valid clicks with window_start, window_end, watermark_ms and status."""
    v = valid_clicks(df)
    wm = with_watermark(v, delay_ms, buckets, bounds)
    return (
        wm.withColumn("window_start", floor_to("ts_ms", size))
        .withColumn("window_end", F.col("window_start") + F.lit(size))
        .withColumn("status", status_of("watermark_ms", "window_end", lateness_ms))
    )


def late_url_views_from_status(
    classified: DataFrame, buckets: int | None = None, bounds: list | None = None
) -> DataFrame:
    """First counts and corrections from classified clicks.

    One row per (url, window) with on-time clicks (``is_update`` false), and
    one per tolerated late click with the window's cumulative count
    (``is_update`` true).  Too-late clicks count nowhere.
    """
    keys = ["url", "window_start", "window_end"]
    first = (
        classified.filter(F.col("status") == ON_TIME)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    late = classified.filter(F.col("status") == LATE_UPDATE).select(*keys, "seq")
    late = running_count(late, "_late_n", ["seq"], keys, buckets, bounds)
    on = first.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("cnt").alias("_on"))
    cond = [late[k] == on[f"_{k}"] for k in keys]
    updates = late.join(on, cond, "left").select(
        *keys, (F.coalesce(F.col("_on"), F.lit(0)) + F.col("_late_n")).cast("bigint").alias("cnt")
    )
    return first.withColumn("is_update", F.lit(False)).unionByName(updates.withColumn("is_update", F.lit(True)))


def late_url_views(
    df: DataFrame, size: int = 10_000, delay_ms: int = 2_000, lateness_ms: int = 60_000, buckets: int | None = None
) -> DataFrame:
    """URL views per window with allowed lateness: url, window_start, window_end, cnt, is_update."""
    bounds = order_bounds(valid_clicks(df), "seq", buckets if buckets is not None else shuffle_partitions(df.sparkSession))
    out = late_url_views_from_status(classify(df, size, delay_ms, lateness_ms, buckets, bounds), buckets, bounds)
    return out.select("url", "window_start", "window_end", "cnt", "is_update")


def too_late_clicks(
    df: DataFrame, size: int = 10_000, delay_ms: int = 2_000, lateness_ms: int = 60_000, buckets: int | None = None
) -> DataFrame:
    """The side output: valid clicks whose window had expired on arrival."""
    c = classify(df, size, delay_ms, lateness_ms, buckets)
    return c.filter(F.col("status") == TOO_LATE).select("seq", "user_name", "url", "ts_ms")


def lateness_summary(
    df: DataFrame, size: int = 10_000, delay_ms: int = 2_000, lateness_ms: int = 60_000, buckets: int | None = None
) -> DataFrame:
    """Per window: on_time, late_update and too_late click counts."""
    c = classify(df, size, delay_ms, lateness_ms, buckets)

    def n(status: str):
        return F.count(F.when(F.col("status") == status, F.lit(1))).alias(status)

    return c.groupBy("window_start", "window_end").agg(n(ON_TIME), n(LATE_UPDATE), n(TOO_LATE))
