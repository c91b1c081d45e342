"""Ways that users take through a site: ordered steps, which page follows which, and what is seen together.

All need a user's clicks in order, and a busy user must not end up in one task.  Clicks are cut along
their time into even buckets; what a bucket does to a user is small, and is put together afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.operators.ranking import top_n_per_group
from clickweave.operators.running import add_order_bucket
from clickweave.operators.sessions import with_session
from clickweave.operators.windows import floor_to, valid_clicks
from clickweave.session import row_partitions

ORDER = ["ts_ms", "seq"]


def funnel(df: DataFrame, pages: Sequence[str], size: int = 3_600_000, buckets: int | None = None) -> DataFrame:
    """Users per window who opened the ``pages``, which all differ, in this order; other clicks may lie between.

    One row per window with a valid click and step: ``window_start, window_end, step, page, users, rate``;
    ``rate`` is the share of the users of step 1, null if there are none.

    For each number of steps that a user may have done before a bucket, the bucket gives the number done
    behind it.  These small maps are then applied one after another.
    """
    steps = len(pages)
    clicks = valid_clicks(df).select("seq", "user_name", "url", "ts_ms", floor_to("ts_ms", size).alias("window_start"))
    page = F.coalesce(*(F.when(F.col("url") == p, F.lit(k)) for k, p in enumerate(pages)))
    on_page = add_order_bucket(clicks.withColumn("page", page).where(F.col("page").isNotNull()).drop("url"), "ts_ms", buckets)
    key = ["user_name", "window_start"]
    earlier = Window.partitionBy(*key, "_bucket").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1)
    hits = {}
    for done in range(steps):
        ready = F.lit(True)
        for step in range(done, steps):
            name = f"_{done}_{step}"
            on_page = on_page.withColumn(name, (F.col("page") == step) & ready)
            ready = F.coalesce(F.max(name).over(earlier), F.lit(False))
            hits.setdefault(done, []).append(F.max(name).cast("int"))
    behind = F.array(*(F.lit(done) + sum(hits[done]) for done in range(steps)), F.lit(steps))
    maps = on_page.groupBy(*key, "_bucket").agg(behind.alias("behind"))
    in_order = F.array_sort(F.collect_list(F.struct("_bucket", "behind")))  # one for each bucket at most
    reached = maps.groupBy(*key).agg(F.aggregate(in_order, F.lit(0), lambda done, b: F.get(b.behind, done)).alias("reached"))

    users = reached.groupBy("window_start").agg(*(F.count_if(F.col("reached") > k).alias(f"_{k}") for k in range(steps)))
    counts = clicks.select("window_start").distinct().join(users, "window_start", "left")
    rows = F.array(*(F.struct(F.lit(k + 1).alias("step"), F.lit(p).alias("page"), F.coalesce(f"_{k}", F.lit(0)).alias("users")) for k, p in enumerate(pages)))
    return counts.select("window_start", F.coalesce("_0", F.lit(0)).alias("first"), F.explode(rows).alias("x")).select(
        "window_start", (F.col("window_start") + size).alias("window_end"), "x.step", "x.page", "x.users", F.try_divide("x.users", "first").alias("rate"))


def page_transitions(df: DataFrame, gap_ms: int = 2_000, buckets: int | None = None) -> DataFrame:
    """How often each page was followed by each other one within a session.

    ``from_url, to_url, transitions, share``; ``share`` is that of all transitions from ``from_url``.
    Clicks with equal user, page and time count once.
    """
    key = ["user_name", "_bucket"]
    clicks = add_order_bucket(valid_clicks(df).select("seq", "user_name", "url", "ts_ms"), "ts_ms", buckets).repartition(row_partitions(df), *key)
    clicks = clicks.groupBy(*key, "url", "ts_ms").agg(F.min("seq").alias("seq"))
    order = Window.partitionBy(*key).orderBy(*ORDER)
    inside = clicks.select(F.lag("url").over(order).alias("from_url"), F.col("url").alias("to_url"), (F.col("ts_ms") - F.lag("ts_ms").over(order)).alias("pause"))

    # The click before a bucket's first one is the last of the user's bucket before.
    click = F.struct("ts_ms", "seq", "url")
    ends = clicks.groupBy(*key).agg(F.min(click).alias("first"), F.max(click).alias("last"))
    ends = ends.withColumn("before", F.lag("last").over(Window.partitionBy("user_name").orderBy("_bucket")))
    across = ends.select("before.url", "first.url", F.col("first.ts_ms") - F.col("before.ts_ms"))
    pairs = inside.union(across).where(F.col("pause") <= gap_ms).groupBy("from_url", "to_url").agg(F.count("*").alias("transitions"))
    return pairs.withColumn("share", F.col("transitions") / F.sum("transitions").over(Window.partitionBy("from_url")))


def viewed_together(df: DataFrame, n: int = 10, gap_ms: int = 2_000, prefix: str = "./prod?id=", buckets: int | None = None) -> DataFrame:
    """The ``n`` products most often seen in the same sessions as each product.

    ``product, rnk, other_product, sessions``.  The product is what follows ``prefix`` in a URL, up to the
    first ``&``.  Repeated views are removed before products are paired, and each pair is counted once and
    then turned round.
    """
    product = F.substring_index(F.substring("url", len(prefix) + 1, 1 << 30), "&", 1)
    session = ["user_name", "session_start"]
    views = with_session(df, gap_ms, buckets).where(F.col("url").startswith(prefix)).select(*session, product.alias("product")).distinct()
    pairs = views.join(views.withColumnRenamed("product", "other_product"), session).where("product < other_product")
    pairs = pairs.groupBy("product", "other_product").agg(F.count("*").alias("sessions"))
    turned = pairs.select(F.col("other_product").alias("product"), F.col("product").alias("other_product"), "sessions")
    best = top_n_per_group(pairs.union(turned), "product", "other_product", n, "sessions")
    return best.select("product", "rnk", "other_product", "sessions")
