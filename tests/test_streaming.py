"""Streams give the batch result whatever the batch boundaries, and survive restarts."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from clickweave.operators import arrival, ranking, windows
from clickweave.plans.streams import _bounds
from clickweave.streaming import aggregates
from clickweave.streaming.count_windows import CountWindowJob
from clickweave.streaming.event_windows import ExactWindowJob
from clickweave.streaming.runner import await_done, start_batches
from clickweave.sources.tables import read_clicks
from tests.helpers import rows_of

SCHEMA = "seq bigint, user_name string, url string, ts_ms bigint"


def split_by_seq(df, folder, parts, only=None):
    """Write ``df`` as ``parts`` files holding consecutive seq ranges, oldest first.

    ``only`` limits which part numbers (1-based) are written now.
    """
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy("seq")))
    for i in only or range(1, parts + 1):
        path = os.path.join(folder, f"part-{i:04d}")
        ordered.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (1_000_000 + i, 1_000_000 + i))


def stream_of(spark, folder):
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(os.path.join(folder, "*"))


def sample_clicks(spark, small_dir):
    return read_clicks(spark, small_dir)


def url_job(scratch):
    def finish(w):
        return _bounds(w, 10_000).select("url", F.col("n").alias("cnt"), "window_start", "window_end")

    schema = "url string, cnt bigint, window_start bigint, window_end bigint"
    return ExactWindowJob(["url"], 10_000, None, finish, _parse_datatype_string(schema), f"{scratch}/out", f"{scratch}/state")


def kept_in_windows(clicks, size, slide):
    """Batch form of the per-click watermark rule: (url, window_start) of every kept click."""
    from clickweave.operators.lateness import with_prior_max

    v = with_prior_max(windows.valid_clicks(clicks), "_p").withColumn("wm", F.col("_p") - 1)
    v = v.withColumn("window_start", F.explode(windows.window_starts("ts_ms", size, slide)))
    return v.filter(F.col("wm").isNull() | (F.col("wm") < F.col("window_start") + size - 1))


def expected_url_views(clicks):
    kept = kept_in_windows(clicks, 10_000, 10_000)
    return kept.groupBy("url", "window_start").agg(F.count(F.lit(1)).alias("cnt"))


def test_window_stream_independent_of_batches_and_restart(spark, small_dir, scratch):
    clicks = sample_clicks(spark, small_dir)
    src = os.path.join(scratch, "src")
    # The first run sees two files; the other three arrive while it is down.
    split_by_seq(clicks, src, 5, only=[1, 2])
    job = url_job(scratch)
    await_done(start_batches(stream_of(spark, src), job, f"{scratch}/ckpt"), 600)
    split_by_seq(clicks, src, 5, only=[3, 4, 5])
    job = url_job(scratch)
    await_done(start_batches(stream_of(spark, src), job, f"{scratch}/ckpt"), 600)
    job.flush(spark, clicks.schema)
    got = rows_of(job.result(spark), "url", "window_start", "cnt")
    assert got == rows_of(expected_url_views(clicks), "url", "window_start", "cnt")


def test_count_windows_stream_equals_batch(spark, small_dir, scratch):
    clicks = sample_clicks(spark, small_dir)
    src = os.path.join(scratch, "src")
    split_by_seq(clicks, src, 4)
    job = CountWindowJob(f"{scratch}/out", f"{scratch}/state", 10)
    await_done(start_batches(stream_of(spark, src), job, f"{scratch}/ckpt"), 600)
    assert rows_of(job.result(spark)) == rows_of(arrival.count_window_tumbling(clicks, 10))


def test_update_mode_totals_equal_batch(spark, small_dir, scratch):
    clicks = sample_clicks(spark, small_dir)
    src = os.path.join(scratch, "src")
    split_by_seq(clicks, src, 3)
    agg = aggregates.user_click_totals(stream_of(spark, src))
    await_done(aggregates.write_updates(agg, f"{scratch}/out", f"{scratch}/ckpt"), 600)
    got = aggregates.current_values(spark, f"{scratch}/out", aggregates.USER_COUNTS, ["user_name"])
    want = windows.valid_clicks(clicks).groupBy("user_name").agg(F.count(F.lit(1)).alias("cnt"))
    assert rows_of(got) == rows_of(want)


def test_top_urls_window_stream_matches_ranking(spark, small_dir, scratch):
    clicks = sample_clicks(spark, small_dir)
    src = os.path.join(scratch, "src")
    split_by_seq(clicks, src, 3)

    def finish(w):
        ranked = ranking.top_n_per_group(_bounds(w.withColumnRenamed("n", "cnt"), 10_000), "window_start", "url", 2)
        return ranked.select("window_start", "window_end", F.col("rnk").cast("int"), "url", "cnt")

    schema = _parse_datatype_string("window_start bigint, window_end bigint, rnk int, url string, cnt bigint")
    job = ExactWindowJob(["url"], 10_000, 5_000, finish, schema, f"{scratch}/out", f"{scratch}/state")
    await_done(start_batches(stream_of(spark, src), job, f"{scratch}/ckpt"), 600)
    job.flush(spark, clicks.schema)
    counts = kept_in_windows(clicks, 10_000, 5_000).groupBy("url", "window_start").agg(F.count(F.lit(1)).alias("cnt"))
    want = ranking.top_n_per_group(counts, "window_start", "url", 2)
    assert rows_of(job.result(spark), "window_start", "rnk", "url", "cnt") == rows_of(want, "window_start", "rnk", "url", "cnt")


def test_native_running_values_end_at_batch_values(spark, small_dir, scratch):
    clicks = sample_clicks(spark, small_dir)
    src = os.path.join(scratch, "src")
    split_by_seq(clicks, src, 3)
    agg = aggregates.user_max_timestamp(stream_of(spark, src))
    await_done(aggregates.write_updates(agg, f"{scratch}/out", f"{scratch}/ckpt"), 600)
    schema = _parse_datatype_string("user_name string, max_ts_ms bigint, url string")
    got = aggregates.current_values(spark, f"{scratch}/out", schema, ["user_name"])
    last = arrival.running_max_timestamp(clicks).withColumn(
        "_r", F.row_number().over(Window.partitionBy("user_name").orderBy(F.col("seq").desc()))
    ).filter("_r = 1")
    assert rows_of(got, "user_name", "max_ts_ms", "url") == rows_of(last, "user_name", "max_ts_ms", "url")

    by = aggregates.user_max_by_timestamp(clicks)
    last_by = arrival.running_max_by_timestamp(clicks).withColumn(
        "_r", F.row_number().over(Window.partitionBy("user_name").orderBy(F.col("seq").desc()))
    ).filter("_r = 1")
    assert rows_of(by, "user_name", "best_seq", "url", "ts_ms") == rows_of(last_by, "user_name", "best_seq", "url", "ts_ms")

    leader = aggregates.current_leader(aggregates.user_counts_with_last(clicks)).first()
    final = arrival.most_active_user(clicks).orderBy(F.col("seq").desc()).first()
    assert (leader["leader_user"], leader["leader_cnt"]) == (final["leader_user"], final["leader_cnt"])


def test_sliding_count_windows_stream_equals_batch(spark, small_dir, scratch):
    from clickweave.streaming.count_windows import SlidingCountWindowJob

    clicks = sample_clicks(spark, small_dir)
    src = os.path.join(scratch, "src")
    split_by_seq(clicks, src, 4)
    job = SlidingCountWindowJob(f"{scratch}/out", f"{scratch}/state", 10, 2)
    await_done(start_batches(stream_of(spark, src), job, f"{scratch}/ckpt"), 600)
    assert rows_of(job.result(spark)) == rows_of(arrival.count_window_sliding(clicks, 10, 2))


def test_sessions_are_merged_before_the_shuffle(spark, scratch, small_dir, capsys):
    """The task that gets a busy user reads sessions, not all of the user's clicks."""
    split_by_seq(sample_clicks(spark, small_dir), f"{scratch}/src", 1)
    query = aggregates.write_sessions(aggregates.user_sessions(stream_of(spark, f"{scratch}/src")), f"{scratch}/out", f"{scratch}/checkpoint")
    await_done(query)
    query.explain()
    below = capsys.readouterr().out.split("Exchange hashpartitioning(user_name")[1]
    assert "MergingSessions" in below
