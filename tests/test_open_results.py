"""Jobs whose result is not one fixed table: checked by their promises."""

import json
import os

import duckdb
from pyspark.sql import functions as F

from clickweave.plans import batch, streams


def test_approx_visitors_within_bound(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    approx = batch.unique_visitors_approx(spark, folder)
    exact = batch.unique_visitors_full_window(spark, folder)
    rows = approx.join(exact, ["window_start", "window_end"]).collect()
    assert len(rows) == exact.count() == approx.count()
    errors = []
    for r in rows:
        assert r["uv_approx"] >= 1
        assert abs(r["uv_approx"] - r["uv"]) <= max(2, 0.05 * r["uv"])
        errors.append(abs(r["uv_approx"] - r["uv"]) / r["uv"])
    assert sum(errors) / len(errors) <= 0.02


def test_lists_hold_the_ranked_rows(spark, small_dir):
    lists = batch.top_urls_per_window(spark, small_dir)
    flat = lists.select("window_start", F.posexplode("top").alias("pos", "e")).select(
        "window_start", (F.col("pos") + 1).alias("rnk"), "e.url", "e.cnt"
    )
    ranked = batch.top_urls(spark, small_dir).select("window_start", "rnk", "url", "cnt")
    assert flat.exceptAll(ranked).count() == 0 and ranked.exceptAll(flat).count() == 0


def test_shards_by_user(spark, small_dir):
    s = batch.shard_clicks_by_user(spark, small_dir, 4)
    n = spark.read.parquet(os.path.join(small_dir, "click_events.parquet")).count()
    assert s.count() == n == s.select("seq").distinct().count()
    assert s.filter((F.col("shard") < 0) | (F.col("shard") > 3)).count() == 0
    per_user = s.groupBy("user_name").agg(F.countDistinct("shard").alias("k"))
    assert per_user.filter(F.col("k") > 1).count() == 0


def test_even_shards(spark, small_dir):
    s = batch.shard_clicks_evenly(spark, small_dir, 4)
    n = spark.read.parquet(os.path.join(small_dir, "click_events.parquet")).count()
    assert s.count() == n == s.select("seq").distinct().count()
    sizes = [r["count"] for r in s.groupBy("shard").count().collect()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= 1


def test_search_documents_as_json(spark, small_dir):
    docs = {r["doc_id"]: json.loads(r["doc"]) for r in streams.click_search_documents(spark, small_dir).collect()}
    con = duckdb.connect()
    want = con.execute(
        f"SELECT seq, user_name, url FROM read_parquet('{os.path.join(small_dir, 'click_events.parquet')}') "
        "WHERE user_name IS NOT NULL"
    ).fetchall()
    assert docs == {seq: {user: url} for seq, user, url in want}


def test_native_session_and_topic_streams_run(spark, small_dir):
    sessions = streams.user_sessions_stream(spark, small_dir)
    assert not sessions.isEmpty()
    assert sessions.filter(F.col("session_end") <= F.col("session_start")).count() == 0
    top = streams.top_urls_from_topic(spark, small_dir)
    assert not top.isEmpty()
    assert top.filter((F.col("rnk") < 1) | (F.col("rnk") > 2)).count() == 0
