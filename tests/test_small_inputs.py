"""A few made-up words and clicks, and the results worked out by hand."""

import json

from pyspark.sql import functions as F

from clickweave.operators import arrival, projections, ranking, sessions, windows, words
from clickweave.sinks import kv, search
from tests.helpers import bag, rows_of, seq_clicks

#: Two bursts ten seconds apart; the fourth click arrives late.
SEVEN = [
    ("ivo", "/tea", 1500),
    ("lea", "/jam", 1700),
    ("ivo", "/tea", 4200),
    ("lea", "/tea", 3000),
    ("lea", "/oat", 12500),
    ("kai", "/jam", 12900),
    ("lea", "/jam", 13000),
]


def last_per_user(df, *cols):
    return {r["user_name"]: tuple(r[c] for c in cols) for r in df.orderBy("seq").collect()}


def test_words(spark):
    lines = spark.createDataFrame([(1, "plum pear plum"), (2, "pear fig")], "line_id bigint, value string")
    assert rows_of(words.word_count(lines)) == bag([("plum", 2), ("pear", 2), ("fig", 1)])
    running = words.running_word_count(lines)
    assert rows_of(running, "word", "running_cnt") == bag([("plum", 1), ("pear", 1), ("plum", 2), ("pear", 2), ("fig", 1)])


def test_running_values(spark):
    c = seq_clicks(spark, SEVEN)
    assert last_per_user(arrival.running_max_timestamp(c), "url", "max_ts_ms") == {"ivo": ("/tea", 4200), "lea": ("/jam", 13000), "kai": ("/jam", 12900)}
    by = arrival.running_max_by_timestamp(c).filter("user_name = 'lea'").orderBy("seq")
    assert [(r["url"], r["ts_ms"]) for r in by.collect()] == [("/jam", 1700), ("/tea", 3000), ("/oat", 12500), ("/jam", 13000)]
    assert last_per_user(arrival.running_user_click_count(c), "cnt") == {"ivo": (2,), "lea": (4,), "kai": (1,)}
    lead = [(r["leader_user"], r["leader_cnt"]) for r in arrival.most_active_user(c).orderBy("seq").collect()]
    assert lead == [("ivo", 1), ("lea", 1), ("ivo", 2), ("lea", 2), ("lea", 3), ("lea", 3), ("lea", 4)]


def test_windows(spark):
    c = seq_clicks(spark, SEVEN)
    assert rows_of(windows.user_clicks(c), "user_name", "window_start", "cnt") == bag([("ivo", 0, 2), ("lea", 0, 2), ("lea", 10000, 2), ("kai", 10000, 1)])
    assert rows_of(windows.user_mean_time(c), "user_name", "mean_ms") == bag([("ivo", 2850), ("lea", 2350), ("lea", 12750), ("kai", 12900)])
    pv = windows.pv_per_uv(c, 10_000, 5_000).select("window_start", "pv", "uv", "pv_per_uv", "pv_per_uv_exact")
    assert rows_of(pv) == bag([(-5000, 4, 2, 2.0, 2.0), (0, 4, 2, 2.0, 2.0), (5000, 3, 2, 1.0, 1.5), (10000, 3, 2, 1.0, 1.5)])
    assert rows_of(windows.unique_visitors(c)) == bag([(0, 10000, 2), (10000, 20000, 2)])
    assert rows_of(windows.url_views(c), "url", "cnt", "window_start") == bag([("/tea", 3, 0), ("/jam", 1, 0), ("/oat", 1, 10000), ("/jam", 2, 10000)])
    hour = windows.user_clicks(c, 3_600_000, 300_000)
    assert hour.count() == 36
    starts = [r[0] for r in hour.select("window_start").distinct().orderBy("window_start").collect()]
    assert starts[0] == -3_300_000 and starts[-1] == 0


def test_sessions_and_count_windows(spark):
    c = seq_clicks(spark, SEVEN)
    assert rows_of(sessions.user_sessions(c, 2000)) == bag(
        [("ivo", 1500, 3500, 1), ("ivo", 4200, 6200, 1), ("lea", 1700, 5000, 2), ("lea", 12500, 15000, 2), ("kai", 12900, 14900, 1)]
    )
    assert arrival.count_window_tumbling(c, 10).count() == 0
    assert rows_of(arrival.count_window_sliding(c, 10, 2), "user_name", "clicks") == bag([("ivo", 2), ("lea", 2), ("lea", 4)])


def test_top_urls(spark):
    c = seq_clicks(spark, SEVEN)
    first, second = [(1, "/tea", 3), (2, "/jam", 1)], [(1, "/jam", 2), (2, "/oat", 1)]
    got = rows_of(ranking.top_urls(c, 2, 10_000, 5_000), "window_start", "rnk", "url", "cnt")
    assert got == bag([(start, *row) for start, rows in ((-5000, first), (0, first), (5000, second), (10000, second)) for row in rows])
    lists = ranking.top_urls_per_window(c).filter(F.col("window_start") == 0).first()["top"]
    assert [(x["url"], x["cnt"]) for x in lists] == [("/tea", 3), ("/jam", 1)]
    report = ranking.top_urls_report(c).filter(F.col("window_end") == 10000).first()["report"]
    assert report == (
        "-----------------------\r\n窗口结束时间: 1970-01-01 00:00:10.0\r\n"
        "No.1 url is /tea count is 3\r\nNo.2 url is /jam count is 1\r\n-----------------------\r\n"
    )


def test_sinks(spark):
    c = seq_clicks(spark, SEVEN)
    assert rows_of(kv.last_url_per_user(c)) == bag([("ivo", "/tea"), ("lea", "/jam"), ("kai", "/jam")])
    first = search.click_documents(c).orderBy("doc_id").first()["doc"]
    assert json.loads(first) == {"ivo": "/tea"}


def test_one_user_ties(spark):
    c = seq_clicks(spark, [("u", "x", 5), ("u", "y", 9), ("u", "z", 9), ("u", "w", 7)])
    assert last_per_user(arrival.running_max_timestamp(c), "url", "max_ts_ms") == {"u": ("x", 9)}
    assert last_per_user(arrival.running_max_by_timestamp(c), "url", "ts_ms") == {"u": ("y", 9)}
    assert [r["url"] for r in arrival.running_max_by_timestamp(c).orderBy("seq").collect()] == ["x", "y", "y", "y"]
    assert rows_of(kv.last_url_per_user(c)) == bag([("u", "w")])


def test_edges(spark):
    assert rows_of(windows.user_mean_time(seq_clicks(spark, [("u", "a", 1), ("u", "a", 2)])), "mean_ms") == bag([(1,)])
    split = windows.url_views(seq_clicks(spark, [("u", "a", 9999), ("u", "a", 10000)]))
    assert split.count() == 2
    s = sessions.user_sessions(seq_clicks(spark, [("u", "a", 0), ("u", "a", 2000), ("u", "a", 4001)]), 2000)
    assert rows_of(s) == bag([("u", 0, 4000, 2), ("u", 4001, 6001, 1)])
    c25 = seq_clicks(spark, [("u", "a", i) for i in range(25)])
    assert rows_of(arrival.count_window_tumbling(c25, 10), "window_no", "first_seq", "last_seq", "clicks") == bag(
        [(1, 1, 10, 10), (2, 11, 20, 10)]
    )


def test_odd_names_are_distinct(spark):
    # Made-up users that differ only by case, a trailing space or Unicode form.
    c = seq_clicks(
        spark,
        [("Ana", "./a", 1), ("ana", "./a", 2), ("Ana ", "./a", 3), ("José", "./a", 4), ("José", "./a", 5),
         (None, "./a", 6), ("Ana", None, 7), ("", "./a", 8)],
    )
    assert rows_of(windows.unique_visitors(c), "uv") == bag([(6,)])
    assert rows_of(projections.filter_user(c, "Ana"), "seq") == bag([(1,), (7,)])
