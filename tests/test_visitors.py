"""Spellings of names, hourly traffic in parts, baskets and the lag of consumers, on made-up rows."""

import random
from collections import Counter

from clickweave.operators.paths import viewed_together
from clickweave.operators.visitors import visitor_directory
from clickweave.sinks import traffic
from clickweave.sources.topics import consumer_lag
from tests.helpers import rows_of, seq_clicks


def test_spellings_of_a_visitor(spark):
    names = ["anna", " ANNA", " ANNA", "\tAnna\x00", "Änna", "ÄNNA", "an na", "", " ", "STRASSE", "straße", " anna", None]
    found = {r["user_name"]: tuple(r)[1:] for r in visitor_directory(seq_clicks(spark, [(n, None, None) for n in names])).collect()}
    assert found == {
        "anna": (" ANNA", 1, 4), " ANNA": (" ANNA", 2, 4), "\tAnna\x00": (" ANNA", 1, 4), "Änna": ("ÄNNA", 1, 2), "ÄNNA": ("ÄNNA", 1, 2),
        "an na": ("an na", 1, 1), "": ("", 1, 2), " ": ("", 1, 2), "STRASSE": ("STRASSE", 1, 2), "straße": ("STRASSE", 1, 2), " anna": (" anna", 1, 1)}
    assert visitor_directory(seq_clicks(spark, [])).count() == 0


def test_hourly_traffic_corrects_hours_and_repeats_nothing(spark, scratch):
    hour = traffic.HOUR
    rows = [("ann", "a", 5, 0), ("ann", "a", 5, 0), ("bo", "a", hour, hour + 1), ("ann", "a", 7, hour + 2), ("cy", "a", -1, hour * 3), (None, "a", 5, hour * 4)]
    clicks = spark.createDataFrame(rows, "user_name string, url string, ts_ms bigint, at bigint").selectExpr("*", "timestamp_millis(at) AS ingest_ts")
    assert traffic.arrival_hours(clicks) == [0, hour, hour * 3, hour * 4]
    traffic.add_arrivals(clicks, 0, scratch)
    assert rows_of(traffic.hourly_traffic(spark, scratch)) == [(0, 2, 1, 1)]
    traffic.add_arrivals(clicks, hour, scratch)
    assert rows_of(traffic.hourly_traffic(spark, scratch)) == [(0, 3, 1, 2), (hour, 1, 1, 1)]
    for again in (hour * 3, hour * 4, 0, hour):
        traffic.add_arrivals(clicks, again, scratch)
    assert rows_of(traffic.hourly_traffic(spark, scratch)) == [(-hour, 1, 1, 1), (0, 3, 1, 2), (hour, 1, 1, 1)]


def test_products_of_a_busy_user(spark):
    """Sessions cross bucket borders; each pair counts once for each session."""
    chance, now, rows, expected, seen = random.Random(5), 0, [], Counter(), set()
    for _ in range(500):
        pause = chance.choice([1, 5, 20, 21])
        if pause > 20:
            expected.update((a, b) for a in seen for b in seen if a != b)
            seen = set()
        now += pause
        product = chance.choice("abcdef")
        rows.append(("ann", chance.choice([f"./prod?id={product}", f"./prod?id={product}&from=./home"]), now))
        seen.add(product)
    expected.update((a, b) for a in seen for b in seen if a != b)
    found = viewed_together(seq_clicks(spark, [*rows, ("bo", "./prod?id=g", 1), ("bo", "./PROD?id=a", 1)]), 3, 20, buckets=9)
    best = [(a, k + 1, b, n) for a in "abcdef" for k, (n, b) in enumerate(sorted(((n, b) for (x, b), n in expected.items() if x == a), key=lambda r: (-r[0], r[1]))[:3])]
    assert rows_of(found) == best


def test_lag_of_a_group(spark):
    second = "topic string, topic_partition int, record_offset bigint, at int"
    records = spark.createDataFrame([("clicks", 0, 4, 10), ("clicks", 0, 9, 20), ("clicks", 0, 7, 30), ("other", 0, 99, 1)], second).selectExpr("*", "timestamp_seconds(at) AS append_ts")
    commits = [("g", "clicks", 0, 2, 9), ("g", "clicks", 0, 2, 10), ("g", "clicks", 0, 2, 10), ("g", "clicks", 0, 12, 30), ("h", "clicks", 0, 1, 30), ("g", "clicks", 1, 0, 30), ("g", "other", 0, 0, 30)]
    commits = spark.createDataFrame(commits, "group_id string, topic string, topic_partition int, committed_offset bigint, at int").selectExpr("*", "timestamp_seconds(at) AS commit_ts")
    found = consumer_lag(records, commits, buckets=3).selectExpr("group_id", "topic_partition", "unix_seconds(commit_ts)", "committed_offset", "end_offset", "lag")
    assert Counter(map(tuple, found.collect())) == Counter([("g", 0, 9, 2, None, None), ("g", 0, 10, 2, 5, 3), ("g", 0, 30, 12, 10, 0), ("h", 0, 30, 1, 10, 9), ("g", 1, 30, 0, None, None)])
