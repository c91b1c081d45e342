"""Funnels, page transitions and the history of all sources, on small made-up clicks."""

import random
from collections import Counter

import pytest

from clickweave.operators.paths import funnel, page_transitions
from clickweave.operators.sessions import user_sessions
from clickweave.sources.history import click_history, rejected_clicks
from tests.helpers import clicks, rows_of, seq_clicks

PAGES = ["home", "cart", "pay"]


def test_funnel_by_hand(spark):
    rows = [
        ("ann", "home", 10), ("ann", "other", 11), ("ann", "cart", 12), ("ann", "pay", 13),  # all steps
        ("bo", "cart", 10), ("bo", "home", 20), ("bo", "pay", 30),  # the cart came first
        ("cy", "pay", 5), ("cy", "cart", 5), ("cy", "home", 5),  # one instant, in the order of arrival
        ("ann", "home", 99), ("ann", "cart", 100),  # a window apart
        ("di", "other", 250), (None, "home", 1), ("ed", "home", None),
    ]
    found = rows_of(funnel(seq_clicks(spark, rows), PAGES, 100))
    assert found == [
        (0, 100, 1, "home", 3, 1.0), (0, 100, 2, "cart", 1, round(1 / 3, 9)), (0, 100, 3, "pay", 1, round(1 / 3, 9)),
        (100, 200, 1, "home", 0, None), (100, 200, 2, "cart", 0, None), (100, 200, 3, "pay", 0, None),
        (200, 300, 1, "home", 0, None), (200, 300, 2, "cart", 0, None), (200, 300, 3, "pay", 0, None)]


def made_up(seed, n=400):
    """Most clicks are of one user."""
    chance = random.Random(seed)
    return [(chance.choice(["ann"] * 6 + ["bo", "cy", "di"]), chance.choice([*PAGES, "other"]), chance.randrange(3_000)) for _ in range(n)]


@pytest.mark.parametrize("buckets", [1, 7, 40])
def test_funnel_of_a_busy_user_in_many_buckets(spark, buckets):
    rows, pages, reached = made_up(buckets), [*PAGES, "home2"], Counter()
    for k in range(0, 400, 9):
        rows[k] = (rows[k][0], "home2", rows[k][2])
    for size in (30, 3_000):
        reached.clear()
        done = {}
        for user, url, ts in sorted(rows, key=lambda r: r[2]):  # sorting keeps the order of arrival
            at = (user, ts // size)
            if done.get(at, 0) < len(pages) and url == pages[done.get(at, 0)]:
                done[at] = done.get(at, 0) + 1
                reached[ts // size * size, done[at]] += 1
        found = funnel(seq_clicks(spark, rows), pages, size, buckets)
        assert {(r["window_start"], r["step"]): r["users"] for r in found.collect() if r["users"]} == dict(reached)


def test_transitions_by_hand(spark):
    rows = [("ann", "a", 0), ("ann", "b", 2_000), ("ann", "a", 4_001), ("ann", "a", 4_001), ("ann", "a", 4_002), ("bo", "a", 0), ("bo", "b", 1), ("bo", None, 2)]
    assert rows_of(page_transitions(seq_clicks(spark, rows), 2_000)) == [("a", "a", 1, round(1 / 3, 9)), ("a", "b", 2, round(2 / 3, 9))]


@pytest.mark.parametrize("buckets", [1, 25])
def test_transitions_are_clicks_without_sessions(spark, buckets):
    """A busy user's next click may lie in another bucket."""
    rows = list(dict.fromkeys(made_up(buckets)))
    table = seq_clicks(spark, rows)
    found = page_transitions(table, 20, buckets).agg({"transitions": "sum"}).first()[0]
    assert found == len(rows) - user_sessions(table, 20).count()


def test_history_counts_copies_of_each_source(spark):
    typed = clicks(spark, [(1, " ann", "./home\t", 5), (2, "ann", "./home", 5), (3, "ann", None, 5), (4, "", "", 1)])
    lines = spark.createDataFrame([(1, "f", 1, "ann, ./home, 5"), (2, "f", 2, "no click"), (3, "g", 1, "Ann,./home,+5,more")], "line_id bigint, file_name string, line_no bigint, value string")
    records = spark.createDataFrame([("clicks", 0, 7, "ann,./home,5\r"), ("clicks", 1, 8, None), ("other", 0, 9, "ann,./home,5")], "topic string, topic_partition int, record_offset bigint, record_value string")
    assert rows_of(click_history(typed, lines, records)) == [("", "", 1, 1, 0, 0), ("Ann", "./home", 5, 0, 1, 0), ("ann", "./home", 5, 2, 1, 1)]
    assert rows_of(rejected_clicks(lines, records)) == [("log", "f", 2, "no click"), ("topic", "1", 8, None)]
