"""What keeps jobs small on large tables: clicks are shuffled once, and a task's share of rows is bounded."""

import random
import re

from clickweave import session
from clickweave.operators import paths, sessions, windows
from clickweave.streaming import timers
from tests.helpers import bag, clicks


def shuffle_keys(df) -> set[str]:
    """The keys of all shuffles of a plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)}


def test_timers_are_dealt_over_more_tasks_when_there_are_more(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 10)
    asked = spark.range(0, 300, 1, 3).selectExpr("string(id div 2 % 5) AS user_name", "id div 2 AS time_ms")
    once = timers._once(asked)
    assert once.rdd.getNumPartitions() == 30
    assert bag(once.collect()) == bag([(str(k % 5), k) for k in range(150)])


def test_visitors_are_counted_before_panes_become_windows(spark):
    # Made-up clicks around the places where a user's time is cut into blocks.
    chance, size, slide = random.Random(1), 10_000, 2_000
    rows = [(k, chance.choice("abc"), "./home", chance.choice([-1, 0, 1]) * windows.BLOCK_WINDOWS * size + chance.randrange(-15_000, 15_000)) for k in range(60)]
    found = windows.pv_per_uv(clicks(spark, rows), size, slide)
    users = {}
    for _, user, _, ts in rows:
        for start in range(ts // slide * slide, ts - size, -slide):
            users.setdefault(start, []).append(user)
    assert bag(found.select("window_start", "pv", "uv").collect()) == bag([(start, len(u), len(set(u))) for start, u in users.items()])
    assert not any("user_name" in k and "window_start" in k for k in shuffle_keys(found))


def test_sessions_are_summed_up_where_they_lie(spark):
    # Made-up clicks: ann's session of 30 s fills several buckets, bo comes back after each pause.
    rows = [(k, "ann", f"./p{k % 7}", 1_000 * k) for k in range(31)] + [(100 + k, "bo", "./home", 5_000 * k) for k in range(7)]
    found = sessions.session_summary(clicks(spark, rows), 2_000, 10)
    expected = [("ann", 0, 32_000, 31, "./p0", "./p2", 7)] + [("bo", 5_000 * k, 5_000 * k + 2_000, 1, "./home", "./home", 1) for k in range(7)]
    assert bag(found.collect()) == bag(expected)
    assert {k for k in shuffle_keys(found) if "_bucket" in k} == {"user_name, _bucket"}


def test_page_pairs_shuffle_clicks_once(spark):
    # Made-up clicks of one user, a second apart over several buckets, each sent twice.
    rows = [(2 * k + again, "ann", f"./p{k % 3}", 1_000 * k) for k in range(31) for again in (0, 1)]
    found = paths.page_transitions(clicks(spark, rows), 2_000, 10)
    assert bag(found.collect()) == bag([(f"./p{k}", f"./p{(k + 1) % 3}", 10, 1.0) for k in range(3)])
    assert shuffle_keys(found) == {"user_name, _bucket", "user_name", "from_url, to_url", "from_url"}
