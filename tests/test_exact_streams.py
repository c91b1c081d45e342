"""Sessions and follow-ups on a stream against click-by-click simulations, over restarts."""

import os
import random
import time
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from clickweave.streaming.followups import EventTimeFollowups, _different
from clickweave.streaming.reminders import CartReminders
from clickweave.streaming.runner import await_done, start_batches
from clickweave.streaming.sessions import SessionJob, merge_clicks
from tests.helpers import clicks
from tests.test_streaming import split_by_seq, stream_of


def made_up_clicks(seed, n=600):
    """Bursts of a few users, out of order by up to some gaps, with nulls and repeats."""
    chance, now, rows = random.Random(seed), 1_000_000, []
    for seq in range(n):
        now += chance.choice([0, 10, 300, 900, 2_000, 7_000])
        late = chance.choice([0, 0, 0, 500, 2_000, 3_999, 6_000, 13_000, 40_000])
        row = (chance.choice(["ann", "ann", "ann", "bo", "cy", None]), chance.choice(["./home", "./home", None]), now - late)
        rows.append((seq * 3, *(rows[-1][1:] if rows and chance.random() < 0.1 else row)))
    return rows


def valid(rows):
    return [r for r in rows if None not in r]


def simulated_sessions(rows, gap=2_000, delay=2_000):
    done, sessions, highest = [], {}, None
    for _, user, _, ts in valid(rows):
        watermark = None if highest is None else highest - delay - 1
        own = sessions.setdefault(user, [])
        for s in [s for s in own if watermark is not None and s[1] + gap - 1 <= watermark]:
            own.remove(s)
            done.append((user, s[0], s[1] + gap, s[2]))
        near = [s for s in own if s[0] - gap <= ts <= s[1] + gap]
        if near or watermark is None or ts + gap - 1 > watermark:
            for s in near:
                own.remove(s)
            near.append((ts, ts, 1))
            own.append((min(s[0] for s in near), max(s[1] for s in near), sum(s[2] for s in near)))
        highest = ts if highest is None else max(highest, ts)
    return done + [(user, s[0], s[1] + gap, s[2]) for user, own in sessions.items() for s in own]


def simulated_followups(rows, lag=2_001, after=10_000):
    found, pending, highest = [], set(), None
    for seq, user, _, ts in valid(rows):
        found.append(("click", user, ts, None if highest is None else highest - lag, seq))
        highest = ts if highest is None else max(highest, ts)
        pending.add((user, ts + after))
        for timer in [t for t in pending if t[1] <= highest - lag]:
            pending.remove(timer)
            found.append(("timer", *timer, highest - lag, seq))
    return found + [("timer", *timer, None, None) for timer in pending]


def simulated_reminders(rows, wait, lag=2_001):
    found, carts, arrived, highest = [], set(), [], None

    def decide(due, seq):
        for user, at in sorted(due):
            carts.remove((user, at))
            if not any(u == user and at + (page == "./cart") <= ts <= at + wait for u, page, ts in arrived):
                found.append((user, at, at + wait, seq))

    for seq, user, page, ts in valid(rows):
        if page == "./cart" and (highest is None or highest - lag < ts + wait):
            carts.add((user, ts))
        if page in ("./cart", "./pay"):
            arrived.append((user, page, ts))
        highest = ts if highest is None else max(highest, ts)
        decide([c for c in carts if c[1] + wait <= highest - lag], seq)
    decide(list(carts), None)
    return found


def run_in_parts(spark, scratch, rows, make, parts, stop_after):
    """Run a job over ``parts`` files, one batch each, with a stop before the later ones arrive."""
    source, table = os.path.join(scratch, "src"), clicks(spark, rows)
    for some in (range(1, stop_after + 1), range(stop_after + 1, parts + 1)):
        if some:
            split_by_seq(table, source, parts, only=list(some))
            job = make(f"{scratch}/job")
            await_done(start_batches(stream_of(spark, source), job, f"{scratch}/job/checkpoint"))
    return job.result(spark)


@pytest.mark.parametrize(("parts", "stop_after"), [(1, 1), (5, 2)])
def test_sessions_do_not_depend_on_batches(spark, scratch, parts, stop_after):
    rows = made_up_clicks(parts)
    found = run_in_parts(spark, scratch, rows, SessionJob, parts, stop_after)
    expected = simulated_sessions(rows)
    assert Counter(map(tuple, found.collect())) == Counter(expected)
    assert sum(s[3] for s in expected) < len(valid(rows)), "some clicks must come too late"


@pytest.mark.parametrize(("parts", "stop_after"), [(1, 1), (5, 2)])
def test_followups_do_not_depend_on_batches(spark, scratch, parts, stop_after):
    rows = made_up_clicks(10 + parts)
    found = run_in_parts(spark, scratch, rows, EventTimeFollowups, parts, stop_after)
    expected = simulated_followups(rows)
    assert Counter(map(tuple, found.select("kind", "user_name", "time_ms", "watermark_ms", "seq").collect())) == Counter(expected)
    again = Counter(r[1:3] for r in expected if r[0] == "timer")
    assert max(again.values()) > 1, "some timer must fire twice"


@pytest.mark.parametrize(("parts", "stop_after"), [(1, 1), (5, 2)])
def test_reminders_do_not_depend_on_batches(spark, scratch, parts, stop_after):
    chance = random.Random(parts)
    rows = [(seq, user, chance.choice(["./cart", "./cart", "./pay", "./home"]), ts) for seq, user, _, ts in made_up_clicks(20 + parts)]
    found = run_in_parts(spark, scratch, rows, lambda folder: CartReminders(folder, 9_000), parts, stop_after)
    expected = simulated_reminders(rows, 9_000)
    assert Counter(map(tuple, found.collect())) == Counter(expected)
    assert len(expected) > 20 and any(r[3] is None for r in expected)


def test_old_state_is_deleted_and_order_is_checked(spark, scratch):
    rows = made_up_clicks(3, 100)
    run_in_parts(spark, scratch, rows, SessionJob, 5, 5)
    left = [b for b in sorted(os.listdir(f"{scratch}/job/sessions")) if os.path.exists(f"{scratch}/job/sessions/{b}/open=true")]
    assert left == ["batch_id=3", "batch_id=4"]
    clicks(spark, rows[:5]).write.parquet(f"{scratch}/src/late")
    with pytest.raises(StreamingQueryException, match="order of seq"):
        await_done(start_batches(stream_of(spark, f"{scratch}/src"), SessionJob(f"{scratch}/job"), f"{scratch}/job/checkpoint"))


def test_timers_are_asked_for_once_per_user():
    """However many clicks a user has at one instant, one row goes on to the timers."""
    batch = pa.RecordBatch.from_pydict({"user_name": ["ann", "bo", "ann", "ann"], "due_ms": [5, 5, 5, 6]})
    found = [tuple(r.values()) for b in _different(iter([batch, batch])) for r in b.to_pylist()]
    assert sorted(found) == [("ann", 5), ("ann", 6), ("bo", 5)]


def test_dense_clicks_become_few_spans(spark):
    """A busy user's clicks are counted together before one task joins them to sessions; late ones are not."""
    seen = spark.range(10_000).selectExpr("'ann' user_name", "id seq", "id div 10 ts_ms", "(id - 1) div 10 _prior")
    late = spark.range(10_000, 10_003).selectExpr("'ann' user_name", "id seq", "id - 10000 ts_ms", "9000L _prior")
    spans = merge_clicks(seen.union(late), 2_000, 2_001).collect()
    assert sorted((r["first"], r["last"], r["clicks"]) for r in spans) == [(0, 0, 1), (0, 499, 5_000), (1, 1, 1), (2, 2, 1), (500, 999, 5_000)]
