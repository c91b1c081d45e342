"""Order-sensitive operators against brute force, on generated clicks with odd rows.

Small bucket counts force values to be carried across bucket boundaries.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickweave.operators import arrival, lateness, sessions
from tests.helpers import bag, clicks

USERS = st.sampled_from(["a", "A", "a ", "b", "", None])
URLS = st.sampled_from(["./x", "./y", "./X", None])
TS = st.one_of(st.integers(min_value=-5_000, max_value=40_000), st.none())
ROWS = st.lists(st.tuples(USERS, URLS, TS), min_size=1, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, rows):
    # seq grows with arrival but is not dense
    return clicks(spark, [(3 * i + 7, u, url, ts) for i, (u, url, ts) in enumerate(rows)])


def valid(rows):
    return [(3 * i + 7, u, url, ts) for i, (u, url, ts) in enumerate(rows) if u is not None and url is not None and ts is not None]


@SETTINGS
@given(rows=ROWS, buckets=st.integers(min_value=1, max_value=5))
def test_running_per_user(spark, rows, buckets):
    df = frame(spark, rows)
    seen, want_cnt, want_max, want_by = {}, [], [], []
    for seq, u, url, ts in valid(rows):
        hist = seen.setdefault(u, [])
        hist.append((seq, url, ts))
        want_cnt.append((seq, u, len(hist)))
        want_max.append((seq, u, hist[0][1], max(h[2] for h in hist)))
        best = max(hist, key=lambda h: (h[2], -h[0]))
        want_by.append((seq, u, best[0], best[1], best[2]))
    assert bag(arrival.running_user_click_count(df, buckets).collect()) == bag(want_cnt)
    assert bag(arrival.running_max_timestamp(df, buckets).collect()) == bag(want_max)
    assert bag(arrival.running_max_by_timestamp(df, buckets).collect()) == bag(want_by)


@SETTINGS
@given(rows=ROWS, buckets=st.integers(min_value=1, max_value=5))
def test_leader_and_watermark(spark, rows, buckets):
    df = frame(spark, rows)
    counts, best, top, want_lead, want_wm = {}, None, None, [], []
    for seq, u, url, ts in valid(rows):
        want_wm.append((seq, None if top is None else top - 2001))
        top = ts if top is None else max(top, ts)
        counts[u] = counts.get(u, 0) + 1
        cand = (counts[u], seq, u)
        best = cand if best is None or cand > best else best
        want_lead.append((seq, best[2], best[0]))
    assert bag(arrival.most_active_user(df, buckets).collect()) == bag(want_lead)
    got = lateness.lateness_audit(df, 2000, buckets).select("seq", "watermark_ms").collect()
    assert bag(got) == bag(want_wm)


@SETTINGS
@given(rows=ROWS, buckets=st.integers(min_value=1, max_value=5))
def test_count_windows(spark, rows, buckets):
    df = frame(spark, rows)
    per_user = {}
    for seq, u, _, _ in valid(rows):
        per_user.setdefault(u, []).append(seq)
    tumbling, sliding = [], []
    for u, seqs in per_user.items():
        for k in range(3, len(seqs) + 1, 3):
            tumbling.append((u, k // 3, seqs[k - 3], seqs[k - 1], 3))
        for k in range(2, len(seqs) + 1, 2):
            sliding.append((u, k, min(k, 3), seqs[max(1, k - 2) - 1], seqs[k - 1]))
    assert bag(arrival.count_window_tumbling(df, 3, buckets).collect()) == bag(tumbling)
    assert bag(arrival.count_window_sliding(df, 3, 2, buckets).collect()) == bag(sliding)


@SETTINGS
@given(rows=ROWS, buckets=st.integers(min_value=1, max_value=5))
def test_sessions(spark, rows, buckets):
    df = frame(spark, rows)
    per_user = {}
    for seq, u, _, ts in valid(rows):
        per_user.setdefault(u, []).append((ts, seq))
    want = []
    for u, items in per_user.items():
        items.sort()
        start, last, n = items[0][0], items[0][0], 1
        for ts, _ in items[1:]:
            if ts - last > 1000:
                want.append((u, start, last + 1000, n))
                start, n = ts, 0
            last, n = ts, n + 1
        want.append((u, start, last + 1000, n))
    assert bag(sessions.user_sessions(df, 1000, buckets).collect()) == bag(want)
