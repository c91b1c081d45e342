"""Late clicks: watermark, statuses, corrections and the side output, in batch and streaming."""

import os

from clickweave.operators import lateness, timers
from clickweave.streaming.late_data import LateDataJob
from clickweave.streaming.runner import await_done, start_batches
from tests.helpers import bag, clicks, rows_of

# (seq, url, ts_ms); any user.
LATE = [
    (1, "./home", 1000),
    (2, "./home", 11999),
    (3, "./home", 9000),
    (4, "./cart", 12000),
    (5, "./home", 8000),
    (6, "./list", 3000),
    (7, "./cart", 71999),
    (8, "./home", 7000),
    (9, "./cart", 72000),
    (10, "./home", 6000),
]
WM = [None, -1001, 9998, 9998, 9999, 9999, 9999, 69998, 69998, 69999]
STATUS = ["on_time"] * 4 + ["late_update", "late_update", "on_time", "late_update", "on_time", "too_late"]
EXPECTED_VIEWS = [
    ("./home", 0, 10000, 2, False),
    ("./home", 0, 10000, 3, True),
    ("./list", 0, 10000, 1, True),
    ("./home", 0, 10000, 4, True),
    ("./home", 10000, 20000, 1, False),
    ("./cart", 10000, 20000, 1, False),
    ("./cart", 70000, 80000, 2, False),
]


def late_clicks(spark, rows=LATE):
    return clicks(spark, [(s, "u", url, ts) for s, url, ts in rows])


def test_watermark_and_status(spark):
    c = lateness.classify(late_clicks(spark)).orderBy("seq").collect()
    assert [r["watermark_ms"] for r in c] == WM
    assert [r["status"] for r in c] == STATUS
    audit = lateness.lateness_audit(late_clicks(spark)).orderBy("seq").collect()
    assert [r["behind"] for r in audit] == [False, False, True, False, True, True, False, True, False, True]


def test_batch_late_views(spark):
    assert rows_of(lateness.late_url_views(late_clicks(spark))) == bag(EXPECTED_VIEWS)
    assert rows_of(lateness.too_late_clicks(late_clicks(spark)), "seq") == bag([(10,)])
    summary = rows_of(lateness.lateness_summary(late_clicks(spark)))
    assert summary == bag([(0, 10000, 2, 3, 1), (10000, 20000, 2, 0, 0), (70000, 80000, 2, 0, 0)])


def _write_files(spark, rows, folder, start=0):
    for i, row in enumerate(rows, start):
        late_clicks(spark, [row]).coalesce(1).write.parquet(os.path.join(folder, f"part-{i:04d}"))
        path = os.path.join(folder, f"part-{i:04d}")
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (1_000_000 + i, 1_000_000 + i))


def _stream(spark, folder):
    return (
        spark.readStream.schema("seq bigint, user_name string, url string, ts_ms bigint")
        .option("maxFilesPerTrigger", 1)
        .parquet(os.path.join(folder, "*"))
    )


def test_streaming_late_views_equal_batch_across_restart(spark, scratch):
    src = os.path.join(scratch, "src")
    _write_files(spark, LATE[:5], src)
    job = LateDataJob(f"{scratch}/out", f"{scratch}/late", f"{scratch}/state")
    await_done(start_batches(_stream(spark, src), job, f"{scratch}/ckpt"), 300)
    # Stop, receive the rest of the input, and resume from the checkpoint.
    _write_files(spark, LATE[5:], src, start=5)
    job = LateDataJob(f"{scratch}/out", f"{scratch}/late", f"{scratch}/state")
    await_done(start_batches(_stream(spark, src), job, f"{scratch}/ckpt"), 300)
    job.flush(spark)
    assert rows_of(job.result(spark)) == bag(EXPECTED_VIEWS)
    assert rows_of(job.side_output(spark), "seq") == bag([(10,)])


def test_event_time_followups(spark):
    c = clicks(spark, [(1, "u", "a", 50000), (2, "u", "b", 50000), (3, "u", "c", 62001)])
    out = timers.event_time_followups(c, 2000, 10000)
    assert out.filter("kind = 'click'").count() == 3
    fired = rows_of(out.filter("kind = 'timer' and seq is not null"), "time_ms", "watermark_ms", "seq")
    assert fired == bag([(60000, 60000, 3)])
    assert out.filter("kind = 'timer' and seq is null").count() == 1
