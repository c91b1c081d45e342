"""Physical plans: built-in operators stay in the JVM, scans are pruned, and no window
over click rows runs without a partition key."""


import pytest

from clickweave.operators import layout
from clickweave.plans import batch
from clickweave.sources.tables import read_clicks


def nodes(plan):
    yield plan
    children = plan.children()
    for i in range(children.size()):
        yield from nodes(children.apply(i))


def windows_without_key(df):
    """Order specs of every window operator with no partition key."""
    plan = df._jdf.queryExecution().sparkPlan()
    return [n.orderSpec().toString() for n in nodes(plan) if n.nodeName() == "Window" and n.partitionSpec().isEmpty()]


@pytest.mark.parametrize(
    "name",
    [
        "top_urls",
        "url_views_sliding",
        "pv_per_uv",
        "window_traffic_summary",
        "user_sessions",
        "running_user_click_count",
        "most_active_user_running",
        "lateness_audit",
        "lateness_summary",
        "event_time_followups",
        "count_window_sliding",
        "batch_word_count",
        "bounded_stream_word_count",
    ],
)
def test_no_python_and_partitioned_windows(spark, small_dir, name):
    df = getattr(batch, name)(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    # A window without a key may only scan the per-bucket carry table (at most `buckets` rows).
    for spec in windows_without_key(df):
        assert "_bucket" in spec, spec


def test_even_shards_are_numbered_without_one_task(spark, small_dir):
    df = layout.shard_evenly(read_clicks(spark, small_dir, ["seq"]))
    assert "Python" not in df._jdf.queryExecution().executedPlan().toString()
    assert all("_bucket" in spec for spec in windows_without_key(df))


def test_top_words_window_is_over_n_rows_only(spark, small_dir):
    df = batch.top_words(spark, small_dir)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "TakeOrderedAndProject" in plan and "limit=10" in plan


def test_scan_is_pruned_and_filtered(spark, small_dir):
    df = batch.url_views_tumbling(spark, small_dir)
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "PushedFilters: [IsNotNull(user_name), IsNotNull(url), IsNotNull(ts_ms)]" in formatted
    assert "ReadSchema: struct<user_name:string,url:string,ts_ms:bigint>" in formatted
