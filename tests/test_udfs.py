"""Each user-function template equals its built-in form."""

from clickweave.operators import projections, udfs, windows
from clickweave.sources.generate import generate_clicks
from tests.helpers import rows_of


def demo(spark):
    return generate_clicks(spark, 500, seed=7, step_ms=137, jitter_ms=5000)


def test_generator_is_seeded_and_numbers_users_and_pages(spark):
    a, b = demo(spark), demo(spark)
    assert rows_of(a) == rows_of(b)
    users = {r[0] for r in a.select("user_name").distinct().collect()}
    urls = {r[0] for r in a.select("url").distinct().collect()}
    assert users == {f"user{k}" for k in range(10)} and urls == {f"./page{k}" for k in range(6)}


def test_scalar_udfs(spark):
    c = demo(spark)
    assert rows_of(c.filter(udfs.is_user("user3")("user_name"))) == rows_of(projections.filter_user(c, "user3"))
    assert rows_of(udfs.user_and_one(c)) == rows_of(projections.project_fields(c))


def test_table_function(spark):
    c = demo(spark)
    assert rows_of(udfs.expand_with_udtf(c, "user0", "user3")) == rows_of(projections.conditional_expand(c, "user0", "user3"))


def test_partition_setup(spark):
    c = demo(spark)
    assert rows_of(udfs.project_per_partition(c).drop("task")) == rows_of(projections.project_fields(c))


def test_grouped_functions(spark):
    c = demo(spark)
    assert rows_of(udfs.mean_time_udaf(c)) == rows_of(windows.user_mean_time(c), "user_name", "window_start", "mean_ms")
    assert rows_of(udfs.distinct_users_per_window(c)) == rows_of(windows.unique_visitors(c))
