"""A key holding a third of all rows is spread over every order bucket, and results stay exact."""

from pyspark.sql import functions as F

from clickweave.operators import arrival
from clickweave.operators.running import add_order_bucket
from tests.helpers import bag, clicks


def hot_clicks(spark, n=3000):
    # Made-up clicks: user "hot" sends every third click, the rest are spread over 200 users.
    rows = [(10 * i + 3, "hot" if i % 3 == 0 else f"u{i % 200}", "./home", 1000 * i) for i in range(n)]
    return clicks(spark, rows)


def test_hot_user_spreads_over_buckets(spark):
    c = hot_clicks(spark)
    b = add_order_bucket(c, "seq", 6)
    per_bucket = [r["count"] for r in b.filter(F.col("user_name") == "hot").groupBy("_bucket").count().collect()]
    assert len(per_bucket) == 6
    assert max(per_bucket) <= 2 * min(per_bucket)


def test_hot_user_counts_exact(spark):
    c = hot_clicks(spark)
    got = arrival.running_user_click_count(c, 6).filter(F.col("user_name") == "hot").select("seq", "cnt").collect()
    assert bag(got) == bag([(10 * i + 3, i // 3 + 1) for i in range(0, 3000, 3)])
