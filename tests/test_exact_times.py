"""Times over the whole bigint range and exact means; the numbers are made up for the tests."""
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from clickweave.functions.clicks import millis_text
from clickweave.operators.windows import user_mean_time
from clickweave.streaming.runner import read_written
from tests.helpers import seq_clicks


def test_every_bigint_has_a_time_text(spark):
    cases = {
        0: "1970-01-01 00:00:00.0", -1: "1969-12-31 23:59:59.999", 1120: "1970-01-01 00:00:01.12", 1_772_409_600_000_000: "+58135-06-05 00:00:00.0",
        -62_135_596_800_000: "0001-01-01 00:00:00.0",
    }
    days = [-719_000, -1, 365, 11_016, 59_000, 2_900_000]
    cases |= {d * 86_400_000 + 1: datetime.fromtimestamp(0, UTC).fromordinal(719_163 + d).strftime("%Y-%m-%d").zfill(10) + " 00:00:00.001" for d in days}
    found = dict(map(tuple, spark.createDataFrame([(k,) for k in cases], "t bigint").select("t", millis_text("t")).collect()))
    assert found == cases
    extreme = [-(2**63), 2**63 - 1, 1_772_409_600_000_000_000]
    texts = [r[0] for r in spark.createDataFrame([(k,) for k in extreme], "t bigint").select(millis_text("t")).collect()]
    assert texts[0].startswith("+292275056-05-16 16:47:04.192") and texts[1].startswith("+292278994-08-17 07:12:55.807") and all(texts)


def test_mean_is_the_exact_floor(spark):
    mean = lambda clicks: user_mean_time(clicks).select("mean_ms").first()[0]
    assert mean(seq_clicks(spark, [("a", "u", -1), ("a", "u", -2)])) == -2
    assert mean(seq_clicks(spark, [("a", "u", 1), ("a", "u", 2)])) == 1
    many = spark.range(3_000_000).select(F.col("id").alias("seq"), F.lit("a").alias("user_name"), F.lit("u").alias("url"), F.when(F.col("id") == 0, 1).otherwise(2).cast("bigint").alias("ts_ms"))
    assert mean(many) == 1


def test_only_a_missing_folder_is_empty(spark, scratch):
    schema = spark.range(1).schema
    assert read_written(spark, f"{scratch}/none", schema).count() == 0
    with pytest.raises(Exception, match="nosuchscheme"):
        read_written(spark, "nosuchscheme://folder", schema)
