"""An hourly traffic table that is kept up to date by one run for each hour of arrival.

A run adds who was seen in which hour to ``visits``, and rewrites only those hours of the table that got new
clicks.  Visits are kept by hour of arrival and replaced as a whole, so a run that is repeated changes
nothing, whatever has run since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickweave.operators.windows import floor_to, valid_clicks
from clickweave.streaming import runner

HOUR = 3_600_000
VISITS = T.StructType([T.StructField("user_name", T.StringType()), *(T.StructField(x, T.LongType()) for x in ("clicks", "arrival", "hour_start"))])
TRAFFIC = T.StructType([T.StructField(x, T.LongType()) for x in ("hour_start", "clicks", "users", "revisions")])


def arrival_hours(clicks: DataFrame) -> list[int]:
    """The hours in which clicks arrived, as epoch milliseconds in order."""
    hours = clicks.where("ingest_ts is not null").select(floor_to(F.unix_millis("ingest_ts"), HOUR).alias("hour")).distinct()
    return sorted(row["hour"] for row in hours.collect())


def add_arrivals(clicks: DataFrame, arrival: int, folder: str) -> None:
    """Bring the table under ``folder`` up to date with the clicks that arrived in the hour ``arrival``."""
    spark = clicks.sparkSession
    arrived = clicks.where((F.col("ingest_ts") >= F.timestamp_millis(F.lit(arrival))) & (F.col("ingest_ts") < F.timestamp_millis(F.lit(arrival + HOUR))))
    seen = valid_clicks(arrived).groupBy(floor_to("ts_ms", HOUR).alias("hour_start"), "user_name").agg(F.count("*").alias("clicks"))
    seen.write.mode("overwrite").partitionBy("hour_start").parquet(f"{folder}/visits/arrival={arrival}")

    visits = runner.read_written(spark, f"{folder}/visits", VISITS)
    # One row for each folder of visits just written; it also keeps the scan to the folders of these hours.
    touched = F.broadcast(visits.where(F.col("arrival") == arrival).select("hour_start").distinct())
    hours = visits.join(touched, "hour_start", "left_semi").groupBy("hour_start").agg(
        F.sum("clicks").alias("clicks"), F.count_distinct("user_name").alias("users"), F.count_distinct("arrival").alias("revisions"))
    hours.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour_start").parquet(f"{folder}/hours")


def hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """The table: ``hour_start, clicks, users, revisions``; revisions are the runs that brought an hour clicks."""
    return runner.read_written(spark, f"{folder}/hours", TRAFFIC).select(*TRAFFIC.names)
