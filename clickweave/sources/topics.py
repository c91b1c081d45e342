"""Message topics: records of the ``clicks`` topic and consumer-group offsets.

``records`` frames have ``topic, topic_partition, record_offset,
record_value`` (as a consumer sees them); ``commits`` frames have
``group_id, topic, topic_partition, committed_offset, commit_ts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.clicks import event_text, parse_click_line
from clickweave.operators.running import running


def topic_records(records: DataFrame, topic: str = "clicks") -> DataFrame:
    return records.filter(F.col("topic") == F.lit(topic))


def parsed_records(records: DataFrame, topic: str = "clicks") -> DataFrame:
    """Records with ``_click`` parsed from ``record_value`` (null when it does not parse)."""
    return topic_records(records, topic).withColumn("_click", parse_click_line("record_value"))


def clicks_from_records(records: DataFrame, topic: str = "clicks") -> DataFrame:
    """One typed click per good record: topic_partition, record_offset, user_name, url, ts_ms.

    Null (tombstone) and unparsable values are left out; producer retries
    are separate records and stay.
    """
    p = parsed_records(records, topic)
    return p.filter(F.col("_click").isNotNull()).select(
        "topic_partition", "record_offset", "_click.user_name", "_click.url", "_click.ts_ms"
    )


def rejected_records(records: DataFrame, topic: str = "clicks") -> DataFrame:
    p = parsed_records(records, topic)
    return p.filter(F.col("_click").isNull()).select("topic_partition", "record_offset", "record_value")


def event_records(records: DataFrame, topic: str = "clicks") -> DataFrame:
    """Each good record rendered as Event text: topic_partition, record_offset, value."""
    c = clicks_from_records(records, topic)
    return c.select("topic_partition", "record_offset", event_text().alias("value"))


def group_positions(records: DataFrame, commits: DataFrame, group: str = "consumer-group", topic: str = "clicks") -> DataFrame:
    """Where a consumer group resumes in each partition: topic_partition, position.

    The position is the offset of the group's latest commit (latest
    commit_ts; equal times take the larger offset).  With no commit, or one
    outside ``[first offset, last offset + 1]``, it resets to latest: the
    last offset + 1.  Everything here is per partition, so small.
    """
    bounds = topic_records(records, topic).groupBy("topic_partition").agg(
        F.min("record_offset").alias("_first"), F.max("record_offset").alias("_last")
    )
    latest = (
        commits.filter((F.col("group_id") == F.lit(group)) & (F.col("topic") == F.lit(topic)))
        .groupBy("topic_partition")
        .agg(F.max(F.struct("commit_ts", "committed_offset"))["committed_offset"].alias("_committed"))
    )
    j = bounds.join(latest, "topic_partition", "left")
    usable = F.col("_committed").isNotNull() & (F.col("_committed") >= F.col("_first")) & (
        F.col("_committed") <= F.col("_last") + 1
    )
    return j.select("topic_partition", F.when(usable, F.col("_committed")).otherwise(F.col("_last") + 1).alias("position"))


def records_after_positions(
    records: DataFrame, commits: DataFrame, group: str = "consumer-group", topic: str = "clicks"
) -> DataFrame:
    """What the group reads on restart: topic_partition, record_offset, record_value.

    The positions table has one row per partition, so it is broadcast.
    """
    pos = group_positions(records, commits, group, topic)
    r = topic_records(records, topic)
    j = r.join(F.broadcast(pos), "topic_partition")
    return j.filter(F.col("record_offset") >= F.col("position")).select(
        "topic_partition", "record_offset", "record_value"
    )


def consumer_lag(records: DataFrame, commits: DataFrame, topic: str = "clicks", buckets: int | None = None) -> DataFrame:
    """How far each group was behind the end of a partition when it committed.

    ``group_id, topic_partition, commit_ts, committed_offset, end_offset, lag``, once for equal commits.
    The end is the offset after the last record appended by then, null if there was none; ``lag`` is then
    null too, and never negative.  Records and commits are merged along time and the end is a running
    maximum, so a busy partition is spread over tasks.
    """
    commit = ["group_id", "commit_ts", "committed_offset"]
    made = topic_records(commits, topic).select("topic_partition", *commit).distinct()
    made = made.withColumn("_at", F.unix_micros("commit_ts")).withColumn("_is_commit", F.lit(True))
    ends = topic_records(records, topic).groupBy("topic_partition", F.unix_micros("append_ts").alias("_at")).agg((F.max("record_offset") + 1).alias("_end"))
    merged = made.unionByName(ends.withColumn("_is_commit", F.lit(False)), allowMissingColumns=True)
    merged = running(merged, F.col("_end"), "end_offset", ["_at", "_is_commit"], ["topic_partition"], "max", True, buckets)
    behind = F.when(F.col("end_offset").isNotNull(), F.greatest(F.col("end_offset") - F.col("committed_offset"), F.lit(0).cast("bigint")))
    return merged.where("_is_commit").select("group_id", "topic_partition", "commit_ts", "committed_offset", "end_offset", behind.alias("lag"))


def kafka_stream(
    spark: SparkSession, servers: str, topic: str = "clicks", starting_offsets: str = "latest", **options: str
) -> DataFrame:
    """Subscribe to a Kafka topic as a stream of records with string values.

    Needs the Spark Kafka connector on the classpath; the caller supplies the
    bootstrap servers and any security options.  Columns match the ``records``
    frames above.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        "topic",
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("append_ts"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("record_value"),
    )

