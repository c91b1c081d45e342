"""Native stateful streaming aggregations.

These use Spark's own state store and checkpoint: partial aggregation before
the shuffle, state per key, exactly-once progress.  Outputs of update-mode
queries are written per batch; a key's current value is the one from the
last batch that changed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickweave.functions.text import split_words
from clickweave.operators.windows import valid_clicks
from clickweave.session import settings
from clickweave.streaming import runner

USER_COUNTS = T.StructType([T.StructField("user_name", T.StringType()), T.StructField("cnt", T.LongType())])
WORD_COUNTS = T.StructType([T.StructField("word", T.StringType()), T.StructField("cnt", T.LongType())])
SESSIONS = T.StructType(
    [
        T.StructField("user_name", T.StringType()),
        T.StructField("session_start", T.LongType()),
        T.StructField("session_end", T.LongType()),
        T.StructField("clicks", T.LongType()),
    ]
)

#: With these, session windows merge the clicks of a task before they are shuffled by user, so that
#: the task that gets a busy user reads sessions, not clicks.  Smaller splits bound what a task merges.
MERGE_FIRST = {"spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true", "spark.sql.files.maxPartitionBytes": "16m"}


def user_click_totals(clicks: DataFrame) -> DataFrame:
    """Valid clicks per user, kept current (a streaming aggregation; event time plays no part)."""
    return valid_clicks(clicks).groupBy("user_name").agg(F.count(F.lit(1)).alias("cnt"))


def word_totals(lines: DataFrame, value: str = "value") -> DataFrame:
    """Occurrences per word over a stream of lines."""
    return lines.select(F.explode(split_words(value)).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def write_updates(aggregated: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Run an update-mode aggregation, writing each batch's changed rows to ``out_path``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        runner.write_batch(batch, out_path, batch_id)

    w = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
    )
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def current_values(spark: SparkSession, out_path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Each key's latest value across all update batches."""
    values = [f.name for f in schema.fields if f.name not in keys]
    return runner.latest_per_key(runner.read_batches(spark, out_path, schema), keys, values)


def user_sessions(clicks: DataFrame, gap: str = "2 seconds", delay: str = "2 seconds") -> DataFrame:
    """Per-user session windows with a bounded-delay watermark (append mode).

    Event time is ``ts_ms`` as a timestamp; clicks arriving after the
    watermark passed their session are dropped by Spark, and a session is
    emitted once the watermark passes its end.
    """
    v = valid_clicks(clicks).withColumn("ts", F.timestamp_millis("ts_ms"))
    s = (
        v.withWatermark("ts", delay)
        .groupBy("user_name", F.session_window("ts", gap).alias("s"))
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    return s.select(
        "user_name",
        F.unix_millis("s.start").alias("session_start"),
        F.unix_millis("s.end").alias("session_end"),
        "clicks",
    )


def write_sessions(sessions: DataFrame, out_path: str, checkpoint: str):
    """Run ``user_sessions`` over the input that is there, appending each closed session to ``out_path``."""
    w = sessions.writeStream.outputMode("append").format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
    with settings(sessions.sparkSession, MERGE_FIRST):
        return w.trigger(availableNow=True).start()


def user_max_timestamp(clicks: DataFrame) -> DataFrame:
    """Per user, the highest ts_ms so far and the URL of the first click to arrive.

    The streaming form of the running maximum: update mode emits each user's
    current value once per micro-batch instead of once per click.
    """
    return valid_clicks(clicks).groupBy("user_name").agg(
        F.max("ts_ms").alias("max_ts_ms"), F.min_by("url", "seq").alias("url")
    )


def user_max_by_timestamp(clicks: DataFrame) -> DataFrame:
    """Per user, the click with the highest ts_ms so far (the earlier arrival wins a tie)."""
    best = F.max(F.struct(F.col("ts_ms"), (-F.col("seq")).alias("neg_seq"), F.col("seq"), F.col("url")))
    return (
        valid_clicks(clicks)
        .groupBy("user_name")
        .agg(best.alias("_b"))
        .select("user_name", F.col("_b.seq").alias("best_seq"), F.col("_b.url").alias("url"), F.col("_b.ts_ms").alias("ts_ms"))
    )


def user_counts_with_last(clicks: DataFrame) -> DataFrame:
    """Per user, clicks so far and the seq of the latest: what the current leader is read from."""
    return valid_clicks(clicks).groupBy("user_name").agg(F.count(F.lit(1)).alias("cnt"), F.max("seq").alias("last_seq"))


def current_leader(counts: DataFrame) -> DataFrame:
    """The user with the most clicks; a tie goes to the user who reached the count latest.

    ``counts`` holds each user's current count and last seq.  Among users
    tied on the count, the one whose last click came latest reached it
    latest.  One aggregate row; partial maxima are combined map-side.
    """
    lead = F.max(F.struct(F.col("cnt"), F.col("last_seq"), F.col("user_name")))
    return counts.agg(lead.alias("_l")).select(
        F.col("_l.user_name").alias("leader_user"), F.col("_l.cnt").alias("leader_cnt"), F.col("_l.last_seq").alias("seq")
    )
