"""Count windows over a click stream: one result per ``size`` clicks of a user.

State per user is two numbers: how many valid clicks were numbered so far,
and the seq of the first click of the group still open.  Per micro-batch the
batch's clicks are numbered per user with the two-level running count (a hot
user is spread over all tasks), offset by the carried count; complete groups
are emitted and the new state is written as the next version.  The result
is the same whatever the batch boundaries, and survives restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickweave.operators.running import running_count
from clickweave.operators.windows import valid_clicks
from clickweave.streaming import runner, state

USERS = T.StructType(
    [
        T.StructField("user_name", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("open_first_seq", T.LongType()),
    ]
)
GROUPS = T.StructType(
    [
        T.StructField("user_name", T.StringType()),
        T.StructField("window_no", T.LongType()),
        T.StructField("first_seq", T.LongType()),
        T.StructField("last_seq", T.LongType()),
        T.StructField("clicks", T.LongType()),
    ]
)


class CountWindowJob:
    def __init__(self, out_path: str, state_root: str, size: int = 10, buckets: int | None = None):
        self.out_path = out_path
        self.root = state_root
        self.size = size
        self.buckets = buckets

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        size = self.size
        prev = state.read_state(spark, self.root, "users", batch_id - 1, USERS)
        v = valid_clicks(batch).select("seq", "user_name")
        local = running_count(v, "_k", ["seq"], ["user_name"], self.buckets)
        p = prev.select(F.col("user_name").alias("_u"), F.col("count").alias("_c0"), "open_first_seq")
        numbered = local.join(p, local["user_name"] == p["_u"], "left").select(
            "seq", "user_name", (F.coalesce(F.col("_c0"), F.lit(0)) + F.col("_k")).alias("no"), "_c0", "open_first_seq"
        )
        state.write_state(numbered, self.root, "numbered", batch_id)
        numbered = spark.read.parquet(state.version_path(self.root, "numbered", batch_id))

        # First click of each group completed in this batch: in the batch, or carried.
        ends = numbered.filter(F.pmod(F.col("no"), F.lit(size)) == 0).select(
            "user_name", "open_first_seq", F.col("no").alias("end_no"), F.col("seq").alias("last_seq"),
            (F.col("no") - F.lit(size - 1)).alias("_start_no"),
        )
        starts = numbered.select(F.col("user_name").alias("_su"), F.col("no").alias("_sno"), F.col("seq").alias("_sseq"))
        groups = ends.join(
            starts, (ends["user_name"] == starts["_su"]) & (ends["_start_no"] == starts["_sno"]), "left"
        ).select(
            "user_name",
            (F.col("end_no") / size).cast("bigint").alias("window_no"),
            F.coalesce(F.col("_sseq"), F.col("open_first_seq")).alias("first_seq"),
            "last_seq",
            F.lit(size).cast("bigint").alias("clicks"),
        )
        runner.write_batch(groups, self.out_path, batch_id)

        # Next state: every user seen so far.
        touched = numbered.groupBy("user_name").agg(
            F.max("no").alias("count"), F.first("open_first_seq", ignorenulls=True).alias("_carried")
        )
        open_no = (F.floor(F.col("count") / size) * size + 1).cast("bigint")
        nxt = touched.join(
            starts, (touched["user_name"] == starts["_su"]) & (open_no == starts["_sno"]), "left"
        ).select(
            "user_name",
            "count",
            F.when(F.pmod(F.col("count"), F.lit(size)) == 0, F.lit(None).cast("bigint"))
            .otherwise(F.coalesce(F.col("_sseq"), F.col("_carried")))
            .alias("open_first_seq"),
        )
        untouched = prev.join(touched.select("user_name"), "user_name", "left_anti")
        state.write_state(untouched.unionByName(nxt), self.root, "users", batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        return runner.read_batches(spark, self.out_path, GROUPS).drop(runner.BATCH)


TAIL = T.StructType(
    [
        T.StructField("user_name", T.StringType()),
        T.StructField("no", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]
)
SLIDING = T.StructType(
    [
        T.StructField("user_name", T.StringType()),
        T.StructField("end_no", T.LongType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("first_seq", T.LongType()),
        T.StructField("last_seq", T.LongType()),
    ]
)


class SlidingCountWindowJob:
    """On every ``slide``-th click of a user, a result over its last ``size`` clicks.

    State per user: its last ``size - 1`` numbered clicks (at most that many
    rows), from which a window reaching back into earlier batches takes its
    first click.  Numbering per batch is the two-level running count, offset
    by the user's count so far.
    """

    def __init__(self, out_path: str, state_root: str, size: int = 10, slide: int = 2, buckets: int | None = None):
        self.out_path = out_path
        self.root = state_root
        self.size = size
        self.slide = slide
        self.buckets = buckets

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        size, slide = self.size, self.slide
        tail = state.read_state(spark, self.root, "tail", batch_id - 1, TAIL)
        counts = tail.groupBy("user_name").agg(F.max("no").alias("_c0"))
        v = valid_clicks(batch).select("seq", "user_name")
        local = running_count(v, "_k", ["seq"], ["user_name"], self.buckets)
        c = counts.select(F.col("user_name").alias("_u"), "_c0")
        numbered = local.join(c, local["user_name"] == c["_u"], "left").select(
            "user_name", (F.coalesce(F.col("_c0"), F.lit(0)) + F.col("_k")).alias("no"), "seq"
        )
        state.write_state(numbered, self.root, "numbered", batch_id)
        numbered = spark.read.parquet(state.version_path(self.root, "numbered", batch_id))

        known = tail.unionByName(numbered)
        ends = numbered.filter(F.pmod(F.col("no"), F.lit(slide)) == 0).select(
            "user_name", F.col("no").alias("end_no"), F.col("seq").alias("last_seq"),
            F.greatest(F.col("no") - F.lit(size - 1), F.lit(1)).alias("_start_no"),
        )
        starts = known.select(F.col("user_name").alias("_su"), F.col("no").alias("_sno"), F.col("seq").alias("first_seq"))
        out = ends.join(starts, (ends["user_name"] == starts["_su"]) & (ends["_start_no"] == starts["_sno"])).select(
            "user_name", "end_no", F.least(F.col("end_no"), F.lit(size)).cast("bigint").alias("clicks"), "first_seq", "last_seq"
        )
        runner.write_batch(out, self.out_path, batch_id)

        latest = known.groupBy("user_name").agg(F.max("no").alias("_top"))
        keep = known.join(latest, "user_name").filter(F.col("no") > F.col("_top") - F.lit(max(size - 1, 1))).drop("_top")
        state.write_state(keep, self.root, "tail", batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        return runner.read_batches(spark, self.out_path, SLIDING).drop(runner.BATCH)
