"""Reminders of carts that were opened but not paid for, over a running click stream.

A cart is decided when the per-click watermark reaches its due time.  Which clicks answer it depends on
what had arrived by then.  So each cart or payment click keeps, besides its own time, the earliest cart
that it can still answer: one that is at most the waiting time older, and that was undecided when the
click arrived.  Whether a cart is answered is then a running minimum over the later clicks of its user, and
does not depend on where batches end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickweave.operators.running import running
from clickweave.operators.timers import click_maxima, fire_timers
from clickweave.streaming import runner, state
from clickweave.streaming.exact import ExactJob, Position

STEPS = T.StructType([T.StructField("user_name", T.StringType()), T.StructField("ts_ms", T.LongType()), T.StructField("is_cart", T.BooleanType()), T.StructField("answers_from", T.LongType())])
REMINDERS = T.StructType([T.StructField("user_name", T.StringType()), *(T.StructField(x, T.LongType()) for x in ("cart_ms", "due_ms", "seq"))])


class CartReminders(ExactJob):
    """One reminder for each cart that its user neither paid for nor opened again within ``wait_ms``.

    ``user_name, cart_ms, due_ms, seq``; ``seq`` is that of the click that decided it.  State is the cart
    and payment clicks that lie less than ``wait_ms`` before the watermark, or after it.
    """

    def __init__(self, folder: str, wait_ms: int = 1_800_000, delay_ms: int = 2_000, cart: str = "./cart", paid: str = "./pay", buckets: int | None = None):
        super().__init__(folder, delay_ms, buckets)
        self.wait_ms, self.cart, self.paid = wait_ms, cart, paid

    def handle(self, clicks: DataFrame, bounds: list, before: Position, after: Position, batch_id: int) -> None:
        spark = clicks.sparkSession
        seen = click_maxima(clicks, before.max_ts, self.buckets, bounds)
        undecided_from = F.col("_prior") - self.lag - self.wait_ms + 1
        steps = seen.where(F.col("url").isin(self.cart, self.paid)).select(
            "user_name", "ts_ms", (F.col("url") == self.cart).alias("is_cart"), F.greatest(F.col("ts_ms") - self.wait_ms, undecided_from).alias("answers_from"))
        in_time = steps.where(F.col("answers_from") <= F.col("ts_ms"))
        known = self.left_open(spark, "steps", batch_id - 1, STEPS).unionByName(in_time)
        known = known.groupBy("user_name", "ts_ms", "is_cart").agg(F.min("answers_from").alias("answers_from"))
        is_open = F.lit(True) if after.max_ts is None else F.col("ts_ms") + self.wait_ms > after.max_ts - self.lag
        self.write("steps", known.withColumn("open", is_open), batch_id)

        path = f"{self.folder}/steps/{runner.BATCH}={batch_id}"
        known = runner.read_written(spark, path, T.StructType([*STEPS.fields, T.StructField("open", T.BooleanType())]))
        none = F.lit(None).cast("bigint")
        due = self._unanswered(known).where(~F.col("open")).select("user_name", (F.col("ts_ms") + self.wait_ms).alias("time_ms"), none.alias("req_seq"), none.alias("_req_max"))
        sent = fire_timers(seen, due, self.lag, self.buckets)
        self.write("reminders", sent.select("user_name", (F.col("time_ms") - self.wait_ms).alias("cart_ms"), F.col("time_ms").alias("due_ms"), "seq", F.lit(False).alias("open")), batch_id)
        state.delete(spark, f"{path}/open=false")

    def _unanswered(self, steps: DataFrame) -> DataFrame:
        """Carts without a later cart, or a payment at their time or later, that answers them."""
        latest_first = steps.withColumn("_back", -F.col("ts_ms"))
        later = running(latest_first, F.col("answers_from"), "_answered_from", ["_back", "is_cart"], ["user_name"], "min", False, self.buckets)
        return later.where(F.col("is_cart") & F.coalesce(F.col("_answered_from") > F.col("ts_ms"), F.lit(True)))

    def result(self, spark: SparkSession) -> DataFrame:
        """All reminders; carts still undecided are decided as if the input had ended, with null ``seq``."""
        last = state.last_version(spark, self.folder, "position")
        at_end = self._unanswered(self.left_open(spark, "steps", last, STEPS))
        at_end = at_end.select("user_name", F.col("ts_ms").alias("cart_ms"), (F.col("ts_ms") + self.wait_ms).alias("due_ms"), F.lit(None).cast("bigint").alias("seq"))
        return self.rows(spark, "reminders", REMINDERS).unionByName(at_end)
