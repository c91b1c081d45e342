"""Appending clicks to a SQL table ``clicks(user, url)``.

Each micro-batch is appended with Spark's JDBC writer.  There is no key, so
a retried batch can append twice (at-least-once), as a plain append sink
does; ``batchsize`` is the JDBC batch size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def jdbc_rows(clicks: DataFrame) -> DataFrame:
    """The rows appended per click: user (= user_name) and url, nulls kept."""
    return clicks.select(F.col("user_name").alias("user"), F.col("url"))


def append_jdbc(
    clicks: DataFrame,
    url: str,
    checkpoint: str,
    table: str = "clicks",
    properties: dict | None = None,
    batch_size: int = 5000,
) -> StreamingQuery:
    """Stream clicks into ``table`` over JDBC; the caller supplies URL and credentials."""
    props = dict(properties or {})

    def handle(batch: DataFrame, batch_id: int) -> None:
        jdbc_rows(batch).write.option("batchsize", batch_size).jdbc(url, table, mode="append", properties=props)

    return clicks.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).start()
