"""Writing string values to a Kafka topic (unkeyed), e.g. rendered events to ``events``.

Needs the Spark Kafka connector on the classpath; the caller supplies the
bootstrap servers.  Delivery is at-least-once, as with any Kafka sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def write_topic(values: DataFrame, servers: str, topic: str, checkpoint: str, **options: str) -> StreamingQuery:
    w = (
        values.select(F.col("value").cast("string").alias("value"))
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
    for k, v in options.items():
        w = w.option(k, v)
    return w.start()
