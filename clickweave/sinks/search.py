"""One search document per click, indexed in ``clicks``.

The document has one member whose *name* is the user and whose value is the
URL (JSON null for a null URL); clicks with a null user are skipped.  The
document id is the click's seq, so re-sending a batch replaces documents
instead of duplicating them.

``ParquetIndex`` keeps documents as a table versioned per batch (replace by
id); ``bulk_index`` sends them from each partition with a client the caller
provides.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickweave.streaming import runner

DOCS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("doc", T.StringType())])


def click_documents(clicks: DataFrame) -> DataFrame:
    """doc_id (= seq) and doc (a one-member JSON object: user -> url)."""
    kept = clicks.filter(F.col("user_name").isNotNull())
    doc = F.to_json(F.create_map(F.col("user_name"), F.col("url")), {"ignoreNullFields": "false"})
    return kept.select(F.col("seq").alias("doc_id"), doc.alias("doc"))


class ParquetIndex:
    """Documents by id; a later write of the same id replaces the earlier one."""

    def __init__(self, path: str):
        self.path = path

    def write(self, docs: DataFrame, batch_id: int) -> None:
        runner.write_batch(docs, self.path, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return runner.latest_per_key(runner.read_batches(spark, self.path, DOCS), ["doc_id"], ["doc"])


def bulk_index(docs: DataFrame, make_client: Callable[[], object], index: str = "clicks", chunk: int = 500) -> None:
    """Bulk-index ``docs`` with ids; ``make_client().bulk(actions)`` runs on the executors."""

    def send(rows):
        client = make_client()
        actions = []
        for row in rows:
            actions.append({"index": {"_index": index, "_id": row["doc_id"]}})
            actions.append(row["doc"])
            if len(actions) >= 2 * chunk:
                client.bulk(actions)
                actions = []
        if actions:
            client.bulk(actions)

    docs.foreachPartition(send)
