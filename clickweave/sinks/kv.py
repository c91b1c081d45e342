"""A user-to-last-URL hash in a key-value store.

Each click sets field ``user_name`` of hash ``clicks`` to its URL, so the last click to *arrive*
(largest seq) wins.  Per batch only the winner of each user is written (``max_by(url, seq)``,
combined map-side), so a hot user costs one write per batch.  Fields are byte-exact: no trimming or
case folding.

``write_redis_hash`` sends the winners from each partition, and ``with_last_url`` looks users up, with a
client that the caller provides; ``HashFiles`` reads a hash from files where there is no server.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HASH = T.StructType([T.StructField("field", T.StringType()), T.StructField("value", T.StringType())])


def last_url_per_user(clicks: DataFrame) -> DataFrame:
    """The winning URL per user in a batch: field, value.  Rows with a null user or URL are skipped."""
    kept = clicks.filter(F.col("user_name").isNotNull() & F.col("url").isNotNull())
    return kept.groupBy(F.col("user_name").alias("field")).agg(F.max_by("url", "seq").alias("value"))


def merge_hash(old: DataFrame, updates: DataFrame) -> DataFrame:
    """Fields in ``updates`` take their new value; all other fields keep theirs."""
    keep = old.join(updates.select("field"), "field", "left_anti")
    return keep.unionByName(updates.select("field", "value"))


def write_hash_files(hash: DataFrame, path: str) -> None:
    """Write a hash as Parquet files sorted by field, for ``HashFiles``."""
    hash.select("field", "value").repartitionByRange("field").sortWithinPartitions("field").write.parquet(path)


class HashFiles:
    """Reads single fields of a hash from files that all executors can open."""

    def __init__(self, path: str):
        import pyarrow.dataset

        self.files = pyarrow.dataset.dataset(re.sub("^file:/+", "/", path), format="parquet")

    def get(self, fields: list[str]) -> dict[str, str]:
        """The values of those fields that exist.  Only parts of the files that may hold them are read."""
        import pyarrow.compute as pc

        found = self.files.to_table(filter=pc.field("field").isin(pa.array(fields, pa.string())))
        return dict(zip(found["field"].to_pylist(), found["value"].to_pylist(), strict=True))

    def close(self) -> None:
        self.files = None


def with_last_url(clicks: DataFrame, open_store: Callable[[], object]) -> DataFrame:
    """Each click with ``known``, whether the store has its user, and ``last_url``, the value there.

    ``open_store`` runs on the executors and gives an object with ``get(fields)`` and ``close()``.  A task
    opens the store once, before its first click, and closes it when it ends, also after an error.  It
    asks for the different users of each Arrow batch at once.  A null user is not known.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    clicks = clicks.drop("known", "last_url")
    schema = T.StructType([*clicks.schema.fields, T.StructField("known", T.BooleanType()), T.StructField("last_url", T.StringType())])
    arrow = to_arrow_schema(schema)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = open_store()
        try:
            for batch in batches:
                users = batch.column("user_name")
                found = store.get(users.unique().drop_null().to_pylist())
                users = users.to_pylist()
                added = [pa.array([x in found for x in users], pa.bool_()), pa.array([found.get(x) for x in users], pa.string())]
                yield pa.RecordBatch.from_arrays([*batch.columns, *added], schema=arrow)
        finally:
            store.close()

    return clicks.mapInArrow(look_up, schema)


def write_redis_hash(updates: DataFrame, make_client: Callable[[], object], key: str = "clicks") -> None:
    """Send ``HSET key field value`` for every row, one client and pipeline per partition.

    ``make_client`` builds a client with ``pipeline()`` (as the ``redis``
    package's does); it runs on the executors.
    """

    def send(rows):
        client = make_client()
        pipe = client.pipeline()
        for i, row in enumerate(rows, 1):
            pipe.hset(key, row["field"], row["value"])
            if i % 1000 == 0:
                pipe.execute()
        pipe.execute()

    updates.foreachPartition(send)
