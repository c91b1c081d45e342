"""Where jobs keep lineage cuts, stream checkpoints and state tables.

All of it lives under the shared folder named by ``spark.checkpoint.dir`` so
that any executor can read what another wrote.  The setting is read from the
session; only a local-mode session without it gets a folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Rows that a task groups at once where nearly every row is a group of its own.
TASK_ROWS = 1_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, as a Hadoop path."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickweave-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/clickweave/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Settings that hold for what is planned or started inside; then the session has its own again."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def shuffle_partitions(spark: SparkSession) -> int:
    try:
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    except (TypeError, ValueError):
        return 200


def row_partitions(df: DataFrame) -> int:
    """Into how many partitions to deal the rows of a table, so that a task's share does not grow with it."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // TASK_ROWS))
