"""Connected components of a large table of links."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.session import checkpoint_root, settings


def saved(table: DataFrame) -> DataFrame:
    """Write a table to the shared checkpoint folder, so that nothing above it runs again.

    What was shuffled to make it is deleted at once; else it would take disk space until the driver
    happens to collect its garbage.
    """
    checkpoint_root(table.sparkSession)
    with settings(table.sparkSession, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}):
        return table.select("*").checkpoint()


def components(links: DataFrame) -> DataFrame:
    """``node`` and its ``component``, the least node that links (``a``, ``b``) lead to.

    Each round links every neighbour of a node that is larger than it, and then every smaller one, to
    the least of them, until each component is a star.  Rows stay at about the number of links, and
    no task needs all of a large component.  Nodes without links are not in the result.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("to").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("to"))
        small = large.join(least, "a")
        moved = small.where("b > to").select(F.col("b").alias("a"), F.col("to").alias("b"))
        new = saved(moved.union(least.select("a", "to")).distinct())
        if new.exceptAll(edges).isEmpty() and edges.exceptAll(new).isEmpty():
            break
        edges = new
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
