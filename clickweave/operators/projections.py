"""Stateless per-click transforms: projections, filters and row expansion.

All of them are narrow (no shuffle) and work unchanged on streaming frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_fields(df: DataFrame) -> DataFrame:
    """One row per click: seq, user_name, url and a constant one (bigint)."""
    return df.select("seq", "user_name", "url", F.lit(1).cast("bigint").alias("one"))


def filter_user(df: DataFrame, name: str) -> DataFrame:
    """Rows whose user_name equals ``name`` exactly; a null user never matches."""
    return df.filter(F.col("user_name") == F.lit(name))


def _fields():
    return F.array(F.col("user_name"), F.col("url"), F.col("ts_ms").cast("string"))


def unpivot_fields(df: DataFrame) -> DataFrame:
    """Three rows per click: (seq, 0, user_name), (seq, 1, url), (seq, 2, ts_ms as text)."""
    return df.select("seq", F.posexplode(_fields()).alias("pos", "value"))


def conditional_expand(df: DataFrame, name_a: str = "Tom", name_b: str = "Rot") -> DataFrame:
    """The user for ``name_a``'s clicks, all three fields for ``name_b``'s, nothing else.

    A null array from the ``when`` gives no rows, so other users vanish
    without a separate filter.
    """
    user = F.col("user_name")
    arr = F.when(user == F.lit(name_a), F.array(user)).when(user == F.lit(name_b), _fields())
    return df.select("seq", F.posexplode(arr).alias("pos", "value"))


def click_messages(df: DataFrame, name: str = "Rot") -> DataFrame:
    """For ``name``'s clicks, ``user_name + "click" + url``; a null url renders as ``null``."""
    msg = F.concat(F.col("user_name"), F.lit("click"), F.coalesce(F.col("url"), F.lit("null")))
    return filter_user(df, name).select("seq", msg.alias("message"))
