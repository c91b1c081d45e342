"""User functions, for logic the built-in expressions cannot state.

These are the slow path: each runs Python over Arrow batches.  Every one
here has a built-in equivalent in this package and is tested to give the
same result, so they also serve as templates:

* ``is_user`` / ``user_and_one``  scalar pandas UDFs (filter, projection)
* ``ExpandFields``               a Python table function: zero or more rows per click
* ``project_per_partition``      per-task setup and teardown with ``mapInPandas``
* ``mean_time_udaf``             a grouped-aggregate pandas UDF (no partial aggregation:
                                 each group is gathered in one task, so keep groups bounded,
                                 as a per-user 10 s window is)
* ``distinct_users_per_window``  a function that sees a window's rows (``applyInPandas``)
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf, udtf

from clickweave.operators.windows import floor_to, valid_clicks


def is_user(name: str):
    @pandas_udf(T.BooleanType())
    def match(users: pd.Series) -> pd.Series:
        return (users == name).fillna(False).astype(bool)

    return match


@pandas_udf(T.LongType())
def one(users: pd.Series) -> pd.Series:
    return pd.Series(1, index=users.index, dtype="int64")


def user_and_one(df: DataFrame) -> DataFrame:
    return df.select("seq", "user_name", "url", one("user_name").alias("one"))


@udtf(returnType=T.StructType([T.StructField("pos", T.IntegerType()), T.StructField("value", T.StringType())]))
class ExpandFields:
    """The user for ``name_a``'s clicks, user, URL and time for ``name_b``'s, nothing else."""

    def eval(self, user: str, url: str, ts_ms: int, name_a: str, name_b: str):
        if user is not None and user == name_a:
            yield 0, user
        elif user is not None and user == name_b:
            yield 0, user
            yield 1, url
            yield 2, None if ts_ms is None else str(ts_ms)


def expand_with_udtf(df: DataFrame, name_a: str = "Tom", name_b: str = "Rot") -> DataFrame:
    call = ExpandFields(
        F.col("user_name").outer(), F.col("url").outer(), F.col("ts_ms").outer(), F.lit(name_a), F.lit(name_b)
    )
    return df.lateralJoin(call).select("seq", "pos", "value")


def project_per_partition(df: DataFrame) -> DataFrame:
    """seq, user_name, url, one, task: set up once per task, clean up in ``finally``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        task = ctx.partitionId() if ctx is not None else -1
        try:
            for b in batches:
                yield pd.DataFrame(
                    {"seq": b["seq"], "user_name": b["user_name"], "url": b["url"], "one": 1, "task": task}
                )
        finally:
            pass

    return df.select("seq", "user_name", "url").mapInPandas(
        run, "seq bigint, user_name string, url string, one bigint, task int"
    )


@pandas_udf(T.LongType())
def _floor_mean(ts: pd.Series) -> int:
    return int(sum(int(x) for x in ts) // len(ts))


def mean_time_udaf(df: DataFrame, size: int = 10_000) -> DataFrame:
    v = valid_clicks(df)
    return v.groupBy("user_name", floor_to("ts_ms", size).alias("window_start")).agg(_floor_mean("ts_ms").alias("mean_ms"))


def distinct_users_per_window(df: DataFrame, size: int = 10_000) -> DataFrame:
    """Distinct users per window from a function that sees each window's rows."""

    def per_window(pdf: pd.DataFrame) -> pd.DataFrame:
        start = int(pdf["window_start"].iloc[0])
        return pd.DataFrame({"window_start": [start], "window_end": [start + size], "uv": [pdf["user_name"].nunique()]})

    v = valid_clicks(df).select("user_name", floor_to("ts_ms", size).alias("window_start"))
    return v.groupBy("window_start").applyInPandas(per_window, "window_start bigint, window_end bigint, uv bigint")
