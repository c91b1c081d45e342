"""Running values in a global or per-key order, without a single-task window.

``Window.orderBy(seq)`` with no partition puts every row in one task, and
``Window.partitionBy(user)`` puts a hot user's rows in one task.  Both are
avoided with two levels:

1. rows are cut into balanced, contiguous buckets of the order
   (``clickweave.functions.order``);
2. a small summary per (key, bucket) is aggregated map-side and scanned in
   bucket order, giving each bucket the value carried in from the buckets
   before it -- at most ``buckets`` rows per key;
3. a window partitioned by (key, bucket) finishes the job inside each bucket
   and is combined with the carried value.

The functions here take an associative aggregate (max, min or sum), so the
carried value and the in-bucket value combine exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickweave.functions.order import order_bounds, with_bucket
from clickweave.session import shuffle_partitions

_AGG = {"max": F.max, "min": F.min, "sum": F.sum}


def _combine(kind: str, carried: Column, local: Column) -> Column:
    if kind == "max":
        return F.greatest(carried, local)
    if kind == "min":
        return F.least(carried, local)
    return F.when(carried.isNull() & local.isNull(), F.lit(None)).otherwise(
        F.coalesce(carried, F.lit(0)) + F.coalesce(local, F.lit(0))
    )


def add_order_bucket(
    df: DataFrame, order_col: str, buckets: int | None = None, name: str = "_bucket", bounds: list | None = None
) -> DataFrame:
    """Add a balanced bucket column along ``order_col`` (see module doc).

    ``bounds`` reuses cut points computed earlier on the same order column
    (any increasing list keeps results exact; good cut points keep buckets even).
    """
    if bounds is None:
        n = buckets if buckets is not None else shuffle_partitions(df.sparkSession)
        bounds = order_bounds(df, order_col, n)
    return with_bucket(df, order_col, bounds, name)


def _null_safe_keys(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """Key columns that are never null (a default plus an is-null flag per key).

    Windows and joins then use the very same plain columns, so the join
    reuses the window's hash partitioning instead of shuffling again, and
    null keys still form their own group.
    """
    cols = []
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType
        default = F.lit("") if isinstance(dtype, T.StringType) else F.lit(0).cast(dtype)
        df = df.withColumn(f"_jk{i}", F.coalesce(F.col(k), default)).withColumn(f"_jn{i}", F.col(k).isNull())
        cols += [f"_jk{i}", f"_jn{i}"]
    return df, cols


def running(
    df: DataFrame,
    value: Column,
    out: str,
    order: Sequence[str],
    keys: Sequence[str] = (),
    kind: str = "max",
    inclusive: bool = True,
    buckets: int | None = None,
    bounds: list | None = None,
) -> DataFrame:
    """Add column ``out``: ``kind`` of ``value`` over the rows before each row.

    Rows are ordered by ``order`` (the first column decides the bucket, the
    rest break ties inside it) within each group of ``keys``.  With
    ``inclusive`` the row itself counts.  Rows with no earlier row get null
    (``kind='sum'`` included).  ``order`` must be unique within a key for the
    result to be well defined.
    """
    return running_many(df, [(value, out, kind)], order, keys, inclusive, buckets, bounds)


def running_many(
    df: DataFrame,
    specs: Sequence[tuple[Column, str, str]],
    order: Sequence[str],
    keys: Sequence[str] = (),
    inclusive: bool = True,
    buckets: int | None = None,
    bounds: list | None = None,
) -> DataFrame:
    """Several running values ``(value, out, kind)`` in one pass; see ``running``."""
    order = list(order)
    b = "_bucket"
    base, keys = _null_safe_keys(add_order_bucket(df, order[0], buckets, b, bounds), list(keys))
    names = []
    for i, (value, out, kind) in enumerate(specs):
        base = base.withColumn(f"_v{i}", value)
        names.append((f"_v{i}", out, _AGG[kind], kind))

    # In-bucket running values.  Partitioned by (keys, bucket): a hot key is
    # spread over all buckets.
    end = Window.currentRow if inclusive else -1
    w = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    data = base.select("*", *[agg(v).over(w).alias(f"{v}_local") for v, _, agg, _ in names])

    # Carried values from the buckets before: a small table of (keys, bucket).
    summary = base.groupBy(*keys, b).agg(*[agg(v).alias(f"{v}_b") for v, _, agg, _ in names])
    prior = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, b, *[agg(f"{v}_b").over(prior).alias(f"{v}_carry") for v, _, agg, _ in names])
    carried = [f"{v}_carry" for v, _, _, _ in names]
    if keys:
        joined = data.join(carry, [*keys, b], "left")
    else:
        # At most `buckets` rows: small by construction.
        joined = data.join(F.broadcast(carry), b, "left")
    for v, out, _, kind in names:
        joined = joined.withColumn(out, _combine(kind, F.col(f"{v}_carry"), F.col(f"{v}_local")))
    drop = [b, *keys] + [c for v, _, _, _ in names for c in (v, f"{v}_local", f"{v}_carry")]
    return joined.drop(*drop)


def running_count(
    df: DataFrame,
    out: str,
    order: Sequence[str],
    keys: Sequence[str] = (),
    buckets: int | None = None,
    bounds: list | None = None,
) -> DataFrame:
    """Add ``out``: 1, 2, ... per key in ``order`` (rows up to and including this one)."""
    return running(df, F.lit(1).cast("bigint"), out, order, keys, "sum", True, buckets, bounds)
