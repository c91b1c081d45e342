"""Top-N rankings.

Per-window rankings use ``row_number`` over a window partitioned by the
window start; Spark plans the ``rnk <= n`` filter as a ``WindowGroupLimit``
that drops losing rows before the shuffle.  Ties are broken by the label in
binary (code point) order, so ranks are never shared and results are
deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.clicks import millis_text
from clickweave.operators.windows import url_views, user_clicks

RULE = "-" * 23
# Default heading of the text report: "window end time: " in Chinese.
REPORT_HEADING = "窗口结束时间: "


def top_n_per_group(df: DataFrame, group: str, label: str, n: int, score: str = "cnt") -> DataFrame:
    """Keep the ``n`` best rows per ``group``: ``score`` descending, then ``label``.

    Adds ``rnk`` (int, 1..n, never shared).
    """
    w = Window.partitionBy(group).orderBy(F.col(score).desc(), F.col(label).asc())
    return df.withColumn("rnk", F.row_number().over(w)).filter(F.col("rnk") <= n)


def top_urls(df: DataFrame, n: int = 2, size: int = 10_000, slide: int = 5_000) -> DataFrame:
    """The n most viewed URLs per sliding window: window_start, window_end, rnk, url, cnt."""
    ranked = top_n_per_group(url_views(df, size, slide), "window_start", "url", n)
    return ranked.select("window_start", "window_end", F.col("rnk").cast("int"), "url", "cnt")


def ranked_lists(ranked: DataFrame) -> DataFrame:
    """Fold ranked rows (at most n per window) into ``top: array<struct<url, cnt>>``."""
    return ranked.groupBy("window_start", "window_end").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rnk", "url", "cnt"))),
            lambda x: F.struct(x["url"].alias("url"), x["cnt"].alias("cnt")),
        ).alias("top")
    )


def top_urls_per_window(df: DataFrame, n: int = 2, size: int = 10_000, slide: int = 5_000) -> DataFrame:
    """One row per window with its ranked list: window_start, window_end, top."""
    return ranked_lists(top_urls(df, n, size, slide)).select("window_start", "window_end", "top")


def report_text(lists: DataFrame, heading: str = REPORT_HEADING) -> DataFrame:
    """Render each window's list as a printable block, every line ended by CR LF."""
    crlf = "\r\n"
    lines = F.array_join(
        F.transform(
            F.col("top"),
            lambda x, i: F.format_string(
                "No.%d url is %s count is %d" + crlf, (i + 1).cast("int"), x["url"], x["cnt"]
            ),
        ),
        "",
    )
    report = F.concat(
        F.lit(RULE + crlf),
        F.lit(heading),
        millis_text("window_end"),
        F.lit(crlf),
        lines,
        F.lit(RULE + crlf),
    )
    return lists.select("window_end", report.alias("report"))


def top_urls_report(
    df: DataFrame, n: int = 2, size: int = 10_000, slide: int = 5_000, heading: str = REPORT_HEADING
) -> DataFrame:
    """The top-URL lists as text blocks: window_end, report."""
    return report_text(top_urls_per_window(df, n, size, slide), heading)


def top_users_per_window(df: DataFrame, n: int = 2, size: int = 10_000) -> DataFrame:
    """The n most active users per tumbling window: window_start, window_end, rnk, user_name, cnt."""
    ranked = top_n_per_group(user_clicks(df, size), "window_start", "user_name", n)
    return ranked.select("window_start", "window_end", F.col("rnk").cast("int"), "user_name", "cnt")


def top_overall(counts: DataFrame, label: str, n: int, score: str = "cnt") -> DataFrame:
    """Global top n rows by ``score`` descending, then ``label``; adds ``rnk``.

    ``orderBy(...).limit(n)`` runs as a per-partition top-n followed by one
    merge of n rows per partition; only then are the n rows numbered.
    """
    top = counts.orderBy(F.col(score).desc(), F.col(label).asc()).limit(n)
    w = Window.orderBy(F.col(score).desc(), F.col(label).asc())
    return top.withColumn("rnk", F.row_number().over(w).cast("int"))
