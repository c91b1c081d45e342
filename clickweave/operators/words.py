"""Word counts over lines of text.

Tokens follow ``String.split(" ")``: see ``clickweave.functions.split_words``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.text import split_words
from clickweave.operators.ranking import top_overall
from clickweave.operators.running import running_count


def tokens(lines: DataFrame, value: str = "value", keep: tuple = ("line_id",)) -> DataFrame:
    """One row per token: ``keep`` columns, pos (0-based) and word."""
    return lines.select(*keep, F.posexplode(split_words(value)).alias("pos", "word"))


def word_count(lines: DataFrame, value: str = "value") -> DataFrame:
    """Final count per word: word, cnt.  Partial counts are combined map-side,
    so a very frequent word costs one row per task before the shuffle."""
    words = lines.select(F.explode(split_words(value)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def running_word_count(
    lines: DataFrame, value: str = "value", line_id: str = "line_id", buckets: int | None = None
) -> DataFrame:
    """One row per token with the word's count so far, in (line_id, pos) order.

    Uses the two-level running count, so a very frequent word is spread over
    all line buckets instead of one task.
    """
    toks = tokens(lines, value, (line_id,))
    counted = running_count(toks, "running_cnt", [line_id, "pos"], ["word"], buckets)
    return counted.select(line_id, F.col("pos").cast("int"), "word", "running_cnt")


def top_words(lines: DataFrame, n: int = 10, value: str = "value") -> DataFrame:
    """The n most frequent words: rnk, word, cnt (ties by word, binary order)."""
    return top_overall(word_count(lines, value), "word", n).select("rnk", "word", "cnt")
