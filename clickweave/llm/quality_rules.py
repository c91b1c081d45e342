"""Clean documents line by line, then drop those that lose too much text.

Only built-in functions are used, so Spark does all of it inside the JVM.
"""
from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"

#: Sentences end like this; closing quotes and brackets may follow.
SENTENCE_END = r"[.!?…。！？:;]['\"»”’)\]]*[\x20\x09-\x0D]*$"
#: Marks that stand between the entries of menus and breadcrumbs.
MENU_MARK = r"(?:^|[\x20\x09-\x0D])(?:\||>|»|›|·|•|/)(?=[\x20\x09-\x0D]|$)"
#: What sites say on every page.
BOILERPLATE = (
    r"(?i)\b(?:accept (?:all )?cookies|we use cookies|cookie (?:policy|settings)|privacy policy|terms of (?:use|service)|enable javascript|"
    r"javascript (?:is|must be) |sign up for our|subscribe to our|log ?in or register|skip to (?:main )?content|back to top|share (?:this )?on (?:facebook|twitter))"
)
#: Characters that sentences hardly use.
SYMBOLS = r"[#*$%&|<>]"

#: Share of its words that a document must keep.
LEAST_KEPT = 0.5


def let(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result(value)`` with ``value`` computed once, however often ``result`` uses it."""
    return F.get(F.transform(F.array(value), result), F.lit(0))


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"({WORD}+)"), F.lit(1))


def _size(values: Column) -> Column:
    return F.size(values).cast("long")


def repeated_words(found: Column, window: int = 3) -> Column:
    """How many words lie in runs of ``window`` words that the text has twice or more."""
    runs = F.transform(found, lambda x, k: F.xxhash64(x, *(F.get(found, k + n) for n in range(1, window))))
    runs = F.slice(runs, F.lit(1), F.greatest(F.size(found) - (window - 1), F.lit(0)))

    def in_order(runs: Column) -> Column:
        """Places of the repeated runs: equal runs are neighbours once sorted."""
        def again(entries: Column) -> Column:
            same = lambda x, k: F.coalesce(x["run"] == F.get(entries, k)["run"], F.lit(False))
            return F.sort_array(F.transform(F.filter(entries, lambda x, k: same(x, k + 1) | same(x, k - 1)), lambda x: x["at"]))

        return let(F.sort_array(F.transform(runs, lambda x, k: F.struct(x.alias("run"), k.alias("at")))), again)

    def covered(places: Column) -> Column:
        new = F.transform(places, lambda x, k: F.least(F.lit(window), F.coalesce(F.get(places, k + 1) - x, F.lit(window))))
        return F.aggregate(new, F.lit(0).cast("long"), lambda total, x: total + x)

    return let(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), let(in_order(r), covered)).otherwise(F.lit(0).cast("long")))


def good_line(line: Column) -> Column:
    """Whether a line reads like text: it ends a sentence or is long, and is no menu, symbols or boilerplate."""
    length = F.length(line)
    sentence = line.rlike(SENTENCE_END) | (length >= 200)
    menu = F.size(F.regexp_extract_all(line, F.lit(f"({MENU_MARK})"), F.lit(1))) >= 3
    symbols = 10 * (length - F.length(F.regexp_replace(line, SYMBOLS, ""))) > length
    return sentence & ~menu & ~symbols & ~(line.rlike(BOILERPLATE) & (length < 300))


def clean_lines(documents: DataFrame, text: str = "text", into: str = "quality", least_words: int = 50, least_kept: float = LEAST_KEPT) -> DataFrame:
    """Documents with a struct column ``into`` about the quality of their texts.

    It has ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier one), ``n_repeat_words`` (words in three-word runs that the text repeats),
    ``clean`` (the lines that pass all line rules), ``n_kept_words``, ``base_failed`` (under
    ``least_words`` words, or over half of them repeated) and ``kept``: the document passes, and its
    clean lines have at least ``least_kept`` of its words.

    A null text counts like an empty one; both fail.  A column that is already called ``into`` is replaced.
    """
    own = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(own, "\n", -1), lambda x: x.rlike(WORD))
    clean = F.array_join(F.filter(lines, good_line), "\n")

    def measured(found: Column) -> Column:
        return F.struct(
            _size(found).alias("n_words"), F.length(F.array_join(found, "")).cast("long").alias("word_chars"), repeated_words(found).alias("n_repeat_words"))

    counts = F.struct(
        (F.length(own) - F.length(F.regexp_replace(own, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: _size(x) - _size(F.array_distinct(x))).alias("n_dup_lines"), clean.alias("clean"))

    def judged(a: Column, b: Column, kept_words: Column) -> Column:
        failed = (a["n_words"] < least_words) | (100 * a["n_repeat_words"] > 50 * a["n_words"])
        return F.struct(
            a["n_words"].alias("n_words"), a["word_chars"].alias("word_chars"), b["n_symbols"].alias("n_symbols"), b["n_dup_lines"].alias("n_dup_lines"),
            a["n_repeat_words"].alias("n_repeat_words"), b["clean"].alias("clean"), kept_words.alias("n_kept_words"), failed.alias("base_failed"),
            (~failed & (kept_words >= least_kept * a["n_words"])).alias("kept"))

    result = let(let(words(own), measured), lambda a: let(counts, lambda b: let(_size(words(b["clean"])), lambda n: judged(a, b, n))))
    return documents.withColumn(into, result)
