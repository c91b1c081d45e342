"""Text expressions with the semantics of plain Java string handling.

``\\z`` anchors are used instead of ``$`` on purpose: in Java regexes ``$``
also matches before a final line terminator such as a trailing ``\\r``, which
would change where a line ends.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_words(line: Column | str) -> Column:
    """Split a line at every single space, like ``String.split(" ")``.

    Trailing empty tokens are dropped and the other empty tokens are kept;
    an empty line gives one empty token and a line of spaces gives none.
    Case, punctuation, tabs and Unicode form stay inside the tokens.
    """
    line = F.col(line) if isinstance(line, str) else line
    body = F.regexp_replace(line, r" +\z", "")
    return F.when((line != F.lit("")) & (body == F.lit("")), F.array().cast("array<string>")).otherwise(
        F.split(body, " ")
    )


def trim_control(s: Column | str) -> Column:
    """Strip characters U+0000 to U+0020 at both ends, like ``String.trim()``."""
    s = F.col(s) if isinstance(s, str) else s
    return F.regexp_replace(s, r"^[\x00-\x20]+|[\x00-\x20]+\z", "")
