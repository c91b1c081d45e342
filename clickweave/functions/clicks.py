"""Click expressions: validity, log-line parsing and rendering.

A click has ``user_name``, ``url`` and ``ts_ms`` (event time in epoch
milliseconds).  Jobs that count clicks use only valid ones, where none of the
three is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickweave.functions.text import trim_control

MS_PER_DAY = 86_400_000
DAYS_PER_400_YEARS = 146_097


def is_valid_click(user: str = "user_name", url: str = "url", ts: str = "ts_ms") -> Column:
    return F.col(user).isNotNull() & F.col(url).isNotNull() & F.col(ts).isNotNull()


def millis_text(ms: Column | str) -> Column:
    """Epoch milliseconds as UTC text ``yyyy-MM-dd HH:mm:ss.f``.

    The fraction keeps the milliseconds without trailing zeros but at least
    one digit: 1000 gives ``1970-01-01 00:00:01.0``, 1120 gives ``...01.12``.
    Every bigint has a text: years beyond 9999 have a plus sign before them,
    and years before year 1 count backwards from it.
    The result does not depend on the session time zone.  Null stays null.
    """
    ms = F.col(ms) if isinstance(ms, str) else ms
    rest = ms % F.lit(MS_PER_DAY)
    day = F.round((ms - rest) / F.lit(MS_PER_DAY)).cast("bigint") - F.when(rest < 0, 1).otherwise(0)
    in_day = F.pmod(ms, F.lit(MS_PER_DAY))
    # The calendar repeats every 400 years, which keeps the date itself in range.
    date = F.date_from_unix_date(F.pmod(day, F.lit(DAYS_PER_400_YEARS)).cast("int"))
    year = F.year(date) + 400 * F.floor(day / F.lit(DAYS_PER_400_YEARS))
    year = F.when(year > 0, year).otherwise(1 - year)
    year_text = F.when(year > 9999, F.concat(F.lit("+"), year.cast("string"))).otherwise(F.lpad(year.cast("string"), 4, "0"))
    digits = lambda value, n: F.lpad(value.cast("string"), n, "0")
    in_day = in_day.cast("int")
    frac = digits(in_day % 1000, 3)
    return F.concat(
        year_text,
        F.substring(date.cast("string"), 5, 6),  # "-MM-dd"
        F.lit(" "),
        digits((in_day / 3_600_000).cast("int"), 2),
        F.lit(":"),
        digits((in_day / 60_000).cast("int") % 60, 2),
        F.lit(":"),
        digits((in_day / 1000).cast("int") % 60, 2),
        F.lit("."),
        F.substring(frac, 1, 1),
        F.rtrim(F.substring(frac, 2, 2), F.lit("0")),
    )


def event_text(user: Column | str = "user_name", url: Column | str = "url", ts: Column | str = "ts_ms") -> Column:
    """Render a click as ``Event{user='U', url='L', timestamp=T}``.

    A null field renders as the text ``null``, as Java string concatenation does.
    """
    user = F.col(user) if isinstance(user, str) else user
    url = F.col(url) if isinstance(url, str) else url
    ts = F.col(ts) if isinstance(ts, str) else ts
    null = F.lit("null")
    return F.concat(
        F.lit("Event{user='"),
        F.coalesce(user, null),
        F.lit("', url='"),
        F.coalesce(url, null),
        F.lit("', timestamp="),
        F.coalesce(millis_text(ts), null),
        F.lit("}"),
    )


def parse_click_line(line: Column | str) -> Column:
    """Parse ``user, url, millis`` into ``struct<user_name, url, ts_ms>``.

    The line is split at every comma and trailing empty pieces are dropped;
    at least three pieces are needed.  Each piece is trimmed of U+0000 to
    U+0020.  The third must be a decimal integer with an optional sign that
    fits a bigint.  Pieces after the third are ignored.  A line that breaks a
    rule gives null (so does a null line).
    """
    line = F.col(line) if isinstance(line, str) else line
    pieces = F.split(F.regexp_replace(line, r",+\z", ""), ",")
    user = trim_control(F.get(pieces, 0))
    url = trim_control(F.get(pieces, 1))
    ts_text = trim_control(F.get(pieces, 2))
    ts = ts_text_cast(ts_text)
    ok = (F.size(pieces) >= 3) & ts.isNotNull()
    return F.when(ok, F.struct(user.alias("user_name"), url.alias("url"), ts.alias("ts_ms")))


def ts_text_cast(text: Column) -> Column:
    """A signed decimal integer text as bigint; null when malformed or out of range."""
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("bigint"))
