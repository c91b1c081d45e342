"""Column expressions used across the jobs.  None of them needs a Python UDF."""

from clickweave.functions.clicks import (
    event_text,
    is_valid_click,
    millis_text,
    parse_click_line,
)
from clickweave.functions.order import bucket_of, order_bounds, with_bucket
from clickweave.functions.text import split_words, trim_control

__all__ = [
    "bucket_of",
    "event_text",
    "is_valid_click",
    "millis_text",
    "order_bounds",
    "parse_click_line",
    "split_words",
    "trim_control",
    "with_bucket",
]
