"""Greedy three-line address wrap, expressed as regular expressions.

Words are separated by runs of Unicode whitespace and rejoined with single
spaces; lengths count code points. Line 1 is the longest leading run of words
within its width, and is empty when the first word alone is too long. Lines 2
and 3 always take their first word and add words while they stay within their
width, so a single long word may exceed it. Words that do not fit on three
lines are returned as the overflow. Everything runs as ``regexp_replace`` and
``regexp_extract`` inside Spark's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Unicode (and Python's str.split) treat as whitespace.
UNICODE_WHITESPACE_CLASS = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def collapse_whitespace(c: Column) -> Column:
    """NULL-safe: runs of Unicode whitespace become one space, ends trimmed."""
    return F.trim(F.regexp_replace(F.coalesce(c.cast("string"), F.lit("")), UNICODE_WHITESPACE_CLASS + "+", " "))


def wrap_pattern(widths: tuple[int, int, int]) -> str:
    """Regex whose groups 1-3 are the lines and group 4 the overflow of a collapsed text."""
    w1, w2, w3 = widths
    return (
        rf"^(?:(.{{1,{w1}}})(?: |$))?"
        rf"(?:(.{{1,{w2}}}|[^ ]+)(?: |$))?"
        rf"(?:(.{{1,{w3}}}|[^ ]+)(?: |$))?"
        r"(.*)$"
    )


def wrap_lines(c: Column, widths: tuple[int, int, int] = (60, 40, 40)) -> list[Column]:
    """Return ``[line1, line2, line3, overflow]``; each is '' when empty, never NULL."""
    text = collapse_whitespace(c)
    pattern = wrap_pattern(widths)
    # regexp_extract yields '' for a group that did not take part in the match.
    return [F.regexp_extract(text, pattern, i) for i in (1, 2, 3, 4)]
