"""Scalar column expressions.

All helpers return built-in Catalyst expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number as text: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent. Anything else -- "n/a",
# "NaN", "Infinity", Java suffixes such as "1.5f" -- is not a usable number.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Timestamp text used by the news feed for time_published, always UTC.
PUBLISHED_FORMAT = "yyyyMMdd'T'HHmmss"

# HTML entities decoded in table cells, as (entity, character). "&amp;" comes
# last so that an escaped entity such as "&amp;lt;" decodes to "&lt;" only.
HTML_ENTITIES = [
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#39;", "'"),
    ("&amp;", "&"),
]

_POS_INF = float("inf")


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks.

    ``trim`` only removes the space character, so a regex is used instead.
    """
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def finite_or_null(c: Column) -> Column:
    """NaN and +/-infinity become NULL; other values pass through."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(_POS_INF)), c)


def decimal_text_to_double(c: Column) -> Column:
    """Parse decimal text (surrounding white space ignored) as a finite double, else NULL."""
    text = strip_whitespace(c)
    parsed = F.when(text.rlike(DECIMAL_TEXT_PATTERN), text.try_cast("double"))
    return finite_or_null(parsed)


def decimal_text_to_float(c: Column) -> Column:
    """Parse decimal text rounded to the nearest 32-bit float; NULL unless finite.

    Text that overflows a 32-bit float becomes infinity and is therefore unusable.
    """
    text = strip_whitespace(c)
    parsed = F.when(text.rlike(DECIMAL_TEXT_PATTERN), text.try_cast("float"))
    return finite_or_null(parsed)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def published_timestamp(c: Column) -> Column:
    """Read ``yyyyMMddTHHmmss`` UTC text as a timestamp; malformed text gives NULL."""
    return F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit(PUBLISHED_FORMAT + "X"))


def published_date(c: Column) -> Column:
    """UTC publish date of ``yyyyMMddTHHmmss`` text."""
    return utc_date(published_timestamp(c))


def quarter_start(d: Column) -> Column:
    """First day of the calendar quarter containing a date."""
    return F.trunc(d, "quarter")


def html_cell_text(cell: Column) -> Column:
    """Visible text of an HTML table cell: tags removed, entities decoded, white space stripped."""
    text = F.regexp_replace(cell, r"<[^>]*>", "")
    for entity, char in HTML_ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(char))
    return strip_whitespace(text)
