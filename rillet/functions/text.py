"""Column expressions for message text. All are built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Producers append " @ " and a UTC time with three fraction digits.
STAMP_SEPARATOR = " @ "
STAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def decode_utf8(col: Column | str) -> Column:
    """Bytes as UTF-8 text, each invalid byte sequence replaced by U+FFFD; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def split_tokens(line: Column | str) -> Column:
    """Split a line at single U+0020 spaces, as Java's ``String.split(" ")`` does.

    An empty line gives one empty token, a line of only spaces gives none, and
    otherwise trailing spaces are dropped and every single space separates
    (so two adjacent spaces leave an empty token). Tabs, line breaks and
    no-break spaces are not separators. Null gives null.
    """
    c = F.col(line) if isinstance(line, str) else line
    trimmed = F.rtrim(c)  # rtrim removes only U+0020
    return (F.when(c.isNull(), F.lit(None).cast("array<string>"))
            .when(c == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def stamp(text: Column | str, at: Column | str) -> Column:
    """``text + " @ " + at`` in UTC with milliseconds; null text stays null."""
    t = F.col(text) if isinstance(text, str) else text
    a = F.col(at) if isinstance(at, str) else at
    return F.concat(t, F.lit(STAMP_SEPARATOR), F.date_format(a, STAMP_FORMAT))
