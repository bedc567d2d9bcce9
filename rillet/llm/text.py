"""Native column expressions on whole texts that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

SPACES = " \t\n\x0b\x0c\r"
SPACE_CLASS = r"[\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind a value that ``body`` uses many times, so that it is computed once per row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """Words between spaces, tabs and line breaks; null for a null text."""
    bare = F.btrim(text, F.lit(SPACES))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACE_CLASS + "+"))


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for a null text."""
    return F.coalesce(F.size(words(F.coalesce(text, F.lit("")))).cast("long"), F.lit(0))


def without_spaces(text: Column) -> Column:
    """The text without any space, tab or line break; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), SPACES, "")
