"""Places of pattern matches in texts, with built-in functions only.

Positions count code points; ends are exclusive. Between matches lie the parts
that ``split`` gives, so a match starts where the parts and matches before it end.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

from rillet.llm.text import let

BLOCK = 64
SPANS = "array<struct<start:int,rank:int,end:int,kind:string,hit:string>>"


def no_spans() -> Column:
    return F.array().cast(SPANS)


def _sums_before(numbers: Column) -> Column:
    """For each number of an array, the sum of those before it."""
    start = F.struct(F.lit(0).alias("sum"), F.array().cast("array<int>").alias("out"))
    return F.aggregate(numbers, start, lambda acc, n: F.struct(
        (acc["sum"] + n).alias("sum"), F.concat(acc["out"], F.array(acc["sum"])).alias("out")), lambda acc: acc["out"])


def placed(parts: Column) -> Column:
    """Parts of a text, structs with an int ``size``, as (at, part) with the place where each starts.

    Adding to an array copies it, so sums are built in blocks: the time follows the number of parts.
    """
    blocks = let(parts, lambda p: F.transform(F.sequence(F.lit(0), F.floor(F.size(p) / BLOCK).cast("int")),
                                              lambda i: F.slice(p, i * BLOCK + 1, BLOCK)))

    def joined(blocks: Column) -> Column:
        sizes = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda acc, p: acc + p["size"]))
        return F.flatten(F.zip_with(blocks, _sums_before(sizes), lambda b, start: F.zip_with(
            b, _sums_before(F.transform(b, lambda p: p["size"])),
            lambda part, at: F.struct((start + at).alias("at"), part.alias("part")))))

    return let(blocks, joined)


def match_spans(text: Column, pattern: str, kind: str, rank: int,
                valid: Callable[[Column], Column] | None = None) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` in a text that is not null.

    Matches that fail ``valid`` are dropped and not tried again from a later
    place. ``rank`` orders spans of several kinds that start together.
    """
    def part(gap: Column, hit: Column) -> Column:
        size = F.char_length(gap) + F.coalesce(F.char_length(hit), F.lit(0))
        return F.struct(size.alias("size"), F.char_length(gap).alias("gap"), hit.alias("hit"))

    def good(p: Column) -> Column:
        hit = p["part"]["hit"]
        return hit.isNotNull() if valid is None else hit.isNotNull() & F.coalesce(valid(hit), F.lit(False))

    parts = F.zip_with(F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), part)
    found = F.transform(F.filter(placed(parts), good), lambda p: F.struct(
        (p["at"] + p["part"]["gap"]).alias("start"), F.lit(rank).alias("rank"),
        (p["at"] + p["part"]["size"]).alias("end"), F.lit(kind).alias("kind"), p["part"]["hit"].alias("hit")))
    return F.when(text.rlike(pattern), found.cast(SPANS)).otherwise(no_spans())


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start and then rank, joined by commas."""
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
