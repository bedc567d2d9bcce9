"""Text messages: record values as lines, tokens, counts and stamps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.text import decode_utf8, split_tokens, stamp
from rillet.operators import ordered
from rillet.sources.records import dedup_records


def record_values(records: DataFrame, dedup: bool = True) -> DataFrame:
    """Each record's value as text (invalid UTF-8 as U+FFFD); null values skipped."""
    recs = dedup_records(records) if dedup else records
    return (recs.where(F.col("value").isNotNull())
            .select("partition", "offset", "timestamp", decode_utf8("value").alias("value")))


def record_metadata(records: DataFrame) -> DataFrame:
    """Key and value as text with partition and offset, as a console consumer lists them."""
    return records.select("topic", "partition", "offset", decode_utf8("key").alias("key"),
                          decode_utf8("value").alias("value"))


def split_words(lines: DataFrame, line_col: str = "value", keep: list[str] | None = None,
                with_pos: bool = True) -> DataFrame:
    """One row per token of each line (see ``split_tokens``), with its 0-based position."""
    keep = keep if keep is not None else [c for c in lines.columns if c != line_col]
    toks = split_tokens(line_col)
    if with_pos:
        return lines.select(*keep, F.posexplode(toks).alias("pos", "word"))
    return lines.select(*keep, F.explode(toks).alias("word"))


def word_counts(words: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Occurrences per word (and per ``by`` columns); partial counts before the shuffle."""
    return words.groupBy(*(by or []), "word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, by: list[str], k: int = 10) -> DataFrame:
    """The k most used non-empty words per group, ties by word in code-point order."""
    return ordered.top_k_per_group(counts.where(F.col("word") != ""), by,
                                   [F.col("count").desc(), F.col("word").asc()], k,
                                   salt_on=["word"])


def stamp_values(lines: DataFrame, at: Column | str, value_col: str = "value") -> DataFrame:
    """Append ``" @ "`` and the UTC time ``at`` to each message."""
    return lines.withColumn("stamped", stamp(value_col, at))


def expr_chain(df: DataFrame, steps: list[str | list[str]]) -> DataFrame:
    """Apply SQL expressions in order; each step replaces all columns.

    A step is one expression (or a list of expressions) over the previous
    step's columns. An empty chain is the identity.
    """
    def apply(acc: DataFrame, step: str | list[str]) -> DataFrame:
        return acc.selectExpr(*([step] if isinstance(step, str) else step))
    return reduce(apply, steps, df)

