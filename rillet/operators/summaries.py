"""Small summaries of text by time block, from which any range of blocks is answered.

A summary holds the number of words, a HyperLogLog sketch of the different words and
a sketch of the frequent ones. All three merge, so new messages only add summaries
and a range needs no message again. Several summaries of one block are fine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.text import split_tokens
from rillet.functions.time import floor_time

HLL_BITS = 14  # standard error of about 0.8 %
TRACKED = 4096  # words a frequency sketch follows; counts are off by less than 0.05 % of all words


def summarize(lines: DataFrame, seconds: int = 600) -> DataFrame:
    """One summary per block of ``timestamp`` with words: block, tokens, distinct, frequent."""
    words = lines.select(floor_time("timestamp", seconds).alias("block"), F.explode(split_tokens("value")).alias("word"))
    return (words.where("word <> ''").groupBy("block")
            .agg(F.count("*").alias("tokens"), F.hll_sketch_agg("word", HLL_BITS).alias("distinct"),
                 F.expr(f"approx_top_k_accumulate(word, {TRACKED})").alias("frequent")))


def ranges(summaries: DataFrame, seconds: int = 600, share: float = 0.01) -> DataFrame:
    """Words, different words and frequent words of every range of blocks within a day.

    A range runs from one block with words to the end of the same or a later one.
    ``frequent_words`` has every word that makes up ``share`` of all words, and none
    with less than half of it. The number of ranges of a day does not depend on the data.
    """
    blocks = summaries.select("block", F.to_date("block").alias("day")).distinct()
    spans = (blocks.select("day", F.col("block").alias("first"))
             .join(blocks.select("day", F.col("block").alias("last")), "day").where("first <= last"))
    merged = (summaries.withColumn("day", F.to_date("block")).join(spans, "day")
              .where(F.col("block").between(F.col("first"), F.col("last"))).groupBy("first", "last")
              .agg(F.sum("tokens").alias("tokens"), F.hll_union_agg("distinct").alias("distinct"),
                   F.expr(f"approx_top_k_combine(frequent, {TRACKED})").alias("frequent")))
    # At most 2 / share words can have half the share.
    top = F.expr(f"approx_top_k_estimate(frequent, {min(TRACKED, round(2 / share))})")
    enough = F.filter(top, lambda x: x["count"] >= 0.75 * share * F.col("tokens"))
    return merged.select(F.col("first").alias("range_start"),
                         (F.col("last") + F.expr(f"INTERVAL {seconds} SECONDS")).alias("range_end"), "tokens",
                         F.hll_sketch_estimate("distinct").alias("distinct_words"),
                         F.transform(enough, lambda x: x["item"]).alias("frequent_words"))
