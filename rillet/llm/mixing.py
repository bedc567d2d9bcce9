"""Mixing sources to target weights by pivotal dependent rounding.

A source's target is a number of words; target / size is how often each of its
documents should be taken on average, mostly a fraction. The whole part is taken
outright. The fractions are rounded in pairs: a random amount of words moves from
one document to the other until one of them is taken fully or not at all, so the
words of the source stay the same at every step. Each small group of documents
leaves one open fraction; these meet in groups again, level by level, until one
document per source is rounded alone.

Documents without words carry no words and are taken the whole number of times.
Rows with a null source form a source of their own. Repeated rows count each.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from rillet.llm.text import word_count

FAN_IN = 64
_OPEN = "doc_id long, size long, source string, bucket long, copies long, share double"


def source_targets(sizes: DataFrame, weights: DataFrame, *, total_share: float, most: float) -> DataFrame:
    """Target words per source: shares by weight of ``total_share`` times all words.

    ``sizes`` has (source, source_size), ``weights`` (source, weight), each one
    row per source. No target passes ``most`` times its source; what is cut off is
    shared again by weight. With sources sorted by the share at which they fill
    up, those before some point are full and the others share the rest.
    """
    s = sizes.alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")))
    s = s.select("s.source", "source_size", "weight", (most * F.col("source_size")).alias("cap"))
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("cap") / F.col("weight"), F.col("source"))
    before, all_rows = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    budget = F.least(total_share * F.sum("source_size").over(all_rows), F.sum("cap").over(all_rows))
    rest = budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    s = s.withColumn("level", rest / open_weight)
    # The level at the first source that does not fill up holds for all after it.
    filled = F.col("cap") <= F.col("level") * F.col("weight")
    s = s.withColumn("open_level", F.max(F.when(~filled, F.col("level"))).over(all_rows))
    return s.select("source", "source_size",
                    F.least("cap", F.coalesce(F.col("open_level") * F.col("weight"), F.col("cap"))).alias("target"))


def _settle(level: int, last: bool) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Round the open shares of one group in pairs; one share stays open unless ``last``."""

    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable", na_position="last")
        size, share = pdf["size"].tolist(), pdf["share"].tolist()
        taken = [0] * len(size)
        draws = np.random.default_rng(zlib.crc32(repr((level, *key)).encode())).random(len(size)).tolist()
        i = 0
        for j in range(1, len(size)):
            up = min((1 - share[i]) * size[i], share[j] * size[j])  # words that i can get from j
            down = min(share[i] * size[i], (1 - share[j]) * size[j])  # and give to it
            gain = up >= down if up + down == 0 else draws[j] * (up + down) < down
            moved = up if gain else -down
            full = (1 - share[i]) * size[i] <= share[j] * size[j] if gain else share[i] * size[i] <= (1 - share[j]) * size[j]
            if full:  # i is settled, j stays open
                share[j] = min(1.0, max(0.0, share[j] - moved / size[j]))
                taken[i], share[i], i = int(gain), np.nan, j
            else:
                share[i] = min(1.0, max(0.0, share[i] + moved / size[i]))
                taken[j], share[j] = int(not gain), np.nan
        if last:
            taken[i], share[i] = int(share[i] >= 0.5), np.nan
        return pdf.assign(copies=pdf["copies"] + taken, share=share, bucket=key[1])

    return run


def mix(docs: DataFrame, weights: DataFrame, *, total_share: float = 1.5, most: float = 2.0,
        group_rows: int = 5000, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source") -> DataFrame:
    """How often each document is taken: doc_id, source, size, source_size, target, copies.

    Groups are made by a hash of the id, about ``group_rows`` documents each, so a
    source of any size is spread over many tasks; the same table gives the same mix.
    """
    sized = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[source_col].cast("string").alias("source"),
                        word_count(docs[text_col]).alias("size")).checkpoint()
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights,
                             total_share=total_share, most=most).checkpoint()
    groups = max(1, -(-sized.count() // group_rows))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    shares = (sized.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
              .select("doc_id", "size", "d.source", F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("bucket"),
                      F.floor(ratio + 1e-9).alias("copies"),
                      F.greatest(ratio - F.floor(ratio + 1e-9), F.lit(0.0)).alias("share")))
    is_open = (F.col("share") > 1e-9) & (F.col("size") > 0)
    done, rest, level = [shares.filter(~is_open)], shares.filter(is_open), 0
    while True:
        # Settled rows of a level are written once; the next one gets a row per group.
        out = rest.groupBy("source", "bucket").applyInPandas(_settle(level, groups == 1), _OPEN).checkpoint()
        done.append(out.filter("share is null or isnan(share)"))
        if groups == 1:
            break
        rest = out.filter("share is not null and not isnan(share)").withColumn(
            "bucket", F.floor(F.col("bucket") / FAN_IN))
        groups, level = -(-groups // FAN_IN), level + 1
    mixed = done[0]
    for part in done[1:]:
        mixed = mixed.unionByName(part)
    return (mixed.alias("m").join(targets.alias("t"), F.col("m.source").eqNullSafe(F.col("t.source")))
            .select("doc_id", "m.source", "size", "source_size", "target", "copies"))


def cycled_weights(docs: DataFrame, cycle: tuple[float, ...] = (5.0, 2.0, 1.0), source_col: str = "source") -> DataFrame:
    """Weights for the sources in code-point order, null last, repeating ``cycle``."""
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    sources = docs.select(docs[source_col].cast("string").alias("source")).distinct()
    return sources.select("source", F.get(F.array(*map(F.lit, cycle)), place % len(cycle)).alias("weight"))
