"""Keyed and ordered operators built to hold up under skewed keys.

* ``latest_per_key``: last row per key by an order, as the aggregation
  ``max_by(values, order)``; partial aggregation before the shuffle means a
  hot key costs one partial row per task, not one task holding all its rows.
* ``top_k_per_group``: ranks within a group in two stages; the first stage is
  keyed by (group, salt) so a huge group is ranked by many tasks, and only
  ``salts * k`` candidates per group reach the final ranking.
* ``missing_runs``: runs of absent integers between the least and greatest
  present value of a group, found with anti-joins keyed by (group, value),
  which spread evenly however large one group is; starts are paired with
  their ends by a range-partitioned running minimum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from rillet.operators.sequence import running

DEFAULT_SALTS = 256


def latest_per_key(df: DataFrame, keys: list[str], order: list[str],
                   values: list[str]) -> DataFrame:
    """For each key, the values of the row greatest in ``order`` (ties by later columns)."""
    rank = F.struct(*[F.col(c).alias(f"__o{i}") for i, c in enumerate(order)])
    packed = F.struct(*[F.col(v).alias(v) for v in values])
    return (df.groupBy(*keys).agg(F.max_by(packed, rank).alias("__last"))
            .select(*keys, *[F.col(f"__last.{v}").alias(v) for v in values]))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank", salts: int = DEFAULT_SALTS,
                    salt_on: list[str] | None = None) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which must break all ties).

    ``salt_on`` names columns hashed into the salt (default: all columns),
    spreading one group's rows over ``salts`` first-stage partitions.
    """
    cols = salt_on or df.columns
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(*cols), F.lit(salts)))
    w1 = Window.partitionBy(*group, "__salt").orderBy(*order)
    stage1 = (salted.withColumn("__r", F.row_number().over(w1))
              .where(F.col("__r") <= k).drop("__r", "__salt"))
    w2 = Window.partitionBy(*group).orderBy(*order)
    return (stage1.withColumn(rank_col, F.row_number().over(w2))
            .where(F.col(rank_col) <= k))


def missing_runs(values: DataFrame, group: list[str], value: str,
                 start: str = "gap_start", end: str = "gap_end",
                 missing: str = "missing") -> DataFrame:
    """Maximal runs of absent integers strictly between a group's min and max value.

    ``values`` holds one integer column ``value`` per row (duplicates allowed).
    A run starts at v+1 where v is present and v+1 is not (v below the max), and
    ends at w-1 where w is present and w-1 is not (w above the min); each start
    pairs with the first end at or after it. The pairing only sees gap rows.
    """
    present = values.select(*group, F.col(value).alias("__v")).distinct()
    bounds = present.groupBy(*group).agg(F.min("__v").alias("__lo"), F.max("__v").alias("__hi"))
    nxt = present.select(*group, (F.col("__v") + 1).alias("__v"))
    prv = present.select(*group, (F.col("__v") - 1).alias("__v"))
    starts = (nxt.join(present, [*group, "__v"], "left_anti")
              .join(bounds, group).where(F.col("__v") < F.col("__hi"))
              .select(*group, F.col("__v").alias(start)))
    ends = (prv.join(present, [*group, "__v"], "left_anti")
            .join(bounds, group).where(F.col("__v") > F.col("__lo"))
            .select(*group, F.col("__v").alias(end)))
    # Each start pairs with the first end at or after it (runs are disjoint):
    # a running minimum over the following ends, range-partitioned so that a
    # group with very many gaps is still spread over many tasks.
    both = (starts.select(*group, F.col(start).alias("__v"), F.lit(0).alias("__kind"),
                          F.lit(None).cast("bigint").alias("__e"))
            .unionByName(ends.select(*group, F.col(end).alias("__v"), F.lit(1).alias("__kind"),
                                     F.col(end).cast("bigint").alias("__e"))))
    paired = running(both, group, ["__v", "__kind"], "__e", "__end", how="min",
                     following=True, inclusive=True)
    return (paired.where(F.col("__kind") == 0)
            .select(*group, F.col("__v").alias(start), F.col("__end").alias(end))
            .withColumn(missing, F.col(end) - F.col(start) + 1))


def approx_quantile_row(col: str, probs: list[float], accuracy: int = 10_000) -> Column:
    """``percentile_approx`` with rank error at most 1/accuracy of the count."""
    return F.percentile_approx(col, probs, accuracy)
