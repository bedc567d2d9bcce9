"""Previous, next and running values of the same key, without putting a key in one task.

``Window.partitionBy(key)`` sends all rows of a key to one task, so one hot
key (a row changed constantly) makes one task sort and hold a large share of
the data. These operators first range-partition on (key, order): the range
bounds are sampled over key and order together, so a hot key is cut into
several ordered slices. Built-in window functions then run over (slice, key),
and the rows at the edges of a slice take what they miss from one summary row
per slice (so the summaries grow with the number of partitions, not the data).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.session import checkpoint_root


def _sliced(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    """``df`` with its ordered slice as ``__slice``. Without a partition count, adaptive
    execution sizes the slices; merged partitions stay contiguous ranges."""
    ranged = (df.repartitionByRange(partitions, *order) if partitions
              else df.repartitionByRange(*order))
    return ranged.withColumn("__slice", F.spark_partition_id())


def _written(df: DataFrame) -> DataFrame:
    """Rows and slice summaries must see one slicing, so it is written once to the
    shared checkpoint folder (lineage cut; survives lost executors)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _same_key(keys: list[str], row: str) -> Column:
    cond = F.col(row).isNotNull()
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"{row}.{k}"))
    return cond


def neighbors(df: DataFrame, keys: list[str], order: list[str], carry: list[str],
              partitions: int | None = None) -> DataFrame:
    """``df`` with ``prev_<c>`` and ``next_<c>`` for each ``c`` in ``carry``: the values of
    the previous and next row of the same key in ``order`` (null at either end).

    ``order`` must order the rows of a key totally (add a unique tiebreak).
    """
    w = Window.partitionBy("__slice", *keys).orderBy(*order)
    here = F.struct(*carry)
    local = _written(
        _sliced(df, [F.col(c) for c in keys + order], partitions)
        .select("*", F.lag(here).over(w).alias("__prev"), F.lead(here).over(w).alias("__next")))

    position = F.struct(*[F.col(c) for c in keys + order])
    edge_row = F.struct(*[F.col(k) for k in keys], here.alias("__carry"))
    by_slice = Window.orderBy("__slice")  # one row per slice
    edges = (local.groupBy("__slice")
             .agg(F.min_by(edge_row, position).alias("__first"),
                  F.max_by(edge_row, position).alias("__last"))
             .select("__slice", F.lag("__last").over(by_slice).alias("__before"),
                     F.lead("__first").over(by_slice).alias("__after")))
    joined = local.join(F.broadcast(edges), "__slice")
    prev = F.coalesce("__prev", F.when(_same_key(keys, "__before"), F.col("__before.__carry")))
    nxt = F.coalesce("__next", F.when(_same_key(keys, "__after"), F.col("__after.__carry")))
    return joined.select(*df.columns, *[x for c in carry for x in (
        prev[c].alias(f"prev_{c}"), nxt[c].alias(f"next_{c}"))])


def running(df: DataFrame, keys: list[str], order: list[str], col: str, out: str,
            how: str = "last", following: bool = False, inclusive: bool = True,
            partitions: int | None = None) -> DataFrame:
    """Running value of ``col`` within each key in ``order``, as column ``out``.

    ``how="last"`` carries the last non-null value (a forward fill);
    ``how="min"`` and ``how="max"`` the running minimum and maximum. ``following=True`` runs from the end of
    each key backwards (e.g. the minimum over later rows); ``inclusive=False``
    leaves the row's own value out.
    """
    def total(c: str) -> Column:
        return F.last(c, ignorenulls=True) if how == "last" else getattr(F, how)(c)

    direction = [F.col(c).desc() if following else F.col(c).asc() for c in keys + order]
    w = Window.partitionBy("__slice", *keys).orderBy(*direction[len(keys):])
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = _written(
        _sliced(df, direction, partitions)
        .select("*", total(col).over(upto).alias("__upto"))
        .withColumn(out, F.col("__upto") if inclusive else F.lag("__upto").over(w)))

    # The key a slice ends with may go on in the next one: its running value at
    # the end of each slice, taken over all slices that end with this key.
    position = F.struct(*[F.col(c) for c in keys + order])
    end_of = F.min_by if following else F.max_by
    end_row = F.struct(*[F.col(k) for k in keys], F.col("__upto").alias("__value"))
    ends = (local.groupBy("__slice").agg(end_of(end_row, position).alias("__end"))
            .select("__slice", "__end.*"))
    per_key = (Window.partitionBy(*keys).orderBy("__slice")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = (ends.withColumn("__value", total("__value").over(per_key))
               .select("__slice", F.lag(F.struct(*keys, "__value"))
                       .over(Window.orderBy("__slice")).alias("__before")))
    before = F.when(_same_key(keys, "__before"), F.col("__before.__value"))
    combine = {"last": F.coalesce, "min": F.least, "max": F.greatest}[how]
    return (local.join(F.broadcast(carried), "__slice")
            .withColumn(out, combine(F.col(out), before))
            .select(*df.columns, out))
