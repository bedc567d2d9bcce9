"""Keyed tables: insert, update, delete, reconcile and rebuild, as DataFrame plans.

Matching is SQL equality on the key columns, so null keys match nothing.
Each operator returns a new DataFrame, to be written to a new location (or
overwritten in place by a table format that supports it). Both sides may be
large: joins are left to Spark's planner (sort-merge by default, broadcast only
when its size estimate allows, skew splitting by adaptive execution).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed_insert(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Append rows; no duplicate check."""
    return table.unionByName(rows.select(*table.columns))


def keyed_update(table: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Replace the non-key values of rows whose key matches; unknown keys are ignored.

    Two rows for one key are refused with an error. An update may set a value to
    null: a match flag decides, not ``coalesce``.
    """
    values = [c for c in table.columns if c not in keys]
    single = F.when(F.count(F.lit(1)) == 1, True).otherwise(
        F.raise_error(F.lit("several updates for one key")).cast("boolean"))
    upd = rows.groupBy(*keys).agg(*[F.first(c).alias(f"__new_{c}") for c in values], single.alias("__hit"))
    joined = table.join(upd, keys, "left")
    return joined.select(*[
        F.col(c) if c in keys else
        F.when(F.col("__hit"), F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c)
        for c in table.columns])


def keyed_delete(table: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Remove every row whose key matches a row of ``rows``."""
    return table.join(rows.select(*keys).where(
        F.greatest(*[F.col(k).isNotNull() for k in keys]) if len(keys) > 1
        else F.col(keys[0]).isNotNull()).distinct(), keys, "left_anti")


def reconcile(desired: DataFrame, actual: DataFrame, keys: list[str]) -> DataFrame:
    """Actions to make ``actual`` hold the keys of ``desired``.

    ``add`` for desired keys absent from actual, with the desired values;
    ``delete`` for actual keys absent from desired, values null. Keys present
    on both sides give no action whatever their values.
    """
    values = [c for c in desired.columns if c not in keys]
    adds = (desired.join(actual.select(*keys).distinct(), keys, "left_anti")
            .select(F.lit("add").alias("action"), *keys, *values))
    dels = (actual.select(*keys).distinct()
            .join(desired.select(*keys).distinct(), keys, "left_anti")
            .select(F.lit("delete").alias("action"), *keys,
                    *[F.lit(None).cast(desired.schema[c].dataType).alias(c) for c in values]))
    return adds.unionByName(dels)


def rebuild(desired: DataFrame, actual: DataFrame, keys: list[str]) -> DataFrame:
    """Full refresh: phase 1 deletes every actual key, phase 2 adds every desired row."""
    values = [c for c in desired.columns if c not in keys]
    dels = actual.select(F.lit(1).alias("phase"), F.lit("delete").alias("action"), *keys,
                         *[F.lit(None).cast(desired.schema[c].dataType).alias(c) for c in values])
    adds = desired.select(F.lit(2).alias("phase"), F.lit("add").alias("action"), *keys, *values)
    return dels.unionByName(adds)
