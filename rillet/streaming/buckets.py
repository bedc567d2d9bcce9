"""Keyed tables stored in buckets, so that a batch writes anew only the buckets it touches.

Rows fall into buckets by table and hash of their key. A batch reads the buckets that
its own rows fall into, merges them and writes the result to ``<root>/v=N``. The small
table ``<root>/parts/v=N`` then says for every bucket which version holds its rows. A
batch counts once that table is written: one that stops before is done again from the
same earlier versions, and readers never see half of it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rillet.streaming import tables

PARTS = "table_name string, bucket int, version long, buckets int"


def parts(spark: SparkSession, root: str, before: int | None = None) -> list[Row]:
    """Every bucket with the version that holds its rows, as of the last batch (before ``before``)."""
    version = tables.latest_version(spark, f"{root}/parts", before)
    if version is not None:
        return spark.read.schema(PARTS).parquet(tables.version_path(f"{root}/parts", version)).collect()
    if tables.latest_version(spark, root, before) is not None:
        raise ValueError(f"{root} was written without buckets; start with a new folder and checkpoint")
    return []


def read_parts(spark: SparkSession, root: str, held: list[Row]) -> DataFrame | None:
    """The rows of the given buckets; other buckets and versions are not read."""
    if not held:
        return None
    buckets = defaultdict(list)
    for p in held:
        buckets[p.version, p.table_name].append(p.bucket)
    wanted = reduce(lambda a, b: a | b, [
        (F.col("v") == v) & (F.col("table_name") == t) & F.col("bucket").isin(b) for (v, t), b in buckets.items()])
    paths = [tables.version_path(root, v) for v in sorted({p.version for p in held})]
    return spark.read.option("basePath", root).parquet(*paths).where(wanted).drop("v", "bucket")


def merge(rows: DataFrame, combine: Callable[[DataFrame], DataFrame], root: str, batch_id: int,
          buckets: int = 16) -> DataFrame | None:
    """Merge ``rows`` (table_name, id and more) into the stored ones; all rows as of this batch.

    ``combine`` gets the new rows and the stored rows of the same buckets. ``buckets`` is
    the number per table, fixed by the first batch: choose it so that one is some hundred
    megabytes. The driver sees bucket numbers only.
    """
    spark, root = rows.sparkSession, root.rstrip("/")
    before = parts(spark, root, before=batch_id)
    count = before[0].buckets if before else buckets
    bucket = F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias("bucket")
    rows = rows.persist()
    try:
        touched = {(r.table_name, r.bucket) for r in rows.select("table_name", bucket).distinct().collect()}
        stored = read_parts(spark, root, [p for p in before if (p.table_name, p.bucket) in touched])
        merged = combine(rows if stored is None else rows.unionByName(stored.select(*rows.columns)))
        # Rebalancing gives each bucket few files, and splits a large one.
        tables.write_version(merged.select("*", bucket).hint("rebalance", "table_name", "bucket"),
                             root, batch_id, ["table_name", "bucket"])
    finally:
        rows.unpersist()
    now = [p for p in before if (p.table_name, p.bucket) not in touched]
    now += [Row(table_name=t, bucket=b, version=batch_id, buckets=count) for t, b in sorted(touched)]
    tables.write_version(spark.createDataFrame(now, PARTS).coalesce(1), f"{root}/parts", batch_id)
    return read_parts(spark, root, now)
