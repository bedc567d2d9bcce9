"""First deliveries of a stream, recognised by intervals of offsets.

What was read of a topic partition is kept as merged intervals. Without gaps that
is one interval a partition, however many records were read and however late a
copy comes. The intervals are a versioned table beside the checkpoint, so they
grow with the number of gaps only, and a batch that runs again finds the
intervals as they were before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.sources.records import RECORD_ID
from rillet.streaming import tables

PARTITION = ["topic", "partition"]
BLOCK = 1 << 16  # offsets that are put in order or compared together
INTERVALS = "topic string, partition int, first bigint, last bigint"


def _block(offset: Column | str) -> Column:
    return F.floor(F.col(offset) / BLOCK) if isinstance(offset, str) else F.floor(offset / BLOCK)


def merged(intervals: DataFrame, within: list[str] | None = None) -> DataFrame:
    """Intervals (topic, partition, first, last) that overlap or touch, as one each."""
    group = [*PARTITION, *(within or [])]
    w = Window.partitionBy(*group).orderBy("first", "last")
    reached = F.max("last").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(reached.isNull() | (F.col("first") > reached + 1), 1).otherwise(0)
    return (intervals.withColumn("starts", starts).withColumn("run", F.sum("starts").over(w))
            .groupBy(*group, "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .select(*PARTITION, "first", "last"))


def intervals_of(records: DataFrame) -> DataFrame:
    """The offsets of ``records`` as intervals. Blocks are ordered one by one, so a busy
    partition is spread over tasks; only the blocks' intervals meet."""
    points = records.select(*PARTITION, F.col("offset").alias("first"), F.col("offset").alias("last"),
                            _block("offset").alias("block")).distinct()
    return merged(merged(points, ["block"]))


def _unseen(records: DataFrame, seen: DataFrame) -> DataFrame:
    """Records outside all ``seen`` intervals. Only intervals that reach into the
    blocks of ``records`` are compared, each cut into these blocks."""
    reach = records.groupBy(*PARTITION).agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
    near = (seen.join(reach, PARTITION).where((F.col("last") >= F.col("low")) & (F.col("first") <= F.col("high")))
            .select(*PARTITION, "first", "last", F.explode(F.sequence(
                _block(F.greatest("first", "low")), _block(F.least("last", "high")))).alias("block")))
    r, s = records.withColumn("__block", _block("offset")).alias("r"), near.alias("s")
    same = ((F.col("r.topic") == F.col("s.topic")) & (F.col("r.partition") == F.col("s.partition"))
            & (F.col("r.__block") == F.col("s.block")) & F.col("r.offset").between(F.col("s.first"), F.col("s.last")))
    return r.join(s, same, "left_anti").drop("__block")


def first_deliveries(batch: DataFrame, batch_id: int, folder: str) -> DataFrame:
    """The records of a micro-batch that no earlier batch had, each once.

    The intervals read so far are written as version ``batch_id`` of ``folder``.
    """
    spark = batch.sparkSession
    once = batch.dropDuplicates(RECORD_ID)
    before = tables.latest_version(spark, folder, before=batch_id)
    now = intervals_of(batch)
    if before is None:
        tables.write_version(now, folder, batch_id)
        return once
    seen = spark.read.schema(INTERVALS).parquet(tables.version_path(folder, before))
    tables.write_version(merged(seen.unionByName(now)).coalesce(1), folder, batch_id)
    return _unseen(once, seen)
