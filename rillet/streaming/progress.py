"""How far a stream has got, by the topic partition that is furthest behind.

A window of arrival time is complete once every partition has passed it. The newest
arrival of each partition is kept in a versioned table, one row a partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.streaming import tables

SCHEMA = "topic string, partition int, newest timestamp, passed timestamp"


def advance(batch: DataFrame, batch_id: int, folder: str,
            idle_s: int = 3600) -> tuple[dt.datetime | None, dt.datetime | None]:
    """Arrival times that all partitions had passed before this batch, and have with it.

    A partition whose newest record lies ``idle_s`` behind the newest of all is taken
    as silent and not waited for. The time never goes back; two values reach the driver.
    """
    spark = batch.sparkSession
    newest = batch.groupBy("topic", "partition").agg(F.max("timestamp").alias("newest"))
    version, before = tables.latest_version(spark, folder, before=batch_id), None
    if version is not None:
        old = spark.read.schema(SCHEMA).parquet(tables.version_path(folder, version))
        before = old.agg(F.max("passed")).first()[0]
        newest = (newest.unionByName(old.select("topic", "partition", "newest"))
                  .groupBy("topic", "partition").agg(F.max("newest").alias("newest")))
    rows = newest.collect()  # one row a partition
    last = max((r.newest for r in rows), default=None)
    active = [r.newest for r in rows if r.newest >= last - dt.timedelta(seconds=idle_s)]
    passed = max(filter(None, [before, min(active, default=None)]), default=None)
    tables.write_version(spark.createDataFrame([(*r, passed) for r in rows], SCHEMA).coalesce(1), folder, batch_id)
    return before, passed
